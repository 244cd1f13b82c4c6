"""Reference SQL for the file-run jobs, in DuckDB's dialect.

Each constant is one self-contained query over the landing tables
(``telemetry_lines``, ``sensor_yaml_lines``, ``rule_files``) that restates a
file-run job directly: whole-file windows, C's printf for number text and a
recursive query for count batches.  The tests compare the jobs with them.
"""

from __future__ import annotations

from orbitguard.plans.table_sql import CATALOG_CTE, RULES_CTE, _cmp

# Default count batch size of a file run.
BATCH_SIZE = 1000


def _log_value(v: str) -> str:
    """C's %.6f with trailing zeros dropped down to one decimal; nan, inf, -inf."""
    return (
        f"(CASE WHEN isnan({v}) THEN 'nan' WHEN {v} = 'inf'::DOUBLE THEN 'inf' WHEN {v} = '-inf'::DOUBLE THEN '-inf' "
        f"ELSE regexp_replace(rtrim(printf('%.6f', {v}), '0'), '\\.$', '.0') END)"
    )


def _audit_value(v: str) -> str:
    """C's %g; nan, inf, -inf."""
    return (
        f"(CASE WHEN isnan({v}) THEN 'nan' WHEN {v} = 'inf'::DOUBLE THEN 'inf' WHEN {v} = '-inf'::DOUBLE THEN '-inf' "
        f"ELSE printf('%g', {v}) END)"
    )


SCAN_CTE = r"""
scan AS (
  SELECT source_file, spacecraft_id, line_no AS seq, line FROM telemetry_lines WHERE line_no > 1
),
split_lines AS (
  SELECT *, regexp_replace(line, '[\r\n]+$', '') AS text FROM scan
),
fields AS (
  SELECT *, string_split(text, ',') AS f, length(text) > 0 AND len(string_split(text, ',')) = 4 AS four
  FROM split_lines
),
parsed AS (
  SELECT *,
    CASE WHEN four THEN f[3] END AS fv,
    CASE WHEN NOT four THEN NULL
         WHEN regexp_full_match(f[3], '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN
              CASE WHEN TRY_CAST(f[3] AS DOUBLE) IS NULL OR isinf(TRY_CAST(f[3] AS DOUBLE)) THEN NULL
                   WHEN TRY_CAST(f[3] AS DOUBLE) = 0 AND regexp_matches(regexp_extract(f[3], '^-?([0-9]*\.?[0-9]*)', 1), '[1-9]') THEN NULL
                   ELSE TRY_CAST(f[3] AS DOUBLE) END
         WHEN regexp_full_match(lower(f[3]), '-?(inf|infinity)') THEN
              CASE WHEN starts_with(f[3], '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END
         WHEN regexp_full_match(lower(f[3]), '-?nan(\([a-z0-9_]*\))?') THEN 'nan'::DOUBLE END AS value
  FROM fields
),
classified AS (
  SELECT source_file, spacecraft_id, seq, line,
    CASE WHEN four THEN f[1] END AS f_ts, CASE WHEN four THEN f[2] END AS f_sensor,
    CASE WHEN four THEN f[3] END AS f_value, CASE WHEN four THEN f[4] END AS f_priority, value,
    CASE WHEN NOT four THEN 'malformed'
         WHEN list_has_any(f, ['', 'ERR', 'CORRUPT']) THEN 'corrupt'
         WHEN value IS NULL THEN 'not_a_number' END AS reject_reason
  FROM parsed
),
valid AS (
  SELECT source_file, spacecraft_id, seq, f_ts AS ts, f_sensor AS sensor_id, value
  FROM classified WHERE reject_reason IS NULL
)"""

RUN_CTE = f"""
framed AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR prev_ts <> ts THEN 1 ELSE 0 END) OVER (
              PARTITION BY source_file ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS frame_no
  FROM (SELECT *, lag(ts) OVER (PARTITION BY source_file ORDER BY seq) AS prev_ts FROM valid)
),
resolved AS (
  SELECT f.*, k.ordinal IS NOT NULL AS known
  FROM framed f LEFT JOIN catalog k USING (spacecraft_id, sensor_id)
),
timeline AS (
  SELECT *, row_number() OVER w AS rn, lag(value) OVER w AS prev_value
  FROM resolved WHERE known
  WINDOW w AS (PARTITION BY source_file, sensor_id ORDER BY seq)
),
bound AS (
  SELECT t.*, r.rule_idx, r.rule_id, r.type, r.op, r.threshold, r.consecutive, r.priority,
         {_cmp("t.value", "r.op", "r.threshold")} AS breach
  FROM timeline t JOIN rules r USING (spacecraft_id, sensor_id)
  WHERE r.type IN ('threshold', 'step_diff', 'stateful')
),
streaked AS (
  SELECT *, CASE WHEN breach THEN rn - coalesce(max(CASE WHEN NOT breach THEN rn END) OVER (
              PARTITION BY source_file, sensor_id, rule_idx ORDER BY rn
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) ELSE 0 END AS streak
  FROM bound
),
base AS (
  SELECT source_file, spacecraft_id, frame_no, ts, seq, sensor_id, value, rule_idx, rule_id, priority
  FROM streaked
  WHERE (type = 'threshold' AND breach)
     OR (type = 'step_diff' AND prev_value IS NOT NULL AND {_cmp("(value - prev_value)", "op", "threshold")})
     OR (type = 'stateful' AND breach AND streak >= consecutive)
),
fired AS (
  SELECT source_file, spacecraft_id, frame_no, list(DISTINCT rule_id) AS fired_ids FROM base GROUP BY ALL
),
first_by_rule AS (
  SELECT source_file, frame_no, rule_id, sensor_id, value FROM base
  QUALIFY row_number() OVER (PARTITION BY source_file, frame_no, rule_id ORDER BY seq, rule_idx) = 1
),
corr_fired AS (
  SELECT f.source_file, f.frame_no, r.rule_idx, r.rule_id, r.priority, r.conditions
  FROM fired f JOIN rules r USING (spacecraft_id)
  WHERE r.type = 'correlation' AND (
        (r.logic = 'AND' AND list_has_all(f.fired_ids, r.conditions))
     OR (r.logic = 'OR' AND len(list_intersect(f.fired_ids, r.conditions)) > 0))
),
corr_conditions AS (
  SELECT source_file, frame_no, rule_idx, unnest(conditions) AS cond,
         unnest(range(CAST(len(conditions) AS BIGINT))) AS pos
  FROM corr_fired
),
corr_evidence AS (
  SELECT c.source_file, c.frame_no, c.rule_idx,
         list(b.sensor_id ORDER BY c.pos) AS sensors, list(b.value ORDER BY c.pos) AS "values"
  FROM corr_conditions c JOIN first_by_rule b
    ON b.source_file = c.source_file AND b.frame_no = c.frame_no AND b.rule_id = c.cond
  GROUP BY ALL
),
all_alarms AS (
  SELECT source_file, frame_no, 'base' AS kind, 0 AS k, rule_idx, rule_id, priority, seq,
         [sensor_id] AS sensors, [value] AS "values" FROM base
  UNION ALL
  SELECT f.source_file, f.frame_no, 'correlation', 1, f.rule_idx, f.rule_id, f.priority, CAST(NULL AS BIGINT),
         coalesce(e.sensors, CAST([] AS VARCHAR[])), coalesce(e."values", CAST([] AS DOUBLE[]))
  FROM corr_fired f LEFT JOIN corr_evidence e USING (source_file, frame_no, rule_idx)
),
frame_info AS (
  SELECT source_file, frame_no, any_value(ts) AS ts, count(*) AS n_readings FROM resolved GROUP BY ALL
),
ordered AS (
  SELECT a.source_file, a.frame_no,
         row_number() OVER (PARTITION BY a.source_file, a.frame_no ORDER BY
           CASE a.priority WHEN 'HIGH' THEN 0 WHEN 'MEDIUM' THEN 1 ELSE 2 END, a.rule_id, a.k, a.seq, a.rule_idx) AS alarm_rank,
         fi.ts, a.kind, a.rule_idx, a.rule_id, a.priority, a.seq, a.sensors, a."values"
  FROM all_alarms a JOIN frame_info fi USING (source_file, frame_no)
),
anomalous AS (SELECT DISTINCT source_file, frame_no FROM base),
nominal_lines AS (
  SELECT r.source_file, r.frame_no,
         any_value(r.ts) || ';NOMINAL;' || string_agg(CASE WHEN r.known THEN r.sensor_id ELSE 'UNKNOWN' END || ':' ||
             {_log_value("r.value")}, '|' ORDER BY r.seq) AS line
  FROM resolved r ANTI JOIN anomalous a USING (source_file, frame_no)
  GROUP BY r.source_file, r.frame_no
),
alarm_lines AS (
  SELECT source_file, frame_no, alarm_rank,
         ts || ';' || rule_id || ';' || priority || ';' || array_to_string(sensors, ',') || ';' ||
         array_to_string(list_transform("values", lambda v: {_log_value("v")}), ',') AS line
  FROM ordered
)"""

BATCH_CTE = f"""
frame_sizes AS (
  SELECT source_file, frame_no, count(*) AS n FROM resolved GROUP BY ALL
),
batches AS (
  WITH RECURSIVE walk(source_file, frame_no, batch_no, fill) AS (
    SELECT source_file, frame_no, 1::BIGINT, n FROM frame_sizes WHERE frame_no = 1
    UNION ALL
    SELECT s.source_file, s.frame_no,
           CASE WHEN w.fill >= {BATCH_SIZE} THEN w.batch_no + 1 ELSE w.batch_no END,
           CASE WHEN w.fill >= {BATCH_SIZE} THEN s.n ELSE w.fill + s.n END
    FROM walk w JOIN frame_sizes s ON s.source_file = w.source_file AND s.frame_no = w.frame_no + 1
  )
  SELECT source_file, frame_no, batch_no FROM walk
)"""

_FILE = "WITH" + CATALOG_CTE + "," + RULES_CTE + "," + SCAN_CTE
_RUN = _FILE + "," + RUN_CTE
_BATCHED = _RUN + "," + BATCH_CTE

TELEMETRY_SCAN_SQL = _FILE + "\nSELECT source_file, spacecraft_id, seq, line FROM scan"

WELLFORMED_ROWS_SQL = _FILE + """
SELECT source_file, seq, f_ts, f_sensor, f_value, f_priority FROM classified WHERE f_ts IS NOT NULL
"""

UNCORRUPTED_ROWS_SQL = _FILE + """
SELECT source_file, seq, f_ts, f_sensor, f_value, f_priority FROM classified
WHERE f_ts IS NOT NULL AND coalesce(reject_reason, '') <> 'corrupt'
"""

TYPED_READINGS_SQL = _FILE + "\nSELECT source_file, seq, ts, sensor_id, value FROM valid"

REJECTED_LINES_SQL = _FILE + """
SELECT source_file, seq, line, reject_reason FROM classified WHERE reject_reason IS NOT NULL
"""

INGEST_COUNTS_SQL = _FILE + """,
files AS (SELECT source_file, any_value(spacecraft_id) AS spacecraft_id FROM telemetry_lines GROUP BY source_file),
marked AS (
  SELECT c.source_file, c.reject_reason IS NULL AS ok, k.ordinal IS NULL AS unknown
  FROM classified c LEFT JOIN catalog k ON k.spacecraft_id = c.spacecraft_id AND k.sensor_id = c.f_sensor
)
SELECT f.source_file, f.spacecraft_id,
       count(m.source_file) AS total_lines, count(*) FILTER (WHERE m.ok) AS valid_lines,
       count(m.source_file) - count(*) FILTER (WHERE m.ok) AS invalid_lines,
       count(*) FILTER (WHERE m.ok AND m.unknown) AS unknown_sensor_lines
FROM files f LEFT JOIN marked m USING (source_file)
GROUP BY f.source_file, f.spacecraft_id
"""

TELEMETRY_INGEST_SQL = _FILE + """
SELECT v.source_file, v.seq, v.spacecraft_id, v.ts, v.sensor_id, v.value, k.ordinal IS NOT NULL AS known
FROM valid v LEFT JOIN catalog k USING (spacecraft_id, sensor_id)
"""

FRAME_RUNS_SQL = _RUN + "\nSELECT source_file, seq, ts, frame_no FROM framed"

FILE_ALARMS_SQL = _RUN + """
SELECT source_file, frame_no, alarm_rank, ts, kind, rule_idx, rule_id, priority, seq, sensors, "values" FROM ordered
"""

NOMINAL_LOG_SQL = _RUN + "\nSELECT source_file, frame_no, line FROM nominal_lines"

ALARM_LOG_SQL = _RUN + "\nSELECT source_file, frame_no, alarm_rank, line FROM alarm_lines"

COUNT_BATCHES_SQL = _BATCHED + "\nSELECT source_file, frame_no, batch_no FROM batches"

BATCH_SUMMARY_SQL = _BATCHED + """
SELECT b.source_file, b.batch_no, count(*) AS frames, sum(s.n) AS readings,
       count(*) FILTER (WHERE a.frame_no IS NULL) AS nominal_frames,
       count(*) FILTER (WHERE a.frame_no IS NOT NULL) AS anomalous_frames
FROM batches b JOIN frame_sizes s USING (source_file, frame_no)
LEFT JOIN anomalous a USING (source_file, frame_no)
GROUP BY b.source_file, b.batch_no
"""

BATCH_AUDIT_SQL = _BATCHED + f""",
batched AS (SELECT r.*, b.batch_no FROM resolved r JOIN batches b USING (source_file, frame_no)),
headers AS (
  SELECT source_file, batch_no, count(*) AS n FROM batched GROUP BY ALL
)
SELECT source_file, batch_no, 1::BIGINT AS line_no,
       '# Batch ' || printf('%03d', batch_no) || ' | Strategy: COUNT | Size: ' || n || ' records' AS line FROM headers
UNION ALL SELECT source_file, batch_no, 2, '# Flushed at: 2026-03-09T00:00:00Z' FROM headers
UNION ALL SELECT source_file, batch_no, 3, 'timestamp,sensor_id,value' FROM headers
UNION ALL
SELECT source_file, batch_no, 3 + row_number() OVER (PARTITION BY source_file, batch_no ORDER BY seq),
       ts || ',' || CASE WHEN known THEN sensor_id ELSE 'UNKNOWN' END || ',' || {_audit_value("value")}
FROM batched
"""

RUN_SUMMARY_SQL = _BATCHED + """,
counts AS (
  SELECT source_file, count(*) AS total_lines, count(*) FILTER (WHERE reject_reason IS NULL) AS valid_lines
  FROM classified GROUP BY ALL
),
files AS (SELECT DISTINCT source_file FROM telemetry_lines),
frames AS (
  SELECT s.source_file, count(*) AS frames, count(*) FILTER (WHERE a.frame_no IS NULL) AS nominal_frames,
         count(*) FILTER (WHERE a.frame_no IS NOT NULL) AS anomalous_frames
  FROM frame_sizes s LEFT JOIN anomalous a USING (source_file, frame_no) GROUP BY ALL
),
alarm_n AS (SELECT source_file, count(*) AS alarms FROM alarm_lines GROUP BY ALL),
batch_n AS (SELECT source_file, max(batch_no) AS batches FROM batches GROUP BY ALL)
SELECT f.source_file, coalesce(c.total_lines, 0) AS total_lines, coalesce(c.valid_lines, 0) AS valid_lines,
       coalesce(c.total_lines, 0) - coalesce(c.valid_lines, 0) AS invalid_lines,
       coalesce(fr.frames, 0) AS frames, coalesce(fr.nominal_frames, 0) AS nominal_frames,
       coalesce(fr.anomalous_frames, 0) AS anomalous_frames, coalesce(a.alarms, 0) AS alarms,
       coalesce(b.batches, 0) AS batches
FROM files f LEFT JOIN counts c USING (source_file) LEFT JOIN frames fr USING (source_file)
LEFT JOIN alarm_n a USING (source_file) LEFT JOIN batch_n b USING (source_file)
"""

FILE_MONITOR_RUN_SQL = _RUN + """
SELECT source_file, 'valid_data' AS log, row_number() OVER (PARTITION BY source_file ORDER BY frame_no) AS line_order, line
FROM nominal_lines
UNION ALL
SELECT source_file, 'alarms', row_number() OVER (PARTITION BY source_file ORDER BY frame_no, alarm_rank), line
FROM alarm_lines
"""
