"""Reference SQL for the table jobs, in DuckDB's dialect.

Each constant is one self-contained query over the landing tables, registered
as views under their own names (``sensor_readings``, ``sensor_yaml_lines``,
``rule_files``).  They restate each job's definition in the most direct way,
with whole-table windows and no chunking, so the tests can compare the
distributed jobs with them on small folders.
"""

from __future__ import annotations


def _cmp(lhs: str, op: str, rhs: str) -> str:
    """IEEE comparison: with NaN on either side only ``!=`` holds."""
    return (
        f"(CASE WHEN isnan({lhs}) OR isnan({rhs}) THEN {op} = '!=' "
        f"WHEN {op} = '>' THEN {lhs} > {rhs} WHEN {op} = '>=' THEN {lhs} >= {rhs} "
        f"WHEN {op} = '<' THEN {lhs} < {rhs} WHEN {op} = '<=' THEN {lhs} <= {rhs} "
        f"WHEN {op} = '==' THEN {lhs} = {rhs} WHEN {op} = '!=' THEN {lhs} <> {rhs} ELSE false END)"
    )


CLEAN_CTE = """
clean AS (
  SELECT reading_id, spacecraft_id, sensor_id, ts, value, received_at
  FROM sensor_readings
  WHERE ts IS NOT NULL AND sensor_id IS NOT NULL AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id) = 1
)"""

CATALOG_CTE = r"""
yaml_trimmed AS (
  SELECT spacecraft_id, config_file, line_no,
         regexp_replace(regexp_replace(line, '^[ \t\r\n]+', ''), '\s+$', '') AS t
  FROM sensor_yaml_lines
),
yaml_rest AS (
  SELECT spacecraft_id, config_file, line_no,
         CASE WHEN starts_with(t, '- id:') THEN substr(t, 6)
              WHEN starts_with(t, 'id:') THEN substr(t, 4) END AS rest
  FROM yaml_trimmed
),
id_lines AS (
  SELECT spacecraft_id, config_file, line_no,
         regexp_replace(regexp_replace(rest, '^[ \t''"]+', ''), '[\s''"]+$', '') AS sensor_id
  FROM yaml_rest WHERE rest IS NOT NULL
),
first_listing AS (
  SELECT spacecraft_id, sensor_id, config_file, line_no
  FROM id_lines WHERE sensor_id <> ''
  QUALIFY row_number() OVER (PARTITION BY spacecraft_id, sensor_id ORDER BY config_file, line_no) = 1
),
catalog AS (
  SELECT spacecraft_id, sensor_id,
         CAST(row_number() OVER (PARTITION BY spacecraft_id ORDER BY config_file, line_no) - 1 AS INTEGER) AS ordinal,
         line_no
  FROM first_listing
)"""

RULES_CTE = """
rule_docs AS (
  SELECT file_id, spacecraft_id, file_name, body,
         CASE WHEN NOT json_valid(body) THEN 'invalid_json'
              WHEN json_type(body) <> 'ARRAY' THEN 'root_not_array' END AS file_error
  FROM rule_files
),
rule_elems AS (
  SELECT file_id, spacecraft_id, CAST(i AS INTEGER) AS rule_idx, json_extract(body, '$[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM rule_docs WHERE file_error IS NULL)
),
rule_typed AS (
  SELECT *, json_type(e) AS et,
         json_type(e, '$.rule_id') AS t_id, json_type(e, '$.type') AS t_type,
         json_type(e, '$.priority') AS t_pri, json_type(e, '$.operator') AS t_op,
         json_type(e, '$.value') AS t_val, json_type(e, '$.consecutive_measurements') AS t_n,
         json_type(e, '$.conditions') AS t_cond, json_type(e, '$.sub_rules') AS t_sub
  FROM rule_elems
),
rule_checked AS (
  SELECT *,
    CASE WHEN et <> 'OBJECT' THEN 'element_not_object'
         WHEN t_id IS NULL THEN 'missing_rule_id'
         WHEN t_type IS NULL THEN 'missing_type'
         WHEN t_type <> 'VARCHAR' OR json_extract_string(e, '$.type') NOT IN
              ('threshold', 'simple', 'step_diff', 'step_difference', 'stateful', 'correlation') THEN 'unknown_type'
         WHEN t_pri IS NOT NULL AND (t_pri <> 'VARCHAR' OR json_extract_string(e, '$.priority') NOT IN
              ('HIGH', 'MEDIUM', 'LOW', 'high', 'medium', 'low')) THEN 'unknown_priority'
         WHEN t_op IS NOT NULL AND (t_op <> 'VARCHAR' OR json_extract_string(e, '$.operator') NOT IN
              ('>', '>=', '<', '<=', '==', '!=')) THEN 'unknown_operator' END AS element_error
  FROM rule_typed
),
bad_files AS (
  SELECT file_id FROM rule_docs WHERE file_error IS NOT NULL
  UNION SELECT file_id FROM rule_checked WHERE element_error IS NOT NULL
),
rules AS (
  SELECT spacecraft_id, rule_idx,
    CASE WHEN t_id = 'VARCHAR' THEN json_extract_string(e, '$.rule_id') ELSE '' END AS rule_id,
    CASE json_extract_string(e, '$.type') WHEN 'simple' THEN 'threshold' WHEN 'step_difference' THEN 'step_diff'
         ELSE json_extract_string(e, '$.type') END AS type,
    CASE WHEN json_type(e, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(e, '$.sensor_id') ELSE '' END AS sensor_id,
    coalesce(json_extract_string(e, '$.operator'), '>') AS op,
    CASE WHEN t_val IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.value') AS DOUBLE)
         WHEN t_val = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(e, '$.value') AS BOOLEAN) THEN 1.0 ELSE 0.0 END
         ELSE 0.0 END AS threshold,
    coalesce(upper(json_extract_string(e, '$.priority')), 'LOW') AS priority,
    CASE WHEN t_n IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(trunc(CAST(json_extract(e, '$.consecutive_measurements') AS DOUBLE)) AS INTEGER)
         WHEN t_n = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(e, '$.consecutive_measurements') AS BOOLEAN) THEN 1 ELSE 0 END
         ELSE 1 END AS consecutive,
    CASE WHEN json_type(e, '$.logic') = 'VARCHAR' THEN json_extract_string(e, '$.logic') ELSE '' END AS logic,
    coalesce(list_transform(
        CASE WHEN t_cond IS NOT NULL THEN CASE WHEN t_cond = 'ARRAY' THEN json_extract(e, '$.conditions[*]') END
             WHEN t_sub = 'ARRAY' THEN json_extract(e, '$.sub_rules[*]') END,
        lambda c: CASE WHEN json_type(c) = 'VARCHAR' THEN json_extract_string(c, '$') ELSE '' END),
      CAST([] AS VARCHAR[])) AS conditions
  FROM rule_checked WHERE file_id NOT IN (SELECT file_id FROM bad_files)
)"""

SERIES_CTE = f"""
resolved AS (
  SELECT c.reading_id, c.spacecraft_id, c.sensor_id, c.ts, c.value, k.ordinal IS NOT NULL AS known, k.ordinal
  FROM clean c LEFT JOIN catalog k USING (spacecraft_id, sensor_id)
),
timeline AS (
  SELECT reading_id, spacecraft_id, sensor_id, ts, value,
         row_number() OVER w AS rn, lag(value) OVER w AS prev_value
  FROM resolved WHERE known
  WINDOW w AS (PARTITION BY spacecraft_id, sensor_id ORDER BY ts, reading_id)
),
bound AS (
  SELECT t.*, r.rule_idx, r.rule_id, r.type, r.op, r.threshold, r.consecutive, r.priority,
         {_cmp("t.value", "r.op", "r.threshold")} AS breach
  FROM timeline t JOIN rules r USING (spacecraft_id, sensor_id)
  WHERE r.type IN ('threshold', 'step_diff', 'stateful')
),
streaked AS (
  SELECT *, CASE WHEN breach THEN rn - coalesce(max(CASE WHEN NOT breach THEN rn END) OVER (
              PARTITION BY spacecraft_id, sensor_id, rule_idx ORDER BY rn
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) ELSE 0 END AS streak
  FROM bound
),
base AS (
  SELECT spacecraft_id, ts, reading_id, sensor_id, value, rule_idx, rule_id, priority, type AS rule_type, streak
  FROM streaked
  WHERE (type = 'threshold' AND breach)
     OR (type = 'step_diff' AND prev_value IS NOT NULL AND {_cmp("(value - prev_value)", "op", "threshold")})
     OR (type = 'stateful' AND breach AND streak >= consecutive)
)"""

FRAMES_CTE = """
fired AS (
  SELECT spacecraft_id, ts, list(DISTINCT rule_id) AS fired_ids FROM base GROUP BY spacecraft_id, ts
),
first_by_rule AS (
  SELECT spacecraft_id, ts, rule_id, sensor_id, value FROM base
  QUALIFY row_number() OVER (PARTITION BY spacecraft_id, ts, rule_id ORDER BY reading_id, rule_idx) = 1
),
corr_fired AS (
  SELECT f.spacecraft_id, f.ts, r.rule_idx, r.rule_id, r.priority, r.logic, r.conditions
  FROM fired f JOIN rules r USING (spacecraft_id)
  WHERE r.type = 'correlation' AND (
        (r.logic = 'AND' AND list_has_all(f.fired_ids, r.conditions))
     OR (r.logic = 'OR' AND len(list_intersect(f.fired_ids, r.conditions)) > 0))
),
corr_conditions AS (
  SELECT spacecraft_id, ts, rule_idx, unnest(conditions) AS cond, unnest(range(CAST(len(conditions) AS BIGINT))) AS pos
  FROM corr_fired
),
corr_evidence AS (
  SELECT c.spacecraft_id, c.ts, c.rule_idx,
         list(b.sensor_id ORDER BY c.pos) AS evidence_sensors, list(b.value ORDER BY c.pos) AS evidence_values
  FROM corr_conditions c JOIN first_by_rule b ON b.spacecraft_id = c.spacecraft_id AND b.ts = c.ts AND b.rule_id = c.cond
  GROUP BY ALL
),
corr AS (
  SELECT f.spacecraft_id, f.ts, f.rule_idx, f.rule_id, f.priority, f.logic,
         coalesce(e.evidence_sensors, CAST([] AS VARCHAR[])) AS evidence_sensors,
         coalesce(e.evidence_values, CAST([] AS DOUBLE[])) AS evidence_values
  FROM corr_fired f LEFT JOIN corr_evidence e USING (spacecraft_id, ts, rule_idx)
),
all_alarms AS (
  SELECT spacecraft_id, ts, 'base' AS kind, 0 AS k, rule_idx, rule_id, priority, reading_id,
         [sensor_id] AS sensors, [value] AS "values" FROM base
  UNION ALL
  SELECT spacecraft_id, ts, 'correlation', 1, rule_idx, rule_id, priority, CAST(NULL AS BIGINT),
         evidence_sensors, evidence_values FROM corr
),
ordered AS (
  SELECT spacecraft_id, ts,
         row_number() OVER (PARTITION BY spacecraft_id, ts ORDER BY
           CASE priority WHEN 'HIGH' THEN 0 WHEN 'MEDIUM' THEN 1 ELSE 2 END, rule_id, k, reading_id, rule_idx) AS alarm_rank,
         kind, rule_idx, rule_id, priority, reading_id, sensors, "values"
  FROM all_alarms
),
frame_list AS (
  SELECT spacecraft_id, ts, count(*) AS n_readings,
         list(sensor_id ORDER BY reading_id) AS sensor_ids, list(value ORDER BY reading_id) AS "values",
         list(NOT known ORDER BY reading_id) AS unknown
  FROM resolved GROUP BY spacecraft_id, ts
),
status AS (
  SELECT f.spacecraft_id, f.ts, f.n_readings,
         coalesce((SELECT count(*) FROM base b WHERE b.spacecraft_id = f.spacecraft_id AND b.ts = f.ts), 0) AS base_alarms,
         coalesce((SELECT count(*) FROM corr c WHERE c.spacecraft_id = f.spacecraft_id AND c.ts = f.ts), 0) AS correlation_alarms
  FROM frame_list f
)"""

_ALL = CLEAN_CTE + "," + CATALOG_CTE + "," + RULES_CTE + "," + SERIES_CTE
_ALL_FRAMES = _ALL + "," + FRAMES_CTE

CLEAN_READINGS_SQL = "WITH" + CLEAN_CTE + "\nSELECT * FROM clean"

REPEATED_DELIVERIES_SQL = """
SELECT reading_id, any_value(spacecraft_id) AS spacecraft_id, count(*) AS deliveries
FROM sensor_readings GROUP BY reading_id HAVING count(*) > 1
"""

RESOLVE_SENSORS_SQL = "WITH" + _ALL + "\nSELECT * FROM resolved"

UNKNOWN_SENSOR_REPORT_SQL = "WITH" + _ALL + """
SELECT spacecraft_id, sensor_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM resolved WHERE NOT known GROUP BY spacecraft_id, sensor_id
"""

CATALOG_COVERAGE_SQL = "WITH" + _ALL + """
SELECT k.spacecraft_id, k.sensor_id, count(c.reading_id) AS readings, min(c.ts) AS first_ts, max(c.ts) AS last_ts
FROM catalog k LEFT JOIN clean c USING (spacecraft_id, sensor_id)
GROUP BY k.spacecraft_id, k.sensor_id
"""

SENSOR_TIMELINE_SQL = "WITH" + _ALL + "\nSELECT * FROM timeline"

BIND_RULES_SQL = "WITH" + _ALL + """
SELECT reading_id, spacecraft_id, sensor_id, ts, value, rule_idx, rule_id, type, op, threshold, consecutive, priority
FROM bound
"""

THRESHOLD_ALARMS_SQL = "WITH" + _ALL + """
SELECT spacecraft_id, ts, reading_id, sensor_id, value, rule_idx, rule_id, priority
FROM base WHERE rule_type = 'threshold'
"""

STEP_ALARMS_SQL = "WITH" + _ALL + """
SELECT spacecraft_id, ts, reading_id, sensor_id, value, rule_idx, rule_id, priority
FROM base WHERE rule_type = 'step_diff'
"""

PERSISTENCE_ALARMS_SQL = "WITH" + _ALL + """
SELECT spacecraft_id, ts, reading_id, sensor_id, value, rule_idx, rule_id, priority, streak
FROM base WHERE rule_type = 'stateful'
"""

BASE_ALARMS_SQL = "WITH" + _ALL + """
SELECT spacecraft_id, ts, reading_id, sensor_id, value, rule_idx, rule_id, priority, rule_type FROM base
"""

FRAME_SNAPSHOTS_SQL = "WITH" + _ALL_FRAMES + """
SELECT spacecraft_id, ts, n_readings, sensor_ids, "values" FROM frame_list
"""

FRAME_STATUS_SQL = "WITH" + _ALL_FRAMES + """
SELECT *, CASE WHEN base_alarms > 0 THEN 'ANOMALOUS' ELSE 'NOMINAL' END AS status FROM status
"""

CORRELATION_AND_SQL = "WITH" + _ALL_FRAMES + """
SELECT spacecraft_id, ts, rule_idx, rule_id, priority FROM corr WHERE logic = 'AND'
"""

CORRELATION_OR_SQL = "WITH" + _ALL_FRAMES + """
SELECT spacecraft_id, ts, rule_idx, rule_id, priority FROM corr WHERE logic = 'OR'
"""

CORRELATION_EVIDENCE_SQL = "WITH" + _ALL_FRAMES + """
SELECT spacecraft_id, ts, rule_idx, evidence_sensors, evidence_values FROM corr
"""

CORRELATION_ALARMS_SQL = "WITH" + _ALL_FRAMES + "\nSELECT * FROM corr"

ORDERED_ALARMS_SQL = "WITH" + _ALL_FRAMES + "\nSELECT * FROM ordered"

FRAME_COUNTS_SQL = "WITH" + _ALL_FRAMES + """
SELECT spacecraft_id, count(*) AS frames, count(*) FILTER (WHERE base_alarms = 0) AS nominal_frames,
       count(*) FILTER (WHERE base_alarms > 0) AS anomalous_frames,
       sum(base_alarms + correlation_alarms) AS alarms
FROM status GROUP BY spacecraft_id
"""

ANOMALOUS_FRAMES_SQL = "WITH" + _ALL_FRAMES + """
SELECT s.spacecraft_id, s.ts, s.n_readings, s.base_alarms + s.correlation_alarms AS alarms,
       (SELECT CASE min(CASE priority WHEN 'HIGH' THEN 0 WHEN 'MEDIUM' THEN 1 ELSE 2 END)
               WHEN 0 THEN 'HIGH' WHEN 1 THEN 'MEDIUM' ELSE 'LOW' END
        FROM ordered o WHERE o.spacecraft_id = s.spacecraft_id AND o.ts = s.ts) AS top_priority,
       (SELECT list_sort(list(DISTINCT rule_id)) FROM ordered o
        WHERE o.spacecraft_id = s.spacecraft_id AND o.ts = s.ts) AS rule_ids
FROM status s WHERE s.base_alarms > 0
"""

NOMINAL_SNAPSHOTS_SQL = "WITH" + _ALL_FRAMES + """
SELECT f.spacecraft_id, f.ts, f.n_readings, f.sensor_ids, f."values", f.unknown
FROM frame_list f JOIN status s USING (spacecraft_id, ts) WHERE s.base_alarms = 0
"""

FRAME_COMPLETENESS_SQL = "WITH" + _ALL_FRAMES + """,
known_in_frame AS (
  SELECT spacecraft_id, ts, list(DISTINCT sensor_id) FILTER (WHERE known) AS present,
         count(*) FILTER (WHERE NOT known) AS unknown_readings,
         count(*) FILTER (WHERE known) - count(DISTINCT sensor_id) FILTER (WHERE known) AS repeated_readings
  FROM resolved GROUP BY spacecraft_id, ts
),
catalog_ids AS (SELECT spacecraft_id, list(sensor_id) AS ids FROM catalog GROUP BY spacecraft_id)
SELECT f.spacecraft_id, f.ts, CAST(coalesce(len(c.ids), 0) AS BIGINT) AS catalog_sensors,
       CAST(len(coalesce(f.present, [])) AS BIGINT) AS present_sensors,
       list_sort(list_filter(coalesce(c.ids, CAST([] AS VARCHAR[])), lambda x: NOT list_contains(coalesce(f.present, []), x))) AS missing_sensors,
       f.unknown_readings, f.repeated_readings
FROM known_in_frame f LEFT JOIN catalog_ids c USING (spacecraft_id)
"""

MONITOR_SQL = "WITH" + _ALL_FRAMES + """,
alarm_lists AS (
  SELECT spacecraft_id, ts, list(rule_id ORDER BY alarm_rank) AS alarm_rule_ids,
         list(priority ORDER BY alarm_rank) AS alarm_priorities
  FROM ordered GROUP BY spacecraft_id, ts
)
SELECT f.spacecraft_id, f.ts,
       CASE WHEN s.base_alarms > 0 THEN 'ANOMALOUS' ELSE 'NOMINAL' END AS status,
       CASE WHEN s.base_alarms > 0 THEN CAST([] AS VARCHAR[]) ELSE f.sensor_ids END AS sensor_ids,
       CASE WHEN s.base_alarms > 0 THEN CAST([] AS DOUBLE[]) ELSE f."values" END AS "values",
       coalesce(a.alarm_rule_ids, CAST([] AS VARCHAR[])) AS alarm_rule_ids,
       coalesce(a.alarm_priorities, CAST([] AS VARCHAR[])) AS alarm_priorities
FROM frame_list f JOIN status s USING (spacecraft_id, ts) LEFT JOIN alarm_lists a USING (spacecraft_id, ts)
"""

ALARM_COUNTS_BY_RULE_SQL = "WITH" + _ALL_FRAMES + """,
counts AS (
  SELECT spacecraft_id, rule_idx, count(*) AS n FROM base GROUP BY ALL
  UNION ALL SELECT spacecraft_id, rule_idx, count(*) FROM corr GROUP BY ALL
)
SELECT r.spacecraft_id, r.rule_idx, r.rule_id, r.type, coalesce(c.n, 0) AS alarms
FROM rules r LEFT JOIN counts c USING (spacecraft_id, rule_idx)
"""

ALARM_COUNTS_HOURLY_SQL = "WITH" + _ALL_FRAMES + """
SELECT spacecraft_id, date_trunc('hour', ts) AS hour_start, priority, count(*) AS alarms, count(DISTINCT ts) AS frames
FROM ordered GROUP BY ALL
"""

NOISIEST_SENSORS_SQL = "WITH" + _ALL + """,
per_sensor AS (
  SELECT spacecraft_id, sensor_id, count(*) AS alarms, count(DISTINCT rule_idx) AS rules FROM base GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY spacecraft_id ORDER BY alarms DESC, sensor_id) AS INTEGER) AS rank
  FROM per_sensor
)
SELECT spacecraft_id, rank, sensor_id, alarms, rules FROM ranked WHERE rank <= 5
"""

ALARM_EPISODES_SQL = "WITH" + _ALL + """,
marked AS (
  SELECT s.*, (s.type = 'threshold' AND s.breach)
     OR (s.type = 'step_diff' AND s.prev_value IS NOT NULL AND """ + _cmp("(s.value - s.prev_value)", "s.op", "s.threshold") + """)
     OR (s.type = 'stateful' AND s.breach AND s.streak >= s.consecutive) AS fired
  FROM streaked s
),
islands AS (
  SELECT *, rn - row_number() OVER (PARTITION BY spacecraft_id, sensor_id, rule_idx ORDER BY rn) AS island
  FROM marked WHERE fired
)
SELECT spacecraft_id, rule_idx, sensor_id,
       row_number() OVER (PARTITION BY spacecraft_id, rule_idx, sensor_id ORDER BY min(rn)) AS episode_no,
       any_value(rule_id) AS rule_id, arg_min(ts, rn) AS start_ts, arg_max(ts, rn) AS end_ts,
       arg_min(reading_id, rn) AS first_reading_id, count(*) AS alarms,
       CASE WHEN bool_or(isnan(value)) THEN CAST('nan' AS DOUBLE) ELSE max(value) END AS peak_value
FROM islands GROUP BY spacecraft_id, rule_idx, sensor_id, island
"""

FIRST_ALARM_PER_RULE_SQL = "WITH" + _ALL + """
SELECT spacecraft_id, rule_idx, rule_id, ts AS first_ts, reading_id, sensor_id, value FROM base
QUALIFY row_number() OVER (PARTITION BY spacecraft_id, rule_idx ORDER BY ts, reading_id) = 1
"""

SENSOR_SILENCE_SQL = "WITH" + _ALL + """,
gaps AS (
  SELECT spacecraft_id, sensor_id, lag(ts) OVER (PARTITION BY spacecraft_id, sensor_id ORDER BY ts, reading_id) AS gap_start,
         ts AS gap_end
  FROM timeline
)
SELECT spacecraft_id, sensor_id, gap_start, gap_end, epoch_us(gap_end - gap_start) / 1e6 AS gap_seconds
FROM gaps WHERE gap_start IS NOT NULL AND epoch_us(gap_end - gap_start) > 3600000000
"""

SENSOR_DAILY_STATS_SQL = "WITH" + CLEAN_CTE + """
SELECT spacecraft_id, sensor_id, CAST(ts AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE isnan(value)) AS nan_values,
       count(*) FILTER (WHERE isinf(value)) AS inf_values,
       min(value) FILTER (WHERE isfinite(value)) AS min_value,
       max(value) FILTER (WHERE isfinite(value)) AS max_value,
       avg(value) FILTER (WHERE isfinite(value)) AS mean_value
FROM clean GROUP BY ALL
"""

RULE_HIT_RATE_SQL = "WITH" + _ALL + """,
judged AS (SELECT spacecraft_id, rule_idx, count(*) AS evaluated FROM bound GROUP BY ALL),
hits AS (SELECT spacecraft_id, rule_idx, count(*) AS alarms FROM base GROUP BY ALL)
SELECT r.spacecraft_id, r.rule_idx, r.rule_id, coalesce(j.evaluated, 0) AS evaluated, coalesce(h.alarms, 0) AS alarms,
       CASE WHEN coalesce(j.evaluated, 0) > 0 THEN coalesce(h.alarms, 0) / j.evaluated END AS hit_rate
FROM rules r LEFT JOIN judged j USING (spacecraft_id, rule_idx) LEFT JOIN hits h USING (spacecraft_id, rule_idx)
WHERE r.type IN ('threshold', 'step_diff', 'stateful')
"""

FLEET_HEALTH_DAILY_SQL = "WITH" + _ALL_FRAMES + """,
by_day AS (
  SELECT spacecraft_id, CAST(ts AS DATE) AS day, count(*) AS frames,
         count(*) FILTER (WHERE base_alarms > 0) AS anomalous_frames
  FROM status GROUP BY ALL
),
alarms_by_day AS (
  SELECT spacecraft_id, CAST(ts AS DATE) AS day,
         count(*) FILTER (WHERE priority = 'HIGH') AS high_alarms,
         count(*) FILTER (WHERE priority = 'MEDIUM') AS medium_alarms,
         count(*) FILTER (WHERE priority = 'LOW') AS low_alarms
  FROM ordered GROUP BY ALL
)
SELECT d.spacecraft_id, d.day, d.frames, d.anomalous_frames,
       coalesce(a.high_alarms, 0) AS high_alarms, coalesce(a.medium_alarms, 0) AS medium_alarms,
       coalesce(a.low_alarms, 0) AS low_alarms
FROM by_day d LEFT JOIN alarms_by_day a USING (spacecraft_id, day)
"""

SENSOR_STATE_SQL = "WITH" + _ALL + """,
last_reading AS (
  SELECT spacecraft_id, sensor_id, count(*) AS readings, arg_max(ts, rn) AS last_ts, arg_max(value, rn) AS last_value
  FROM timeline GROUP BY ALL
),
last_streak AS (
  SELECT spacecraft_id, sensor_id, rule_idx, arg_max(streak, rn) AS streak
  FROM streaked WHERE type = 'stateful' GROUP BY ALL
),
streak_lists AS (
  SELECT spacecraft_id, sensor_id, list(rule_idx ORDER BY rule_idx) AS rule_idxs,
         list(CAST(streak AS BIGINT) ORDER BY rule_idx) AS streaks
  FROM last_streak GROUP BY ALL
)
SELECT l.spacecraft_id, l.sensor_id, l.readings, l.last_ts, l.last_value,
       coalesce(s.rule_idxs, CAST([] AS INTEGER[])) AS rule_idxs, coalesce(s.streaks, CAST([] AS BIGINT[])) AS streaks
FROM last_reading l LEFT JOIN streak_lists s USING (spacecraft_id, sensor_id)
"""

LATE_READINGS_SQL = "WITH" + CLEAN_CTE + """,
scored AS (
  SELECT *, epoch_us(received_at - ts) / 1e6 AS delay,
         max(ts) OVER (PARTITION BY spacecraft_id, sensor_id ORDER BY reading_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_ts_before
  FROM clean
)
SELECT spacecraft_id, count(*) AS readings, count(*) FILTER (WHERE delay > 600) AS late_readings,
       max(delay) AS max_delay_seconds, count(*) FILTER (WHERE ts < max_ts_before) AS out_of_order
FROM scored GROUP BY spacecraft_id
"""
