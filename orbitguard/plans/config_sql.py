"""Reference SQL for the configuration jobs, in DuckDB's dialect.

Self-contained queries over ``sensor_yaml_lines`` and ``rule_files`` that the
tests compare with the configuration jobs.
"""

from __future__ import annotations

from orbitguard.plans.table_sql import CATALOG_CTE, RULES_CTE

_CONFIG = "WITH" + CATALOG_CTE + "," + RULES_CTE

SENSOR_CATALOG_SQL = _CONFIG + "\nSELECT spacecraft_id, sensor_id, ordinal, line_no FROM catalog"

CATALOG_DUPLICATES_SQL = _CONFIG + """
SELECT spacecraft_id, sensor_id, count(*) AS listings, list(line_no ORDER BY line_no) AS line_nos
FROM id_lines WHERE sensor_id <> '' GROUP BY ALL HAVING count(*) >= 2
"""

RULE_CATALOG_SQL = _CONFIG + "\nSELECT * FROM rules"

RULE_FILE_ERRORS_SQL = _CONFIG + """,
element_errors AS (
  SELECT file_id, arg_min(element_error, rule_idx) AS error, min(rule_idx) AS element_index
  FROM rule_checked WHERE element_error IS NOT NULL GROUP BY file_id
)
SELECT d.file_id, d.spacecraft_id, d.file_name, coalesce(d.file_error, e.error) AS error,
       CASE WHEN d.file_error IS NULL THEN e.element_index END AS element_index
FROM rule_docs d LEFT JOIN element_errors e USING (file_id)
WHERE d.file_error IS NOT NULL OR e.error IS NOT NULL
"""

DUPLICATE_RULE_IDS_SQL = _CONFIG + """
SELECT spacecraft_id, rule_id, count(*) AS copies, list(rule_idx ORDER BY rule_idx) AS rule_idxs
FROM rules GROUP BY ALL HAVING count(*) >= 2
"""

DEAD_CTE = """,
base_rules AS (
  SELECT r.*, k.sensor_id IS NOT NULL AS catalogued
  FROM rules r LEFT JOIN catalog k USING (spacecraft_id, sensor_id)
  WHERE r.type <> 'correlation'
),
live_ids AS (SELECT DISTINCT spacecraft_id, rule_id FROM base_rules WHERE catalogued),
corr AS (
  SELECT r.spacecraft_id, r.rule_idx, r.rule_id, r.logic, r.conditions,
         (SELECT count(*) FROM unnest(r.conditions) AS u(c)
          WHERE c NOT IN (SELECT l.rule_id FROM live_ids l WHERE l.spacecraft_id = r.spacecraft_id)) AS unreachable
  FROM rules r WHERE r.type = 'correlation'
),
dead AS (
  SELECT spacecraft_id, rule_idx, rule_id, 'uncatalogued_sensor' AS reason FROM base_rules WHERE NOT catalogued
  UNION ALL
  SELECT spacecraft_id, rule_idx, rule_id,
         CASE WHEN logic NOT IN ('AND', 'OR') THEN 'bad_logic'
              WHEN logic = 'OR' AND len(conditions) = 0 THEN 'empty_or'
              ELSE 'unreachable_condition' END
  FROM corr
  WHERE logic NOT IN ('AND', 'OR')
     OR (logic = 'OR' AND (len(conditions) = 0 OR unreachable = len(conditions)))
     OR (logic = 'AND' AND unreachable > 0)
)"""

DEAD_RULES_SQL = _CONFIG + DEAD_CTE + "\nSELECT * FROM dead"

SENSOR_RULE_COVERAGE_SQL = _CONFIG + """
SELECT k.spacecraft_id, k.sensor_id,
       count(r.rule_idx) FILTER (WHERE r.type = 'threshold') AS threshold_rules,
       count(r.rule_idx) FILTER (WHERE r.type = 'step_diff') AS step_rules,
       count(r.rule_idx) FILTER (WHERE r.type = 'stateful') AS persistence_rules,
       count(r.rule_idx) FILTER (WHERE r.type IN ('threshold', 'step_diff', 'stateful')) AS total_rules
FROM catalog k LEFT JOIN rules r USING (spacecraft_id, sensor_id)
GROUP BY k.spacecraft_id, k.sensor_id
"""

FLEET_CONFIG_LOAD_SQL = _CONFIG + DEAD_CTE + """,
crafts AS (SELECT spacecraft_id FROM sensor_yaml_lines UNION SELECT spacecraft_id FROM rule_files)
SELECT c.spacecraft_id,
       (SELECT count(*) FROM catalog k WHERE k.spacecraft_id = c.spacecraft_id) AS sensors,
       (SELECT count(*) FROM rules r WHERE r.spacecraft_id = c.spacecraft_id) AS rules,
       (SELECT count(*) FROM rules r WHERE r.spacecraft_id = c.spacecraft_id)
         - (SELECT count(*) FROM dead d WHERE d.spacecraft_id = c.spacecraft_id) AS live_rules,
       CASE WHEN EXISTS (SELECT 1 FROM rule_docs d WHERE d.spacecraft_id = c.spacecraft_id
                         AND d.file_id IN (SELECT file_id FROM bad_files)) THEN 'rejected'
            WHEN EXISTS (SELECT 1 FROM rule_files f WHERE f.spacecraft_id = c.spacecraft_id) THEN 'ok'
            ELSE 'missing' END AS rule_file_status
FROM crafts c
"""
