"""Every table job against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from compare import assert_same, duck_rows, spark_rows
from folders import data_dir

from orbitguard.plans import table_jobs, table_sql

CASES = [
    ("clean_readings", table_sql.CLEAN_READINGS_SQL),
    ("repeated_deliveries", table_sql.REPEATED_DELIVERIES_SQL),
    ("late_readings", table_sql.LATE_READINGS_SQL),
    ("resolve_sensors", table_sql.RESOLVE_SENSORS_SQL),
    ("unknown_sensor_report", table_sql.UNKNOWN_SENSOR_REPORT_SQL),
    ("catalog_coverage", table_sql.CATALOG_COVERAGE_SQL),
    ("sensor_timeline", table_sql.SENSOR_TIMELINE_SQL),
    ("bind_rules", table_sql.BIND_RULES_SQL),
    ("threshold_alarms", table_sql.THRESHOLD_ALARMS_SQL),
    ("step_alarms", table_sql.STEP_ALARMS_SQL),
    ("persistence_alarms", table_sql.PERSISTENCE_ALARMS_SQL),
    ("base_alarms", table_sql.BASE_ALARMS_SQL),
    ("sensor_state", table_sql.SENSOR_STATE_SQL),
    ("frame_snapshots", table_sql.FRAME_SNAPSHOTS_SQL),
    ("frame_status", table_sql.FRAME_STATUS_SQL),
    ("correlation_and", table_sql.CORRELATION_AND_SQL),
    ("correlation_or", table_sql.CORRELATION_OR_SQL),
    ("correlation_evidence", table_sql.CORRELATION_EVIDENCE_SQL),
    ("correlation_alarms", table_sql.CORRELATION_ALARMS_SQL),
    ("ordered_alarms", table_sql.ORDERED_ALARMS_SQL),
    ("frame_counts", table_sql.FRAME_COUNTS_SQL),
    ("anomalous_frames", table_sql.ANOMALOUS_FRAMES_SQL),
    ("nominal_snapshots", table_sql.NOMINAL_SNAPSHOTS_SQL),
    ("frame_completeness", table_sql.FRAME_COMPLETENESS_SQL),
    ("monitor", table_sql.MONITOR_SQL),
    ("alarm_counts_by_rule", table_sql.ALARM_COUNTS_BY_RULE_SQL),
    ("alarm_counts_hourly", table_sql.ALARM_COUNTS_HOURLY_SQL),
    ("noisiest_sensors", table_sql.NOISIEST_SENSORS_SQL),
    ("alarm_episodes", table_sql.ALARM_EPISODES_SQL),
    ("first_alarm_per_rule", table_sql.FIRST_ALARM_PER_RULE_SQL),
    ("sensor_silence", table_sql.SENSOR_SILENCE_SQL),
    ("sensor_daily_stats", table_sql.SENSOR_DAILY_STATS_SQL),
    ("rule_hit_rate", table_sql.RULE_HIT_RATE_SQL),
    ("fleet_health_daily", table_sql.FLEET_HEALTH_DAILY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_table_job_matches_reference_sql(spark, folder, name, sql):
    path = data_dir(folder)
    got = spark_rows(getattr(table_jobs, name)(spark, path))
    assert_same(got, duck_rows(sql, path), f"{name}@{folder}")
