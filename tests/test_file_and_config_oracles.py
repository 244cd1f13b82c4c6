"""File-run and configuration jobs against their reference SQL, run by DuckDB."""

from __future__ import annotations

import pytest
from compare import assert_same, duck_rows, spark_rows
from folders import data_dir

from orbitguard.plans import file_jobs, file_sql

FILE_CASES = [
    ("telemetry_scan", file_sql.TELEMETRY_SCAN_SQL),
    ("wellformed_rows", file_sql.WELLFORMED_ROWS_SQL),
    ("uncorrupted_rows", file_sql.UNCORRUPTED_ROWS_SQL),
    ("typed_readings", file_sql.TYPED_READINGS_SQL),
    ("rejected_lines", file_sql.REJECTED_LINES_SQL),
    ("ingest_counts", file_sql.INGEST_COUNTS_SQL),
    ("telemetry_ingest", file_sql.TELEMETRY_INGEST_SQL),
    ("frame_runs", file_sql.FRAME_RUNS_SQL),
    ("file_alarms", file_sql.FILE_ALARMS_SQL),
    ("nominal_log", file_sql.NOMINAL_LOG_SQL),
    ("alarm_log", file_sql.ALARM_LOG_SQL),
    ("count_batches", file_sql.COUNT_BATCHES_SQL),
    ("batch_summary", file_sql.BATCH_SUMMARY_SQL),
    ("batch_audit", file_sql.BATCH_AUDIT_SQL),
    ("run_summary", file_sql.RUN_SUMMARY_SQL),
    ("file_monitor_run", file_sql.FILE_MONITOR_RUN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", FILE_CASES, ids=[c[0] for c in FILE_CASES])
def test_file_job_matches_reference_sql(spark, folder, name, sql):
    path = data_dir(folder)
    got = spark_rows(getattr(file_jobs, name)(spark, path))
    assert_same(got, duck_rows(sql, path), f"{name}@{folder}")
