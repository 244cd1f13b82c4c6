"""Merging late readings into a stored alarm table, resuming file runs, comparing rule sets."""

from __future__ import annotations

import pytest
from compare import assert_same, duck_rows, spark_rows
from folders import data_dir
from pyspark.sql import functions as F

from orbitguard.plans import diff_jobs, file_jobs, file_sql, merge_jobs, resume, table_jobs
from orbitguard.plans.file_run import FileRun
from orbitguard.sources import rules as ru
from orbitguard.sources.tables import load


def test_merged_alarm_table_equals_full_evaluation(spark):
    folder = data_dir("sf0.001")
    got = merge_jobs.alarm_table_merge(spark, folder)
    assert_same(spark_rows(got), spark_rows(table_jobs.base_alarms(spark, folder)), "merged table")


def test_second_merge_changes_nothing(spark, tmp_path):
    from pyspark.sql import functions as F

    folder = data_dir("odd")
    readings = load(spark, folder, "sensor_readings")
    cut = F.to_timestamp(F.lit("2026-03-04T00:00:00Z"))
    path = str(tmp_path / "table")
    merge_jobs.build_alarm_table(spark, readings.where(F.col("received_at") <= cut), folder, path)
    changed = readings.where(F.col("received_at") > cut)
    first = merge_jobs.merge_alarm_table(spark, readings, changed, folder, path, str(tmp_path / "m1")).collect()[0]
    again = merge_jobs.merge_alarm_table(spark, readings, changed, folder, path, str(tmp_path / "m2")).collect()[0]
    assert first["inserted"] + first["updated"] + first["deleted"] > 0
    assert (again["inserted"], again["updated"], again["deleted"]) == (0, 0, 0)
    got = merge_jobs.read_alarm_table(spark, path).select(*merge_jobs.TABLE_COLUMNS)
    assert_same(spark_rows(got), spark_rows(table_jobs.base_alarms(spark, folder)), "merged odd table")


@pytest.mark.parametrize("stop,batch_size", [(None, 1000), (1, 1000), (700, 40)])
def test_resumed_batch_audit_equals_one_run(spark, stop, batch_size):
    folder = data_dir("sf0.001")
    want = duck_rows(file_sql.BATCH_AUDIT_SQL, folder) if batch_size == 1000 else spark_rows(file_jobs.batch_audit(spark, folder, batch_size))
    assert_same(spark_rows(resume.resumed_batch_audit(spark, folder, stop, batch_size)), want, "resumed audit")


def test_resumed_file_run_equals_one_run(spark):
    folder = data_dir("odd")
    assert_same(spark_rows(resume.resume_file_run(spark, folder)),
                spark_rows(file_jobs.file_monitor_run(spark, folder)), "resumed logs")


def test_rule_set_compared_with_itself_has_no_changes(spark):
    folder = data_dir("sf0.001")
    rules = ru.rule_catalog(load(spark, folder, "rule_files"))
    rows = diff_jobs.rule_set_diff(spark, folder, rules, rules).collect()
    assert rows and all(r["added"] == 0 and r["removed"] == 0 for r in rows)
    assert all(r["current_alarms"] == r["revised_alarms"] for r in rows)


def test_rule_set_diff_compares_correlations_and_keeps_equal_ids_apart(spark):
    folder = data_dir("sf0.001")
    rules = ru.rule_catalog(load(spark, folder, "rule_files"))
    # The revised set has every rule twice, and its correlations ask for one condition where they asked for all.
    again = rules.withColumn("rule_idx", F.col("rule_idx") + 1_000_000)
    revised = rules.unionByName(again).withColumn("logic", F.when(F.col("logic") == "AND", "OR").otherwise(F.col("logic")))
    rows = diff_jobs.rule_set_diff(spark, folder, rules, revised).collect()
    assert all(r["revised_alarms"] - r["current_alarms"] == r["added"] - r["removed"] for r in rows)
    base = [r for r in rows if r["rule_type"] != "correlation"]
    assert all(r["added"] == 0 or r["current_alarms"] == 0 for r in base) and all(r["removed"] == 0 for r in rows)
    assert sum(r["added"] for r in base) == sum(r["current_alarms"] for r in base) > 0
    changed = [r for r in rows if r["rule_type"] == "correlation" and r["rule_copy"] == 1]
    assert sum(r["added"] for r in changed) > 0


def test_a_stopped_run_numbers_its_readings_once(spark, tmp_path, monkeypatch):
    stored, state_of = [], resume.series_state

    def watched(timeline, *args):
        stored.append(timeline.storageLevel.useMemory)
        return state_of(timeline, *args)

    monkeypatch.setattr(resume, "series_state", watched)
    run = FileRun(spark, data_dir("sf0.001"))
    resume.run_part(spark, run.lines.where("line_no < 50"), run.catalog, run.rules, str(tmp_path), final=False)
    assert stored == [True]
