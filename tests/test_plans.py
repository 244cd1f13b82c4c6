"""Plan checks: rule evaluation stays in the JVM and no window spans a whole table."""

from __future__ import annotations

import re
from folders import data_dir

from orbitguard.operators import monitoring, series, tasks
from orbitguard.plans import diff_jobs, table_run
from orbitguard.plans.file_run import FileRun
from orbitguard.plans.table_run import TableRun

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_evaluation_has_no_python_and_no_global_window(spark):
    run = TableRun(spark, data_dir("sf0.001"))
    frun = FileRun(spark, data_dir("sf0.001"))
    for df in (run.judged, run.frames, frun.judged, frun.frames):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)
        # A window line reads "Window [functions], [partition keys], [order]"; the keys must not be empty.
        for line in plan.splitlines():
            if re.search(r"\bWindow \[", line):
                assert "], [], [" not in line, line


def test_readings_are_stored_once_before_rules_are_judged(spark, monkeypatch):
    stored, plain = [], table_run.kept
    monkeypatch.setattr(table_run, "kept", lambda df, name: stored.append((name, df.columns)) or plain(df, name))
    TableRun(spark, data_dir("sf0.001")).timeline
    assert [name for name, _ in stored] == ["catalog", "timeline"]
    assert "received_at" not in stored[-1][1]


def test_two_rule_sets_share_the_numbered_readings(spark, monkeypatch):
    numbered, plain = [], monitoring.sensor_timeline
    monkeypatch.setattr(monitoring, "sensor_timeline", lambda *args, **options: numbered.append(args) or plain(*args, **options))
    folder = data_dir("sf0.001")
    rules = TableRun(spark, folder).rules
    assert diff_jobs.rule_set_diff(spark, folder, rules, rules.where("type != 'stateful'")).count()
    assert len(numbered) == 1


def test_only_persistence_rules_are_sorted_and_keep_a_state(spark):
    timeline = spark.createDataFrame(
        [("SC1", "A", 0, n, float(n), n, float(n - 1)) for n in range(1, 5)],
        "spacecraft_id string, sensor_id string, _chunk int, reading_id long, value double, rn long, prev_value double",
    )
    rules = spark.createDataFrame(
        [(0, "R1", "threshold", ">", 2.0, 1), (1, "R2", "stateful", ">", 1.0, 2), (2, "R3", "step_diff", ">", 0.5, 1)],
        "rule_idx int, rule_id string, type string, op string, threshold double, consecutive int",
    )
    pairs = timeline.crossJoin(rules)
    key = ["spacecraft_id", "sensor_id"]
    judged = series.evaluate_base_rules(pairs, key, ["reading_id"])
    assert {(r.rule_id, r.reading_id) for r in judged.where("fired").collect()} == {
        ("R1", 3), ("R1", 4), ("R2", 3), ("R2", 4), ("R3", 1), ("R3", 2), ("R3", 3), ("R3", 4)}
    assert "Union" in _plan(judged)
    assert [(r.rule_idx, r.last_calm) for r in series.rule_state(pairs, key).collect()] == [(1, 1)]
