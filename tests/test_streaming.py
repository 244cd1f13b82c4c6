"""Streams equal the batch jobs on the same rows, across restarts."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

import numpy as np
from compare import assert_same, spark_rows

from orbitguard.operators import tasks
from orbitguard.plans.table_jobs import monitor_table
from orbitguard.plans.table_run import ALARM_COLUMNS, TableRun
from orbitguard.streaming import jobs

READINGS = ("reading_id long, spacecraft_id string, sensor_id string, ts timestamp, value double, "
            "priority string, received_at timestamp")


def _rows(n_frames: int = 40, seed: int = 3):
    """Made-up deliveries: two spacecraft, late and redelivered readings, nulls and NaN."""
    rng = np.random.default_rng(seed)
    base = datetime.datetime(2026, 3, 2)
    rows, rid = [], 0
    for frame in range(n_frames):
        for craft in ("SC1", "SC2"):
            for sensor in ("A", "B", "X"):
                rid += 1
                value = float(rng.choice([0.0, 1.0, 3.0, 8.0, math.nan]))
                ts = base + datetime.timedelta(seconds=10 * frame)
                rows.append((rid, craft, sensor, ts, value, "LOW", ts + datetime.timedelta(seconds=1)))
    order = rng.permutation(len(rows)).tolist()
    arrived = [rows[i] for i in sorted(order[: len(rows) // 2])] + [rows[i] for i in order[len(rows) // 2:]]
    arrived += arrived[:7]  # redeliveries come later
    arrived.append((rid + 1, "SC1", None, base, 1.0, "LOW", base))
    arrived.append((rid + 2, "SC1", "A", None, 1.0, "LOW", base))
    return arrived


def _config(spark):
    catalog = spark.createDataFrame(
        [(c, s, i, i + 1) for c in ("SC1", "SC2") for i, s in enumerate(("A", "B"))],
        "spacecraft_id string, sensor_id string, ordinal int, line_no long",
    )
    rules = spark.createDataFrame(
        [
            ("SC1", 0, "R1", "threshold", "A", ">", 2.0, "HIGH", 1, "", []),
            ("SC1", 1, "R2", "step_diff", "A", "!=", 0.0, "LOW", 1, "", []),
            ("SC1", 2, "R3", "stateful", "B", ">=", 1.0, "MEDIUM", 2, "", []),
            ("SC1", 3, "C1", "correlation", "", ">", 0.0, "HIGH", 1, "OR", ["R1", "R3"]),
            ("SC2", 0, "R1", "stateful", "A", "<", 2.0, "LOW", 3, "", []),
            ("SC2", 1, "R9", "step_diff", "B", ">", 2.0, "HIGH", 1, "", []),
        ],
        "spacecraft_id string, rule_idx int, rule_id string, type string, sensor_id string, op string, "
        "threshold double, priority string, consecutive int, logic string, conditions array<string>",
    )
    return catalog, rules


def _land(spark, rows, landing, parts):
    size = math.ceil(len(rows) / parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, READINGS).coalesce(1).write.mode("append").parquet(landing)


def test_release_stream_with_tight_lateness_across_a_restart(spark, tmp_path):
    rows = _rows()
    catalog, rules = _config(spark)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    half = len(rows) // 2
    _land(spark, rows[:half], landing, 2)
    jobs.run_release(spark, landing, root, catalog, rules, lateness_seconds=30, drain=False, audit=True)
    _land(spark, rows[half:], landing, 2)
    release = jobs.run_release(spark, landing, root, catalog, rules, lateness_seconds=30, audit=True)

    # A row below the watermark is quarantined on arrival and never judged, so
    # the stream equals the batch run over the readings it accepted.
    accepted = {r[0] for r in release.result("clean").select("reading_id").collect()}
    assert release.result("quarantine").where("reason = 'late'").count() > 0
    kept = [r for r in rows if r[0] in accepted]
    batch = TableRun(spark, "unused", readings=spark.createDataFrame(kept, READINGS), rules=rules, catalog=catalog)
    cols = ["spacecraft_id", "ts", "status", "sensor_ids", "values", "alarm_rule_ids", "alarm_priorities"]
    got_monitor = release.result("monitor").select(*cols)
    assert_same(spark_rows(got_monitor), spark_rows(monitor_table(batch.frames).select(*cols)), "monitor")
    want_alarms = spark_rows(batch.alarms.select(*ALARM_COLUMNS))
    assert_same(spark_rows(release.result("alarms").select(*ALARM_COLUMNS)), want_alarms, "alarms")
    # Each frame is written once, whole.
    frames = got_monitor.groupBy("spacecraft_id", "ts").count().where("count > 1").count()
    assert frames == 0
    _check_audit_files(release, [r for r in rows if r[0] in accepted], catalog)


def test_a_release_of_more_readings_has_more_tasks(spark, tmp_path, monkeypatch):
    rows = _rows(seed=19)
    catalog, rules = _config(spark)
    batch = TableRun(spark, "unused", readings=spark.createDataFrame(rows, READINGS), rules=rules, catalog=catalog)
    want = spark_rows(batch.alarms.select(*ALARM_COLUMNS))
    monkeypatch.setattr(tasks, "TASK_ROWS", 20)
    landing = str(tmp_path / "landing")
    _land(spark, rows, landing, 1)
    release = jobs.run_release(spark, landing, str(tmp_path / "run"), catalog, rules)
    assert release.layout.tasks == 12  # 240 clean readings
    assert_same(spark_rows(release.result("alarms").select(*ALARM_COLUMNS)), want, "alarms")


def _check_audit_files(release, accepted, catalog):
    """Every accepted reading stands in exactly one audit file, under a header with the file's number and size."""
    readings = {r[0]: r for r in accepted}
    audit = release.result("audit").collect()
    assert sorted(r.reading_id for r in audit) == sorted(readings)
    known = {(r.spacecraft_id, r.sensor_id) for r in catalog.collect()}
    batches = {}
    for r in sorted(audit, key=lambda r: (r.batch_no, readings[r.reading_id][3], readings[r.reading_id][1], r.reading_id)):
        _, craft, sensor, ts, value, *_ = readings[r.reading_id]
        name = sensor if (craft, sensor) in known else "UNKNOWN"
        assert r.line == f"{ts:%Y-%m-%dT%H:%M:%S.%f}Z,{name},{value:g}"
        batches.setdefault(r.batch_no, []).append(r.line)
    assert sorted(batches) == list(range(1, len(batches) + 1)) and len(batches) > 2
    for number, lines in batches.items():
        parts = sorted(Path(release.path("audit_files"), f"batch_no={number}").glob("part-*"))
        text = "".join(part.read_text() for part in parts).splitlines()
        assert text[0] == f"# Batch {number:03} | Strategy: TIME | Size: {len(lines)} records"
        assert text[1].startswith("# Flushed at: 2") and text[2] == "timestamp,sensor_id,value" and text[3:] == lines


def test_release_stream_with_generous_lateness_equals_batch(spark, tmp_path):
    rows = _rows(seed=5)
    catalog, rules = _config(spark)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    _land(spark, rows, landing, 3)
    release = jobs.run_release(spark, landing, root, catalog, rules)
    batch = TableRun(spark, "unused", readings=spark.createDataFrame(rows, READINGS), rules=rules, catalog=catalog)
    cols = ["spacecraft_id", "ts", "status", "sensor_ids", "values", "alarm_rule_ids", "alarm_priorities"]
    assert_same(spark_rows(release.result("monitor").select(*cols)),
                spark_rows(monitor_table(batch.frames).select(*cols)), "monitor")
    assert_same(spark_rows(release.result("alarms").select(*ALARM_COLUMNS, "streak")),
                spark_rows(batch.alarms.select(*ALARM_COLUMNS, "streak")), "alarms")
    quarantine = {r["reason"] for r in release.result("quarantine").collect()}
    assert quarantine == {"null_sensor", "null_ts"}


def test_small_lateness_quarantines_late_rows(spark, tmp_path):
    base = datetime.datetime(2026, 3, 2)
    first = [(i, "SC1", "A", base + datetime.timedelta(hours=i), 1.0, "LOW", base) for i in range(1, 6)]
    late = [(10, "SC1", "A", base, 9.0, "LOW", base)]
    catalog, rules = _config(spark)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    _land(spark, first, landing, 1)
    _land(spark, late, landing, 1)
    release = jobs.run_release(spark, landing, root, catalog, rules, lateness_seconds=60)
    assert [r["reading_id"] for r in release.result("quarantine").collect()] == [10]
    assert release.result("monitor").count() == 5


def test_threshold_and_dedup_streams(spark, tmp_path):
    rows = _rows(seed=9)
    catalog, rules = _config(spark)
    landing = str(tmp_path / "landing")
    _land(spark, rows, landing, 3)
    out = jobs.run_threshold_stream(spark, landing, str(tmp_path / "t"), catalog, rules)
    batch = TableRun(spark, "unused", readings=spark.createDataFrame(rows, READINGS), rules=rules, catalog=catalog)
    want = batch.alarms.where("type = 'threshold'").select(*ALARM_COLUMNS)
    assert_same(spark_rows(jobs.appended_rows(spark, out).select(*ALARM_COLUMNS)), spark_rows(want), "threshold")
    paths = jobs.run_dedup_stream(spark, landing, str(tmp_path / "d"))
    clean = jobs.appended_rows(spark, paths["clean"])
    assert_same(spark_rows(clean), spark_rows(batch.clean), "clean")
    assert os.path.isdir(paths["quarantine"])


def test_larger_micro_batches_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    rows = _rows(seed=17)
    landing, path = str(tmp_path / "landing"), str(tmp_path / "clean")
    _land(spark, rows, landing, 2)
    whole = {r.reading_id for r in spark.read.parquet(landing).collect()}
    monkeypatch.setattr(tasks, "TASK_ROWS", 5)
    dealt_to, append = [], jobs._append

    def watched(fresh, *args):
        dealt_to.append(fresh.rdd.getNumPartitions())
        append(fresh, *args)

    monkeypatch.setattr(jobs, "_append", watched)
    batches = [spark.read.parquet(f) for f in sorted(spark.read.parquet(landing).inputFiles())]
    sizes = [batch.count() for batch in batches]
    for k, batch in enumerate(batches):
        jobs._append_new(batch, path, k)
    assert dealt_to[0] == -(-sizes[0] // 5) and dealt_to[-1] > dealt_to[0]
    found = [r.reading_id for r in jobs.appended_rows(spark, path).collect()]
    assert len(found) == len(whole) and set(found) == whole


def test_streams_can_go_on_after_a_drain(spark, tmp_path):
    rows = _rows(seed=11)
    catalog, rules = _config(spark)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    half = len(rows) // 2
    _land(spark, rows[:half], landing, 1)
    jobs.run_release(spark, landing, root, catalog, rules)
    _land(spark, rows[half:], landing, 1)
    batch = TableRun(spark, "unused", readings=spark.createDataFrame(rows, READINGS), rules=rules, catalog=catalog)
    want = spark_rows(batch.alarms.select(*ALARM_COLUMNS))
    frames = batch.frames.count()
    for _ in range(2):  # the second of these calls finds nothing new
        release = jobs.run_release(spark, landing, root, catalog, rules)
        assert release.result("monitor").count() == frames
        assert_same(spark_rows(release.result("alarms").select(*ALARM_COLUMNS)), want, "alarms")


def test_readings_that_arrive_weeks_late_are_kept(spark, tmp_path):
    start = datetime.datetime(2026, 3, 2)
    old = start - datetime.timedelta(days=60)
    landing = str(tmp_path / "landing")
    _land(spark, [(1, "SC1", "A", start, 5.0, "LOW", start)], landing, 1)
    _land(spark, [(2, "SC1", "A", start, 1.0, "LOW", start)], landing, 1)
    _land(spark, [(3, "SC1", "A", old, 5.0, "LOW", old), (1, "SC1", "A", start, 5.0, "LOW", start)], landing, 1)
    paths = jobs.run_dedup_stream(spark, landing, str(tmp_path / "d"))
    assert sorted(r.reading_id for r in jobs.appended_rows(spark, paths["clean"]).collect()) == [1, 2, 3]
    assert jobs.appended_rows(spark, paths["quarantine"]).count() == 0
    out = jobs.run_threshold_stream(spark, landing, str(tmp_path / "t"), *_config(spark))
    assert sorted(r.reading_id for r in jobs.appended_rows(spark, out).collect()) == [1, 3]


def test_a_later_run_sees_readings_that_landed_since(spark, tmp_path):
    rows = _rows(seed=13)
    catalog, rules = _config(spark)
    landing = str(tmp_path / "landing")
    _land(spark, rows[: len(rows) // 2], landing, 1)
    TableRun(spark, "unused", readings=spark.read.parquet(landing), rules=rules, catalog=catalog).alarms.count()
    _land(spark, rows[len(rows) // 2 :], landing, 1)
    again = TableRun(spark, "unused", readings=spark.read.parquet(landing), rules=rules, catalog=catalog)
    whole = TableRun(spark, "unused", readings=spark.createDataFrame(rows, READINGS), rules=rules, catalog=catalog)
    assert again.alarms.count() == whole.alarms.count()


def test_copies_of_pending_readings_are_released_once(spark, tmp_path):
    """Arriving readings are stored as they come; a copy meets its reading when both are released."""
    start = datetime.datetime(2026, 3, 2)
    rows = [(i, "SC1", "A", start + datetime.timedelta(minutes=i), 5.0, "LOW", start) for i in range(4)]
    landing = str(tmp_path / "landing")
    _land(spark, rows, landing, 1)
    _land(spark, rows[:2], landing, 1)
    release = jobs.run_release(spark, landing, str(tmp_path / "run"), *_config(spark), audit=True)
    assert spark.read.parquet(release.path("clean")).count() == 6
    for name in ("clean", "monitor", "audit"):
        assert release.result(name).count() == 4, name
    assert [r["n_readings"] for r in spark.read.parquet(release.path("frames")).collect()] == [1] * 4
    assert sorted(r["reading_id"] for r in release.result("alarms").where("rule_id = 'R1'").collect()) == [0, 1, 2, 3]


def test_threshold_stream_keeps_only_alarms(spark, tmp_path):
    start = datetime.datetime(2026, 3, 2)
    landing = str(tmp_path / "landing")
    for value, rid in ((5.0, 1), (1.0, 2), (5.0, 1)):
        _land(spark, [(rid, "SC1", "A", start, value, "LOW", start)], landing, 1)
    out = jobs.run_threshold_stream(spark, landing, str(tmp_path / "run"), *_config(spark))
    assert [r["reading_id"] for r in jobs.appended_rows(spark, out).collect()] == [1]
    assert {p.name for p in (tmp_path / "run").iterdir()} == {"_checkpoint", "threshold_alarms", "threshold_alarms_schema"}


def test_lines_of_one_export_file_are_checked_by_many_tasks(spark, tmp_path, monkeypatch):
    scans, classify = [], jobs.tm.classify_lines
    monkeypatch.setattr(jobs.tm, "classify_lines", lambda scan: scans.append(scan) or classify(scan))
    lines = [(i, "SC1", "a.csv", i, f"t{i},A,{i}.5,LOW") for i in range(1, 6)]
    spark.createDataFrame(lines, jobs.LINES_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "landing"))
    paths = jobs.run_ingest_stream(spark, str(tmp_path / "landing"), str(tmp_path / "run"), _config(spark)[0])
    assert spark.read.parquet(paths["readings"]).count() == 4
    assert "hashpartitioning(source_file" in scans[0]._jdf.queryExecution().executedPlan().toString()
