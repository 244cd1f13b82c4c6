"""Reports on sensors and rules against SQL and plain versions."""

from datetime import datetime, timedelta, timezone
from math import isnan, nan

import pytest
from compare import assert_same, canon, duck_rows, spark_rows
from folders import data_dir

from orbitguard.operators.alignment import aligned_snapshots
from orbitguard.operators.moving_limits import MOVING_LIMIT_ALARMS_SQL, moving_limit_alarms
from orbitguard.plans import rule_jobs, sensor_jobs

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_moving_limits_equal_one_window_per_sensor(spark, name):
    folder = data_dir(name)
    assert_same(spark_rows(sensor_jobs.moving_limit_alarms(spark, folder), 6), duck_rows(MOVING_LIMIT_ALARMS_SQL, folder, 6), name)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (sensor_jobs.sensor_flatline, sensor_jobs.SENSOR_FLATLINE_SQL),
    (rule_jobs.rule_cofiring, rule_jobs.RULE_COFIRING_SQL),
    (rule_jobs.correlation_coverage, rule_jobs.CORRELATION_COVERAGE_SQL),
])
def test_reports_equal_their_sql(spark, job, sql, name):
    want = duck_rows(sql, data_dir(name))
    assert want
    assert_same(spark_rows(job(spark, data_dir(name))), want, job.__name__)


def test_moving_limits_across_blocks_and_equal_values(spark):
    values = [0.1] * 7 + [0.1 + 1e-15, 0.1, nan, 0.1, 0.1, 5.0] + [float(k % 3) for k in range(20)] + [4.0]
    rows = [(k, "A", "S", START + timedelta(seconds=k), v, k // 4) for k, v in enumerate(values)]
    series = spark.createDataFrame(rows, "reading_id long, spacecraft_id string, sensor_id string, ts timestamp, value double, _chunk long")
    one, many = (moving_limit_alarms(series, window=5, factor=2.5, block_rows=size) for size in (1000, 5))
    found = spark_rows(many)
    assert_same(found, spark_rows(one), "blocks")
    first = min(found)
    assert (first[0], first[5], first[6]) == (7, canon(0.1), 0.0)  # all five before it are equal
    assert max(found)[0] == len(values) - 1


@pytest.mark.parametrize("chunk_micros", [1_000_000, 7_000_000, 3_600_000_000])
def test_aligned_snapshots_do_not_depend_on_chunks(spark, chunk_micros):
    catalog = {"A": ["S1", "S2", "S3"], "B": ["S9"]}
    rows = [(k, "AABA"[k % 4], ("S1", "S2", "S9", "?")[k % 4] if k % 7 else "S2", START + timedelta(seconds=k // 3 * 2), nan if k == 9 else float(k)) for k in range(60)]
    rows += [rows[5], (70, "C", "S1", START, 1.0)]  # a redelivery, and a spacecraft without a catalog
    resolved = [(*r, catalog.get(r[1], []).index(r[2]) if r[2] in catalog.get(r[1], []) else None) for r in rows]
    readings = spark.createDataFrame(resolved, "reading_id long, spacecraft_id string, sensor_id string, ts timestamp, value double, ordinal int").repartition(3)
    ids = spark.createDataFrame([(c, s, k) for c, own in catalog.items() for k, s in enumerate(own)], "spacecraft_id string, sensor_id string, ordinal int")
    want = set()
    for craft, ts in {(r[1], r[3]) for r in rows}:
        last = {s: max(((r[3], r[0], r[4]) for r in rows if r[1:3] == (craft, s) and r[3] <= ts), default=None) for s in catalog.get(craft, [])}
        values = tuple(v and ("NaN" if isnan(v[2]) else v[2]) for v in last.values())
        want.add((craft, ts.replace(tzinfo=None), tuple(last), values, tuple(v and (ts - v[0]) // timedelta(microseconds=1) for v in last.values())))
    found = spark_rows(aligned_snapshots(readings, ids, chunk_micros))
    assert set(found) == want and sum(found.values()) == len(want)
