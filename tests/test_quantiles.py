"""Approximate sensor quantiles stay within the allowed rank error."""

from __future__ import annotations

from folders import data_dir
from pyspark.sql import functions as F

from orbitguard.plans import table_jobs
from orbitguard.plans.table_run import TableRun


def test_quantiles_are_sensor_values_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.001")
    finite = ~F.isnan("value") & (F.abs("value") != float("inf"))
    values = {
        (r[0], r[1]): r[2]
        for r in TableRun(spark, folder).timeline.where(finite).groupBy("spacecraft_id", "sensor_id")
        .agg(F.sort_array(F.collect_list("value"))).collect()
    }
    rows = table_jobs.sensor_value_quantiles(spark, folder).collect()
    assert {(r["spacecraft_id"], r["sensor_id"]) for r in rows} == set(values)
    for r in rows:
        v = values[(r["spacecraft_id"], r["sensor_id"])]
        n = len(v)
        assert r["n"] == n
        for share, got in ((0.01, r["p01"]), (0.5, r["p50"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks, (r, share)
            assert min(abs(k - share * n) for k in ranks) <= 0.01 * n + 1, (r, share)
