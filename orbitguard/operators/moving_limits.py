"""Readings far outside their sensor's own recent behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitguard.operators.series import prefix_before

BLOCK_ROWS = 20_000


def moving_limit_alarms(series: DataFrame, window: int = 100, factor: float = 4.0, chunk: str = "_chunk", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Readings further than ``factor`` deviations from the mean of the ``window`` readings just before.

    ``series`` has one row per reading of a known sensor, with a time ``chunk`` as
    :func:`~orbitguard.operators.monitoring.known_series` gives it.  NaN and infinite values are
    left out.  A sensor's readings are numbered across its chunks and cut into
    blocks by number; the last ``window`` readings of a block also go to the next
    one, where they are looked back upon but not judged.  So one busy sensor runs
    in many tasks, and each window is computed afresh, without sums that drift.

    Adds ``mean`` and ``deviation`` (population).  Where all values of the window are equal
    they are that value and exactly 0.
    """
    key, size = ["spacecraft_id", "sensor_id"], max(block_rows, window)
    finite = series.where(~F.isnan("value") & (F.abs("value") < float("inf"))).select("reading_id", *key, "ts", "value", chunk)
    numbered = prefix_before(finite, key=key, chunk=chunk, order=["ts", "reading_id"], aggs={"_before": ("count", F.lit(1))})
    block = F.floor(F.col("_before") / size)
    again = F.col("_before") % size >= size - window
    blocks = F.when(again, F.array(block, block + 1)).otherwise(F.array(block))
    placed = numbered.drop(chunk).withColumn("_own", block).withColumn("_block", F.explode(blocks))
    recent = Window.partitionBy(*key, "_block").orderBy("_before").rowsBetween(-window, -1)
    low, high, value = F.min("value").over(recent), F.max("value").over(recent), F.col("value")
    measured = placed.select(
        "reading_id", *key, "ts", "value", "_before", "_own", "_block",
        F.when(low == high, low).otherwise(F.avg("value").over(recent)).alias("mean"),
        F.when(low == high, 0.0).otherwise(F.stddev_pop("value").over(recent)).alias("deviation"),
    )
    judged = measured.where((F.col("_own") == F.col("_block")) & (F.col("_before") >= window))
    return judged.where(F.abs(value - F.col("mean")) > factor * F.col("deviation")).select("reading_id", *key, "ts", "value", "mean", "deviation")


MOVING_LIMIT_ALARMS_SQL = """
WITH ids AS (
  SELECT spacecraft_id, regexp_replace(regexp_replace(CASE WHEN t LIKE '- id:%' THEN substr(t, 6) WHEN t LIKE 'id:%' THEN substr(t, 4) END,
                                                      '^[ \\t''"]+', ''), '[\\s''"]+$', '') AS sensor_id
  FROM (SELECT spacecraft_id, regexp_replace(regexp_replace(line, '^[ \\t\\r\\n]+', ''), '\\s+$', '') AS t FROM sensor_yaml_lines)),
series AS (
  SELECT DISTINCT reading_id, spacecraft_id, sensor_id, ts, value FROM sensor_readings
  SEMI JOIN (SELECT * FROM ids WHERE length(sensor_id) > 0) USING (spacecraft_id, sensor_id)
  WHERE ts IS NOT NULL AND isfinite(value)),
measured AS (
  SELECT *, count(*) OVER w AS n, min(value) OVER w AS low, max(value) OVER w AS high, avg(value) OVER w AS m, stddev_pop(value) OVER w AS d
  FROM series
  WINDOW w AS (PARTITION BY spacecraft_id, sensor_id ORDER BY ts, reading_id ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)),
limits AS (
  SELECT *, CASE WHEN low = high THEN low ELSE m END AS mean, CASE WHEN low = high THEN 0 ELSE d END AS deviation FROM measured WHERE n = 100)
SELECT reading_id, spacecraft_id, sensor_id, ts, value, mean, deviation FROM limits WHERE abs(value - mean) > 4 * deviation
"""
