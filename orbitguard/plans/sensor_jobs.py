"""Jobs on the behaviour of single sensors and on the state of whole spacecraft: (spark, folder) to DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitguard.operators import alignment, moving_limits
from orbitguard.operators.series import prefix_before
from orbitguard.plans.table_run import TableRun
from orbitguard.plans.table_sql import SENSOR_TIMELINE_SQL
from orbitguard.session import kept


def aligned_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every frame with the latest value of each catalogued sensor, and how old it is."""
    run = TableRun(spark, folder)
    return alignment.aligned_snapshots(kept(run.resolved, "resolved"), run.catalog)


def moving_limit_alarms(spark: SparkSession, folder: str, window: int = 100, factor: float = 4.0) -> DataFrame:
    """Readings far outside the mean and deviation of their sensor's last ``window`` readings."""
    return moving_limits.moving_limit_alarms(TableRun(spark, folder).series, window, factor)


def sensor_flatline(spark: SparkSession, folder: str, longest: int = 10) -> DataFrame:
    """Stretches of more than ``longest`` readings in which a sensor repeats exactly the same value.

    NaN equals nothing, itself included.  Stretches are numbered by the changes
    of value before them, counted across chunks, so one busy sensor runs in many
    tasks and a stretch may be of any length.
    """
    run = TableRun(spark, folder)
    key, order = run.layout.series_key, list(run.layout.order)
    same = (F.col("value") == F.col("prev_value")) & ~F.isnan("value")
    marked = run.timeline.withColumn("_changed", F.when(same, 0).otherwise(1))
    numbered = prefix_before(marked, key=key, chunk="_chunk", order=order, aggs={"_changes": ("sum", F.col("_changed"))})
    stretches = numbered.groupBy(*key, (F.col("_changes") + F.col("_changed")).alias("_stretch")).agg(
        F.min(F.struct("rn", "ts", "reading_id", "value")).alias("first"), F.max(F.struct("rn", "ts")).alias("last"), F.count("*").alias("readings")
    )
    return stretches.where(F.col("readings") > longest).select(
        *key, F.col("first.reading_id").alias("first_reading_id"), "first.value", "readings", F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("end_ts")
    )


SENSOR_FLATLINE_SQL = f"""
WITH timeline AS ({SENSOR_TIMELINE_SQL}),
numbered AS (
  SELECT *, sum(CASE WHEN value = prev_value AND NOT isnan(value) THEN 0 ELSE 1 END) OVER (PARTITION BY spacecraft_id, sensor_id ORDER BY rn) AS stretch FROM timeline)
SELECT spacecraft_id, sensor_id, arg_min(reading_id, rn), arg_min(value, rn), count(*) AS readings, min(ts), max(ts)
FROM numbered GROUP BY spacecraft_id, sensor_id, stretch HAVING count(*) > 10
"""
