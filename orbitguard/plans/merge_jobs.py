"""Keeping a stored alarm table equal to a full evaluation as readings keep arriving.

The stored table holds base alarms, hash bucketed by sensor.  A late or new
reading can only change alarms of its own sensor (a previous value or a streak
moves), so a merge:

1. finds the sensors with readings received after the table was last built;
2. re-evaluates exactly those sensors over all their clean readings;
3. compares the result with the stored rows of the same buckets on the key
   (reading_id, rule_idx) to count inserts, updates and deletes;
4. rewrites only those buckets, by dynamic partition overwrite from a staged
   copy, so the untouched buckets are never read or rewritten.

Running the same merge again re-evaluates the same sensors to the same rows:
no inserts, updates or deletes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitguard.operators.joins import lookup_join
from orbitguard.plans.table_run import ALARM_COLUMNS, TableRun
from orbitguard.session import run_dir

# Hash buckets of the stored alarm table; a merge rewrites only the buckets of
# the sensors that changed.
ALARM_BUCKETS = 64
DEFAULT_CUTOFF = "2026-03-05T00:00:00Z"
TABLE_COLUMNS = (*ALARM_COLUMNS, "rule_type")


TABLE_TYPES = (
    ("spacecraft_id", "string"), ("ts", "timestamp"), ("reading_id", "bigint"), ("sensor_id", "string"),
    ("value", "double"), ("rule_idx", "int"), ("rule_id", "string"), ("priority", "string"), ("rule_type", "string"),
)


def read_alarm_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored alarms, without the bucket stamps."""
    return spark.read.parquet(path).where(F.col("reading_id").isNotNull())


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("spacecraft_id", "sensor_id"), F.lit(ALARM_BUCKETS)).cast("int")


def _alarms(run: TableRun) -> DataFrame:
    return run.alarms.select(*ALARM_COLUMNS, F.col("type").alias("rule_type"))


def build_alarm_table(spark: SparkSession, readings: DataFrame, folder: str, path: str) -> None:
    """Write base alarms over ``readings`` as the stored table at ``path``."""
    run = TableRun(spark, folder, readings=readings)
    _alarms(run).withColumn("bucket", _bucket()).write.mode("overwrite").partitionBy("bucket").parquet(path)


def merge_alarm_table(spark: SparkSession, readings: DataFrame, changed: DataFrame, folder: str, path: str,
                      work: str) -> DataFrame:
    """Merge the evaluation of every sensor named in ``changed`` into the table at ``path``.

    ``readings`` are all delivered rows; ``changed`` has the (spacecraft_id,
    sensor_id) pairs with readings the table has not seen.  Returns one row of
    counts: sensors, inserted, updated, deleted and unchanged alarms.
    """
    sensors = changed.select("spacecraft_id", "sensor_id").distinct().withColumn("bucket", _bucket()).persist()
    buckets = sensors.select("bucket").distinct()
    affected = lookup_join(readings, sensors.select("spacecraft_id", "sensor_id"), ["spacecraft_id", "sensor_id"],
                           "left_semi")
    run = TableRun(spark, folder, readings=affected)
    fresh = _alarms(run).withColumn("bucket", _bucket())

    stored = read_alarm_table(spark, path)
    stored_affected = lookup_join(stored, buckets, ["bucket"], "left_semi")
    # Sensors in an affected bucket that did not change keep their stored rows.
    kept = stored_affected.join(sensors.select("spacecraft_id", "sensor_id"), ["spacecraft_id", "sensor_id"],
                                "left_anti")
    # Every rewritten bucket gets one stamp row (null key), so a bucket whose
    # alarms all went away is still overwritten rather than left stale.
    stamps = buckets.select(*[F.lit(None).cast(t).alias(c) for c, t in TABLE_TYPES], "bucket")
    staged = os.path.join(work, "staged")
    fresh.unionByName(kept).unionByName(stamps).write.mode("overwrite").partitionBy("bucket").parquet(staged)

    old = stored_affected.join(sensors.select("spacecraft_id", "sensor_id"), ["spacecraft_id", "sensor_id"],
                               "left_semi")
    new = read_alarm_table(spark, staged).join(sensors.select("spacecraft_id", "sensor_id"),
                                          ["spacecraft_id", "sensor_id"], "left_semi")
    key = ["reading_id", "rule_idx"]
    payload = [c for c in TABLE_COLUMNS if c not in key]
    o = old.select(*key, F.struct(*payload).alias("o"))
    n = new.select(*key, F.struct(*payload).alias("n"))
    diff = o.join(n, key, "full_outer")
    same = F.col("o").eqNullSafe(F.col("n"))
    counts = diff.agg(
        F.count_if(F.col("o").isNull()).alias("inserted"),
        F.count_if(F.col("n").isNull()).alias("deleted"),
        F.count_if(F.col("o").isNotNull() & F.col("n").isNotNull() & ~same).alias("updated"),
        F.count_if(same).alias("unchanged"),
    ).withColumn("sensors", F.lit(sensors.count()))
    counts.write.mode("overwrite").parquet(os.path.join(work, "merge_counts"))

    (
        spark.read.parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )
    sensors.unpersist()
    return spark.read.parquet(os.path.join(work, "merge_counts"))


def alarm_table_merge(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build the alarm table from readings received by ``cutoff``, then merge in everything after.

    The merge runs twice; the second run must find nothing to change.  Returns
    the final table, equal to the base alarms over all clean readings.
    """
    from orbitguard.sources.tables import load

    root = run_dir(spark, "alarm_table_merge")
    path = os.path.join(root, "alarm_table")
    readings = load(spark, folder, "sensor_readings")
    cut = F.to_timestamp(F.lit(cutoff))
    build_alarm_table(spark, readings.where(F.col("received_at") <= cut), folder, path)
    changed = readings.where(F.col("received_at") > cut)
    merge_alarm_table(spark, readings, changed, folder, path, os.path.join(root, "merge-1"))
    merge_alarm_table(spark, readings, changed, folder, path, os.path.join(root, "merge-2"))
    return read_alarm_table(spark, path).select(*TABLE_COLUMNS)
