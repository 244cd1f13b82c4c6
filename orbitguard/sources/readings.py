"""Delivered reading rows: validation, redelivery collapse and delivery reports.

A reading is one ``reading_id``; the ground station may deliver it again, and
every copy is identical.  A reading is clean when ``ts``, ``sensor_id`` and
``value`` are all present.  NaN and infinities are kept, and ids are never
trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLEAN_COLUMNS = ("reading_id", "spacecraft_id", "sensor_id", "ts", "value", "received_at")


def null_reason() -> F.Column:
    """Why a delivered row is not clean, or null when it is."""
    return (
        F.when(F.col("ts").isNull(), "null_ts")
        .when(F.col("sensor_id").isNull(), "null_sensor")
        .when(F.col("value").isNull(), "null_value")
    )


def clean_deliveries(readings: DataFrame) -> DataFrame:
    """Clean rows, redeliveries still included.

    Jobs that shuffle readings by a key of their own collapse the copies in that
    same shuffle (copies share every column), instead of paying for a separate
    shuffle by ``reading_id``.
    """
    return readings.where(null_reason().isNull()).select(*CLEAN_COLUMNS)


def collapse_copies(deliveries: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Repartition by ``partition_keys`` and keep one row per reading.

    Copies of a reading agree on every column, so they meet in one partition
    and the deduplication needs no second shuffle.
    """
    keys = list(partition_keys)
    return deliveries.repartition(*keys).dropDuplicates(keys + ["reading_id"])


def clean_readings(readings: DataFrame) -> DataFrame:
    """One row per clean reading, without the instrument's priority text."""
    return clean_deliveries(readings).dropDuplicates(["reading_id"])


def reading_quarantine(readings: DataFrame) -> DataFrame:
    """One row per reading that is not clean, with the first null found."""
    return (
        readings.withColumn("reason", null_reason())
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["reading_id"])
        .select(*CLEAN_COLUMNS, "priority", "reason")
    )


def repeated_deliveries(readings: DataFrame) -> DataFrame:
    """Reading ids delivered more than once, with the number of rows."""
    return (
        readings.groupBy("reading_id")
        .agg(F.first("spacecraft_id").alias("spacecraft_id"), F.count("*").alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def redelivered_row_count(readings: DataFrame) -> DataFrame:
    """Total rows, distinct readings and surplus copies, as one row."""
    return readings.agg(
        F.count("*").alias("rows"),
        F.count_distinct("reading_id").alias("readings"),
    ).withColumn("redelivered_rows", F.col("rows") - F.col("readings"))


def late_readings(clean: DataFrame, max_delay_seconds: float = 600.0, chunk_rows: int = 1 << 20) -> DataFrame:
    """Delivery delay per spacecraft, against an allowed delay.

    ``out_of_order`` counts readings whose ts is earlier than that of some
    reading of the same sensor with a smaller reading_id.  The running maximum
    behind it is computed per sensor in reading_id chunks and carried between
    chunks, so one busy sensor is spread over many tasks.
    """
    from orbitguard.operators.series import prefix_before

    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6
    scored = prefix_before(
        clean.withColumn("_chunk", F.floor(F.col("reading_id") / chunk_rows)),
        key=["spacecraft_id", "sensor_id"],
        chunk="_chunk",
        order=["reading_id"],
        aggs={"_max_ts_before": ("max", F.col("ts"))},
    )
    return scored.groupBy("spacecraft_id").agg(
        F.count("*").alias("readings"),
        F.count_if(delay > max_delay_seconds).alias("late_readings"),
        F.max(delay).alias("max_delay_seconds"),
        F.count_if(F.col("ts") < F.col("_max_ts_before")).alias("out_of_order"),
    )

