"""Streams over delivered readings and export files.

Each ``run_*`` function starts a Structured Streaming query on a folder of
landing files, waits until the files there have been processed, and returns
where the results are.  Progress is checkpointed under the run folder, so
calling it again with the same folders resumes where the last call stopped and
never processes a file twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitguard.functions.compare import compare
from orbitguard.operators import monitoring as mon
from orbitguard.operators.joins import lookup_join
from orbitguard.operators.tasks import dealt, tasks_for
from orbitguard.plans.file_jobs import write_file_run
from orbitguard.plans.file_run import FileRun
from orbitguard.sources import readings as rd
from orbitguard.sources import telemetry as tm
from orbitguard.streaming.release import AUDIT, DEFAULT_LATENESS_SECONDS, OUTPUTS, Release

READINGS_SCHEMA = (
    "reading_id long, spacecraft_id string, sensor_id string, ts timestamp, value double, "
    "priority string, received_at timestamp"
)
LINES_SCHEMA = "line_id long, spacecraft_id string, source_file string, line_no long, line string"


def _checkpoint(root: str) -> str:
    return os.path.join(root, "_checkpoint")


def _readings_stream(spark: SparkSession, landing: str, files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(READINGS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def _await(query, processing_time: str | None) -> None:
    if processing_time is None:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()


def run_release(
    spark: SparkSession,
    landing: str,
    root: str,
    catalog: DataFrame,
    rules: DataFrame,
    lateness_seconds: float = DEFAULT_LATENESS_SECONDS,
    files_per_trigger: int = 1,
    processing_time: str | None = None,
    drain: bool = True,
    audit: bool = False,
) -> Release:
    """Stream delivered readings through the event-time release of the monitor.

    With ``processing_time`` (for example ``"5 seconds"``) each interval's new
    rows form one micro-batch; otherwise all available files are processed
    ``files_per_trigger`` at a time.  ``drain`` then releases every frame still
    held back, as at the end of the input.  ``audit`` also writes an audit file
    for each batch of released frames; the other results are the same without.
    """
    release = Release(spark, root, catalog, rules, lateness_seconds, OUTPUTS + (AUDIT,) * audit)
    writer = _readings_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(release.process).option(
        "checkpointLocation", _checkpoint(root)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    _await(writer.start(), processing_time)
    if drain:
        release.drain()
    return release


def _append(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows, replacing those of an earlier attempt at it."""
    keys = ["received_day", "batch_id"] if "received_day" in rows.columns else ["batch_id"]
    stored = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def _append_new(rows: DataFrame, path: str, batch_id: int, key: tuple[str, ...] = ("reading_id",)) -> None:
    """Append the rows whose ``key`` ``path`` does not hold from an earlier micro-batch, however late they are.

    Copies of a reading share its arrival time, so only the days on which the
    micro-batch's rows arrived are looked up.
    """
    spark, key = rows.sparkSession, list(key)
    spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(f"{path}_schema")
    rows = rows.withColumn("received_day", F.coalesce(F.to_date("received_at").cast("string"), F.lit("none")))
    sizes = {r["received_day"]: r["count"] for r in rows.groupBy("received_day").count().collect()}
    try:
        stored = spark.read.schema(rows.select(*key, "received_day").schema.add("batch_id", "long")).parquet(path)
        earlier = stored.where((F.col("batch_id") < batch_id) & F.col("received_day").isin(list(sizes))).select(*key)
    except AnalysisException:
        earlier = None  # nothing has been stored yet
    compared = sum(sizes.values()) + (earlier.count() if earlier else 0)
    fresh = dealt(rows, key, tasks_for(spark, compared)).dropDuplicates(key)
    _append(fresh.join(earlier, key, "left_anti") if earlier else fresh, path, batch_id)


def appended_rows(spark: SparkSession, path: str) -> DataFrame:
    """The readings that a stream has appended to ``path``; none if it had none to append."""
    schema = spark.read.parquet(f"{path}_schema").schema
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_threshold_stream(
    spark: SparkSession, landing: str, root: str, catalog: DataFrame, rules: DataFrame, files_per_trigger: int = 1,
) -> str:
    """Judge each reading against its sensor's threshold rules as it arrives.

    Readings are judged where they are read, however late they arrive, and only
    their alarms are kept, so a redelivered reading is told by its alarms there.
    The bound rules are joined to every micro-batch, broadcast when their size
    allows.  Returns the folder of the alarm table, for :func:`appended_rows`.
    """
    out = os.path.join(root, "threshold_alarms")
    bound = mon.base_rules_on_catalog(rules, catalog).where(F.col("type") == "threshold")

    def write(batch: DataFrame, batch_id: int) -> None:
        clean = batch.where(rd.null_reason().isNull()).select(*rd.CLEAN_COLUMNS)
        fired = lookup_join(clean, bound, ["spacecraft_id", "sensor_id"]).where(compare(F.col("value"), F.col("op"), F.col("threshold")))
        alarms = fired.select("spacecraft_id", "ts", "reading_id", "sensor_id", "value", "rule_idx", "rule_id", "priority", "received_at")
        _append_new(alarms, out, batch_id, key=("reading_id", "rule_idx"))

    _run_batches(_readings_stream(spark, landing, files_per_trigger), write, root)
    return out


def run_dedup_stream(spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1) -> dict[str, str]:
    """Append clean, deduplicated readings to the clean table; quarantine null rows.

    Returns the folders of both, for :func:`appended_rows`.
    """
    paths = {"clean": os.path.join(root, "clean_readings"), "quarantine": os.path.join(root, "quarantine")}

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", rd.null_reason())
        _append_new(tagged.where(F.col("reason").isNull()).select(*rd.CLEAN_COLUMNS), paths["clean"], batch_id)
        broken = tagged.where(F.col("reason").isNotNull()).select(*rd.CLEAN_COLUMNS, "priority", "reason")
        _append_new(broken, paths["quarantine"], batch_id)

    _run_batches(_readings_stream(spark, landing, files_per_trigger), write, root)
    return paths


def _run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], root: str) -> None:
    """Process all landed files with ``write`` and stop."""
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", _checkpoint(root))
    writer.trigger(availableNow=True).start().awaitTermination()


def _lines_stream(spark: SparkSession, landing: str, files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def run_ingest_stream(
    spark: SparkSession, landing: str, root: str, catalog: DataFrame, files_per_trigger: int = 1
) -> dict[str, str]:
    """Validate export files as they land: valid readings and rejected lines, appended.

    Every landing file holds whole export files, so each micro-batch has the
    header of every file it touches.  Returns the two output folders.
    """
    paths = {"readings": os.path.join(root, "readings"), "rejected": os.path.join(root, "rejected_lines")}

    def write(batch: DataFrame, batch_id: int) -> None:
        scan = tm.telemetry_scan(batch).repartition("source_file", "seq")  # one export file is checked by many tasks
        classified = tm.classify_lines(scan).persist()
        valid = mon.resolve_sensors(tm.valid_lines(classified), catalog).select(
            "source_file", "seq", "spacecraft_id", "ts", "sensor_id", "value", "known"
        )
        for name, rows in (("readings", valid), ("rejected", tm.rejected_lines(classified))):
            rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch_id").parquet(paths[name])
        classified.unpersist()

    query = (
        _lines_stream(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", _checkpoint(root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return paths


def run_file_monitor_stream(
    spark: SparkSession, landing: str, root: str, catalog: DataFrame, rules: DataFrame, files_per_trigger: int = 1,
    audit: bool = True,
) -> str:
    """Run the whole file run on the export files of each micro-batch.

    Each batch's logs, audit files and summary go to its own folder, which a
    replayed batch rewrites whole.  Returns the folder of the written log
    lines of all batches.
    """
    lines_out = os.path.join(root, "log_lines")

    def write(batch: DataFrame, batch_id: int) -> None:
        run = FileRun(spark, root, lines=batch, catalog=catalog, rules=rules)
        paths = write_file_run(run, os.path.join(root, "runs", f"batch_id={batch_id}"), audit=audit)
        spark.read.parquet(paths["log_lines"]).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(lines_out)

    query = (
        _lines_stream(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", _checkpoint(root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return lines_out
