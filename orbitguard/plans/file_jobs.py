"""File-run jobs over the CSV export lines: each takes (spark, folder) and returns a DataFrame.

The folder holds ``telemetry_lines``, ``sensor_yaml_lines`` and ``rule_files``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitguard.plans.file_run import FileRun
from orbitguard.session import run_dir
from orbitguard.sinks.text_files import write_text_files
from orbitguard.sources import telemetry as tm


def telemetry_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines in file order without each file's header."""
    return FileRun(spark, folder).scan


def wellformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned lines with exactly four fields, split."""
    return tm.wellformed_rows(FileRun(spark, folder).scan)


def uncorrupted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Four-field rows without empty, ERR or CORRUPT fields."""
    return tm.uncorrupted_rows(FileRun(spark, folder).scan)


def typed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose value field is a whole number, parsed."""
    return tm.typed_readings(FileRun(spark, folder).scan)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid line with the first check it failed."""
    return tm.rejected_lines(FileRun(spark, folder).classified)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: total, valid, invalid and unknown-sensor lines."""
    return FileRun(spark, folder).ingest_counts()


def write_ingest(run: FileRun, out_dir: str) -> dict[str, str]:
    """Write the valid readings, the quarantine and the per-file counts."""
    paths = {n: os.path.join(out_dir, n) for n in ("readings", "rejected_lines", "ingest_counts")}
    classified = run.classified.persist()
    valid = tm.valid_lines(classified)
    from orbitguard.operators.monitoring import resolve_sensors

    resolve_sensors(valid, run.catalog).select(
        "source_file", "seq", "spacecraft_id", "ts", "sensor_id", "value", "known"
    ).write.mode("overwrite").parquet(paths["readings"])
    tm.rejected_lines(classified).write.mode("overwrite").parquet(paths["rejected_lines"])
    tm.ingest_counts(run.lines, classified, run.catalog).write.mode("overwrite").parquet(paths["ingest_counts"])
    classified.unpersist()
    return paths


def telemetry_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Whole CSV ingest: valid readings written, bad lines quarantined, counts reported."""
    run = FileRun(spark, folder)
    paths = write_ingest(run, run_dir(spark, "telemetry_ingest"))
    return spark.read.parquet(paths["readings"])


def frame_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Frame numbers of each file's valid lines."""
    return FileRun(spark, folder).readings.select("source_file", "seq", "ts", "frame_no")


def count_batches(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Each frame's count batch."""
    return FileRun(spark, folder, batch_size=n).batches


def file_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The alarms of each file run, typed and ranked."""
    return FileRun(spark, folder).file_alarms()


def nominal_log(spark: SparkSession, folder: str) -> DataFrame:
    """valid_data lines of each file run."""
    return FileRun(spark, folder).nominal_log()


def alarm_log(spark: SparkSession, folder: str) -> DataFrame:
    """alarms.log lines of each file run."""
    return FileRun(spark, folder).alarm_log()


def batch_summary(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Readings, nominal and anomalous frames per count batch."""
    return FileRun(spark, folder, batch_size=n).batch_summary()


def batch_audit(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Every line of every batch audit file."""
    return FileRun(spark, folder, batch_size=n).batch_audit()


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file run: lines, frames, alarms and batches."""
    return FileRun(spark, folder).run_summary()


def write_audit_files(lines: DataFrame, path: str) -> None:
    """Write each batch's audit lines as one text file, by source_file and batch_no."""
    write_text_files(lines, path, ["source_file", "batch_no"], ["line_no"])


def write_file_run(run: FileRun, out_dir: str, audit: bool = True) -> dict[str, str]:
    """Run every file and write its logs, audit files and summary.

    Logs land under ``logs/source_file=.../log=...`` as ordered text, audit
    files under ``audit/source_file=.../batch_no=...``; ``audit=False`` skips
    the audit files without touching the logs.
    """
    spark = run.spark
    paths = {n: os.path.join(out_dir, n) for n in ("frames", "log_lines", "logs", "audit", "summary")}
    run.frames.write.mode("overwrite").parquet(paths["frames"])
    # Every sink below starts from the written frames, so the evaluation runs
    # once and a lost executor never sends it back to the raw lines.
    run.frames = spark.read.parquet(paths["frames"])
    lines = run.log_lines()
    lines.write.mode("overwrite").parquet(paths["log_lines"])
    write_text_files(spark.read.parquet(paths["log_lines"]), paths["logs"], ["source_file", "log"], ["line_order"])
    if audit:
        write_audit_files(run.batch_audit(), paths["audit"])
    run.run_summary().write.mode("overwrite").parquet(paths["summary"])
    return paths


def file_monitor_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole monitoring run per export file; returns every written log line."""
    run = FileRun(spark, folder)
    paths = write_file_run(run, run_dir(spark, "file_monitor_run"))
    return spark.read.parquet(paths["log_lines"])
