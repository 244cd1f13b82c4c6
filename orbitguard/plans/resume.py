"""File runs that stop part way and resume from saved state.

A stopped run must not write a frame that could still grow, so each file's
last frame is held back with its readings.  What the next run needs is saved
as small tables:

* ``open_rows``: the valid readings of each file's held-back frame;
* ``series_state`` and ``rule_state``: each sensor's reading count and last
  value, and each (sensor, rule)'s last non-breach, after the written frames;
* ``progress``: per file, the frames written and the lines of each log so far.

The next run reads only lines after the stop, puts the held-back readings in
front of them, numbers frames on from the written ones, judges readings from
the saved states and numbers log lines on from the saved counts.  Together the
runs write exactly the lines of one uninterrupted run.

Audit files stop and resume in the same way, by whole batches: the readings of
each file's open batch are saved with the number of batches closed before it,
and the next run puts them in front of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orbitguard.operators import batching
from orbitguard.operators import frames as fr
from orbitguard.operators import monitoring as mon
from orbitguard.operators.joins import lookup_join
from orbitguard.operators.series import rule_state, series_state
from orbitguard.plans.file_jobs import write_audit_files
from orbitguard.plans.file_run import FileRun, number_frames
from orbitguard.session import kept, run_dir
from orbitguard.sinks import logs
from orbitguard.sources import catalog as cat
from orbitguard.sources import rules as ru
from orbitguard.sources import telemetry as tm
from orbitguard.sources.tables import load

VALID_COLUMNS = ("source_file", "spacecraft_id", "seq", "ts", "sensor_id", "value")
STATE_SCHEMAS = {
    "open_rows": "source_file string, spacecraft_id string, seq long, ts string, sensor_id string, value double",
    "series_state": "source_file string, sensor_id string, readings long, last_ts string, last_value double",
    "rule_state": "source_file string, sensor_id string, rule_idx int, last_calm long",
    "progress": "source_file string, frames_written long, valid_data_lines long, alarms_lines long",
    "open_batches": "source_file string, spacecraft_id string, seq long, ts string, sensor_id string, value double, closed_batches long",
}


def _state(spark: SparkSession, state_dir: str | None, name: str) -> DataFrame:
    if state_dir is None:
        return spark.createDataFrame([], STATE_SCHEMAS[name])
    return spark.read.schema(STATE_SCHEMAS[name]).parquet(os.path.join(state_dir, name))


def run_part(
    spark: SparkSession,
    lines: DataFrame,
    catalog: DataFrame,
    rules: DataFrame,
    out_dir: str,
    state_dir: str | None = None,
    final: bool = True,
) -> dict[str, str]:
    """Run the file runs over ``lines``, continuing from ``state_dir`` when given.

    Writes ``log_lines`` (source_file, log, line_order, line) and, unless
    ``final``, the state for the next part under ``out_dir/state``.
    """
    layout = mon.file_layout()
    paths = {"log_lines": os.path.join(out_dir, "log_lines"), "frames": os.path.join(out_dir, "frames"),
             "state": os.path.join(out_dir, "state")}
    progress = _state(spark, state_dir, "progress")

    valid = tm.valid_lines(tm.classify_lines(tm.telemetry_scan(lines)))
    valid = _state(spark, state_dir, "open_rows").unionByName(valid.select(*VALID_COLUMNS))
    numbered = lookup_join(number_frames(valid), progress.select("source_file", "frames_written"),
                           ["source_file"], "left")
    numbered = numbered.withColumn(
        "frame_no", F.col("frame_no") + F.coalesce(F.col("frames_written"), F.lit(0))
    ).drop("frames_written")
    resolved = mon.resolve_sensors(numbered, catalog)
    if final:
        released = resolved
    else:
        last = resolved.groupBy("source_file").agg(F.max("frame_no").alias("_open_frame"))
        resolved = resolved.join(last, "source_file")
        released = resolved.where(F.col("frame_no") < F.col("_open_frame")).drop("_open_frame")
        held = resolved.where(F.col("frame_no") == F.col("_open_frame"))
        held.select(*VALID_COLUMNS).write.mode("overwrite").parquet(os.path.join(paths["state"], "open_rows"))

    series_seed = _state(spark, state_dir, "series_state")
    rule_seed = _state(spark, state_dir, "rule_state")
    timeline, judged = mon.evaluate_with_state(released, rules, layout, series_seed, rule_seed)
    timeline.persist()  # the judging and both states read it
    alarms = judged.where("fired")
    frames = fr.frame_results(released, alarms, rules, layout, attrs=("spacecraft_id", "ts"))
    frames.write.mode("overwrite").parquet(paths["frames"])

    run = FileRun(spark, out_dir, catalog=catalog, rules=rules)
    run.frames = spark.read.parquet(paths["frames"])
    local = run.log_lines()
    offset = F.when(F.col("log") == "valid_data", F.col("valid_data_lines")).otherwise(F.col("alarms_lines"))
    (
        lookup_join(local, progress, ["source_file"], "left")
        .select("source_file", "log", (F.col("line_order") + F.coalesce(offset, F.lit(0))).alias("line_order"), "line")
        .write.mode("overwrite")
        .parquet(paths["log_lines"])
    )

    if not final:
        key = layout.series_key
        series_state(timeline, key, series_seed).write.mode("overwrite").parquet(
            os.path.join(paths["state"], "series_state")
        )
        rule_state(mon.bind_rules(timeline, rules), key, rule_seed).write.mode("overwrite").parquet(os.path.join(paths["state"], "rule_state"))
        written = spark.read.parquet(paths["log_lines"]).groupBy("source_file").agg(
            F.count_if(F.col("log") == "valid_data").alias("_v"), F.count_if(F.col("log") == "alarms").alias("_a")
        )
        frames_n = run.frames.groupBy("source_file").agg(F.max("frame_no").alias("_f"))
        files = lines.select("source_file").distinct().unionByName(progress.select("source_file")).distinct()
        (
            files.join(progress, "source_file", "left")
            .join(written, "source_file", "left")
            .join(frames_n, "source_file", "left")
            .select(
                "source_file",
                F.greatest(F.coalesce("frames_written", F.lit(0)), F.coalesce("_f", F.lit(0))).cast("long")
                .alias("frames_written"),
                (F.coalesce("valid_data_lines", F.lit(0)) + F.coalesce("_v", F.lit(0))).cast("long")
                .alias("valid_data_lines"),
                (F.coalesce("alarms_lines", F.lit(0)) + F.coalesce("_a", F.lit(0))).cast("long").alias("alarms_lines"),
            )
            .write.mode("overwrite")
            .parquet(os.path.join(paths["state"], "progress"))
        )
    timeline.unpersist()
    return paths


def audit_part(
    spark: SparkSession,
    lines: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    state_dir: str | None = None,
    final: bool = True,
    batch_size: int = batching.DEFAULT_BATCH_SIZE,
    flushed_at: str = logs.DEFAULT_FLUSHED_AT,
) -> dict[str, str]:
    """Write the audit files of the batches that close within ``lines``, continuing from ``state_dir`` when given.

    A file's last frame may still grow, so the batch that holds it stays open
    until the ``final`` part.  Writes ``audit_lines`` (source_file, batch_no, line_no,
    line), the text files under ``audit`` and, unless ``final``, ``state/open_batches``.
    """
    paths = {"audit_lines": os.path.join(out_dir, "audit_lines"), "audit": os.path.join(out_dir, "audit"), "state": os.path.join(out_dir, "state")}
    before = kept(_state(spark, state_dir, "open_batches"), "open_batches")
    valid = tm.valid_lines(tm.classify_lines(tm.telemetry_scan(lines))).select(*VALID_COLUMNS)
    readings = kept(number_frames(before.select(*VALID_COLUMNS).unionByName(valid)), "numbered")
    frames = readings.groupBy("source_file", "frame_no").agg(F.count("*").alias("n_readings"))
    # An open batch begins where the last one closed, so its readings alone give its fill.
    local = kept(batching.count_batches(frames, batch_size), "batches")
    closed = before.groupBy("source_file").agg(F.max("closed_batches").alias("_closed"))
    numbered = lookup_join(local, closed, ["source_file"], "left").select(
        "source_file", "frame_no", (F.col("batch_no") + F.coalesce("_closed", F.lit(0))).alias("batch_no")
    )
    if not final:
        last = local.groupBy("source_file").agg(F.max(F.struct("frame_no", "batch_no"))["batch_no"].alias("_open"))
        last = lookup_join(last, closed, ["source_file"], "left").select("source_file", (F.col("_open") + F.coalesce("_closed", F.lit(0))).alias("_open"))
        numbered = kept(lookup_join(numbered, last, ["source_file"]), "labelled")
        held = readings.join(numbered.where("batch_no = _open"), ["source_file", "frame_no"])
        held.select(*VALID_COLUMNS, (F.col("_open") - 1).alias("closed_batches")).write.parquet(os.path.join(paths["state"], "open_batches"))
        numbered = numbered.where("batch_no < _open").drop("_open")
    run = FileRun(spark, out_dir, catalog=catalog)
    run.readings, run.batches = mon.resolve_sensors(readings, catalog), numbered
    run.batch_audit(flushed_at).write.parquet(paths["audit_lines"])
    write_audit_files(spark.read.parquet(paths["audit_lines"]), paths["audit"])
    return paths


def lines_by_part(spark: SparkSession, folder: str, out_dir: str, stop: int | None = None) -> list[DataFrame]:
    """Each export file's lines up to line ``stop`` (by default half of them), and the lines after it.

    The two are stored apart, as if the second had landed after the stop: the
    run that reads one never opens the other.
    """
    lines = load(spark, folder, "telemetry_lines")
    sizes = lines.groupBy("source_file").agg(F.floor(F.count("*") / 2).alias("_stop"))
    after = F.col("line_no") > (F.col("_stop") if stop is None else F.lit(stop))
    lookup_join(lines, sizes, ["source_file"]).withColumn("_part", after.cast("int")).drop("_stop").write.partitionBy("_part").parquet(out_dir)
    stored = spark.read.schema(StructType([*lines.schema, StructField("_part", IntegerType())])).parquet(out_dir)
    return [stored.where(F.col("_part") == part).drop("_part") for part in (0, 1)]


def resumed_batch_audit(spark: SparkSession, folder: str, stop: int | None = None, batch_size: int = batching.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Stop every file run part way, resume it from the saved batches, and return all audit lines."""
    root = run_dir(spark, "resumed_batch_audit")
    catalog = kept(cat.sensor_catalog(load(spark, folder, "sensor_yaml_lines")), "catalog")
    first, rest = lines_by_part(spark, folder, os.path.join(root, "lines"), stop)
    part1 = audit_part(spark, first, catalog, os.path.join(root, "part-1"), final=False, batch_size=batch_size)
    part2 = audit_part(spark, rest, catalog, os.path.join(root, "part-2"), state_dir=part1["state"], batch_size=batch_size)
    return spark.read.parquet(part1["audit_lines"]).unionByName(spark.read.parquet(part2["audit_lines"]))


def resume_file_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stop every file run after half its lines, resume from the saved state, and return all log lines."""
    root = run_dir(spark, "resume_file_run")
    catalog = kept(cat.sensor_catalog(load(spark, folder, "sensor_yaml_lines")), "catalog")
    rules = kept(ru.rule_catalog(load(spark, folder, "rule_files")), "rules")
    first, rest = lines_by_part(spark, folder, os.path.join(root, "lines"))
    part1 = run_part(spark, first, catalog, rules, os.path.join(root, "part-1"), final=False)
    part2 = run_part(spark, rest, catalog, rules, os.path.join(root, "part-2"), state_dir=part1["state"], final=True)
    return spark.read.parquet(part1["log_lines"]).unionByName(spark.read.parquet(part2["log_lines"]))
