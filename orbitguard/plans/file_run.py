"""File runs: each CSV export file is monitored as a standalone run.

A file run validates its lines, numbers frames by runs of equal timestamp
text, evaluates its spacecraft's rules with line order as the series order,
and renders the nominal log, the alarm log and batch audit files.  All files
are processed together in one set of Spark jobs; ``source_file`` is part of
every key, so no file's work depends on another's.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitguard.operators import batching
from orbitguard.operators import frames as fr
from orbitguard.operators import monitoring as mon
from orbitguard.operators.series import prefix_before
from orbitguard.sinks import logs
from orbitguard.session import kept
from orbitguard.sources import catalog as cat
from orbitguard.sources import rules as ru
from orbitguard.sources import telemetry as tm
from orbitguard.sources.tables import load


def by_line_chunk(rows: DataFrame, chunk_lines: int = mon.FILE_CHUNK_LINES) -> DataFrame:
    """Add ``_fchunk`` (a block of line numbers) and hash partition by (source_file, _fchunk)."""
    return rows.withColumn("_fchunk", F.floor(F.col("seq") / chunk_lines)).repartition("source_file", "_fchunk")


def number_frames(valid: DataFrame, chunk_lines: int = mon.FILE_CHUNK_LINES) -> DataFrame:
    """Add frame_no: 1 for a file's first valid line, +1 whenever the ts text changes.

    Both the previous timestamp and the running count of changes are carried
    across line-number chunks, so one long file is spread over many tasks.
    Rows that already carry ``_fchunk`` are taken as partitioned by
    :func:`by_line_chunk` and are not shuffled again.
    """
    key, order = ["source_file"], ["seq"]
    rows = valid if "_fchunk" in valid.columns else by_line_chunk(valid, chunk_lines)
    with_prev = prefix_before(rows, key=key, chunk="_fchunk", order=order, aggs={"_prev_ts": ("last", F.col("ts"))})
    flagged = with_prev.withColumn(
        "_starts", (F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col("ts"))).cast("int")
    )
    counted = prefix_before(
        flagged, key=key, chunk="_fchunk", order=order, aggs={"_starts_before": ("sum", F.col("_starts"))}
    )
    return counted.withColumn("frame_no", (F.col("_starts_before") + F.col("_starts")).cast("long")).drop(
        "_prev_ts", "_starts", "_starts_before", "_fchunk"
    )


class FileRun:
    """Lazily built DataFrames of the file runs over a folder's export lines."""

    def __init__(self, spark: SparkSession, folder: str, batch_size: int = batching.DEFAULT_BATCH_SIZE,
                 lines: DataFrame | None = None, chunk_lines: int = mon.FILE_CHUNK_LINES,
                 catalog: DataFrame | None = None, rules: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        self.batch_size = batch_size
        self.layout = mon.file_layout(chunk_lines)
        self.chunk_lines = chunk_lines
        self._lines = lines
        self._catalog = catalog
        self._rules = rules

    @cached_property
    def lines(self) -> DataFrame:
        return self._lines if self._lines is not None else load(self.spark, self.folder, "telemetry_lines")

    @cached_property
    def catalog(self) -> DataFrame:
        if self._catalog is not None:
            return self._catalog
        return kept(cat.sensor_catalog(load(self.spark, self.folder, "sensor_yaml_lines")), "catalog")

    @cached_property
    def rules(self) -> DataFrame:
        if self._rules is not None:
            return self._rules
        return kept(ru.rule_catalog(load(self.spark, self.folder, "rule_files")), "rules")

    @cached_property
    def scan(self) -> DataFrame:
        return tm.telemetry_scan(self.lines)

    @cached_property
    def classified(self) -> DataFrame:
        """Every scanned line split and checked; written once
        because the frame numbering, the quarantine and the counts all read it.

        The lines are hash partitioned by file and line block first, which is
        the partitioning the frame numbering needs anyway, so the checks run
        in parallel after that one shuffle and the numbering adds none.
        """
        return kept(tm.classify_lines(by_line_chunk(self.scan, self.chunk_lines)), "lines")

    @cached_property
    def readings(self) -> DataFrame:
        """Valid lines with frame_no and the known flag."""
        valid = self.classified.where(F.col("reject_reason").isNull()).select(
            "source_file", "spacecraft_id", "seq", F.col("f_ts").alias("ts"), F.col("f_sensor").alias("sensor_id"),
            "value", "_fchunk",
        )
        valid = number_frames(valid, self.chunk_lines)
        return kept(mon.resolve_sensors(valid, self.catalog), "readings")

    @cached_property
    def timeline(self) -> DataFrame:
        """Known readings numbered per file and sensor; written once because rule evaluation reads it per row and per chunk summary."""
        series = mon.known_series(self.readings, self.layout)
        return kept(mon.sensor_timeline(series, self.layout.series_key, list(self.layout.order)), "timeline")

    @cached_property
    def judged(self) -> DataFrame:
        from orbitguard.operators.series import evaluate_base_rules

        bound = mon.bind_rules(self.timeline, self.rules)
        return evaluate_base_rules(bound, self.layout.series_key, list(self.layout.order))

    @cached_property
    def alarms(self) -> DataFrame:
        return self.judged.where("fired")

    @cached_property
    def frames(self) -> DataFrame:
        return fr.frame_results(self.readings, self.alarms, self.rules, self.layout, attrs=("spacecraft_id", "ts"))

    @cached_property
    def batches(self) -> DataFrame:
        """Each frame's count batch: one small row per frame, kept because the
        audit files and the run summary both need it."""
        frames = self.frames.select("source_file", "frame_no", "n_readings")
        return kept(batching.count_batches(frames, self.batch_size), "batches")

    def file_alarms(self) -> DataFrame:
        return self.frames.select("source_file", "frame_no", "ts", F.posexplode("ordered").alias("pos", "a")).select(
            "source_file",
            "frame_no",
            (F.col("pos") + 1).cast("long").alias("alarm_rank"),
            "ts",
            F.col("a.kind").alias("kind"),
            F.col("a.rule_idx").alias("rule_idx"),
            F.col("a.rule_id").alias("rule_id"),
            F.col("a.priority").alias("priority"),
            F.col("a.rid").alias("seq"),
            F.col("a.sensors").alias("sensors"),
            F.col("a.values").alias("values"),
        )

    def nominal_log(self) -> DataFrame:
        nominal = self.frames.where(F.col("status") == "NOMINAL")
        return nominal.select(
            "source_file",
            "frame_no",
            logs.nominal_line(F.col("ts"), F.col("sensor_ids"), F.col("values"), F.col("unknown")).alias("line"),
        )

    def alarm_log(self) -> DataFrame:
        rows = self.file_alarms()
        return rows.select(
            "source_file",
            "frame_no",
            "alarm_rank",
            logs.alarm_line(F.col("ts"), F.col("rule_id"), F.col("priority"), F.col("sensors"), F.col("values")).alias(
                "line"
            ),
        )

    def batch_summary(self) -> DataFrame:
        framed = self.frames.select("source_file", "frame_no", "n_readings", "status").join(
            self.batches, ["source_file", "frame_no"]
        )
        return framed.groupBy("source_file", "batch_no").agg(
            F.count("*").alias("frames"),
            F.sum("n_readings").alias("readings"),
            F.count_if(F.col("status") == "NOMINAL").alias("nominal_frames"),
            F.count_if(F.col("status") == "ANOMALOUS").alias("anomalous_frames"),
        )

    def batch_audit(self, flushed_at: str = logs.DEFAULT_FLUSHED_AT) -> DataFrame:
        """Every audit file line: three header lines per batch, then its readings by line number.

        A batch holds at most N readings plus one frame, so numbering its lines
        with a window per batch stays within one bounded task.
        """
        from pyspark.sql import Window

        rows = self.readings.join(self.batches, ["source_file", "frame_no"])
        order = Window.partitionBy("source_file", "batch_no").orderBy("seq")
        body = rows.select(
            "source_file",
            "batch_no",
            (F.row_number().over(order) + 3).cast("long").alias("line_no"),
            logs.audit_reading_line(F.col("ts"), F.col("sensor_id"), F.col("known"), F.col("value")).alias("line"),
        )
        sizes = rows.groupBy("source_file", "batch_no").agg(F.count("*").alias("readings"))
        return logs.audit_header_lines(sizes, flushed_at).unionByName(body)

    def ingest_counts(self) -> DataFrame:
        return tm.ingest_counts(self.lines, self.classified, self.catalog)

    def run_summary(self) -> DataFrame:
        counts = self.ingest_counts().select("source_file", "total_lines", "valid_lines", "invalid_lines")
        per_frame = self.frames.groupBy("source_file").agg(
            F.count("*").alias("frames"),
            F.count_if(F.col("status") == "NOMINAL").alias("nominal_frames"),
            F.count_if(F.col("status") == "ANOMALOUS").alias("anomalous_frames"),
            F.sum(F.col("n_base") + F.col("n_corr")).alias("alarms"),
        )
        per_batch = self.batches.groupBy("source_file").agg(F.max("batch_no").alias("batches"))
        zero = F.lit(0).cast("long")
        out = counts.join(per_frame, "source_file", "left").join(per_batch, "source_file", "left")
        return out.select(
            "source_file",
            "total_lines",
            "valid_lines",
            "invalid_lines",
            *[F.coalesce(c, zero).cast("long").alias(c) for c in ("frames", "nominal_frames", "anomalous_frames",
                                                                   "alarms", "batches")],
        )

    def log_lines(self) -> DataFrame:
        """Both logs of every file with 1-based line order.

        The line order is a running count per file and log, carried across
        frame-number chunks like the series numbering.
        """
        nominal = self.nominal_log().select(
            "source_file", F.lit("valid_data").alias("log"), "frame_no", F.lit(0).cast("long").alias("alarm_rank"), "line"
        )
        alarms = self.alarm_log().select("source_file", F.lit("alarms").alias("log"), "frame_no", "alarm_rank", "line")
        both = nominal.unionByName(alarms).withColumn("_lchunk", F.floor(F.col("frame_no") / self.chunk_lines))
        ordered = prefix_before(
            both,
            key=["source_file", "log"],
            chunk="_lchunk",
            order=["frame_no", "alarm_rank"],
            aggs={"_before": ("count", F.lit(1))},
        )
        return ordered.select("source_file", "log", (F.col("_before") + 1).cast("long").alias("line_order"), "line")
