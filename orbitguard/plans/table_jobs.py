"""Table jobs over the delivered readings: each takes (spark, folder) and returns a DataFrame.

The folder holds the landing tables ``sensor_readings``, ``sensor_yaml_lines``
and ``rule_files``.  Jobs that write tables put them in a fresh folder under
the session's shared work folder and return the main table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitguard.functions.time import day_of, hour_start_of
from orbitguard.operators.joins import lookup_join
from orbitguard.operators.series import prefix_before
from orbitguard.plans.table_run import ALARM_COLUMNS, TableRun
from orbitguard.session import run_dir
from orbitguard.sources import readings as rd
from orbitguard.sources.rules import BASE_TYPES


# ---------------------------------------------------------------- ingest


def clean_readings_table(run: TableRun, out_dir: str) -> dict[str, str]:
    """Write the clean readings table, the quarantine and the redelivery count."""
    paths = {name: os.path.join(out_dir, name) for name in ("clean_readings", "quarantine", "redeliveries")}
    run.clean.write.mode("overwrite").parquet(paths["clean_readings"])
    rd.reading_quarantine(run.readings).write.mode("overwrite").parquet(paths["quarantine"])
    rd.redelivered_row_count(run.readings).write.mode("overwrite").parquet(paths["redeliveries"])
    return paths


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate delivered readings, collapse redeliveries and write the clean table."""
    paths = clean_readings_table(TableRun(spark, folder), run_dir(spark, "clean_readings"))
    return spark.read.parquet(paths["clean_readings"])


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Readings delivered more than once, with the number of rows."""
    return rd.repeated_deliveries(TableRun(spark, folder).readings)


def late_readings(spark: SparkSession, folder: str, max_delay_seconds: float = 600.0) -> DataFrame:
    """Per spacecraft: readings, late ones, the largest delay and out-of-order arrivals."""
    return rd.late_readings(TableRun(spark, folder).clean, max_delay_seconds)


# ---------------------------------------------------------------- catalog match


def resolve_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings flagged known or unknown against their spacecraft's catalog."""
    run = TableRun(spark, folder)
    from orbitguard.operators.monitoring import resolve_sensors as resolve

    return resolve(run.clean, run.catalog).select(
        "reading_id", "spacecraft_id", "sensor_id", "ts", "value", "known", "ordinal"
    )


def unknown_sensor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor ids in the readings that their spacecraft's catalog lacks."""
    run = TableRun(spark, folder)
    unknown = run.resolved.where(~F.col("known")).dropDuplicates(["reading_id"])
    return unknown.groupBy("spacecraft_id", "sensor_id").agg(
        F.count("*").alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog sensor's clean reading count and time span."""
    run = TableRun(spark, folder)
    known = run.resolved.where("known")
    stats = known.groupBy("spacecraft_id", "sensor_id").agg(
        F.count_distinct("reading_id").alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return (
        run.catalog.join(stats, ["spacecraft_id", "sensor_id"], "left")
        .select(
            "spacecraft_id",
            "sensor_id",
            F.coalesce("readings", F.lit(0)).alias("readings"),
            "first_ts",
            "last_ts",
        )
    )


# ---------------------------------------------------------------- series and base rules


def sensor_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Known readings numbered in series order, with the previous value."""
    return TableRun(spark, folder).timeline.select(
        "reading_id", "spacecraft_id", "sensor_id", "ts", "value", "rn", "prev_value"
    )


def bind_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each known reading paired with every base rule on its sensor."""
    run = TableRun(spark, folder)
    from orbitguard.operators.monitoring import bind_rules as bind

    return bind(run.series, run.rules).select(
        "reading_id", "spacecraft_id", "sensor_id", "ts", "value",
        "rule_idx", "rule_id", "type", "op", "threshold", "consecutive", "priority",
    )


def threshold_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that break a threshold rule of their sensor.

    Threshold rules need no series order, so this job skips the series
    windows: readings are judged where they are read and only the (few)
    alarms are collapsed over redeliveries.
    """
    run = TableRun(spark, folder)
    from orbitguard.functions.compare import compare
    from orbitguard.operators.monitoring import bind_rules as bind

    known = run.resolved.where("known")
    bound = bind(known, run.rules.where(F.col("type") == "threshold"))
    fired = bound.where(compare(F.col("value"), F.col("op"), F.col("threshold")))
    return fired.dropDuplicates(["reading_id", "rule_idx"]).select(*ALARM_COLUMNS)


def step_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose change from the sensor's previous reading meets a step rule."""
    return TableRun(spark, folder).base_alarm_rows("step_diff")


def persistence_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The Nth and later consecutive breaches of a persistence rule, with the streak."""
    return TableRun(spark, folder).base_alarm_rows("stateful", extra=("streak",))


def base_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """All threshold, step and persistence alarms in one table."""
    return TableRun(spark, folder).alarms.select(*ALARM_COLUMNS, F.col("type").alias("rule_type"))


def sensor_state(spark: SparkSession, folder: str) -> DataFrame:
    """The state each known sensor carries at the end of the input."""
    run = TableRun(spark, folder)
    last = run.timeline.groupBy("spacecraft_id", "sensor_id").agg(
        F.count("*").alias("readings"),
        F.max_by(F.struct("ts", "value"), "rn").alias("last"),
    )
    streaks = (
        run.judged.where(F.col("type") == "stateful")
        .groupBy("spacecraft_id", "sensor_id", "rule_idx")
        .agg(F.max_by("streak", "rn").alias("streak"))
        .groupBy("spacecraft_id", "sensor_id")
        .agg(F.array_sort(F.collect_list(F.struct("rule_idx", "streak"))).alias("s"))
    )
    return last.join(streaks, ["spacecraft_id", "sensor_id"], "left").select(
        "spacecraft_id",
        "sensor_id",
        "readings",
        F.col("last.ts").alias("last_ts"),
        F.col("last.value").alias("last_value"),
        F.coalesce(F.col("s.rule_idx"), F.array().cast("array<int>")).alias("rule_idxs"),
        F.coalesce(F.col("s.streak"), F.array().cast("array<bigint>")).alias("streaks"),
    )


# ---------------------------------------------------------------- frames


def frame_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Each frame's clean readings in arrival order."""
    from orbitguard.operators.frames import frame_readings

    run = TableRun(spark, folder)
    return frame_readings(run.resolved, run.layout).select("spacecraft_id", "ts", "n_readings", "sensor_ids", "values")


def frame_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every frame labelled NOMINAL or ANOMALOUS with its alarm counts."""
    return TableRun(spark, folder).frames.select(
        "spacecraft_id",
        "ts",
        "n_readings",
        F.col("n_base").alias("base_alarms"),
        F.col("n_corr").alias("correlation_alarms"),
        "status",
    )


def correlation_and(spark: SparkSession, folder: str) -> DataFrame:
    """AND correlations whose listed base rules all fired in a frame."""
    rows = TableRun(spark, folder).correlation_rows()
    return rows.where(F.col("logic") == "AND").select("spacecraft_id", "ts", "rule_idx", "rule_id", "priority")


def correlation_or(spark: SparkSession, folder: str) -> DataFrame:
    """OR correlations of which at least one listed base rule fired in a frame."""
    rows = TableRun(spark, folder).correlation_rows()
    return rows.where(F.col("logic") == "OR").select("spacecraft_id", "ts", "rule_idx", "rule_id", "priority")


def correlation_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor and value behind each fired condition of a correlation alarm."""
    rows = TableRun(spark, folder).correlation_rows()
    return rows.select("spacecraft_id", "ts", "rule_idx", "evidence_sensors", "evidence_values")


def correlation_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """All correlation alarms with their logic and evidence."""
    return TableRun(spark, folder).correlation_rows()


def ordered_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Every alarm of every frame with its rank for the alarm log."""
    return TableRun(spark, folder).ordered_rows()


def _frame_counts(frames: DataFrame) -> DataFrame:
    return frames.groupBy("spacecraft_id").agg(
        F.count("*").alias("frames"),
        F.count_if(F.col("status") == "NOMINAL").alias("nominal_frames"),
        F.count_if(F.col("status") == "ANOMALOUS").alias("anomalous_frames"),
        F.sum(F.col("n_base") + F.col("n_corr")).alias("alarms"),
    )


def frame_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frames, nominal and anomalous frames and alarms per spacecraft."""
    return _frame_counts(TableRun(spark, folder).frames)


def anomalous_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalous frames with alarm counts, top priority and the rules that fired."""
    frames = TableRun(spark, folder).frames.where(F.col("status") == "ANOMALOUS")
    top = F.expr("array_max(transform(ordered, a -> -a.k_priority))")
    return frames.select(
        "spacecraft_id",
        "ts",
        "n_readings",
        (F.col("n_base") + F.col("n_corr")).alias("alarms"),
        F.when(top == 2, "HIGH").when(top == 1, "MEDIUM").otherwise("LOW").alias("top_priority"),
        F.array_sort(F.array_distinct(F.col("ordered.rule_id"))).alias("rule_ids"),
    )


def nominal_frames_table(frames: DataFrame) -> DataFrame:
    return frames.where(F.col("status") == "NOMINAL").select(
        "spacecraft_id", "ts", "n_readings", "sensor_ids", "values", "unknown"
    )


def nominal_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Frames without alarms, with every reading."""
    return nominal_frames_table(TableRun(spark, folder).frames)


def frame_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per frame: catalogued sensors present and missing, unknown and repeated readings."""
    from orbitguard.operators.frames import frame_readings

    run = TableRun(spark, folder)
    frames = frame_readings(run.resolved, run.layout)
    ids = run.catalog.groupBy("spacecraft_id").agg(F.collect_list("sensor_id").alias("catalog_ids"))
    known_ids = F.expr("transform(filter(arrays_zip(sensor_ids, unknown), p -> NOT p.unknown), p -> p.sensor_ids)")
    out = lookup_join(frames.withColumn("_known", known_ids), ids, ["spacecraft_id"], "left")
    catalog_ids = F.coalesce(F.col("catalog_ids"), F.array().cast("array<string>"))
    return out.select(
        "spacecraft_id",
        "ts",
        F.size(catalog_ids).cast("long").alias("catalog_sensors"),
        F.size(F.array_distinct("_known")).cast("long").alias("present_sensors"),
        F.array_sort(F.array_except(catalog_ids, F.col("_known"))).alias("missing_sensors"),
        F.size(F.filter("unknown", lambda u: u)).cast("long").alias("unknown_readings"),
        (F.size("_known") - F.size(F.array_distinct("_known"))).cast("long").alias("repeated_readings"),
    )


def monitor_table(frames: DataFrame) -> DataFrame:
    """The monitor's one row per frame: a nominal snapshot or the ordered alarms."""
    nominal = F.col("status") == "NOMINAL"
    empty_s, empty_d = F.array().cast("array<string>"), F.array().cast("array<double>")
    return frames.select(
        "spacecraft_id",
        "ts",
        "status",
        F.when(nominal, F.col("sensor_ids")).otherwise(empty_s).alias("sensor_ids"),
        F.when(nominal, F.col("values")).otherwise(empty_d).alias("values"),
        F.when(nominal, empty_s).otherwise(F.col("ordered.rule_id")).alias("alarm_rule_ids"),
        F.when(nominal, empty_s).otherwise(F.col("ordered.priority")).alias("alarm_priorities"),
    )


def ordered_alarms_table(frames: DataFrame) -> DataFrame:
    return frames.select("spacecraft_id", "ts", F.posexplode("ordered").alias("pos", "a")).select(
        "spacecraft_id",
        "ts",
        (F.col("pos") + 1).cast("long").alias("alarm_rank"),
        F.col("a.kind").alias("kind"),
        F.col("a.rule_idx").alias("rule_idx"),
        F.col("a.rule_id").alias("rule_id"),
        F.col("a.priority").alias("priority"),
        F.col("a.rid").alias("reading_id"),
        F.col("a.sensors").alias("sensors"),
        F.col("a.values").alias("values"),
    )


def write_monitor(run: TableRun, out_dir: str) -> dict[str, str]:
    """Run the monitor once and write its tables.

    The per-frame results are written first; the alarm table, the nominal
    frames, the per-spacecraft counts and the monitor table are then read from
    that one written table, so the evaluation is not repeated per sink and a
    lost executor never forces it to start over.
    """
    spark = run.spark
    names = ("frames", "monitor", "ordered_alarms", "nominal_snapshots", "frame_counts")
    paths = {n: os.path.join(out_dir, n) for n in names}
    run.frames.write.mode("overwrite").parquet(paths["frames"])
    frames = spark.read.parquet(paths["frames"])
    monitor_table(frames).write.mode("overwrite").parquet(paths["monitor"])
    ordered_alarms_table(frames).write.mode("overwrite").parquet(paths["ordered_alarms"])
    nominal_frames_table(frames).write.mode("overwrite").parquet(paths["nominal_snapshots"])
    _frame_counts(frames).write.mode("overwrite").parquet(paths["frame_counts"])
    return paths


def monitor(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship job: every frame's nominal snapshot or its ordered alarms."""
    run = TableRun(spark, folder)
    paths = write_monitor(run, run_dir(spark, "monitor"))
    return spark.read.parquet(paths["monitor"])


# ---------------------------------------------------------------- reports


def alarm_counts_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms per rule over the whole history, rules that never fired included."""
    run = TableRun(spark, folder)
    base = run.alarms.groupBy("spacecraft_id", "rule_idx").agg(F.count("*").alias("n"))
    corr = run.correlation_rows().groupBy("spacecraft_id", "rule_idx").agg(F.count("*").alias("n"))
    counts = base.unionByName(corr)
    return run.rules.join(counts, ["spacecraft_id", "rule_idx"], "left").select(
        "spacecraft_id", "rule_idx", "rule_id", "type", F.coalesce("n", F.lit(0)).cast("long").alias("alarms")
    )


def alarm_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms and alarmed frames per spacecraft, UTC hour and priority."""
    rows = TableRun(spark, folder).ordered_rows().withColumn("hour_start", hour_start_of(F.col("ts")))
    return rows.groupBy("spacecraft_id", "hour_start", "priority").agg(
        F.count("*").alias("alarms"), F.count_distinct("ts").alias("frames")
    )


def noisiest_sensors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each spacecraft's top-k sensors by base alarm count (a top-k report)."""
    per_sensor = TableRun(spark, folder).alarms.groupBy("spacecraft_id", "sensor_id").agg(
        F.count("*").alias("alarms"), F.count_distinct("rule_idx").alias("rules")
    )
    order = Window.partitionBy("spacecraft_id").orderBy(F.desc("alarms"), "sensor_id")
    ranked = per_sensor.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("spacecraft_id", "rank", "sensor_id", "alarms", "rules")


def alarm_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of alarms of one rule on one sensor with no quiet reading between them.

    Gaps and islands: among a (rule, sensor)'s alarms numbered in series order,
    ``rn - alarm number`` is constant within an episode and grows at each
    quiet reading.  Both numberings are chunked, so a busy sensor is spread
    over many tasks.
    """
    run = TableRun(spark, folder)
    key = ["spacecraft_id", "sensor_id", "rule_idx"]
    alarms = run.alarms.select(*key, "_chunk", "ts", "reading_id", "rn", "rule_id", "value")
    numbered = prefix_before(
        alarms, key=key, chunk="_chunk", order=["ts", "reading_id"], aggs={"_before": ("count", F.lit(1))}
    ).withColumn("_island", F.col("rn") - F.col("_before"))
    episodes = numbered.groupBy(*key, "_island").agg(
        F.first("rule_id").alias("rule_id"),
        F.min(F.struct("ts", "reading_id")).alias("_first"),
        F.max(F.struct("ts", "reading_id")).alias("_last"),
        F.count("*").alias("alarms"),
        F.max("value").alias("peak_value"),
    )
    episodes = episodes.withColumn("_echunk", F.floor(F.unix_micros("_first.ts") / run.chunk_micros))
    counted = prefix_before(
        episodes, key=key, chunk="_echunk", order=["_island"], aggs={"_n": ("count", F.lit(1))}
    )
    return counted.select(
        "spacecraft_id",
        "rule_idx",
        "sensor_id",
        (F.col("_n") + 1).cast("long").alias("episode_no"),
        "rule_id",
        F.col("_first.ts").alias("start_ts"),
        F.col("_last.ts").alias("end_ts"),
        F.col("_first.reading_id").alias("first_reading_id"),
        "alarms",
        "peak_value",
    )


def first_alarm_per_rule(spark: SparkSession, folder: str) -> DataFrame:
    """When each base rule first fired and on which reading."""
    first = TableRun(spark, folder).alarms.groupBy("spacecraft_id", "rule_idx").agg(
        F.min(F.struct("ts", "reading_id", "rule_id", "sensor_id", "value")).alias("f")
    )
    return first.select(
        "spacecraft_id",
        "rule_idx",
        F.col("f.rule_id").alias("rule_id"),
        F.col("f.ts").alias("first_ts"),
        F.col("f.reading_id").alias("reading_id"),
        F.col("f.sensor_id").alias("sensor_id"),
        F.col("f.value").alias("value"),
    )


def sensor_silence(spark: SparkSession, folder: str, max_gap_seconds: float = 3600.0) -> DataFrame:
    """Stretches longer than ``max_gap_seconds`` without a clean reading of a known sensor."""
    run = TableRun(spark, folder)
    with_prev = prefix_before(
        run.series,
        key=run.layout.series_key,
        chunk="_chunk",
        order=list(run.layout.order),
        aggs={"_prev_ts": ("last", F.col("ts"))},
    )
    gap = (F.unix_micros("ts") - F.unix_micros("_prev_ts")) / 1e6
    return with_prev.where(gap > max_gap_seconds).select(
        "spacecraft_id",
        "sensor_id",
        F.col("_prev_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def sensor_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: readings, NaN and infinite values, finite min/max/mean."""
    clean = TableRun(spark, folder).clean
    v = F.col("value")
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    fv = F.when(finite, v)
    return clean.groupBy("spacecraft_id", "sensor_id", day_of(F.col("ts")).alias("day")).agg(
        F.count("*").alias("readings"),
        F.count_if(F.isnan(v)).alias("nan_values"),
        F.count_if(F.abs(v) == F.lit(float("inf"))).alias("inf_values"),
        F.min(fv).alias("min_value"),
        F.max(fv).alias("max_value"),
        F.avg(fv).alias("mean_value"),
    )


def sensor_value_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each known sensor's finite values.

    ``percentile_approx`` merges per-partition sketches, so a busy sensor needs
    no single task; with ``accuracy`` 10000 the rank error is at most n/10000.
    """
    run = TableRun(spark, folder)
    v = F.col("value")
    finite = run.series.where(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    q = finite.groupBy("spacecraft_id", "sensor_id").agg(
        F.count("*").alias("n"), F.percentile_approx("value", [0.01, 0.5, 0.99], accuracy).alias("q")
    )
    return q.select("spacecraft_id", "sensor_id", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p99"))


def rule_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How often each base rule fires among the readings it judges."""
    run = TableRun(spark, folder)
    counts = run.judged.groupBy("spacecraft_id", "rule_idx").agg(
        F.count("*").alias("evaluated"), F.count_if("fired").alias("alarms")
    )
    base = run.rules.where(F.col("type").isin(*BASE_TYPES))
    out = base.join(counts, ["spacecraft_id", "rule_idx"], "left").select(
        "spacecraft_id",
        "rule_idx",
        "rule_id",
        F.coalesce("evaluated", F.lit(0)).cast("long").alias("evaluated"),
        F.coalesce("alarms", F.lit(0)).cast("long").alias("alarms"),
    )
    return out.withColumn(
        "hit_rate", F.when(F.col("evaluated") > 0, F.col("alarms") / F.col("evaluated"))
    )


def fleet_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per spacecraft and UTC day: frames, anomalous frames, alarms by priority."""
    frames = TableRun(spark, folder).frames

    def of(p: str):
        return F.sum(F.when(F.col("ordered").isNull(), 0).otherwise(F.size(F.filter("ordered", lambda a: a["priority"] == p)))).cast("long")

    return frames.groupBy("spacecraft_id", day_of(F.col("ts")).alias("day")).agg(
        F.count("*").alias("frames"),
        F.count_if(F.col("status") == "ANOMALOUS").alias("anomalous_frames"),
        of("HIGH").alias("high_alarms"),
        of("MEDIUM").alias("medium_alarms"),
        of("LOW").alias("low_alarms"),
    )
