"""Jobs over the history of rule files: what changed, and monitoring through all changes.

Each upload of a spacecraft's rule file is read like a current one.  A rejected
upload changes nothing; it is recorded with its error.  An accepted one is in
force until the next accepted one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitguard.operators import frames as fr
from orbitguard.operators import monitoring as mon
from orbitguard.operators.joins import lookup_join
from orbitguard.operators.series import evaluate_base_rules, sensor_timeline
from orbitguard.plans.table_jobs import ordered_alarms_table
from orbitguard.session import kept, run_dir
from orbitguard.sources import catalog as cat
from orbitguard.sources import readings as rd
from orbitguard.sources import rules as ru
from orbitguard.sources.tables import load

RULE_FIELDS = ("type", "sensor_id", "op", "threshold", "priority", "consecutive", "logic", "conditions")


class RuleHistory:
    """The uploads of a folder: which were accepted, and the rules of each.

    ``rules`` has the columns of the rule catalog, with the upload's id as text in
    place of the spacecraft, so that every upload is a rule set of its own.
    """

    def __init__(self, uploads: DataFrame, out_dir: str):
        files = uploads.select(F.col("upload_id").alias("file_id"), F.col("upload_id").cast("string").alias("spacecraft_id"), "file_name", "body")
        errors = ru.rule_file_errors(files).select(F.col("file_id").alias("upload_id"), "error", "element_index")
        paths = {name: os.path.join(out_dir, name) for name in ("rejected_uploads", "rules")}
        uploads.join(errors, "upload_id").drop("body").write.parquet(paths["rejected_uploads"])
        ru.rule_catalog(files).write.parquet(paths["rules"])
        spark = uploads.sparkSession
        self.rejected = spark.read.parquet(paths["rejected_uploads"])
        self.rules = spark.read.parquet(paths["rules"])
        self.accepted = uploads.drop("body").join(self.rejected.select("upload_id"), "upload_id", "left_anti")


def rule_changes(history: RuleHistory) -> DataFrame:
    """Rules added, removed or changed by each accepted upload against the accepted one before it.

    Every upload's rules are laid beside the next upload's by number, so one
    grouping compares all pairs of successive uploads, and no rule set is
    joined with another.
    """
    order = Window.partitionBy("spacecraft_id").orderBy("uploaded_at", "upload_id")
    numbered = kept(history.accepted.select("upload_id", "spacecraft_id", "uploaded_at", F.row_number().over(order).alias("version")), "uploads")
    copies = Window.partitionBy("spacecraft_id", "rule_id").orderBy("rule_idx")
    rules = history.rules.withColumn("copy_no", F.row_number().over(copies).cast("int")).select(
        F.col("spacecraft_id").cast("long").alias("upload_id"), "rule_id", "copy_no", F.struct(*RULE_FIELDS).alias("rule")
    )
    versions = lookup_join(rules, numbered, ["upload_id"]).drop("upload_id", "uploaded_at")
    nothing = F.lit(None).cast(versions.schema["rule"].dataType)
    key = ["spacecraft_id", "version", "rule_id", "copy_no"]
    new = versions.select(*key, F.col("rule").alias("new"), nothing.alias("old"))
    old = versions.withColumn("version", F.col("version") + 1).select(*key, nothing.alias("new"), F.col("rule").alias("old"))
    both = new.unionByName(old).groupBy(*key).agg(F.first("new", ignorenulls=True).alias("new"), F.first("old", ignorenulls=True).alias("old"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{f}").eqNullSafe(F.col(f"old.{f}")), F.lit(f)) for f in sorted(RULE_FIELDS)]))
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    compared = both.withColumn("change", kind).where("change is not null")
    fields = F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>"))
    # The last upload's rules have no later upload to be compared with; the join drops them.
    return lookup_join(compared, numbered, ["spacecraft_id", "version"]).select(
        "upload_id", "rule_id", "copy_no", "spacecraft_id", "uploaded_at", "change", fields.alias("changed_fields")
    )


def rule_file_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rules added, removed or changed by each upload; rejected uploads are written with their errors."""
    return rule_changes(RuleHistory(load(spark, folder, "rule_file_uploads"), run_dir(spark, "rule_file_history")))


def in_force(readings: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add ``upload_id``: the accepted upload in force at each reading's ts.

    Of several uploads at one time the largest id counts.  Readings before the
    first accepted upload are dropped.  A spacecraft's uploads travel as one
    sorted array, so the readings stay where they are.
    """
    upload = F.struct("uploaded_at", "upload_id")
    periods = accepted.groupBy("spacecraft_id").agg(F.array_sort(F.collect_list(upload)).alias("_uploads"))
    latest = F.array_max(F.filter("_uploads", lambda u: u["uploaded_at"] <= F.col("ts")))
    found = lookup_join(readings, periods, ["spacecraft_id"]).withColumn("upload_id", latest["upload_id"])
    return found.where("upload_id is not null").drop("_uploads")


def versioned_alarms(readings: DataFrame, catalog: DataFrame, history: RuleHistory, chunk_micros: int = mon.TABLE_CHUNK_MICROS) -> DataFrame:
    """Every alarm of every frame, judged by the upload in force at the frame's time.

    Each upload is a monitoring run of its own: its id stands in for the
    spacecraft through the series, the rules and the frames, so that previous
    values and streaks begin anew with every accepted upload.  Only sensors that
    have a base rule in the upload enter the series.
    """
    layout = mon.table_layout(chunk_micros)
    versioned = in_force(mon.resolve_sensors(rd.clean_deliveries(readings), catalog).where("known"), history.accepted)
    runs = versioned.withColumn("spacecraft_id", F.col("upload_id").cast("string"))
    ruled = ru.base_rules(history.rules).select("spacecraft_id", "sensor_id").distinct()
    series = kept(mon.known_series(lookup_join(runs, ruled, ["spacecraft_id", "sensor_id"]), layout), "series")
    timeline = kept(sensor_timeline(series, layout.series_key, list(layout.order)), "timeline")
    judged = evaluate_base_rules(mon.bind_rules(timeline, history.rules), layout.series_key, list(layout.order))
    alarms = ordered_alarms_table(fr.frame_alarms(judged.where("fired"), history.rules, layout))
    owners = history.accepted.select(F.col("upload_id").cast("string").alias("_run"), F.col("spacecraft_id").alias("_owner"), "upload_id")
    owned = lookup_join(alarms.withColumnRenamed("spacecraft_id", "_run"), owners, ["_run"])
    return owned.select(
        F.col("_owner").alias("spacecraft_id"), "ts", "alarm_rank", "upload_id", "kind", "rule_idx", "rule_id", "priority", "reading_id", "sensors", "values"
    )


def versioned_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the fleet through all its rule changes; rejected uploads are written with their errors."""
    history = RuleHistory(load(spark, folder, "rule_file_uploads"), run_dir(spark, "versioned_monitor"))
    catalog = kept(cat.sensor_catalog(load(spark, folder, "sensor_yaml_lines")), "catalog")
    return versioned_alarms(load(spark, folder, "sensor_readings"), catalog, history)
