"""What late telemetry does to alarms: those that a live console missed or raised wrongly.

Only sensors with late readings can judge differently without them.  The fleet is
evaluated once over all readings, and those sensors a second time over the
readings that came in time.  Correlations follow from a frame's base alarms, so
they are compared only in frames whose base alarms differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitguard.operators import frames as fr
from orbitguard.operators.joins import lookup_join
from orbitguard.plans.table_jobs import ordered_alarms_table
from orbitguard.plans.table_run import TableRun
from orbitguard.session import kept

SENSOR, FRAME = ["spacecraft_id", "sensor_id"], ["spacecraft_id", "ts"]
_ONLY_FINAL, _ONLY_LIVE = 1, 2


def _views(final: DataFrame, live: DataFrame, key: list[str]) -> DataFrame:
    """Rows of both views by ``key``, with ``views``: in which of the two they are (1, 2, or 3 for both)."""
    both = final.select(*key, F.lit(_ONLY_FINAL).alias("_view")).unionByName(live.select(*key, F.lit(_ONLY_LIVE).alias("_view")))
    return both.groupBy(*key).agg(F.bit_or("_view").alias("views"))


def late_data_impact(spark: SparkSession, folder: str, max_delay_seconds: float = 600.0) -> DataFrame:
    """Frames with an alarm that readings later than ``max_delay_seconds`` add or take away.

    ``live_status`` is null where no reading of the frame came in time.
    """
    run = TableRun(spark, folder)
    in_time = F.unix_micros("received_at") - F.unix_micros("ts") <= F.lit(round(max_delay_seconds * 1_000_000))
    sensors = kept(run.deliveries.where(~in_time).select(*SENSOR).distinct().withColumn("touched", F.lit(True)), "touched")
    prompt = lookup_join(run.deliveries.where(in_time), sensors, SENSOR).drop("touched")
    live_run = TableRun(spark, folder, readings=prompt, rules=run.rules, catalog=run.catalog)

    final = kept(lookup_join(run.alarms, sensors, SENSOR, "left"), "final-alarms")
    again = kept(live_run.alarms, "live-alarms")
    touched = final.where("touched")
    changed = kept(_views(touched, again, [*FRAME, "rule_idx", "reading_id"]).where("views < 3").select(*FRAME).distinct(), "changed-frames")
    live = final.where("touched is null").drop("touched").unionByName(again)

    def alarms(base: DataFrame) -> DataFrame:
        return ordered_alarms_table(fr.frame_alarms(lookup_join(base, changed, FRAME), run.rules, run.layout))

    compared = _views(alarms(final), alarms(live), [*FRAME, "kind", "rule_idx", "reading_id"]).groupBy(*FRAME).agg(
        F.count_if(F.col("views") == _ONLY_FINAL).alias("missed_alarms"),
        F.count_if(F.col("views") == _ONLY_LIVE).alias("false_alarms"),
        F.bit_or("views").alias("views"),
    )
    seen = lookup_join(run.deliveries.where(in_time), changed, FRAME).select(*FRAME).distinct().withColumn("seen", F.lit(True))
    anomalous = lambda view: F.col("views").bitwiseAND(F.lit(view)) > 0
    return compared.join(seen, FRAME, "left").select(
        *FRAME,
        F.when(anomalous(_ONLY_LIVE), "ANOMALOUS").when(F.col("seen"), "NOMINAL").alias("live_status"),
        F.when(anomalous(_ONLY_FINAL), "ANOMALOUS").otherwise("NOMINAL").alias("final_status"),
        "missed_alarms",
        "false_alarms",
    )
