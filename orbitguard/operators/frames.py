"""Per-frame work: snapshots, fired sets, correlations and alarm order.

A frame is bounded by its spacecraft's catalog (one sample time of one
spacecraft, or one timestamp run of a file), so its readings and alarms are
gathered into arrays and the correlation and ordering logic runs as
higher-order functions on those arrays: no join explodes frames by rules and
no second shuffle re-groups them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitguard.operators.joins import lookup_join
from orbitguard.operators.monitoring import Layout
from orbitguard.operators.tasks import dealt
from orbitguard.sources.rules import correlation_rules

_PRIORITY_RANK = "CASE {p} WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 1 ELSE 0 END"


def frame_readings(resolved: DataFrame, layout: Layout, attrs: tuple[str, ...] = ()) -> DataFrame:
    """One row per frame: n_readings and its readings in id order.

    Columns: frame key, ``attrs`` (constant within a frame), n_readings,
    sensor_ids, values, unknown (true where the sensor is outside the catalog).
    """
    frame = list(layout.frame)
    gathered = dealt(resolved, frame, layout.tasks).groupBy(*frame).agg(
        *[F.first(a).alias(a) for a in attrs],
        F.array_sort(
            F.collect_list(F.struct(F.col(layout.rid).alias("rid"), "sensor_id", "value", (~F.col("known")).alias("unknown")))
        ).alias("_r"),
    )
    if layout.redelivered:  # copies of a reading stand next to each other
        first = F.filter("_r", lambda r, i: ~F.get(F.col("_r"), i - 1)["rid"].eqNullSafe(r["rid"]))
        gathered = gathered.withColumn("_r", first)
    return gathered.select(
        *frame,
        *attrs,
        F.size("_r").cast("long").alias("n_readings"),
        F.col("_r.sensor_id").alias("sensor_ids"),
        F.col("_r.value").alias("values"),
        F.col("_r.unknown").alias("unknown"),
    )


def correlation_sets(rules: DataFrame) -> DataFrame:
    """Each spacecraft's AND/OR correlation rules as one array column ``corr``."""
    return correlation_rules(rules).groupBy("spacecraft_id").agg(
        F.array_sort(F.collect_list(F.struct("rule_idx", "rule_id", "priority", "logic", "conditions"))).alias("corr")
    )


def frame_alarms(alarms: DataFrame, rules: DataFrame, layout: Layout) -> DataFrame:
    """One row per anomalous frame with its base, correlation and ordered alarms.

    Columns: frame key, spacecraft_id, ``base`` (base alarms by id), ``corr_alarms``
    (fired correlations with evidence, by rule_idx) and ``ordered`` (every alarm
    by priority, rule id, kind, reading id and rule_idx).
    """
    frame = list(layout.frame)
    keep = [c for c in ("spacecraft_id",) if c not in frame]
    per_frame = (
        dealt(alarms, frame, layout.tasks)
        .groupBy(*frame)
        .agg(
            *[F.first(c).alias(c) for c in keep],
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col(layout.rid).alias("rid"),
                        "rule_idx",
                        "rule_id",
                        "sensor_id",
                        "value",
                        "priority",
                        F.col("type").alias("rule_type"),
                    )
                )
            ).alias("base"),
        )
    )
    with_rules = lookup_join(per_frame, correlation_sets(rules), ["spacecraft_id"], "left")
    corr_alarms = F.expr(
        """
        filter(
          transform(coalesce(corr, array()), r -> named_struct(
            'rule_idx', r.rule_idx, 'rule_id', r.rule_id, 'priority', r.priority, 'logic', r.logic,
            'fires', CASE WHEN r.logic = 'AND'
                          THEN forall(r.conditions, c -> exists(base, a -> a.rule_id = c))
                          ELSE exists(r.conditions, c -> exists(base, a -> a.rule_id = c)) END,
            'evidence', transform(
                filter(r.conditions, c -> exists(base, a -> a.rule_id = c)),
                c -> element_at(filter(base, a -> a.rule_id = c), 1)))),
          x -> x.fires)
        """
    )
    rank = _PRIORITY_RANK
    ordered = F.expr(
        f"""
        array_sort(concat(
          transform(base, a -> named_struct(
            'k_priority', -({rank.format(p='a.priority')}), 'k_rule_id', a.rule_id, 'k_kind', 0,
            'k_rid', a.rid, 'k_rule_idx', a.rule_idx,
            'kind', 'base', 'rule_idx', a.rule_idx, 'rule_id', a.rule_id, 'priority', a.priority,
            'rid', a.rid, 'sensors', array(a.sensor_id), 'values', array(a.value))),
          transform(corr_alarms, c -> named_struct(
            'k_priority', -({rank.format(p='c.priority')}), 'k_rule_id', c.rule_id, 'k_kind', 1,
            'k_rid', cast(null as bigint), 'k_rule_idx', c.rule_idx,
            'kind', 'correlation', 'rule_idx', c.rule_idx, 'rule_id', c.rule_id, 'priority', c.priority,
            'rid', cast(null as bigint), 'sensors', transform(c.evidence, e -> e.sensor_id),
            'values', transform(c.evidence, e -> e.value)))))
        """
    )
    return (
        with_rules.withColumn("corr_alarms", corr_alarms)
        .withColumn("ordered", ordered)
        .drop("corr")
    )


def frame_results(resolved: DataFrame, alarms: DataFrame, rules: DataFrame, layout: Layout, attrs=()) -> DataFrame:
    """One row per frame: its snapshot, status and alarms.

    Both inputs are grouped by the frame key, so the join between them needs no
    further shuffle.
    """
    frame = list(layout.frame)
    readings = frame_readings(resolved, layout, attrs)
    fa = frame_alarms(alarms, rules, layout).select(*frame, "base", "corr_alarms", "ordered")
    joined = readings.join(fa, frame, "left")
    n_base = F.when(F.col("base").isNull(), F.lit(0)).otherwise(F.size("base"))
    n_corr = F.when(F.col("corr_alarms").isNull(), F.lit(0)).otherwise(F.size("corr_alarms"))
    return joined.select(
        "*",
        F.when(n_base > 0, "ANOMALOUS").otherwise("NOMINAL").alias("status"),
        n_base.cast("long").alias("n_base"),
        n_corr.cast("long").alias("n_corr"),
    )
