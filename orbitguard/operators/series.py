"""Per-sensor series: numbering, previous value and persistence streaks.

A sensor's readings form a series in a fixed order.  Step rules need the
previous reading and persistence rules need the length of the current run of
breaches, both of which a window over the whole series would give.  But one
busy sensor can hold a large share of all rows, and a window partitioned by
sensor alone would put its whole history into one task.

So every series is cut into chunks that follow the series order (a time
bucket of ``ts``, or a block of line numbers), windows run per chunk, and one
small summary row per chunk carries counts, maxima and last values forward to
the later chunks of the same series.  The result is the same at any chunk
size; only the task sizes change.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitguard.functions.compare import compare
from orbitguard.operators.tasks import dealt

_KINDS = ("count", "sum", "max", "last")


def prefix_before(
    df: DataFrame,
    key: list[str],
    chunk: str,
    order: list[str],
    aggs: Mapping[str, tuple[str, Column]],
    partition_by: list[str] | None = None,
    seed: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add, for each row, aggregates over the earlier rows of its ``key``.

    ``order`` must be a total order within ``key`` and ``chunk`` must not
    decrease along it.  ``aggs`` maps an output name to ``(kind, expression)``
    with kind ``count``, ``sum``, ``max`` or ``last`` (the value of the row just
    before).  Rows with no earlier row get 0 for counts and sums and null
    otherwise.  ``partition_by`` names the hash partitioning ``df`` already has
    (by default ``key + [chunk]``) and ``tasks`` its number of partitions, if not
    the session's own; the chunk summaries are shuffled to match it, so the large
    side is not shuffled again.

    ``seed`` (optional, one row per key with a ``_seed_<name>`` column per
    aggregate) stands for rows that came before ``df`` altogether, such as the
    state a stream or a resumed run carries in: it is folded into what the
    earliest chunk of each key inherits.
    """
    part = list(key) + [chunk]
    local = Window.partitionBy(*part).orderBy(*order)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    over_chunks = Window.partitionBy(*key).orderBy(chunk)
    chunks_before = over_chunks.rowsBetween(Window.unboundedPreceding, -1)

    out = df.withColumn("_pos", F.row_number().over(local))
    summary_cols = []
    for name, (kind, expr) in aggs.items():
        if kind not in _KINDS:
            raise ValueError(f"unknown prefix aggregate {kind!r}")
        if kind == "count":
            out = out.withColumn(f"_l_{name}", F.count(expr).over(before))
            summary_cols.append(F.count(expr).alias(f"_s_{name}"))
        elif kind == "sum":
            out = out.withColumn(f"_l_{name}", F.sum(expr).over(before))
            summary_cols.append(F.sum(expr).alias(f"_s_{name}"))
        elif kind == "max":
            out = out.withColumn(f"_l_{name}", F.max(expr).over(before))
            summary_cols.append(F.max(expr).alias(f"_s_{name}"))
        else:
            out = out.withColumn(f"_l_{name}", F.lag(expr).over(local))
            summary_cols.append(F.max_by(expr, F.struct(*order)).alias(f"_s_{name}"))

    summary = df.groupBy(*part).agg(*summary_cols)
    carried = []
    for name, (kind, _) in aggs.items():
        s = F.col(f"_s_{name}")
        if kind in ("count", "sum"):
            carried.append(F.sum(s).over(chunks_before).alias(f"_c_{name}"))
        elif kind == "max":
            carried.append(F.max(s).over(chunks_before).alias(f"_c_{name}"))
        else:
            carried.append(F.lag(s).over(over_chunks).alias(f"_c_{name}"))
    summary = summary.select(*part, *carried)
    if seed is not None:
        summary = summary.join(seed, list(key), "left")
        seeded = []
        for name, (kind, _) in aggs.items():
            car, sd = F.col(f"_c_{name}"), F.col(f"_seed_{name}")
            if kind in ("count", "sum"):
                value = F.coalesce(car, F.lit(0)) + F.coalesce(sd, F.lit(0))
            elif kind == "max":
                value = F.greatest(car, sd)
            else:
                value = F.coalesce(car, sd)
            seeded.append(value.alias(f"_c_{name}"))
        summary = summary.select(*part, *seeded)
    summary = dealt(summary, partition_by or part, tasks)

    out = out.join(summary, part, "left")
    for name, (kind, _) in aggs.items():
        loc, car = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind in ("count", "sum"):
            value = F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0))
        elif kind == "max":
            value = F.greatest(loc, car)
        else:
            value = F.when(F.col("_pos") > 1, loc).otherwise(car)
        out = out.withColumn(name, value).drop(f"_l_{name}", f"_c_{name}")
    return out.drop("_pos")


def sensor_timeline(
    known: DataFrame, series_key: list[str], order: list[str], chunk: str = "_chunk", seed: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Number each sensor's readings in series order and attach the previous value.

    ``known`` holds one row per reading with ``series_key``, ``order``, ``value``
    and ``chunk`` columns, hash partitioned by ``series_key + [chunk]``.  Adds
    ``rn`` (1-based) and ``prev_value`` (null for the first reading).
    ``seed`` is a series state (:func:`series_state`) of readings that came
    before these ones.
    """
    timeline = prefix_before(
        known,
        key=series_key,
        chunk=chunk,
        order=order,
        aggs={"_before": ("count", F.lit(1)), "prev_value": ("last", F.col("value"))},
        seed=None if seed is None else seed.select(
            *series_key, F.col("readings").alias("_seed__before"), F.col("last_value").alias("_seed_prev_value")
        ),
        tasks=tasks,
    )
    return timeline.withColumn("rn", (F.col("_before") + 1).cast("long")).drop("_before")


def evaluate_base_rules(
    bound: DataFrame,
    series_key: list[str],
    order: list[str],
    chunk: str = "_chunk",
    seed: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Judge every (reading, base rule) pair of ``bound``.

    ``bound`` is a :func:`sensor_timeline` joined with its sensors' base rules (columns
    rule_idx, rule_id, type, op, threshold, consecutive, priority).  Adds
    ``fired`` and, for persistence rules, ``streak``: the number of breaching
    readings in a row ending at this one, kept per rule.  ``seed`` is a rule
    state (:func:`rule_state`) of readings that came before these ones.

    Only persistence rules look back further than the previous value, so only
    their pairs are shuffled and sorted; the others are judged where they are.
    """
    value, prev = F.col("value"), F.col("prev_value")
    op, threshold = F.col("op"), F.col("threshold")
    pairs = bound.withColumn("_breach", compare(value, op, threshold))
    lasting = F.col("type").eqNullSafe("stateful")
    judged = prefix_before(
        dealt(pairs.where(lasting), series_key + [chunk], tasks),
        key=series_key + ["rule_idx"],
        chunk=chunk,
        order=order,
        aggs={"_last_calm": ("max", F.when(~F.col("_breach"), F.col("rn")))},
        partition_by=series_key + [chunk],
        seed=None if seed is None else seed.select(
            *series_key, "rule_idx", F.col("last_calm").alias("_seed__last_calm")
        ),
        tasks=tasks,
    )
    judged = pairs.where(~lasting).withColumn("_last_calm", F.lit(None).cast("long")).unionByName(judged)
    streak = F.when(F.col("_breach"), F.col("rn") - F.coalesce(F.col("_last_calm"), F.lit(0))).otherwise(F.lit(0))
    rtype = F.col("type")
    fired = (
        F.when(rtype == "threshold", F.col("_breach"))
        .when(rtype == "step_diff", prev.isNotNull() & F.coalesce(compare(value - prev, op, threshold), F.lit(False)))
        .when(rtype == "stateful", F.col("_breach") & (streak >= F.col("consecutive")))
        .otherwise(F.lit(False))
    )
    return judged.select(
        "*",
        fired.alias("fired"),
        F.when(rtype == "stateful", streak).cast("long").alias("streak"),
    ).drop("_breach", "_last_calm")


def series_state(timeline: DataFrame, series_key: list[str], seed: DataFrame | None = None) -> DataFrame:
    """Each sensor's state after the readings of ``timeline``: readings, last ts and value.

    ``timeline`` has ``rn`` counted on top of ``seed``; sensors of ``seed``
    without new readings keep their state.
    """
    last = timeline.groupBy(*series_key).agg(
        F.max("rn").alias("readings"),
        F.max_by(F.struct("ts", "value"), "rn").alias("_last"),
    ).select(*series_key, "readings", F.col("_last.ts").alias("last_ts"), F.col("_last.value").alias("last_value"))
    if seed is None:
        return last
    kept = seed.select(*series_key, "readings", "last_ts", "last_value").join(last, series_key, "left_anti")
    return last.unionByName(kept)


def rule_state(bound: DataFrame, series_key: list[str], seed: DataFrame | None = None) -> DataFrame:
    """Each (sensor, persistence rule)'s state: ``last_calm``, the ``rn`` of its last non-breach (0 if none).

    ``bound`` is a :func:`sensor_timeline` joined with its sensors' base rules; they need not be judged.  The streak after the sensor's last reading is ``readings - last_calm``
    when that reading breached, which is all a later run needs to go on.
    """
    breach = F.coalesce(compare(F.col("value"), F.col("op"), F.col("threshold")), F.lit(False))
    calm = bound.where(F.col("type") == "stateful").groupBy(*series_key, "rule_idx").agg(
        F.coalesce(F.max(F.when(~breach, F.col("rn"))), F.lit(0)).cast("long").alias("last_calm")
    )
    if seed is None:
        return calm
    both = calm.unionByName(seed.select(*series_key, "rule_idx", "last_calm"))
    return both.groupBy(*series_key, "rule_idx").agg(F.max("last_calm").alias("last_calm"))
