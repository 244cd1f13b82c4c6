"""The monitoring dataflow, shared by table jobs, file runs and streams.

    readings -> resolve sensors -> per sensor: series order, base rules
             -> per frame: snapshot, fired rules, correlations, ordered alarms

A :class:`Layout` says which columns play which part.  Table jobs run one
monitor per spacecraft, order a sensor's readings by (ts, reading_id) and
call one (spacecraft_id, ts) a frame.  File runs treat each export file as a
run of its own, order by line number and number frames by timestamp runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitguard.operators.joins import lookup_join
from orbitguard.operators.series import evaluate_base_rules, sensor_timeline
from orbitguard.operators.tasks import dealt
from orbitguard.sources.rules import base_rules

# Default chunk of a sensor's series for table jobs: one hour of sample time.
TABLE_CHUNK_MICROS = 3_600_000_000
# Default chunk of a sensor's series for file runs: a block of line numbers.
FILE_CHUNK_LINES = 1 << 16

RULE_COLUMNS = ("rule_idx", "rule_id", "type", "op", "threshold", "consecutive", "priority")


@dataclass(frozen=True)
class Layout:
    """Which columns form a run, a sensor's series order and a frame.

    ``tasks``: how many tasks its shuffles need, where that is more than the session's own number.
    """

    scope: tuple[str, ...]
    order: tuple[str, ...]
    rid: str
    frame: tuple[str, ...]
    chunk: Callable[[], Column]
    redelivered: bool
    tasks: int | None = None

    @property
    def series_key(self) -> list[str]:
        return list(self.scope) + ["sensor_id"]


def table_layout(chunk_micros: int = TABLE_CHUNK_MICROS, tasks: int | None = None) -> Layout:
    """Spacecraft runs over the clean readings table."""
    return Layout(
        scope=("spacecraft_id",),
        order=("ts", "reading_id"),
        rid="reading_id",
        frame=("spacecraft_id", "ts"),
        chunk=lambda: F.floor(F.unix_micros("ts") / chunk_micros),
        redelivered=True,
        tasks=tasks,
    )


def file_layout(chunk_lines: int = FILE_CHUNK_LINES) -> Layout:
    """One standalone run per CSV export file."""
    return Layout(
        scope=("source_file",),
        order=("seq",),
        rid="seq",
        frame=("source_file", "frame_no"),
        chunk=lambda: F.floor(F.col("seq") / chunk_lines),
        redelivered=False,
    )


def resolve_sensors(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flag each reading known or not against its spacecraft's catalog.

    The match is bytewise on (spacecraft_id, sensor_id); unknown readings stay
    with ``known`` false and a null ``ordinal``.
    """
    dim = catalog.select("spacecraft_id", "sensor_id", "ordinal")
    return lookup_join(readings, dim, ["spacecraft_id", "sensor_id"], "left").withColumn(
        "known", F.col("ordinal").isNotNull()
    )


def known_series(resolved: DataFrame, layout: Layout) -> DataFrame:
    """Readings of catalogued sensors, hash partitioned by sensor and chunk.

    Copies of a reading stand next to each other in series order, so they are
    dropped there, in the sort that the numbering needs anyway.
    """
    keys = layout.series_key + ["_chunk"]
    rows = dealt(resolved.where("known").withColumn("_chunk", layout.chunk()), keys, layout.tasks)
    if layout.redelivered:
        before = F.lag(layout.rid).over(Window.partitionBy(*keys).orderBy(*layout.order))
        rows = rows.withColumn("_copied", before.eqNullSafe(F.col(layout.rid))).where(~F.col("_copied")).drop("_copied")
    return rows


def timeline(resolved: DataFrame, layout: Layout) -> DataFrame:
    """Each known reading with ``rn`` and ``prev_value`` in series order."""
    return sensor_timeline(known_series(resolved, layout), layout.series_key, list(layout.order), tasks=layout.tasks)


def bind_rules(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each known reading with every base rule on its sensor."""
    dim = base_rules(rules).select("spacecraft_id", "sensor_id", *RULE_COLUMNS)
    return lookup_join(series, dim, ["spacecraft_id", "sensor_id"], "inner")


def base_rules_on_catalog(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Base rules whose sensor is in their spacecraft's catalog: the only ones that can fire."""
    return base_rules(rules).join(catalog.select("spacecraft_id", "sensor_id"), ["spacecraft_id", "sensor_id"], "left_semi")


def judged_rules(resolved: DataFrame, rules: DataFrame, layout: Layout) -> DataFrame:
    """Every (known reading, base rule) pair with ``fired`` and ``streak``."""
    bound = bind_rules(timeline(resolved, layout), rules)
    return evaluate_base_rules(bound, layout.series_key, list(layout.order), tasks=layout.tasks)


def base_alarms(resolved: DataFrame, rules: DataFrame, layout: Layout) -> DataFrame:
    """All threshold, step and persistence alarms."""
    return judged_rules(resolved, rules, layout).where("fired")


def evaluate_with_state(
    resolved: DataFrame,
    rules: DataFrame,
    layout: Layout,
    series_seed: DataFrame | None = None,
    rule_seed: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Number and judge readings that continue series already under way.

    ``series_seed`` and ``rule_seed`` are the states left by the readings
    before these (see :func:`~orbitguard.operators.series.series_state` and
    :func:`~orbitguard.operators.series.rule_state`); without them this is the
    plain evaluation.  Returns the timeline and the judged (reading, rule)
    pairs.
    """
    from orbitguard.operators.series import evaluate_base_rules as judge
    from orbitguard.operators.series import sensor_timeline as number

    known = known_series(resolved, layout).drop("known", "ordinal", "received_at")
    line = number(known, layout.series_key, list(layout.order), seed=series_seed, tasks=layout.tasks)
    judged = judge(bind_rules(line, rules), layout.series_key, list(layout.order), seed=rule_seed, tasks=layout.tasks)
    return line, judged
