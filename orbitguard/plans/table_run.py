"""The shared intermediates of one table monitoring run over a data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitguard.operators import frames as fr
from orbitguard.operators import monitoring as mon
from orbitguard.operators.tasks import tasks_for
from orbitguard.session import kept
from orbitguard.sources import catalog as cat
from orbitguard.sources import readings as rd
from orbitguard.sources import rules as ru
from orbitguard.sources.tables import load

ALARM_COLUMNS = ("spacecraft_id", "ts", "reading_id", "sensor_id", "value", "rule_idx", "rule_id", "priority")
SERIES_COLUMNS = ("spacecraft_id", "sensor_id", "_chunk", "ts", "reading_id", "value")


class TableRun:
    """Lazily built DataFrames of a monitoring run over the readings table.

    Each property is one stage, reused by the jobs that need it.  Stages that
    are read several times are written to the run's own folder when first used.
    """

    def __init__(self, spark: SparkSession, folder: str, chunk_micros: int = mon.TABLE_CHUNK_MICROS,
                 readings: DataFrame | None = None, rules: DataFrame | None = None,
                 catalog: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        self.chunk_micros = chunk_micros
        self._readings = readings
        self._rules = rules
        self._catalog = catalog

    @cached_property
    def readings(self) -> DataFrame:
        return self._readings if self._readings is not None else load(self.spark, self.folder, "sensor_readings")

    @cached_property
    def layout(self) -> mon.Layout:
        return mon.table_layout(self.chunk_micros, tasks_for(self.spark, self.readings.count()))

    @cached_property
    def yaml_lines(self) -> DataFrame:
        return load(self.spark, self.folder, "sensor_yaml_lines")

    @cached_property
    def rule_files(self) -> DataFrame:
        return load(self.spark, self.folder, "rule_files")

    @cached_property
    def catalog(self) -> DataFrame:
        """Sensor dimension; small, so it is written once for the run's joins."""
        if self._catalog is not None:
            return self._catalog
        return kept(cat.sensor_catalog(self.yaml_lines), "catalog")

    @cached_property
    def rules(self) -> DataFrame:
        """Rule dimension; small, so it is written once for the run's joins."""
        rules = self._rules if self._rules is not None else ru.rule_catalog(self.rule_files)
        return kept(rules, "rules")

    @cached_property
    def deliveries(self) -> DataFrame:
        """Clean rows, copies of a redelivered reading still included."""
        return rd.clean_deliveries(self.readings)

    @cached_property
    def clean(self) -> DataFrame:
        return rd.clean_readings(self.readings)

    @cached_property
    def resolved(self) -> DataFrame:
        """Clean deliveries flagged known or unknown."""
        return mon.resolve_sensors(self.deliveries, self.catalog)

    def _series(self) -> DataFrame:
        """One row per known reading, partitioned by sensor and time chunk, with the columns that series are judged by."""
        return mon.known_series(self.resolved, self.layout).select(*SERIES_COLUMNS)

    @cached_property
    def series(self) -> DataFrame:
        """One row per known reading; written once, since most jobs read it both by row and by chunk."""
        return kept(self._series(), "series")

    @cached_property
    def timeline(self) -> DataFrame:
        """Known readings numbered per sensor; written once because
        rule evaluation reads it twice: per row and per chunk summary.

        The numbering reads its series twice as well, but both times the same
        columns, so one shuffle serves both and nothing is written before it.
        """
        layout = self.layout
        return kept(mon.sensor_timeline(self._series(), layout.series_key, list(layout.order), tasks=layout.tasks), "timeline")

    def with_rules(self, rules: DataFrame) -> TableRun:
        """The same readings, numbered once, under other rules."""
        other = TableRun(self.spark, self.folder, self.chunk_micros, self._readings, rules, self.catalog)
        other.layout, other.timeline = self.layout, self.timeline
        return other

    @cached_property
    def judged(self) -> DataFrame:
        bound = mon.bind_rules(self.timeline, self.rules)
        return mon.evaluate_base_rules(bound, self.layout.series_key, list(self.layout.order), tasks=self.layout.tasks)

    @cached_property
    def alarms(self) -> DataFrame:
        return self.judged.where("fired")

    @cached_property
    def frames(self) -> DataFrame:
        return fr.frame_results(self.resolved, self.alarms, self.rules, self.layout)

    def base_alarm_rows(self, rule_type: str | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
        rows = self.alarms if rule_type is None else self.alarms.where(F.col("type") == rule_type)
        return rows.select(*ALARM_COLUMNS, *extra)

    def correlation_rows(self) -> DataFrame:
        """One row per fired correlation with its logic and evidence; it follows from the base alarms alone."""
        frames = fr.frame_alarms(self.alarms, self.rules, self.layout)
        return frames.select("spacecraft_id", "ts", F.explode("corr_alarms").alias("c")).select(
            "spacecraft_id",
            "ts",
            F.col("c.rule_idx").alias("rule_idx"),
            F.col("c.rule_id").alias("rule_id"),
            F.col("c.priority").alias("priority"),
            F.col("c.logic").alias("logic"),
            F.col("c.evidence.sensor_id").alias("evidence_sensors"),
            F.col("c.evidence.value").alias("evidence_values"),
        )

    def ordered_rows(self) -> DataFrame:
        """Every alarm with its rank in the frame."""
        return self.frames.select("spacecraft_id", "ts", F.posexplode("ordered").alias("pos", "a")).select(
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
