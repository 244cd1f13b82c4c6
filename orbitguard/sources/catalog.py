"""Sensor catalogs from the YAML text of each spacecraft's catalog file.

The file is scanned line by line, not parsed as YAML: any line whose trimmed
text starts with ``- id:`` or ``id:`` lists a sensor, at any depth.  This
matches how the monitor has always read catalogs, nested ``calibration``
blocks included, and keeps the scan a plain projection over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sensor_id_lines(yaml_lines: DataFrame) -> DataFrame:
    """One row per id line: spacecraft_id, config_file, line_no, sensor_id."""
    trimmed = F.regexp_replace(F.regexp_replace(F.col("line"), r"^[ \t\r\n]+", ""), r"\s+\z", "")
    rest = (
        F.when(trimmed.startswith("- id:"), F.substring(trimmed, 6, 1 << 30))
        .when(trimmed.startswith("id:"), F.substring(trimmed, 4, 1 << 30))
    )
    sensor_id = F.regexp_replace(F.regexp_replace(rest, r"^[ \t'\"]+", ""), r"[\s'\"]+\z", "")
    return (
        yaml_lines.select("spacecraft_id", "config_file", "line_no", sensor_id.alias("sensor_id"))
        .where(F.col("sensor_id").isNotNull() & (F.length("sensor_id") > 0))
    )


def sensor_catalog(yaml_lines: DataFrame) -> DataFrame:
    """Each spacecraft's sensor dimension; the first listing of an id wins.

    Columns: spacecraft_id, sensor_id, ordinal (0-based by first listing), line_no.
    """
    first = (
        sensor_id_lines(yaml_lines)
        .groupBy("spacecraft_id", "sensor_id")
        .agg(F.min(F.struct("config_file", "line_no")).alias("first"))
    )
    order = Window.partitionBy("spacecraft_id").orderBy("first")
    return first.select(
        "spacecraft_id",
        "sensor_id",
        (F.row_number().over(order) - 1).cast("int").alias("ordinal"),
        F.col("first.line_no").alias("line_no"),
    )


def catalog_duplicates(yaml_lines: DataFrame) -> DataFrame:
    """Sensor ids listed on two or more id lines of a spacecraft's catalog."""
    return (
        sensor_id_lines(yaml_lines)
        .groupBy("spacecraft_id", "sensor_id")
        .agg(F.count("*").alias("listings"), F.array_sort(F.collect_list("line_no")).alias("line_nos"))
        .where(F.col("listings") >= 2)
    )
