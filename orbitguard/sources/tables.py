"""Reading the landing tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The landing tables a monitoring deployment receives.
TABLES = ("sensor_readings", "telemetry_lines", "sensor_yaml_lines", "rule_files")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` of ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
