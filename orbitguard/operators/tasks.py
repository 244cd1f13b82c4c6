"""Shuffles whose tasks stay small however many rows there are.

A session has a fixed number of shuffle partitions, so what one task sorts
would otherwise grow with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS = 500_000  # readings that one task of a shuffle takes, about


def tasks_for(spark: SparkSession, rows: int) -> int | None:
    """How many tasks ``rows`` rows need; None where the session's shuffle partitions are enough."""
    tasks = -(-rows // TASK_ROWS)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def dealt(df: DataFrame, keys: list[str], tasks: int | None) -> DataFrame:
    """``df`` hash partitioned by ``keys``, for ``tasks`` tasks or the session's own number."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
