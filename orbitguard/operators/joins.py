"""Joins of large reading tables with small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) shipped whole to every task; larger ones are
# joined by shuffle, where adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``dim`` has at most ``max_rows`` rows (reads at most one more).

    A streaming side is never broadcast by this check; it cannot be counted.
    """
    if dim.isStreaming:
        return False
    return dim.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    fact: DataFrame, dim: DataFrame, on: list[str], how: str = "inner", max_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Join ``fact`` to a dimension, broadcasting the dimension when its size allows.

    Broadcasting keeps the fact side where it is: no shuffle, and no task
    holding all rows of a hot key.  The size is counted first, so a dimension
    that outgrows the limit falls back to a shuffle join.
    """
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return fact.join(side, on, how)
