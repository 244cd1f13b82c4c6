"""Alarm priorities: LOW < MEDIUM < HIGH."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical priority names, lowest first.
PRIORITIES = ("LOW", "MEDIUM", "HIGH")


def priority_rank(priority: Column) -> Column:
    """0 for LOW, 1 for MEDIUM, 2 for HIGH."""
    return F.when(priority == "HIGH", 2).when(priority == "MEDIUM", 1).when(priority == "LOW", 0)


def priority_name_by_rank(rank: Column) -> Column:
    """Inverse of :func:`priority_rank`."""
    return F.when(rank == 2, "HIGH").when(rank == 1, "MEDIUM").when(rank == 0, "LOW")
