"""IEEE comparison of a measurement against a rule threshold.

Spark orders NaN above every number and treats NaN = NaN as true, so a plain
``value > threshold`` would fire on NaN.  Rules follow IEEE instead: any
comparison involving NaN is false except ``!=``, which is true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six rule operators, as written in rule files.
OPERATORS = (">", ">=", "<", "<=", "==", "!=")


def compare(lhs: Column, op: Column, rhs: Column) -> Column:
    """``lhs <op> rhs`` with IEEE NaN semantics; null when ``op`` is unknown."""
    return (
        F.when(F.isnan(lhs) | F.isnan(rhs), op == F.lit("!="))
        .when(op == ">", lhs > rhs)
        .when(op == ">=", lhs >= rhs)
        .when(op == "<", lhs < rhs)
        .when(op == "<=", lhs <= rhs)
        .when(op == "==", lhs == rhs)
        .when(op == "!=", lhs != rhs)
    )
