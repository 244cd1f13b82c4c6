"""Column expressions shared by the jobs: comparisons, number text, priorities."""

from orbitguard.functions.compare import compare
from orbitguard.functions.numbers import audit_value_text, log_value_text, strict_double
from orbitguard.functions.priority import priority_rank, priority_name_by_rank

__all__ = [
    "compare",
    "strict_double",
    "log_value_text",
    "audit_value_text",
    "priority_rank",
    "priority_name_by_rank",
]
