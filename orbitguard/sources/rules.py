"""Rule tables from each spacecraft's JSON rule file.

A file is parsed with ``try_parse_json`` into a VARIANT, which keeps JSON
types and tells an explicit ``null`` from an absent key.  Its top-level array
is exploded with positions; each element is checked in order and its fields
are resolved to typed columns with their defaults.  A file with any error
contributes no rules and is listed with its first error instead.

Where an object repeats a key, the first value counts.  The built-in parser
rejects such a file, so what it rejects is parsed once more without the later
repetitions.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Rule type spellings accepted in files, and the name each one maps to.
TYPE_ALIASES = {
    "threshold": "threshold",
    "simple": "threshold",
    "step_diff": "step_diff",
    "step_difference": "step_diff",
    "stateful": "stateful",
    "correlation": "correlation",
}
# Priority spellings accepted in files: all upper or all lower case.
PRIORITY_SPELLINGS = ("HIGH", "MEDIUM", "LOW", "high", "medium", "low")
# Comparison operators accepted in files.
OPERATOR_SPELLINGS = (">", ">=", "<", "<=", "==", "!=")
# Base rule types, evaluated per sensor; correlations are evaluated per frame.
BASE_TYPES = ("threshold", "step_diff", "stateful")

_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "BOOLEAN")


@F.pandas_udf(StringType())
def _without_repeated_keys(bodies: pd.Series) -> pd.Series:
    """JSON text whose objects keep the first value of each key; null for a null or invalid text."""

    def refuse(constant: str):
        raise ValueError(f"{constant} is not JSON")

    def rewritten(body: str | None) -> str | None:
        if body is None:
            return None
        try:
            return json.dumps(json.loads(body, object_pairs_hook=lambda pairs: dict(reversed(pairs)), parse_constant=refuse))
        except (ValueError, RecursionError):
            return None

    return bodies.map(rewritten)


def _field(name: str) -> F.Column:
    return F.expr(f"variant_get(element, '$.{name}', 'variant')")


def _kind(col: F.Column) -> F.Column:
    return F.schema_of_variant(col)


def _is_string(col: F.Column) -> F.Column:
    return _kind(col) == "STRING"


def _as_string(col: F.Column) -> F.Column:
    """The string, or "" for any other JSON type."""
    return F.when(_is_string(col), F.variant_get(col, "$", "string")).otherwise(F.lit(""))


def _is_number(col: F.Column) -> F.Column:
    kind = _kind(col)
    return kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")


def _in_set(col: F.Column, values) -> F.Column:
    return _is_string(col) & F.variant_get(col, "$", "string").isin(*values)


def rule_elements(rule_files: DataFrame) -> DataFrame:
    """Every element of every rule file, with its load error if any.

    Columns: file_id, spacecraft_id, file_name, file_error, rule_idx,
    element_error, and the resolved rule fields.
    """
    doc = F.try_parse_json("body")
    again = _without_repeated_keys(F.when(doc.isNull(), F.col("body")))
    parsed = rule_files.select(
        "file_id", "spacecraft_id", "file_name", F.coalesce(doc, F.try_parse_json(again)).alias("doc")
    ).withColumn(
        "file_error",
        F.when(F.col("doc").isNull(), "invalid_json").when(~_kind(F.col("doc")).startswith("ARRAY"), "root_not_array"),
    )
    exploded = parsed.select(
        "file_id",
        "spacecraft_id",
        "file_name",
        "file_error",
        F.posexplode_outer(F.when(F.col("file_error").isNull(), F.col("doc").try_cast("array<variant>"))).alias(
            "rule_idx", "element"
        ),
    )
    element = F.col("element")
    rule_id, rtype, priority, op = _field("rule_id"), _field("type"), _field("priority"), _field("operator")
    element_error = (
        F.when(element.isNull(), F.lit(None).cast("string"))
        .when(~_kind(element).startswith("OBJECT"), "element_not_object")
        .when(rule_id.isNull(), "missing_rule_id")
        .when(rtype.isNull(), "missing_type")
        .when(~_in_set(rtype, TYPE_ALIASES), "unknown_type")
        .when(priority.isNotNull() & ~_in_set(priority, PRIORITY_SPELLINGS), "unknown_priority")
        .when(op.isNotNull() & ~_in_set(op, OPERATOR_SPELLINGS), "unknown_operator")
    )
    type_name = F.variant_get(rtype, "$", "string")
    canonical = F.lit(None).cast("string")
    for spelling, name in TYPE_ALIASES.items():
        canonical = F.when(type_name == spelling, name).otherwise(canonical)
    value, consecutive = _field("value"), _field("consecutive_measurements")
    count = F.least(F.greatest(F.variant_get(consecutive, "$", "double"), F.lit(-(2.0**31))), F.lit(2.0**31 - 1))
    conditions, sub_rules = _field("conditions"), _field("sub_rules")
    listed = F.when(conditions.isNotNull(), conditions).otherwise(sub_rules).try_cast("array<variant>")
    return exploded.select(
        "file_id",
        "spacecraft_id",
        "file_name",
        "file_error",
        F.col("rule_idx").cast("int").alias("rule_idx"),
        element_error.alias("element_error"),
        _as_string(rule_id).alias("rule_id"),
        canonical.alias("type"),
        _as_string(_field("sensor_id")).alias("sensor_id"),
        F.when(op.isNull(), F.lit(">")).otherwise(F.variant_get(op, "$", "string")).alias("op"),
        F.when(_is_number(value), F.variant_get(value, "$", "double")).otherwise(F.lit(0.0)).alias("threshold"),
        F.when(_is_number(priority) | priority.isNull(), F.lit("LOW"))
        .otherwise(F.upper(F.variant_get(priority, "$", "string")))
        .alias("priority"),
        F.when(_is_number(consecutive), count.try_cast("int"))
        .otherwise(F.lit(1))
        .alias("consecutive"),
        _as_string(_field("logic")).alias("logic"),
        F.coalesce(F.transform(listed, _as_string), F.array().cast("array<string>")).alias("conditions"),
    )


def rule_file_errors(rule_files: DataFrame) -> DataFrame:
    """Rule files rejected at load, with the first error in array order."""
    elements = rule_elements(rule_files)
    first = elements.where(F.col("file_error").isNotNull() | F.col("element_error").isNotNull()).groupBy(
        "file_id", "spacecraft_id", "file_name"
    ).agg(
        F.min(
            F.struct(
                F.col("file_error").isNull().alias("is_element"),
                F.coalesce("rule_idx", F.lit(-1)).alias("pos"),
                F.coalesce("file_error", "element_error").alias("error"),
                "rule_idx",
            )
        ).alias("first")
    )
    return first.select(
        "file_id",
        "spacecraft_id",
        "file_name",
        F.col("first.error").alias("error"),
        F.col("first.rule_idx").alias("element_index"),
    )


def rule_catalog(rule_files: DataFrame) -> DataFrame:
    """One row per rule of every valid rule file.

    Columns: spacecraft_id, rule_idx, rule_id, type, sensor_id, op, threshold,
    priority, consecutive, logic, conditions.
    """
    failed = F.col("file_error").isNotNull() | F.col("element_error").isNotNull()
    file_failed = F.max(failed).over(Window.partitionBy("file_id"))
    return (
        rule_elements(rule_files)
        .withColumn("file_failed", file_failed)
        .where(~F.col("file_failed") & F.col("rule_idx").isNotNull())
        .select(
            "spacecraft_id",
            "rule_idx",
            "rule_id",
            "type",
            "sensor_id",
            "op",
            "threshold",
            "priority",
            "consecutive",
            "logic",
            "conditions",
        )
    )


def base_rules(rules: DataFrame) -> DataFrame:
    """Threshold, step and persistence rules: the ones bound to sensors."""
    return rules.where(F.col("type").isin(*BASE_TYPES))


def correlation_rules(rules: DataFrame) -> DataFrame:
    """Correlation rules whose logic is exactly AND or OR; others never fire."""
    return rules.where((F.col("type") == "correlation") & F.col("logic").isin("AND", "OR"))
