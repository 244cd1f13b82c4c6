"""Log lines of a file run, rendered with built-in string expressions.

nominal log:  ``TS;NOMINAL;S1:V1|S2:V2|...``  (sensors outside the catalog print UNKNOWN)
alarm log:    ``TS;RULE;PRIORITY;S1,S2;V1,V2``
audit file:   three header lines, then ``TS,SENSOR,VALUE`` per valid reading
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitguard.functions.numbers import audit_value_text, log_value_text

UNKNOWN_SENSOR = "UNKNOWN"
AUDIT_COLUMNS_HEADER = "timestamp,sensor_id,value"
DEFAULT_FLUSHED_AT = "2026-03-09T00:00:00Z"


def nominal_line(ts: Column, sensor_ids: Column, values: Column, unknown: Column) -> Column:
    pairs = F.transform(
        F.arrays_zip(sensor_ids.alias("s"), values.alias("v"), unknown.alias("u")),
        lambda p: F.concat(
            F.when(p["u"], F.lit(UNKNOWN_SENSOR)).otherwise(p["s"]), F.lit(":"), log_value_text(p["v"])
        ),
    )
    return F.concat(ts, F.lit(";NOMINAL;"), F.array_join(pairs, "|"))


def alarm_line(ts: Column, rule_id: Column, priority: Column, sensors: Column, values: Column) -> Column:
    return F.concat_ws(
        ";",
        ts,
        rule_id,
        priority,
        F.array_join(sensors, ","),
        F.array_join(F.transform(values, log_value_text), ","),
    )


def audit_reading_line(ts: Column, sensor_id: Column, known: Column, value: Column) -> Column:
    return F.concat_ws(",", ts, F.when(known, sensor_id).otherwise(F.lit(UNKNOWN_SENSOR)), audit_value_text(value))


def audit_header_lines(batches: DataFrame, flushed_at: str = DEFAULT_FLUSHED_AT, strategy: str = "COUNT") -> DataFrame:
    """The three header lines of each batch; ``batches`` has source_file, batch_no, readings."""
    first = F.concat(
        F.lit("# Batch "),
        F.format_string("%03d", F.col("batch_no")),
        F.lit(f" | Strategy: {strategy} | Size: "),
        F.col("readings").cast("string"),
        F.lit(" records"),
    )
    lines = F.array(
        F.struct(F.lit(1).cast("long").alias("line_no"), first.alias("line")),
        F.struct(F.lit(2).cast("long").alias("line_no"), F.lit(f"# Flushed at: {flushed_at}").alias("line")),
        F.struct(F.lit(3).cast("long").alias("line_no"), F.lit(AUDIT_COLUMNS_HEADER).alias("line")),
    )
    return batches.select("source_file", "batch_no", F.explode(lines).alias("h")).select(
        "source_file", "batch_no", "h.line_no", "h.line"
    )
