"""CSV telemetry exports: line scan and validation.

Every export file is ``timestamp,sensor_id,value,priority`` lines whose first
line is a header.  Validation is one projection that tries the three checks
in order and records the first one a line fails, so the valid readings, the
quarantine and the per-file counts all come from the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitguard.functions.numbers import strict_double

# Field values that mark a corrupted row, matched whole and case-sensitively.
CORRUPT_MARKERS = ("", "ERR", "CORRUPT")


def telemetry_scan(lines: DataFrame) -> DataFrame:
    """Every line after each file's header, numbered by its line number."""
    return lines.where(F.col("line_no") > 1).select(
        "source_file", "spacecraft_id", F.col("line_no").alias("seq"), "line"
    )


def classify_lines(scan: DataFrame) -> DataFrame:
    """Split and check every scanned line.

    Adds f_ts, f_sensor, f_value, f_priority (null unless the line has exactly
    four fields), value (the parsed number) and reject_reason: "malformed",
    "corrupt", "not_a_number" or null for a valid line.

    Only a trailing run of CR and LF is dropped from the line, and it can only
    touch the last field, so the line is split once as stored and the run is
    stripped from the last field alone.  Every check then reads plain field
    columns; when the optimizer inlines them into a pushed-down filter they
    stay a cheap split instead of a regex per reference.
    """
    fields_all = F.split(F.col("line"), ",", -1)
    last = F.regexp_replace(F.element_at(fields_all, -1), r"[\r\n]+\z", "")
    four = F.size(fields_all) == 4
    names = ("f_ts", "f_sensor", "f_value", "f_priority")
    parts = [F.get(fields_all, 0), F.get(fields_all, 1), F.get(fields_all, 2), last]
    fields = scan.select(*scan.columns, *[F.when(four, p).alias(n) for p, n in zip(parts, names)])
    parsed = fields.select("*", strict_double(F.col("f_value")).alias("value"))
    corrupt = F.lit(False)
    for n in names:
        corrupt = corrupt | F.col(n).isin(*CORRUPT_MARKERS)
    reason = (
        F.when(F.col("f_ts").isNull(), "malformed")
        .when(corrupt, "corrupt")
        .when(F.col("value").isNull(), "not_a_number")
    )
    return parsed.select("*", reason.alias("reject_reason"))


def wellformed_rows(scan: DataFrame) -> DataFrame:
    """Lines with exactly four comma-separated fields, split."""
    return classify_lines(scan).where(F.col("f_ts").isNotNull()).select(
        "source_file", "seq", "f_ts", "f_sensor", "f_value", "f_priority"
    )


def uncorrupted_rows(scan: DataFrame) -> DataFrame:
    """Four-field rows without an empty, ERR or CORRUPT field."""
    rows = classify_lines(scan)
    return rows.where(F.col("f_ts").isNotNull() & (F.coalesce(F.col("reject_reason"), F.lit("")) != "corrupt")).select(
        "source_file", "seq", "f_ts", "f_sensor", "f_value", "f_priority"
    )


def typed_readings(scan: DataFrame) -> DataFrame:
    """Valid lines as readings: timestamp and sensor text, parsed value."""
    return valid_lines(classify_lines(scan)).select("source_file", "seq", "ts", "sensor_id", "value")


def valid_lines(classified: DataFrame) -> DataFrame:
    """Valid classified lines with reading column names (spacecraft_id kept)."""
    return classified.where(F.col("reject_reason").isNull()).select(
        "source_file",
        "spacecraft_id",
        "seq",
        F.col("f_ts").alias("ts"),
        F.col("f_sensor").alias("sensor_id"),
        "value",
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Every invalid non-header line with the first check it failed."""
    return classified.where(F.col("reject_reason").isNotNull()).select("source_file", "seq", "line", "reject_reason")


def ingest_counts(lines: DataFrame, classified: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per export file: lines after the header, valid, invalid and unknown-sensor lines."""
    from orbitguard.operators.joins import lookup_join

    known = catalog.select("spacecraft_id", "sensor_id", F.lit(True).alias("_known"))
    rows = lookup_join(classified.withColumn("sensor_id", F.col("f_sensor")), known, ["spacecraft_id", "sensor_id"], "left")
    valid = F.col("reject_reason").isNull()
    counts = rows.groupBy("source_file").agg(
        F.count("*").alias("total_lines"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(valid & F.col("_known").isNull()).alias("unknown_sensor_lines"),
    )
    files = lines.groupBy("source_file").agg(F.first("spacecraft_id").alias("spacecraft_id"))
    out = files.join(counts, "source_file", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "source_file",
        "spacecraft_id",
        F.coalesce("total_lines", zero).alias("total_lines"),
        F.coalesce("valid_lines", zero).alias("valid_lines"),
        (F.coalesce("total_lines", zero) - F.coalesce("valid_lines", zero)).alias("invalid_lines"),
        F.coalesce("unknown_sensor_lines", zero).alias("unknown_sensor_lines"),
    )
