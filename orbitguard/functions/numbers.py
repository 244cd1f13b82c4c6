"""Number text: the strict CSV value parser and the two printed formats.

All three are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite number filling the whole field: optional minus, digits with an
# optional point and fraction (or a point and digits), optional exponent.
FINITE_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Infinity and NaN spellings, any letter case, optional leading minus.
INFINITE_WORD = r"^(?i)-?(inf|infinity)\z"
NAN_WORD = r"^(?i)-?(nan|nan\([a-z0-9_]*\))\z"
# From here on the shortest text of a double can differ from its exact value within six decimals.
INEXACT_TEXT_FROM = 2.0**30


def strict_double(field: Column) -> Column:
    """Parse ``field`` as a double only when the whole text is a number.

    Rejected (null): a leading plus, blanks, hex, suffixes, non-ASCII digits,
    overflow past the double range and nonzero text that rounds to zero.
    """
    parsed = F.lit(None).cast("double")
    number = field.try_cast("double")
    mantissa_nonzero = F.regexp_extract(field, r"^-?([0-9]*\.?[0-9]*)", 1).rlike("[1-9]")
    finite_ok = (~F.isnan(number)) & (F.abs(number) != F.lit(float("inf"))) & ((number != 0) | ~mantissa_nonzero)
    return (
        F.when(field.rlike(FINITE_NUMBER), F.when(finite_ok, number).otherwise(parsed))
        .when(field.rlike(INFINITE_WORD), F.when(field.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .when(field.rlike(NAN_WORD), F.lit(float("nan")))
        .otherwise(parsed)
    )


def _non_finite_text(value: Column, finite_text: Column) -> Column:
    return (
        F.when(F.isnan(value), F.lit("nan"))
        .when(value == F.lit(float("inf")), F.lit("inf"))
        .when(value == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(finite_text)
    )


def _large_value_text(value: Column) -> Column:
    """The exact value of a double from 2**30 to 2**124, rounded to six decimals.

    It is split into parts that are exact themselves: multiples of 2**62, the
    rest of the whole part, and millionths.
    """
    size, unit = F.abs(value), 2**62
    high = (size / F.lit(float(unit))).try_cast("long")
    rest = size - high.cast("double") * F.lit(float(unit))
    low = rest.try_cast("long")
    millionths = F.rint((rest - low.cast("double")) * 1_000_000).try_cast("long")
    whole = high.cast("decimal(19,0)") * F.lit(unit).cast("decimal(19,0)") + (low + F.when(millionths == 1_000_000, 1).otherwise(0)).cast("decimal(19,0)")
    decimals = F.regexp_replace(F.lpad((millionths % 1_000_000).cast("string"), 6, "0"), r"(?<=.)0+\z", "")
    return F.concat(F.when(value < 0, "-").otherwise(""), whole.cast("decimal(38,0)").cast("string"), F.lit("."), decimals)


def log_value_text(value: Column) -> Column:
    """C's ``%.6f`` with trailing zeros removed down to one decimal.

    ``1.5``, ``100.0``, ``0.007812``, ``-0.0``; ``nan``, ``inf``, ``-inf``.
    Beyond 2**124 the digits behind the seventeenth are zeros.
    """
    usual = F.call_function("format_number", value, F.lit("0.0#####"))
    large = (F.abs(value) >= INEXACT_TEXT_FROM) & (F.abs(value) < 2.0**124)
    return _non_finite_text(value, F.when(large, _large_value_text(value)).otherwise(usual))


def audit_value_text(value: Column) -> Column:
    """C's ``%g``: six significant digits, trailing zeros dropped.

    ``40``, ``1.23457e+06``, ``-1e-09``; ``nan``, ``inf``, ``-inf``.  The value
    is first rounded to six significant digits in decimal, so Java's ``%g``
    then prints exactly those digits.
    """
    rounded = F.call_function("format_number", value, F.lit("0.00000E0")).cast("double")
    text = F.format_string("%g", rounded)
    text = F.regexp_replace(text, r"(\.[0-9]*[1-9])0+(e|\z)", "$1$2")
    text = F.regexp_replace(text, r"\.0+(e|\z)", "$1")
    return _non_finite_text(value, text)
