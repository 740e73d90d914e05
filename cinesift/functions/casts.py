"""Type conversions with explicit null and failure rules.

Validity is decided by a pattern before any cast, so the result never depends
on how lenient a cast happens to be (Spark trims white space and accepts
"1d" as a double, for example).  Three strengths are offered: strict (a bad
value raises), per value (a bad value becomes null) and per column (see
``operators.casts.cast_or_keep``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole texts: \z, unlike $, does not match before a final line break.
# An optional minus sign and digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A decimal number with optional sign, decimal point and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Not-a-number and infinity spellings; they convert, to null.
NON_FINITE_TEXT = r"(?i)^[+-]?(nan|inf|infinity)\z"
# An integral decimal such as "57.0".
INTEGRAL_DECIMAL_TEXT = r"^-?[0-9]+(\.0*)?\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

LONG_MIN, LONG_MAX = -9223372036854775808, 9223372036854775807


def bigint_or_null(col: Column) -> Column:
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def double_or_null(col: Column) -> Column:
    """Decimal text to DOUBLE; anything else, NaN and infinity included, is null."""
    value = F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def integral_bigint_or_null(col: Column) -> Column:
    """Integral decimal text such as "57.0" to BIGINT; anything else null."""
    whole = F.regexp_extract(col, r"^(-?[0-9]+)", 1)
    return F.when(col.rlike(INTEGRAL_DECIMAL_TEXT), whole.try_cast("bigint"))


def date_or_null(col: Column) -> Column:
    return F.when(col.rlike(ISO_DATE_TEXT), F.try_to_date(col, "yyyy-MM-dd"))


# Per target type: converter to the typed value (null on failure) and the
# test that a non-null text converts.
CONVERTERS = {
    "bigint": bigint_or_null,
    "double": double_or_null,
    "integral": integral_bigint_or_null,
    "date": date_or_null,
}


def converts(col: Column, target: str) -> Column:
    """True when a non-null text converts to ``target``; null for null input."""
    if target == "double":
        return col.rlike(DECIMAL_TEXT) | col.rlike(NON_FINITE_TEXT)
    return F.when(col.isNotNull(), CONVERTERS[target](col).isNotNull())


def cast_or_null(col: Column, target: str) -> Column:
    """Per-value conversion: a value that does not convert becomes null."""
    return CONVERTERS[target](col)


def cast_strict(col: Column, target: str, name: str, allow_null: bool = True) -> Column:
    """Conversion that raises on a value that does not convert (and on null
    when ``allow_null`` is false)."""
    failure = F.raise_error(F.concat(F.lit(f"cannot convert {name} value to {target}: "),
                                     F.coalesce(col, F.lit("null"))))
    ok = converts(col, target)
    typed = CONVERTERS[target](col)
    if allow_null:
        return F.when(col.isNull(), typed).when(ok, typed).otherwise(failure)
    return F.when(col.isNotNull() & ok, typed).otherwise(failure)


def to_flag(col: Column, true_value: str = "True") -> Column:
    """True only for exactly ``true_value``; null and anything else are false."""
    return F.coalesce(col == F.lit(true_value), F.lit(False))


def epoch_to_timestamp(col: Column) -> Column:
    """Unix seconds to a naive UTC timestamp, whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", col, epoch)


def backfill_zero(primary: Column, fallback: Column) -> Column:
    """The fallback where the primary equals 0; a null primary stays null."""
    return F.when(primary == 0, fallback).otherwise(primary)


def fill_zero(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))
