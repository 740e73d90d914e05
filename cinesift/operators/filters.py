"""Row filters with explicit null rules.

Spark comparisons are three-valued, so each filter states what happens to
nulls and wraps its condition in ``coalesce`` accordingly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.operators.names import col


def filter_by_keys(df: DataFrame, rec: str = "rec", any_of: list[str] | None = None,
                   all_of: list[str] | None = None, none_of: list[str] | None = None) -> DataFrame:
    """Keep records by key presence; a key holding null counts as present."""
    cond = F.lit(True)
    m = F.col(rec)
    if any_of:
        some = F.lit(False)
        for k in any_of:
            some = some | F.map_contains_key(m, F.lit(k))
        cond = cond & some
    for k in all_of or []:
        cond = cond & F.map_contains_key(m, F.lit(k))
    for k in none_of or []:
        cond = cond & ~F.map_contains_key(m, F.lit(k))
    return df.where(cond)


def filter_nulls(df: DataFrame, column: str, keep: str = "present") -> DataFrame:
    """Keep rows where ``column`` is present (``keep='present'``) or missing."""
    c = col(column)
    return df.where(c.isNotNull() if keep == "present" else c.isNull())


def filter_equals(df: DataFrame, column: str, value: str, drop: bool = True) -> DataFrame:
    """Keep rows equal to ``value`` (null and other values go) and drop the column."""
    out = df.where(col(column) == F.lit(value))
    return out.drop(column) if drop else out


def domain_violations(df: DataFrame, column: str, allowed: list[str]) -> DataFrame:
    """Rows whose value is outside ``allowed``, nulls included."""
    return df.where(~F.coalesce(col(column).isin(*allowed), F.lit(False)))


def blank_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows that are null or exactly the empty string (no trimming)."""
    return df.where(F.coalesce(col(column), F.lit("")) == "")


def differ(left: Column, right: Column) -> Column:
    """True when two values differ; a null on either side, or both, differs."""
    return F.coalesce(left != right, F.lit(True))


def mismatched_rows(df: DataFrame, left: str, right: str) -> DataFrame:
    """Rows where two columns disagree; any null counts as disagreement."""
    return df.where(differ(col(left), col(right)))


def unmatched_rows(df: DataFrame, column: str, patterns: list[str],
                   ignore_case: bool = True) -> DataFrame:
    """Non-null values matching none of ``patterns`` anywhere in the text."""
    flags = "(?iU)" if ignore_case else "(?U)"
    c = col(column)
    cond = c.isNotNull()
    for p in patterns:
        cond = cond & ~c.rlike(flags + p)
    return df.where(cond)


def implausible(late: Column, after: str, early: Column, before: str) -> Column:
    """``late > after`` and ``early < before``; false when either date is null."""
    return F.coalesce((late > F.lit(after).cast("date")) & (early < F.lit(before).cast("date")),
                      F.lit(False))


def drop_implausible(df: DataFrame, late_col: str, after: str, early_col: str, before: str,
                     invert: bool = False) -> DataFrame:
    """Drop rows whose ``late_col`` is after ``after`` while ``early_col`` is
    before ``before``.  Rows with a null date stay; ``invert`` lists the
    dropped rows instead."""
    bad = implausible(col(late_col), after, col(early_col), before)
    return df.where(bad if invert else ~bad)


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that are expensive to compute (parsed JSON maps).

    A plain ``where`` is pushed beneath the projection that computes those
    columns, and Catalyst then repeats the expression once per predicate term
    (one JSON parse per key test).  Expressing the filter as a generator that
    emits the row or nothing keeps it above the projection, so each column is
    computed once.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*[col(c) for c in df.columns])))))


def non_string_cells(df: DataFrame, kind: str, value: str) -> DataFrame:
    """Rows whose JSON value (type in ``kind``, text in ``value``) is present,
    not null and not a plain string: lists, numbers, booleans, objects."""
    k = col(kind)
    return df.where(k.isNotNull() & ~k.isin("string", "null"))
