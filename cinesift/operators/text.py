"""Table-level wrappers of the free-text parsers: each adds typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions import text as T
from cinesift.operators.names import col


def match_flags(df: DataFrame, column: str, patterns: dict[str, str]) -> DataFrame:
    """Add one boolean per pattern (output name -> pattern): found anywhere in
    the text, ignoring case; null text gives null."""
    return df.withColumns({name: T.matches(col(column), p) for name, p in patterns.items()})


def normalize_money(df: DataFrame, column: str, out: str, ranges: bool = False,
                    citations: bool = False) -> DataFrame:
    """Add ``out``: the dollar amount of the text, optionally after collapsing
    ranges to their upper end and removing citation marks."""
    text = col(column)
    if ranges:
        text = T.collapse_ranges(text)
    if citations:
        text = T.strip_citations(text)
    return df.withColumn(out, T.parse_money(text))


def normalize_dates(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: the date of the leftmost of the four date forms."""
    return df.withColumn(out, T.parse_release_date(col(column)))


def normalize_durations(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: minutes from hour and minute text (0 when unmatched)."""
    return df.withColumn(out, T.parse_running_time(col(column)))
