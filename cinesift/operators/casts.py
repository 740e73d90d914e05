"""Table-level conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions.casts import backfill_zero, cast_or_null, cast_strict, converts
from cinesift.operators.names import col


def cast_or_keep(df: DataFrame, types: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Convert each listed column only if every non-null value converts.

    One aggregate counts the failures of all columns together; only that row
    reaches the driver and decides the schema before the main plan is built.
    A failing column is left as it was.  Returns the table and a report
    ``column_name, failures``.
    """
    names = list(types)
    agg = df.agg(*[F.count_if(col(c).isNotNull() & ~F.coalesce(converts(col(c), t), F.lit(False)))
                   .alias(f"__f{i}") for i, (c, t) in enumerate(types.items())]).collect()[0]
    failures = {c: int(agg[f"__f{i}"]) for i, c in enumerate(names)}
    out = df.select(*[cast_or_null(col(c), types[c]).alias(c) if c in types and failures[c] == 0
                      else col(c) for c in df.columns])
    spark = df.sparkSession
    report = spark.createDataFrame([(c, failures[c]) for c in names],
                                   "column_name string, failures bigint")
    return out, report


def fill_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace null with 0 in the chosen columns."""
    return df.withColumns({c: F.coalesce(col(c), F.lit(0)).cast(dict(df.dtypes)[c]) for c in columns})


def backfill_zeros(df: DataFrame, primary: str, fallback: str) -> DataFrame:
    """Take ``fallback`` where ``primary`` equals 0, then drop ``fallback``.
    A null primary stays null; 0 with a null fallback becomes null."""
    return df.withColumn(primary, backfill_zero(col(primary), col(fallback))).drop(fallback)


def to_date_column(df: DataFrame, column: str) -> DataFrame:
    """Convert ``yyyy-MM-dd`` text to DATE; null stays null, bad text fails."""
    return df.withColumn(column, cast_strict(col(column), "date", column))
