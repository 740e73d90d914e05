"""Projection and renaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.operators.names import col


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep and reorder columns; a missing name is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.select(*[col(n) for n in names])


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None,
                   prefix: str | None = None) -> DataFrame:
    """Rename by a mapping, or prefix every column name."""
    if prefix is not None:
        return df.select(*[col(c).alias(prefix + c) for c in df.columns])
    mapping = mapping or {}
    return df.select(*[col(c).alias(mapping.get(c, c)) for c in df.columns])


def null_fractions(df: DataFrame, max_null_fraction: float = 0.9) -> DataFrame:
    """One row per column: ``field, null_count, rows, kept`` from a single pass.

    ``kept`` is true exactly when ``null_count < max_null_fraction * rows``.
    """
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(col(c)).alias(f"__n{i}") for i, c in enumerate(df.columns)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), (F.col("__rows") - F.col(f"__n{i}")).alias("null_count"))
        for i, c in enumerate(df.columns)])).alias("s")
    out = counts.select(F.col("__rows").alias("rows"), stack)
    return out.select(F.col("s.field").alias("field"), F.col("s.null_count").alias("null_count"),
                      "rows",
                      (F.col("s.null_count") < F.lit(max_null_fraction) * F.col("rows")).alias("kept"))


def prune_sparse_columns(df: DataFrame, max_null_fraction: float = 0.9) -> DataFrame:
    """Keep a column only if fewer than ``max_null_fraction`` of its rows are null.

    One aggregate computes every column's count; only that single summary row
    reaches the driver.
    """
    kept = [r["field"] for r in null_fractions(df, max_null_fraction).collect() if r["kept"]]
    return df.select(*[col(c) for c in df.columns if c in kept])
