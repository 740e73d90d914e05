"""Grouping, deduplication, pivots and frequency tables.

Every aggregate here is decomposable, so Spark combines rows map-side before
the shuffle: a key holding a third of all rows still sends one partial row per
map task, not a third of the data, to a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.operators.names import col


def dedup_first(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Keep the first row per key by ``order_by`` (null keys form one group).

    The aggregate is combined map-side, so a heavily repeated key costs one
    partial row per task.  Each column has a ``min_by`` of its own: columns that
    a query doesn't use are then neither computed nor shuffled.  All of them
    see the rows in the same order, so they pick the same row even on ties.
    """
    kept = df.groupBy(*[col(k) for k in keys]).agg(
        *[F.min_by(col(c), col(order_by)).alias(c) for c in df.columns if c not in keys])
    return kept.select(*[col(c) for c in df.columns])


def group_count(df: DataFrame, keys: list[str], counted: str) -> DataFrame:
    """Non-null ``counted`` per key combination; rows with a null key are left out."""
    return (df.dropna(subset=keys).groupBy(*[col(k) for k in keys])
            .agg(F.count(col(counted)).alias("count")))


def pivot_name(prefix: str, value: float) -> str:
    """Column name of a pivoted rating value: 4.0 -> "rating_4_0"."""
    return prefix + str(float(value)).replace(".", "_")


def pivot_counts(df: DataFrame, index: str, column: str, counted: str,
                 values: list[float], prefix: str = "rating_") -> DataFrame:
    """One row per ``index`` and one BIGINT count column per listed value.

    Each column counts rows with that value and a non-null ``counted``; other
    values count nowhere and absent combinations are 0.  Rows with a null
    ``index`` or ``column`` are left out.  A fixed value list makes this one
    aggregate with one shuffle (``DataFrame.pivot`` would first collect the
    distinct values).
    """
    base = df.where(col(index).isNotNull() & col(column).isNotNull())
    return base.groupBy(col(index)).agg(*[
        F.count(F.when((col(column) == F.lit(v)) & col(counted).isNotNull(), F.lit(1)))
        .alias(pivot_name(prefix, v)) for v in values])


def value_counts(df: DataFrame, column: Column | str, name: str | None = None,
                 dropna: bool = True) -> DataFrame:
    """Frequency table, most frequent first."""
    c = col(column) if isinstance(column, str) else column
    name = name or (column if isinstance(column, str) else "value")
    base = df.select(c.alias(name))
    if dropna:
        base = base.where(col(name).isNotNull())
    return (base.groupBy(col(name)).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), col(name)))


def stage_counts(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row counts after each stage: ``stage_order, stage, rows``."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(i + 1).cast("int").alias("stage_order"), F.lit(name).alias("stage"), "rows")
             for i, (name, df) in enumerate(stages)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_per_key(df: DataFrame, key: str, counted: str, name: str) -> DataFrame:
    """Exact number of distinct non-null ``counted`` per non-null ``key``.

    Two aggregates: rows are first reduced to distinct (key, value) pairs,
    shuffled on both columns so a hot key spreads over all reducers, then
    counted per key.  A key whose values are all null gets 0.
    """
    pairs = df.where(col(key).isNotNull()).select(col(key), col(counted)).distinct()
    return pairs.groupBy(col(key)).agg(F.count(col(counted)).alias(name))
