"""Positional samples of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def slice_rows(df: DataFrame, order_by: str, n: int, offset: int = 0,
               from_end: bool = False) -> DataFrame:
    """Rows at 0-based ranks ``offset .. offset + n - 1`` in ``order_by`` order,
    or the last ``n`` rows before the final ``offset`` ones when ``from_end``;
    each with its 0-based ``rank`` from the start.

    The limit is the feature here: Spark plans a top-k per partition, so each
    task sorts and sends on only ``offset + n`` rows.  The numbering window
    runs over those few rows only; the tail's ranks take the row count from a
    scalar subquery, so building the plan runs nothing.
    """
    if from_end:
        total = df.select(F.count(F.lit(1))).scalar()
        picked = df.orderBy(F.desc(order_by)).offset(offset).limit(n)
        ranked = picked.withColumn("__r", F.row_number().over(Window.orderBy(F.desc(order_by))))
        rank = total - F.col("__r") - F.lit(offset)
    else:
        picked = df.orderBy(order_by).offset(offset).limit(n)
        ranked = picked.withColumn("__r", F.row_number().over(Window.orderBy(order_by)))
        rank = F.col("__r") - 1 + F.lit(offset)
    return ranked.select(rank.cast("bigint").alias("rank"), *df.columns)
