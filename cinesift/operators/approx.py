"""Bounded-error aggregates for tables too large to sort or count exactly.

Each keeps a fixed-size sketch per group and merges sketches map-side, so
memory does not grow with the rows and a hot key costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.operators.names import col


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Exact non-null ``count`` and approximate quantiles named ``q<pp>``.

    Each quantile is a value of the data whose rank is within ``n / accuracy``
    of the exact rank (Greenwald-Khanna summary).
    """
    v = col(column).cast("double")
    base = df.select(v.alias("v")).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", F.array(*[F.lit(p) for p in probabilities]), accuracy)
    agg = base.agg(F.count(F.lit(1)).alias("count"), q.alias("q"))
    return agg.select("count", *[F.col("q")[i].alias(f"q{int(round(p * 100)):02d}")
                                 for i, p in enumerate(probabilities)])


def approx_distinct_per_key(df: DataFrame, key: str, counted: str, name: str, buckets: int = 14) -> DataFrame:
    """Estimated distinct non-null ``counted`` per non-null ``key``.

    Each task sends one sketch per key, of 2 ** ``buckets`` bytes at most.  The
    default has a standard error below 1%; small counts are almost always exact.
    """
    sketch = F.hll_sketch_agg(col(counted), F.lit(buckets))
    return (df.where(col(key).isNotNull()).groupBy(col(key))
            .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(name)))


def frequent_keys(df: DataFrame, key: str, min_share: float, name: str = "rows") -> DataFrame:
    """Keys holding at least ``min_share`` of the non-null-key rows, with counts.

    Counting is exact and combined map-side (one partial row per key per
    task), so the result meets any heavy-hitter error bound; the total comes
    from a scalar subquery over the same scan.
    """
    base = df.where(col(key).isNotNull())
    total = base.select(F.count(F.lit(1))).scalar()
    counts = base.groupBy(col(key)).agg(F.count(F.lit(1)).alias(name))
    return counts.where(F.col(name) >= F.lit(min_share) * total)
