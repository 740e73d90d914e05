"""The two joins of the film job.

Neither carries a broadcast hint: adaptive execution measures both sides at
run time and broadcasts only a side below ``spark.sql.autoBroadcastJoinThreshold``,
falling back to a sort-merge join otherwise, with skew splitting enabled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.operators.names import col


def join_with_suffixes(left: DataFrame, right: DataFrame, on: str,
                       suffixes: tuple[str, str] = ("_left", "_right"),
                       null_safe: bool = False) -> DataFrame:
    """Inner equi-join; shared non-key names get the two suffixes.

    Null keys never match unless ``null_safe``.  Repeated keys multiply rows.
    """
    shared = (set(left.columns) & set(right.columns)) - {on}
    lsel = [col(c).alias(c + suffixes[0] if c in shared else c) for c in left.columns]
    rsel = [col(c).alias(c + suffixes[1] if c in shared else c)
            for c in right.columns if c != on] + [col(on).alias("__key")]
    l_df, r_df = left.select(*lsel), right.select(*rsel)
    cond = l_df[on].eqNullSafe(r_df["__key"]) if null_safe else l_df[on] == r_df["__key"]
    return l_df.join(r_df, cond, "inner").drop("__key")


def attach_counts(df: DataFrame, counts: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left join per-key counts and zero-fill only the count columns.

    Rows without counts stay, with zeros; counts of keys absent on the left
    vanish.  Aggregating before this join keeps the right side at one row per
    key however large the raw table is.
    """
    count_cols = [c for c in counts.columns if c != right_on]
    right = counts.select(col(right_on).alias("__key"), *[col(c) for c in count_cols])
    joined = df.join(right, df[left_on] == right["__key"], "left")
    return joined.select(*[col(c) for c in df.columns],
                         *[F.coalesce(col(c), F.lit(0)).cast("bigint").alias(c) for c in count_cols])
