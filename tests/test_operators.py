"""Generic operators on small hand-built tables with nulls and repeats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinesift.functions.casts import backfill_zero, to_flag
from cinesift.operators.aggregates import dedup_first, pivot_counts, value_counts
from cinesift.operators.casts import cast_or_keep
from cinesift.operators.filters import drop_implausible, mismatched_rows
from cinesift.operators.profile import constant_columns, describe_numeric, histogram, null_profile
from cinesift.operators.reshape import null_fractions, prune_sparse_columns
from cinesift.operators.slices import slice_rows


def test_prune_sparse_boundary(spark):
    rows = [(i, None if i < 8 else i, None if i < 9 else i, None) for i in range(10)]
    df = spark.createDataFrame(rows, "k int, a int, b int, c int")
    assert prune_sparse_columns(df).columns == ["k", "a"]
    report = {r.field: r.kept for r in null_fractions(df).collect()}
    assert report == {"k": True, "a": True, "b": False, "c": False}


def test_mismatch_nulls(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("a", None), (None, None)], "l string, r string")
    assert mismatched_rows(df, "l", "r").count() == 3


def test_implausible_keeps_null_dates(spark):
    d = dt.date
    df = spark.createDataFrame([(d(1999, 1, 1), d(1950, 1, 1)), (d(1996, 1, 1), d(1950, 1, 1)),
                                (None, d(1950, 1, 1))], "w date, k date")
    assert drop_implausible(df, "w", "1996-01-01", "k", "1965-01-01").count() == 2
    assert drop_implausible(df, "w", "1996-01-01", "k", "1965-01-01", invert=True).count() == 1


def test_dedup_first_null_group(spark):
    df = spark.createDataFrame([(0, "a"), (1, "a"), (2, None), (3, None)], "pos int, k string")
    assert sorted(r.pos for r in dedup_first(df, ["k"], "pos").collect()) == [0, 2]


def test_constant_columns(spark):
    df = spark.createDataFrame([(1, None, 1, [1, 2]), (1, None, None, [1, 2])], "a int, b int, c int, d array<int>")
    assert sorted(r.column_name for r in constant_columns(df).collect()) == ["a", "b", "d"]
    assert constant_columns(df.limit(0)).count() == 0


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    row = describe_numeric(df, "v").first()
    assert (row["count"], row.q25, row.q50, row.q75, row["min"], row["max"]) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)
    one = describe_numeric(df.limit(1), "v").first()
    assert one["count"] == 1 and one.std is None


def test_histogram_bins(spark):
    values = [0.5, 1.0, 1.0, 5.0, 2.75, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = histogram(df, "v").collect()
    assert [r.bin for r in rows] == list(range(1, 11))
    assert sum(r["count"] for r in rows) == 5
    assert rows[9]["count"] == 1 and rows[0]["count"] == 1 and rows[1]["count"] == 2
    same = histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v").collect()
    assert same[0].lower == 2.5 and same[9].upper == 3.5 and sum(r["count"] for r in same) == 2
    assert histogram(df.where("v is null"), "v").count() == 0


def test_pivot_counts(spark):
    rows = [(1, 1, 4.0), (2, 1, 4.0), (3, 1, 0.5), (None, 1, 4.0), (4, 99, 5.0), (5, 7, 3.3), (6, None, 1.0)]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double")
    got = {r.movieId: r for r in pivot_counts(df, "movieId", "rating", "userId", [0.5, 4.0, 5.0]).collect()}
    assert set(got) == {1, 99, 7}
    assert (got[1].rating_0_5, got[1].rating_4_0, got[1].rating_5_0) == (1, 2, 0)
    assert (got[7].rating_0_5, got[7].rating_4_0, got[7].rating_5_0) == (0, 0, 0)


def test_value_counts_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "v string")
    assert [tuple(r) for r in value_counts(df, "v").collect()] == [("b", 2), ("a", 1)]
    assert value_counts(df, "v", dropna=False).count() == 3


def test_flags_and_backfill(spark):
    df = spark.createDataFrame([("True", 0.0, 7.0), ("true", 5.0, 7.0), (None, None, 7.0), ("x", 0.0, None)],
                               "f string, p double, w double")
    rows = df.select(to_flag(F.col("f")).alias("f"), backfill_zero(F.col("p"), F.col("w")).alias("b")).collect()
    assert [r.f for r in rows] == [True, False, False, False]
    assert [r.b for r in rows] == [7.0, 5.0, None, None]


def test_cast_or_keep(spark):
    df = spark.createDataFrame([("1", "2.5"), ("x", None)], "a string, b string")
    out, report = cast_or_keep(df, {"a": "bigint", "b": "double"})
    assert dict(out.dtypes) == {"a": "string", "b": "double"}
    assert {r.column_name: r.failures for r in report.collect()} == {"a": 1, "b": 0}


def test_null_profile(spark):
    df = spark.createDataFrame([("", None), (None, None)], "a string, b string")
    got = {r.column_name: (r.null_count, r.non_null_count) for r in null_profile(df).collect()}
    assert got == {"a": (1, 1), "b": (2, 0)}


def test_slices(spark):
    df = spark.createDataFrame([(p * 3, str(p)) for p in range(12)], "pos bigint, v string")
    head = [(r["rank"], r.pos) for r in slice_rows(df, "pos", 5).collect()]
    tail = [(r["rank"], r.pos) for r in slice_rows(df, "pos", 5, from_end=True).collect()]
    mid = [(r["rank"], r.pos) for r in slice_rows(df, "pos", 5, offset=10).collect()]
    assert head == [(i, i * 3) for i in range(5)]
    assert sorted(tail) == [(i, i * 3) for i in range(7, 12)]
    assert mid == [(10, 30), (11, 33)]
