"""Bounded-error aggregates against exact answers on the test tables."""

import bisect

import duckdb
import pytest

from cinesift.jobs import ratings as RJ
from cinesift.operators.approx import approx_distinct_per_key, approx_quantiles


def within_rank(sorted_values, value, p, slack):
    """True when some occurrence of ``value`` has a 1-based rank within
    ``slack`` of ``p * n``."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    return lo <= hi and lo <= p * n + slack and hi >= p * n - slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_quartiles_meet_rank_bound(spark, data_root, odd_dir, folder):
    d = odd_dir if folder == "odd" else f"{data_root}/{folder}"
    values = sorted(r[0] for r in duckdb.sql(
        f"select rating from '{d}/film_ratings.parquet' where rating is not null").fetchall())
    row = RJ.approx_rating_quartiles(spark, d).collect()
    assert len(row) == 1
    row = row[0]
    assert row["count"] == len(values)
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        assert within_rank(values, row[name], p, 0.01 * len(values)), (name, row[name])


def test_quartiles_of_nothing(spark):
    empty = spark.createDataFrame([], "rating double")
    row = approx_quantiles(empty, "rating", [0.25, 0.5, 0.75]).collect()[0]
    assert (row["count"], row["q25"], row["q50"], row["q75"]) == (0, None, None, None)


def test_quartiles_of_a_skewed_column(spark):
    # Made-up values: one value holds most rows, a few others are spread out.
    rows = [(5.0,)] * 700 + [(float(i),) for i in range(300)] + [(None,)] * 50
    values = sorted(r[0] for r in rows if r[0] is not None)
    row = approx_quantiles(spark.createDataFrame(rows, "v double"), "v", [0.25, 0.5, 0.75]).collect()[0]
    assert row["count"] == len(values)
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        assert within_rank(values, row[name], p, 0.01 * len(values))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimated_raters_are_near_the_exact_counts(spark, data_root, odd_dir, folder):
    d = odd_dir if folder == "odd" else f"{data_root}/{folder}"
    exact = {r.movieId: r.raters for r in RJ.distinct_raters_per_film(spark, d).collect()}
    found = {r.movieId: r.raters for r in RJ.approx_distinct_raters_per_film(spark, d).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= (1 if n < 20 else 0.05 * n) for k, n in exact.items())


def test_films_without_known_raters_have_none(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, 7), (2, 7), (None, 7)], "film bigint, user bigint")
    assert sorted(map(tuple, approx_distinct_per_key(rows, "film", "user", "n").collect())) == [(1, 0), (2, 1)]
