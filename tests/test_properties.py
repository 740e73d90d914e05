"""Properties: amounts formatted as text parse back, pivot cells add up, and
results do not depend on how the input is partitioned."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinesift.functions import text as T
from cinesift.jobs import ratings as RJ
from cinesift.plans import movies as M
from cinesift.plans import wiki as W
from cinesift.sources.tables import load_ratings, load_wiki

amounts = st.integers(min_value=1, max_value=999_999_999_999)
scaled = st.tuples(st.integers(min_value=0, max_value=999), st.integers(min_value=0, max_value=99),
                   st.sampled_from(["million", "billion", "Million", "millon"]))


def grouped(n: int) -> str:
    return "$" + f"{n:,}"


@settings(max_examples=5, deadline=None)
@given(st.lists(amounts, min_size=20, max_size=40), st.lists(scaled, min_size=20, max_size=40))
def test_formatted_amounts_parse_back(spark, plain, scaled_values):
    rows = [(grouped(n), float(n)) for n in plain if n >= 1000]
    for whole, frac, word in scaled_values:
        text = f"${whole}.{frac:02d} {word}"
        factor = 1e9 if word.lower().startswith("b") else 1e6
        rows.append((text, float(f"{whole}.{frac:02d}") * factor))
    df = spark.createDataFrame(rows, "t string, want double")
    got = df.select(T.parse_money(F.col("t")).alias("got"), "want", "t").collect()
    for r in got:
        assert r.got is not None and math.isclose(r.got, r.want, rel_tol=1e-12), r.t


def test_pivot_cells_sum_to_counted_ratings(spark, sf001):
    ratings = load_ratings(spark, sf001)
    pivot = M.rating_distribution(ratings)
    total = pivot.select(sum(F.sum(c) for c in M.RATING_COLUMNS).alias("n")).first().n
    counted = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull() &
                            F.col("rating").isin(*M.RATING_VALUES)).count()
    assert total == counted
    long_form = RJ.rating_counts_long(spark, sf001)
    assert long_form.where(F.col("rating").isin(*M.RATING_VALUES)).agg(F.sum("count")).first()[0] == counted


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_ignore_partitioning(spark, sf001):
    raw = load_wiki(spark, sf001)
    once = _sorted_rows(W.clean_wiki(raw))
    spread = _sorted_rows(W.clean_wiki(raw.repartition(7, "record")))
    assert once == spread
    ratings = load_ratings(spark, sf001)
    assert _sorted_rows(M.rating_distribution(ratings)) == \
        _sorted_rows(M.rating_distribution(ratings.repartition(5, "userId")))
