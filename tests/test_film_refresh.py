"""Differences between two states of the film table, and amounts in several currencies, on made-up rows."""

import pytest
from pyspark.sql import functions as F

from cinesift.functions.text import parse_amount, parse_budget_amount
from cinesift.plans.movies import MOVIE_COLUMNS, film_changes


def films(spark, rows):
    """The film table with these ids, titles and countries; all other columns are null."""
    some = spark.createDataFrame(rows, "imdb_id string, title string, country array<string>")
    return some.select(*[F.col(c) if c in some.columns else F.lit(None).cast("string").alias(c) for c in MOVIE_COLUMNS])


def test_film_changes(spark):
    same, twice = ("tt1", "Same", ["A", None]), ("tt2", "Twice", None)
    old = films(spark, [same, twice, ("tt3", "Gone", []), ("tt4", "Order", ["A", "B"]), ("tt5", None, None)])
    new = films(spark, [same, twice, twice, ("tt6", "New", []), ("tt4", "Order", ["B", "A"]), ("tt5", None, [])])
    assert sorted(map(tuple, film_changes(old, new).collect())) == [
        ("tt2", "changed", 1, 2), ("tt3", "removed", 1, 0), ("tt4", "changed", 1, 1), ("tt5", "changed", 1, 1),
        ("tt6", "added", 0, 1)]
    assert film_changes(new, new).count() == 0


@pytest.mark.parametrize("text, box_office, budget", [
    ("HK$5 million", ("HKD", 5e6), ("HKD", 5e6)),
    ("₹20 crore", ("INR", 2e8), ("INR", 2e8)),
    ("₹ 1.5 Crore (est.)", ("INR", 1.5e7), ("INR", 1.5e7)),
    ("CA$1,234,567", ("CAD", 1234567.0), ("CAD", 1234567.0)),
    ("about us$ 2 billion or £3 million", ("USD", 2e9), ("USD", 2e9)),
    ("£10–12 million", None, ("GBP", 1.2e7)),
    ("€4[2] million", None, ("EUR", 4e6)),
    ("¥1,234 crore", None, None),
    ("$1.234.567", None, None),
    ("5 million", None, None),
    ("", None, None),
    (None, None, None),
])
def test_amounts_in_any_currency(spark, text, box_office, budget):
    row = (spark.createDataFrame([(text,)], "t string")
           .select(parse_amount(F.col("t")).alias("a"), parse_budget_amount(F.col("t")).alias("b")).first())
    for found, wanted in ((row.a, box_office), (row.b, budget)):
        assert (tuple(found) if found and found.amount is not None else None) == wanted
