"""Money, date, running-time and identifier rules on hand-written texts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinesift.functions import text as T

MONEY = [
    # (text, as box office, as budget)
    ("$12.5 million", 12500000.0, 12500000.0),
    ("$ 1.25 Billion", 1250000000.0, 1250000000.0),
    ("$3 millon", 3000000.0, 3000000.0),
    ("$1,234,567", 1234567.0, 1234567.0),
    ("HK$5 million", 5000000.0, 5000000.0),
    ("$10–12 million", None, 12000000.0),
    ("$10-$12 million", 12000000.0, 12000000.0),
    ("$5 million (1998–99)", 5000000.0, None),
    ("$5 million (re-release)", 5000000.0, 5000000.0),
    ("$4[2] million", None, 4000000.0),
    ("$1.234", 1.234, 1.234),
    ("$1.234.567", None, None),
    ("$1,234 million", None, None),
    ("$1,234,567 million", 1234.0, 1234.0),
    ("$500", None, None),
    ("£5 million", None, None),
    ("$7 million", 7000000.0, 7000000.0),
    (None, None, None),
]


@pytest.mark.parametrize("text,box_office,budget", MONEY)
def test_money(spark, text, box_office, budget):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(T.parse_money(F.col("t")).alias("a"), T.parse_budget_text(F.col("t")).alias("b")).first()
    assert row.a == box_office
    assert row.b == budget


DATES = [
    ("July 14, 1996", dt.date(1996, 7, 14)),
    ("1996-07-14", dt.date(1996, 7, 14)),
    ("1996/07/14", dt.date(1996, 7, 14)),
    ("July 1996", dt.date(1996, 7, 1)),
    ("14 July 1996", dt.date(1996, 7, 1)),
    ("1996", dt.date(1996, 1, 1)),
    ("July 4, 1996", dt.date(1996, 1, 1)),
    ("1996-07-04", dt.date(1996, 1, 1)),
    ("july 14, 1996", dt.date(1996, 1, 1)),
    ("1995 (festival) July 14, 1996", dt.date(1995, 1, 1)),
    ("0000", None),
    ("January 10, 0000", None),
    ("0000-07-14", None),
    ("March 0000", None),
    ("Year 0000 or 1996", None),
    ("0001", dt.date(1, 1, 1)),
    ("February 30, 1990", None),
    ("1990-02-30", None),
    ("February 30, 1996", None),
    ("TBA", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", DATES)
def test_release_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(T.parse_release_date(F.col("t")).alias("d")).first().d == expected


DURATIONS = [
    ("102 minutes", 102.0), ("1 hour 42 minutes", 102.0), ("1h 42m", 102.0), ("2 hours", 120.0),
    ("98 minutes 110 minutes", 98.0), ("90–95 minutes", 95.0), ("1 hour, 42 minutes", 60.0),
    ("1.5 hours", 300.0), ("90 Minutes", 0.0), ("unknown", 0.0), (None, None),
]


@pytest.mark.parametrize("text,expected", DURATIONS)
def test_running_times(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(T.parse_running_time(F.col("t")).alias("m")).first().m == expected


def test_title_id(spark):
    df = spark.createDataFrame([("/title/tt12345678/",), ("/name/nm1/",), ("x tt0000001 tt0000002",)], "t string")
    got = [r.i for r in df.select(T.title_id(F.col("t")).alias("i")).collect()]
    assert got == ["tt1234567", None, "tt0000001"]


def test_citations_and_ranges(spark):
    df = spark.createDataFrame([("$4[2] million [13] x",), ("$10–12 million",)], "t string")
    rows = df.select(T.strip_citations(F.col("t")).alias("c"), T.collapse_ranges(F.col("t")).alias("r")).collect()
    assert rows[0].c == "$4million x"
    assert rows[1].r == "$12 million"
