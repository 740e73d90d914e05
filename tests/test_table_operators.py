"""Table-level wrappers and profiles on small built tables."""

import datetime as dt

from cinesift.operators.casts import backfill_zeros, fill_zero, to_date_column
from cinesift.operators.filters import non_string_cells
from cinesift.operators.profile import compare_sources, schema_profile
from cinesift.operators.records import merge_aliases
from cinesift.operators.text import match_flags, normalize_dates, normalize_durations, normalize_money
from cinesift.sources.records import parse_records


def test_text_wrappers(spark):
    df = spark.createDataFrame([("$10–12 million [3]", "July 14, 1996", "2 hours"), (None, None, None)],
                               "m string, d string, r string")
    out = normalize_durations(normalize_dates(normalize_money(df, "m", "money", ranges=True, citations=True),
                                              "d", "date"), "r", "mins")
    out = match_flags(out, "m", {"scaled": r"\$\s*\d+\.?\d*\s*[mb]illi?on"})
    rows = out.collect()
    assert (rows[0].money, rows[0].date, rows[0].mins, rows[0].scaled) == (12000000.0, dt.date(1996, 7, 14), 120.0, False)
    assert (rows[1].money, rows[1].date, rows[1].mins, rows[1].scaled) == (None, None, None, None)


def test_cast_wrappers(spark):
    df = spark.createDataFrame([(0.0, 7.0, None, "1996-07-14"), (5.0, 7.0, 3, None), (None, 7.0, None, None)],
                               "p double, f double, n int, d string")
    out = to_date_column(fill_zero(backfill_zeros(df, "p", "f"), ["n"]), "d")
    assert out.columns == ["p", "n", "d"]
    assert [tuple(r) for r in out.collect()] == [(7.0, 0, dt.date(1996, 7, 14)), (5.0, 3, None), (None, 0, None)]


def test_record_wrappers(spark):
    # Made-up records for the test.
    raw = spark.createDataFrame([(1, '{"Length": "90 min", "Running time": "95", "Budget": ["a"]}'),
                                 (2, '{"Budget": "b"}')], "pos bigint, record string")
    parsed = merge_aliases(parse_records(raw), {"running_time": ["Length", "Running time"]})
    assert [r.running_time for r in parsed.orderBy("pos").collect()] == ["90 min", None]
    cells = parsed.selectExpr("pos", "kinds['Budget'] AS k", "rec['Budget'] AS v")
    assert [(r.pos, r.v) for r in non_string_cells(cells, "k", "v").collect()] == [(1, '["a"]')]


def test_profiles(spark):
    df = spark.createDataFrame([(1.0, 15.0, dt.date(1999, 1, 1), dt.date(1950, 1, 1)), (None, 3.0, None, None)],
                               "x double, y double, a date, b date")
    assert [tuple(r) for r in schema_profile(df).collect()] == [
        ("a", "date"), ("b", "date"), ("x", "double"), ("y", "double")]
    grid = sorted(tuple(r) for r in compare_sources(df, "x", "y", 10).collect())
    assert grid == [(0, 0, 1), (0, 1, 1)]
    assert [tuple(r) for r in compare_sources(df, "x", "y", 10, x_below=5).collect()] == [(0, 1, 1)]
    assert [tuple(r) for r in compare_sources(df, "a", "b", 1).collect()] == [(1999, 1950, 1)]
