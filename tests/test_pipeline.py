"""The whole film job on a small hand-built case, and against plain-Python
rules on the full test tables."""

import json
import math

import duckdb
import pytest
from pyspark.sql import functions as F

import brute_force as B
from cinesift.jobs import wiki as WJ
from cinesift.plans import catalog as C
from cinesift.plans import movies as M
from cinesift.plans import wiki as W
from cinesift.sources.tables import CATALOG_COLUMNS, RATINGS_SCHEMA


def link(n):
    return f"https://example.invalid/title/tt{n:07d}/"


# Made-up wiki records, catalogue lines and ratings for the test.
WIKI = [
    (0, {"imdb_link": link(1), "Directed by": "A", "Written by": "W1", "Screenplay by": "W2",
         "Box office": "$12.5 million", "Budget": "$4–6 million", "Running time": "1 hour 42 minutes",
         "Release date": "July 14, 1996", "title": "Alpha"}),
    (1, {"imdb_link": link(1), "Director": "B"}),
    (2, {"imdb_link": link(2), "Director": "C", "No. of episodes": 8}),
    (3, {"Director": "D"}),
    (4, {"imdb_link": link(3), "Director": "E", "Release date": "1999"}),
    (5, {"imdb_link": link(4), "Director": ["F", "G"], "Running time": "95 minutes"}),
    (6, {"imdb_link": link(5), "Director": "H"}),
]
CATALOG = [
    dict(adult="False", id="1", imdb_id="tt0000001", title="Alpha", budget="0", revenue="0", runtime="0",
         release_date="1996-07-14", video="False", popularity="1.5"),
    dict(adult="False", id="3", imdb_id="tt0000003", title="Gamma", budget="10", revenue="10", runtime="90",
         release_date="1950-01-01", video="False", popularity="1.0"),
    dict(adult="False", id="4", imdb_id="tt0000004", title="Delta", budget="0", revenue="700", runtime=None,
         release_date="1950-01-01", video="False", popularity="2.0"),
    dict(adult="True", id="5", imdb_id="tt0000005", title="Epsilon", budget="1", revenue="1", runtime="80",
         release_date="2000-01-01", video="False", popularity="0.5"),
    dict(adult="spilled text", id="1997-08-20", imdb_id="0", title=None, budget="/poster.jpg"),
]
RATINGS = [(1, 1, 4.0, None), (2, 1, 4.0, None), (3, 1, 0.5, None), (None, 1, 4.0, None), (4, 99, 5.0, None)]


@pytest.fixture()
def inputs(spark):
    wiki = spark.createDataFrame([(p, json.dumps(r)) for p, r in WIKI], "pos bigint, record string")
    cat = spark.createDataFrame([tuple(r.get(c) for c in CATALOG_COLUMNS) for r in CATALOG],
                                ", ".join(f"{c} string" for c in CATALOG_COLUMNS))
    ratings = spark.createDataFrame(RATINGS, RATINGS_SCHEMA)
    return wiki, cat, ratings


def test_end_to_end_case(spark, inputs):
    wiki, cat, ratings = inputs
    movies = M.build_movies(W.clean_wiki(wiki), C.clean_catalog(cat))
    out = {r.kaggle_id: r for r in M.movies_with_ratings(movies, ratings).collect()}
    assert set(out) == {1, 4}
    a, d = out[1], out[4]
    assert (a.title, a.runtime, a.budget, a.revenue, a.director, a.writers) == \
        ("Alpha", 102.0, 6000000.0, 12500000.0, ["A"], ["W1"])
    assert (a.rating_0_5, a.rating_4_0, a.rating_5_0) == (1, 2, 0)
    assert (d.title, d.runtime, d.budget, d.revenue, d.director, d.writers) == \
        ("Delta", None, None, 700.0, ["F", "G"], None)
    assert all(d[c] == 0 for c in M.RATING_COLUMNS)
    assert M.movies_with_ratings(movies, ratings).columns == M.MOVIE_COLUMNS + M.RATING_COLUMNS


def test_strict_catalog_fails_on_bad_budget(spark, inputs):
    _, cat, _ = inputs
    bad = cat.withColumn("budget", F.when(F.col("id") == "3", F.lit("12x")).otherwise(F.col("budget")))
    with pytest.raises(Exception):
        C.clean_catalog(bad).collect()
    with pytest.raises(ValueError):
        C.check_strict(bad)
    C.check_strict(cat)


def test_tolerant_catalog_keeps_text_ids(spark, inputs):
    wiki, cat, ratings = inputs
    bad = cat.withColumn("id", F.when(F.col("id") == "3", F.lit("3a")).otherwise(F.col("id")))
    table, report = C.clean_catalog_tolerant(bad)
    assert dict(table.dtypes)["id"] == "string" and dict(table.dtypes)["popularity"] == "double"
    assert {r.column_name: r.failures for r in report.collect()} == {"id": 1, "popularity": 0}
    movies = M.movies_from_pairs(M.match_sources(W.clean_wiki(wiki), table))
    out = {r.kaggle_id: r.rating_4_0 for r in M.movies_with_ratings(movies, ratings).collect()}
    assert out == {1: 2, 4: 0}


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_wiki_matches_plain_rules(spark, data_root, odd_dir, folder):
    d = odd_dir if folder == "odd" else f"{data_root}/{folder}"
    rows = duckdb.sql(f"select pos, record from '{d}/wiki_records.parquet'").fetchall()
    want = {r["pos"]: r for r in B.clean_wiki(rows)}
    got = {r.pos: r.asDict() for r in WJ.clean_wiki(spark, d).collect()}
    assert set(want) == set(got)
    for pos, row in want.items():
        for k, v in row.items():
            assert _close(v, got[pos][k]), (pos, k, v, got[pos][k])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_queries_match_plain_rules(spark, data_root, odd_dir, folder):
    d = odd_dir if folder == "odd" else f"{data_root}/{folder}"
    rows = duckdb.sql(f"select pos, record from '{d}/wiki_records.parquet'").fetchall()
    parsed = {p: B.parse(t) for p, t in rows}
    valid = {p: r for p, r in parsed.items() if r is not None}
    long_form = {(r.pos, r.key): (r.value_type, r.value) for r in WJ.read_wiki_records(spark, d).collect()}
    assert long_form == {(p, k): (B.kind(v), B.as_text(v)) for p, r in valid.items() for k, v in r.items()}
    quarantine = {r.pos: r.reason for r in WJ.quarantined_wiki_records(spark, d).collect()}
    assert quarantine == {p: B.quarantine_reason(t) for p, t in rows if parsed[p] is None}
    films = {r.pos for r in WJ.filter_film_records(spark, d).collect()}
    assert films == {p for p, r in valid.items() if B.is_film(r)}
    merged = {r.pos: r.asDict() for r in WJ.merge_alias_keys(spark, d).collect()}
    for p, r in valid.items():
        for target in B.ALIASES:
            assert merged[p][target] == B.as_text(B.merged(r, target)), (p, target)
    running = {r.pos: r.running_time for r in WJ.parse_running_times(spark, d).collect()}
    assert running == {p: B.running_time(B.merged(r, "running_time")) for p, r in valid.items()}
    stages = [r.rows for r in WJ.wiki_stage_counts(spark, d).orderBy("stage_order").collect()]
    assert stages == [len(rows), len(valid),
                      sum(1 for r in valid.values() if ("Director" in r or "Directed by" in r) and "imdb_link" in r),
                      sum(1 for r in valid.values() if B.is_film(r)),
                      len(B.clean_wiki(rows))]
