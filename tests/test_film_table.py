"""The film table and its rating counts against plain-Python rules on the
full test tables.

The inputs of the rules are themselves checked elsewhere: the cleaned wiki
rows come from the plain-Python wiki rules and the cleaned catalogue from its
reference SQL, so a difference here points at matching, reconciliation or the
rating counts.
"""

import datetime as dt

import duckdb
import pytest

import brute_force as B
from cinesift.jobs import movies as MJ
from cinesift.jobs.sql import reference_sql
from cinesift.plans.movies import MOVIE_COLUMNS, RATING_COLUMNS, RATING_VALUES

WIKI_AFTER = dt.date(1996, 1, 1)
CATALOG_BEFORE = dt.date(1965, 1, 1)
FROM_CATALOG = ["imdb_id", "title", "original_title", "tagline", "belongs_to_collection", "release_date",
                "popularity", "vote_average", "vote_count", "genres", "original_language", "overview",
                "spoken_languages", "production_companies", "production_countries"]
FROM_WIKI = ["imdb_link", "country", "distributor", "producers", "director", "starring", "cinematography",
             "editors", "writers", "composers", "based_on"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    import os
    if request.param == "odd":
        d = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
        if not os.path.isdir(d):
            d = os.path.join(data_root, "odd")
    else:
        d = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in ("wiki_records", "film_catalog", "film_ratings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    wiki = B.clean_wiki(con.execute("SELECT pos, record FROM wiki_records").fetchall())
    cur = con.execute(reference_sql("clean_catalog"))
    names = [c[0] for c in cur.description]
    catalog = [dict(zip(names, r)) for r in cur.fetchall()]
    ratings = con.execute("SELECT userId, movieId, rating FROM film_ratings").fetchall()
    return d, wiki, catalog, ratings


def pairs(wiki, catalog):
    by_id = {}
    for k in catalog:
        if k["imdb_id"] is not None:
            by_id.setdefault(k["imdb_id"], []).append(k)
    return [(w, k) for w in wiki if w["imdb_id"] is not None for k in by_id.get(w["imdb_id"], [])]


def implausible(w, k):
    return (w["release_date"] is not None and k["release_date"] is not None
            and w["release_date"] > WIKI_AFTER and k["release_date"] < CATALOG_BEFORE)


def filled(kaggle, wiki):
    if kaggle is None:
        return None
    kaggle = float(kaggle)
    return wiki if kaggle == 0 else kaggle


def film_rows(wiki, catalog):
    out = []
    for w, k in pairs(wiki, catalog):
        if implausible(w, k):
            continue
        row = {c: k[c] for c in FROM_CATALOG}
        row.update({c: w[c] for c in FROM_WIKI})
        row.update(kaggle_id=k["id"], wikipedia_url=w["url"],
                   runtime=filled(k["runtime"], w["running_time"]),
                   budget=filled(k["budget"], w["budget"]),
                   revenue=filled(k["revenue"], w["box_office"]))
        out.append(row)
    return out


def norm(row, columns):
    return tuple(round(row[c], 6) if isinstance(row[c], float) else row[c] for c in columns)


def multiset(rows, columns):
    return sorted((norm(r, columns) for r in rows), key=repr)


def test_build_movies(spark, case):
    d, wiki, catalog, _ = case
    df = MJ.build_movies(spark, d)
    assert df.columns == MOVIE_COLUMNS
    got = [r.asDict() for r in df.collect()]
    assert got
    assert multiset(got, MOVIE_COLUMNS) == multiset(film_rows(wiki, catalog), MOVIE_COLUMNS)


def test_movies_with_ratings_and_unrated(spark, case):
    d, wiki, catalog, ratings = case
    counts = {}
    for user, film, rating in ratings:
        if user is not None and film is not None and rating in RATING_VALUES:
            key = (film, rating)
            counts[key] = counts.get(key, 0) + 1
    want = []
    for row in film_rows(wiki, catalog):
        row = dict(row)
        for v, name in zip(RATING_VALUES, RATING_COLUMNS):
            row[name] = counts.get((row["kaggle_id"], v), 0)
        want.append(row)
    columns = MOVIE_COLUMNS + RATING_COLUMNS
    df = MJ.movies_with_ratings(spark, d)
    assert df.columns == columns
    assert multiset([r.asDict() for r in df.collect()], columns) == multiset(want, columns)
    unrated = [(r.kaggle_id, r.imdb_id, r.title) for r in MJ.unrated_films(spark, d).collect()]
    assert sorted(unrated, key=repr) == sorted(
        ((r["kaggle_id"], r["imdb_id"], r["title"]) for r in want
         if all(r[c] == 0 for c in RATING_COLUMNS)), key=repr)


def test_title_mismatches_and_reconciled_values(spark, case):
    d, wiki, catalog, _ = case
    matched = pairs(wiki, catalog)
    got = sorted((tuple(r) for r in MJ.title_mismatches(spark, d).collect()), key=repr)
    assert got == sorted(((w["imdb_id"], w["pos"], k["id"], w["title"], k["title"]) for w, k in matched
                          if w["title"] is None or k["title"] is None or w["title"] != k["title"]),
                         key=repr)
    columns = ["pos", "kaggle_id", "runtime", "budget", "revenue"]
    want = [dict(pos=w["pos"], kaggle_id=k["id"], runtime=filled(k["runtime"], w["running_time"]),
                 budget=filled(k["budget"], w["budget"]), revenue=filled(k["revenue"], w["box_office"]))
            for w, k in matched if not implausible(w, k)]
    got = [r.asDict() for r in MJ.reconcile_zero_values(spark, d).collect()]
    assert multiset(got, columns) == multiset(want, columns)


PAIR_COLUMNS = ["imdb_id", "pos", "kaggle_id", "title_wiki", "title_kaggle", "release_date_wiki",
                "release_date_kaggle", "running_time", "runtime", "budget_wiki", "budget_kaggle",
                "box_office", "revenue"]


def pair_row(w, k):
    amount = lambda v: None if v is None else float(v)
    return {"imdb_id": w["imdb_id"], "pos": w["pos"], "kaggle_id": k["id"], "title_wiki": w["title"],
            "title_kaggle": k["title"], "release_date_wiki": w["release_date"],
            "release_date_kaggle": k["release_date"], "running_time": amount(w["running_time"]),
            "runtime": amount(k["runtime"]), "budget_wiki": amount(w["budget"]),
            "budget_kaggle": amount(k["budget"]), "box_office": amount(w["box_office"]),
            "revenue": amount(k["revenue"])}


def counted(keys):
    out = {}
    for k in keys:
        out[k] = out.get(k, 0) + 1
    return out


def floor_bin(v, width):
    return int((v or 0.0) // width)


def test_pair_listings(spark, case):
    d, wiki, catalog, _ = case
    matched = pairs(wiki, catalog)
    rows = [pair_row(w, k) for w, k in matched]
    kept = [pair_row(w, k) for w, k in matched if not implausible(w, k)]
    listing = lambda job: multiset([r.asDict() for r in job(spark, d).collect()], PAIR_COLUMNS)
    assert listing(MJ.join_wiki_catalog) == multiset(rows, PAIR_COLUMNS)
    assert listing(MJ.implausible_matches) == multiset(
        [pair_row(w, k) for w, k in matched if implausible(w, k)], PAIR_COLUMNS)
    assert listing(MJ.drop_implausible_matches) == multiset(kept, PAIR_COLUMNS)
    assert listing(MJ.undated_matches) == multiset(
        [r for r in kept if r["release_date_wiki"] is None], PAIR_COLUMNS)
    short = ["imdb_id", "pos", "kaggle_id", "title_wiki", "title_kaggle"]
    blank = multiset([r.asDict() for r in MJ.blank_catalog_titles(spark, d).collect()], short)
    assert blank == multiset([r for r in rows if r["title_kaggle"] in (None, "")], short)


def test_comparison_grids(spark, case):
    d, wiki, catalog, _ = case
    rows = [pair_row(w, k) for w, k in pairs(wiki, catalog)]
    grid = lambda job: {(r.x_bin, r.y_bin): r.pairs for r in job(spark, d).collect()}
    assert grid(MJ.compare_runtimes) == counted(
        (floor_bin(r["running_time"], 10), floor_bin(r["runtime"], 10)) for r in rows)
    assert grid(MJ.compare_budgets) == counted(
        (floor_bin(r["budget_wiki"], 1e7), floor_bin(r["budget_kaggle"], 1e7)) for r in rows)
    assert grid(MJ.compare_revenues) == counted(
        (floor_bin(r["box_office"], 1e8), floor_bin(r["revenue"], 1e8)) for r in rows)
    below = [r for r in rows if r["box_office"] is not None and r["box_office"] < 1e9]
    assert grid(MJ.compare_revenues_below_billion) == counted(
        (floor_bin(r["box_office"], 1e7), floor_bin(r["revenue"], 1e7)) for r in below)
    years = {(r.wiki_year, r.kaggle_year): r.pairs for r in MJ.compare_release_years(spark, d).collect()}
    assert years == counted((r["release_date_wiki"].year, r["release_date_kaggle"].year) for r in rows
                            if r["release_date_wiki"] is not None and r["release_date_kaggle"] is not None)


def test_language_counts_and_agreement(spark, case):
    d, wiki, catalog, _ = case
    kept = [(w, k) for w, k in pairs(wiki, catalog) if not implausible(w, k)]
    got = {r.language: r["count"] for r in MJ.language_value_counts(spark, d).collect()}
    assert got == counted(w["language"] for w, _ in kept)
    got = {r.original_language: r["count"] for r in MJ.original_language_counts(spark, d).collect()}
    assert got == counted(k["original_language"] for _, k in kept)
    rows = [pair_row(w, k) for w, k in kept]
    fields = {"title": ("title_wiki", "title_kaggle"), "runtime": ("running_time", "runtime"),
              "budget": ("budget_wiki", "budget_kaggle"), "revenue": ("box_office", "revenue"),
              "release_date": ("release_date_wiki", "release_date_kaggle")}
    want = {}
    for name, (a, b) in fields.items():
        both = [r for r in rows if r[a] is not None and r[b] is not None]
        want[name] = (len(rows), len(both), sum(1 for r in both if r[a] == r[b]))
    got = {r.field: (r.pairs, r.both_present, r.equal) for r in MJ.source_agreement_summary(spark, d).collect()}
    assert got == want


def test_constant_movie_columns(spark, case):
    d, wiki, catalog, _ = case
    films = film_rows(wiki, catalog)
    want = set()
    for c in MOVIE_COLUMNS:
        values = [f[c] for f in films]
        if values and (all(v is None for v in values) or
                       (all(v is not None for v in values) and all(v == values[0] for v in values))):
            want.add(c)
    assert {r.column_name for r in MJ.constant_movie_columns(spark, d).collect()} == want


def test_most_rated_films(spark, case):
    d, wiki, catalog, ratings = case
    counts = {}
    for user, film, rating in ratings:
        if user is not None and rating is not None:
            counts[film] = counts.get(film, 0) + 1
    candidates = {f["kaggle_id"] for f in film_rows(wiki, catalog) if f["kaggle_id"] is not None}
    ranked = sorted(candidates, key=lambda k: (-counts.get(k, 0), k))[:20]
    want = [(i + 1, k, counts.get(k, 0)) for i, k in enumerate(ranked)]
    got = [tuple(r) for r in MJ.most_rated_films(spark, d).orderBy("rank").collect()]
    assert got == want


def test_tolerant_films_equal_strict_when_everything_converts(spark, case):
    from cinesift.jobs import catalog as CJ
    d = case[0]
    assert {r.column_name: r.failures for r in CJ.tolerant_conversion_report(spark, d).collect()} == \
        {"id": 0, "popularity": 0}
    tolerant = MJ.movies_with_ratings_tolerant(spark, d)
    strict = MJ.movies_with_ratings(spark, d)
    assert tolerant.columns == strict.columns
    assert sorted(map(repr, tolerant.collect())) == sorted(map(repr, strict.collect()))
