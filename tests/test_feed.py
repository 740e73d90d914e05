"""The ratings feed and the title matches on small made-up rows."""

import os
import random

import pytest
from cinesift.plans.feed import current_ratings, late_rows
from cinesift.plans.movies import match_by_title
from cinesift.plans.wiki import titled_films
from cinesift.sinks.versions import batch_publisher, publish_version, read_newest
from cinesift.sources.records import parse_records
from cinesift.sources.tables import ARRIVALS_SCHEMA, RATINGS_SCHEMA


@pytest.mark.parametrize("block", [4, 32, 1 << 24])
def test_late_rows_match_brute_force_at_any_block_size(spark, block):
    rng = random.Random(2)
    rows = [(i * 3, None if i % 17 == 0 else 1, 10, 4.0,
             None if i % 13 == 0 else i * 60 - (200_000 if rng.random() < 0.2 else 0)) for i in range(90)]
    timed = [r for r in rows if r[4] is not None]
    want = []
    for i, row in enumerate(timed):
        around = sorted(r[4] for r in timed[max(0, i - 10):i] + timed[i + 1:i + 11])
        typical = around[(len(around) + 1) // 2 - 1]
        if typical - row[4] > 86400:
            want.append((*row, typical - row[4]))
    assert want
    got = late_rows(spark.createDataFrame(rows, ARRIVALS_SCHEMA), tile=block)
    assert sorted(map(tuple, got.collect())) == want


def test_late_rows_of_one_row_and_none(spark):
    assert late_rows(spark.createDataFrame([(1, 1, 1, 1.0, 5)], ARRIVALS_SCHEMA)).count() == 0
    assert late_rows(spark.createDataFrame([], ARRIVALS_SCHEMA)).count() == 0


def test_current_rating_order(spark):
    log = spark.createDataFrame([(1, 1, 2.0, 50), (1, 1, 3.0, 50), (1, 2, 5.0, 90), (1, 3, 1.0, 10),
                                 (1, 3, 2.0, 10), (None, 1, 5.0, 99)], RATINGS_SCHEMA)
    feed = spark.createDataFrame([(7, 1, 1, 1.0, 50), (8, 1, 1, 0.5, 50), (9, 1, 2, 1.0, 80),
                                  (10, 2, 9, None, 99)], ARRIVALS_SCHEMA)
    assert sorted(map(tuple, current_ratings(log, feed).collect())) == [
        (1, 1, 0.5, 50), (1, 2, 5.0, 90), (1, 3, 2.0, 10)]


def test_readers_see_the_newest_finished_version(spark, scratch):
    table = f"{scratch}/table"
    with pytest.raises(FileNotFoundError):
        read_newest(spark, table)
    for n in (3, 5, 0):
        publish_version(spark.range(n), table)
        assert read_newest(spark, table).count() == n


def test_title_match(spark):
    # Made-up records: spacing and case differ, years as number and text.
    records = ['{"Director": "a", "title": " The\\u00a0 Film ", "year": 1990}',
               '{"Directed by": "a", "title": "the film", "year": "1992"}',
               '{"Director": "a", "title": "The Film", "year": 1993}',
               '{"Director": "a", "title": ["The Film"], "year": 1991}',
               '{"Director": "a", "title": " ", "year": 1991}',
               '{"Director": "a", "title": "The Film", "year": "1991 "}',
               '{"Director": "a", "title": "The Film", "year": 1991, "No. of episodes": 3}',
               '{"title": "The Film", "year": 1991}']
    parsed = parse_records(spark.createDataFrame(list(enumerate(records)), "pos bigint, record string"))
    catalog = spark.sql("""SELECT * FROM VALUES (7L, 'the film', DATE'1991-05-01'), (7L, 'The Film', DATE'1991-05-01'),
        (8L, 'THE FILM', DATE'1989-01-01'), (9L, ' ', DATE'1991-01-01'), (10L, 'The Film', NULL)
        AS t(id, title, release_date)""")
    got = match_by_title(titled_films(parsed), catalog)
    assert sorted(map(tuple, got.collect())) == [(0, 7, 2), (0, 8, 2), (1, 7, 1)]


def test_genre_ratings(spark, data_root):
    from cinesift.jobs.movies import build_movies, genre_ratings_by_year
    from cinesift.sources.tables import load_ratings
    d = f"{data_root}/sf0.001"
    films = {}
    for film in build_movies(spark, d).collect():
        year = film.release_date and film.release_date.year
        for part in (film.genres or "").split("'name': '")[1:]:
            films.setdefault((part.split("'")[0], year), set()).add(film.kaggle_id)
    ratings = {}
    for r in load_ratings(spark, d).collect():
        if r.userId is not None and r.rating is not None:
            ratings.setdefault(r.movieId, []).append(r.rating)
    want = {}
    for key, ids in films.items():
        values = [x for i in ids for x in ratings.get(i, [])]
        want[key] = (len(ids), len(values), pytest.approx(sum(values) / len(values)) if values else None)
    got = {(r.genre, r.release_year): (r.films, r.ratings, r.mean_rating)
           for r in genre_ratings_by_year(spark, d).collect()}
    assert got == want


def test_a_stream_keeps_its_last_versions_and_those_of_others(spark, scratch):
    table = scratch + "/table"
    other = publish_version(spark.range(9), table)
    publish = batch_publisher(table, keep=2)
    for n in range(1, 6):
        publish(spark.range(n))
        assert read_newest(spark, table).count() == n
    assert len(os.listdir(table)) == 3 and spark.read.parquet(other).count() == 9
