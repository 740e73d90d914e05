"""Round trips through tables, restartable loads and streaming restarts."""

import os

import pytest
from pyspark.sql import functions as F

from cinesift.plans.etl import run_etl
from cinesift.plans.movies import MOVIE_COLUMNS, RATING_COLUMNS
from cinesift.session import DEFAULT_CONF
from cinesift.sources.tables import RATINGS_COLUMNS, RATINGS_SCHEMA, read_ratings
from cinesift.sinks.versions import read_newest
from cinesift.streaming.ratings import start_rating_distribution, start_raw_load
from cinesift.streaming.sources import parquet_stream
from cinesift.streaming.wiki import start_wiki_dedup

ROWS = [(1, 10, 4.0, 100), (1, 10, 4.0, 100), (None, 10, 0.5, None), (2, 11, None, 300)]


def ratings_df(spark, rows=ROWS):
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def multiset(df):
    return sorted((tuple(r) for r in df.select(*RATINGS_COLUMNS).collect()), key=repr)


def _write_files(spark, folder, chunks):
    for i, rows in enumerate(chunks):
        ratings_df(spark, rows).coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(len(chunks))]


def test_exactly_once_load_survives_restarts(spark, scratch):
    source = f"{scratch}/source"
    os.makedirs(source)
    chunks = [ROWS[:2], ROWS[2:], ROWS[:1]]
    staged = _write_files(spark, f"{scratch}/staged", chunks)
    target, progress = f"{scratch}/table", f"{scratch}/progress"

    def load(**options):
        start_raw_load(parquet_stream(spark, source, RATINGS_SCHEMA, **options), target, progress).awaitTermination()
        return spark.read.parquet(target).count()

    expected = []
    for path, rows in zip(staged, chunks):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"{os.path.basename(path)}-{name}"))
        expected += rows
        load(max_files_per_trigger=1)
        # A rerun with nothing new must not add rows.
        n = load()
        assert n == len(expected)
    assert multiset(spark.read.parquet(target)) == sorted(expected, key=repr)


def test_stream_distribution_counts_across_restart(spark, scratch):
    source = f"{scratch}/source"
    os.makedirs(source)
    staged = _write_files(spark, f"{scratch}/staged", [ROWS, [(3, 10, 4.0, 50), (4, 12, 5.0, 1)]])
    out, ck = f"{scratch}/counts", f"{scratch}/ck"
    for path in staged:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"{os.path.basename(path)}-{name}"))
        start_rating_distribution(parquet_stream(spark, source, RATINGS_SCHEMA), out, ck).awaitTermination()
    got = {r.movieId: r for r in read_newest(spark, out).collect()}
    assert set(got) == {10, 12}
    assert (got[10].rating_4_0, got[10].rating_0_5, got[12].rating_5_0) == (3, 0, 1)


def test_stream_distribution_restart_with_rocksdb_state(spark, scratch):
    provider = "spark.sql.streaming.stateStore.providerClass"
    changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    before = {k: spark.conf.get(k, None) for k in (provider, changelog)}
    spark.conf.set(provider, DEFAULT_CONF[provider])
    spark.conf.set(changelog, DEFAULT_CONF[changelog])
    try:
        source = f"{scratch}/source"
        os.makedirs(source)
        staged = _write_files(spark, f"{scratch}/staged", [ROWS, [(3, 10, 0.5, 50)], [(5, 11, 2.0, 7)]])
        out, ck = f"{scratch}/counts", f"{scratch}/ck"
        for path in staged:
            for name in os.listdir(path):
                if name.endswith(".parquet"):
                    os.link(os.path.join(path, name), os.path.join(source, f"{os.path.basename(path)}-{name}"))
            start_rating_distribution(parquet_stream(spark, source, RATINGS_SCHEMA), out, ck).awaitTermination()
        written = [name for _, _, names in os.walk(f"{ck}/state") for name in names]
        assert any(name.endswith(".changelog") for name in written)
        got = {r.movieId: (r.rating_0_5, r.rating_2_0, r.rating_4_0) for r in read_newest(spark, out).collect()}
        assert got == {10: (1, 0, 2), 11: (0, 1, 0)}
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_stream_wiki_dedup_order_free(spark, scratch):
    source = f"{scratch}/wiki"
    os.makedirs(source)
    # Made-up records arriving with the later position first.
    batches = [[(9, '{"Director": "a", "imdb_link": "tt0000001"}'), (8, '{"cut": ')],
               [(2, '{"Director": "b", "imdb_link": "tt0000001"}'), (4, '{"Director": "c"}')]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "pos bigint, record string").coalesce(1).write.parquet(f"{scratch}/w{i}")
        for name in os.listdir(f"{scratch}/w{i}"):
            if name.endswith(".parquet"):
                os.link(f"{scratch}/w{i}/{name}", f"{source}/w{i}-{name}")
        q1, q2 = start_wiki_dedup(parquet_stream(spark, source, "pos bigint, record string"),
                                  f"{scratch}/dedup", f"{scratch}/quarantine", f"{scratch}/ck")
        q1.awaitTermination()
        q2.awaitTermination()
    assert [tuple(r) for r in read_newest(spark, f"{scratch}/dedup").select("pos", "imdb_id").collect()] == \
        [(2, "tt0000001")]
    assert [(r.pos, r.reason) for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == \
        [(8, "invalid_json")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_jobs_match_batch_jobs(spark, data_root, odd_dir, scratch, folder):
    from cinesift.jobs import ratings as RJ
    from cinesift.jobs import streams as SJ
    from cinesift.jobs import wiki as WJ
    d = odd_dir if folder == "odd" else f"{data_root}/{folder}"
    loaded = SJ.stream_ratings_load(spark, d, base=f"{scratch}/load")
    assert multiset(loaded) == multiset(read_ratings(spark, f"{d}/film_ratings.parquet"))
    streamed = SJ.stream_rating_distribution(spark, d, base=f"{scratch}/dist")
    batch = RJ.rating_distribution(spark, d)
    assert streamed.columns == batch.columns
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    dedup = SJ.stream_wiki_dedup(spark, d, base=f"{scratch}/wiki")
    want = WJ.dedup_wiki_records(spark, d).select("pos", "imdb_id")
    assert sorted(map(tuple, dedup.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_load_jobs(spark, data_root, scratch):
    from cinesift.jobs import loads as LJ
    from cinesift.jobs import movies as MJ
    d = f"{data_root}/sf0.01"
    source = read_ratings(spark, f"{d}/film_ratings.parquet")
    n = source.count()
    written = LJ.write_movies_table(spark, d, target=f"{scratch}/movies")
    built = MJ.build_movies(spark, d)
    assert written.columns == MOVIE_COLUMNS
    assert sorted(map(repr, written.collect())) == sorted(map(repr, built.collect()))
    with pytest.raises(Exception):
        LJ.write_movies_table(spark, d, target=f"{scratch}/movies")
    assert written.count() == built.count()
    table = f"{scratch}/ratings"
    assert LJ.append_ratings(spark, d, target=table).first().rows_loaded == n
    assert LJ.append_ratings(spark, d, target=table).first().rows_loaded == n
    assert multiset(spark.read.parquet(table)) == sorted(multiset(source) * 2, key=repr)
    resumed = f"{scratch}/resumed"
    assert LJ.resume_ratings_load(spark, d, target=resumed).first().rows_loaded == n
    assert LJ.resume_ratings_load(spark, d, target=resumed).first().rows_loaded == n
    assert multiset(LJ.read_rating_files(spark, resumed)) == multiset(source)
