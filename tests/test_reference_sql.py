"""Jobs against their reference SQL (DuckDB over the same Parquet tables)."""

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from cinesift.jobs import catalog, feed, ratings
from cinesift.jobs.sql import available, reference_sql

JOBS = {
    "rating_counts_long": ratings.rating_counts_long,
    "rating_distribution": ratings.rating_distribution,
    "rating_value_counts": ratings.rating_value_counts,
    "describe_ratings": ratings.describe_ratings,
    "rating_histogram": ratings.rating_histogram,
    "ratings_with_timestamps": ratings.ratings_with_timestamps,
    "duplicate_rating_rows": ratings.duplicate_rating_rows,
    "orphan_ratings": ratings.orphan_ratings,
    "approx_most_rated_films": ratings.approx_most_rated_films,
    "rating_activity_by_year": ratings.rating_activity_by_year,
    "distinct_raters_per_film": ratings.distinct_raters_per_film,
    "adult_value_counts": catalog.adult_value_counts,
    "video_value_counts": catalog.video_value_counts,
    "catalog_domain_violations": catalog.catalog_domain_violations,
    "catalog_null_profile": catalog.catalog_null_profile,
    "duplicate_catalog_ids": catalog.duplicate_catalog_ids,
    "catalog_conversion_failures": catalog.catalog_conversion_failures,
    "catalog_type_inference": catalog.catalog_type_inference,
    "clean_catalog": catalog.clean_catalog,
    "merge_rating_feed": feed.merge_rating_feed,
    "late_rating_rows": feed.late_rating_rows,
    "stream_weekly_top_films": feed.stream_weekly_top_films,
    "tolerant_conversion_report": catalog.tolerant_conversion_report,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def test_every_sql_file_has_a_job():
    assert set(available()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, odd_dir, folder, name):
    d = odd_dir if folder == "odd" else f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in ("wiki_records", "film_catalog", "film_ratings", "rating_arrivals"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = con.execute(reference_sql(name)).fetchall()
    df = JOBS[name](spark, d)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want)
    assert _rows(got) == _rows(want)


def test_clean_catalog_and_sql_both_fail_on_bad_id(spark, data_root, scratch):
    # A made-up catalogue row whose id is not an integer, among real rows.
    source = f"{data_root}/sf0.01/film_catalog.parquet"
    real = spark.read.parquet(source)
    bad = real.limit(1).withColumn("id", F.lit("12x")).withColumn("adult", F.lit("False"))
    real.unionByName(bad).write.parquet(f"{scratch}/film_catalog.parquet")
    with pytest.raises(Exception, match="id"):
        catalog.clean_catalog(spark, scratch).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW film_catalog AS SELECT * FROM read_parquet('{scratch}/film_catalog.parquet/*.parquet')")
    with pytest.raises(duckdb.Error, match="id"):
        con.execute(reference_sql("clean_catalog")).fetchall()
