"""Input that must not lose rows or values silently; all records here are made up."""

import json

import pytest
from pyspark.sql import functions as F

from cinesift.functions.casts import cast_or_null
from cinesift.jobs import catalog, loads, movies, wiki
from cinesift.sinks.versions import read_newest
from cinesift.sources.records import parse_records, quarantine_records, scan_json_records
from cinesift.sources.tables import CATALOG_COLUMNS, read_ratings

RATINGS = "userId bigint, movieId bigint, rating double, timestamp bigint"


def raw(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "pos bigint, record string")


def film(n, **more):
    return json.dumps({"Director": "A B", "imdb_link": f"https://example.org/tt{n:07d}/", **more})


def test_repeated_keys_in_nested_objects_keep_the_films(spark, scratch):
    nested = film(2)[:-1] + ', "note": {"a": 1, "a": 2}}'
    raw(spark, film(1), nested, nested.replace("tt0000002", "tt0000003")).write.parquet(f"{scratch}/wiki_records.parquet")
    assert sorted(r.imdb_id for r in wiki.clean_wiki(spark, scratch).collect()) == ["tt0000001", "tt0000002", "tt0000003"]


def test_only_single_json_objects_are_records(spark):
    bad = {'{"a":1} xyz': "invalid_json", '{"a":1}{"b":2}': "invalid_json", '{"a":1},{"b":2}': "invalid_json", "{'a':1}": "invalid_json",
           "[1] x": "invalid_json", "": "invalid_json", '[{"a":1,"a":2}]': "not_object", "5": "not_object", "null": "not_object"}
    texts = raw(spark, *bad, '{"a": 1}', "{}")
    assert {r.record: r.reason for r in quarantine_records(texts).collect()} == bad
    assert parse_records(texts).count() == 2


def test_a_cut_array_file_fails_with_its_name(spark, scratch):
    with open(f"{scratch}/cut.json", "w") as file:
        file.write('[{"a": 1}, {"a": 2}, {"a"')
    with pytest.raises(Exception, match="cut.json"):
        scan_json_records(spark, f"{scratch}/cut.json").collect()


def test_final_line_breaks_do_not_convert(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "v string")
    assert [r[0] for r in df.select(cast_or_null(F.col("v"), "bigint")).collect()] == [None, 12]


def test_malformed_ratings_cells_fail_and_missing_ones_are_null(spark, scratch):
    for name, row in (("good", "1,2,NA,4"), ("bad", "1,2,four,4")):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(f"userId,movieId,rating,timestamp\n{row}\n")
    assert [tuple(r) for r in read_ratings(spark, f"{scratch}/good.csv").collect()] == [(1, 2, None, 4)]
    with pytest.raises(Exception, match="four"):
        read_ratings(spark, f"{scratch}/bad.csv").collect()


def test_a_load_into_the_same_table_goes_on(spark, scratch):
    source = f"{scratch}/film_ratings.parquet"
    for n in (10, 5):
        spark.createDataFrame([(i, 1, 4.0, i) for i in range(n)], RATINGS).write.mode("append").parquet(source)
        got = loads.resume_ratings_load(spark, scratch, target=f"{scratch}/table").first().rows_loaded
    assert got == 15
    assert loads.resume_ratings_load(spark, scratch, job=f"test-{scratch[-8:]}").first().rows_loaded == 15
    assert loads.resume_ratings_load(spark, scratch, job=f"test-{scratch[-8:]}").first().rows_loaded == 15


def test_a_bad_budget_fails_even_on_rows_that_match_nothing(spark, scratch):
    raw(spark, film(1)).write.parquet(f"{scratch}/wiki_records.parquet")
    row = dict.fromkeys(CATALOG_COLUMNS) | {"adult": "False", "id": "1", "budget": "oops"}
    spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row)).write.parquet(f"{scratch}/film_catalog.parquet")
    spark.createDataFrame([(1, 1, 4.0, 1)], RATINGS).write.parquet(f"{scratch}/film_ratings.parquet")
    for job in (movies.build_movies, movies.movies_with_ratings, movies.movies_with_ratings_tolerant, loads.write_movies_table):
        with pytest.raises(ValueError, match="budget"):
            job(spark, scratch)


def test_the_whole_job_reports_beside_its_tables(spark, sf001, scratch):
    loads.run_etl(spark, sf001, target=f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/load_report").first().ratings_appended == spark.read.parquet(f"{sf001}/film_ratings.parquet").count()
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == wiki.quarantined_wiki_records(spark, sf001).count()


def test_tolerant_jobs_publish_their_failure_counts(spark, data_root, scratch):
    # A made-up catalogue row whose id is not an integer, among real rows.
    source = f"{data_root}/sf0.001"
    real = spark.read.parquet(f"{source}/film_catalog.parquet")
    bad = real.where("adult = 'False'").limit(1).withColumn("id", F.lit("12x"))
    real.unionByName(bad).write.parquet(f"{scratch}/film_catalog.parquet")
    for name in ("wiki_records", "film_ratings"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    for job in (catalog.clean_catalog_tolerant, movies.movies_with_ratings_tolerant):
        job(spark, scratch)
        assert dict(map(tuple, read_newest(spark, catalog.conversion_report_table(spark)).collect())) == {"id": 1, "popularity": 0}
