"""Jobs that write tables.  Without an explicit target each run writes to a
fresh folder below the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.jobs.movies import build_movies
from cinesift.plans.movies import film_changes
from cinesift.plans.etl import MOVIE_ARRAYS, run_etl as run_etl_plan
from cinesift.session import job_dir, new_run_dir
from cinesift.sinks.ledger import read_synced, sync_files
from cinesift.sinks.tables import append_table, create_table, read_table
from cinesift.sinks.versions import publish_version, read_newest
from cinesift.sources.records import quarantine_records
from cinesift.sources.tables import (CATALOG_TABLE, RATINGS_SCHEMA, RATINGS_TABLE, WIKI_TABLE,
                                     load_ratings, load_wiki, table_path)


def write_movies_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Create table ``movies`` from the built films and return it read back."""
    target = target or f"{new_run_dir(spark, 'tables')}/movies"
    create_table(build_movies(spark, data_dir), target)
    return read_table(spark, target, MOVIE_ARRAYS)


def refresh_movies_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Replace the published film table ``table`` by the films of today's records
    and return which films were added, removed or changed.

    The new state becomes a version of its own, so a job that fails leaves
    readers with the old one.
    """
    old = read_newest(spark, table)
    new = spark.read.parquet(publish_version(build_movies(spark, data_dir), table))
    return film_changes(old, new)


def append_ratings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append all raw ratings to table ``ratings``; one row ``rows_loaded``."""
    target = target or f"{new_run_dir(spark, 'tables')}/ratings"
    n = append_table(load_ratings(spark, data_dir), target)
    return spark.range(1).select(F.lit(n).cast("bigint").alias("rows_loaded"))


def sync_rating_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Bring table ``target`` up to date with the rating files at ``source``, of which
    some may be new, replaced or gone since the last run; one row per file with its
    ``change`` and its ``rows`` in the table.  Read the table with ``read_rating_files``."""
    return sync_files(spark, source, target, RATINGS_SCHEMA)


def read_rating_files(spark: SparkSession, target: str) -> DataFrame:
    """The ratings that ``sync_rating_files`` has loaded into ``target``."""
    return read_synced(spark, target, RATINGS_SCHEMA)


def resume_ratings_load(spark: SparkSession, data_dir: str, target: str | None = None, job: str | None = None) -> DataFrame:
    """The ratings load as a restartable job; one row ``rows_loaded``.

    A rerun of the same ``job`` (by default named after ``data_dir``) or with the
    same ``target`` goes on where the last run stopped, and takes in files that
    have changed since.
    """
    name = job or f"ratings-load-{sha256(data_dir.encode()).hexdigest()[:16]}"
    files = sync_rating_files(spark, table_path(data_dir, RATINGS_TABLE), target or f"{job_dir(spark, name)}/ratings")
    return files.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_loaded"))


def run_etl(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Files to tables: writes ``movies`` and ``ratings`` and returns the films
    with their rating distribution.

    Beside them go ``load_report`` (``ratings_appended``) and ``quarantine``, the
    wiki texts that are not JSON objects.
    """
    target = target or new_run_dir(spark, "etl")
    result = run_etl_plan(spark, table_path(data_dir, WIKI_TABLE), table_path(data_dir, CATALOG_TABLE),
                          table_path(data_dir, RATINGS_TABLE), target)
    report = spark.range(1).select(F.lit(result.ratings_appended).cast("bigint").alias("ratings_appended"))
    create_table(report, f"{target}/load_report")
    create_table(quarantine_records(load_wiki(spark, data_dir)), f"{target}/quarantine")
    return result.movies_with_ratings
