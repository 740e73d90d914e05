"""Streaming jobs, run to completion over the current input
(``availableNow``); rerunning with the same checkpoint continues where the
last run stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.session import new_run_dir
from cinesift.sinks.versions import read_newest
from cinesift.sources.tables import RATINGS_SCHEMA, RATINGS_TABLE, WIKI_SCHEMA, WIKI_TABLE, table_path
from cinesift.streaming.ratings import start_rating_distribution, start_raw_load
from cinesift.streaming.sources import parquet_stream
from cinesift.streaming.wiki import start_wiki_dedup

def stream_ratings_load(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Ratings streamed raw into a table; returns the table."""
    base = base or new_run_dir(spark, "stream-ratings")
    stream = parquet_stream(spark, table_path(data_dir, RATINGS_TABLE), RATINGS_SCHEMA)
    start_raw_load(stream, f"{base}/ratings", f"{base}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/ratings")


def stream_rating_distribution(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Per-film rating counts maintained over a ratings stream."""
    base = base or new_run_dir(spark, "stream-distribution")
    stream = parquet_stream(spark, table_path(data_dir, RATINGS_TABLE), RATINGS_SCHEMA)
    start_rating_distribution(stream, f"{base}/counts", f"{base}/_checkpoint").awaitTermination()
    return read_newest(spark, f"{base}/counts")


def stream_wiki_dedup(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """First film record per title id over a wiki record stream."""
    base = base or new_run_dir(spark, "stream-wiki")
    stream = parquet_stream(spark, table_path(data_dir, WIKI_TABLE), WIKI_SCHEMA)
    dedup, quarantine = start_wiki_dedup(stream, f"{base}/dedup", f"{base}/quarantine",
                                         f"{base}/_checkpoint")
    dedup.awaitTermination()
    quarantine.awaitTermination()
    return read_newest(spark, f"{base}/dedup")
