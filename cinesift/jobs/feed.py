"""Jobs over the recent ratings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.plans import feed as P
from cinesift.session import new_run_dir
from cinesift.sinks.versions import publish_version, read_newest
from cinesift.sources.tables import ARRIVALS_SCHEMA, ARRIVALS_TABLE, load_arrivals, load_ratings, table_path
from cinesift.streaming.ratings import start_weekly_top_films
from cinesift.streaming.sources import parquet_stream


def merge_rating_feed(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the feed into the ratings log, publish the result as table
    ``current_ratings`` and return it read back.  A rerun publishes the same rows."""
    target = target or f"{new_run_dir(spark, 'tables')}/current_ratings"
    publish_version(P.current_ratings(load_ratings(spark, data_dir), load_arrivals(spark, data_dir)), target)
    return read_newest(spark, target)


def late_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings over a day older than those loaded around them."""
    return P.late_rows(load_arrivals(spark, data_dir))


def stream_weekly_top_films(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The ten most rated films of each week, kept up to date over the feed."""
    base = base or new_run_dir(spark, "stream-weekly")
    stream = parquet_stream(spark, table_path(data_dir, ARRIVALS_TABLE), ARRIVALS_SCHEMA)
    start_weekly_top_films(stream, f"{base}/top_films", f"{base}/_checkpoint").awaitTermination()
    return read_newest(spark, f"{base}/top_films")
