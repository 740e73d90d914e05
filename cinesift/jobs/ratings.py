"""Jobs over the ratings log.

The log is the large input (millions of rows per unit of scale, one film
holding a tenth of them).  Every job here reduces it with aggregates that
combine map-side, so the hot film never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.casts import epoch_to_timestamp
from cinesift.operators.aggregates import distinct_per_key, group_count, value_counts
from cinesift.operators.approx import approx_distinct_per_key, approx_quantiles, frequent_keys
from cinesift.operators.profile import describe_numeric, histogram
from cinesift.plans import catalog as C
from cinesift.plans import movies as M
from cinesift.sources.tables import RATINGS_COLUMNS, load_catalog, load_ratings


def ratings_with_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    r = load_ratings(spark, data_dir)
    return r.select("userId", "movieId", "rating", epoch_to_timestamp(F.col("timestamp")).alias("rated_at"))


def rating_counts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with a known user per film and rating value."""
    return group_count(load_ratings(spark, data_dir), ["movieId", "rating"], "userId")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rating_distribution(load_ratings(spark, data_dir))


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_numeric(load_ratings(spark, data_dir), "rating")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(load_ratings(spark, data_dir), "rating", bins=10)


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(load_ratings(spark, data_dir), "rating")


def duplicate_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once (all four columns equal, nulls equal)."""
    r = load_ratings(spark, data_dir)
    return (r.groupBy(*RATINGS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per film id that matches no cleaned catalogue id.

    Ratings are counted per film first, so the anti-join compares one row per
    film rather than one per rating.
    """
    per_film = load_ratings(spark, data_dir).groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"))
    ids = C.clean_catalog(load_catalog(spark, data_dir)).select(F.col("id").alias("movieId")).distinct()
    return per_film.join(ids, "movieId", "left_anti")


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(load_ratings(spark, data_dir), "rating", [0.25, 0.5, 0.75], accuracy=10000)


def distinct_raters_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known raters per film, counted exactly.

    Counts distinct (film, user) pairs, which spreads the hot film across
    reducers but shuffles most of the log.
    """
    return distinct_per_key(load_ratings(spark, data_dir), "movieId", "userId", "raters")


def approx_distinct_raters_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``distinct_raters_per_film``, estimated from one sketch per film and task."""
    return approx_distinct_per_key(load_ratings(spark, data_dir), "movieId", "userId", "raters")


def approx_most_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films holding at least 1% of all ratings, with their counts."""
    return frequent_keys(load_ratings(spark, data_dir), "movieId", 0.01, name="ratings")


def rating_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per calendar year (UTC) of their timestamp: ``year, ratings,
    half_star`` (ratings that are not a whole number of stars) and ``raters``
    (distinct known users).  Shows when half stars appear and how activity
    grows; rows without a timestamp form the null year.

    Distinct raters are counted by first reducing to one row per (year, user),
    which combines map-side like the other counts.
    """
    r = load_ratings(spark, data_dir)
    year = F.year(epoch_to_timestamp(F.col("timestamp"))).alias("year")
    per_user = (r.groupBy(year, F.col("userId"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("rating") != F.floor(F.col("rating"))).alias("h")))
    return (per_user.groupBy("year")
            .agg(F.sum("n").cast("bigint").alias("ratings"), F.sum("h").cast("bigint").alias("half_star"),
                 F.count("userId").alias("raters")))
