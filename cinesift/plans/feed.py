"""The ratings feed: recent ratings in order of arrival, some of them late or
loaded twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinesift.operators.order import with_rank

DAY = 86400
WEEK = 7 * DAY
FIRST_MONDAY = "1970-01-05"

# Rows in one tile of neighbours.
TILE = 1 << 22


def current_ratings(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Each user's current rating of each film: ``userId, movieId, rating, timestamp``.

    The newest timestamp wins; at equal timestamps the feed beats the log, then
    the later arrival, then the higher rating.  Rows lacking the user, the
    rating or the timestamp are left out.  One aggregate, combined map-side.
    """
    columns = ["userId", "movieId", "rating", "timestamp"]
    rows = (log.select(*columns, F.lit(False).alias("fed"), F.lit(0).cast("bigint").alias("load_pos"))
            .unionByName(feed.select(*columns, F.lit(True).alias("fed"), "load_pos"))
            .dropna(subset=["userId", "rating", "timestamp"]))
    newest = F.max(F.struct("timestamp", "fed", "load_pos", "rating")).alias("newest")
    return (rows.groupBy("userId", "movieId").agg(newest)
            .select("userId", "movieId", "newest.rating", "newest.timestamp"))


def late_rows(feed: DataFrame, neighbours: int = 10, tolerance: int = DAY, tile: int = TILE) -> DataFrame:
    """Rows more than ``tolerance`` seconds older than the lower median of the
    ``neighbours`` rows before and after them, with ``seconds_late``.

    Rows are compared within tiles of their rank; those near the edge of a tile
    are also copied to the next, so each row meets all its neighbours.
    """
    ranked = with_rank(feed.where(F.col("timestamp").isNotNull()), "load_pos")
    tiles = F.sequence(F.floor((F.col("rank") - neighbours) / F.lit(tile)),
                       F.floor((F.col("rank") + neighbours) / F.lit(tile)))
    tiled = ranked.withColumn("home", F.floor(F.col("rank") / F.lit(tile))).withColumn("tile", F.explode(tiles))
    order = Window.partitionBy("tile").orderBy("rank")
    around = F.concat(F.collect_list("timestamp").over(order.rowsBetween(-neighbours, -1)),
                      F.collect_list("timestamp").over(order.rowsBetween(1, neighbours)))
    judged = tiled.withColumn("around", F.array_sort(around)).where(F.col("tile") == F.col("home"))
    typical = F.get("around", F.ceil(F.size("around") / 2).cast("int") - 1)
    return (judged.withColumn("seconds_late", typical - F.col("timestamp"))
            .where(F.col("seconds_late") > tolerance).select(*feed.columns, "seconds_late"))


def weekly_counts(feed: DataFrame) -> DataFrame:
    """Ratings per week and film: ``week_start`` (the Monday, in UTC),
    ``movieId, ratings``; a rating loaded repeatedly counts once.

    Works on a stream: the ratings seen and the counts are kept in state.
    There is no watermark, since repeated and late rows may come at any time.
    """
    columns = ["userId", "movieId", "rating", "timestamp"]
    ratings = feed.select(*columns).dropna(subset=["userId", "rating", "timestamp"]).dropDuplicates(columns)
    week = F.floor((F.col("timestamp") - 4 * DAY) / F.lit(WEEK)).cast("int")
    monday = F.date_add(F.lit(FIRST_MONDAY).cast("date"), week * 7)
    return ratings.groupBy(monday.alias("week_start"), "movieId").agg(F.count(F.lit(1)).alias("ratings"))


def top_films(counts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` films of each week by ratings, ties by smaller film id."""
    order = Window.partitionBy("week_start").orderBy(F.desc("ratings"), "movieId")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("week_start", "rank", "movieId", "ratings"))
