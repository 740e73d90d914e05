"""Matching, reconciliation and rating counts: the film table and its ratings.

Plan shape: the wiki side is deduplicated to one row per title id before the
join; the catalogue side is narrow and filtered.  Ratings (by far the largest
input) are aggregated to one row per film *before* they meet the film table,
so the only shuffle of the ratings is the partial-aggregated one on
``movieId`` and the join sees at most one row per film.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinesift.functions.casts import backfill_zero, cast_or_null
from cinesift.operators.aggregates import pivot_counts, pivot_name
from cinesift.operators.filters import implausible
from cinesift.operators.joins import attach_counts, join_with_suffixes

# Half-star rating values, 0.5 to 5.0.
RATING_VALUES = [x / 2 for x in range(1, 11)]
RATING_COLUMNS = [pivot_name("rating_", v) for v in RATING_VALUES]

# A wiki date after this and a catalogue date before the next mark a bad match.
WIKI_AFTER = "1996-01-01"
CATALOG_BEFORE = "1965-01-01"

PAIR_COLUMNS = ["imdb_id", "pos", "kaggle_id", "title_wiki", "title_kaggle", "release_date_wiki",
                "release_date_kaggle", "running_time", "runtime", "budget_wiki", "budget_kaggle",
                "box_office", "revenue"]

MOVIE_COLUMNS = [
    "imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection",
    "wikipedia_url", "imdb_link", "runtime", "budget", "revenue", "release_date", "popularity",
    "vote_average", "vote_count", "genres", "original_language", "overview", "spoken_languages",
    "country", "production_companies", "production_countries", "distributor", "producers",
    "director", "starring", "cinematography", "editors", "writers", "composers", "based_on",
]


def match_sources(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every cleaned wiki film paired with every catalogue row of the same
    title id (null ids never match), overlapping names suffixed ``_wiki`` and
    ``_kaggle``, plus ``kaggle_id`` (the catalogue id, as BIGINT)."""
    pairs = join_with_suffixes(wiki, catalog, "imdb_id", ("_wiki", "_kaggle"))
    kaggle_id = (F.col("id") if dict(catalog.dtypes)["id"] == "bigint"
                 else cast_or_null(F.col("id"), "bigint"))
    popularity = (F.col("popularity") if dict(catalog.dtypes)["popularity"] == "double"
                  else cast_or_null(F.col("popularity"), "double"))
    return pairs.withColumns({"kaggle_id": kaggle_id, "popularity": popularity,
                              "budget_kaggle": F.col("budget_kaggle").cast("double")})


def pair_view(pairs: DataFrame) -> DataFrame:
    """The overlapping values of both sources, side by side."""
    return pairs.select(*PAIR_COLUMNS)


def implausible_pair() -> "F.Column":
    return implausible(F.col("release_date_wiki"), WIKI_AFTER, F.col("release_date_kaggle"),
                       CATALOG_BEFORE)


def plausible_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where(~implausible_pair())


def reconciled(pairs: DataFrame) -> DataFrame:
    """Catalogue amounts, with values equal to 0 taken from the wiki instead."""
    return pairs.withColumns({
        "runtime_filled": backfill_zero(F.col("runtime"), F.col("running_time")),
        "budget_filled": backfill_zero(F.col("budget_kaggle"), F.col("budget_wiki")),
        "revenue_filled": backfill_zero(F.col("revenue"), F.col("box_office")),
    })


def movies_from_pairs(pairs: DataFrame) -> DataFrame:
    """The 31-column film table from matched pairs."""
    p = reconciled(plausible_pairs(pairs))
    renamed = {"title": "title_kaggle", "wikipedia_url": "url", "runtime": "runtime_filled",
               "budget": "budget_filled", "revenue": "revenue_filled",
               "release_date": "release_date_kaggle"}
    return p.select(*[F.col(renamed.get(c, c)).alias(c) for c in MOVIE_COLUMNS])


def build_movies(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """The film table from the cleaned wiki and catalogue."""
    return movies_from_pairs(match_sources(wiki, catalog))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """One row per rated film, one count column per half-star value."""
    return pivot_counts(ratings, "movieId", "rating", "userId", RATING_VALUES, "rating_")


def movies_with_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films with their rating distribution; films without ratings get zeros."""
    return attach_counts(movies, rating_distribution(ratings), "kaggle_id", "movieId")


def film_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Films whose rows differ between two states of the film table: ``imdb_id,
    change, old_rows, new_rows``, where ``change`` is added, removed or changed.

    Rows are compared by a digest of all columns, so only ids and digests are
    shuffled; a repeated row must be repeated as often in both states.
    """
    row = F.sha2(F.to_json(F.struct(*MOVIE_COLUMNS), {"ignoreNullFields": "false"}), 256).alias("row")

    def counted(films: DataFrame, in_old: int) -> DataFrame:
        return films.select("imdb_id", row, F.lit(in_old).alias("old"), F.lit(1 - in_old).alias("new"))

    rows = (counted(old, 1).unionAll(counted(new, 0)).groupBy("imdb_id", "row")
            .agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    films = rows.groupBy("imdb_id").agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"),
                                        F.bool_or(F.col("old") != F.col("new")).alias("differs"))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return films.where("differs").select("imdb_id", change.alias("change"), "old_rows", "new_rows")


def title_key(title: Column) -> Column:
    """A title in lower case with single spaces, for comparison; null if blank."""
    words = F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))
    return F.when(words != "", words)


def match_by_title(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pair ``(pos, title, year)`` records with the catalogue films of the same
    title released at most one year apart.

    Each record asks for three years, so the join is on title and year and a
    common title is spread by year.
    """
    wanted = records.select("pos", title_key(F.col("title")).alias("key"),
                            F.explode(F.array(*[F.col("year") + d for d in (-1, 0, 1)])).alias("year"))
    films = (catalog.where(F.col("id").isNotNull())
             .select(F.col("id").alias("kaggle_id"), title_key(F.col("title")).alias("key"),
                     F.year("release_date").alias("year")).distinct())
    pairs = wanted.join(films, ["key", "year"]).select("pos", "kaggle_id").distinct()
    return pairs.withColumn("candidates", F.count(F.lit(1)).over(Window.partitionBy("pos")))
