"""Jobs over the matched sources: pairs, audits of agreement, the film table
and its rating distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinesift.jobs.catalog import clean_catalog_tolerant
from cinesift.operators.aggregates import value_counts
from cinesift.operators.filters import blank_rows, differ
from cinesift.operators.profile import constant_columns, grid_counts
from cinesift.plans import catalog as C
from cinesift.plans import match_odds as O
from cinesift.plans import movies as M
from cinesift.plans import wiki as W
from cinesift.session import new_run_dir
from cinesift.sinks.tables import create_table
from cinesift.sources.records import parse_records
from cinesift.sources.tables import load_catalog, load_ratings, load_wiki


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All matched pairs, implausible ones included, with every column."""
    wiki = W.clean_wiki(load_wiki(spark, data_dir))
    catalog = C.clean_catalog(load_catalog(spark, data_dir))
    return M.match_sources(wiki, catalog)


def _plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.plausible_pairs(_pairs(spark, data_dir))


def join_wiki_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pair_view(_pairs(spark, data_dir))


def drop_implausible_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pair_view(_plausible(spark, data_dir))


def implausible_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pair_view(_pairs(spark, data_dir).where(M.implausible_pair()))


def reconcile_zero_values(spark: SparkSession, data_dir: str) -> DataFrame:
    p = M.reconciled(_plausible(spark, data_dir))
    return p.select("pos", "kaggle_id", F.col("runtime_filled").alias("runtime"),
                    F.col("budget_filled").alias("budget"), F.col("revenue_filled").alias("revenue"))


def undated_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pair_view(_plausible(spark, data_dir).where(F.col("release_date_wiki").isNull()))


TITLE_COLUMNS = ["imdb_id", "pos", "kaggle_id", "title_wiki", "title_kaggle"]


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pairs(spark, data_dir)
    return p.where(differ(F.col("title_wiki"), F.col("title_kaggle"))).select(*TITLE_COLUMNS)


def blank_catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return blank_rows(_pairs(spark, data_dir), "title_kaggle").select(*TITLE_COLUMNS)


def _zero(name: str):
    return F.coalesce(F.col(name), F.lit(0.0))


def compare_runtimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_counts(_pairs(spark, data_dir), _zero("running_time"), _zero("runtime"), 10)


def compare_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_counts(_pairs(spark, data_dir), _zero("budget_wiki"), _zero("budget_kaggle"), 1e7)


def compare_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_counts(_pairs(spark, data_dir), _zero("box_office"), _zero("revenue"), 1e8)


def compare_revenues_below_billion(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pairs(spark, data_dir).where(F.col("box_office") < F.lit(1e9))
    return grid_counts(p, _zero("box_office"), _zero("revenue"), 1e7)


def compare_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pairs(spark, data_dir).where(F.col("release_date_wiki").isNotNull() &
                                      F.col("release_date_kaggle").isNotNull())
    return (p.groupBy(F.year("release_date_wiki").alias("wiki_year"),
                      F.year("release_date_kaggle").alias("kaggle_year"))
            .agg(F.count(F.lit(1)).alias("pairs")))


def language_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wiki language values among plausible matches; a list is one whole value."""
    return value_counts(_plausible(spark, data_dir), "language", dropna=False)


def original_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(_plausible(spark, data_dir), "original_language", dropna=False)


AGREEMENT_FIELDS = [("title", "title_wiki", "title_kaggle"), ("runtime", "running_time", "runtime"),
                    ("budget", "budget_wiki", "budget_kaggle"), ("revenue", "box_office", "revenue"),
                    ("release_date", "release_date_wiki", "release_date_kaggle")]


def source_agreement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per overlapping field: pairs, pairs with both values, pairs that agree."""
    p = _plausible(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("pairs")]
    for name, a, b in AGREEMENT_FIELDS:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).alias(f"{name}__both"),
                 F.count_if(both & (F.col(a) == F.col(b))).alias(f"{name}__eq")]
    agg = p.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col("pairs").alias("pairs"),
                                        F.col(f"{n}__both").alias("both_present"),
                                        F.col(f"{n}__eq").alias("equal"))
                               for n, _, _ in AGREEMENT_FIELDS]))
    return agg.select(rows.alias("s")).select("s.field", "s.pairs", "s.both_present", "s.equal")


def build_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31-column film table."""
    C.check_strict(load_catalog(spark, data_dir))
    return M.movies_from_pairs(_pairs(spark, data_dir))


def constant_movie_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return constant_columns(build_movies(spark, data_dir))


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with one count column per half-star rating value."""
    return M.movies_with_ratings(build_movies(spark, data_dir), load_ratings(spark, data_dir))


def movies_with_ratings_tolerant(spark: SparkSession, data_dir: str, report_to: str | None = None) -> DataFrame:
    """As ``movies_with_ratings`` with the tolerant catalogue cleaning and its report."""
    wiki = W.clean_wiki(load_wiki(spark, data_dir))
    raw = load_catalog(spark, data_dir)
    C.check_strict(raw, ("budget", "release_date"))
    catalog = clean_catalog_tolerant(spark, data_dir, report_to)
    movies = M.movies_from_pairs(M.match_sources(wiki, catalog))
    return M.movies_with_ratings(movies, load_ratings(spark, data_dir))


def unrated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose every rating count is 0."""
    m = movies_with_ratings(spark, data_dir)
    none = F.lit(True)
    for c in M.RATING_COLUMNS:
        none = none & (F.col(c) == 0)
    return m.where(none).select("kaggle_id", "imdb_id", "title")


def most_rated_films(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` built films with the most ratings by known users.

    Ratings are reduced to one count per film before the join; the top-k is
    the feature, planned as a per-partition top-k and a final merge.
    """
    films = build_movies(spark, data_dir).select("kaggle_id").where(F.col("kaggle_id").isNotNull()).distinct()
    r = load_ratings(spark, data_dir)
    counts = (r.where(F.col("rating").isNotNull() & F.col("userId").isNotNull())
              .groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings")))
    ranked = (films.join(counts, films["kaggle_id"] == counts["movieId"], "left")
              .select("kaggle_id", F.coalesce("ratings", F.lit(0)).alias("ratings"))
              .orderBy(F.desc("ratings"), "kaggle_id").limit(top))
    order = Window.orderBy(F.desc("ratings"), "kaggle_id")
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "kaggle_id",
                         F.col("ratings").cast("bigint").alias("ratings"))


def genre_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How films of each genre and release year are rated: ``genre,
    release_year, films, ratings, mean_rating``.

    A film counts once in each of its genres.  Ratings are reduced to one row
    per film before they meet the genres.
    """
    names = F.array_distinct(F.regexp_extract_all("genres", F.lit("'name': '([^']*)'"), 1))
    films = (build_movies(spark, data_dir).where(F.col("kaggle_id").isNotNull())
             .select("kaggle_id", F.year("release_date").alias("release_year"), F.explode(names).alias("genre"))
             .distinct())
    known = load_ratings(spark, data_dir).dropna(subset=["userId", "rating"])
    rated = (known.groupBy(F.col("movieId").alias("kaggle_id"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    ratings = F.coalesce(F.sum("n"), F.lit(0)).alias("ratings")
    return (films.join(rated, "kaggle_id", "left").groupBy("genre", "release_year")
            .agg(F.count(F.lit(1)).alias("films"), ratings, (F.sum("total") / F.sum("n")).alias("mean_rating")))


def match_films_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue films for the wiki film records without a match by title id:
    ``pos, kaggle_id, candidates`` (catalogue films found for the record)."""
    catalog = C.clean_catalog(load_catalog(spark, data_dir))
    ids = catalog.select("imdb_id").where(F.col("imdb_id").isNotNull()).distinct()
    records = W.titled_films(parse_records(load_wiki(spark, data_dir)))
    return M.match_by_title(records.join(ids, "imdb_id", "left_anti"), catalog)


def judge_film_matches(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every matched pair with the ``probability`` that both sides describe one film.

    Learned from how far titles, dates, running times and amounts agree over
    all pairs; the compared pairs are kept in ``target``.
    """
    target = target or new_run_dir(spark, "compared-pairs")
    create_table(_pairs(spark, data_dir).select("imdb_id", "pos", "kaggle_id", O.agreement_pattern().alias("pattern")), target)
    return O.with_match_probability(spark.read.parquet(target))
