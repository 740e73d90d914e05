"""The whole film job: files to tables.

1. Fail early: one aggregate over the catalogue checks the strict
   conversions, so a bad value stops the job before anything is written.
2. Build the film table and create table ``movies`` (failing if it exists).
3. Append the raw ratings to table ``ratings`` and count them.
4. Return the films, read back from the written table (which also cuts the
   lineage of the wiki cleaning), with their rating distribution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cinesift.plans import catalog as C
from cinesift.plans import movies as M
from cinesift.plans import wiki as W
from cinesift.sinks.tables import JdbcTarget, append_table, create_table, read_table
from cinesift.sources.tables import read_catalog, read_ratings, read_wiki_records

MOVIE_ARRAYS = {c: "array<string>" for c in W.ARRAY_ORDER}


@dataclass
class EtlResult:
    movies_with_ratings: DataFrame
    ratings_appended: int
    movies_target: object
    ratings_target: object


def targets(target: str | JdbcTarget) -> tuple[object, object]:
    """The ``movies`` and ``ratings`` tables below a folder or JDBC database."""
    if isinstance(target, JdbcTarget):
        return (JdbcTarget(target.url, "movies", target.properties),
                JdbcTarget(target.url, "ratings", target.properties))
    base = target.rstrip("/")
    return f"{base}/movies", f"{base}/ratings"


def run_etl(spark: SparkSession, wiki_path: str, catalog_path: str, ratings_path: str,
            target: str | JdbcTarget) -> EtlResult:
    """Load the three raw inputs, write ``movies`` and raw ``ratings``, and
    return films with their rating distribution."""
    wiki_raw = read_wiki_records(spark, wiki_path)
    catalog_raw = read_catalog(spark, catalog_path)
    ratings = read_ratings(spark, ratings_path)
    C.check_strict(catalog_raw)
    movies = M.build_movies(W.clean_wiki(wiki_raw), C.clean_catalog(catalog_raw))
    movies_target, ratings_target = targets(target)
    create_table(movies, movies_target)
    appended = append_table(ratings, ratings_target)
    films = read_table(spark, movies_target, MOVIE_ARRAYS).select(*M.MOVIE_COLUMNS)
    return EtlResult(M.movies_with_ratings(films, ratings), appended, movies_target, ratings_target)
