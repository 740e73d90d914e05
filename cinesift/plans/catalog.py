"""The film catalogue: non-adult rows with repaired types.

The catalogue is read with every column as text because corrupt lines shift
values between columns.  Keeping only rows whose ``adult`` is exactly
``False`` removes those lines; the remaining conversions are then strict for
the columns the job depends on (a bad value fails the job) and per value for
the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions.casts import cast_or_null, cast_strict, converts, to_flag
from cinesift.operators.casts import cast_or_keep
from cinesift.operators.filters import filter_equals

CLEAN_CATALOG_COLUMNS = [
    "id", "imdb_id", "title", "original_title", "tagline", "belongs_to_collection", "budget",
    "revenue", "runtime", "release_date", "popularity", "vote_average", "vote_count", "video",
    "genres", "original_language", "overview", "spoken_languages", "production_companies",
    "production_countries", "homepage", "poster_path", "status",
]

# Target types of the converted catalogue columns.
CATALOG_TYPES = [("id", "bigint"), ("budget", "bigint"), ("popularity", "double"),
                 ("release_date", "date"), ("runtime", "double"), ("revenue", "double"),
                 ("vote_average", "double"), ("vote_count", "integral")]

KEEP_ADULT = "False"


def non_adult(raw: DataFrame) -> DataFrame:
    """Rows whose ``adult`` is exactly ``False``, without the column."""
    return filter_equals(raw, "adult", KEEP_ADULT, drop=True)


def _typed(rows: DataFrame, id_col, popularity_col) -> DataFrame:
    c = F.col
    converted = {
        "id": id_col,
        "budget": cast_strict(c("budget"), "bigint", "budget", allow_null=False),
        "popularity": popularity_col,
        "release_date": cast_strict(c("release_date"), "date", "release_date"),
        "runtime": cast_or_null(c("runtime"), "double"),
        "revenue": cast_or_null(c("revenue"), "double"),
        "vote_average": cast_or_null(c("vote_average"), "double"),
        "vote_count": cast_or_null(c("vote_count"), "integral"),
        "video": to_flag(c("video")),
    }
    return rows.select(*[converted.get(n, c(n)).alias(n) for n in CLEAN_CATALOG_COLUMNS])


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Non-adult rows with repaired types; a bad id, budget, popularity or
    release date (or a null budget) fails the job when evaluated."""
    rows = non_adult(raw)
    return _typed(rows, cast_strict(F.col("id"), "bigint", "id"),
                  cast_strict(F.col("popularity"), "double", "popularity"))


def clean_catalog_tolerant(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As ``clean_catalog``, but ``id`` and ``popularity`` are converted only if
    every kept value converts; otherwise the column stays text.  Returns the
    table and a report ``column_name, failures``.  Budget and release date
    stay strict."""
    rows = non_adult(raw)
    checked, report = cast_or_keep(rows, {"id": "bigint", "popularity": "double"})
    return _typed(checked, F.col("id"), F.col("popularity")), report


def strict_failures(raw: DataFrame) -> dict[str, int]:
    """Counts of the values that would fail the strict conversions, in one pass
    over the kept rows; used to fail a job before it writes anything."""
    rows = non_adult(raw)

    def bad(name: str, target: str):
        return F.count_if(F.col(name).isNotNull() & ~F.coalesce(converts(F.col(name), target), F.lit(False)))

    row = rows.agg(bad("id", "bigint").alias("id"),
                   (bad("budget", "bigint") + F.count_if(F.col("budget").isNull())).alias("budget"),
                   bad("popularity", "double").alias("popularity"),
                   bad("release_date", "date").alias("release_date")).collect()[0]
    return {k: int(row[k]) for k in ("id", "budget", "popularity", "release_date")}


def check_strict(raw: DataFrame, columns: tuple[str, ...] = ("id", "budget", "popularity", "release_date")) -> None:
    """Raise before any write when a strict conversion of ``columns`` would fail.

    The conversions themselves may not be reached: a filter after them can be
    pushed below them and drop the row with the bad value.
    """
    failures = {k: v for k, v in strict_failures(raw).items() if v and k in columns}
    if failures:
        raise ValueError(f"catalogue values fail strict conversion: {failures}")
