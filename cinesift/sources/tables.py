"""Readers for the three raw film inputs.

Each reader accepts a Parquet table or the original file format:

* wiki records: Parquet ``(pos, record)``, JSON Lines or JSON array files;
* catalogue: Parquet or CSV, every column read as text (corrupt lines shift
  values between columns, so types are repaired later, not inferred);
* ratings: Parquet or CSV with the fixed schema below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.casts import cast_strict
from cinesift.sources.ranges import CSV, scan_ranges
from cinesift.sources.records import allow_repeated_keys, scan_json_records

WIKI_TABLE = "wiki_records"
CATALOG_TABLE = "film_catalog"
RATINGS_TABLE = "film_ratings"
ARRIVALS_TABLE = "rating_arrivals"

# Catalogue columns in file order.
CATALOG_COLUMNS = [
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
]
RATINGS_SCHEMA = "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT"
ARRIVALS_SCHEMA = f"load_pos BIGINT, {RATINGS_SCHEMA}"
WIKI_SCHEMA = "pos BIGINT, record STRING"
# Declared schemas spare each read a pass over the Parquet footers when the
# plan is built.
CATALOG_SCHEMA = ", ".join(f"`{c}` STRING" for c in CATALOG_COLUMNS)
RATINGS_COLUMNS = ["userId", "movieId", "rating", "timestamp"]


def _format(path: str) -> str:
    lowered = path.lower().rstrip("/")
    for suffix, fmt in ((".csv", "csv"), (".jsonl", "jsonl"), (".json", "json")):
        if lowered.endswith(suffix):
            return fmt
    return "parquet"


# Texts that mean "missing" in a CSV cell, as common CSV readers treat them
# (an empty cell is missing too).
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
             "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def scan_csv(spark: SparkSession, path: str, schema: str | None = None,
             multiline: bool = True, na_tokens: list[str] | None = None, share_files: bool = False) -> DataFrame:
    """CSV with a header, quoted fields that may hold commas, doubled quotes and
    line breaks.  Without a schema every column is text, and cells holding one
    of ``na_tokens`` (default ``NA_TOKENS``) become null.

    One task reads a multi-line file.  With ``share_files`` many tasks do; then
    every quote must stand in a quoted field, doubled there, as CSV writers put
    them.  ``multiline=False`` suits files without embedded line breaks.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", multiline).option("mode", "PERMISSIVE"))
    if multiline and share_files:
        fields = schema or ", ".join(f"`{c}` STRING" for c in reader.csv(path).columns)
        lines = scan_ranges(spark, path, CSV).where("at > 0")  # without the header
        df = lines.select(F.from_csv("record", fields, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}).alias("row")).select("row.*")
    else:
        df = reader.schema(schema).csv(path) if schema else reader.csv(path)
    if schema:
        return df
    tokens = NA_TOKENS if na_tokens is None else na_tokens
    if not tokens:
        return df
    return df.select(*[F.when(~F.col(f"`{c}`").isin(*tokens), F.col(f"`{c}`")).alias(c) for c in df.columns])


def read_wiki_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw wiki records as ``(pos, record)``."""
    fmt = _format(path)
    if fmt == "jsonl":
        return scan_json_records(spark, path, lines=True)
    if fmt == "json":
        return scan_json_records(spark, path, lines=False)
    return spark.read.schema(WIKI_SCHEMA).parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The raw catalogue, all 24 columns as text; a CSV lacking some of them
    gets them as null columns, and extra CSV columns are left out."""
    if _format(path) != "csv":
        return spark.read.schema(CATALOG_SCHEMA).parquet(path)
    df = scan_csv(spark, path)
    present = set(df.columns)
    return df.select(*[(F.col(f"`{c}`") if c in present else F.lit(None)).cast("string").alias(c)
                       for c in CATALOG_COLUMNS])


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """The raw ratings log with schema ``userId, movieId, rating, timestamp``."""
    if _format(path) == "csv":
        # As text first: a typed CSV scan would turn malformed cells into nulls.
        types = {"userId": "bigint", "movieId": "bigint", "rating": "double", "timestamp": "bigint"}
        return scan_csv(spark, path, multiline=False).select(
            *[cast_strict(F.col(name), kind, name).alias(name) for name, kind in types.items()])
    return spark.read.schema(RATINGS_SCHEMA).parquet(path)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    allow_repeated_keys(spark)
    return read_wiki_records(spark, table_path(data_dir, WIKI_TABLE))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog(spark, table_path(data_dir, CATALOG_TABLE))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ratings(spark, table_path(data_dir, RATINGS_TABLE))


def load_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent ratings feed: ratings with their position of arrival."""
    return spark.read.schema(ARRIVALS_SCHEMA).parquet(table_path(data_dir, ARRIVALS_TABLE))
