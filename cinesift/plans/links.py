"""The catalogue's nested columns as one table of links from films to genres, companies, countries, languages and collections."""

from __future__ import annotations

import ast
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Nested:
    """A column that holds Python literals: objects with a code and a name."""
    column: str
    kind: str
    code: str
    many: bool = True


NESTED = [Nested("genres", "genre", "id"), Nested("production_companies", "company", "id"),
          Nested("production_countries", "country", "iso_3166_1"), Nested("spoken_languages", "language", "iso_639_1"),
          Nested("belongs_to_collection", "collection", "id", many=False)]


def read_links(text: str | None, code: str, many: bool) -> list[tuple[str, str]] | None:
    """The (code, name) pairs of a literal, or None if it isn't a list of objects (one object unless ``many``) that all have both."""
    if text is None or not text.strip():
        return []
    try:
        value = ast.literal_eval(text.strip())
        if value == []:
            return []
        if isinstance(value, list) != many:
            return None
        found = []
        for item in value if many else [value]:
            key, name = item[code], item["name"]
            if isinstance(key, bool) or not isinstance(key, (int, str)) or not isinstance(name, str):
                return None
            f"{key}{name}".encode()
            found.append((str(key), name))
        return found
    except (ValueError, SyntaxError, TypeError, KeyError, IndexError, MemoryError, RecursionError):
        return None


def nested_values(catalog: DataFrame) -> DataFrame:
    """Every distinct nested text of a film: ``kaggle_id, kind, column, text, links``; ``links`` is null where the text can't be read."""
    def read(kind: str, text: str) -> list[tuple[str, str]] | None:
        column = by_kind[kind]
        return read_links(text, column.code, column.many)

    by_kind = {n.kind: n for n in NESTED}
    parse = F.udf(read, "array<struct<code: string, name: string>>", useArrow=True)
    texts = F.array(*[F.struct(F.lit(n.kind).alias("kind"), F.lit(n.column).alias("column"), F.col(n.column).alias("text")) for n in NESTED])
    return (catalog.where(F.col("id").isNotNull()).select(F.col("id").alias("kaggle_id"), F.inline(texts))
            .where(F.col("text").isNotNull()).distinct().withColumn("links", parse("kind", "text")))


def links_of(values: DataFrame) -> DataFrame:
    """One row per film, kind, code and name."""
    return values.select("kaggle_id", "kind", F.inline("links")).distinct()


def unreadable(values: DataFrame) -> DataFrame:
    """The texts that gave no links because they can't be read, with film and column."""
    return values.where(F.col("links").isNull()).select("kaggle_id", "column", "text")
