"""Films listed twice: titles a few characters apart, released at most a year apart.

Comparing all titles of a year with each other grows with their square.
Instead, each title is put under keys that it shares with every title near it:
what is left after deleting as many characters as may differ.  Deleting two of
n characters gives n²/2 keys, so long titles are cut in one piece more than
characters may differ, as one piece then stays untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.plans.movies import title_key

# Titles differ by one character for every 5 of the longer title, and by 2 at most.
CHARACTERS_PER_EDIT = 5
MOST_EDITS = 2

# Pairs whose longer title has more characters are found by their pieces.
LONG_TITLE = 24


def _edits(length: Column) -> Column:
    """How many characters may differ when the longer title has ``length``."""
    return F.least(F.lit(MOST_EDITS), F.floor(length / CHARACTERS_PER_EDIT).cast("int"))


def _deletion_keys(title: Column, longer_by: int) -> Column:
    """Keys of ``title`` for partners with ``longer_by`` characters more.

    Two titles within e edits, the longer of n characters, have n - e
    characters in common, in order.  So each deletes what it has beyond that.
    """
    size = F.length(title)
    longer = size + longer_by
    deleted = _edits(longer) - longer_by

    def key(*parts: Column) -> Column:
        return F.xxhash64(longer, F.concat(*parts))

    def one_less(i: Column) -> Column:
        return key(title.substr(F.lit(1), i - 1), title.substr(i + 1, size))

    def two_less(i: Column) -> Column:
        return F.transform(F.sequence(i + 1, size), lambda j: key(
            title.substr(F.lit(1), i - 1), title.substr(i + 1, j - i - 1), title.substr(j + 1, size)))

    return (F.when((longer > LONG_TITLE) | (deleted < 0), F.array().cast("array<bigint>"))
            .when(deleted == 0, F.array(key(title)))
            .when(deleted == 1, F.transform(F.sequence(F.lit(1), size), one_less))
            .otherwise(F.flatten(F.transform(F.sequence(F.lit(1), size - 1), two_less))))


def _piece_keys(title: Column, longer_by: int, shift: int) -> Column:
    """Keys of the pieces that a title of ``longer_by`` more characters has, read ``shift`` characters later in ``title``."""
    size = F.length(title) + longer_by
    pieces = MOST_EDITS + 1
    cuts = [F.floor(size * i / pieces).cast("int") for i in range(pieces + 1)]
    return F.array(*[F.xxhash64(size, F.lit(i), title.substr(cuts[i] + 1 + shift, cuts[i + 1] - cuts[i])) for i in range(pieces)])


def _keyed(titles: DataFrame, side: str, years: list[int], moves: list[int]) -> DataFrame:
    """``titles`` once per key and year, the columns named after ``side``."""
    title = F.col("title")
    pieces = F.when(F.length(title) > LONG_TITLE - MOST_EDITS, F.flatten(F.array(*[_piece_keys(title, more, shift) for more in moves for shift in moves])))
    keys = F.concat(*[_deletion_keys(title, more) for more in range(MOST_EDITS + 1)], F.coalesce(pieces, F.array().cast("array<bigint>")))
    return (titles.select("title", "year", F.explode(F.array_distinct(keys)).alias("key"))
            .select(F.col("title").alias(f"title_{side}"), F.col("year").alias(f"year_{side}"), "key",
                    F.explode(F.array(*[F.col("year") - back for back in years])).alias("key_year")))


def near_titles(titles: DataFrame) -> DataFrame:
    """Pairs of distinct ``(title, year)`` rows that look alike: ``title_a, year_a, title_b, year_b, distance``.

    ``year_b`` is ``year_a`` or the next year.  Equal titles are paired too,
    also with themselves, as several films may share a title and year.
    """
    shifts = list(range(-MOST_EDITS, MOST_EDITS + 1))
    # Each title has hundreds of keys, which Spark's guess of the table's size leaves out, so neither side may be broadcast.
    met = _keyed(titles, "a", [0], [0]).hint("merge").join(_keyed(titles, "b", [0, 1], shifts), ["key", "key_year"])
    distance = F.levenshtein("title_a", "title_b", MOST_EDITS)
    near = (met.where(F.col("title_a") != F.col("title_b")).withColumn("distance", distance)
            .where(F.col("distance").between(0, _edits(F.greatest(F.length("title_a"), F.length("title_b")))))
            .select("title_a", "year_a", "title_b", "year_b", "distance").distinct())
    same = titles.select(F.col("title").alias("title_a"), F.col("year").alias("year_a"), F.col("title").alias("title_b"),
                         F.explode(F.array("year", F.col("year") + 1)).alias("year_b"), F.lit(0).alias("distance"))
    return near.unionByName(same)


def duplicate_films(catalog: DataFrame) -> DataFrame:
    """Two ids of the cleaned catalogue whose rows look alike: ``first_id, second_id, distance``.

    Titles are compared without regard to case and white space; ``distance`` is
    the least over the rows of both ids.  Rows without id, title or date are left out.
    """
    films = (catalog.select("id", title_key(F.col("title")).alias("title"), F.year("release_date").alias("year"))
             .dropna().distinct())
    pairs = near_titles(films.select("title", "year").distinct())
    for side in "ab":
        pairs = pairs.join(films.withColumnsRenamed({"id": f"id_{side}", "title": f"title_{side}", "year": f"year_{side}"}),
                           [f"title_{side}", f"year_{side}"])
    return (pairs.where(F.col("id_a") != F.col("id_b"))
            .groupBy(F.least("id_a", "id_b").alias("first_id"), F.greatest("id_a", "id_b").alias("second_id"))
            .agg(F.min("distance").alias("distance")))
