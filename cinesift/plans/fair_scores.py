"""Film scores without how strict or generous their raters are.

A rating is taken as the overall mean plus a number of its user and one of its
film.  These numbers minimise the squared error plus ``damping`` times their
own squares.  Users' numbers follow from those of the films, which leaves one
linear equation per film.  Conjugate gradients solve these equations, which
needs no matrix.  A step starts from the table that the last one wrote.

The ratings are dealt into parts by user once and stay there.  In a step a
film's value goes to each part that holds ratings of the film, and each sends
one sum back, so that a step moves far fewer rows than there are ratings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.sinks.tables import create_table

# One task holds a part of the ratings.  The fewer parts, the fewer rows a step
# moves; up to 64 parts of any useful size keep a cluster busy.
SMALL_PART, LARGE_PART, BUSY = 50_000, 4_000_000, 64


def in_parts(ratings: DataFrame, parts: int) -> DataFrame:
    """``ratings`` in ``parts`` partitions by ``part``, which holds all ratings of its users."""
    dealt = ratings.withColumn("part", F.pmod(F.hash("userId"), F.lit(parts)))
    return dealt.repartition(parts, "part").sortWithinPartitions("part")


def _through_users(users: pd.Series, value: np.ndarray, damping: float) -> np.ndarray:
    """For each rating, what its user's number becomes when ``value`` is to be explained."""
    user, _ = pd.factorize(users)
    return (np.bincount(user, value) / (np.bincount(user) + damping))[user]


def _first_sums(rated: DataFrame, mean: float, damping: float) -> DataFrame:
    """``movieId, ratings, total, of_users`` and the ``parts`` with ratings of the film."""
    def sums(part: pd.DataFrame) -> pd.DataFrame:
        part["of_users"] = _through_users(part["userId"], part["rating"] - mean, damping)
        films = part.groupby("movieId").agg(part=("part", "first"), ratings=("rating", "size"), total=("rating", "sum"), of_users=("of_users", "sum"))
        return films.reset_index()

    found = rated.groupBy("part").applyInPandas(sums, "movieId bigint, part int, ratings bigint, total double, of_users double")
    return found.groupBy("movieId").agg(*[F.sum(c).alias(c) for c in ("ratings", "total", "of_users")], F.collect_list("part").alias("parts"))


def pulled_through_users(rated: DataFrame, films: DataFrame, parts: int, damping: float) -> DataFrame:
    """``movieId, of_users``: the sum over a film's ratings of what their users' numbers become when ``way`` is to be explained.

    ``rated`` (``part, userId, movieId``) lies in ``parts`` partitions by ``part``
    and isn't shuffled; ``films`` has ``movieId, parts, way``.
    """
    def sums(part: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        film = pd.Index(sent["movieId"]).get_indexer(part["movieId"])
        of_users = _through_users(part["userId"], sent["way"].to_numpy()[film], damping)
        return pd.DataFrame({"movieId": sent["movieId"], "of_users": np.bincount(film, of_users)})

    sent = films.select(F.explode("parts").alias("part"), "movieId", "way").repartition(parts, "part")
    found = rated.select("part", "userId", "movieId").groupBy("part").cogroup(sent.groupBy("part")).applyInPandas(sums, "movieId bigint, of_users double")
    return found.groupBy("movieId").agg(F.sum("of_users").alias("of_users"))


def fair_scores(ratings: DataFrame, folder: str, damping: float = 10.0, within: float = 5e-5, most_steps: int = 1000) -> DataFrame:
    """``movieId, ratings, mean_rating, score`` of every film in ``ratings`` (``userId, movieId, rating``, none null).

    Scores lie within ``within`` of their exact value.  ``folder`` takes the
    tables of the steps.
    """
    if damping <= 0:
        raise ValueError("damping must be above 0")
    whole = ratings.agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")).first()
    mean = whole.total / whole.n if whole.n else 0.0
    parts = max(min(BUSY, whole.n // SMALL_PART + 1), whole.n // LARGE_PART + 1)
    rated = in_parts(ratings, parts).persist(StorageLevel.DISK_ONLY)
    try:
        films = _solved(rated, folder, parts, mean, damping, within, most_steps)
    finally:
        rated.unpersist()
    return films.select("movieId", "ratings", (F.col("total") / F.col("ratings")).alias("mean_rating"), (F.lit(mean) + F.col("number")).alias("score"))


def _solved(rated: DataFrame, folder: str, parts: int, mean: float, damping: float, within: float, most_steps: int) -> DataFrame:
    """``movieId, ratings, total`` and the film's ``number``."""
    def kept(df: DataFrame, name: str) -> DataFrame:
        create_table(df, f"{folder}/{name}")
        return rated.sparkSession.read.parquet(f"{folder}/{name}")

    weight = F.col("ratings") + F.lit(damping)
    start = _first_sums(rated, mean, damping).withColumn("rest", F.col("total") - F.lit(mean) * F.col("ratings") - F.col("of_users"))
    films = kept(start.drop("of_users").withColumns({"number": F.lit(0.0), "way": F.col("rest") / weight}), "step-0")

    # In every equation the film's own factor outweighs the others by damping
    # or more, so no number is off by more than the largest rest over damping.
    size = [F.sum(F.col("rest") * F.col("rest") / weight).alias("size"), F.max(F.abs("rest")).alias("worst")]
    left = films.agg(*size).first()
    step = 0
    while left.worst is not None and left.worst > within * damping:
        step += 1
        if step > most_steps:
            raise RuntimeError(f"scores are not exact after {most_steps} steps")
        pulled = pulled_through_users(rated, films, parts, damping)
        films = kept(films.join(pulled, "movieId").withColumn("pull", weight * F.col("way") - F.col("of_users")).drop("of_users"), f"step-{step}")
        far = F.lit(left.size / films.agg(F.sum(F.col("way") * F.col("pull"))).first()[0])
        films = films.withColumns({"number": F.col("number") + far * F.col("way"), "rest": F.col("rest") - far * F.col("pull")}).drop("pull")
        before, left = left, films.agg(*size).first()
        films = films.withColumn("way", F.col("rest") / weight + F.lit(left.size / before.size) * F.col("way"))
    return films
