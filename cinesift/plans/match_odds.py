"""How probably the two sides of a matched pair describe one film.

Each pair is reduced to a pattern: per field, whether both values are equal,
near or far apart, or one of them is unknown.  The pairs are taken as a mix of
right and wrong ones, each kind with its own shares of equal, near and far per
field.  Expectation-maximisation finds these shares and the share of right
pairs.  It needs only the number of pairs per pattern, and there are at most
4 ** 5 patterns, so tables of any size are judged by one count and one lookup.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN, EQUAL, NEAR, FAR = range(4)
FIELDS = 5

# Pairs assumed before any is seen (equal, near, far): they keep the two kinds
# apart and every share above 0.
ASSUMED_RIGHT = (8.0, 1.5, 0.5)
ASSUMED_WRONG = (0.5, 1.5, 8.0)
ASSUMED_SHARE = (9.0, 1.0)


def _level(equal: Column, near: Column) -> Column:
    return F.when(equal, EQUAL).when(near, NEAR).when(~near, FAR).otherwise(UNKNOWN)


def _titles(a: Column, b: Column) -> Column:
    """Near: a few letters apart, or one is the other with a subtitle."""
    a, b = (F.lower(F.regexp_replace(t, r"(?U)^\s+|\s+$", "")) for t in (a, b))
    a, b = (F.when(t != "", t) for t in (a, b))
    apart = F.levenshtein(a, b, 3)
    few = (apart >= 0) & (apart * 5 <= F.greatest(F.length(a), F.length(b)))
    return _level(a == b, few | a.startswith(F.concat(b, F.lit(":"))) | b.startswith(F.concat(a, F.lit(":"))))


def _dates(a: Column, b: Column) -> Column:
    return _level(a == b, F.abs(F.datediff(a, b)) <= 366)


def _amounts(a: Column, b: Column) -> Column:
    """Near: within a tenth.  Zero and NaN are unknown."""
    a, b = (F.when((x != 0) & ~F.isnan(x), x) for x in (a.cast("double"), b.cast("double")))
    return _level(a == b, F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * 0.1)


def agreement_pattern() -> Column:
    """The pattern of a pair as one number, a base-4 digit per field."""
    c = F.col
    levels = [_titles(c("title_wiki"), c("title_kaggle")), _dates(c("release_date_wiki"), c("release_date_kaggle")),
              _amounts(c("running_time"), c("runtime")), _amounts(c("budget_wiki"), c("budget_kaggle")),
              _amounts(c("box_office"), c("revenue"))]
    return sum((level * 4 ** i for i, level in enumerate(levels)), F.lit(0))


def match_probabilities(patterns: list[int], pairs: list[int], rounds: int = 500) -> list[float]:
    """For each pattern, the probability that its pairs are right, given the number of ``pairs`` of each."""
    levels = np.array(patterns, dtype=int).reshape(-1, 1) // 4 ** np.arange(FIELDS) % 4
    seen = np.stack([levels == level for level in (EQUAL, NEAR, FAR)], axis=2).astype(float)
    weight = np.array(pairs, dtype=float)
    assumed = np.array([ASSUMED_RIGHT, ASSUMED_WRONG])[:, None, :]
    shares = np.repeat(assumed / assumed.sum(axis=2, keepdims=True), FIELDS, axis=1)
    kinds = np.array(ASSUMED_SHARE) / sum(ASSUMED_SHARE)
    right = np.zeros(len(weight))
    for _ in range(rounds):
        logs = np.log(kinds) + np.einsum("pfl,kfl->pk", seen, np.log(shares))
        before, right = right, 1 / (1 + np.exp(np.clip(logs[:, 1] - logs[:, 0], -700, 700)))
        if np.abs(right - before).max(initial=0.0) < 1e-9:
            break
        counts = np.stack([right, 1 - right]) * weight
        totals = np.einsum("kp,pfl->kfl", counts, seen) + assumed
        shares = totals / totals.sum(axis=2, keepdims=True)
        kinds = counts.sum(axis=1) + ASSUMED_SHARE
        kinds = kinds / kinds.sum()
    return right.tolist()


def with_match_probability(pairs: DataFrame) -> DataFrame:
    """Replace the ``pattern`` of each pair by its ``probability``."""
    counts = pairs.groupBy("pattern").count().orderBy("pattern").collect()
    found = match_probabilities([r["pattern"] for r in counts], [r["count"] for r in counts])
    table = pairs.sparkSession.createDataFrame([(r["pattern"], p) for r, p in zip(counts, found)], "pattern int, probability double")
    return pairs.join(F.broadcast(table), "pattern").drop("pattern")
