"""Quality classifier that weighs a document's own evidence with what is known of its site.

A logistic model judges each text.  The mean judgement of a host's documents,
shrunk toward the global rate, is the prior for its paths, and a path's mean,
shrunk toward its host, is the prior for its documents.  How strongly sites
are shrunk is estimated from how much they really differ (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import free_name, hash_sample, stored
from .measures import measure

#: Log odds of a text without a word, and the limit for all others.
SURE = 20.0


def features(text: str | None) -> list[float]:
    """What the logistic model looks at: shares and logarithms of the text's counts."""
    n_words, chars, symbols, dup_lines, repeats, lines, upper, marks, distinct = measure(text)
    n, c = max(n_words, 1), max(chars, 1)
    return [1.0, min(1, 10 * symbols / c), min(1, 10 * marks / c), upper / c, repeats / n, dup_lines / max(lines, 1),
            min(c / n, 20) / 10, (distinct / n) * np.log1p(n) / 5, np.log1p(n_words) / 10]


def fit_logistic(x: np.ndarray, good: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of a logistic model by Newton's method with a small ridge penalty."""
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -SURE, SURE)))
        slope = x.T @ (p - good) + penalty @ weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, rate: float) -> float:
    """How many documents the prior of a group counts for.

    ``groups`` has ``n``, ``sum`` and ``squares`` of the judgements.  The
    variance between groups is what is left of the spread of their means after
    the variance within groups (method of moments).
    """
    r = groups.agg(F.count("*").alias("k"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n") * 1.0).alias("nn"),
                   F.sum(F.col("n") * F.pow(F.col("sum") / F.col("n") - rate, 2)).alias("between"),
                   F.sum(F.col("squares") - F.col("sum") * F.col("sum") / F.col("n")).alias("within")).first()
    if not r.n or r.k < 2 or r.n <= r.k:
        return 1e6
    spread = (r.between - (r.k - 1) * r.within / (r.n - r.k)) / max(r.n - r.nn / r.n, 1e-9)
    return float(np.clip(rate * (1 - rate) / spread - 1, 1, 1e6)) if spread > 0 else 1e6


@dataclass
class SiteQuality:
    """A fitted classifier: the text model, the global rate, and the judgements gathered per site."""

    weights: np.ndarray | None
    rate: float
    sites: DataFrame
    host_strength: float
    path_strength: float
    host: str
    path: str
    text: str

    def score(self, docs: DataFrame, name: str = "quality") -> DataFrame:
        """Add ``name``: the probability that a document is good, without counting its own vote for its site."""
        own, host, path, host_n, host_sum, path_n, path_sum = (
            free_name(docs, c) for c in ("own_odds", "site_host", "site_path", "host_n", "host_sum", "path_n", "path_sum"))
        odds = docs.withColumn(own, text_odds(self.weights)(F.col(self.text)))
        p = 1 / (1 + F.exp(-F.col(own)))
        sites = self.sites.withColumnsRenamed({"host": host, "path": path, "host_n": host_n, "host_sum": host_sum,
                                               "path_n": path_n, "path_sum": path_sum})
        joined = odds.join(sites, F.col(self.host).eqNullSafe(F.col(host)) & F.col(self.path).eqNullSafe(F.col(path)), "left")
        of_host = (F.col(host_sum) - p + self.host_strength * self.rate) / (F.col(host_n) - 1 + self.host_strength)
        of_path = (F.col(path_sum) - p + self.path_strength * of_host) / (F.col(path_n) - 1 + self.path_strength)
        prior = F.coalesce(F.greatest(F.least(of_path, F.lit(0.999)), F.lit(0.001)), F.lit(self.rate))
        together = F.col(own) + _log_odds(prior) - _log_odds(F.lit(self.rate))
        kept = [F.col(c) for c in docs.columns if c != name]
        return joined.select(*kept, F.when(F.col(own) <= -SURE, 0.0).otherwise(1 / (1 + F.exp(-together))).alias(name))


def text_odds(weights: np.ndarray | None):
    """A UDF: log odds that a text is good.  Without weights every text with a word is good."""
    @F.pandas_udf("double")
    def odds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = np.array([features(t) for t in batch]).reshape(len(batch), -1)
            known = np.clip(x @ weights, 1 - SURE, SURE) if weights is not None and len(x) else np.full(len(x), SURE)
            yield pd.Series(np.where(x[:, -1] > 0, known, -SURE) if len(x) else known, dtype="float64")
    return odds


def fit_site_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                     path: str = "lang", most_labels: int = 20_000) -> SiteQuality:
    """Fit the classifier on ``labels`` (``key``, ``quality`` 1 or 0) and gather every document's judgement by site.

    The text model is fitted on about ``most_labels`` labelled documents, drawn by
    the hash of their keys; host and path rates cover all of ``docs``.  A null
    host or path is a site of its own.  If all labels agree or there are none,
    only texts without a word are bad.
    """
    known = labels.where(f"quality is not null and `{key}` is not null").groupBy(key).agg(F.min("quality").alias("is_good"))
    some = hash_sample(known, most_labels, key).withColumnRenamed(key, "labelled_key")

    @F.pandas_udf("array<double>")
    def describe(batch: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in batch], dtype=object)

    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(some), F.col("key") == F.col("labelled_key"))
            .select("key", describe("text").alias("x"), "is_good").limit(4 * most_labels).collect())
    rows.sort(key=lambda r: (r.key, r.x))
    good = np.array([r.is_good for r in rows], float)
    weights = fit_logistic(np.array([r.x for r in rows]), good) if 0 < good.sum() < len(good) else None
    rate = float(np.clip(good.mean(), 0.01, 0.99)) if len(good) else 0.5

    p = 1 / (1 + F.exp(-F.col("odds")))
    judged = docs.select(F.col(host).alias("host"), F.col(path).alias("path"), text_odds(weights)(F.col(text)).alias("odds"))
    sums = [F.count("*").alias("n"), F.sum(p).alias("sum"), F.sum(p * p).alias("squares")]
    paths = stored(judged.groupBy("host", "path").agg(*sums), "path-judgements")
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "sum", "squares")))
    host_strength, path_strength = _strength(hosts, rate), _strength(paths, rate)
    by_host = hosts.select(F.col("host").alias("of"), F.col("n").alias("host_n"), F.col("sum").alias("host_sum"))
    sites = paths.join(by_host, F.col("host").eqNullSafe(F.col("of"))).select(
        "host", "path", F.col("n").alias("path_n"), F.col("sum").alias("path_sum"), "host_n", "host_sum")
    return SiteQuality(weights, rate, stored(sites, "site-judgements"), host_strength, path_strength, host, path, text)


def keep_good(docs: DataFrame, labels: DataFrame, at_least: float = 0.5, **options) -> DataFrame:
    """The documents that the classifier finds good, with their columns; takes the options of ``fit_site_quality``."""
    score = free_name(docs, "quality")
    return fit_site_quality(docs, labels, **options).score(docs, score).where(F.col(score) >= at_least).drop(score)
