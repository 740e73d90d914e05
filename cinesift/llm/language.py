"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 13
NO_LETTERS = re.compile(r"[\W\d_]+")


def gram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the two- and three-letter sequences of a text's words; None without a letter."""
    plain = NO_LETTERS.sub(" ", f" {text or ''} ".lower())
    if not any(c.isalpha() for c in plain):
        return None
    at = np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), "<u4")
    twos = at[:-1] * np.uint32(2654435761) ^ at[1:] * np.uint32(2246822519)
    threes = (twos[:-1] * np.uint32(3266489917)) ^ at[2:] * np.uint32(668265263)
    return np.bincount(np.concatenate([twos, threes]) >> np.uint32(19), minlength=CELLS)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by cosine k-means, started from vectors far from each other."""
    chosen = [0]
    near = vectors @ vectors[0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(rounds):
        of = (vectors @ centroids.T).argmax(1)
        centroids = np.array([unit(vectors[of == i].sum(0)) if (of == i).any() else c for i, c in enumerate(centroids)])
    return centroids


def unit(vector: np.ndarray) -> np.ndarray:
    return vector / max(float(np.sqrt((vector * vector).sum())), 1e-12)


@dataclass
class LanguageModel:
    """Inverse document frequencies, centroids, the language of each and the distance beyond which it isn't believed."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    reach: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.idf)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Nearest language, cosine to it, and whether the text lies too far from it to be believed."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return "und", 0.0, True
        near = self.centroids @ self.vector(counts)
        best = int(near.argmax())
        return self.languages[best], float(np.clip(near[best], 0, 1)), bool(1 - near[best] > self.reach[best])


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", most_docs: int = 2_000,
                  clusters: int = 4) -> LanguageModel:
    """Learn centroids from a sample of about ``most_docs`` labelled documents, as many of each language.

    The sample is chosen by the hash of ``key`` and text length, so it doesn't
    change between runs.  Rows without a label or a letter teach nothing.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageModel(np.ones(CELLS), np.empty((0, CELLS)), [], np.empty(0))
    each = max(2 * clusters, most_docs // len(sizes))
    share = F.create_map(*(F.lit(x) for s, n in sizes.items() for x in (s, each / n)))[F.col(lang)]
    drawn = F.pmod(F.xxhash64(key, lang), F.lit(1 << 30)) / (1 << 30)
    rows = known.where(drawn < share).select(lang, text).limit(2 * each * len(sizes)).collect()
    found = sorted((r[0], r[1]) for r in rows)
    pairs = [(s, c) for s, t in found if (c := gram_counts(t)) is not None]
    idf = np.log((1 + len(pairs)) / (1 + np.sum([c > 0 for _, c in pairs], axis=0))) + 1 if pairs else np.ones(CELLS)
    model = LanguageModel(idf, np.empty((0, CELLS)), [], np.empty(0))
    for language in sorted({s for s, _ in pairs}):
        vectors = np.array([model.vector(c) for s, c in pairs if s == language])
        centroids = cluster(vectors, clusters)
        far = 1 - (vectors @ centroids.T).max(1)
        model.centroids = np.concatenate([model.centroids, centroids])
        model.languages += [language] * len(centroids)
        model.reach = np.append(model.reach, np.full(len(centroids), min(1.0, float(far.max()) + 0.05)))
    return model


def identify_language(model: LanguageModel, text: Column) -> Column:
    """A struct per text: ``lang`` (the nearest, ``und`` without a letter), ``score`` (cosine) and ``rejected``.

    ``rejected`` is true for texts farther from their centroid than any text of
    its language that the model has learned from, with a margin.
    """
    @F.pandas_udf("lang string, score double, rejected boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(list(map(model.identify, batch)), columns=["lang", "score", "rejected"]).astype(
                {"score": "float64", "rejected": "bool"})
    return identify(text)
