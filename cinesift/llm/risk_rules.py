"""Quality rules whose cutoffs are chosen so that few good documents fall to them.

For every stratum, labelled good documents say how many of them a cutoff would
reject.  A cutoff is allowed only if the exact binomial bound on its true
rejection rate stays within the accepted risk, so a stratum with too few labels
gets no cutoff at all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored
from .measures import MEASURES, measure_all

#: Rule -> (count, base): the share count / base, above which a document is rejected.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "capitals": ("n_upper", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
#: Candidate cutoffs, loosest first.
CUTOFFS = (0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)


def few_rejections(rejected: int, good: int, risk: float) -> float:
    """Probability of seeing at most ``rejected`` of ``good`` documents rejected if the true rate is ``risk``.

    The exact (Clopper-Pearson) upper bound of the rate at level 1 - p is below
    ``risk`` when this probability is below p.
    """
    if rejected >= risk * good:
        return 1.0
    log_term = (math.lgamma(good + 1) - math.lgamma(rejected + 1) - math.lgamma(good - rejected + 1)
                + rejected * math.log(risk) + (good - rejected) * math.log1p(-risk))
    term, total, k = math.exp(log_term), 0.0, rejected
    while term > total * 1e-17 and k >= 0:  # below the mean, terms shrink from the last one down
        total += term
        term *= k / (good - k + 1) * (1 - risk) / risk
        k -= 1
    return min(1.0, total)


def choose_cutoff(rejected: list[int], good: int, risk: float, level: float) -> float | None:
    """The strictest of CUTOFFS that passes, each tested only if all looser ones have passed.

    Testing in that fixed order keeps the chance of any wrong pass within
    ``level`` without a correction for the number of cutoffs.
    """
    best = None
    for cutoff, n in zip(CUTOFFS, rejected, strict=True):
        if few_rejections(n, good, risk) > level:
            break
        best = cutoff
    return best


def _share(rule: str) -> Column:
    count, base = RULES[rule]
    return F.col(count) / F.greatest(F.col(base), F.lit(1))


def judge_documents(docs: DataFrame, labels: DataFrame, risk: float = 0.05, doubt: float = 0.05, key: str = "doc_id",
                    text: str = "text", stratum: str = "lang") -> DataFrame:
    """The text counts and verdict of every document: ``key``, ``stratum``, COUNTS, ``base_failed`` and ``kept``.

    ``labels`` has ``key`` and ``quality`` (1: good); of several labels the
    lowest counts.  With probability 1 - ``doubt``, at most ``risk`` of the good
    documents of any stratum are rejected by the learned cutoffs; both are
    shared out among the rules, and ``doubt`` among the strata (Bonferroni).
    Documents under 50 words, or with over half of their words in repeated
    three-word windows, always fail; null and empty texts are among them.  A
    null stratum is a stratum.  The driver sees one row per stratum.
    """
    count = F.pandas_udf(measure_all, MEASURES)
    counted = stored(docs.select(F.col(key).alias("key"), F.col(stratum).alias("stratum"), count(F.col(text)).alias("m"))
                     .select("key", "stratum", "m.*")
                     .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))),
                     "text-counts")
    good = labels.groupBy(F.col(key).alias("key")).agg(F.min("quality").alias("quality")).where("quality = 1").select("key")
    seen = counted.where("not base_failed").join(good, "key").groupBy("stratum").agg(
        F.count("*").alias("good"),
        *(F.array(*(F.count_if(_share(rule) > c) for c in CUTOFFS)).alias(rule) for rule in RULES)).collect()
    level = doubt / len(RULES) / max(1, len(seen))
    cutoffs = [(r.stratum, *(choose_cutoff(r[rule], r.good, risk / len(RULES), level) for rule in RULES)) for r in seen]
    kind = counted.schema["stratum"].dataType.simpleString()
    limits = docs.sparkSession.createDataFrame(cutoffs, f"of {kind}, " + ", ".join(f"max_{r} double" for r in RULES))
    passed = ~F.col("base_failed")
    for rule in RULES:
        passed &= F.coalesce(_share(rule) <= F.col(f"max_{rule}"), F.lit(True))
    return (counted.join(limits, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumn("kept", passed)
            .drop("of", *(f"max_{r}" for r in RULES)).withColumnsRenamed({"key": key, "stratum": stratum}))
