"""Draw documents that read like a target collection, by importance resampling on hashed word sequences.

The tokenizers library cuts lower-cased texts into words with their places;
windows over these places are the features.  A feature's bucket has a gain: how
much more often the target texts use it than all documents do.  Documents are
drawn without replacement with odds that grow with their mean gain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Regex, pre_tokenizers

from .common import in_slices, lower_ascii, quoted, running_total, stored

#: Words of lower-cased texts: letters a-z, digits, and every character beyond ASCII.
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@lru_cache(maxsize=1)
def _splitter() -> pre_tokenizers.Split:
    """Hands out the words of a text with their places; it is not trained."""
    return pre_tokenizers.Split(Regex(WORDS), behavior="removed", invert=True)


def window_buckets(text: str, buckets: int, longest: int) -> tuple[int, np.ndarray]:
    """Number of words of a lower-cased text, and the bucket of every run of one to ``longest`` words."""
    places = [place for _, place in _splitter().pre_tokenize_str(text)]
    raw = [text[start:end].encode() for start, end in places]
    sums = list(map(crc32, raw))
    found = [sums]
    for n in range(1, longest):
        # A window's checksum goes on from that of the window without its last word.
        sums = [crc32(b" " + word, before) for word, before in zip(raw[n:], sums)]
        found.append(sums)
    return len(raw), np.fromiter((s % buckets for some in found for s in some), np.int64, sum(map(len, found)))


def hashed_windows(docs: DataFrame, text: str, buckets: int, longest: int) -> DataFrame:
    """Every row's ``n_words`` and packed 32-bit ``windows``, the bucket of each of its word runs; ``text`` is left out."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_slices(batch["lowered"]):
                own = batch.slice(at, len(texts)).drop_columns(["lowered"])
                at += len(texts)
                found = [window_buckets(t, buckets, longest) for t in texts.to_pylist()]
                yield pa.record_batch({**dict(zip(own.schema.names, own.columns, strict=True)),
                                       "n_words": pa.array([n for n, _ in found], pa.int64()),
                                       "windows": pa.array([w.astype("<u4").tobytes() for _, w in found], pa.binary())})

    own = docs.drop(text)
    lowered = docs.select(*(F.col(quoted(c)) for c in own.columns), lower_ascii(F.coalesce(F.col(quoted(text)), F.lit(""))).alias("lowered"))
    return lowered.mapInArrow(read, StructType([*own.schema, *StructType.fromDDL("n_words bigint, windows binary")]))


def bucket_counts(windows: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket; the driver gets one number a bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in in_slices(batch["windows"]):
                total += np.bincount(np.frombuffer(b"".join(part.to_pylist()), "<u4"), minlength=buckets)
        yield pa.record_batch({"bucket": np.arange(buckets), "n": total})

    out = np.zeros(buckets, np.int64)
    summed = windows.select("windows").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in summed.collect():
        out[bucket] = n
    return out


def gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths: the logarithm of its share in the target over its share everywhere, smoothed."""
    n, all_s, all_t = len(everywhere), float(everywhere.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_s + n) / ((s + 1) * (all_t + n))))
                     for s, t in zip(everywhere.astype(float).tolist(), target.astype(float).tolist(), strict=True)], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, longest: int = 2,
             seed: int = 7, key: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """Every row's ``key``, ``n_features``, ``weight``, ``score`` and ``rank``; null ranks are not drawn.

    ``weight`` is the mean gain of a document's features in thousandths, rounded
    down (0 without a feature).  ``score`` adds noise that depends on ``seed`` and
    ``key`` alone, so that the highest scores are a draw by weight without
    replacement.  Of the documents with ``least_words`` words or more, ``percent``
    hundredths are drawn.  Ties go to the smaller key, nulls first; repeated rows
    count, and are drawn, one by one.  A null text has no words.
    """
    docs = docs.select(F.col(quoted(key)).alias("key"), F.col(quoted(text)).alias("text"))
    windows = stored(hashed_windows(docs, "text", buckets, longest), "word-windows")
    wanted = hashed_windows(target.select(F.col(quoted(target_text)).alias("text")), "text", buckets, longest)
    gain = gains(bucket_counts(windows, buckets), bucket_counts(wanted, buckets))

    @F.arrow_udf("struct<n:bigint,weight:bigint>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in in_slices(batch):
                n = pc.binary_length(part).to_numpy(zero_copy_only=False).astype(np.int64) // 4
                summed = np.append(0, np.cumsum(gain[np.frombuffer(b"".join(part.to_pylist()), "<u4")]))
                ends = np.cumsum(n)
                yield pa.StructArray.from_arrays([pa.array(n), pa.array((summed[ends] - summed[ends - n]) // np.maximum(n, 1))], ["n", "weight"])

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / float(1 << 32))))
    scored = stored(windows.select("key", "n_words", weigh("windows").alias("w")).select(
        "key", "n_words", F.col("w.n").alias("n_features"), "w.weight", (F.col("w.weight") + noise).alias("score")), "scored-documents")

    able = F.col("n_words") >= least_words
    quota = scored.where(able).count() * percent // 100
    ranked = running_total(scored.where(able).withColumns({"below": -F.col("score"), "one": F.lit(1).cast("bigint"),
                                                            "tie": F.monotonically_increasing_id()}), ["below", "key", "tie"], "one", "rank")
    whole = ranked.drop("below", "one", "tie").unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("bigint")))
    return whole.select(F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("rank") <= quota, F.col("rank")).alias("rank"))
