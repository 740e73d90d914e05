"""Which tokens of two tokenizers cover the same text, and how often each pair does so over all documents.

Tokens are byte ranges.  Each token's start finds the other side's token that
covers it, by an as-of merge; both directions together give every overlap.
Where two overlapping tokens end at the same byte, a group ends: within a group
the two sides write the same bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from .common import in_slices, quoted, stored
from .pieces import UnitTable, Vocabulary, binary_rows, local_file, share_file
from .token_files import byte_level_table

#: Pairs whose counts every task may look up in memory; the counts of all rarer ones are joined.
PAIRS_AT_HAND = 2_000_000
COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


@dataclass
class Side:
    """One tokenizer: packed ids of texts, the bytes of each id, and each id's decimal digits."""

    pack: Callable[[pa.Array], pa.LargeBinaryArray]
    values: pa.Array
    names: np.ndarray

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.LargeBinaryArray]:
        """All ids, their lengths in bytes, the bounds of each text's tokens, and the bytes of each text's tokens."""
        packed = self.pack(texts)
        bounds = np.frombuffer(packed.buffers()[1], np.int64) // 4
        ids = np.frombuffer(packed.buffers()[2] or b"", "<u4", bounds[-1]).astype(np.int64)
        written = self.values.take(pa.array(ids))
        ends = np.frombuffer(written.buffers()[1], np.int64) if len(ids) else np.zeros(1, np.int64)
        return ids, np.diff(ends), bounds, binary_rows(ends[bounds], written.buffers()[2])


def piece_table(path: str) -> tuple[UnitTable, pa.Array]:
    """Encodes texts that start with a space by a sentencepiece model; and the bytes of each of its pieces."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any("▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError(f"{path} has pieces that reach over a space; texts can't be cut there")
    space = np.array([model.piece_to_id("▁")], "<u4").tobytes()

    def encode(units: list[str], known: dict[str, bytes]) -> list[bytes]:
        # The model puts a space before each text, so the unit's own is left out.  It ignores an empty text.
        found = model.encode([unit[1:] for unit in units], num_threads=1)
        return [space if unit == " " else np.array(ids, "<u4").tobytes() for unit, ids in zip(units, found, strict=True)]

    values = [bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
              for i, piece in enumerate(pieces)]
    return UnitTable(encode), pa.array(values, pa.large_binary())


@lru_cache(maxsize=1)
def _sides(byte_level: str, pieces: str) -> tuple[Side, Side]:
    out = []
    for table, values in ((byte_level_table(byte_level, with_special=False), Vocabulary(byte_level).values()), piece_table(pieces)):
        out.append(Side(table.pack, values, np.array([str(i) for i in range(len(values))], object)))
    return out[0], out[1]


def overlaps(start_a: np.ndarray, start_b: np.ndarray, doc_a: np.ndarray, doc_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of tokens that share a byte, in order of the byte at which they meet.

    Starts count bytes over all documents of the batch, so they ascend; every
    document's first tokens start at the same byte on both sides.
    """
    a = pd.DataFrame({"at": start_a, "doc": doc_a, "a": np.arange(len(start_a))})
    b = pd.DataFrame({"at": start_b, "doc": doc_b, "b": np.arange(len(start_b))})
    by_a = pd.merge_asof(a, b, on="at", by="doc")
    by_b = pd.merge_asof(b, a, on="at", by="doc")
    # Pairs that start at the same byte come from both directions.
    new = start_a[by_b["a"].to_numpy(np.int64)] != start_b
    at = np.concatenate([start_a, start_b[new]])
    order = np.argsort(at, kind="stable")
    return (np.concatenate([by_a["a"].to_numpy(), by_b["a"].to_numpy(np.int64)[new]])[order],
            np.concatenate([by_a["b"].to_numpy(np.int64), by_b["b"].to_numpy()[new]])[order])


def align(a: Side, b: Side, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
    """The columns COUNTS of each text, and the id ``pairs`` linked in it with their ``times``, as packed 64-bit integers."""
    spaced = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), "")
    sides = [side.tokens(spaced) for side in (a, b)]
    raw = spaced.cast(pa.large_binary())
    whole = pc.and_(pc.not_equal(pc.fill_null(texts, ""), ""), pc.and_(*(pc.equal(s[3], raw) for s in sides)))
    kept = whole.to_numpy(zero_copy_only=False).astype(bool)

    ids, starts, ends, docs = [], [], [], []
    for found, size, bounds, _ in sides:
        doc = np.repeat(np.arange(len(kept)), np.diff(bounds))
        use = kept[doc]
        end = np.cumsum(size[use])
        ids.append(found[use])
        docs.append(doc[use])
        ends.append(end)
        starts.append(end - size[use])
    n_a, n_b = (np.bincount(doc, minlength=len(kept)) for doc in docs)

    met_a, met_b = overlaps(*starts, *docs)
    closed = ends[0][met_a] == ends[1][met_b]  # both end here, and a group with them
    group_of_pair = np.cumsum(closed) - closed
    groups = np.empty(len(ids[0]), np.int64), np.empty(len(ids[1]), np.int64)
    groups[0][met_a], groups[1][met_b] = group_of_pair, group_of_pair
    n_all = int(closed.sum())
    doc_of_group = docs[0][met_a[closed]]
    in_a, in_b = (np.bincount(g, minlength=n_all) for g in groups)

    # Within a group every token of one side is linked with every token of the other.
    links = in_a * in_b
    n_links = np.bincount(doc_of_group, links, len(kept)).astype(np.int64)
    first_b = np.cumsum(in_b) - in_b
    linked_pairs, linked_times, linked_rows = [], [], []
    # Tokens of one side stand together by group: token i of side A meets in_b[group] tokens from first_b[group] on.
    reach = in_b[groups[0]]
    total = np.cumsum(reach)
    at = 0
    while at < len(reach):
        # About 4 million links at a time, cut at a document's end where that is possible.
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + 4_000_000, "right")))
        some = slice(at, stop)
        left = np.repeat(np.arange(at, stop), reach[some])
        step = np.arange(len(left)) - np.repeat(np.cumsum(reach[some]) - reach[some], reach[some])
        right = first_b[groups[0][left]] + step
        pair = np.stack([docs[0][left], ids[0][left] << 32 | ids[1][right]])
        order = np.lexsort((pair[1], pair[0]))
        pair = pair[:, order]
        new = np.flatnonzero(np.append(True, (pair[:, 1:] != pair[:, :-1]).any(0)))
        linked_rows.append(pair[0][new])
        linked_pairs.append(pair[1][new])
        linked_times.append(np.diff(np.append(new, len(order))))
        at = stop
    pairs, times, doc_of_pair = (np.concatenate(x) if x else np.empty(0, np.int64)
                                 for x in (linked_pairs, linked_times, linked_rows))
    if len(linked_pairs) > 1:  # a document's pairs may lie in two parts
        order = np.lexsort((pairs, doc_of_pair))
        pairs, times, doc_of_pair = pairs[order], times[order], doc_of_pair[order]
        new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (doc_of_pair[1:] != doc_of_pair[:-1])))
        pairs, doc_of_pair, times = pairs[new], doc_of_pair[new], np.add.reduceat(times, new)
    bounds = np.searchsorted(doc_of_pair, np.arange(len(kept) + 1))

    return {
        "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(doc_of_group, minlength=len(kept)), "n_links": n_links,
        "groups_sha256": pa.array(_digests(a, b, ids, groups, in_a, in_b, n_a + n_b)),
        "pairs": binary_rows(bounds * 8, pa.py_buffer(pairs)).cast(pa.binary()),
        "times": binary_rows(bounds * 8, pa.py_buffer(times)).cast(pa.binary())}


def _digests(a: Side, b: Side, ids: list[np.ndarray], groups: tuple, in_a: np.ndarray, in_b: np.ndarray, sizes: np.ndarray) -> list[str]:
    """SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for a document without tokens."""
    ends_a, ends_b = np.cumsum(in_a), np.cumsum(in_b)
    names = np.empty(2 * (len(ids[0]) + len(ids[1])), object)  # a name and the sign after it, by turns
    for side, own, group, other in ((a, ids[0], groups[0], ends_b - in_b), (b, ids[1], groups[1], ends_a)):
        at = 2 * (np.arange(len(own)) + other[group])
        names[at] = side.names[own]
        names[at + 1] = ","
    names[2 * (ends_a + ends_b - in_b) - 1] = "|"
    names[2 * (ends_a + ends_b) - 1] = ";"
    stops = 2 * np.cumsum(sizes)
    return [sha256("".join(names[stop - 2 * n:stop - 1]).encode()).hexdigest() if n else "" for n, stop in zip(sizes, stops, strict=True)]


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each pair, summed within a task a few million at a time."""
    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        pair, documents = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch({"pair": pair, "documents": documents})

    held, n = [], 0
    for batch in batches:
        for part in in_slices(batch["pairs"], 16_000_000):
            held.append(_numbers(part))
            n += len(held[-1])
            if n > 4_000_000:
                yield summed(held)
                held, n = [], 0
    if n:
        yield summed(held)


def _numbers(packed: pa.Array) -> np.ndarray:
    """All 64-bit integers of packed rows in one array."""
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64)


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                     at_hand: int = PAIRS_AT_HAND) -> DataFrame:
    """How the tokens of two tokenizers fit together in every row of ``docs``; returns the columns ``keep`` and these:

    ``n_a``, ``n_b``: tokens of side A (``byte_level``, a file of the tokenizers
    library) and B (``pieces``, a sentencepiece model); ``n_groups``: the least
    stretches at whose ends both sides end a token; ``n_links``: pairs of an A
    and a B token in one group; ``n_best``: links whose id pair occurs in as many
    documents as any pair with that A id does; ``count_sum``: those numbers of
    documents, summed over links; ``groups_sha256``: digest of all groups.

    Both sides read a space and the text, names of special tokens as plain text.
    A null or empty text, or one that a side does not write back byte for byte,
    has no tokens.  Repeated rows count each time.  The counts of ``at_hand``
    or fewer pairs, the most frequent ones, are sent to every executor (12 bytes
    a pair); those of all others are joined, so no pair is left out.
    """
    spark = docs.sparkSession
    files = share_file(spark, byte_level), share_file(spark, pieces)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _sides(*map(local_file, files))
        for batch in batches:
            at = 0
            for texts in in_slices(batch["text"], 1_000_000):
                own = batch.slice(at, len(texts)).drop_columns(["text"])
                at += len(texts)
                yield pa.record_batch({**dict(zip(own.schema.names, own.columns, strict=True)), **align(a, b, texts)})

    texts = docs.select(F.monotonically_increasing_id().alias("row"), *(F.col(quoted(c)).alias(f"keep_{i}") for i, c in enumerate(keep)),
                        F.col(quoted(text)).alias("text"))
    schema = StructType([*texts.drop("text").schema, *StructType.fromDDL(f"{COUNTS}, pairs binary, times binary")])
    aligned = stored(texts.mapInArrow(tokens, schema), "aligned-tokens")
    counted = aligned.select("pairs").mapInArrow(_tally, "pair bigint, documents bigint").groupBy("pair").agg(F.sum("documents").alias("documents"))
    counted = stored(counted.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    most = counted.groupBy("a").agg(F.max("documents").alias("most"))
    counts = stored(counted.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "judged-pairs")

    # The lowest power of two from which on no more pairs than at_hand are as frequent.
    level = F.floor(F.log2("documents")).cast("int")
    frequent, floor = 0, 63
    for step, n in sorted(counts.groupBy(level).count().collect(), reverse=True):
        if frequent + n > at_hand:
            break
        frequent, floor = frequent + n, step
    near = counts.where(level >= floor).orderBy("pair").toArrow() if frequent else None
    columns = [near[c].to_numpy() for c in ("pair", "documents", "best")] if near else [np.empty(0, np.int64)] * 3
    known = spark.sparkContext.broadcast((columns[0], (columns[1] * 2 + columns[2]).astype(np.int64)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, judged = known.value
        for batch in batches:
            at = 0
            for part in in_slices(batch["pairs"], 16_000_000):
                rows = batch.slice(at, len(part))
                at += len(part)
                found, times = _numbers(part), _numbers(rows["times"])
                ends = np.cumsum(pc.binary_length(part).to_numpy() // 8)
                place = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
                hit = pairs[place] == found if len(pairs) else np.zeros(len(found), bool)
                value = np.where(hit, judged[place], 0) if len(pairs) else np.zeros(len(found), np.int64)
                sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[np.append(0, ends)]) for x in (times * (value & 1), times * (value >> 1))]
                missed = np.cumsum(~hit)
                cuts = np.concatenate([[0], missed])[np.append(0, ends)]
                rest = pa.StructArray.from_arrays([pa.array(found[~hit]), pa.array(times[~hit])], ["pair", "times"])
                own = rows.drop_columns(["pairs", "times"])
                yield pa.record_batch({**dict(zip(own.schema.names, own.columns, strict=True)), "n_best": sums[0], "count_sum": sums[1],
                                       "rest": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rest)})

    schema = StructType([*(f for f in schema if f.name not in ("pairs", "times")),
                         *StructType.fromDDL("n_best bigint, count_sum bigint, rest array<struct<pair:bigint,times:bigint>>")])
    judged = stored(aligned.mapInArrow(look_up, schema), "judged-rows")
    rare = (judged.select("row", F.explode("rest").alias("p")).select("row", "p.*").join(counts.where(level < floor), "pair")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("best").cast("int")).alias("more_best"),
                                F.sum(F.col("times") * F.col("documents")).alias("more_sum")))
    zero = F.lit(0)
    return judged.join(rare, "row", "left").select(
        *(F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", zero)).alias("count_sum"), "groups_sha256")
