"""Near-duplicate texts by an exact grouped prefix join on word shingles.

Two sets whose Jaccard similarity reaches the threshold must share a shingle
among the first few of each, in any order common to all sets.  Shingles are
ordered from rare to frequent, so that these prefixes meet where texts are
really alike and not at phrases that everybody uses.  Documents with the same
set are one, and sets with the same prefix and size form one group; only groups
whose prefixes meet are expanded and compared in full.

Components need no more links than hold them together.  So each shingle's sets
are compared with one hub first, a set of the group with the fewest rarer
shingles.  While what is then still apart would make many pairs, each shingle
gets another hub; the rest is compared pair by pair.  A page with a hundred
thousand variants so needs a few comparisons a variant, not one for each two.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import free_name, quoted, stored, with_row_id
from .components import components
from .shingles import common_shingles, shingle_sets

#: Cells that count shingles to tell frequent from rare, and cells per row of the table of counts.
CELLS, CELLS_A_ROW = 1 << 22, 1 << 14
#: Groups of a frequent shingle that share one hub.
MOST_PER_HUB = 100_000
#: Pairs for each entry of the shingles' lists up to which sets still apart are compared pair by pair.
PAIRS_AN_ENTRY = 8
#: Low bits of a token that say into how many parts its groups are dealt, as a power of two.
PART_BITS = 6


def shingle_levels(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How frequent the shingles in each cell are over all documents, as 4 times the binary logarithm of their number.

    Every task adds up its documents' counts, and the driver gets CELLS bytes.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CELLS, np.uint32)
        for batch in batches:
            held, n = [], 0
            for found in shingle_sets(batch["text"], size):
                held.append((found >> np.uint64(42)).astype(np.int32))
                n += len(held[-1])
                if n > CELLS:
                    total += np.bincount(np.concatenate(held), minlength=CELLS).astype(np.uint32)
                    held, n = [], 0
            if n:
                total += np.bincount(np.concatenate(held), minlength=CELLS).astype(np.uint32)
        rows = total.reshape(-1, CELLS_A_ROW)
        some = np.flatnonzero(rows.any(1))
        yield pd.DataFrame({"row": some, "counts": [rows[i].tobytes() for i in some]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(batch["row"], batch["counts"], strict=True):
                total[row] = total.get(row, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        yield pd.DataFrame({"row": list(total), "levels": [(4 * np.log2(1 + c)).astype(np.uint8).tobytes() for c in total.values()]})

    levels = np.zeros((CELLS // CELLS_A_ROW, CELLS_A_ROW), np.uint8)
    counted = docs.select(F.col(quoted(text)).alias("text")).mapInPandas(count, "row bigint, counts binary")
    for r in counted.repartition("row").mapInPandas(add, "row bigint, levels binary").collect():
        levels[r.row] = np.frombuffer(r.levels, np.uint8)
    return levels.ravel()


def _enough(a: Column | tuple, b: Column | tuple, percent: int) -> Column:
    """Whether two groups can be alike if the shingle they meet at is the first that they share.

    ``a`` and ``b`` are (size, place of the shingle): no more than what comes
    from there on is common to both.
    """
    (na, pa), (nb, pb) = a, b
    return (100 + percent) * F.least(na - pa, nb - pb) >= percent * (na + nb)


def _unordered(pairs: DataFrame) -> DataFrame:
    """Pairs of sets (``a``, ``b``), each once and with the smaller one first."""
    return pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _link_the_rest(apart: DataFrame, links: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``links`` and those that it lacks to make the components whole.

    ``apart`` lists for each shingle (``token``) the sets that have it among
    their first, with their ``group``, size ``n``, the shingle's place ``at`` and
    the set's ``component`` so far.
    """
    turn, found = 0, True
    while True:
        held = apart.groupBy("token", "component").agg(F.count("*").alias("k"))
        mixed = held.groupBy("token").agg(F.sum("k").cast("double").alias("k"), F.sum(F.col("k").cast("double") * F.col("k")).alias("own")).where("k * k > own")
        apart = stored(apart.join(mixed.select("token"), "token", "left_semi"), "sets-apart")
        size_of = mixed.agg(F.sum("k").alias("entries"), F.sum((F.col("k") * F.col("k") - F.col("own")) / 2).alias("pairs")).first()
        if not size_of.entries:
            return links
        if not found or size_of.pairs <= PAIRS_AN_ENTRY * size_of.entries:
            break
        turn += 1
        hubs = apart.groupBy("token").agg(F.min_by(F.struct("set", "component", "n", "at"), F.xxhash64(F.lit(turn), "set")).alias("hub"))
        near = apart.join(hubs, "token").where((F.col("component") != F.col("hub.component")) & _enough(
            (F.col("n"), F.col("at")), (F.col("hub.n"), F.col("hub.at")), percent))
        more = _compare(_unordered(near.select(F.col("hub.set").alias("a"), F.col("set").alias("b"))), texts, size, percent)
        found = not more.isEmpty()
        if found:
            links = links.union(more)
            apart = apart.drop("component").join(stored(components(links), "components"), F.col("set") == F.col("node"), "left").select(
                "token", "set", "group", "n", "at", F.coalesce("component", "set").alias("component"))
    a, b = apart.alias("a"), apart.alias("b")
    # Sets of one group meet at all of their first shingles; one of these is enough.
    rest = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.set") < F.col("b.set")) & (F.col("a.component") != F.col("b.component"))
                  & ((F.col("a.group") != F.col("b.group")) | (F.col("a.at") == 0))
                  & _enough((F.col("a.n"), F.col("a.at")), (F.col("b.n"), F.col("b.at")), percent))
    return links.union(_compare(_unordered(rest.select(F.col("a.set").alias("a"), F.col("b.set").alias("b"))), texts, size, percent))


def _compare(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Keep the pairs of sets (``a``, ``b``) whose texts are alike."""
    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        new = a != a.shift()  # pairs of one set often follow each other
        out, lefts, left = [], shingle_sets(a[new], size), np.empty(0, np.uint64)
        for other, right in zip(new, shingle_sets(b, size), strict=True):
            if other:
                left = next(lefts)
            both = common_shingles(left, right)
            out.append(100 * both >= percent * (len(left) + len(right) - both))
        return pd.Series(out, dtype="bool")

    sides = [texts.select(F.col("set").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"]
    return stored(pairs.join(sides[1], "b").join(sides[0], "a").where(alike("text_a", "text_b")).select("a", "b"), "alike")


def near_components(docs: DataFrame, key: str, text: str, size: int, percent: int, keep: list[str]) -> DataFrame:
    """``key``, ``n`` (shingles), ``component`` (null without a shingle) and the columns ``keep`` of every row of ``docs``."""
    spark = docs.sparkSession
    levels = spark.sparkContext.broadcast(shingle_levels(docs, text, size))

    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        frequent = levels.value
        for batch in batches:
            rows = []
            for found in shingle_sets(batch, size):
                n = len(found)
                level = frequent[found >> np.uint64(42)]
                first = found[np.argsort(level, kind="stable")[:n - -(-n * percent // 100) + 1]] if n else found
                parts = np.maximum(0, np.ceil(frequent[first >> np.uint64(42)] / 4 - np.log2(MOST_PER_HUB)))
                tokens = (first >> np.uint64(PART_BITS) << np.uint64(PART_BITS)) | parts.astype(np.uint64)
                rows.append((n, blake2b(found.tobytes(), digest_size=16).digest() if n else None, tokens.astype("<i8", casting="unsafe")))
            yield pd.DataFrame(rows, columns=["n", "set", "prefix"]).astype({"n": "int32"})

    made = F.pandas_udf(sketch, "n int, set binary, prefix array<bigint>")(F.col(quoted(text)))
    rows = stored(docs.select(F.col(quoted(key)).alias("key"), F.xxhash64(quoted(text)).alias("text_hash"), made.alias("s"),
                              *(F.col(quoted(c)).alias(f"keep_{c}") for c in keep))
                  .select("key", "text_hash", "s.*", *(f"keep_{c}" for c in keep)).withColumn("group", F.xxhash64("n", "prefix")), "shingle-sets")
    sets = stored(rows.where("n > 0").groupBy("set", "group").agg(F.min(F.struct("text_hash", "key")).alias("one"), F.count("*").alias("rows")),
                  "distinct-sets")

    # Each shingle's groups, dealt into parts if there are many, and the hub of each part.  A group's lead is one of its sets.
    entries = (rows.where("n > 0").groupBy("group", "n").agg(
        F.any_value("prefix").alias("prefix"), F.min("set").alias("lead"), (F.min("set") != F.max("set")).alias("several"))
               .select("group", "n", "lead", "several", F.posexplode("prefix").alias("at", "token")))
    part_bits = F.col("token").bitwiseAND((1 << PART_BITS) - 1)
    part = F.pmod(F.xxhash64("group"), F.pow(F.lit(2), part_bits).cast("bigint"))
    listed = Window.partitionBy("token", "part")
    by_place = listed.orderBy("at", "group")
    met = stored(entries.withColumn("part", part)
                 .withColumns({"in_list": F.count("*").over(listed), "hub": F.first(F.struct("group", "n", "at", "lead")).over(by_place),
                               "unsettled": F.max("several").over(listed)})
                 .where((F.col("in_list") > 1) | (part_bits > 0) | F.col("several")), "meeting-prefixes")
    near_hub = met.where((F.col("group") != F.col("hub.group")) & _enough(
        (F.col("n"), F.col("at")), (F.col("hub.n"), F.col("hub.at")), percent)).select(F.col("hub.lead").alias("a"), "group")
    near_lead = met.where(F.col("several") & (F.col("at") == 0)).select(F.col("lead").alias("a"), "group")

    # The texts of all sets that may be compared, each once.
    wanted = sets.join(met.select("group").distinct(), "group", "left_semi")
    wanted = wanted.select("set", F.col("one.text_hash").alias("text_hash"), F.col("one.key").alias("key"))
    bare = docs.select(F.col(quoted(key)).alias("own_key"), F.col(quoted(text)).alias("text"), F.xxhash64(quoted(text)).alias("own_hash"))
    texts = stored(bare.join(wanted, (F.col("own_hash") == F.col("text_hash")) & F.col("own_key").eqNullSafe(F.col("key")))
                   .select("set", "text").dropDuplicates(["set"]), "texts-to-compare")

    first = near_hub.union(near_lead).distinct().join(sets.select("group", F.col("set").alias("b")), "group")
    links = _compare(_unordered(first.select("a", "b")), texts, size, percent)
    joined = stored(components(links), "components")

    # Shingles with pairs that no hub or lead has settled.
    placed = (met.where((F.col("in_list") > 2) | (part_bits > 0) | F.col("unsettled")).select("token", "group", "n", "at")
              .join(sets.select("group", "set"), "group").join(joined, F.col("set") == F.col("node"), "left")
              .select("token", "set", "group", "n", "at", F.coalesce("component", "set").alias("component")))
    whole = components(_link_the_rest(stored(placed, "placed-sets"), links, texts, size, percent))

    return stored(rows.join(whole, F.col("set") == F.col("node"), "left").select(
        "key", "n", F.coalesce("component", "set").alias("component"), *(F.col(f"keep_{c}").alias(c) for c in keep)), "set-components")


def find_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Rows are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` hundredths or more, and ``component_id`` is the
    smallest key that links lead to.  Null and empty texts have no shingle and
    are linked with nothing.  Rows with equal texts are linked whatever their
    keys; a null key is never the smallest.  No pair of texts is left out,
    however frequent its shingles are.
    """
    rows = near_components(docs, key, text, size, percent, [])
    smallest = stored(rows.where("component is not null").groupBy("component").agg(F.min("key").alias("smallest")), "smallest-keys")
    return rows.join(smallest, "component", "left").select(
        F.col("key").alias(key), F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("smallest", "key").alias("component_id"))


def keep_one_each(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest key, of rows that tie any one.

    Rows without a word stay.
    """
    row = free_name(docs, "row")
    numbered = with_row_id(docs, row)
    found = near_components(numbered, key, text, size, percent, [row]).where("component is not null")
    first = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", row))[row]
    best = stored(found.groupBy("component").agg(first.alias("best")), "kept-near-copies")
    dropped = stored(found.join(best, "component").where(F.col(row) != F.col("best")).select(row), "dropped-near-copies")
    return numbered.join(dropped, row, "left_anti").select(*map(quoted, docs.columns))
