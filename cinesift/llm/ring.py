"""Sharding by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import free_name, quoted, running_total


def ring_points(shards: int, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the virtual nodes around the ring, ascending, and the shard of each.

    A node's position depends on its shard and number alone, so the nodes of
    other shards stay where they are when a shard is added.
    """
    shard = np.tile(np.arange(shards), nodes)
    at = np.array([int.from_bytes(blake2b(b"%d/%d" % (s, n // shards), digest_size=8).digest(), "big", signed=True)
                   for n, s in enumerate(shard)], np.int64)
    order = np.argsort(at, kind="stable")
    return at[order], shard[order]


def fill_clockwise(keys: Iterable[int], shard_of: np.ndarray, room: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Place the keys of each arc; return runs (first rank on the ring, keys, shard, first slot).

    ``keys`` counts the keys before each virtual node.  Each node takes what its
    shard has room for; what is left goes on to the next node, round by round,
    until nothing is left.
    """
    room, used = room.copy(), np.zeros(len(room), np.int64)
    waiting: dict[int, list[tuple[int, int]]] = {}
    rank = 0
    for node, n in enumerate(keys):
        if n:
            waiting[node] = [(rank, n)]
        rank += n
    runs = []
    while waiting:
        moved: dict[int, list[tuple[int, int]]] = {}
        for node in sorted(waiting):
            shard = int(shard_of[node])
            for first, n in waiting[node]:
                take = min(n, int(room[shard]))
                if take:
                    runs.append((first, take, shard, int(used[shard])))
                    room[shard] -= take
                    used[shard] += take
                if take < n:
                    moved.setdefault((node + 1) % len(shard_of), []).append((first + take, n - take))
        waiting = moved
    return sorted(runs)


def assign_shards(docs: DataFrame, key: list[str], shards: int, slack: float = 0.0, nodes: int = 64) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 within a shard) to every row.

    Rows stand on a ring by the hash of ``key``, in ring order, and belong to
    the next virtual node clockwise.  A full shard's rows continue clockwise.
    With ``slack`` 0 the shards' row counts are at most one apart; with 0.1 a
    shard takes up to a tenth more than its share, and fewer rows move when a
    shard is added.  Rows with equal keys, nulls included, are told apart by the
    other columns only for balance.  The driver sees one count per virtual
    node.  Existing columns ``shard`` and ``slot`` are replaced.
    """
    points, shard_of = ring_points(shards, nodes)
    rest = [quoted(c) for c, kind in docs.dtypes if c not in key and c not in ("shard", "slot") and "map" not in kind]
    at, tie, one, rank_, placing = (free_name(docs, c) for c in ("ring_at", "ring_tie", "ring_one", "ring_rank", "ring_place"))
    placed = docs.drop("shard", "slot").withColumns({
        at: F.xxhash64(*map(quoted, key)), tie: F.xxhash64(*(rest or map(quoted, key))), one: F.lit(1).cast("bigint")})
    placed = running_total(placed, [at, tie], one, rank_)

    @F.pandas_udf("int")
    def node_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(points, place.to_numpy()) % len(points))

    # Rows after the last node belong to the first one but come last in rank: they count as a stretch of their own.
    stretch = F.when(F.col(at) > F.lit(int(points[-1])), len(points)).otherwise(node_of(at))
    counts = np.zeros(len(points) + 1, np.int64)
    for node, n in placed.groupBy(stretch.alias("node")).count().collect():
        counts[node] = n
    total = int(counts.sum())
    base, extra = divmod(total, shards)
    room = np.full(shards, base) + (np.arange(shards) < extra)
    if slack:
        room = np.maximum(room, int(np.ceil(total / shards * (1 + slack))))
    runs = fill_clockwise(counts, np.append(shard_of, shard_of[0]), room)
    first, size, shard, slot = (np.array(x, np.int64) for x in (zip(*runs, strict=True) if runs else ((), (), (), ())))

    @F.pandas_udf("shard int, slot bigint")
    def place(rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(first, rank.to_numpy() - 1, "right") - 1
        return pd.DataFrame({"shard": shard[run], "slot": slot[run] + rank.to_numpy() - 1 - first[run]})

    return (placed.withColumn(placing, place(rank_))
            .select(*(quoted(c) for c in docs.columns if c not in ("shard", "slot")), f"{placing}.shard", f"{placing}.slot"))
