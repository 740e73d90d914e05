"""Which columns of a table determine others."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.operators.names import col
from cinesift.session import new_run_dir

#: Rows looked at first; what they contradict need not be tested on the whole table.
SAMPLE = 20_000
#: Sets of columns tested in one pass over the table.
SETS_AT_ONCE = 24
#: Bits of each value's hash that are compared first.
BITS = 4

Sets = dict[tuple[int, ...], set[int]]


def _hold_in_sample(rows: np.ndarray, sets: Sets) -> Sets:
    """What no two sampled rows contradict; ``rows`` has a number for each value."""
    out: Sets = {}
    for some, determined in sets.items():
        group = np.zeros(len(rows), np.int64)
        for c in some:
            group = np.unique(group * (len(rows) + 1) + rows[:, c], return_inverse=True)[1]
        _, first, group = np.unique(group, return_index=True, return_inverse=True)
        left = {c for c in determined if (rows[first[group], c] == rows[:, c]).all()}
        if left:
            out[some] = left
    return out


def _hashes(columns: Iterable[int]) -> list[Column]:
    """128 bits of hash over the values of ``columns``."""
    return [F.xxhash64(*(f"{half}{c}" for c in sorted(columns))) for half in "ab"]


def _per_group(codes: DataFrame, tests: list[tuple[tuple[int, ...], list[Column]]], *found: Column) -> DataFrame:
    """``found`` for each group of rows that are equal in the set of a test; ``which`` is the test's place, ``v0``, ``v1``... its values."""
    entries = [F.struct(F.lit(i).alias("which"), *(h.alias(f"k{j}") for j, h in enumerate(_hashes(some))), *(v.alias(f"v{j}") for j, v in enumerate(values)))
               for i, (some, values) in enumerate(tests)]
    return codes.select(F.inline(F.array(*entries))).groupBy("which", "k0", "k1").agg(*found)


def _not_refuted(codes: DataFrame, sets: Sets) -> Sets:
    """``sets`` without what a few bits of each value's hash refute: all columns' bits fit in a few numbers."""
    out: Sets = {}
    columns = sorted(set().union(*sets.values()))
    spot = {c: divmod(i, 64 // BITS) for i, c in enumerate(columns)}
    packed = [reduce(Column.bitwiseOR, [F.shiftleft(F.col(f"a{c}").bitwiseAND((1 << BITS) - 1), BITS * at) for c, (n, at) in spot.items() if n == number])
              for number in range(1 + max(n for n, _ in spot.values()))]
    groups = _per_group(codes, [(s, packed) for s in sets], *(
        F.bit_and(f"v{n}").bitwiseXOR(F.bit_or(f"v{n}")).alias(f"differ{n}") for n in range(len(packed))))
    listed = list(sets)
    for row in groups.groupBy("which").agg(*(F.bit_or(f"differ{n}").alias(f"differ{n}") for n in range(len(packed)))).collect():
        some = listed[row["which"]]
        left = {c for c in sets[some] if not row[f"differ{spot[c][0]}"] >> BITS * spot[c][1] & (1 << BITS) - 1}
        if left:
            out[some] = left
    return out


def _hold(codes: DataFrame, sets: Sets) -> Sets:
    """What no two rows of the table contradict: within each group of a set's values, a determined column has one value."""
    out: Sets = {}
    if () in sets:
        constant = codes.agg(*((F.min(f"a{c}") == F.max(f"a{c}")) & (F.min(f"b{c}") == F.max(f"b{c}")) for c in sorted(sets[()]))).first()
        if any(constant):
            out[()] = {c for c, one in zip(sorted(sets[()]), constant, strict=True) if one}
    listed = sorted(s for s in sets if s)
    open_ones: list[tuple[tuple[int, ...], list[int]]] = []
    for at in range(0, len(listed), SETS_AT_ONCE):
        open_ones += [(s, sorted(left)) for s, left in _not_refuted(codes, {s: sets[s] for s in listed[at:at + SETS_AT_ONCE]}).items()]
    # All columns that a set may determine are tested as one value, and by halves if that has several.
    one_value = (F.min("v0") == F.max("v0")) & (F.min("v1") == F.max("v1"))
    while open_ones:
        tests, open_ones = open_ones[:SETS_AT_ONCE], open_ones[SETS_AT_ONCE:]
        groups = _per_group(codes, [(s, _hashes(left)) for s, left in tests], one_value.alias("one"))
        for row in groups.groupBy("which").agg(F.bool_and("one").alias("one")).collect():
            some, left = tests[row["which"]]
            if row["one"]:
                out.setdefault(some, set()).update(left)
            elif len(left) > 1:
                open_ones += [(some, left[:len(left) // 2]), (some, left[len(left) // 2:])]
    return out


def column_dependencies(df: DataFrame, most: int = 2, sample: int = SAMPLE) -> DataFrame:
    """``determined, determinants``: the smallest sets of up to ``most`` columns that determine each other column.

    A set determines a column if rows that are equal throughout the set are equal
    in that column too; null equals null.  The empty set (an empty text)
    determines a column that never changes.  ``determinants`` are names in
    alphabetical order, joined by commas.  An empty table gives no rows.

    A few thousand rows rule out most sets.  The rest is tested on the whole
    table, many sets in one pass, each with partial aggregation.
    """
    spark, names = df.sparkSession, df.columns
    values = [(col(c), col(c).isNull()) for c in names]
    folder = new_run_dir(spark, "column-codes")
    (df.select(*(F.xxhash64(*v).alias(f"a{i}") for i, v in enumerate(values)),
               *(F.xxhash64(F.lit(1), *v).alias(f"b{i}") for i, v in enumerate(values))).distinct().write.parquet(folder))
    codes = spark.read.parquet(folder)
    some = codes.select(*(f"a{i}" for i in range(len(names)))).limit(sample).toPandas()
    found: list[tuple[str, str]] = []
    smaller: dict[int, list[set[int]]] = {c: [] for c in range(len(names))}
    if len(some):
        rows = np.stack([np.unique(some[c], return_inverse=True)[1] for c in some], axis=1)
        for size in range(most + 1):
            open_ones = {s: left for s in combinations(range(len(names)), size)
                         if (left := {c for c in range(len(names)) if c not in s and not any(known <= set(s) for known in smaller[c])})}
            held = _hold(codes, _hold_in_sample(rows, open_ones))
            for used, determined in held.items():
                for c in determined:
                    smaller[c].append(set(used))
                    found.append((names[c], ",".join(sorted(names[i] for i in used))))
    return spark.createDataFrame(found, "determined string, determinants string")
