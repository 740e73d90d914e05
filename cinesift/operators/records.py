"""Operators over parsed records ``(pos, rec, kinds)`` (see ``sources.records``).

All of them work inside one record with higher-order functions, so none
shuffles: they scale with the number of records, and a record's cost with its
number of keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def explode_records(parsed: DataFrame) -> DataFrame:
    """Long form: one row per record and key: ``pos, key, value_type, value``."""
    rows = F.transform(F.map_entries("rec"), lambda e: F.struct(
        e["key"].alias("key"), F.col("kinds")[e["key"]].alias("value_type"), e["value"].alias("value")))
    return parsed.select("pos", F.inline(rows))


def column_names(keys: list[str], taken: str = "pos") -> dict[str, str]:
    """A column name for each key, all distinct when case is ignored.

    A key keeps its own spelling unless that, in any case, is taken already;
    then it gets the first free number in brackets.  Keys are named in the order
    given, so the same keys get the same names.
    """
    used, names = {taken.lower()}, {}
    for key in keys:
        name, n = key, 1
        while name.lower() in used:
            n += 1
            name = f"{key} ({n})"
        used.add(name.lower())
        names[key] = name
    return names


def records_to_table(parsed: DataFrame, keys: list[str] | None = None,
                     on_case_clash: str = "keep") -> DataFrame:
    """One column per key seen in any record (or per listed key); absent is null.

    Values are text: strings as themselves, other values as compact JSON.
    Without ``keys`` the distinct keys are found first with one aggregate;
    only that key list reaches the driver.  Keys that differ only in case can
    be kept side by side (``keep``) or rejected (``raise``); kept ones get
    distinct names (see ``column_names``), so that the table can be written.
    Each column's metadata holds its exact ``key``.
    """
    if keys is None:
        keys = sorted(r[0] for r in parsed.select(F.explode(F.map_keys("rec")).alias("k"))
                      .distinct().collect())
    folded: dict[str, str] = {}
    for k in keys:
        other = folded.setdefault(k.lower(), k)
        if other != k and on_case_clash == "raise":
            raise ValueError(f"keys {other!r} and {k!r} differ only in case")
    return parsed.select("pos", *[F.col("rec").getItem(k).alias(name, metadata={"key": k})
                                  for k, name in column_names(keys).items()])


def collect_into_map(rec: Column, keys: list[str]) -> Column:
    """The entries of ``rec`` whose key is listed, or null when there are none."""
    wanted = F.array(*[F.lit(k) for k in keys])
    picked = F.map_filter(rec, lambda k, v: F.array_contains(wanted, k))
    return F.when(F.size(picked) > 0, picked)


def remove_keys(rec: Column, keys: list[str]) -> Column:
    wanted = F.array(*[F.lit(k) for k in keys])
    return F.map_filter(rec, lambda k, v: ~F.array_contains(wanted, k))


def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def first_present(m: str, sources: list[str]) -> Column:
    """Value of the first listed key present in map column ``m`` (even a null
    value); null when none is present.

    Written as one SQL expression: a precedence chain over many keys would
    otherwise cost one Python-to-JVM call per term when the plan is built.
    """
    branches = " ".join(f"WHEN map_contains_key({m}, {sql_string(k)}) THEN {m}[{sql_string(k)}]"
                        for k in sources)
    return F.expr(f"CASE {branches} END")


def first_present_key(m: str, sources: list[str]) -> Column:
    """The first listed key present in map column ``m``; null when none is.

    Looking this key up in several maps of the same record (its texts and its
    value types) tests each source key once instead of once per map.
    """
    branches = " ".join(f"WHEN map_contains_key({m}, {sql_string(k)}) THEN {sql_string(k)}"
                        for k in sources)
    return F.expr(f"CASE {branches} END")


def present_keys(m: str, sources: list[str]) -> Column:
    """The listed keys present in map column ``m``, in the listed order."""
    keys = ", ".join(sql_string(k) for k in sources)
    return F.expr(f"filter(array({keys}), k -> map_contains_key({m}, k))")


def merge_aliases(df: DataFrame, renames: dict[str, list[str]], rec: str = "rec") -> DataFrame:
    """Add one text column per target (name -> source keys, highest precedence
    first): the value of the first source key present, even a null value."""
    return df.withColumns({target: first_present(rec, sources) for target, sources in renames.items()})


def key_case_clashes(parsed: DataFrame) -> DataFrame:
    """Groups of keys in one record equal after lower-casing but spelt apart:
    ``pos, folded, keys`` (spellings sorted by code point)."""
    keys = F.map_keys("rec")
    folded = F.array_distinct(F.transform(keys, lambda k: F.lower(k)))
    groups = F.transform(folded, lambda f: F.struct(
        f.alias("folded"), F.array_sort(F.filter(keys, lambda k: F.lower(k) == f)).alias("keys")))
    return (parsed.select("pos", F.explode(F.filter(groups, lambda g: F.size(g["keys"]) >= 2)).alias("g"))
            .select("pos", F.col("g.folded").alias("folded"), F.col("g.keys").alias("keys")))


def key_census(parsed: DataFrame) -> DataFrame:
    """Records holding each key with each JSON type: ``key, value_type, records``."""
    return (parsed.select(F.explode("kinds").alias("key", "value_type"))
            .groupBy("key", "value_type").agg(F.count(F.lit(1)).alias("records")))


def key_presence(parsed: DataFrame) -> DataFrame:
    """Per key: ``records`` (all parsed records), ``present``, ``non_null`` and
    ``null_count = records - non_null``."""
    entries = F.transform(F.map_entries("rec"), lambda e: F.struct(
        e["key"].alias("key"), e["value"].isNotNull().alias("non_null")))
    return (presence_counts(parsed.select(entries.alias("entries")), "entries", "key")
            .select("key", "records", "present", "non_null",
                    (F.col("records") - F.col("non_null")).alias("null_count")))


def presence_counts(df: DataFrame, entries: str, name: str) -> DataFrame:
    """Counts per name over an array column of ``(<name>, non_null)`` structs:
    ``<name>, records`` (all rows of ``df``), ``present, non_null``.

    Each row adds one entry without a name, which counts the rows in the same
    pass.  The window that spreads this count sees one row per name.
    """
    each_row = F.array(F.struct(F.lit(None).cast("string").alias(name), F.lit(True).alias("non_null")))
    per_name = (df.select(F.inline(F.concat(F.col(entries), each_row)))
                .groupBy(name).agg(F.count(F.lit(1)).alias("present"), F.count_if("non_null").alias("non_null")))
    records = F.max(F.when(F.col(name).isNull(), F.col("present"))).over(Window.partitionBy())
    return (per_name.select(name, records.alias("records"), "present", "non_null")
            .where(F.col(name).isNotNull()))
