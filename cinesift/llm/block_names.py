"""Exact duplicate detection by deterministic block naming.

Texts are cut into blocks of fixed size, and every distinct block gets an
integer name: its bucket, and its place among the bucket's sorted blocks.  Two
names side by side are a pair, pairs are named in the same way, and so on until
one name is left for each document.  Names are equal exactly when the texts are
equal, whatever the hash function that deals blocks to buckets does.  Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import free_name, lower_ascii, quoted, stored, with_row_id

#: Bits of a name that hold the bucket; the other 63 - BUCKET_BITS hold the place in it.
BUCKET_BITS = 56


def _named(items: DataFrame, bucket_bits: int, source: DataFrame | None = None) -> DataFrame:
    """Replace ``item`` by its integer ``name``.

    ``source`` is ``items`` or a cheaper table with the same items.  A bucket's
    distinct items are gathered with partial aggregation, so a common item
    sends one row per task.  Buckets hold one item but for rare hash collisions;
    only those are looked up.
    """
    place_bits = 63 - bucket_bits
    bucket = F.shiftrightunsigned(F.xxhash64("item"), 64 - bucket_bits)
    crowded = stored((source if source is not None else items).groupBy(bucket.alias("bucket"))
                     .agg(F.sort_array(F.collect_set("item")).alias("members")).where(F.size("members") > 1),
                     "crowded-buckets")
    place = F.coalesce(F.array_position("members", F.col("item")) - 1, F.lit(0))
    checked = F.when(place < (1 << place_bits), place).otherwise(
        F.raise_error(F.lit("too many blocks in one bucket; use more bucket bits")).cast("bigint"))
    return (items.withColumn("bucket", bucket).join(crowded, "bucket", "left")
            .withColumn("name", F.shiftleft("bucket", place_bits) + checked).drop("bucket", "members", "item"))


def text_names(texts: DataFrame, block_chars: int = 4096, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Identity of every text: columns ``row``, ``level`` and ``name``.

    ``texts`` has ``row``, unique, and ``text``, not null.  Two rows get the
    same level and name exactly when their texts are equal.
    """
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    cut = texts.select("row", F.posexplode(F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(blocks)).alias("at", "item"),
                       F.greatest(F.ceil(F.char_length("text") / block_chars), F.lit(1)).alias("n"))
    names = stored(_named(cut, bucket_bits, cut.select("item")), "block-names")
    done, level = names.where("n = 1").select("row", F.lit(0).alias("level"), "name"), 0
    while not (names := names.where("n > 1")).isEmpty():
        level += 1
        left, right = (F.max(F.when(F.col("at") % 2 == side, F.col("name"))) for side in (0, 1))
        pairs = (names.groupBy("row", F.floor(F.col("at") / 2).alias("at"), F.ceil(F.col("n") / 2).alias("n"))
                 .agg(F.struct(left.alias("left"), right.alias("right")).alias("item")))
        names = stored(_named(pairs, bucket_bits), "pair-names")
        done = done.unionByName(names.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
    return done


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", normal: Column | None = None,
                block_chars: int = 4096, bucket_bits: int = BUCKET_BITS, row: str | None = None) -> DataFrame:
    """Groups of equal texts, a row per row of ``docs``: ``row``, ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are compared after ``normal``, by default with A-Z in lower case and
    null as empty.  The row with the largest key stays (a null key is the
    smallest), of rows that tie the one that comes first in its file.  ``row`` is the
    identity that ``with_row_id`` gives, or the column ``row`` of ``docs`` if it is named: it
    doesn't change when executors come or go.
    """
    normal = lower_ascii(F.coalesce(F.col(quoted(text)), F.lit(""))) if normal is None else normal
    docs, row = (docs, row) if row else (with_row_id(docs, name := free_name(docs, "row")), name)
    texts = docs.select(F.col(row).alias("row"), F.col(quoted(key)).alias("key"), normal.alias("text"))
    keys = stored(texts.select("row", "key", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")), "text-keys")
    rows = stored(text_names(texts.select("row", "text"), block_chars, bucket_bits).join(keys, "row"), "text-names")
    best = F.max(F.struct("key", (-F.col("row.at")).alias("first"), "row"))
    # Stored, so that the join can split a group that holds many rows.
    groups = stored(rows.groupBy("level", "name").agg(best.alias("best"), F.count("*").alias("group_size")), "copy-groups")
    return rows.join(groups, ["level", "name"]).select(
        "row", F.col("key").alias(key), F.col("best.key").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the rows that ``find_copies`` doesn't keep; takes its options."""
    row = free_name(docs, "row")
    numbered = with_row_id(docs, row)
    dropped = stored(find_copies(numbered, key, text, row=row, **options).where("not kept").select(F.col("row").alias(row)), "dropped-copies")
    return numbered.join(dropped, row, "left_anti").drop(row)
