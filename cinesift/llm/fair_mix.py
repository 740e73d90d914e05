"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD_PATTERN, free_name, quoted, running_total, stored, with_row_id


def count_words(text: Column) -> Column:
    """Number of words, a null text having none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """One row per source: ``source``, ``source_no``, ``source_size``, ``weight`` and ``target``.

    ``sizes`` has ``source`` and ``size`` per document.  Sources in code-point
    order, null last, take the weights in turn.  Together the targets are the
    size of all sources; none exceeds ``most`` times its source's size, and what
    it can't use goes to the others by weight.  That is the point in time at
    which sources served at a steady rate each, until they run out, have handed
    out the whole total.
    """
    in_turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_end = Window.orderBy("runs_out", "source_no")
    ended = by_end.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    zero = F.lit(0.0)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(by_name) - 1).withColumn("weight", in_turn.cast("double"))
            .withColumn("runs_out", F.col("source_size") * most / F.col("weight"))
            # If the end comes while this source is the next to run out: those before it are used up, the rest share.
            .withColumn("used_up", F.coalesce(F.sum(F.col("source_size") * most).over(ended), F.lit(0)))
            .withColumn("rate", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ended), zero))
            .withColumn("end", (F.sum("source_size").over(everything) - F.col("used_up")) / F.col("rate"))
            .withColumn("end", F.min(F.when(F.col("end") <= F.col("runs_out"), F.struct("runs_out", "source_no", "end")))
                        .over(everything)["end"])
            .withColumn("target", F.least(F.col("source_size") * F.lit(float(most)), F.col("weight") * F.col("end")))
            .select("source", "source_no", "source_size", "weight", F.coalesce("target", zero).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, source: str = "source",
                text: str = "text", key: str = "doc_id", seed: int = 0, keep: list[str] | None = None) -> DataFrame:
    """How often the mix takes each document: ``key``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Columns named in ``keep`` follow.  Sizes count words.  Each source's documents queue in a shuffled order that
    ``seed`` fixes, up to ``most`` times over.  A copy's virtual finish time is
    the words its source has sent by then over the source's weight.  All copies
    are sorted by that time over the whole cluster and taken until their words
    reach the total of the table.  A source's words thus come within one
    document's size of its target.  Null texts have size 0 and are taken 0 times
    like empty ones; a null source is a source.  Repeated rows queue one by one.
    """
    chosen = docs.select(F.col(quoted(key)).alias("key"), F.col(quoted(source)).alias("source"), count_words(F.col(quoted(text))).alias("size"),
                         F.xxhash64(F.lit(seed), F.col(quoted(key)), F.col(quoted(text))).alias("shuffled"),
                         *(F.col(quoted(c)).alias(f"keep_{c}") for c in keep or []))
    sizes = stored(chosen, "document-sizes")
    sources = stored(source_targets(sizes, weights, most), "source-targets")
    same = F.col("d.source").eqNullSafe(F.col("s.source"))
    numbered = sizes.alias("d").join(sources.alias("s"), same).select(
        "d.*", *(f"s.{c}" for c in sources.columns if c != "source"))
    queued = running_total(numbered, ["source_no", "shuffled", "key"], "size", "sent")
    first = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    before = sources.select("source_no", F.coalesce(F.sum("source_size").over(first), F.lit(0)).alias("before"))
    queued = queued.join(before, "source_no").withColumn("sent", F.col("sent") - F.col("before")).drop("before")

    rounds = F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("round")
    copies = (queued.where("size > 0").select("key", "source_no", "shuffled", "size", "sent", "weight", "source_size", rounds)
              .select("key", "source_no", "shuffled", "sent", "size", "round",
                      ((F.col("round") * F.col("source_size") + F.col("sent")) / F.col("weight")).alias("finish")))
    served = running_total(copies, ["finish", "source_no", "sent"], "size", "served")
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    taken = served.where(F.col("served") <= budget).groupBy("source_no", "sent").agg(F.count("*").alias("copies"))
    # A document with words is told by its source and the words sent up to its end.
    out = queued.join(taken,
                      (queued.source_no == taken.source_no) & (queued.sent == taken.sent) & (queued["size"] > 0), "left")
    return out.select(F.col("key").alias(key), queued.source.alias(source), "size", "source_size", "target",
                      F.coalesce("copies", F.lit(0)).alias("copies"),
                      *(F.col(f"keep_{c}").alias(c) for c in keep or []))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, source: str = "source",
                    text: str = "text", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """The documents of the mix with all their columns, each as often as ``mix_sources`` takes it.

    Every row has its own number of copies, also where rows repeat.
    """
    row, mark = free_name(docs, "row"), free_name(docs, "copy_no")
    numbered = with_row_id(docs, row)
    mix = mix_sources(numbered, weights, most, source, text, key, seed, keep=[row]).where("copies > 0")
    return (numbered.join(mix.select(F.col(row), F.col("copies").alias(mark)), row)
            .withColumn(mark, F.explode(F.sequence(F.lit(1), F.col(mark).cast("int")))).select(*map(quoted, docs.columns)))
