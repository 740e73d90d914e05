"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared folder and read it back.

    What is computed later starts from these files, so the loss of an executor
    repeats none of the work before them, and Spark knows the table's true size
    when it picks a join.
    """
    folder = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_row_id(docs: DataFrame, name: str) -> DataFrame:
    """Add ``name``, which tells every row of ``docs`` from all others and is the same in every pass.

    For a table read straight from files it is the row's place there, whatever
    the number of executors makes of the files' splits.  Any other table is
    stored with its rows numbered.
    """
    if docs._jdf.queryExecution().analyzed().getClass().getSimpleName() == "LogicalRelation" and "_metadata" not in docs.columns:
        try:
            return docs.withColumn(name, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")))
        except AnalysisException:  # a source that doesn't number its rows
            pass
    return stored(docs.withColumn(name, F.struct(F.lit(0).cast("bigint").alias("file"), F.monotonically_increasing_id().alias("at"))), "numbered-rows")


def hash_sample(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """About ``rows`` rows of ``df``, and never more than twice as many: those whose hash of ``by`` falls in a range.

    The same rows are drawn in every run, and tasks send no others to the driver.
    """
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(*by), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * rows)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def quoted(name: str) -> str:
    """A column name as Spark's functions take it, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def in_slices(values: pa.Array, size: int = 4_000_000) -> Iterator[pa.Array]:
    """Consecutive slices of texts or binaries of about ``size`` bytes; a longer value is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at, before = 0, 0
    while at < len(values):
        stop = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield values[at:stop]
        at, before = stop, int(ends[stop - 1])


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs of anything but ASCII white space."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def running_total(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including this one.

    Rows are sorted over the whole cluster by ``order`` (range partitions), each
    range is summed on its own, and a range's rows add the totals of the ranges
    before it.  No task sees more than one range, whatever a key's share of the
    rows is, as long as ``order`` tells its rows apart.  Rows that tie in every
    ``order`` column follow each other in any order.
    """
    part, row, before = (free_name(df, c) for c in ("range_no", "range_row", "range_before"))
    ranges = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumns({part: F.spark_partition_id(), row: F.monotonically_increasing_id()}),
                    "running-total")
    totals = ranges.groupBy(part).agg(F.sum(value).alias(before))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(part, F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    so_far = Window.partitionBy(part).orderBy(row).rowsBetween(Window.unboundedPreceding, 0)
    return (ranges.withColumn(name, F.sum(value).over(so_far)).join(starts, part)
            .withColumn(name, F.col(name) + F.col(before)).drop(part, row, before))
