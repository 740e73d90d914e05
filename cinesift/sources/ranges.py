"""Read one large file with many tasks though its records may hold line breaks and separators.

Whether a byte lies within quotes, and how deep in brackets, depends on all bytes
before it.  So a first pass counts quotes and brackets in every byte range, for
both cases: the range starts within quotes or outside.  Running sums over the
ranges then tell each one how it really starts, and a second pass cuts records
where they end.  A range reads the records that start in it, the last one to its
end in the next range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUOTE, BACKSLASH = b'"\\'
OUT = "file string, at bigint, item bigint, record string"


@dataclass(frozen=True)
class Layout:
    """Records end at ``separator``, outside quotes and within ``depth`` brackets."""

    separator: int
    depth: int
    escapes: bool  # a backslash makes the next character an ordinary one


JSON_ARRAY = Layout(ord(","), 1, True)
CSV = Layout(ord("\n"), 0, False)


def open_file(path: str) -> pa.NativeFile:
    """A file of Spark's path or URI, opened at random access."""
    scheme, colon, rest = path.partition(":")
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    uri = f"{scheme}://{quote(rest if scheme != 'file' else '/' + rest.lstrip('/'))}" if scheme == "file" else f"{scheme}{colon}{rest}"
    where, at = fs.FileSystem.from_uri(uri)
    return where.open_input_file(at)


def outside_quotes(data: np.ndarray, layout: Layout, escaped: bool = False) -> tuple[np.ndarray, int]:
    """For each byte, whether an even number of quotes stands before it; and the number of all quotes."""
    quotes = data == QUOTE
    if layout.escapes and (data == BACKSLASH).any():
        for at in np.flatnonzero(quotes[1:] & (data[:-1] == BACKSLASH)) + 1:
            first = at
            while first and data[first - 1] == BACKSLASH:
                first -= 1
            if (at - first + (escaped and first == 0)) % 2:
                quotes[at] = False
    if escaped and len(data):
        quotes[0] = False
    return np.bitwise_xor.accumulate(quotes) ^ True, int(quotes.sum())


def escaped_at(file: pa.NativeFile, start: int) -> bool:
    """Whether an odd number of backslashes stands right before a byte."""
    n, at = 0, start
    while at:
        before = file.read_at(min(at, 4096), max(0, at - 4096))
        run = len(before) - len(before.rstrip(b"\\"))
        n, at = n + run, at - len(before)
        if run < len(before):
            break
    return n % 2 == 1


def record_bounds(data: np.ndarray, layout: Layout, inside: bool, depth: int, escaped: bool = False) -> np.ndarray:
    """Places where a record ends or the first one starts: separators, and the brackets around all records.

    Raises ValueError for what stands outside those brackets.
    """
    outside = outside_quotes(data, layout, escaped)[0] ^ inside
    if not layout.depth:
        return np.flatnonzero(outside & (data == layout.separator))
    opens, closes = (np.isin(data, np.frombuffer(signs, np.uint8)) for signs in (b"[{", b"]}"))
    at = np.flatnonzero(outside & (opens | closes | (data == layout.separator)))
    step = opens[at].astype(np.int8) - closes[at].astype(np.int8)
    after = depth + np.cumsum(step, dtype=np.int64)
    found = at[(after == layout.depth) & (step >= 0) | (after == 0)]
    # Only white space may stand before the first bracket and after the last.
    zero = np.flatnonzero(after == 0)
    gaps = [(at[i] + 1, at[i + 1] if i + 1 < len(at) else len(data)) for i in zero]
    if depth == 0:
        gaps.append((0, at[0] if len(at) else len(data)))
    first = at[(after == layout.depth) & (step == 1)]
    if (after < 0).any() or (step[zero] == 0).any() or (data[first] != ord("[")).any() or any(data[a:b].tobytes().strip() for a, b in gaps) or (after[1:][after[:-1] == 0] > 0).any():
        raise ValueError("not a JSON array")
    return found


def _tally(layout: Layout):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    data = np.frombuffer(file.read_at(row["stop"] - row["start"], row["start"]), np.uint8)
                    outside, quotes = outside_quotes(data, layout, layout.escapes and escaped_at(file, row["start"]))
                steps = np.isin(data, np.frombuffer(b"[{", np.uint8)).astype(np.int8) - np.isin(data, np.frombuffer(b"]}", np.uint8))
                yield pa.RecordBatch.from_pylist([{**row, "filled": bool(data.tobytes().strip()), "quotes": quotes, "if_outside": int(steps[outside].sum()), "if_inside": int(steps[~outside].sum())}])
    return count


def _cut(layout: Layout, longest: int, count_only: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    found = records(file, row)
                if count_only:
                    yield pa.RecordBatch.from_pylist([{**row, "records": len(found)}])
                    continue
                for i in range(0, len(found), 10_000):
                    some = found[i:i + 10_000]
                    yield pa.record_batch([pa.array([row["path"]] * len(some)), pa.array([at for at, _ in some], pa.int64()),
                                           pa.array(range(row["first"] + i, row["first"] + i + len(some)), pa.int64()),
                                           pa.array([text.decode("utf-8", "replace") for _, text in some])], ["file", "at", "item", "record"])

    def records(file: pa.NativeFile, row: dict) -> list[tuple[int, bytes]]:
        start, stop, size = row["start"], row["stop"], row["size"]
        raw = file.read_at(stop - start, start)
        escaped = layout.escapes and escaped_at(file, start)
        try:
            bounds = record_bounds(np.frombuffer(raw, np.uint8), layout, row["inside"], row["depth"], escaped)
        except ValueError as error:
            raise ValueError(f"{row['path']}: {error}") from None
        starts, ends = (bounds + 1).tolist(), bounds.tolist()
        if layout.depth or start:
            ends = ends[1:]  # what stands before the first place started in another range, or is no record
        else:
            starts = [0, *starts]
        if layout.depth and stop == size:
            starts = starts[:-1]  # nothing starts after the last bracket
        texts = [raw[a:b] for a, b in zip(starts, ends)]
        if len(starts) > len(ends):  # the last one goes on behind this range
            texts.append(rest_of(file, raw[starts[-1]:], stop, size))
        found = [(start + a, text.strip() if layout.depth else text.removesuffix(b"\r")) for a, text in zip(starts, texts, strict=True)]
        return [(at, text) for at, text in found if text]

    def rest_of(file: pa.NativeFile, text: bytes, stop: int, size: int) -> bytes:
        step = 1 << 16
        while True:
            bounds = record_bounds(np.frombuffer(text, np.uint8), layout, False, layout.depth)
            if len(bounds) or stop >= size:
                return text[:bounds[0]] if len(bounds) else text
            if len(text) > longest:
                raise ValueError(f"a record has more than {longest} bytes")
            more = file.read_at(min(step, size - stop), stop)
            text, stop, step = text + more, stop + len(more), step * 2

    return cut


def scan_ranges(spark: SparkSession, path: str, layout: Layout, range_bytes: int = 32 << 20, longest: int = 1 << 30) -> DataFrame:
    """``file, at, item, record``: the text of every record in the files at ``path``.

    ``at`` is the byte at which it starts and ``item`` its number in the file, from 0.  A JSON-array file that is cut off, or
    holds anything but one array, fails the job; a file of 0 bytes has no records.
    Empty records are left out.
    """
    files = spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("size"))
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint")))
    ranges = files.select("path", "size", starts.alias("start")).withColumn("stop", F.least("size", F.col("start") + range_bytes))
    total = max(1, ranges.count())
    counted = ranges.repartition(total, "path", "start").mapInArrow(
        _tally(layout), "path string, size bigint, start bigint, stop bigint, filled boolean, quotes bigint, if_outside bigint, if_inside bigint")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    inside = F.coalesce(F.sum("quotes").over(before), zero) % 2 == 1
    grows = F.when(F.col("inside"), F.col("if_inside")).otherwise(F.col("if_outside"))
    placed = (counted.withColumn("inside", inside).withColumn("grows", grows)
              .withColumn("depth", F.coalesce(F.sum("grows").over(before), zero)))
    if layout.depth:
        ends_well = ((F.col("depth") + F.col("grows") == 0) & ((F.col("quotes") + F.col("inside").cast("int")) % 2 == 0)
                     & F.max("filled").over(Window.partitionBy("path")))
        fail = F.raise_error(F.concat(F.lit("not a complete JSON array: "), F.col("path"))).cast("bigint")
        placed = placed.withColumn("depth", F.when((F.col("stop") < F.col("size")) | ends_well, F.col("depth")).otherwise(fail))
    # A third pass over the bytes, so that records are numbered without moving them.
    columns = "path string, size bigint, start bigint, stop bigint, inside boolean, depth bigint"
    numbered = (placed.select("path", "size", "start", "stop", "inside", "depth").repartition(total, "path", "start")
                .mapInArrow(_cut(layout, longest, True), f"{columns}, records bigint")
                .withColumn("first", F.coalesce(F.sum("records").over(before), zero)))
    return numbered.repartition(total, "path", "start").mapInArrow(_cut(layout, longest, False), OUT)
