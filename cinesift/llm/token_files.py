"""Token ids in Arrow files: equal-length sequences that are read without copying.

A file is a run of record batches with two fixed-size-list columns, ``ids`` and
``mask``, and a footer that says where each batch lies.  Every sequence has the
same length and every batch but the last the same number of sequences, so
sequence ``k`` of a memory-mapped file lies at a known place, and its ids are
a numpy view of the file.  ``mask`` takes one bit a token: true for tokens and
false for the padding at the end of a file.  Beside each file lies its document table, with
the documents' ids and lengths in file order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import new_run_dir
from .common import in_slices, quoted, stored
from .pieces import UnitTable, binary_rows, by_pieces, byte_names, local_file, share_file

MANIFEST = "file_no bigint, path string, docs bigint, tokens bigint"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


@lru_cache(maxsize=2)
def byte_level_table(path: str, with_special: bool = True) -> UnitTable:
    """Encodes texts by the tokenizers library's own BPE model, names of special tokens as their ids or as plain text."""
    tokenizer = Tokenizer.from_file(path)
    as_names = {chr(b): name for b, name in byte_names().items()}
    names, tokenize = str.maketrans(as_names), tokenizer.model.tokenize

    # UTF-8 never has this byte.  Where no token joins it with others, it keeps pieces apart that are encoded in one call.
    apart = as_names["\xff"]
    alone = [i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if apart in token]
    at_once = 1 if len(alone) != 1 or tokenizer.model.ignore_merges or tokenizer.model.dropout else 64

    def encode(pieces: list[str]) -> Iterator[bytes]:
        whole = b"\xff".join([piece.encode("utf-8", "surrogatepass") for piece in pieces]).decode("latin-1").translate(names)
        named = whole.split(apart) if pieces else []
        if at_once == 1:
            yield from (np.array([t.id for t in tokenize(piece)], "<u4").tobytes() for piece in named)
            return
        ids: list[int] = []
        for at in range(0, len(named), at_once):
            ids += [t.id for t in tokenize(apart.join(named[at:at + at_once]))]
            ids += alone
        found = np.array(ids, "<u4")
        ends, packed, start = (np.flatnonzero(found == alone[0]) * 4).tolist(), found.tobytes(), 0
        for end in ends:
            yield packed[start:end]
            start = end + 4

    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    return by_pieces(encode, special if with_special else {})


def full_uri(spark: SparkSession, folder: str) -> str:
    """The folder with its file system, as pyarrow names it; Spark's default file system if the path names none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    scheme, rest = uri.split(":", 1)
    return f"{ {'s3a': 's3', 's3n': 's3'}.get(scheme, scheme)}://{rest if rest.startswith('///') else rest.removeprefix('//')}"


class SequenceWriter:
    """Cuts a run of token ids into equal-length sequences and writes them batch by batch."""

    def __init__(self, uri: str, length: int, wide: bool, rows: int = 256):
        self.type = np.dtype("<u4" if wide else "<u2")
        self.length, self.batch = length, length * rows
        self.schema = pa.schema([("ids", pa.list_(pa.uint32() if wide else pa.uint16(), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        where, path = fs.FileSystem.from_uri(uri)
        where.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.sink = where.open_output_stream(path)
        self.out = pa.ipc.new_file(self.sink, self.schema)
        self.held: list[np.ndarray] = []
        self.n_held = 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.type))
        self.n_held += len(ids)
        if self.n_held >= self.batch:
            flat = np.concatenate(self.held)
            for at in range(0, len(flat) - self.batch + 1, self.batch):
                self._write(flat[at:at + self.batch], self.batch)
            self.held = [flat[len(flat) - len(flat) % self.batch:].copy()]
            self.n_held = len(self.held[0])

    def _write(self, flat: np.ndarray, real: int) -> None:
        mask = np.arange(len(flat)) < real
        self.out.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (flat, mask)], schema=self.schema))

    def close(self) -> None:
        if self.n_held:
            flat = np.concatenate(self.held)
            self._write(np.pad(flat, (0, -len(flat) % self.length)), len(flat))
        self.out.close()
        self.sink.close()


def write_tokens(docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 0, length: int = 2048,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the token ids of all documents in ascending ``doc_id`` order; return the manifest.

    ``tokenizer`` is a byte-level BPE file in the ``tokenizers`` JSON format.
    Each document's ids end with ``end_id``; a null or empty text is that id
    alone.  A null ``doc_id`` comes first; rows with one ``doc_id`` stand side by
    side, in as many files as their number asks for.  The manifest has one row
    per file (``file_no`` ascending, ``path``, ``docs``, ``tokens``); files that a
    repeated task leaves behind are not in it.  An empty table gives an empty
    manifest.  Other columns are not read.  ``folder`` is a path or URI that all
    executors reach.
    """
    spark = docs.sparkSession
    uri = full_uri(spark, folder or new_run_dir(spark, "tokens"))
    name = share_file(spark, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, sequences, part = byte_level_table(local_file(name)), None, 0
        keys, sizes = [], []
        path = f"{uri}/{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if not len(batch):
                continue
            if sequences is None:
                part = batch["part"][0].as_py()
                sequences = SequenceWriter(path, length, wide=Tokenizer.from_file(local_file(name)).get_vocab_size() > 1 << 16)
            for texts in in_slices(batch["text"]):
                packed = table.pack(texts)
                ends = np.frombuffer(packed.buffers()[1], np.int64) // 4
                sequences.add(np.insert(np.frombuffer(packed.buffers()[2] or b"", "<u4", ends[-1]), ends[1:], end_id))
                sizes.append(np.diff(ends) + 1)
            keys.append(batch["doc_id"])
        if sequences is None:
            return
        sequences.close()
        where, at = fs.FileSystem.from_uri(path + ".docs")
        index = pa.table({"doc_id": pa.chunked_array(keys), "n_tokens": np.concatenate(sizes)})
        with where.open_output_stream(at) as sink, pa.ipc.new_file(sink, index.schema) as out:
            out.write_table(index)
        yield pa.RecordBatch.from_pylist([{"file_no": part, "path": path, "docs": len(index),
                                           "tokens": pc.sum(index["n_tokens"]).as_py()}])

    tie = F.monotonically_increasing_id().alias("tie")
    chosen = docs.select(F.col(quoted(doc_id)).cast("bigint").alias("doc_id"), F.col(quoted(text)).alias("text"), tie)
    ordered = (chosen.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select("doc_id", "text", F.spark_partition_id().cast("bigint").alias("part")))
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def _open(path: str) -> pa.ipc.RecordBatchFileReader:
    """The reader of a file, which maps local files into memory instead of reading them."""
    where, at = fs.FileSystem.from_uri(path)
    return pa.ipc.open_file(pa.memory_map(at) if isinstance(where, fs.LocalFileSystem) else where.open_input_file(at))


def _sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids, a view of the batch, and masks, unpacked from their bits."""
    length = batch.schema.field("ids").type.list_size
    ids, mask = (batch.column(c).flatten().to_numpy(zero_copy_only=c == "ids").reshape(-1, length) for c in ("ids", "mask"))
    return ids, mask


def open_sequences(path: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The file's batches as (ids, mask) arrays with a row per sequence; ids are views of the file if it is local."""
    with _open(path) as file:
        for i in range(file.num_record_batches):
            yield _sequences(file.get_batch(i))


def read_sequence(path: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of sequence ``k``, counted from 0: only its own batch is looked at, and no ids of a local file are copied."""
    with _open(path) as file:
        if file.num_record_batches:
            batch, row = divmod(k, len(file.get_batch(0)))
            if 0 <= batch < file.num_record_batches and row < len(found := file.get_batch(batch)):
                ids, mask = _sequences(found.slice(row, 1))
                return ids[0], mask[0]
    raise IndexError(f"{path} has no sequence {k}")


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read written files back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and packed ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    def documents(path: str, start: int) -> Iterator[pa.RecordBatch]:
        index = _open(path + ".docs").read_all().combine_chunks()
        bounds = np.concatenate([[0], np.cumsum(index["n_tokens"].to_numpy())])
        held, upto, done = [], 0, 0  # held: ids from document ``done`` on, up to position ``upto``
        for ids, mask in open_sequences(path):
            held.append(ids[mask])
            upto += len(held[-1])
            complete = int(np.searchsorted(bounds, upto, "right")) - 1
            if complete > done:
                flat = np.concatenate(held).astype("<u4")
                cuts = bounds[done:complete + 1]
                rows = binary_rows((cuts - cuts[0]) * 4, pa.py_buffer(flat))
                yield pa.record_batch([index["doc_id"].slice(done, complete - done).combine_chunks(), pa.array(start + cuts[:-1]),
                                       pa.array(np.diff(cuts)), rows.cast(pa.binary())], schema=DOCUMENTS)
                held, done = [flat[cuts[-1] - cuts[0]:]], complete
        if done < len(index):
            raise ValueError(f"{path} ends before its last document")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                yield from documents(path, start)

    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    spread = files.repartition(max(1, manifest.count()), "file_no")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
