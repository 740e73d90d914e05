"""Byte-level BPE by pieces: split texts as the tokenizer does and encode each distinct piece once."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import SparkSession

#: How a byte-level BPE tokenizer cuts text into pieces that are encoded one by one.
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_EXACT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?(?:(?!SPACE)[^\p{L}\p{N}])+|SPACE+(?!(?!SPACE)[\s\S])|SPACE+"
    .replace("SPACE", _SPACE))
#: The same cut by the faster standard module, right for texts without _UNUSUAL characters,
#: whose classes differ between the two modules.
_FAST = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_UNUSUAL = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0250-\u200f\u2028-\uffff\U00010000-\U0010ffff]")
#: Words that are one piece by either cut.
_WORD = re.compile(" ?[A-Za-z]+")

#: Texts are cut before a space that follows a visible character, which no tokenizer here joins: a pattern and its replacement.
_AT_SPACES = (r"([^\s\pZ\pC]) ", r"\1| ")
#: By byte: ASCII letters, and ASCII punctuation marks but for apostrophes.
_LETTERS, _MARKS = (np.array([bool(re.match(kind, chr(b))) for b in range(256)]) for kind in ("[A-Za-z]", r"[!-&(-/:-@\[-`{-~]"))


def share_file(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to every executor and return the name to pass to ``local_file``."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def local_file(name: str) -> str:
    """Where a task finds a file that ``share_file`` has sent."""
    return SparkFiles.get(name)


def split_pieces(text: str) -> list[str]:
    """Cut a text into the pieces that BPE encodes one by one; joined, they are the text."""
    return (_EXACT if _UNUSUAL.search(text) else _FAST).findall(text)


def byte_names() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in byte order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return {b: chr(b if b in own else next(rest)) for b in range(256)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file (``tokenizers`` JSON format)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        values = {name: b for b, name in byte_names().items()}
        self.bytes_of = {i: bytes(values[c] for c in token) for token, i in model["vocab"].items()
                         if all(c in values for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        self.id_of = {token: i for i, token in self.bytes_of.items() if i not in self.special.values()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        #: (left id, right id) -> rank of their merge; token id -> (rank, left id, right id) of the merge that makes it.
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(pairs):
            a, b, whole = (model["vocab"][x] for x in (left, right, left + right))
            self.rank[a, b] = rank
            self.made.setdefault(whole, (rank, a, b))

    def values(self) -> pa.Array:
        """The bytes of each token by id."""
        return pa.array([self.bytes_of.get(i) for i in range(max(self.bytes_of) + 1)], pa.large_binary())


def units_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Units that no tokenizer here joins."""
    mark = next(c for c in map(chr, range(0xFDD0, 0x110000)) if not pc.any(pc.match_substring(texts, c)).as_py())
    marked = pc.replace_substring_regex(texts, pattern=_AT_SPACES[0], replacement=_AT_SPACES[1].replace("|", mark))
    units = pc.split_pattern(marked, mark)
    return units.flatten(), units.offsets.to_numpy()


def units_of_bytes(texts: pa.Array, whole: Iterable[str] = ()) -> tuple[pa.Array, np.ndarray]:
    """Units that byte-level BPE never joins: cut before a space after anything but white space, and between a letter and a punctuation mark.

    The units are views of the texts.  Texts are cut at spaces only if one has a name in ``whole``.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    values = texts.buffers()[2] or pa.py_buffer(b"")
    raw = np.concatenate([np.zeros(4, np.uint8), np.frombuffer(values, np.uint8, ends[-1])])
    at = np.flatnonzero(raw == 0x20)
    a, b, c, d = (raw[at - i] for i in (4, 3, 2, 1))
    # The character before is ASCII, or has two, three or four bytes; U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000 are or may be white space.
    seen = np.where(d < 0x80, (d > 0x20) & (d < 0x7F), (c >= 0xC3) & (c < 0xE0) | (b == 0xE0) | (b == 0xE1) & (c != 0x9A)
                    | (b == 0xE2) & (c > 0x81) | (b == 0xE3) & (c != 0x80) | (b >= 0xE4) & (b < 0xF0) | (a >= 0xF0))
    starts = np.zeros(len(raw) + 1, bool)
    starts[at[seen]] = True
    if not any(pc.any(pc.match_substring(texts, name)).as_py() for name in whole):
        starts[1:-1] |= _MARKS[raw[1:]] & _LETTERS[raw[:-1]]
    starts[ends + 4] = True
    cuts = np.flatnonzero(starts) - 4
    units = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), values)
    return units, np.searchsorted(cuts, ends)


class UnitTable:
    """Packed token ids of texts, each distinct unit, mostly a word with the space before it, encoded once.

    ``encode`` gets new distinct units and a table of those already encoded, to
    which it may add, and returns the packed ids of each.  Texts are cut, and
    their ids put together, by Arrow, so that Python sees distinct units only.
    ``cut`` gives the units of all texts in a row, and the bounds of each text's.
    The table starts anew when it holds ``kept`` entries of about 200 bytes: a
    worker's memory stays bounded.
    """

    def __init__(self, encode: Callable[[list[str], dict[str, bytes]], Iterable[bytes]], kept: int = 400_000,
                 cut: Callable[[pa.Array], tuple[pa.Array, np.ndarray]] | None = None):
        self.encode, self.kept, self.cut = encode, kept, cut or units_at_spaces
        self.known: dict[str, bytes] = {}

    def pack(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        units, bounds = self.cut(pc.fill_null(texts, ""))
        coded = units.dictionary_encode()
        packed = pa.array(self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(packed.buffers()[1], np.int64) if len(packed) else np.zeros(1, np.int64)
        return binary_rows(ends[bounds], packed.buffers()[2])

    def _look_up(self, units: list[str]) -> list[bytes]:
        if len(self.known) > self.kept:
            self.known = {}
        new = [unit for unit in units if unit not in self.known]
        self.known.update(zip(new, self.encode(new, self.known), strict=True))
        return list(map(self.known.__getitem__, units))


def binary_rows(ends: np.ndarray, values: pa.Buffer | None) -> pa.LargeBinaryArray:
    """Rows that lie one after the other in ``values``; ``ends`` holds their bounds in bytes, the first start included."""
    bounds = pa.py_buffer(np.ascontiguousarray(ends, np.int64))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, bounds, values or pa.py_buffer(b"")])


def by_pieces(encode_pieces: Callable[[list[str]], Iterable[list[int] | bytes]], special: dict[str, int], kept: int = 400_000) -> UnitTable:
    """A table for byte-level BPE.

    ``encode_pieces`` gets distinct pieces and returns the ids of each, listed or packed.
    The names in ``special`` stand for their ids wherever they occur in a text.
    """
    at_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
    # Plain words are one piece each, unless a special name may be part of them.
    one_piece = re.compile("(?!)" if any(map(_WORD.fullmatch, special)) else _WORD).fullmatch

    def cut(unit: str) -> list[str]:
        if at_special and at_special.search(unit):
            return [piece for part in at_special.split(unit) for piece in ([part] if part in special else split_pieces(part))]
        return split_pieces(unit)

    def encode(units: list[str], known: dict[str, bytes]) -> Iterable[bytes]:
        known.update((name, array("I", [i]).tobytes()) for name, i in special.items())
        cuts = {unit: cut(unit) for unit in units if not one_piece(unit)}
        new = list(set(units).difference(cuts).union(*cuts.values()).difference(known))
        known.update((piece, ids if isinstance(ids, bytes) else array("I", ids).tobytes())
                     for piece, ids in zip(new, encode_pieces(new), strict=True))
        return [b"".join(map(known.__getitem__, cuts[unit])) if unit in cuts else known[unit] for unit in units]

    return UnitTable(encode, kept, partial(units_of_bytes, whole=list(special)))
