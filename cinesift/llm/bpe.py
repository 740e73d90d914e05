"""Byte-pair encoding and decoding by walking the trie of distinct pieces.

The BPE encoding of a string ends in exactly one token, and what stands before
that token is the encoding of the shorter prefix.  So the encoding of every
prefix is known from one number, its last token.  Sorted pieces are the trie of
all prefixes in depth-first order: each piece keeps the last tokens of the
prefix it shares with the piece before it and works out only the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import in_slices
from .pieces import UnitTable, Vocabulary, binary_rows, by_pieces, local_file, share_file


#: Token pairs whose meeting a worker remembers, about 100 bytes each.
_PAIRS_KEPT = 200_000


def shared_starts(ordered: list[bytes], width: int = 24) -> list[int]:
    """How many first bytes each of the sorted ``ordered`` has in common with the one before it."""
    if not ordered:
        return []
    heads = np.array(ordered, f"S{width}").view(np.uint8).reshape(-1, width)
    differ = heads[1:] != heads[:-1]
    found = np.where(differ.any(1), differ.argmax(1), width)
    sizes = np.fromiter(map(len, ordered), np.int64, len(ordered))
    found = [0, *np.minimum(found, np.minimum(sizes[1:], sizes[:-1])).tolist()]
    for i in np.flatnonzero(np.minimum(sizes[1:], sizes[:-1]) > width).tolist():
        if found[i + 1] == width:
            found[i + 1] = len(commonprefix(ordered[i:i + 2]))
    return found


class TrieEncoder:
    """Encodes many pieces at once, working out each shared prefix once."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.meets: dict[int, bool] = {}  # by left id and right id in one number
        self.whole: dict[int, bool] = {}
        self.size = {i: len(token) for token, i in vocabulary.id_of.items()}
        #: (token, byte) in one number -> the token with that byte added.
        self.longer = {vocabulary.id_of[token[:-1]] << 8 | token[-1]: i
                       for token, i in vocabulary.id_of.items() if token[:-1] in vocabulary.id_of}
        # A trie of the tokens read backwards: (node, byte) in one number -> next node; node -> token id.
        self.behind: dict[int, int] = {}
        ends: dict[int, int] = {}
        for token, i in vocabulary.id_of.items():
            node = 0
            for byte in reversed(token):
                node = self.behind.setdefault(node << 8 | byte, len(self.behind) + 1)
            ends[node] = i
        self.ends = [ends.get(node) for node in range(len(self.behind) + 1)]

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """Token ids of each piece, in the order given."""
        if len(self.meets) > _PAIRS_KEPT:
            self.meets = {}
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        order = sorted(range(len(raw)), key=raw.__getitem__)
        out: list[list[int]] = [[]] * len(raw)
        last: list[int] = []  # last[i]: last token of the first i + 1 bytes
        longer, size, fits = self.longer, self.size, self._fits
        for at, shared in zip(order, shared_starts([raw[i] for i in order]), strict=True):
            piece = raw[at]
            del last[shared:]
            for end in range(shared + 1, len(piece) + 1):
                # Only one token can end a prefix; most often it is the one before, grown by a byte.
                token = longer.get(last[-1] << 8 | piece[end - 1]) if last else None
                if token is None or not fits(last, end - size[token], token):
                    token = self._last_token(piece, end, last)
                last.append(token)
            found, end = [], len(last)
            while end:
                found.append(last[end - 1])
                end -= size[last[end - 1]]
            out[at] = found[::-1]
        return out

    def _last_token(self, piece: bytes, end: int, last: list[int]) -> int:
        """The one token that ends the encoding of ``piece[:end]``, of those that its bytes end in."""
        behind, ends, node, found = self.behind, self.ends, 0, []
        for start in range(end - 1, -1, -1):
            node = behind.get(node << 8 | piece[start])
            if node is None:
                break
            if ends[node] is not None:
                found.append((start, ends[node]))
        for start, token in reversed(found):
            if self._fits(last, start, token):
                return token
        raise ValueError(f"the vocabulary has no token for byte {piece[end - 1]}")

    def _fits(self, last: list[int], start: int, token: int) -> bool:
        """Whether ``token`` follows the encoding of the ``start`` bytes before it."""
        if not start:
            return self._is_whole(token)
        pair = last[start - 1] << 32 | token
        known = self.meets.get(pair)
        if known is None:
            known = self.meets[pair] = self._is_whole(token) and self._stay_apart(last[start - 1], token)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves a boundary between two tokens that stand side by side.

        Looks back in time: of the two tokens, the one made last is taken
        apart, and whenever the parts that touch could have merged before that,
        the boundary would have gone.  Of merges with equal rank the leftmost
        comes first.
        """
        made, rank = self.v.made, self.v.rank
        never = len(rank)
        until = never
        while True:
            if rank.get((left, right), never) < until:
                return False
            l_made, r_made = made.get(left, (-1,)), made.get(right, (-1,))
            if l_made[0] < 0 and r_made[0] < 0:
                return True
            if l_made[0] > r_made[0]:
                until, left = l_made[0], l_made[2]
            else:
                until, right = r_made[0] + 1, r_made[1]

    def _is_whole(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as that one token."""
        if token not in self.whole:
            parts = [self.v.id_of[bytes([b])] for b in self.v.bytes_of[token]]
            while len(parts) > 1:
                best = min(range(len(parts) - 1), key=lambda i: self.v.rank.get((parts[i], parts[i + 1]), 1 << 60))
                if (parts[best], parts[best + 1]) not in self.v.rank:
                    break
                joined = self.v.bytes_of[parts[best]] + self.v.bytes_of[parts[best + 1]]
                parts[best:best + 2] = [self.v.id_of[joined]]
            self.whole[token] = parts == [token]
        return self.whole[token]


@lru_cache(maxsize=2)
def _table(path: str) -> UnitTable:
    vocabulary = Vocabulary(path)
    return by_pieces(TrieEncoder(vocabulary).encode, vocabulary.special, kept=200_000)


@lru_cache(maxsize=2)
def _values(path: str) -> pa.Array:
    return Vocabulary(path).values()


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the token ids of each whole text as packed little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE file in the ``tokenizers``
    JSON format.  The names of special tokens in a text become their ids.  A
    null or empty text has no ids (an empty binary).  A column named ``ids``
    is replaced.
    """
    name = share_file(docs.sparkSession, tokenizer)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(local_file(name))
        for batch in batches:
            for part in in_slices(batch):
                yield table.pack(part).cast(pa.binary())
            pa.default_memory_pool().release_unused()

    return docs.withColumn(ids, encode(F.col(text)))


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the text that packed ``ids`` stand for, special tokens included.

    Bytes that are no UTF-8 become U+FFFD; null ids give a null text.  A column
    named ``text`` is replaced.
    """
    name = share_file(docs.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        values = _values(local_file(name))
        for batch in batches:
            for part in in_slices(batch):
                packed = pc.fill_null(part, b"").cast(pa.large_binary())
                bounds = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset:packed.offset + len(packed) + 1]
                ids = np.frombuffer(packed.buffers()[2] or b"", "<u4", (bounds[-1] - bounds[0]) // 4, bounds[0])
                tokens = values.take(pa.array(ids))
                ends = np.frombuffer(tokens.buffers()[1], np.int64) if len(tokens) else np.zeros(1, np.int64)
                raw = binary_rows(ends[(bounds - bounds[0]) // 4], tokens.buffers()[2])
                try:
                    texts = raw.cast(pa.string())
                except pa.ArrowInvalid:  # some text is no UTF-8
                    texts = pa.array([r.as_py().decode("utf-8", "replace") for r in raw], pa.string())
                yield pc.if_else(part.is_valid(), texts, None)
            pa.default_memory_pool().release_unused()

    return docs.withColumn(text, decode(F.col(ids)))
