"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

#: Bytes of text hashed at once.
AT_ONCE = 1 << 20
#: Words of more bytes are hashed one by one.
LONG_WORD = 256

WHITE = np.zeros(256, bool)
WHITE[list(b" \t\n\v\f\r")] = True
#: Masks that keep the first 0 to 8 bytes of eight.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ hashes >> np.uint64(29)


def _word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``text`` start, and a hash of each, read eight bytes at a time."""
    padded = np.frombuffer(b" " + text + b" " * 8, np.uint8)
    white = WHITE[padded]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = _mixed(sizes.astype(np.uint64))
    left, at = np.flatnonzero(sizes <= LONG_WORD), 0
    while len(left):
        part = eights[starts[left] + at] & FIRST_BYTES[np.minimum(sizes[left] - at, 8)]
        hashes[left] = _mixed(_mixed(hashes[left] ^ part))
        at += 8
        left = left[sizes[left] > at]
    for i in np.flatnonzero(sizes > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(padded[starts[i]:starts[i] + sizes[i]])
    return starts - 1, hashes


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    out = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        out = _mixed(out ^ words[at:at + len(out)])
    return out * np.uint64(0xBF58476D1CE4E5B9)


def _sets_of(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    starts, words = _word_hashes(b"\n".join(texts).lower())
    ends = np.searchsorted(starts, np.cumsum([len(one) + 1 for one in texts]))
    runs = _shingles(words, size) if len(words) >= size else words[:0]
    first = 0
    for end in ends.tolist():
        if end - first >= size:
            yield np.unique(runs[first:end - size + 1])
        else:
            yield _shingles(words[first:end], end - first) if end > first else words[:0]
        first = end


def shingle_sets(texts: Iterable[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    held, n = [], 0
    for one in texts:
        held.append((one or "").encode("utf-8", "surrogatepass"))
        n += len(held[-1])
        if n >= AT_ONCE:
            yield from _sets_of(held, size)
            held, n = [], 0
    if held:
        yield from _sets_of(held, size)


def common_shingles(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sets."""
    if len(a) > len(b):
        a, b = b, a
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()) if len(a) else 0
