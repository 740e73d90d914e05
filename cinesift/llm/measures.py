"""Counts over a whole text that tell prose from junk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from .common import words

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_distinct")


def repeated_words(found: list[bytes]) -> tuple[int, int]:
    """Words that lie in a three-word window found twice or more, and distinct words."""
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in found], np.int64)
    n = len(number)
    if len(ids) < 4:
        return 0, n
    pairs = ids[:-1] * n + ids[1:]
    if n < 2_000_000:  # three numbers below n fit 63 bits
        windows = pairs[:-1] * n + ids[2:]
    else:
        windows = np.unique(pairs, return_inverse=True)[1][:-1] * n + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    twice = np.zeros(len(windows), bool)
    twice[order[:-1][same]] = twice[order[1:][same]] = True
    inside = np.zeros(len(ids), bool)
    for at in range(3):
        inside[at:at + len(twice)] |= twice
    return int(inside.sum()), n


def measure(text: str | None) -> tuple[int, ...]:
    """COUNTS of one text; a null text has none of anything.

    ``word_chars`` and the counts after it are code points or items of the whole
    text; ``n_dup_lines`` are lines with a word that equal an earlier line.
    """
    text = text or ""
    found = words(text)
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    repeats, distinct = repeated_words(found)
    return (len(found), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeats, len(lines), sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")), sum(map(text.count, "!?")), distinct)


def measure_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """``measure`` for a pandas UDF over texts."""
    for batch in batches:
        yield pd.DataFrame(list(map(measure, batch)), columns=COUNTS, dtype="int64")


MEASURES = ", ".join(f"{c} bigint" for c in COUNTS)
