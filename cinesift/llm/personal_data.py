"""Personal data in texts: exact patterns, and a learned tagger for what they miss.

The tagger learns from spans that the exact patterns find and from copies of
them written in ways that the patterns miss: addresses with a spelled-out "at"
and "dot", phone numbers without a country code, other separators.  Each kind
holds a digit, an @ or a spelled-out one.  So the tagger reads overlapping
windows over every stretch around these, and each character takes its tag from
the window in which it stands farthest from an edge.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import hash_sample
from .lstm_crf import Weights, best_tags, new_weights, train

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind, start, end (exclusive), in code points

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]|[\[({](?i:at)[\])}]|\b(?i:at) [\w-]{1,30} (?i:dot)\b")
SPELLED = re.compile(r"\b(?:at|dot)\b", re.IGNORECASE)
#: How addresses that programs shouldn't find write "@" and ".".
SPELLINGS = [(" at ", " dot "), ("[at]", "[dot]"), ("(at)", "(dot)"), (" [at] ", " [dot] "), (" (at) ", " (dot) "), ("[at]", "."), ("(at)", "."), (" (at) ", ".")]
SPELLED_ADDRESS = re.compile(r"[\w.%+-]+(?: at [\w-]+(?: dot [\w-]+)+| ?[\[({]at[\])}] ?[\w-]+(?:(?:\.| ?[\[({]dot[\])}] ?| dot )[\w-]+)+)", re.IGNORECASE)

WINDOW, STRIDE, MARGIN = 64, 32, 16
#: Character classes that the tagger tells apart, beside digits, letters, a spelled-out "at" and "dot", and the rest.
SINGLE = "@.-+() _%\n:/,="
PAD = len(SINGLE) + 7


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = map(int, digits[::-1][::2]), (int(d) * 2 for d in digits[::-1][1::2])
    return (sum(odd) + sum(d - 9 if d > 9 else d for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_valid(kind: int, found: str) -> bool:
    """The check that a matched text of a kind must pass."""
    digits = digits_of(found)
    if kind == 1:
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in found.split("."))
    if kind == 2:
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == 0 or 8 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap, in time linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def exact_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by kind and start."""
    out = [(0, a, b) for a, b in emails(text)]
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        out += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return out


def symbols_of(text: str) -> np.ndarray:
    """The class of each character."""
    at = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    out = np.where(at < 128, _ASCII[np.minimum(at, 127)], np.uint8(len(SINGLE) + 3))
    for m in SPELLED.finditer(text):
        out[m.start():m.end()] = len(SINGLE) + (5 if len(m[0]) == 2 else 6)
    return out


_ASCII = np.array([SINGLE.index(c) if c in SINGLE else len(SINGLE) + (0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 4)
                   for c in map(chr, range(128))], np.uint8)


def windows_of(text: str) -> list[int]:
    """Starts of the windows that cover every digit, @ and spelled-out address with a margin on both sides."""
    out: list[int] = []
    covered = -1
    for m in MARK.finditer(text):
        if m.start() + MARGIN > covered:
            start = max(m.start() - MARGIN, 0)
            if out and start < out[-1] + WINDOW:
                start = out[-1] + STRIDE
            out.append(start)
            covered = start + WINDOW
    return out


def cut(symbols: np.ndarray, start: int) -> np.ndarray:
    part = symbols[start:start + WINDOW]
    return np.pad(part, (0, WINDOW - len(part)), constant_values=PAD)


def altered(text: str, spans: list[Span], pick: random.Random) -> tuple[str, list[Span]]:
    """A labelled text with its spans written in ways that the exact patterns miss."""
    parts, moved, done, length = [], [], 0, 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start < done:
            continue
        found = text[start:end]
        if kind == 0:
            sign, dot = pick.choice(SPELLINGS)
            user, _, domain = found.partition("@")
            found = user.replace(".", pick.choice("._-")) + sign + domain.replace(".", dot)
        elif kind == 1:
            found = found.replace(".", "[.]")
        elif kind == 2:
            digits = digits_of(found)
            found = ".".join(digits[i:i + 4] for i in range(0, len(digits), 4))
        else:
            found = re.sub(r"^\+[0-9]+[ .-]*", "", found) or found
        parts += [text[done:start], found]
        length += start - done
        moved.append((kind, length, length + len(found)))
        length, done = length + len(found), end
    return "".join([*parts, text[done:]]), moved


def train_tagger(examples: list[tuple[str, list[Span]]], most_windows: int = 4_000, seed: int = 0) -> Weights | None:
    """Fit the tagger to texts with labelled spans and their altered copies; None if none has a window.

    It takes texts in their order until they have given ``most_windows`` windows.
    """
    inputs, tags, pick = [], [], random.Random(seed)
    for text, spans in examples:
        for some, marked in [(text, spans), altered(text, spans, pick)][:2 if spans else 1]:
            symbols, tag = symbols_of(some), np.zeros(len(some), np.int64)
            for kind, start, end in marked:
                tag[start:end] = kind + 1
            for start in windows_of(some):
                inputs.append(cut(symbols, start))
                tags.append(np.pad(tag[start:start + WINDOW], (0, max(0, start + WINDOW - len(tag)))))
        if len(inputs) >= most_windows:
            break
    if not inputs:
        return None
    return train(new_weights(PAD + 1, len(KINDS) + 1, seed=seed), np.array(inputs), np.array(tags))


def tagged_spans(w: Weights, texts: list[str]) -> list[list[Span]]:
    """What the tagger finds in each text, windows reconciled."""
    places = [(i, start) for i, text in enumerate(texts) for start in windows_of(text)]
    symbols = {i: symbols_of(texts[i]) for i in {i for i, _ in places}}
    depth = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    tags = {i: np.zeros(len(s), np.int8) for i, s in symbols.items()}
    sure = {i: np.full(len(s), -1, np.int8) for i, s in symbols.items()}
    for at in range(0, len(places), 2048):
        some = places[at:at + 2048]
        for (i, start), found in zip(some, best_tags(w, np.array([cut(symbols[i], start) for i, start in some])), strict=True):
            there = slice(start, min(start + WINDOW, len(tags[i])))
            n = there.stop - start
            # A text's own ends are no edges.
            here = np.where(np.arange(n) < WINDOW // 2, n if start == 0 else depth[:n], WINDOW if there.stop == len(tags[i]) else depth[:n])
            better = here > sure[i][there]
            tags[i][there] = np.where(better, found[:n], tags[i][there])
            sure[i][there] = np.maximum(here, sure[i][there])
    out: list[list[Span]] = [[] for _ in texts]
    for i, tag in tags.items():
        edges = np.flatnonzero(np.diff(tag, prepend=0, append=0))
        out[i] = [(int(tag[a]) - 1, int(a), int(b)) for a, b in zip(edges, edges[1:]) if tag[a]]
    return out


def checked(text: str, kind: int, start: int, end: int) -> Span | None:
    """A tagged span without the blanks around it, or None if it lacks what its kind needs.

    An address needs an @ between two letters or digits, or a spelled-out one,
    and a phone number a separator and ten digits; numbers must pass their
    kind's check.
    """
    found = text[start:end]
    start, end = start + len(found) - len(found.lstrip()), end - len(found) + len(found.rstrip())
    found = text[start:end].replace("[.]", ".") if kind == 1 else text[start:end]
    fits = (re.search(r"[^\W_]@[^\W_]", found) or SPELLED_ADDRESS.fullmatch(found) if kind == 0 else re.fullmatch(IP, found) if kind == 1 else
            re.fullmatch(r"[0-9][0-9 .-]+[0-9]", found) if kind == 2 else
            re.fullmatch(r"[(0-9][0-9 ().-]*[ ().-][0-9 ().-]*[0-9]", found) and len(digits_of(found)) >= 10)
    return (kind, start, end) if fits and is_valid(kind, found) else None


def added_spans(text: str, exact: list[Span], tagged: list[Span]) -> list[Span]:
    """Tagged spans that overlap no exact one and hold what their kind needs.

    Where the tagger changes its mind about the kind within a stretch, the whole
    stretch counts if it passes the check of one of these kinds.
    """
    out, runs = [], []
    for span in tagged:
        if runs and runs[-1][-1][2] == span[1]:
            runs[-1].append(span)
        else:
            runs.append([span])
    for run in runs:
        whole = [checked(text, kind, run[0][1], run[-1][2]) for kind in sorted({s[0] for s in run})]
        found = [s for s in whole if s][:1] or [s for s in (checked(text, *one) for one in run) if s]
        out += [s for s in found if not any(a < s[2] and s[1] < b for _, a, b in exact)]
    return out


def fit_tagger(docs: DataFrame, text: str = "text", most_docs: int = 2_000, most_chars: int = 20_000) -> Weights | None:
    """Fit the tagger on a sample of about ``most_docs`` texts with a digit or @, labelled by the exact patterns.

    Texts of over ``most_chars`` characters are left out of the sample, not cut.
    Training takes the texts in the order of a hash, so that it sees all kinds.
    """
    some = docs.where(F.col(text).rlike("[0-9@]") & (F.char_length(text) <= most_chars)).select(F.col(text).alias("text"))
    texts = sorted((r.text for r in hash_sample(some, most_docs, "text").collect()), key=lambda t: (crc32(t.encode()), t))
    return train_tagger([(t, exact_spans(t)) for t in texts])


def in_batches(texts: Iterable[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Lists of consecutive texts that end once they hold ``chars`` characters."""
    some, n = [], 0
    for text in texts:
        some.append(text)
        n += len(text)
        if n >= chars:
            yield some
            some, n = [], 0
    if some:
        yield some


def named(spans: list[Span]) -> list[dict]:
    return [{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in sorted(spans)]


def find_personal_data(weights: Weights | None, text: Column) -> Column:
    """A struct per text: ``exact`` spans, and ``spans``, those with what the tagger adds.

    Spans (``kind``, ``start``, ``end``) count code points and stand in the order
    of KINDS, then by start.  A null or empty text has none.  Without weights
    nothing is added.
    """
    @F.pandas_udf("exact array<struct<kind:string,start:int,end:int>>, spans array<struct<kind:string,start:int,end:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            exact, spans = [], []
            for texts in in_batches(t or "" for t in batch):
                found = list(map(exact_spans, texts))
                more = tagged_spans(weights, texts) if weights else [[] for _ in texts]
                exact += map(named, found)
                spans += (named(own + added_spans(one, own, new)) for one, own, new in zip(texts, found, more, strict=True))
            yield pd.DataFrame({"exact": exact, "spans": spans})

    return find(text)
