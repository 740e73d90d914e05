"""Near copies by grouped prefix join against comparing all pairs."""

import random
from itertools import combinations

import pytest

from cinesift.llm import jaccard
from cinesift.llm.components import components
from cinesift.llm.jaccard import find_near_copies, keep_one_each
from cinesift.llm.shingles import shingle_sets

from .conftest import ODD_TEXTS
from .samples import prose


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    of = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            of = [of[i] if c == of[j] else c for c in of]
    least = {c: min(k for (k, _), o in zip(rows, of) if o == c) for c in of}
    return sorted((k, len(s), least[c]) for (k, _), s, c in zip(rows, sets, of))


def edited(text, seed, edits):
    words, pick = text.split(), random.Random(seed)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.random()}"
    return " ".join(words)


def test_shingles_of_many_texts_at_once():
    texts = [None, "", " \t\n", "a", "A b", "b a", "x" * 300 + " y", "x" * 299 + "z y", "12345678 12345678\x009", "É é\x0bÉ"]
    texts += [edited(prose(g % 20, n=60), g, g % 4) for g in range(4000)] + ["a b  C d\re f", "a b c d e f"]
    for size in (1, 4):
        number, known = {}, {}  # one hash for each shingle, and one shingle for each hash
        for text, found in zip(texts, shingle_sets(texts, size), strict=True):
            own = shingles(text, size)
            assert len(found) == len(own) and (found[1:] > found[:-1]).all()
            number.setdefault(frozenset(own), found.tobytes())
            known.setdefault(found.tobytes(), frozenset(own))
            assert number[frozenset(own)] == found.tobytes() and known[found.tobytes()] == own


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 85), (1, 50)])
def test_components_match_all_pairs(table, size, percent):
    texts = [edited(prose(g, n=100), 100 * g + i, i % 5) for g in range(3) for i in range(25)]
    chain = prose(50, n=120).split()
    texts += [" ".join(chain[i:i + 60]) for i in range(0, 60, 2)] + [prose(i, n=20) for i in range(40)] + ODD_TEXTS
    rows = list(enumerate(texts))
    got = find_near_copies(table(rows), size=size, percent=percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected(rows, size, percent)


def test_variants_of_a_page_need_few_comparisons(table, monkeypatch):
    compared = []

    def counted(pairs, *more):
        compared.append(pairs.count())
        return compare(pairs, *more)

    compare = jaccard._compare
    monkeypatch.setattr(jaccard, "_compare", counted)
    pages = [prose(g, n=150).split() for g in range(4)]
    # Made-up pages that share their first 40 words, each with 150 variants of one changed word.
    texts = [" ".join([*pages[0][:40], *page[40:140], f"v{i}", *page[140:]]) for page in pages for i in range(150)]
    got = find_near_copies(table(list(enumerate(texts)))).collect()
    assert {(r.doc_id // 150, r.component_id) for r in got} == {(g, 150 * g) for g in range(4)}
    assert sum(compared) < 20 * len(texts)


@pytest.mark.parametrize("pairs", [0, 10**9])
def test_sets_with_one_prefix_are_told_apart(table, monkeypatch, pairs):
    """Many sets share their rarest shingles and size but not all are alike; more hubs or none give the same components."""
    monkeypatch.setattr(jaccard, "PAIRS_AN_ENTRY", pairs)
    pool = [f"w{i}" for i in range(14)]
    texts = [" ".join(["rare", *random.Random(i).sample(pool, 9)]) for i in range(150)]
    rows = list(enumerate(texts))
    got = find_near_copies(table(rows), size=1, percent=80).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected(rows, 1, 80)


def test_one_of_each_group_stays(table):
    text = prose(1)
    docs = table([(5, text), (5, text), (3, edited(text, 1, 1)), (None, text), (7, None), (7, None), (8, "other words"), (None, "no key"), (None, "no key either")])
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 99, r.text is None) for r in kept.collect()) == [(3, False), (7, True), (7, True), (8, False), (99, False), (99, False)]
    assert keep_one_each(table([])).count() == 0


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = dict(components(spark.createDataFrame(links, "a int, b int")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 103)}
    assert components(spark.createDataFrame([], "a int, b int")).count() == 0
