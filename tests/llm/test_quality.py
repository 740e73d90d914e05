"""Text counts, learned cutoffs and the site classifier on small made-up tables."""

import re
from collections import Counter
from math import comb

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinesift.llm.measures import COUNTS, measure
from cinesift.llm.risk_rules import CUTOFFS, choose_cutoff, few_rejections, judge_documents
from cinesift.llm.site_quality import fit_site_quality, keep_good

from .conftest import ODD_TEXTS
from .samples import junk, prose

LABELS = "doc_id bigint, quality int, toxic int"


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text("ab \n|#é\x1c ", max_size=80), st.text()))
def test_counts_match_plain_counting(text):
    assert measure(text)[:5] == counted(text)


def test_counts_of_odd_texts():
    for text in ODD_TEXTS:
        assert measure(text)[:5] == counted(text or "")


@pytest.mark.parametrize(("rejected", "good", "risk"), [(0, 100, 0.05), (3, 200, 0.05), (10, 150, 0.1), (50, 100, 0.1)])
def test_binomial_bound_is_exact(rejected, good, risk):
    exact = sum(comb(good, k) * risk**k * (1 - risk) ** (good - k) for k in range(rejected + 1))
    assert few_rejections(rejected, good, risk) == (pytest.approx(exact) if rejected < risk * good else 1.0)


def test_cutoffs_need_enough_labels_and_limited_rejections():
    none = [0] * len(CUTOFFS)
    assert choose_cutoff(none, 20, 0.01, 0.01) is None
    assert choose_cutoff(none, 1000, 0.01, 0.01) == CUTOFFS[-1]
    assert choose_cutoff([0, 0, 0, 500, *[900] * (len(CUTOFFS) - 4)], 1000, 0.01, 0.01) == CUTOFFS[2]


def test_rules_reject_junk_where_labels_allow_it(table, spark):
    docs = table([(i, junk(i) if i % 4 == 0 else prose(i), "aa" if i < 1990 else "few") for i in range(2000)]
                 + [(3000, None, None), (3001, "", "aa"), (3002, "same old words " * 40, "aa")])
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(0, 2000)] + [(None, 1, 0), (1, 1, 1)], LABELS)
    got = {r.doc_id: r for r in judge_documents(docs, labels, risk=0.05).collect()}
    assert len(got) == 2003 and set(COUNTS) < set(next(iter(got.values())).asDict())
    assert not any(got[i].kept for i in range(0, 1990, 4))
    assert sum(not got[i].kept for i in range(1990) if i % 4) <= 0.05 * 1492
    assert all(got[i].kept for i in range(1990, 2000))  # ten labels prove nothing
    assert [got[i].base_failed for i in (3000, 3001, 3002)] == [True] * 3


def test_rules_without_labels_and_on_an_empty_table(table, spark):
    labels = spark.createDataFrame([], LABELS)
    assert judge_documents(table([]), labels).count() == 0
    assert judge_documents(table([(1, junk(1))]), labels).first().kept


def test_classifier_finds_junk_it_has_not_seen(table, spark):
    docs = table([(i, junk(i) if i % 3 == 0 else prose(i), ("aa", None)[i % 2], f"s{i % 7}") for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(300)], LABELS)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(600) if i % 3]


def test_sites_tip_the_balance_for_unclear_documents(table, spark):
    rows = [(i, junk(i) if i < 200 else prose(i), "aa", "bad" if i < 200 else "good") for i in range(400)]
    half = " ".join([*prose(7, n=76).split(), "x$", "y$"])
    docs = table([*rows, (900, half, "aa", "bad"), (901, half, "aa", "good"), (902, half, "aa", "new")])
    labels = spark.createDataFrame([(i, int(i >= 200), 0) for i in range(0, 400, 3)], LABELS)
    model = fit_site_quality(docs, labels)
    score = {r.doc_id: r.quality for r in model.score(docs).collect()}
    assert score[900] < score[902] < score[901]


def test_classifier_on_odd_rows(table, spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 0), (None, 0, 0)], LABELS)
    docs = table([(1, "some words here", None, None), (None, None, "aa", "s"), (2, " ", "aa", None), (2, "more", None, "s")])
    assert sorted(r.text for r in keep_good(docs, labels).collect()) == ["more", "some words here"]
    assert keep_good(table([]), labels).count() == 0
    assert np.isfinite(fit_site_quality(docs, labels).host_strength)


def test_classifier_leaves_columns_with_its_own_names_alone(table, spark):
    names = ["quality", "own_odds", "site_host", "site_path", "host", "path", "host_n", "path_n", "host_sum", "path_sum", "row"]
    docs = table([(i, junk(i) if i % 3 == 0 else prose(i), "aa", "s", *names) for i in range(60)],
                 "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    labels = spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(40)], LABELS)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {tuple(r)[4:] for r in kept.collect()} == {tuple(names)}
