"""Personal data against the patterns applied as they are; every name, number and address here is made up."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinesift.llm.lstm_crf import best_tags, loss_and_gradient, new_weights, train
from cinesift.llm.personal_data import added_spans, exact_spans, find_personal_data, fit_tagger, luhn, tagged_spans, train_tagger
from .samples import prose

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    fits = [lambda m: True, lambda m: all(int(p) <= 255 for p in m[0].split(".")),
            lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m)), lambda m: 8 <= len(digits(m)) <= 15]
    return [(k, *m.span()) for k, p in enumerate((EMAIL, IP, CARD, PHONE)) for m in re.finditer(p, text) if fits[k](m)]


@settings(max_examples=1500, deadline=None)
@given(text=st.one_of(st.text("ab1@._%+- é", max_size=40), st.text("0125.+-() ", max_size=60), st.text("4 -", max_size=40)))
def test_exact_spans_match_the_patterns(text):
    assert exact_spans(text) == plain_spans(text)


def test_luhn_check():
    assert luhn("4539578763621486") and not luhn("4539578763621487")


def test_gradient_matches_differences():
    w = {k: v.astype(float) for k, v in new_weights(6, 3, 4).items()}
    draw = np.random.default_rng(1)
    symbols, tags = draw.integers(0, 6, (7, 5)), draw.integers(0, 3, (7, 5))
    _, grad = loss_and_gradient(w, symbols, tags)
    for name, values in w.items():
        at = tuple(draw.integers(0, n) for n in values.shape)
        sides = []
        for step in (1e-5, -1e-5):
            values[at] += step
            sides.append(loss_and_gradient(w, symbols, tags)[0])
            values[at] -= step
        assert (sides[0] - sides[1]) / 2e-5 == pytest.approx(grad[name][at], abs=1e-6)


def test_tagger_learns_what_needs_context_on_both_sides():
    draw = np.random.default_rng(2)
    symbols = draw.integers(0, 4, (600, 20))
    tags = np.zeros_like(symbols)
    tags[:, 1:-1] = (symbols[:, :-2] == 1) & (symbols[:, 2:] == 2)
    w = train(new_weights(4, 2), symbols[:500], tags[:500], epochs=25)
    assert (best_tags(w, symbols[500:]) == tags[500:]).mean() > 0.97


def test_tagger_finds_forms_that_the_patterns_miss():
    """All addresses and numbers are made up."""
    forms = ["call +1 (555) 555-{:04d} now", "write to some.one{}@mail.example.org today", "from 10.20.30.{} on", "pay 4539 5787 6362 1486 or {}", "in {} we had 12.5 or 3,000"]
    taught = [f"{prose(i, n=12)} {forms[i % 5].format(i % 200)} {prose(i + 1, n=12)}" for i in range(900)]
    w = train_tagger([(t, exact_spans(t)) for t in taught])
    hidden = [(0, "jane_roe at shop dot example dot com"), (0, "li.wei[at]example[dot]net"), (0, "k.moss (at) post.example.org"),
              (1, "172[.]16[.]0[.]9"), (2, "4539.5787.6362.1486"), (3, "(555) 555-0187")]
    hits = extra = 0
    for i in range(120):
        kind, found = hidden[i % len(hidden)]
        before = prose(2000 + i, n=9) + " reach "
        text = f"{before}{found} {prose(3000 + i, n=9)}"
        assert exact_spans(text) == []
        got = added_spans(text, [], tagged_spans(w, [text])[0])
        hits += (kind, len(before), len(before) + len(found)) in got
        extra += any(s != (kind, len(before), len(before) + len(found)) for s in got)
    # Two of the six forms are usually missed: longer training finds them, but then unlabelled numbers in the sample are learnt as none.
    assert hits >= 75 and extra <= 12, (hits, extra)
    clean = [f"{prose(i, n=9)} look at chapter {i} dot by dot, at 10.30 on 2024-05-{i % 28 + 1:02d} {prose(i, n=9)}" for i in range(200)]
    assert sum(len(added_spans(t, [], s)) for t, s in zip(clean, tagged_spans(w, clean), strict=True)) == 0


def test_nothing_to_learn_from(table):
    docs = table([(1, None), (2, "no marks")])
    assert fit_tagger(docs) is None
    assert docs.select(find_personal_data(None, F.col("text")).alias("f")).where("size(f.spans) > 0").count() == 0
