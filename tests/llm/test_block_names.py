"""Exact copies by block naming against grouping of whole texts."""

import hashlib
from collections import defaultdict

import pytest

from cinesift.llm.block_names import drop_copies, find_copies

from .conftest import ODD_TEXTS

LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def expected(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[(text or "").translate(LOWER)].append(key)
    return sorted((k, max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for k in g)


# Few bucket bits put many blocks into one bucket, so that places within buckets matter.
@pytest.mark.parametrize(("block", "bits"), [(4096, 56), (4, 56), (3, 4), (2, 2)])
def test_groups_match_whole_texts(table, block, bits):
    texts = [*ODD_TEXTS, "abcabcabcabd", "ABCabcabcabd", "abcabcabc", "abcabcabcabdx", "É", "é", "abdabcabcabc", "a" * 64, "a" * 65]
    rows = list(enumerate(texts))
    got = find_copies(table(rows), block_chars=block, bucket_bits=bits).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got) == expected(rows)


def test_one_row_of_each_group_stays(table):
    docs = table([(5, "A b"), (7, "a B"), (7, "a b"), (None, "a b"), (None, "x"), (1, None), (2, "")])
    assert sorted((r.doc_id or 0, r.text or "") for r in drop_copies(docs).collect()) == [(0, "x"), (2, ""), (7, "a B")]


def test_empty_table_and_clashing_columns(table):
    assert drop_copies(table([])).count() == 0
    odd = table([(1, "x", 9, "n"), (2, "X", 8, "m")], "doc_id bigint, text string, row int, name string")
    assert [(r.doc_id, r.row) for r in drop_copies(odd).collect()] == [(2, 8)]


def test_copies_are_the_same_when_the_number_of_cores_changes_between_passes(spark, table, monkeypatch):
    from cinesift.llm import block_names, common
    from cinesift.llm.fair_mix import mixed_documents
    from cinesift.llm.jaccard import keep_one_each

    docs = table([(i, f"text {i % 700} " + "and more words to tell it by " * 3, "aa", "s") for i in range(1000)])
    passes = [0]

    def split_otherwise(df, purpose):  # as if executors joined or left after each stored table
        passes[0] += 1
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", str(1 + passes[0] * 5 % 13))
        return stored(df, purpose)

    stored = common.stored
    monkeypatch.setattr(block_names, "stored", split_otherwise)
    try:
        kept = {r.doc_id for r in block_names.drop_copies(docs).select("doc_id").collect()}
        assert kept == {*range(300, 1000)}
        assert keep_one_each(docs).count() == 700
        assert {r.doc_id for r in mixed_documents(docs).select("doc_id").collect()} <= {*range(1000)}
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
