"""The whole way from documents to tokens on a small made-up corpus."""

import numpy as np

import corpus_pipeline

from .conftest import SCHEMA
from .samples import junk, prose


def test_stages_drop_junk_and_copies_and_encode_the_rest(spark, scratch):
    good = {i: prose(i, n=120) for i in range(60)}
    rows = [*good.items(), *((100 + i, good[i]) for i in range(20)), *((200 + i, good[i] + " more") for i in range(20, 40)),
            *((300 + i, junk(i)) for i in range(60)), (500, None), (501, "")]
    spark.createDataFrame([(k, t, "aa", f"s{k % 3}", len(t or "")) for k, t in rows], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, int(k < 300), 0) for k, _ in rows if k % 2 and k < 500]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "test-stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept[0] == [k for k, _ in rows if k < 300]
    assert kept[1] == [*range(20, 60), *range(100, 120), *range(220, 240)]
    assert kept[2] == [*range(20, 60), *range(100, 120)]
    out = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in out} <= set(kept[2]) and len(out) > 20
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.n_tokens > 0 for r in out)
