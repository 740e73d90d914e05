"""Language identification: accuracy on texts held out, and odd rows."""

from pyspark.sql import functions as F

from cinesift.llm.language import fit_languages, identify_language

from .samples import prose


def found(docs, model):
    rows = docs.select("doc_id", identify_language(model, F.col("text")).alias("f")).select("doc_id", "f.*").collect()
    return {r.doc_id: r for r in rows}


def test_held_out_texts_get_their_language(table):
    docs = table([(i, prose(i, ("aa", "bb")[i % 2], 5 + i % 60), ("aa", "bb")[i % 2]) for i in range(600)])
    got = found(docs, fit_languages(docs.where("doc_id < 300")))
    assert sum(got[i].lang == ("aa", "bb")[i % 2] for i in range(300, 600)) >= 297
    assert all(0 <= r.score <= 1 for r in got.values())


def test_odd_rows(table):
    docs = table([*((i, prose(i, n=60), "aa") for i in range(50)), (100, None, "aa"), (101, " 12 .. ²", "aa"),
                  (102, "日本語のテキスト", None), (103, "", None), (104, "x" * 100_000, None)])
    got = found(docs, fit_languages(docs))
    assert [got[i].lang for i in (100, 101, 103)] == ["und"] * 3
    assert got[102].lang == "aa" and got[102].rejected
    assert not got[1].rejected


def test_nothing_to_learn_from(table):
    model = fit_languages(table([]))
    assert found(table([(1, "word")]), model)[1].lang == "und"
    assert identify_language(model, F.col("text")) is not None
    assert table([]).select(identify_language(model, F.col("text"))).count() == 0
