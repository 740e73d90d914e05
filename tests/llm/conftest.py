"""Small rows built by the tests; all texts here are made up."""

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture()
def table(spark, scratch):
    """Write rows (doc_id, text[, lang, source]) as a stored documents table and read it back."""
    made = []

    def build(rows, schema=SCHEMA):
        if schema is SCHEMA:
            rows = [(*r, *(None,) * (4 - len(r)), len(r[1] or "")) for r in rows]
        made.append(f"{scratch}/{len(made)}")
        spark.createDataFrame(rows, schema).write.parquet(made[-1])
        return spark.read.parquet(made[-1])

    return build


ODD_TEXTS = [
    None, "", " ", "a", "\n\n\t x ", "don't WON'T 's 're", "x² ½ ⅷ ٣ a_b __", "日本語 テキスト 👍🏽 é",
    "end<|endoftext|>start", "\x1c\x1d \x85 \xa0　  ", "ab" * 3000, " " * 500 + "x", "same text", "same text",
]
