"""BPE by trie and token files against the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinesift.llm.bpe import TrieEncoder, decode_ids, encode_texts
from cinesift.llm.pieces import Vocabulary, by_pieces
from cinesift.llm.token_files import open_sequences, read_documents, read_sequence, write_tokens

from .conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def pieces(tokenizer_file):
    vocabulary = Vocabulary(tokenizer_file)
    return by_pieces(TrieEncoder(vocabulary).encode, vocabulary.special)


def test_encoding_matches_library_on_odd_rows_and_decodes_back(table, tokenizer_file, library):
    docs = table(list(enumerate(ODD_TEXTS)))
    rows = decode_ids(encode_texts(docs, tokenizer_file), tokenizer_file).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(), st.text("ab '\n the", max_size=60)))
def test_encoding_matches_library_on_any_text(pieces, library, text):
    assert np.frombuffer(pieces.pack(pa.array([text]))[0].as_py(), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_are_looked_up_without_the_marks_after_them():
    seen = []

    def encode(pieces):
        seen.extend(pieces)
        return [[1]] * len(pieces)

    table = by_pieces(encode, {"<|end|>": 0})
    table.pack(pa.array(["a word, a word. it's\xa0 é (x)", None, "", " word!"]))
    assert set(table.known) - set(seen) == {"<|end|>", " it's\xa0 é", " (x"}
    assert table.pack(pa.array(["word<|end|>", "word, word"])).to_pylist()[0] == np.array([1, 0], "<u4").tobytes()


def test_encoding_empty_table_and_clashing_column(table, tokenizer_file):
    assert encode_texts(table([]), tokenizer_file).count() == 0
    rows = encode_texts(table([("a", 5)], "text string, ids int"), tokenizer_file).collect()
    assert len(rows[0].ids) == 4


def test_files_give_back_every_document_in_order(table, tokenizer_file, library):
    docs = table([*((i * 7 % 14, t) for i, t in enumerate(ODD_TEXTS)), (None, "no id"), (3, "again")])
    written = write_tokens(docs, tokenizer_file, length=16)
    rows = sorted(read_documents(written).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda k: -1 if k is None else k)
    want = sorted(zlib.crc32(np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes())
                  for r in docs.collect())
    assert sorted(zlib.crc32(r.ids) for r in rows) == want
    at = 0
    for r in rows:
        assert (r.start, r.n_tokens * 4) == (at, len(r.ids))
        at += r.n_tokens


def test_sequences_have_equal_length_and_masked_padding(table, tokenizer_file):
    written = write_tokens(table([(1, "one two three " * 3000)]), tokenizer_file, length=16).collect()
    batches = list(open_sequences(written[0].path))
    assert len(batches) > 1 and all(ids.shape[1] == 16 and ids.shape == mask.shape for ids, mask in batches)
    assert sum(int(mask.sum()) for _, mask in batches) == written[0].tokens
    assert not batches[0][0].flags.owndata


def test_any_sequence_is_read_on_its_own(table, tokenizer_file):
    path = write_tokens(table([(1, "one two three " * 3000)]), tokenizer_file, length=16).collect()[0].path
    ids, mask = (np.concatenate(x) for x in zip(*open_sequences(path), strict=True))
    for k in (0, 255, 256, len(ids) - 1):
        one, real = read_sequence(path, k)
        assert one.tolist() == ids[k].tolist() and real.tolist() == mask[k].tolist()
        assert not one.flags.owndata
    for k in (-1, len(ids)):
        with pytest.raises(IndexError):
            read_sequence(path, k)


def test_large_ids_stay_exact_beside_null_ones(table, tokenizer_file):
    large = (1 << 60) + 1
    rows = read_documents(write_tokens(table([(large, "a"), (None, "b")]), tokenizer_file)).collect()
    assert {r.doc_id for r in rows} == {large, None}


def test_files_of_an_empty_table(table, tokenizer_file):
    assert read_documents(write_tokens(table([]), tokenizer_file)).count() == 0
