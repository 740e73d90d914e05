"""The corpus operators applied to whole tables: each ``query(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .alignment import align_tokenizers
from .block_names import find_copies
from .bpe import decode_ids, encode_texts
from .fair_mix import mix_sources
from .jaccard import find_near_copies
from .language import fit_languages, identify_language
from .ring import assign_shards
from .page_text import extract_pages
from .personal_data import KINDS, find_personal_data, fit_tagger
from .risk_rules import judge_documents
from .site_quality import fit_site_quality
from .target_sample import resample
from .token_files import read_documents, write_tokens


def byte_bpe() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's BPE ids and of the text decoded from them."""
    ids = encode_texts(documents(spark, data_dir).select("doc_id", "text"), byte_bpe())
    return decode_ids(ids, byte_bpe()).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 40 and its place there; row counts are at most one apart."""
    raw: Column = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = documents(spark, data_dir).select("doc_id", (F.octet_length(raw) + 16).cast("bigint").alias("size"),
                                              F.crc32(raw).alias("text_crc32"))
    return assign_shards(sized, ["doc_id"], shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the Arrow files written."""
    written = write_tokens(documents(spark, data_dir), byte_bpe())
    return read_documents(written).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays and how many there are."""
    return find_copies(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, linked at 85% of common four-word shingles."""
    return find_near_copies(documents(spark, data_dir), size=4, percent=85)


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds addresses, card and phone numbers: counts and digest of exact matches, and all spans."""
    docs = documents(spark, data_dir)
    found = docs.select("doc_id", find_personal_data(fit_tagger(docs), F.col("text")).alias("found")).select("doc_id", "found.*")

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("exact").cast("binary"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's target."""
    return mix_sources(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, and whether it stays."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = fit_site_quality(docs, labels).score(docs)
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def rules_on_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, and whether it passes the fixed and the learned rules."""
    judged = judge_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def tokenizers_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer fit together in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokenizers(documents(spark, data_dir), byte_bpe(), pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of all documents of 20 words or more, drawn towards the wording of the benchmark texts."""
    return resample(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet")).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"), "shared_lines")
