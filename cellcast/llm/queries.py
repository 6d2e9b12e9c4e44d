"""The corpus operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm import (
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    hilbert,
    katz,
    language_id,
    packing,
    page_text,
    simhash,
    source_divergence,
    url_rules,
)
from cellcast.llm.common import documents, id_fold

# host, path, verdict
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 8 shards along a curve through source, language and length, with equal row counts."""
    docs = documents(spark, data_dir).select(
        "doc_id", "lang", "source", "n_chars",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = hilbert.hilbert_shards(docs, ["source", "lang", "n_chars"], "doc_id", shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under the standing URL rules."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one id fold of five is held out of training."""
    docs = documents(spark, data_dir)
    held_out = id_fold(F.col("doc_id"), 5) == 0
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: three-word shingles, three bits."""
    return simhash.near_duplicates(documents(spark, data_dir), words=3, distance=3)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for it among equal texts."""
    return exact_dedup.mark_duplicates(documents(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every whole document, and digests of its ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    return byte_bpe.encode_and_decode(documents(spark, data_dir), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048, 4,096 or 8,192 tokens."""
    return packing.pack_documents(documents(spark, data_dir), byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"]))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings whose cosine is 0.95 or more."""
    return embedding_dedup.near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"), least=0.95)


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a bigram model; one id fold of ten is held out of training."""
    return katz.score_documents(documents(spark, data_dir), id_fold(F.col("doc_id"), 10) == 0, order=2)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without the template of its site."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return page_text.extract_text(pages)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of each language, and the terms that set each source apart."""
    return source_divergence.source_divergence(documents(spark, data_dir))
