"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data folder) and returns a table that is written
and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm import byte_bpe, exact_dedup, language_id, packing, simhash
from cellcast.llm.common import documents, stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter; those without a language get the predicted one.

    It stays null if no document has a language to learn from.
    """
    model = language_id.fit(docs)
    found = docs.where(F.col("text").rlike(r"\p{L}")).withColumn("_language", language_id.language(F.col("text"), model))
    predicted = F.nullif(F.col("_language.lang_pred"), F.lit(language_id.UNKNOWN))
    return found.withColumn("lang", F.coalesce("lang", predicted)).drop("_language")


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked within three bits."""
    return simhash.drop_near_duplicates(docs, words=3, distance=3)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all remaining documents in training sequences."""
    return packing.pack_documents(docs, byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", exact_copies),
    ("near_dedup", near_copies),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
