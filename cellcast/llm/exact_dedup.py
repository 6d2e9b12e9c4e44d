"""Exact deduplication of texts behind a two-pass Bloom filter.

The first pass counts how often each cell of a Bloom filter is hit.  A cell hit
once proves that a text is unique, so the second pass lets such rows through
where they are; only rows whose cells were all hit again are shuffled and
compared by the SHA-256 of their normalised text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.llm.bloom import BloomFilter
from cellcast.llm.common import WHITE, stored


def text_sha256(text: Column) -> Column:
    """SHA-256 of a text whose runs of ASCII white space are single spaces; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE, " "), 256)


def _hashes(docs: DataFrame) -> tuple[DataFrame, BloomFilter]:
    hashes = stored(docs.select("doc_id", text_sha256(F.col("text")).alias("text_sha256")), "text_hashes")
    return hashes, BloomFilter.of(hashes.select("text_sha256"), hits=2)


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest doc_id stays; a null id loses to
    any other.  Null texts are empty texts.  Rows that repeat the keeper's id
    as well are all marked kept.
    """
    hashes, repeated = _hashes(docs)
    rows = repeated.mark(hashes, F.col("text_sha256"), "_again")
    names = ["doc_id", "keep_id", "group_size", "text_sha256"]
    alone = rows.where("not _again").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}).select(names)
    shared = rows.where("_again")
    groups = stored(shared.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "text_groups")
    # Joined by hash, all copies of a text meet in one task.  Groups that hold a thousandth of the rows are
    # at most a thousand: these go to the rows, wherever they are.
    least = (groups.agg(F.sum("group_size")).first()[0] or 0) / 1000
    common = F.broadcast(groups.where(F.col("group_size") >= least))
    others = shared.join(common.select("text_sha256"), "text_sha256", "left_anti").join(groups, "text_sha256")
    marked = alone.unionByName(shared.join(common, "text_sha256").select(names)).unionByName(others.select(names))
    return marked.select(*names[:3], F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, that stay: exactly one row of each group of equal texts.

    Unique texts pass without a shuffle.  An input column named ``_sha``
    or ``_again`` is not returned.
    """
    docs = docs.drop("_sha", "_again")
    hashes, repeated = _hashes(docs)
    keepers = (
        repeated.mark(hashes, F.col("text_sha256"), "_again").where("_again")
        .groupBy(F.col("text_sha256").alias("_text")).agg(F.min("doc_id").alias("_keep"))
    )
    rows = repeated.mark(docs.withColumn("_sha", text_sha256(F.col("text"))), F.col("_sha"), "_again")
    first = rows.where("_again").join(keepers, F.expr("doc_id <=> _keep and _sha = _text"), "left_semi")
    return rows.where("not _again").unionByName(first.dropDuplicates(["_sha"])).select(docs.columns)
