"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.session import new_work_dir

# ASCII white space as every text operator here understands it.
WHITE = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder of the shared work folder and read it back.

    Later steps start from these files, so a lost executor costs no more than
    the step that was running.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_positions(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Store the rows in a global order and number them from 0 in ``pos``.

    A range partitioning balances the rows whatever the order's values are
    (add a unique column last, so that ties can be split); every row then
    knows its place in its partition, and the partitions' sizes, one row for
    each partition, give the offsets.
    """
    laid = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(laid.withColumn("_at", F.monotonically_increasing_id()), name)
    part = F.shiftright("_at", 33)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    starts = sizes.select(
        "_part", F.expr("sum(_n) over (order by _part) - _n").alias("_start")
    )
    return (
        rows.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn("pos", F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_part", "_start", "_at")
    )


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id written as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
