"""Token counts of the documents in flat token files.

A flat file holds nothing but token ids of a fixed width; an end-of-document id
follows each document and no index tells where.  The files are cut into blocks,
each block is searched for the separator at once, and a prefix scan over the
blocks carries the last separator forward, so that documents which span blocks
are measured whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 1 << 20  # tokens


def document_token_counts(spark: SparkSession, path: str, separator: int, width: int = 2, block: int = BLOCK) -> DataFrame:
    """For every document of the files under ``path``: file, slot, start and n_tokens.

    ``slot`` numbers the documents of a file from 0, ``start`` is the first
    token's place and ``n_tokens`` leaves out the separator.  Documents may be
    empty.  Tokens after a file's last separator are a document as well.  Ids
    are unsigned, ``width`` bytes each, low byte first.
    """
    size = block * width
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    cut = F.expr(f"transform(sequence(0, (length - 1) div {size}), i -> substring(content, cast(i * {size} + 1 as int), {size}))")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for number, data in zip(batch.column("block").to_pylist(), batch.column("data")):
                ids = np.frombuffer(data.as_buffer(), dtype=f"<u{width}")
                found.append(np.flatnonzero(ids == separator) + number * block)
                sizes.append(number * block + len(ids))
            yield pa.record_batch({
                "file": batch.column("file"), "block": batch.column("block"),
                "ends": pa.array(found, pa.list_(pa.int64())), "until": pa.array(sizes, pa.int64()),
            })

    blocks = files.select(F.col("path").alias("file"), F.posexplode(cut).alias("block", "data")).mapInArrow(
        scan, "file string, block int, ends array<long>, until long"
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    stitched = blocks.withColumns({
        "previous": F.coalesce(F.last(last, ignorenulls=True).over(before), F.lit(-1)),
        "slots": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)),
        "is_last": F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull(),
    })
    # The end of the file closes a document that has tokens but no separator.
    open_end = F.col("is_last") & (F.col("until") - 1 > F.greatest(F.coalesce(last, F.lit(-1)), F.col("previous")))
    ends = F.when(open_end, F.concat("ends", F.array("until"))).otherwise(F.col("ends"))
    starts = F.expr("transform(ends, (e, i) -> if(i = 0, previous, ends[i - 1]) + 1)")
    return (
        stitched.withColumn("ends", ends)
        .select("file", "slots", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("nth", "at"))
        .select("file", (F.col("slots") + F.col("nth")).alias("slot"), "at.start", (F.col("at.end") - F.col("at.start")).alias("n_tokens"))
    )
