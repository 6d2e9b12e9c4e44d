"""Bloom filters as small tables of bitmaps, built and read with SQL functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.llm.common import stored

# Bound of a filter: 2^28 cells are a broadcast of 32 MB.  Over more values than
# it can tell apart it lets more rows pass; callers compare those exactly.
MAX_BITS = 28
CELLS_PER_VALUE = 16


def _cells(value: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(value, F.lit(i)), F.lit(1 << bits)) for i in range(2)]


@dataclass
class BloomFilter:
    bitmaps: DataFrame  # bucket, bits
    bits: int

    @classmethod
    def of(cls, values: DataFrame, hits: int = 1) -> BloomFilter:
        """Filter over the only column of ``values``; its cells are those hit ``hits`` times or more."""
        bits = min(MAX_BITS, max(15, (values.count() * CELLS_PER_VALUE).bit_length()))
        hit = values.select(F.explode(F.array(*_cells(F.col(values.columns[0]), bits))).alias("cell"))
        hit = hit.groupBy("cell").count().where(F.col("count") >= hits)
        maps = hit.groupBy(F.expr("bitmap_bucket_number(cell)").alias("bucket"))
        return cls(stored(maps.agg(F.expr("bitmap_construct_agg(bitmap_bit_position(cell))").alias("bits")), "bloom"), bits)

    def mark(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add a boolean column: false proves that the value did not hit the filter's cells."""
        names = [c for c in rows.columns if c != name]
        found = F.lit(True)
        for i, cell in enumerate(_cells(value, self.bits)):
            maps = self.bitmaps.select(F.col("bucket").alias(f"_bucket{i}"), F.col("bits").alias(f"_bits{i}"))
            rows = rows.withColumn(f"_cell{i}", cell)
            rows = rows.join(F.broadcast(maps), F.expr(f"bitmap_bucket_number(_cell{i}) = _bucket{i}"), "left")
            at = f"cast(bitmap_bit_position(_cell{i}) as int)"
            byte = f"cast(conv(hex(substring(_bits{i}, {at} div 8 + 1, 1)), 16, 10) as int)"
            found = found & F.coalesce(F.expr(f"({byte} & shiftleft(1, {at} % 8)) <> 0"), F.lit(False))
        return rows.select(*names, found.alias(name))


def without_ids(docs: DataFrame, gone: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose ``key`` is not in the only column of ``gone``.

    Only documents that hit a Bloom filter of these ids are shuffled.
    """
    gone = gone.select(F.col(gone.columns[0]).alias("_gone"))
    marked = BloomFilter.of(gone).mark(docs, F.col(key), "_maybe")
    held = marked.where("_maybe").join(gone, F.col(key).eqNullSafe(F.col("_gone")), "left_anti")
    return marked.where("not _maybe").unionByName(held).drop("_maybe")
