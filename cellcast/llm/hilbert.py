"""Shard documents along a Hilbert curve through several metadata dimensions.

Each dimension is quantised into 2^bits levels of about equally many rows.
Neighbours on the curve are neighbours in every dimension, so a run of the
curve written as one shard covers a narrow range of each of them, and readers
can skip shards by the minimum and maximum of any dimension.
"""

from __future__ import annotations

from collections import Counter
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.llm.common import stored, with_positions


def _text_code(col: Column, skip: int) -> Column:
    """Order-preserving number of a text: its six bytes after ``skip`` characters."""
    digits = F.hex(F.substring(col, skip + 1, 6).cast("binary"))
    return F.conv(F.rpad(F.substring(digits, 1, 12), 12, "0"), 16, 10).cast("double")


def _codes(df: DataFrame, dims: list[str]) -> dict[str, Column]:
    """A number for each dimension, in the order of its values."""
    texts = [d for d in dims if dict(df.dtypes)[d] == "string"]
    ends = df.agg(*[f(d).alias(f"{n}{i}") for i, d in enumerate(texts) for n, f in (("lo", F.min), ("hi", F.max))]).first() if texts else None
    shared = {d: len(commonprefix([ends[f"lo{i}"] or "", ends[f"hi{i}"] or ""])) for i, d in enumerate(texts)}
    return {d: _text_code(F.col(d), shared[d]) if d in shared else F.col(d).cast("double") for d in dims}


def quantise(df: DataFrame, dims: list[str], bits: int) -> list[Column]:
    """Levels 0 to 2^bits - 1 of each dimension, cut at approximate quantiles; null is level 0."""
    codes = _codes(df, dims)
    cuts = [i / 2**bits for i in range(1, 2**bits)]
    found = df.agg(*[F.percentile_approx(c, cuts, 10_000).alias(f"q{i}") for i, c in enumerate(codes.values())]).first()
    levels = []
    for i, code in enumerate(codes.values()):
        below = [F.when(code > bound, times).otherwise(0) for bound, times in Counter(found[f"q{i}"] or []).items()]
        levels.append(sum(below, F.lit(0)))
    return levels


def with_hilbert_index(df: DataFrame, levels: list[Column], bits: int, name: str = "curve") -> DataFrame:
    """Add the place on the Hilbert curve of the grid point that ``levels`` name.

    The coordinates are unfolded from the highest bit down (a swap or a
    reflection for each dimension), Gray-coded, and their bits interleaved.
    Each step is a projection of its own, so no expression is repeated.
    """
    x = [f"_h{i}" for i in range(len(levels))]
    df = df.withColumns({c: level.cast("long") for c, level in zip(x, levels)})
    for bit in range(bits - 1, 0, -1):
        low = F.lit((1 << bit) - 1)
        for c in x:
            is_set = F.col(c).bitwiseAND(1 << bit) != 0
            swap = F.col(x[0]).bitwiseXOR(F.col(c)).bitwiseAND(low)
            df = df.withColumn("_swap", F.when(is_set, low).otherwise(swap)).withColumn("_set", is_set)
            df = df.withColumn(x[0], F.col(x[0]).bitwiseXOR(F.col("_swap")))
            if c != x[0]:
                df = df.withColumn(c, F.when(F.col("_set"), F.col(c)).otherwise(F.col(c).bitwiseXOR(F.col("_swap"))))
    for before, c in zip(x, x[1:]):
        df = df.withColumn(c, F.col(c).bitwiseXOR(F.col(before)))
    df = df.withColumn("_turn", F.lit(0).cast("long"))
    for bit in range(bits - 1, 0, -1):
        flip = F.when(F.col(x[-1]).bitwiseAND(1 << bit) != 0, (1 << bit) - 1).otherwise(0)
        df = df.withColumn("_turn", F.col("_turn").bitwiseXOR(flip))
    place = F.lit(0).cast("long")
    for bit in range(bits - 1, -1, -1):
        for c in x:
            place = place * 2 + F.shiftright(F.col(c).bitwiseXOR(F.col("_turn")), bit).bitwiseAND(1)
    return df.withColumn(name, place).drop(*x, "_swap", "_set", "_turn")


def hilbert_shards(df: DataFrame, dims: list[str], key: str, shards: int = 8, bits: int = 4) -> DataFrame:
    """Cut the rows, in curve order, into ``shards`` runs whose row counts differ by one at most.

    Adds ``curve`` (place on the curve), ``shard`` (from 0) and ``slot`` (place
    in the shard, from 0); input columns of these names are replaced.  Rows
    equal on the curve follow ``key``, so a value that most rows share is cut
    like any other.  Nulls count as the lowest level; an empty table gives an
    empty table; with fewer rows than shards some shards stay empty.
    """
    df = stored(df.drop("curve", "shard", "slot", "pos"), "to_shard")
    placed = with_hilbert_index(df, quantise(df, dims, bits), bits)
    rows = with_positions(placed, [F.col("curve"), F.col(key)], "hilbert")
    total = rows.count()
    shard = F.expr(f"((pos + 1) * {shards} - 1) div {max(total, 1)}")
    return (
        rows.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("pos") - F.expr(f"(cast(shard as bigint) * {total}) div {shards}"))
        .drop("pos")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as Parquet files of its own, in curve order."""
    parts = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    parts.write.partitionBy("shard").parquet(path)
