"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within d bits of each other also have bit counts per segment
whose Manhattan distance is at most d.  The counts therefore span a space in
which links can be searched: its axes are cut into runs, and vectors within
distance d agree on all but d of the runs, so they meet in the grid cell of at
least one choice of the other runs.  Inside a cell the Manhattan distance is
checked as a lower bound and the bit distance exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.llm.bloom import without_ids
from cellcast.llm.common import stored
from cellcast.llm.components import connected_components, local_labels

SEED = 42
# A cell with more fingerprints is compared block by block, each pair of blocks on its own.
BLOCK = 2048
# Shingles whose bits are unpacked at once.
CHUNK = 1 << 16


def fingerprint_of(text: str | None, words: int) -> int:
    """64-bit SimHash over shingles of ``words`` words, repeats included.

    A-Z count as lower case.  A text with fewer words is one shingle; without
    any word the fingerprint is zero.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    spans = list(zip(starts[:n].tolist(), ends[-n:].tolist()))
    digest, bits = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, n, CHUNK):
        part = np.array([digest(line[a:b], SEED) for a, b in spans[at : at + CHUNK]], dtype=">u8")
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > n).tobytes(), "big", signed=True)


def fingerprints(text: Column, words: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words) for t in texts], dtype="int64")

    return of(text)


def count_code(fingerprint: Column) -> Column:
    """Bit counts (0 to 2) of the 32 two-bit segments, in unary.

    Count 0 is 00, 1 is 01 and 2 is 11, so the bits in which two codes differ
    are the Manhattan distance of the counts.
    """
    low = F.lit(0x5555555555555555)
    shifted = F.shiftrightunsigned(fingerprint, 1)
    return fingerprint.bitwiseOR(shifted).bitwiseAND(low).bitwiseOR(F.shiftleft(fingerprint.bitwiseAND(shifted).bitwiseAND(low), 1))


def _cell_masks(runs: int, distance: int) -> list[int]:
    """Signed 64-bit masks that keep all but ``distance`` of the runs of segments."""
    cuts = [2 * round(i * 32 / runs) for i in range(runs + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(c) for c in combinations(parts, runs - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _unary_counts(x: np.ndarray) -> np.ndarray:
    low = np.uint64(0x5555555555555555)
    half = x >> np.uint64(1)
    return ((x | half) & low) | ((x & half & low) << np.uint64(1))


def _cell_links(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links (a, b) that hold the close fingerprints of each cell together.

    The rows arrive sorted by cell; the last cell of a batch waits for the
    next one.  Rows i and i + k of all cells are compared at once, for k = 1,
    2, ...; of the links found, each fingerprint returns the one to the
    smallest it reaches.
    """
    keys = ["mask", "cell", "left", "right"]

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        same = (rows[keys].to_numpy()[1:] == rows[keys].to_numpy()[:-1]).all(axis=1)
        cuts = np.flatnonzero(~same) + 1
        end = np.repeat(np.append(cuts, len(rows)), np.diff(np.concatenate([[0], cuts, [len(rows)]])))
        x = rows["fingerprint"].to_numpy().astype(np.uint64)
        counts = _unary_counts(x)
        label, a, b, held = np.arange(len(x)), [], [], 0

        def settle() -> None:
            nonlocal label, a, b, held
            label = local_labels(len(x), np.concatenate([np.arange(len(x)), *a]), np.concatenate([label, *b]))
            a, b, held = [], [], 0

        at, step = np.arange(len(x)), 1
        while len(at := at[at + step < end[at]]):
            near = at[np.bitwise_count(counts[at] ^ counts[at + step]) <= distance]
            near = near[np.bitwise_count(x[near] ^ x[near + step]) <= distance]
            a.append(near)
            b.append(near + step)
            held += len(near)
            if held > 1 << 22:
                settle()
            step += 1
        settle()
        moved = np.flatnonzero(label != np.arange(len(x)))
        found = rows["fingerprint"].to_numpy()
        return pd.DataFrame({"a": found[moved], "b": found[label[moved]]})

    waiting = None
    for batch in batches:
        rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
        waiting, ready = rows[last], rows[~last]
        if len(ready):
            yield links(ready)
    if waiting is not None and len(waiting):
        yield links(waiting)


def link_fingerprints(prints: DataFrame, distance: int = 3, runs: int = 6) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``distance`` bits.

    More runs make the grid finer: with 6 runs and 3 bits a cell fixes half of
    the counts, which about one random pair in seven million shares.
    """
    masks = _cell_masks(runs, distance)
    code = count_code(F.col("fingerprint"))
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), code.bitwiseAND(F.lit(m)).alias("cell")) for i, m in enumerate(masks)]))
    placed = prints.select("fingerprint", each.alias("at")).select("fingerprint", "at.*")
    full = placed.groupBy("mask", "cell").count().where("count > 1")
    blocks = F.expr(f"cast(ceil(count / {BLOCK}) as int)")
    own = F.pmod(F.hash("fingerprint"), F.col("blocks"))
    met = (
        placed.join(full.withColumn("blocks", blocks).drop("count"), ["mask", "cell"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("mask", "cell", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "fingerprint")
    )
    dealt = met.repartition("mask", "cell", "left", "right").sortWithinPartitions("mask", "cell", "left", "right")
    return dealt.mapInPandas(lambda batches: _cell_links(batches, distance), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """For every row: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in ``distance`` bits or fewer; null ids are never the smallest.
    Null and empty texts share the fingerprint zero.
    """
    rows = stored(docs.select("doc_id", fingerprints(F.col("text"), words).alias("fingerprint")), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(link_fingerprints(prints, distance))
    groups = prints.join(parts, prints.fingerprint == parts.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    first = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(first, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """The documents, with all their columns, of which exactly one row stays from each group: the smallest doc_id.

    Rows are told apart by their number, so null and repeated ids do no harm.
    An input column named ``_row`` is not returned.
    """
    rows = stored(docs.drop("_row").withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    marked = near_duplicates(rows.select(order.alias("doc_id"), "text"), words, distance)
    return without_ids(rows, marked.where("doc_id._row <> component_id._row").select("doc_id._row"), "_row").drop("_row")
