"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are placed from the longest to the shortest, each in the open sequence
with the least room that it still fits.  If it fits none, a new one is opened, of
the permitted length that costs least per token with what is left to place.  In
the end each sequence shrinks to the smallest permitted length that holds its
contents.  Documents of equal length are interchangeable, so all this is planned
on the number of documents of each length: a table no longer than the longest
sequence, whatever the size of the corpus.  Spark numbers the documents and places
them.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, bisect_right, insort
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.common import stored, with_positions

CAPACITIES = (2048, 4096, 8192)
# The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RUN = "length int, first long, last long, bin long, each long, base long, capacity int"


def plan_bins(counts: dict[int, int], capacities: tuple[int, ...]) -> list[tuple[int, int, int, int, int, int, int]]:
    """Runs (length, first, last, bin, each, base, capacity) that place all documents.

    Documents are numbered from the longest length down.  Those from ``first``
    to ``last`` go to consecutive sequences from ``bin`` on, ``each`` to a
    sequence, starting at offset ``base``.
    """
    left = dict(counts)
    # below[x]: the longest length up to x that may still have documents.
    below = list(range(max(capacities) + 1))

    def longest(room: int) -> int:
        while below[room] and not left.get(below[room], 0):
            below[room] = below[below[room] - 1]
        return below[room]

    def filled(capacity: int) -> int:
        """Tokens in a new sequence that takes the longest documents that still fit."""
        room = capacity
        length = longest(room)
        while length:
            room -= min(left[length], room // length) * length
            length = longest(min(room, length - 1))
        return capacity - room

    def smallest(content: int) -> int:
        return min(c for c in capacities if c >= content)

    def cheapest(length: int) -> int:
        return min((c for c in sorted(capacities, reverse=True) if c >= length), key=lambda c: smallest(filled(c)) / filled(c))

    rooms: list[int] = []  # in order
    open_bins: dict[int, list[tuple[int, int, int]]] = {}  # by room: first bin, number, length when opened
    runs, bins, number = [], 0, 0

    def leave_open(room: int, first: int, many: int, opened: int) -> None:
        if many:
            if room not in open_bins:
                insort(rooms, room)
            heappush(open_bins.setdefault(room, []), (first, many, opened))

    for length in sorted(counts, reverse=True):
        while left[length]:
            tightest = bisect_left(rooms, length)
            if tightest < len(rooms):
                room = rooms[tightest]
                first, many, opened = heappop(open_bins[room])  # of equal ones, the first opened
                if not open_bins[room]:
                    del open_bins[room], rooms[tightest]
            else:
                room = opened = cheapest(length)
                first, many = bins, -(-left[length] // (room // length))
                bins += many
            # The sequence just used is the tightest again as long as it has room.
            each = room // length
            whole = min(many, left[length] // each)
            for start, used, each in ((first, whole, each), (first + whole, 1, left[length] - whole * each)):
                if used and each and start < first + many:
                    runs.append((length, number, number + used * each - 1, start, each, opened - room, used))
                    leave_open(room - each * length, start, used, opened)
                    number += used * each
                    left[length] -= used * each
                    many, first = many - (start + used - first), start + used
            leave_open(room, first, many, opened)

    final = sorted((first, smallest(opened - room)) for room, groups in open_bins.items() for first, _, opened in groups)
    edges = [first for first, _ in final]
    placed = []
    for length, number, _, first, each, base, used in runs:
        at, end = bisect_right(edges, first) - 1, first + used
        while first < end:
            stop = min(end, edges[at + 1]) if at + 1 < len(edges) else end
            placed.append((length, number, number + (stop - first) * each - 1, first, each, base, final[at][1]))
            number, first, at = number + (stop - first) * each, stop, at + 1
    return placed


def pack(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Place every document of (doc_id, n_tokens) in a sequence.

    Returns doc_id, row, piece, start, length, bin_id, bin_offset and capacity.  A
    document longer than the longest sequence is cut into pieces of that
    length and a rest; ``start`` is a piece's first token.  A null or zero
    n_tokens takes no room and gets no row.  ``row`` is a number of the input
    row, which tells the pieces of rows with the same or no doc_id apart.
    """
    most = max(capacities)
    numbered = stored(docs.select("doc_id", F.col("n_tokens").cast("long").alias("n"), F.monotonically_increasing_id().alias("row")), "text_sizes")
    pieces = numbered.where("n > 0").select(
        "doc_id", "row", F.explode(F.expr(f"sequence(0, (n - 1) div {most})")).alias("piece"), "n"
    )
    pieces = pieces.select(
        "doc_id", "row", F.col("piece").cast("int").alias("piece"), (F.col("piece") * most).alias("start"),
        F.least(F.lit(most), F.col("n") - F.col("piece") * most).cast("int").alias("length"),
    )
    placed = with_positions(pieces, [F.desc("length"), F.col("row"), F.col("piece")], "to_pack")
    counts = {r["length"]: r["count"] for r in placed.groupBy("length").count().collect()}
    # At most a few runs for each length, so their table is bounded by the capacities.
    runs = docs.sparkSession.createDataFrame(plan_bins(counts, capacities), _RUN)
    nth = F.col("pos") - F.col("first")
    return placed.join(F.broadcast(runs), "length").where("pos between first and last").select(
        "doc_id", "row", "piece", "start", "length",
        (F.col("bin") + F.floor(nth / F.col("each"))).alias("bin_id"),
        (F.col("base") + nth % F.col("each") * F.col("length")).alias("bin_offset"),
        "capacity",
    )


@lru_cache(maxsize=2)
def encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def pack_documents(docs: DataFrame, rank_file: bytes, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Pack whole texts, measured in tokens of the byte-level BPE ``rank_file`` and one end mark each (null: the mark alone)."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        encode = encoding(shared.value).encode_to_numpy
        return pd.Series([len(encode(text or "", disallowed_special=())) + 1 for text in texts], dtype="int64")

    return pack(docs.select("doc_id", tokens("text").alias("n_tokens")), capacities)
