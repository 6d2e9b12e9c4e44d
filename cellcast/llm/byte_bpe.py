"""Byte-level BPE encoding and decoding by recursive queries.

Spark splits the texts into pieces.  Each task keeps an embedded DuckDB with the
merge table; there a piece is a set of token-position rows, starting from its
bytes.  A recursive query joins the rows with the merge table and contracts the
leftmost pair of minimum rank of every piece until nothing merges.  An ordered
aggregation over the same rows turns ids back into bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of the rank files, with white space spelled as a Unicode property.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)
ROWS = 1000  # documents handled at once
BYTES = 1 << 18  # bytes of new pieces in one query
STEPS = 64  # contractions of a piece in one query; longer pieces go on in the next
REMEMBERED = 400_000  # pieces kept between batches

_CONTRACT = f"""
WITH RECURSIVE bpe AS (
    SELECT 0::INT AS step, piece, pos, id, next_at, next_id FROM tokens
    UNION ALL (
        WITH best AS (
            SELECT piece, min((m.id::BIGINT << 32) + pos) AS pick, arg_min(next_at, (m.id::BIGINT << 32) + pos) AS gone
            FROM bpe JOIN merges m ON m.first = bpe.id AND m.second = next_id
            WHERE step < {STEPS}
            GROUP BY piece
        ), pair AS (
            SELECT b.piece, (pick & 4294967295)::INT AS kept, (pick >> 32)::INT AS merged, gone, b.next_at AS after_at, b.next_id AS after_id
            FROM best JOIN bpe b ON b.piece = best.piece AND b.pos = gone
        )
        SELECT step + 1, b.piece, pos,
            CASE WHEN pos = kept THEN merged ELSE id END,
            CASE WHEN pos = kept THEN after_at ELSE next_at END,
            CASE WHEN pos = kept THEN after_id WHEN next_at = kept THEN merged ELSE next_id END
        FROM bpe b JOIN pair ON b.piece = pair.piece
        WHERE pos <> gone
    )
)
SELECT step, piece, pos, id, next_at, next_id
FROM bpe JOIN (SELECT piece, max(step) AS step FROM bpe GROUP BY piece) USING (piece, step)
"""

_DECODE = """
SELECT piece, string_agg(hex(bytes), '' ORDER BY pos) AS bytes
FROM tokens JOIN vocabulary USING (id) GROUP BY piece ORDER BY piece
"""


def read_ranks(path: str) -> bytes:
    """A rank file (base64 token and rank on each line), or the bytes of the file in a folder's default name."""
    if os.path.isdir(path):
        path = os.path.join(path, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


class ByteBpe:
    """The vocabulary of a rank file in an embedded database."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        ranks = self.ranks
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        first, second, merged = (pa.array(column, pa.int32()) for column in zip(*merges))
        self._table("merges", first=first, second=second, id=merged)
        self._table("vocabulary", id=pa.array(ranks.values(), pa.int32()), bytes=pa.array(ranks.keys(), pa.binary()))
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def encode(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of every piece; a piece that is a token itself is that token."""
        found = [np.array([self.ranks[p]]) if p in self.ranks else np.zeros(0, int) for p in pieces]
        open_pieces = np.array([i for i, p in enumerate(pieces) if p not in self.ranks and p], dtype=np.int32)
        if not len(open_pieces):
            return found
        sizes = np.array([len(pieces[i]) for i in open_pieces])
        ids = self.of_byte[np.frombuffer(b"".join(pieces[i] for i in open_pieces), dtype=np.uint8)]
        at = (np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
        last = np.append(at[1:] == 0, True)
        state = {
            "piece": np.repeat(open_pieces, sizes), "pos": at, "id": ids,
            "next_at": np.where(last, -1, at + 1).astype(np.int32),
            "next_id": np.where(last, -1, np.append(ids[1:], -1)).astype(np.int32),
        }
        while len(state["piece"]):
            self._table("tokens", **{k: pa.array(v) for k, v in state.items()})
            rows = {k: v.to_numpy() for k, v in zip(("step", *state), self.db.sql(_CONTRACT).to_arrow_table().columns)}
            going = rows.pop("step") == STEPS
            done = np.flatnonzero(~going)
            done = done[np.lexsort((rows["pos"][done], rows["piece"][done]))]
            names, starts = np.unique(rows["piece"][done], return_index=True)
            for name, part in zip(names, np.split(rows["id"][done], starts[1:])):
                found[name] = part
            state = {k: v[going] for k, v in rows.items()}
        return found

    def decode(self, sequences: list[np.ndarray]) -> list[bytes]:
        """Bytes of every sequence of ids."""
        sizes = [len(s) for s in sequences]
        self._table(
            "tokens",
            piece=pa.array(np.repeat(np.arange(len(sizes)), sizes)),
            pos=pa.array(np.arange(sum(sizes))),
            id=pa.array(np.concatenate([np.zeros(0, int), *sequences]).astype(np.int32)),
        )
        found = self.db.sql(_DECODE).to_arrow_table().to_pydict()
        texts = dict(zip(found["piece"], found["bytes"]))
        return [bytes.fromhex(texts.get(i, "")) for i in range(len(sizes))]

    def look_up(self, pieces: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Ids (little-endian, 32 bits each) and decoded bytes of every piece; new ones are encoded first."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        at = 0
        while at < len(new):
            end, size = at, 0
            while end < len(new) and (size < BYTES or end == at):
                size += len(new[end])
                end += 1
            ids = self.encode([p.encode("utf-8", "surrogatepass") for p in new[at:end]])
            for piece, own, text in zip(new[at:end], ids, self.decode(ids)):
                self.known[piece] = own.astype("<u4").tobytes(), text
            at = end
        both = [self.known[p] for p in pieces]
        return [b[0] for b in both], [b[1] for b in both]


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> ByteBpe:
    """The vocabulary of a rank file, opened once in each Python process."""
    return ByteBpe(rank_file)


def encode_and_decode(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """For every row of ``docs``: doc_id, ids and decoded.

    ``ids`` holds the token ids of the whole ``text``, 32 bits each, low byte
    first; ``decoded`` the bytes that these ids stand for.  A null text is an
    empty text and has no ids.  Each distinct piece of a batch is encoded and
    decoded once.  The rank file (about a megabyte) travels with the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(shared.value)
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            pieces = batch.column("pieces")
            coded = pieces.flatten().dictionary_encode()
            ids, texts = bpe.look_up(coded.dictionary.to_pylist())
            own = coded.indices.to_numpy()
            ends = np.cumsum(pieces.value_lengths().to_numpy())
            rows = [part.tolist() for part in np.split(own, ends[:-1])]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "ids": pa.array([b"".join([ids[i] for i in row]) for row in rows], pa.binary()),
                "decoded": pa.array([b"".join([texts[i] for i in row]) for row in rows], pa.binary()),
            })

    pieces = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(SPLIT), F.lit(0))
    return docs.select(F.col("doc_id").cast("long"), pieces.alias("pieces")).mapInArrow(run, "doc_id long, ids binary, decoded binary")
