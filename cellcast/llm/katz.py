"""Katz backoff language model over words, as partitioned n-gram tables.

An n-gram seen in training keeps its Good-Turing discounted share of its
history.  What the discount frees goes to the words never seen after that
history, in proportion to their probability one order lower, so that the
probabilities after every history add up to one.  Scoring is the same
recursion: each token takes the longest n-gram that the tables know.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.llm.common import stored

DELTA = 0.1  # added to each count of single words, and the count of an unknown one
DISCOUNTED = 5  # larger counts are taken as they are
PARTS = 32
END = ""  # mark after each document; no word is empty


def tokens(docs: DataFrame, order: int, *keep: Column) -> DataFrame:
    """A row for each token: ``keep``, its word ``g1`` and, for each order n from 2, the history ``h<n>``.

    Words are runs without ASCII white space, A-Z as lower case; each document
    ends with a mark, which is also the history of a first word.  Words and
    histories are 64-bit hashes; see ``gram``.
    """
    text = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    line = F.concat(F.array_repeat(F.lit(END), order - 1), words, F.array(F.lit(END)))
    rows = docs.select(*keep, F.transform(line, lambda w: F.xxhash64(w)).alias("_line"))
    back = ", ".join(f"_line[i + {order - 1 - b}] as w{b}" for b in range(order))
    rows = rows.withColumn("_at", F.explode(F.expr(f"transform(sequence(0, size(_line) - {order}), i -> struct({back}))"))).drop("_line")
    columns = {"g1": F.col("_at.w0")}
    for n in range(2, order + 1):
        columns[f"h{n}"] = F.xxhash64(*[F.col(f"_at.w{b}") for b in range(1, n)])
    return rows.withColumns(columns).drop("_at")


def gram(n: int) -> Column:
    """``g<n>``, the 64-bit hash of a token's word and its history of order n."""
    return F.xxhash64("g1", f"h{n}").alias(f"g{n}")


def good_turing(seen: dict[int, int]) -> dict[int, float]:
    """Factor of each count up to DISCOUNTED, from how many n-grams have each count.

    Where the sample is too small for a factor between 0 and 1, half an
    occurrence is taken off instead.
    """
    def times(r: int) -> int:
        return seen.get(r, 0)

    top = (DISCOUNTED + 1) * times(DISCOUNTED + 1) / max(times(1), 1)
    factors = {}
    for r in range(1, DISCOUNTED + 1):
        found = ((r + 1) * times(r + 1) / (r * max(times(r), 1)) - top) / (1 - top) if top < 1 else 0
        factors[r] = found if 0 < found < 1 else (r - 0.5) / r
    return factors


@dataclass
class KatzModel:
    """``words`` holds (g1, count); ``grams`` and ``weights``, by order, (g<n>, p, count) and (h<n>, weight).

    ``count`` is always that of the single word in training.
    """

    order: int
    train_tokens: int
    vocabulary: int
    words: DataFrame
    grams: dict[int, DataFrame]
    weights: dict[int, DataFrame]

    def with_probability(self, rows: DataFrame, order: int | None = None) -> DataFrame:
        """Add ``count`` and ``p``, the word's probability after its history, to rows of ``tokens``."""
        order = order or self.order
        if order == 1:
            rows = rows.join(self.words, "g1", "left").withColumn("count", F.coalesce("count", F.lit(0)))
            return rows.withColumn("p", (F.col("count") + DELTA) / (self.train_tokens + DELTA * (self.vocabulary + 1)))
        lower = self.with_probability(rows, order - 1).withColumnRenamed("p", "_lower")
        known = self.grams[order].select(f"g{order}", F.col("p").alias("_seen"))
        seen = lower.withColumn(f"g{order}", gram(order)).join(known, f"g{order}", "left").drop(f"g{order}")
        weighted = seen.join(self.weights[order], f"h{order}", "left")
        return weighted.withColumn("p", F.coalesce("_seen", F.coalesce("weight", F.lit(1.0)) * F.col("_lower"))).drop("_lower", "_seen", "weight")


def _table(df: DataFrame, key: str, name: str) -> DataFrame:
    return stored(df.repartition(PARTS, key).sortWithinPartitions(key), name)


def fit(rows: DataFrame, order: int) -> KatzModel:
    """Count the n-grams of ``tokens`` rows, discount them and normalise the backoff weights."""
    words = _table(rows.groupBy("g1").count(), "g1", "words")
    size = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    model = KatzModel(order, size["n"], size["v"], words, {}, {})
    for n in range(2, order + 1):
        counted = rows.groupBy("g1", *[f"h{m}" for m in range(2, n + 1)]).agg(F.count("*").alias("times"))
        below = model.with_probability(counted, n - 1).select(f"h{n}", gram(n), "times", "count", F.col("p").alias("below"))
        below = stored(below, "counts")
        seen = {r["times"]: r["count"] for r in below.where(F.col("times") <= DISCOUNTED + 1).groupBy("times").count().collect()}
        factor = F.create_map(*[F.lit(x) for pair in good_turing(seen).items() for x in pair])
        kept = F.col("times") * F.coalesce(factor[F.col("times").cast("int")], F.lit(1.0))
        sums = below.groupBy(f"h{n}").agg(F.sum("times").alias("total"), F.sum(kept).alias("kept"), F.sum("below").alias("below"))
        # Where no count was small enough to be discounted, one more occurrence stands for all unseen words.
        sums = stored(sums.withColumn("total", F.col("total") + (F.col("kept") >= F.col("total")).cast("int")), "histories")
        shares = below.join(sums.select(f"h{n}", "total"), f"h{n}").select(f"g{n}", (kept / F.col("total")).alias("p"), "count")
        model.grams[n] = _table(shares, f"g{n}", "grams")
        model.weights[n] = _table(
            sums.select(f"h{n}", ((1 - F.col("kept") / F.col("total")) / (1 - F.col("below"))).alias("weight")), f"h{n}", "weights"
        )
    return model


def score_documents(docs: DataFrame, held_out: Column, order: int = 2) -> DataFrame:
    """Score whole texts by a model of those that are not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score (both log10).  ``base_score`` uses single words only.  A null text is
    empty: its end mark is its only token.  ``order`` is 2 or more.

    The tables know every n-gram of the training texts, so their tokens need a
    single lookup; only held-out texts (and those where ``held_out`` is null,
    which are not learned from) can back off.
    """
    rows = tokens(docs, order, F.col("doc_id"), held_out.alias("held_out"))
    learned = F.coalesce(~F.col("held_out"), F.lit(False))
    model = fit(rows.where(learned), order)
    found = ["doc_id", "held_out", "count", "p"]
    known = rows.where(learned).select("doc_id", "held_out", gram(order)).join(model.grams[order], f"g{order}").select(found)
    new = model.with_probability(rows.where(~learned)).select(found)
    single = (F.col("count") + DELTA) / (model.train_tokens + DELTA * (model.vocabulary + 1))
    return known.unionByName(new).groupBy("doc_id", "held_out").agg(
        F.count("*").alias("n_tokens"),
        F.count(F.when(F.col("count") > 0, 1)).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.sum(F.log10(single)).alias("base_score"),
        F.sum(F.log10("p")).alias("score"),
    )
