"""How the vocabulary of each source differs from other sources of its language, term by term.

Every source is compared with every other one over all terms of the language.
The work is cut along three axes: a task owns a block of sources, another block
of sources and a slice of the terms.  It gets only the counts that fall into its
cell, computes the sums of all its pairs there, and the sums of a pair are added
up along the axis of terms.  A cell has a fixed size, so neither a large source
nor a common language makes a large task.

Shares are whole billionths and all arithmetic is exact, so a result depends
neither on the order of the rows nor on how the cells are cut.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.llm.common import stored

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SOURCES = 16  # in a block
TERMS = 16_384  # in a slice
HELD = 300_000  # counts that a task holds before it hands them on
# Letters of a term as bytes: A-Z in lower case, and all of UTF-8 beyond ASCII.
_LETTERS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs): occurrences, and documents that hold the term.  Null values are empty texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        times, docs = defaultdict(Counter), defaultdict(Counter)

        def rows() -> pd.DataFrame:
            found = [(*group, term.decode(), n, docs[group][term]) for group, terms in times.items() for term, n in terms.items()]
            return pd.DataFrame(found, columns=["lang", "source", "term", "count", "docs"])

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = Counter(text.encode().translate(_LETTERS).split())
                times[lang, source].update(terms)
                docs[lang, source].update(terms.keys())
            if sum(map(len, times.values())) > HELD:
                yield rows()
                times.clear()
                docs.clear()
        if times:
            yield rows()

    # One shuffle serves the counts of a source and those of a whole language.
    parts = docs.select("lang", "source", "text").mapInPandas(count, "lang string, source string, term string, count long, docs long")
    return parts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, vocabulary: Column) -> Column:
    """One more than the billionths that a term has of all occurrences, each term counted once more."""
    wide = "decimal(38,0)"
    scaled = (count + 1).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    return 1 + F.coalesce(F.call_function("div", scaled.cast(wide), F.nullif(total + vocabulary, F.lit(0)).cast(wide)), F.lit(0))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Partial sums of all pairs of one cell.

    A row without a term states a source's share of any term that it lacks.
    Terms that both sources lack are the same everywhere: they are added in one
    step, in the slice whose rows hold the vocabulary's size.
    """
    lang, first, second, _ = key
    group, names = pd.factorize(rows["source"])
    p, lacking = rows["p"].to_numpy(), rows["term"].isna().to_numpy()
    absent, block = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    absent[group[lacking]], block[group] = p[lacking], rows["block"].to_numpy()
    term, terms = pd.factorize(rows["term"][~lacking])
    shares = np.repeat(absent[:, None], len(terms), axis=1)
    shares[group[~lacking], term] = p[~lacking]
    everywhere = int(rows["vocabulary"].max()) - len(terms)
    found = []
    for a in np.flatnonzero(block == first):
        others = np.flatnonzero((block == second) & (np.arange(len(names)) > (a if first == second else -1)))
        squares, rest = (shares[others] - shares[a]) ** 2, (absent[others] - absent[a]) ** 2
        there = (squares // shares[others]).sum(axis=1) + everywhere * (rest // absent[others])
        back = (squares // shares[a]).sum(axis=1) + everywhere * (rest // absent[a])
        found += [(lang, names[a], names[b], v) for b, v in zip(others, there)]
        found += [(lang, names[b], names[a], v) for b, v in zip(others, back)]
    return pd.DataFrame(found, columns=["lang", "source", "item", "value"])


def compare_sources(terms: DataFrame, groups: DataFrame, sources: int = SOURCES, slice_terms: int = TERMS) -> DataFrame:
    """(lang, source, item, value) for each ordered pair of sources of a language.

    ``terms`` holds lang, source, term and its share ``p``; ``groups`` every lang
    and source with ``absent``, ``sources`` and ``vocabulary``.
    """
    groups = groups.withColumns({
        "blocks": F.ceil(F.col("sources") / sources),
        "slices": F.greatest(F.ceil(F.col("vocabulary") / slice_terms), F.lit(1)),
    }).withColumn("block", F.pmod(F.xxhash64("source"), F.col("blocks")))
    place = ["lang", "source", "block", "blocks"]
    # Each source states its share of absent terms in every slice, and the size of the vocabulary in one.
    stated = groups.select("*", F.explode(F.expr("sequence(0, slices - 1)")).alias("slice")).select(
        *place, "slice", F.lit(None).cast("string").alias("term"), F.col("absent").alias("p"),
        F.when(F.col("slice") == 0, F.col("vocabulary")).otherwise(0).alias("vocabulary"),
    )
    held = terms.select("lang", "source", "term", "p").join(groups.select(*place, "slices"), ["lang", "source"]).select(
        *place, F.pmod(F.xxhash64("term"), F.col("slices")).alias("slice"), "term", "p", F.lit(0).cast("long").alias("vocabulary")
    )
    rows = stated.unionByName(held).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    cell = [F.col("lang"), F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), F.col("slice")]
    parts = rows.select(*cell, "source", "block", "term", "p", "vocabulary").groupBy("lang", "first", "second", "slice").applyInPandas(
        _compare, "lang string, source string, item string, value long"
    )
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, top: int = TOP_TERMS, min_docs: int = MIN_DOCUMENTS,
                      sources: int = SOURCES, slice_terms: int = TERMS) -> DataFrame:
    """Divergence of every source from each other source of its language, and the terms that set it apart.

    Returns lang, source, part, item, value and rank.  Part ``pair`` compares a
    source with each other one over all terms that at least ``min_docs``
    documents of the language hold; part ``term`` lists up to ``top`` terms that
    the source uses more than its language does.  Larger values come first, then
    items in text order.  Null lang, source and text are empty; a source without
    terms is compared like any other, and one alone in its language has no pair.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    term = Window.partitionBy("lang", "term")
    counts = count_terms(docs).withColumns({
        "whole": F.sum("count").over(term), "held_by": F.sum("docs").over(term),
        "first": F.row_number().over(term.orderBy("source")) == 1,
    })
    kept = stored(counts.where(F.col("held_by") >= min_docs).select("lang", "source", "term", "count", "whole", "first"), "terms")
    langs = kept.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_if("first").alias("vocabulary"))
    every = docs.groupBy("lang", "source").agg(F.count("*").alias("documents"))
    totals = every.join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
    groups = totals.join(every.groupBy("lang").agg(F.count("*").alias("sources")), "lang").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "lang_total", "vocabulary"])
    groups = stored(groups.withColumn("absent", share(F.lit(0), F.col("total"), F.col("vocabulary"))), "sources")

    shares = kept.join(groups.select("lang", "source", "total", "lang_total", "vocabulary"), ["lang", "source"]).select(
        "lang", "source", "term",
        share(F.col("count"), F.col("total"), F.col("vocabulary")).alias("p"),
        share(F.col("whole"), F.col("lang_total"), F.col("vocabulary")).alias("q"),
    )
    pairs = compare_sources(shares, groups, sources, slice_terms).withColumn("part", F.lit("pair"))
    apart = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"), F.lit("term").alias("part"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    )
    return ranked.select("lang", "source", "part", "item", "value", "rank")
