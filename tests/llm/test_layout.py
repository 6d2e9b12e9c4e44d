import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.llm import byte_bpe, hilbert, packing
from cellcast.llm.url_rules import judge_urls


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2)])
def test_the_curve_visits_every_cell_by_single_steps(spark, dims, bits):
    side = 2**bits
    cells = spark.range(side**dims).select(*[(F.floor(F.col("id") / side**d) % side).alias(f"x{d}") for d in range(dims)])
    rows = hilbert.with_hilbert_index(cells, [F.col(f"x{d}") for d in range(dims)], bits).orderBy("curve").collect()
    assert [r.curve for r in rows] == list(range(side**dims))
    points = np.array([[r[f"x{d}"] for d in range(dims)] for r in rows])
    assert (np.abs(np.diff(points, axis=0)).sum(axis=1) == 1).all()


def test_shards_hold_equally_many_rows_without_gaps(odd_docs, no_docs):
    rows = hilbert.hilbert_shards(odd_docs, ["source", "lang", "n_chars"], "doc_id", shards=4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [2, 3, 3, 3]
    assert all(own == list(range(len(own))) for own in slots.values())
    assert hilbert.hilbert_shards(no_docs, ["lang", "n_chars"], "doc_id").count() == 0


def test_packed_documents_fill_their_sequences_without_overlap(spark):
    rng = np.random.default_rng(2)
    sizes = dict(enumerate([*rng.integers(1, 40, 400).tolist(), 16, 16, 100, 64, 0, None]))
    rows = packing.pack(spark.createDataFrame(list(sizes.items()), "doc_id long, n_tokens int"), (16, 32)).collect()
    whole, bins = {}, {}
    for r in rows:
        whole.setdefault(r.doc_id, []).append((r.start, r.start + r.length))
        bins.setdefault(r.bin_id, []).append((r.bin_offset, r.bin_offset + r.length, r.capacity))
    for i, size in sizes.items():
        ends = sorted(whole.get(i, []))
        assert [0, *[b for _, b in ends]] == [*[a for a, _ in ends], size or 0]
    for own in bins.values():
        own.sort()
        assert [0, *[b for _, b, _ in own][:-1]] == [a for a, _, _ in own]
        assert {c for _, _, c in own} == {16 if own[-1][1] <= 16 else 32}
    assert sum(own[0][2] for own in bins.values()) <= 1.05 * sum(s or 0 for s in sizes.values())


def plain_best_fit(lengths, capacity):
    """Best-fit decreasing, one document at a time."""
    bins = []
    for length in sorted(lengths, reverse=True):
        fitting = [b for b in bins if capacity - sum(b) >= length]
        if fitting:
            min(fitting, key=lambda b: capacity - sum(b)).append(length)
        else:
            bins.append([length])
    return sorted(map(tuple, bins))


def test_plans_equal_plain_best_fit_decreasing():
    draw = random.Random(4)
    for _ in range(300):
        capacity = draw.randint(5, 60)
        lengths = [min(capacity, 1 + int(draw.expovariate(3 / capacity))) for _ in range(draw.randint(0, 80))]
        bins = {}
        for length, first, last, start, each, _, _ in packing.plan_bins(Counter(lengths), (capacity,)):
            for i in range(last - first + 1):
                bins.setdefault(start + i // each, []).append(length)
        assert sorted(tuple(b) for b in bins.values()) == plain_best_fit(lengths, capacity)


def test_texts_are_packed_by_tokens_and_an_end_mark(odd_docs, no_docs):
    ranks = byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    tokens = {r.doc_id: len(r.ids) // 4 + 1 for r in byte_bpe.encode_and_decode(odd_docs, ranks).collect()}
    rows = packing.pack_documents(odd_docs, ranks)
    # Document 1 is there twice; its rows have numbers of their own.
    found = rows.groupBy("doc_id", "row").agg(F.sum("length").alias("n")).collect()
    assert sorted((r.doc_id, r.n) for r in found) == sorted([*tokens.items(), (1, tokens[1])])
    bins = rows.groupBy("bin_id").agg(F.sum("length").alias("n"), F.first("capacity").alias("capacity")).collect()
    assert all(r.n <= r.capacity for r in bins)
    assert packing.pack_documents(no_docs, ranks).count() == 0


def test_the_longest_fitting_rule_decides(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("a.com", "/x/", "block"), ("www.a.com", "/x/", "allow"), ("net", "/ads*.html", "block"), ("org", "", "block")],
        "host string, path string, verdict string",
    )
    cases = {
        "http://A.com/x/1?q": ("a.com", "/x/1", "a.com/x/", "block"),
        "http://www.a.com/x/1": ("www.a.com", "/x/1", "www.a.com/x/", "allow"),
        "http://ba.com/x/1": ("ba.com", "/x/1", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://b.net/ads/1.html": ("b.net", "/ads/1.html", "net/ads*.html", "block"),
        "https://x.org?u=http://a.com/x/": ("x.org", "", "org", "block"),
        "https://org/": ("org", "/", "org", "block"),
        "https://org.example/a": ("org.example", "/a", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate([*cases, *cases])], "page_id long, url string, host string")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(cases)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]
    assert judge_urls(pages.where("false"), rules).count() == 0
