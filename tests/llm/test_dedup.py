import re

import numpy as np
import pandas as pd
import pytest
import xxhash

from cellcast.llm import exact_dedup, simhash
from cellcast.llm.components import connected_components
from cellcast.llm.embedding_dedup import _links, near_duplicates
from tests.llm.conftest import TEXTS


def test_equal_texts_keep_the_smallest_id(odd_docs):
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_duplicates(odd_docs).collect()}
    assert rows == {
        (1, 1, 3, True), (2, 1, 3, False), (3, 3, 3, True), (4, 3, 3, False), (10, 3, 3, False),
        *((i, i, 1, True) for i in (5, 6, 7, 8, 9)),
    }


def test_dropping_duplicates_keeps_one_whole_row_of_each_text(odd_docs):
    kept = exact_dedup.drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5, 6, 7, 8, 9]


def test_empty_tables(no_docs):
    assert exact_dedup.mark_duplicates(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def _simhash(text, words=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprints_follow_their_definition(odd_docs):
    for r in simhash.near_duplicates(odd_docs).collect():
        assert r.fingerprint == f"{_simhash(TEXTS[r.doc_id]):016x}"


def test_fingerprint_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    prints = {int(x) for x in rng.integers(0, 1 << 63, 60)}
    for base in list(prints)[:20]:
        for _ in range(10):
            base ^= sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 5), replace=False))
            prints.add(base)
    found = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    parts = {r.node: r.component for r in connected_components(simhash.link_fingerprints(found)).collect()}
    order = sorted(prints)
    root = {x: x for x in order}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(order):
        for b in order[i + 1 :]:
            if (a ^ b).bit_count() <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    assert {x: parts.get(x, x) for x in order} == {x: find(x) for x in order}


def test_near_copies_leave_one_document(odd_docs):
    left = simhash.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted({r.doc_id for r in left.collect()}) == [1, 3, 5, 6, 8, 9]


def test_near_copies_are_removed_by_row_not_by_id(spark):
    # Texts made up for the test.
    one, two, three = ("a quick brown fox runs far", "some other words stand here today", "nothing like the rest at all")
    rows = [(1, one), (None, one.upper()), (None, two), (5, three), (5, one), (7, two + " "), (9, three)]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == [(1, one), (5, three), (7, two + " ")]


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_vector_links_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(150, 16))
    x = np.concatenate([centres, centres[:60].repeat(5, axis=0) + rng.normal(size=(300, 16)) * 0.12]).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, x[0].tolist())]
    odd = [(1001, None), (1002, [0.0] * 16), (1003, [float("nan")] + [1.0] * 15), (1004, [None] + [1.0] * 15), (1005, [1.0, 2.0]), (1006, [])]
    found = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    assert len(found) == len(rows) + len(odd)
    y = np.array([v for _, v in rows], dtype="f8")
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    truth = (y @ y.T >= 0.95).sum(axis=1) - 1
    links = np.array([found[i].n_links for i, _ in rows])
    assert (links <= truth).all() and links.sum() >= 0.9 * truth.sum() > 0
    assert found[900].component_id == found[0].component_id == 0 and found[0].kept and not found[900].kept
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in odd)


def test_a_large_dense_group_is_searched_whole(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=64) + rng.normal(size=(9000, 64)) * 0.2
    x = np.concatenate([x, rng.normal(size=(3000, 64))]).astype("f4")
    found = near_duplicates(spark.createDataFrame(enumerate(x.tolist()), "vec_id long, embedding array<float>")).toPandas().sort_values("vec_id")
    y = x / np.linalg.norm(x, axis=1, keepdims=True)
    truth = sum((y[i : i + 1000] @ y.T >= 0.95).sum() for i in range(0, len(y), 1000)) - len(y)
    assert 0.9 * truth <= found["n_links"].sum() <= 1.0001 * truth
    assert (found["component_id"][:9000] == 0).mean() > 0.99


def test_vectors_of_every_length_are_searched_among_their_own(spark):
    rng = np.random.default_rng(13)
    long, short = rng.normal(size=(1600, 12)), rng.normal(size=(1550, 8))
    vectors = [*long.tolist(), *short.tolist(), *(short[:50] * 2 + 0.001).tolist(), [1.0, 2.0], [2.0, 4.0], [-1.0, 2.0]]
    found = near_duplicates(spark.createDataFrame(enumerate(vectors), "vec_id long, embedding array<float>")).toPandas().set_index("vec_id").sort_index()
    assert len(found) == len(vectors)
    assert (found["n_links"][3150:3200] > 0).all() and not found["kept"][3150:3200].any()
    assert found.loc[3200:, "n_links"].tolist() == [1, 1, 0] and found.loc[3200:, "component_id"].tolist() == [3200, 3200, 3202]


def test_links_that_the_graph_does_not_lead_to_are_found():
    x = np.random.default_rng(17).normal(size=(100, 16)).repeat(2, axis=0)
    rows = pd.DataFrame({"id": range(200), "vector": list(x), "near": [np.zeros(0, dtype=int)] * 200, "shards": [[0]] * 200})
    found = _links(rows.assign(shard=0, block=0, left=0, right=0, copies=1), 0.95)
    assert found["links"].tolist() == [1] * 200 and found["low"].tolist() == [i - i % 2 for i in range(200)]


def test_no_vectors(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert near_duplicates(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).first().kept


@pytest.mark.parametrize("distance", [0, 3])
def test_unary_counts_bound_the_bit_distance(distance):
    rng = np.random.default_rng(distance)
    a = rng.integers(0, 1 << 63, 200).astype("u8")
    b = a ^ np.array([sum(1 << int(i) for i in rng.choice(63, distance, replace=False)) for _ in a], dtype="u8")
    assert (np.bitwise_count(simhash._unary_counts(a) ^ simhash._unary_counts(b)) <= distance).all()


def test_common_and_rare_copies_are_marked_alike(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id < 900, 'very common', concat('pair ', id div 2)) as text")
    rows = exact_dedup.mark_duplicates(docs).collect()
    assert len(rows) == 4000
    for r in rows:
        first, size = (0, 900) if r.doc_id < 900 else (r.doc_id - r.doc_id % 2, 2)
        assert (r.keep_id, r.group_size, r.kept) == (first, size, r.doc_id == first)
