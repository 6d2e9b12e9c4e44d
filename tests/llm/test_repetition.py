import random

import pytest

from cellcast.llm.periodic_runs import collapse, find_repetition, periodic_runs, strongest


def every_run(words):
    """All runs, by trying every period at every place."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])]
        start = 0
        while start < len(same):
            end = start
            while end < len(same) and same[end]:
                end += 1
            length = end - start + period
            part = words[start : start + length]
            if end > start and length >= max(6, 4 * period) and not any(part[r:] == part[: length - r] for r in range(1, period)):
                found.add((start, length, period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_equal_brute_force(letters):
    draw = random.Random(letters)
    for _ in range(800):
        words = []
        while len(words) < draw.randint(0, 70):
            part = [draw.choice("abcde"[:letters]) for _ in range(draw.randint(1, 8))]
            words += (part * 9)[: draw.randint(1, 6 * len(part))]
        assert periodic_runs(words) == every_run(words)


def test_long_texts_of_few_words():
    assert periodic_runs(["a"] * 300_000) == [(0, 300_000, 1)]
    words = (["a"] * 50 + ["b"]) * 2_000
    runs = periodic_runs(words)
    assert len(runs) == 2_001 and (0, len(words), 51) in runs
    assert strongest(runs) == (0, len(words), 51)


def test_collapse_keeps_the_first_period_of_each_run():
    words = "see a b a b a b a b end end end end end end".split()
    runs = periodic_runs(words)
    assert runs == [(1, 8, 2), (9, 6, 1)]
    assert collapse(words, runs) == "see a b end"
    # Equally strong runs: the first one; 8/2 is less than 6/1.
    assert strongest(runs) == (9, 6, 1) and strongest([(0, 8, 2), (9, 4, 1)]) == (0, 8, 2)


def test_odd_documents(odd_docs, no_docs):
    rows = find_repetition(odd_docs.withColumnRenamed("source", "runs")).collect()
    assert len(rows) == 11
    found = {r.doc_id: r for r in rows}
    assert found[3].runs == [] and found[3].strongest is None and found[3].collapsed == ""
    assert found[2].collapsed == found[1].collapsed
    # The long text repeats 997 words, thirty times.
    assert [tuple(r) for r in found[6].runs] == [(0, 30_000, 997)] and len(found[6].collapsed.split()) == 997
    assert find_repetition(no_docs).count() == 0
