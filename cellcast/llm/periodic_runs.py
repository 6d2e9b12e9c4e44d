"""Passages that repeat themselves: runs of words with a short period, found exactly.

A run is a longest stretch of words in which words ``period`` apart are
identical, no smaller period does, and which holds at least four periods and six
words.  Every word of a run therefore occurs at least four times in it.  So each
word that is rarer than that within its segment splits the segment, again and
again until nothing changes; ordinary prose falls apart at once.  Only what is
left is compared with itself at growing lags.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS = 4
WORDS = 6
WHITE = str.maketrans("\t\n\v\f\r", "     ")
_RUN = "struct<start: bigint, length: bigint, period: bigint>"
RESULT = f"runs array<{_RUN}>, strongest {_RUN}, collapsed string"


def segments(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (first, end) in which every word number occurs often enough to be in a run."""
    at = np.arange(len(words))
    while len(at):
        segment = np.cumsum(np.diff(at, prepend=-2) != 1)
        _, kind, count = np.unique(segment * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        often = count[kind] >= PERIODS
        if often.all():
            first = np.flatnonzero(np.diff(segment, prepend=0))
            ends = np.append(first[1:], len(at))
            return [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(first, ends) if b - a >= WORDS]
        at = at[often]
    return []


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements are equal from the start on; looks little further than that."""
    size, done, step = min(len(a), len(b)), 0, 16
    while done < size:
        unequal = np.flatnonzero(a[done : min(done + step, size)] != b[done : min(done + step, size)])
        if len(unequal):
            return done + int(unequal[0])
        done, step = done + step, step * 2
    return size


def lag_scan(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of one segment, whatever its length.

    Periods from ``size`` to twice that are sought together.  A run of such a
    period holds an anchor, a multiple of ``2 * size``, whose next ``size`` words
    return one period later.  Windows are compared by number, so a round costs
    no more than sorting the segment.
    """
    found, total = [], len(words)
    covered = np.zeros(total, dtype=np.int64)  # end of the furthest run of a smaller period
    windows, size = words, 1
    while PERIODS * size <= total:
        anchors = np.arange(0, len(windows) - size, 2 * size)
        ahead = anchors[:, None] + np.arange(size, 2 * size)
        same = windows[np.minimum(ahead, len(windows) - 1)] == windows[anchors][:, None]
        # Inside a run of a smaller period only its multiples can return.
        row, column = np.nonzero(same & (ahead < len(windows)) & (ahead + size > covered[anchors][:, None]))
        new, ends = [], {}
        for anchor, period in zip(anchors[row].tolist(), (column + size).tolist()):
            if anchor + period + size <= ends.get(period, 0):
                continue
            after = _agreeing(words[anchor:], words[anchor + period :])
            before = _agreeing(words[:anchor][::-1], words[: anchor + period][::-1])
            start, end = anchor - before, anchor + period + after
            ends[period] = end
            if end - start >= max(WORDS, PERIODS * period):
                new.append((start, end - start, period))
        for start, length, _ in new:
            covered[start : start + length] = np.maximum(covered[start : start + length], start + length)
        found += new
        _, windows = np.unique(windows[: len(windows) - size] * (windows.max() + 1) + windows[size:], return_inverse=True)
        size *= 2
    return found


def periodic_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text, by start and then period."""
    numbers = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    return sorted((a + start, length, period) for a, b in segments(numbers) for start, length, period in lag_scan(numbers[a:b]))


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most repetitions (length / period, compared exactly); the first on ties."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that a run holds after its first period, joined by a space."""
    if not runs:
        return " ".join(words)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return " ".join(w for w, depth in zip(words, np.cumsum(edges)) if not depth)


def repetition(text: Column) -> Column:
    """Struct of ``runs``, the ``strongest`` of them (null: none) and the ``collapsed`` text.

    Words are what ASCII white space separates; a null text has none.
    """
    @F.pandas_udf(RESULT)
    def analyse(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            words = [w for w in (text or "").translate(WHITE).split(" ") if w]
            runs = periodic_runs(words)
            found.append((runs, strongest(runs), collapse(words, runs)))
        named = ("start", "length", "period")
        return pd.DataFrame({
            "runs": [[dict(zip(named, run)) for run in runs] for runs, _, _ in found],
            "strongest": pd.Series([best and dict(zip(named, best)) for _, best, _ in found], dtype=object),
            "collapsed": [text for _, _, text in found],
        })

    return analyse(text)


def find_repetition(docs: DataFrame) -> DataFrame:
    """Add ``runs``, ``strongest`` and ``collapsed`` to every row; input columns of these names are replaced.

    Null and empty texts have no runs and collapse to an empty text.  Rows are
    independent: repeated rows and ids give repeated results.
    """
    names = ("runs", "strongest", "collapsed")
    docs = docs.drop(*names)
    found = docs.withColumn("_repetition", repetition(F.col("text")))
    return found.select(*docs.columns, *[F.col(f"_repetition.{n}").alias(n) for n in names])
