"""Language identification by error-correcting output codes.

Every language gets a codeword.  For each bit one linear classifier over byte
n-grams tells the languages with a 1 from those with a 0; decoding adds the
losses of all bits, weighted by how reliable each proved on the sample, and
takes the codeword with the smallest sum.  A wrong bit is outvoted by others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
ORDERS = (2, 3, 4)
# Bound of the training sample: so many labelled documents of each language, on average.
SAMPLE = 1500
# Ambiguous: the runner-up codeword is at least this probable in comparison.
AMBIGUOUS = 0.8
UNKNOWN = "und"

# Everything but letters is a blank; bytes from 128 on belong to letters outside ASCII.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def ngram_shares(text: str) -> np.ndarray:
    """Share of each hashed byte n-gram in a text, case and blanks levelled."""
    line = b" " + b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()) + b" "
    codes = np.frombuffer(line, dtype=np.uint8).astype(np.uint32)
    counts = np.zeros(FEATURES)
    value = codes
    for order in range(2, max(ORDERS) + 1):
        value = (value[:-1] << np.uint32(8)) | codes[order - 1 :]
        if order in ORDERS and len(value):
            hashed = ((value + np.uint32(order)) * np.uint32(2654435761)) >> np.uint32(18)
            counts += np.bincount(hashed, minlength=FEATURES)
    return counts / max(1.0, counts.sum())


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language, any two rows far apart.

    Up to six languages get all different two-way splits; more get rows of a
    Hadamard matrix, which differ in half of their places.
    """
    if languages <= 6:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1, -1)
    size = 1 << languages.bit_length()
    both = np.arange(languages)[:, None] & np.arange(1, size)[None, :]
    return np.where(np.bitwise_count(both) & 1, 1, -1)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # language x bit
    weights: np.ndarray  # feature x bit
    bias: np.ndarray
    trust: np.ndarray  # of each bit

    def decode(self, shares: np.ndarray) -> np.ndarray:
        """Probability of each language, from the weighted loss of its codeword."""
        margins = shares @ self.weights - self.bias
        loss = (self.trust * np.logaddexp(0, -self.codes * margins)).sum(axis=1)
        odds = np.exp(loss.min() - loss)
        return odds / odds.sum()


def fit(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    Only the classifiers are fitted on a sample: about ``sample`` documents of
    each language, chosen by a hash of their id.
    """
    rows = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], codewords(0), np.zeros((FEATURES, 0)), np.zeros(0), np.zeros(0))
    share = F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, sample / sizes[n]))])[F.col("lang")]
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text")

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, list] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found = ngram_shares(text)
                n, first, second = sums.get(lang, (0, 0.0, 0.0))
                sums[lang] = [n + 1, first + found, second + found**2]
        if sums:
            yield pd.DataFrame([(lang, *v) for lang, v in sums.items()], columns=["lang", "n", "first", "second"])

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": parts["lang"][:1], "n": parts["n"].sum(), "first": [parts["first"].sum()], "second": [parts["second"].sum()]})

    # One row for each language reaches the driver.
    schema = "lang string, n long, first array<double>, second array<double>"
    parts = chosen.repartition(16).mapInPandas(profiles, schema).groupBy("lang").applyInPandas(added, schema).toPandas()
    count, mean, spread = {}, {}, np.zeros(FEATURES)
    for name, part in parts.groupby("lang"):
        count[name] = part["n"].iloc[0]
        mean[name] = np.asarray(part["first"].iloc[0]) / count[name]
        spread += np.asarray(part["second"].iloc[0]) / count[name] - mean[name] ** 2
    names = [n for n in names if n in mean]
    means, codes = np.array([mean[n] for n in names]), codewords(len(names))
    # Each bit: the direction between the means of its two sides, features scaled by their spread.
    scale = 1 / (spread / len(names) + 1e-8)
    ones = (codes > 0).astype(float)
    up = means.T @ (ones / np.maximum(ones.sum(axis=0), 1))
    down = means.T @ ((1 - ones) / np.maximum((1 - ones).sum(axis=0), 1))
    weights = (up - down) * scale[:, None]
    places = means @ weights  # of each language on each bit's axis
    low = np.where(codes > 0, places, np.inf).min(axis=0)
    high = np.where(codes > 0, -np.inf, places).max(axis=0)
    gap = np.maximum(low - high, 1e-9)
    noise = np.sqrt((weights**2 * spread[:, None] / len(names)).sum(axis=0)) + 1e-9
    return LanguageModel(names, codes, weights * (8 / gap), (low + high) / 2 * (8 / gap), gap / noise / (gap / noise).sum() * codes.shape[1])


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of lang_pred, score (0 to 1) and ambiguous (the two best codewords are about as near).

    A text that is null or has no letter, and any text under a model that
    learned no language, is ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            if not model.languages or text is None or not any(map(str.isalpha, text)):
                found.append((UNKNOWN, 0.0, False))
                continue
            odds = model.decode(ngram_shares(text))
            first, *rest = np.argsort(-odds, kind="stable")
            found.append((model.languages[first], float(odds[first]), bool(rest) and bool(odds[rest[0]] >= AMBIGUOUS * odds[first])))
        return pd.DataFrame(found, columns=["lang_pred", "score", "ambiguous"])

    return predict(text)
