"""Categorical and numeric encoders.

Vocabularies are fitted on train and test together and ranked by Unicode
code point (Spark compares strings by UTF-8 bytes, which orders code points).
Ranking is distributed, so no single task ever holds the whole vocabulary.
Only one-hot expansion brings a vocabulary to the driver, because it needs
column names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.operators.ranking import quantiles, with_total_before


def rank_distinct(values: DataFrame, col: str, code_col: str = "code") -> DataFrame:
    """(col, code): 0-based rank of each distinct non-null value in byte order."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    ranked = with_total_before(distinct.withColumn("_one", F.lit(1)), [col], "_one")
    return ranked.select(col, F.col("_before").cast("int").alias(code_col))


def label_encode(rows: DataFrame, column: str, out: str, fit_rows: DataFrame | None = None) -> DataFrame:
    """Replace the text ``column`` by its code among the sorted fitted values.

    ``fit_rows`` defaults to ``rows``; unseen values get -1.
    """
    vocab = rank_distinct((fit_rows if fit_rows is not None else rows).select(column), column, out)
    return rows.join(vocab, column, "left").withColumn(out, F.coalesce(F.col(out), F.lit(-1)))


def one_hot_names(prefix: str, values: list[str]) -> list[str]:
    """Column names ``<prefix>_<value>``; case-insensitive clashes get a suffix."""
    seen: dict[str, int] = {}
    names = []
    for v in values:
        name = f"{prefix}_{v}"
        k = name.lower()
        seen[k] = seen.get(k, 0) + 1
        names.append(name if seen[k] == 1 else f"{name}#{seen[k]}")
    return names


def fit_one_hot_vocabulary(fit_rows: DataFrame, column: str) -> list[str]:
    """Sorted distinct values of ``column``; each becomes a column, so all of them reach the driver."""
    found = fit_rows.select(column).where(F.col(column).isNotNull()).distinct().collect()
    return sorted((r[0] for r in found), key=lambda s: s.encode("utf-8"))


def one_hot_columns(column: str, values: list[str], prefix: str | None = None) -> list[Column]:
    """One 0/1 int column per vocabulary value; an unseen value is all zeros."""
    names = one_hot_names(prefix or column, values)
    return [
        F.coalesce((F.col(column) == F.lit(v)).cast("int"), F.lit(0)).alias(n)
        for v, n in zip(values, names)
    ]


def exact_median(values: DataFrame, col: str) -> DataFrame:
    """One row (median): interpolated exact median of non-null values."""
    return quantiles(values, [], col, {"median": 0.5}).select("median")


def approx_median(values: DataFrame, col: str, accuracy: int = 10_000) -> DataFrame:
    """One row (median): a train value whose rank is within n/accuracy of n/2."""
    return values.agg(F.percentile_approx(col, 0.5, accuracy).alias("median"))


def fill_with_scalar(rows: DataFrame, col: str, scalar: DataFrame, scalar_col: str) -> DataFrame:
    """Fill nulls of ``col`` from a one-row scalar table (broadcast cross join)."""
    joined = rows.crossJoin(F.broadcast(scalar.select(F.col(scalar_col).alias("_fill"))))
    return joined.withColumn("filled", F.col(col).isNull() & F.col("_fill").isNotNull()).withColumn(
        col, F.coalesce(F.col(col), F.col("_fill"))
    ).drop("_fill")
