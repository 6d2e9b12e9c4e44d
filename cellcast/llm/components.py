"""Connected components of link tables of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.common import stored


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions over the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for ends in (label[a], label[b]):
            np.minimum.at(new, ends, low)
        new = new[new[label]]
        if np.array_equal(new, label):
            return label
        label = new


def _oriented(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    low = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
    return _oriented(both.where("other > node").join(low, "node").select(F.col("other").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = edges.join(low, "hi").select(F.col("lo").alias("a"), F.col("low").alias("b"))
    return _oriented(moved.unionByName(low.select(F.col("hi").alias("a"), F.col("low").alias("b"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the links ``a``-``b``; component is the smallest node reachable.

    Large-star and small-star steps alternate until every component is a star.
    Each round is a written table, and its joins leave a node with very many
    links to adaptive skew handling, so no group is gathered in one place.
    """
    edges = stored(_oriented(edges), "links")
    while True:
        ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            edges.select(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        open_nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or (up = 1 and down = 1)")
        if open_nodes.isEmpty():
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        edges = stored(_small_star(_large_star(edges)), "links")
