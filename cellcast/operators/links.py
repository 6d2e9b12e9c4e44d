"""Groups of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.session import new_work_dir


def linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each ``node`` reaches over ``links`` (node, other), which hold both directions.

    In each round a node takes the smallest label among its neighbours, then
    the label of the node so named, so labels cross a chain in leaps.  Each
    round is a written table.
    """
    spark = nodes.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    links = written(links.select("node", "other"), "links")
    labels = written(nodes.select("node", F.col("node").alias("label"), F.lit(True).alias("changed")), "labels")
    while not labels.where("changed").isEmpty():
        known = labels.select(F.col("node").alias("other"), F.col("label").alias("near"))
        near = links.join(known, "other").groupBy("node").agg(F.min("near").alias("near"))
        step = labels.join(near, "node", "left").select("node", "label", F.least("label", "near").alias("other"))
        labels = written(step.join(known, "other").select("node", F.col("near").alias("label"), (F.col("near") < F.col("label")).alias("changed")), "labels")
    return labels.select("node", "label")
