"""The current version of each Index, kept as a stored table beside a stream.

A newer message retracts the old values of its Index (weight -1) and adds the
new ones (weight +1); an older or repeated message changes nothing.  Summing
these changes per group therefore always equals an aggregate over current
versions only, however messages are split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.sources.store import KEYS_A_PART, KeyedTable, made_once

ORDER = "received_at timestamp, msg_id bigint"


class CurrentVersions:
    """The current version of each Index, in a table of which a batch reads and rewrites only the parts it touches.

    ``values`` are the columns (name: type) that a version carries.  ``base``
    may give versions (Index and values) from before the stream.  What a batch
    changes is written first, so a replay of the batch returns the same.
    """

    def __init__(self, spark: SparkSession, path: str, values: dict[str, str], base: DataFrame | None = None, width: int = KEYS_A_PART):
        self.spark, self.path, self.values = spark, path, list(values)
        columns = ", ".join(f"{name} {kind}" for name, kind in values.items())
        self.schema = f"Index bigint, version struct<{ORDER}, {columns}>"
        self.table = KeyedTable(spark, f"{path}/current", "Index", self.schema, width)
        if base is not None and not self.table.exists():
            # Without a time of receipt a stored row is older than any message.
            stored = F.struct(F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("bigint").alias("msg_id"), *self.values)
            self.table.write(base.select("Index", stored.alias("version")), version=0)

    def update(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Store the versions that the batch makes current; return the changes (weight, values...)."""
        version = F.struct("received_at", "msg_id", *self.values)
        newest = messages.groupBy("Index").agg(F.max(version).alias("version"))
        before = self.table.read(touched_by=messages, version=batch_id)
        old = before.select("Index", F.col("version").alias("old"))
        changed = newest.join(old, "Index", "left").where(F.col("old").isNull() | (F.col("version") > F.col("old")))
        path = made_once(self.spark, f"{self.path}/changes/batch_id={batch_id}", changed.write.parquet)
        changed = self.spark.read.schema(changed.schema).parquet(path)
        # Parts are replaced whole, so the rows beside the changed ones go with them.
        beside = before.join(changed, "Index", "left_anti")
        self.table.write(beside.unionByName(changed.select("Index", "version")), version=batch_id + 1)
        return changed.select(F.col("version.*"), F.lit(1).alias("weight")).unionByName(
            changed.where("old is not null").select(F.col("old.*"), F.lit(-1).alias("weight"))
        ).select("weight", *self.values)
