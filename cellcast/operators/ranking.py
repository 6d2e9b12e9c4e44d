"""Global order statistics without gathering a column in one task.

Values are counted first, so a value held by very many rows is one row here;
the distinct values are then range-partitioned and every partition learns how
much lies before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.session import new_work_dir


def with_total_before(rows: DataFrame, order: list[str], amount: str) -> DataFrame:
    """Add ``_before``: the total ``amount`` of all rows sorted before each row.

    ``order`` must tell all rows apart.  The partitioned rows are written once
    and read for both the local totals and the partitions' offsets, so the two
    always agree on where each partition ends.
    """
    path = new_work_dir(rows.sparkSession, "ranked")
    rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    laid = rows.sparkSession.read.parquet(path)
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    parts = laid.groupBy("_part").agg(F.sum(amount).alias("_size")).select(
        "_part", F.coalesce(F.sum("_size").over(ahead), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = laid.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return local.join(F.broadcast(parts), "_part").withColumn("_before", F.col("_start") + F.col("_inside")).drop("_part", "_start", "_inside")


def quantiles(values: DataFrame, keys: list[str], column: str, shares: dict[str, float]) -> DataFrame:
    """Exact quantiles of the non-null ``column`` per group, interpolated linearly.

    Returns the keys, ``values`` (how many there were) and one column for each
    name in ``shares``.  Without keys there is always one row.
    """
    counted = values.where(F.col(column).isNotNull()).groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n"))
    placed = with_total_before(counted, [*keys, column], "_n")
    groups = placed.groupBy(*keys).agg(F.min("_before").alias("_first"), F.sum("_n").alias("values"))
    placed = placed.join(groups, keys) if keys else placed.crossJoin(F.broadcast(groups))
    start = F.col("_before") - F.col("_first")

    def at(place: Column) -> Column:
        return F.max(F.when((start <= place) & (place < start + F.col("_n")), F.col(column)))

    found, results = [F.coalesce(F.max("values"), F.lit(0)).alias("values")], []
    for name, share in shares.items():
        place = F.lit(share) * (F.col("values") - 1)
        found += [at(F.floor(place)).alias(f"_low_{name}"), at(F.ceil(place)).alias(f"_high_{name}")]
        low, high = F.col(f"_low_{name}"), F.col(f"_high_{name}")
        results.append(F.when(low == high, low).otherwise(low + (place - F.floor(place)) * (high - low)).alias(name))
    return placed.groupBy(*keys).agg(*found).select(*keys, "values", *results)
