"""Congestion zones: neighbouring cells that are busy in the same hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.geohash import is_decodable
from cellcast.operators.links import linked_groups
from cellcast.plans.common import sql_geo_axis, sql_geo_valid, sql_hour, with_clock, with_geo
from cellcast.session import new_work_dir
from cellcast.sources.observations import read_train

CELL = 6  # characters; 15 bits for each axis
STEPS = 1 << 15
MARGIN = 1e-9


def busy_cells(train: DataFrame) -> DataFrame:
    """(hour, cell, mean_demand) of the cells whose mean in an hour exceeds the mean of all demand."""
    y = F.col("demand")
    used = with_clock(train).where(
        (F.abs(y) < float("inf")) & F.col("hour").isNotNull() & is_decodable(F.col("geohash")) & (F.length("geohash") >= CELL)
    )
    sums = used.groupBy("hour", F.lower(F.substring("geohash", 1, CELL)).alias("cell")).agg(F.sum(y).alias("total"), F.count(y).alias("n"))
    mean = sums.agg((F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias("_mean"))
    found = sums.withColumn("mean_demand", F.col("total") / F.col("n")).crossJoin(F.broadcast(mean))
    return found.where(F.col("mean_demand") > F.col("_mean") + MARGIN).select("hour", "cell", "mean_demand")


def zones(busy: DataFrame) -> DataFrame:
    """Add ``zone``, the first cell of each busy cell's zone in text order, and the zone's number of cells.

    Cells that touch, corners included, belong together.  The grid closes at
    180 degrees of longitude.
    """
    node = F.concat(F.lpad(F.col("hour").cast("string"), 2, "0"), "cell")
    grid = with_geo(busy, "cell").select(
        "hour", node.alias("node"), F.floor((F.col("longitude") + 180) / 360 * STEPS).alias("x"), F.floor((F.col("latitude") + 90) / 180 * STEPS).alias("y")
    )
    around = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy])
    beside = grid.select("hour", F.col("node").alias("other"), "x", "y", F.inline(around)).select(
        "hour", "other", F.pmod(F.col("x") + F.col("dx"), F.lit(STEPS)).alias("x"), (F.col("y") + F.col("dy")).alias("y")
    )
    groups = linked_groups(grid, grid.join(beside, ["hour", "x", "y"]))
    sizes = groups.groupBy("label").agg(F.count("*").alias("zone_cells"))
    return busy.withColumn("node", node).join(groups, "node").join(sizes, "label").select(
        "hour", "cell", "mean_demand", F.substring("label", 3, CELL).alias("zone"), "zone_cells"
    )


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected zones of above-average demand for each hour of the day, one row per busy cell."""
    path = new_work_dir(spark, "busy_cells")
    busy_cells(read_train(spark, data_dir)).write.parquet(path)
    return zones(spark.read.parquet(path))


CONGESTION_ZONES_SQL = f"""
WITH RECURSIVE v AS (SELECT {sql_hour('timestamp')} AS hour, lower(substr(geohash, 1, 6)) AS cell, demand FROM demand_train
    WHERE isfinite(demand) AND {sql_hour('timestamp')} IS NOT NULL AND {sql_geo_valid('geohash')} AND length(geohash) >= 6),
b AS (SELECT hour, cell, avg(demand) AS mean_demand FROM v GROUP BY hour, cell HAVING avg(demand) > (SELECT avg(demand) FROM v) + 1e-9),
g AS (SELECT hour, cell, CAST(floor(({sql_geo_axis('cell', True)} + 180) / 360 * 32768) AS INT) AS x,
    CAST(floor(({sql_geo_axis('cell', False)} + 90) / 180 * 32768) AS INT) AS y FROM b),
e AS (SELECT a.hour, a.cell AS cell, o.cell AS other FROM g a JOIN g o ON a.hour = o.hour AND abs(a.y - o.y) <= 1 AND abs(a.x - o.x) IN (0, 1, 32767)),
r AS (SELECT hour, cell, cell AS reached FROM b UNION SELECT r.hour, r.cell, e.other FROM r JOIN e ON e.hour = r.hour AND e.cell = r.reached)
SELECT b.hour, b.cell, b.mean_demand, min(r.reached) AS zone, count(*) AS zone_cells
FROM b JOIN r ON r.hour = b.hour AND r.cell = b.cell GROUP BY ALL
"""
