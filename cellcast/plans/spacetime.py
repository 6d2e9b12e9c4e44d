"""Spatial and temporal features of each observation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.clock import PERIODS, cyclical, day_of_week as dow, time_bin as tbin
from cellcast.functions.geohash import geohash_precision as precision
from cellcast.plans.common import (
    SQL_ROWS,
    observation_rows,
    sql_geo_axis,
    sql_geo_err,
    sql_sod,
    with_clock,
    with_geo,
)


def geohash_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box centre and half-widths of each row's geohash."""
    rows = with_geo(observation_rows(spark, data_dir))
    return rows.select("split", "Index", "geohash", "latitude", "longitude", "lat_err", "lon_err")


GEOHASH_DECODE_SQL = f"""
SELECT split, Index, geohash,
  {sql_geo_axis('geohash', False)} AS latitude, {sql_geo_axis('geohash', True)} AS longitude,
  {sql_geo_err('geohash', False)} AS lat_err, {sql_geo_err('geohash', True)} AS lon_err
FROM ({SQL_ROWS}) r
"""


def geohash_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character length of the stored geohash text."""
    rows = observation_rows(spark, data_dir)
    return rows.select("split", "Index", precision(F.col("geohash")).cast("int").alias("geohash_precision"))


GEOHASH_PRECISION_SQL = f"""
SELECT split, Index, CAST(length(geohash) AS INT) AS geohash_precision FROM ({SQL_ROWS}) r
"""


def clock_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """hour, minute, second and minutes since midnight of each clock text."""
    rows = with_clock(observation_rows(spark, data_dir))
    return rows.select("split", "Index", "hour", "minute", "second", "time_minutes")


CLOCK_PARSE_SQL = f"""
WITH s AS (SELECT split, Index, {sql_sod('timestamp')} AS sod FROM ({SQL_ROWS}) r)
SELECT split, Index, CAST(sod // 3600 AS INT) AS hour, CAST((sod // 60) % 60 AS INT) AS minute,
  CAST(coalesce(sod % 60, 0) AS INT) AS second, CAST((sod // 3600) * 60 + (sod // 60) % 60 AS INT) AS time_minutes
FROM s
"""


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """day modulo 7, floor convention."""
    rows = observation_rows(spark, data_dir)
    return rows.select("split", "Index", "day", dow(F.col("day")).alias("day_of_week"))


DAY_OF_WEEK_SQL = f"""
SELECT split, Index, day, CAST(((day % 7) + 7) % 7 AS INT) AS day_of_week FROM ({SQL_ROWS}) r
"""


def cyclical_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """sin/cos pairs of hour, minute, time_minutes and day_of_week."""
    rows = with_clock(observation_rows(spark, data_dir)).withColumn("day_of_week", dow(F.col("day")))
    cols = []
    for name, period in PERIODS.items():
        s, c = cyclical(F.col(name), float(period))
        cols += [s.alias(f"{name}_sin"), c.alias(f"{name}_cos")]
    return rows.select("split", "Index", *cols)


def _sql_cyc(x: str, p: str, name: str) -> str:
    return f"sin(2 * pi() * {x} / {p}) AS {name}_sin, cos(2 * pi() * {x} / {p}) AS {name}_cos"


CYCLICAL_ENCODE_SQL = f"""
WITH s AS (SELECT split, Index, day, {sql_sod('timestamp')} AS sod FROM ({SQL_ROWS}) r),
t AS (SELECT split, Index, sod // 3600 AS hour, (sod // 60) % 60 AS minute,
      (sod // 3600) * 60 + (sod // 60) % 60 AS time_minutes, ((day % 7) + 7) % 7 AS day_of_week FROM s)
SELECT split, Index, {_sql_cyc('hour', '24.0', 'hour')}, {_sql_cyc('minute', '60.0', 'minute')},
  {_sql_cyc('time_minutes', '1440.0', 'time_minutes')}, {_sql_cyc('day_of_week', '7.0', 'day_of_week')}
FROM t
"""


def day_period(rows: DataFrame) -> DataFrame:
    """One row (day_period): max non-null day over the given rows, plus one."""
    return rows.agg((F.max("day") + 1).cast("int").alias("day_period"))


def cyclical_day_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """sin/cos of the day counter on a period fitted as max(day) + 1."""
    rows = observation_rows(spark, data_dir)
    p = day_period(rows)
    s, c = cyclical(F.col("day"), F.col("day_period"))
    return rows.crossJoin(F.broadcast(p)).select(
        "split", "Index", "day_period", s.alias("day_sin"), c.alias("day_cos")
    )


CYCLICAL_DAY_PERIOD_SQL = f"""
WITH r AS ({SQL_ROWS}), p AS (SELECT CAST(max(day) + 1 AS INT) AS day_period FROM r)
SELECT split, Index, day_period, sin(2 * pi() * day / day_period) AS day_sin,
  cos(2 * pi() * day / day_period) AS day_cos FROM r, p
"""


def time_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named part of the day of each observation."""
    rows = with_clock(observation_rows(spark, data_dir))
    return rows.select("split", "Index", tbin(F.col("hour")).alias("time_bin"))


SQL_TIME_BIN = """CASE WHEN hour IS NULL THEN 'nan' WHEN hour <= 5 THEN 'night'
  WHEN hour <= 9 THEN 'morning_rush' WHEN hour <= 12 THEN 'midday' WHEN hour <= 17 THEN 'afternoon_rush'
  WHEN hour <= 20 THEN 'evening' ELSE 'late_night' END"""

TIME_BIN_SQL = f"""
WITH s AS (SELECT split, Index, {sql_sod('timestamp')} // 3600 AS hour FROM ({SQL_ROWS}) r)
SELECT split, Index, {SQL_TIME_BIN} AS time_bin FROM s
"""


def spatial_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude/longitude ranges and undecodable counts per split and overall."""
    rows = with_geo(observation_rows(spark, data_dir)).select("split", "latitude", "longitude")
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("latitude").isNull()).alias("undecodable"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
    ]
    per = rows.groupBy(F.col("split").alias("scope")).agg(*aggs)
    # The overall row merges the two per-split rows instead of rescanning.
    allrow = per.agg(
        F.lit("all").alias("scope"), F.sum("rows").alias("rows"), F.sum("undecodable").alias("undecodable"),
        F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"),
        F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"),
    )
    return per.unionByName(allrow).select(
        "scope", F.col("rows").cast("long"), F.col("undecodable").cast("long"),
        "min_lat", "max_lat", "min_lon", "max_lon",
    )


SPATIAL_EXTENT_SQL = f"""
WITH g AS (SELECT split, {sql_geo_axis('geohash', False)} AS lat, {sql_geo_axis('geohash', True)} AS lon
           FROM ({SQL_ROWS}) r),
u AS (SELECT split AS scope, lat, lon FROM g UNION ALL SELECT 'all', lat, lon FROM g)
SELECT scope, count(*) AS rows, count(*) FILTER (WHERE lat IS NULL) AS undecodable,
  min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM u GROUP BY scope
"""
