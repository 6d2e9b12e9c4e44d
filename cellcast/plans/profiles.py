"""Demand profiles and target statistics over the training observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.clock import day_of_week, time_bin
from cellcast.functions.geohash import is_decodable
from cellcast.functions.text import clean_category
from cellcast.operators import target_stats as ts
from cellcast.operators.folds import fold_of
from cellcast.plans.common import SQL_ROWS, observation_rows, sql_clean, sql_geo_valid, sql_hour, with_clock
from cellcast.plans.spacetime import SQL_TIME_BIN
from cellcast.sources.observations import read_test, read_train

Y = "CASE WHEN isnan(demand) THEN NULL ELSE demand END"


def cell_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-null demand count, mean and total demand per (geohash, day)."""
    train = read_train(spark, data_dir)
    return (
        train.where(F.col("geohash").isNotNull() & F.col("day").isNotNull())
        .groupBy("geohash", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(ts.target()).alias("demand_rows"),
            F.avg(ts.target()).alias("mean_demand"),
            F.sum(ts.target()).alias("total_demand"),
        )
    )


CELL_DAILY_DEMAND_SQL = f"""
SELECT geohash, day, count(*) AS rows, count({Y}) AS demand_rows, avg({Y}) AS mean_demand,
  sum({Y}) AS total_demand
FROM demand_train WHERE geohash IS NOT NULL AND day IS NOT NULL GROUP BY geohash, day
"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean demand per (day of week, hour) over all cells."""
    train = with_clock(read_train(spark, data_dir)).withColumn("day_of_week", day_of_week(F.col("day")))
    return (
        train.where(F.col("day_of_week").isNotNull() & F.col("hour").isNotNull())
        .groupBy("day_of_week", "hour")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(ts.target()).alias("mean_demand"))
    )


WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH t AS (SELECT CAST(((day % 7) + 7) % 7 AS INT) AS day_of_week, {sql_hour('timestamp')} AS hour, demand
           FROM demand_train)
SELECT day_of_week, hour, count(*) AS rows, avg({Y}) AS mean_demand FROM t
WHERE day_of_week IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
"""


def demand_by_time_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean and sample std of demand per (time bin, cleaned road type)."""
    train = with_clock(read_train(spark, data_dir))
    return train.groupBy(
        time_bin(F.col("hour")).alias("time_bin"), clean_category(F.col("RoadType")).alias("road")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(ts.target()).alias("mean_demand"),
        F.stddev_samp(ts.target()).alias("std_demand"),
    )


DEMAND_BY_TIME_BIN_SQL = f"""
WITH t AS (SELECT {sql_hour('timestamp')} AS hour, {sql_clean('RoadType')} AS road, demand FROM demand_train)
SELECT {SQL_TIME_BIN} AS time_bin, road, count(*) AS rows, avg({Y}) AS mean_demand,
  stddev_samp({Y}) AS std_demand
FROM t GROUP BY ALL
"""


def road_weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean demand per (cleaned road type, cleaned weather)."""
    train = read_train(spark, data_dir)
    return train.groupBy(
        clean_category(F.col("RoadType")).alias("road"), clean_category(F.col("Weather")).alias("weather")
    ).agg(F.count(F.lit(1)).alias("rows"), F.avg(ts.target()).alias("mean_demand"))


ROAD_WEATHER_DEMAND_SQL = f"""
SELECT {sql_clean('RoadType')} AS road, {sql_clean('Weather')} AS weather, count(*) AS rows,
  avg({Y}) AS mean_demand FROM demand_train GROUP BY ALL
"""


def cell_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample std and count of demand per raw geohash."""
    return ts.cell_stats(read_train(spark, data_dir))


CELL_TARGET_STATS_SQL = f"""
SELECT geohash, avg({Y}) AS mean, stddev_samp({Y}) AS std, count({Y}) AS count
FROM demand_train WHERE geohash IS NOT NULL GROUP BY geohash
"""


def global_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample std of all non-null training demand."""
    return ts.global_stats(read_train(spark, data_dir))


GLOBAL_TARGET_STATS_SQL = f"""
SELECT count({Y}) AS rows, avg({Y}) AS mean, stddev_samp({Y}) AS std FROM demand_train
"""


def cell_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand and non-null count per (raw geohash, hour)."""
    return ts.cell_hour_profile(with_clock(read_train(spark, data_dir)))


CELL_HOUR_PROFILE_SQL = f"""
WITH t AS (SELECT geohash, {sql_hour('timestamp')} AS hour, demand FROM demand_train)
SELECT geohash, hour, avg({Y}) AS mean, count({Y}) AS rows FROM t
WHERE geohash IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
"""


def cell_hour_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell, the hour with the largest mean demand (smallest hour on ties)."""
    prof = ts.cell_hour_profile(with_clock(read_train(spark, data_dir))).where(F.col("mean").isNotNull())
    # max_by over a (mean, -hour) struct picks the peak without a window sort.
    best = F.max(F.struct(F.col("mean"), (-F.col("hour")).alias("neg_hour")))
    return prof.groupBy("geohash").agg(best.alias("b"), F.count(F.lit(1)).alias("hours")).select(
        "geohash", (-F.col("b.neg_hour")).cast("int").alias("peak_hour"),
        F.col("b.mean").alias("peak_mean"), F.col("hours").cast("int"),
    )


CELL_HOUR_PEAK_SQL = f"""
WITH p AS ({CELL_HOUR_PROFILE_SQL}), q AS (SELECT * FROM p WHERE mean IS NOT NULL),
r AS (SELECT geohash, hour, mean, row_number() OVER (PARTITION BY geohash ORDER BY mean DESC, hour) AS rn,
      count(*) OVER (PARTITION BY geohash) AS hours FROM q)
SELECT geohash, hour AS peak_hour, mean AS peak_mean, CAST(hours AS INT) AS hours FROM r WHERE rn = 1
"""


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and HyperLogLog++ distinct-cell estimate per day (1% target error)."""
    train = read_train(spark, data_dir)
    return (
        train.where(F.col("day").isNotNull() & F.col("geohash").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("geohash", 0.01).cast("double").alias("approx_cells"),
        )
    )


def unseen_test_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test cells with no training rows, their test row counts and decodability."""
    train = read_train(spark, data_dir).select("geohash").where(F.col("geohash").isNotNull())
    test = read_test(spark, data_dir).where(F.col("geohash").isNotNull())
    counts = test.groupBy("geohash").agg(F.count(F.lit(1)).alias("test_rows"))
    return counts.join(train.distinct(), "geohash", "left_anti").select(
        "geohash", "test_rows", is_decodable(F.col("geohash")).alias("decodable")
    )


UNSEEN_TEST_CELLS_SQL = f"""
SELECT geohash, count(*) AS test_rows, {sql_geo_valid('geohash')} AS decodable FROM demand_test t
WHERE geohash IS NOT NULL AND geohash NOT IN (SELECT geohash FROM demand_train WHERE geohash IS NOT NULL)
GROUP BY geohash
"""


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell demand mean/std/count on every row with global fallbacks."""
    rows = observation_rows(spark, data_dir).select("split", "Index", "geohash")
    out = ts.target_encode(rows, read_train(spark, data_dir))
    return out.select("split", "Index", "geohash_demand_mean", "geohash_demand_std", "geohash_count")


TARGET_ENCODE_SQL = f"""
WITH s AS ({CELL_TARGET_STATS_SQL}), g AS ({GLOBAL_TARGET_STATS_SQL})
SELECT r.split, r.Index, coalesce(s.mean, g.mean) AS geohash_demand_mean,
  coalesce(s.std, g.std) AS geohash_demand_std, CAST(coalesce(s.count, 0) AS BIGINT) AS geohash_count
FROM ({SQL_ROWS}) r LEFT JOIN s ON r.geohash = s.geohash CROSS JOIN g
"""


def target_encode_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-and-hour mean demand on every row, else the global mean."""
    rows = with_clock(observation_rows(spark, data_dir).select("split", "Index", "geohash", "timestamp"))
    train = with_clock(read_train(spark, data_dir))
    out = ts.target_encode_composite(rows, train)
    return out.select("split", "Index", "geo_hour_demand_mean")


TARGET_ENCODE_COMPOSITE_SQL = f"""
WITH p AS ({CELL_HOUR_PROFILE_SQL}), g AS ({GLOBAL_TARGET_STATS_SQL}),
r AS (SELECT split, Index, geohash, {sql_hour('timestamp')} AS hour FROM ({SQL_ROWS}) x)
SELECT r.split, r.Index, coalesce(p.mean, g.mean) AS geo_hour_demand_mean
FROM r LEFT JOIN p ON r.geohash = p.geohash AND r.hour = p.hour CROSS JOIN g
"""


def _with_fold(rows: DataFrame) -> DataFrame:
    return rows.withColumn("fold", F.when(F.col("split") == "train", fold_of(F.col("Index"))))


def oof_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold cell mean demand for train rows, full-train mean for test rows."""
    rows = _with_fold(observation_rows(spark, data_dir).select("split", "Index", "geohash"))
    train = _with_fold(read_train(spark, data_dir).withColumn("split", F.lit("train")))
    out = ts.out_of_fold_mean(rows, train, ["geohash"], "oof_cell_mean")
    return out.select("split", "Index", "fold", "oof_cell_mean")


SQL_FOLD = "CAST(1 + (CAST(('0x' || substr(md5('42:' || CAST(Index AS VARCHAR)), 1, 8)) AS BIGINT) % 5) AS INT)"


def _sql_oof(key_expr: str, out: str) -> str:
    return f"""
t AS (SELECT {key_expr} AS k, {SQL_FOLD} AS fold, {Y} AS y FROM demand_train),
f AS (SELECT CAST(range AS INT) AS fold FROM range(1, 6) UNION ALL SELECT NULL),
km AS (SELECT t.k, f.fold, avg(y) FILTER (WHERE f.fold IS NULL OR t.fold <> f.fold) AS m
       FROM t CROSS JOIN f WHERE t.k IS NOT NULL GROUP BY t.k, f.fold),
gm AS (SELECT f.fold, avg(y) FILTER (WHERE f.fold IS NULL OR t.fold <> f.fold) AS m FROM t CROSS JOIN f GROUP BY f.fold),
r AS (SELECT split, Index, {key_expr} AS k, CASE WHEN split = 'train' THEN {SQL_FOLD} END AS fold FROM ({SQL_ROWS}) x)
SELECT r.split, r.Index, r.fold, coalesce(km.m, gm.m) AS {out}
FROM r LEFT JOIN km ON r.k = km.k AND r.fold IS NOT DISTINCT FROM km.fold
LEFT JOIN gm ON r.fold IS NOT DISTINCT FROM gm.fold
"""


OOF_TARGET_ENCODE_SQL = "WITH " + _sql_oof("geohash", "oof_cell_mean")


def oof_category_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold mean demand of cleaned RoadType and Weather."""
    def cleaned(df):
        return df.withColumn("RoadType_raw", clean_category(F.col("RoadType"))).withColumn(
            "Weather_raw", clean_category(F.col("Weather"))
        )

    rows = _with_fold(cleaned(observation_rows(spark, data_dir)).select("split", "Index", "RoadType_raw", "Weather_raw"))
    train = _with_fold(cleaned(read_train(spark, data_dir)).withColumn("split", F.lit("train")))
    out = ts.out_of_fold_mean(rows, train, ["RoadType_raw"], "RoadType_te")
    out = ts.out_of_fold_mean(out, train, ["Weather_raw"], "Weather_te")
    return out.select("split", "Index", "fold", "RoadType_te", "Weather_te")


OOF_CATEGORY_ENCODE_SQL = f"""
WITH a AS (WITH {_sql_oof(sql_clean('RoadType'), 'te')}),
b AS (WITH {_sql_oof(sql_clean('Weather'), 'te')}),
an AS (SELECT *, row_number() OVER (PARTITION BY split, Index ORDER BY te) AS n FROM a),
bn AS (SELECT *, row_number() OVER (PARTITION BY split, Index ORDER BY te) AS n FROM b)
SELECT an.split, an.Index, an.fold, an.te AS RoadType_te, bn.te AS Weather_te
FROM an JOIN bn ON an.split = bn.split AND an.Index = bn.Index AND an.n = bn.n
"""
