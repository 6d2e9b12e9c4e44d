"""How far the inputs of the test observations have moved away from the training observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.clock import day_of_week
from cellcast.functions.text import clean_category, flag_to_int, to_number
from cellcast.operators.ranking import with_total_before
from cellcast.plans.cleaning import _sql_flag, _sql_number
from cellcast.plans.common import SQL_ROWS, observation_rows, sql_clean, sql_hour, with_clock
from cellcast.session import new_work_dir

CATEGORIES = {
    "geohash": F.col, "hour": F.col, "day_of_week": lambda _: day_of_week(F.col("day")), "RoadType": lambda c: clean_category(F.col(c)),
    "Weather": lambda c: clean_category(F.col(c)), "lanes": F.col, "LargeVehicles": lambda c: flag_to_int(F.col(c)),
    "Landmarks": lambda c: flag_to_int(F.col(c)),
}


def value_counts(rows: DataFrame) -> DataFrame:
    """(input, value, number, train, test): rows of each split that hold a value; a missing one is null in both columns."""
    values = [F.struct(F.lit(c).alias("input"), of(c).cast("string").alias("value"), F.lit(None).cast("double").alias("number")) for c, of in CATEGORIES.items()]
    values.append(F.struct(F.lit("Temperature").alias("input"), F.lit(None).cast("string").alias("value"), to_number(F.col("Temperature")).alias("number")))
    return with_clock(rows).select("split", F.inline(F.array(*values))).groupBy("input", "value", "number").agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test")
    )


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing shares and drift (0 to 1) of each input between train and test.

    Drift is the total variation distance between the values' shares; for the
    temperature, the largest distance between the shares up to any degree.
    """
    path = new_work_dir(spark, "value_counts")
    value_counts(observation_rows(spark, data_dir)).write.parquet(path)
    counts = spark.read.parquet(path)
    known = F.coalesce("value", F.col("number").cast("string")).isNotNull()
    # One row for each input.
    totals = counts.groupBy("input").agg(*[
        F.sum(amount).alias(f"{kind}_{s}") for s in ("train", "test") for kind, amount in (("known", F.when(known, F.col(s))), ("all", F.col(s)))
    ]).na.fill(0)
    placed = counts.where(known).join(F.broadcast(totals), "input")

    def share(split: str):
        return F.try_divide(F.col(split), F.col(f"known_{split}"))

    apart = placed.where(F.col("number").isNull()).groupBy("input").agg((F.sum(F.abs(share("train") - share("test"))) / 2).alias("drift"))
    # Whole numbers in proportion to the difference of the shares, so that equal tables differ by exactly nothing.
    exact = "decimal(19,0)"
    gap = F.col("train").cast(exact) * F.col("known_test").cast(exact) - F.col("test").cast(exact) * F.col("known_train").cast(exact)
    steps = with_total_before(placed.where(F.col("number").isNotNull()).withColumn("gap", gap), ["number"], "gap")
    widest = F.max(F.abs(F.col("_before") + F.col("gap")).cast("double") / F.nullif(F.col("known_train").cast("double") * F.col("known_test"), F.lit(0.0)))
    apart = apart.unionByName(steps.groupBy("input").agg(widest.alias("drift")))
    inputs = spark.createDataFrame([(c,) for c in (*CATEGORIES, "Temperature")], "input string")
    return inputs.join(totals, "input", "left").join(apart, "input", "left").select(
        "input", *[(1 - F.try_divide(F.col(f"known_{s}"), F.col(f"all_{s}"))).alias(f"{s}_missing") for s in ("train", "test")], "drift"
    )


INPUT_DRIFT_SQL = f"""
WITH r AS (SELECT split, geohash, CAST({sql_hour('timestamp')} AS VARCHAR) AS hour, CAST(((day % 7) + 7) % 7 AS VARCHAR) AS day_of_week,
    {sql_clean('RoadType')} AS RoadType, {sql_clean('Weather')} AS Weather, CAST(lanes AS VARCHAR) AS lanes,
    CAST({_sql_flag('LargeVehicles')} AS VARCHAR) AS LargeVehicles, CAST({_sql_flag('Landmarks')} AS VARCHAR) AS Landmarks,
    {_sql_number('Temperature')} AS t FROM ({SQL_ROWS}) x),
u AS (SELECT split, input, value FROM r UNPIVOT INCLUDE NULLS (value FOR input IN ({', '.join(CATEGORIES)}))),
m AS (SELECT input, avg((value IS NULL)::INT) FILTER (WHERE split = 'train') AS train_missing,
    avg((value IS NULL)::INT) FILTER (WHERE split = 'test') AS test_missing,
    count(value) FILTER (WHERE split = 'train') AS a, count(value) FILTER (WHERE split = 'test') AS b FROM u GROUP BY input),
c AS (SELECT input, value, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE split = 'test') AS b
    FROM u WHERE value IS NOT NULL GROUP BY input, value),
n AS (SELECT count(t) FILTER (WHERE split = 'train') AS a, count(t) FILTER (WHERE split = 'test') AS b,
    avg((t IS NULL)::INT) FILTER (WHERE split = 'train') AS train_missing, avg((t IS NULL)::INT) FILTER (WHERE split = 'test') AS test_missing FROM r),
s AS (SELECT DISTINCT t, count(*) FILTER (WHERE split = 'train') OVER w AS a, count(*) FILTER (WHERE split = 'test') OVER w AS b
    FROM r WHERE t IS NOT NULL WINDOW w AS (ORDER BY t))
SELECT m.input, m.train_missing, m.test_missing, sum(abs(c.a / m.a - c.b / m.b)) / 2 AS drift
FROM m LEFT JOIN c ON m.input = c.input GROUP BY ALL
UNION ALL
SELECT 'Temperature', train_missing, test_missing, (SELECT max(abs(s.a / n.a - s.b / n.b)) FROM s) FROM n
"""
