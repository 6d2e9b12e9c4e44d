import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.functions.text import clean_category
from cellcast.operators.encoding import exact_median, one_hot_names, rank_distinct
from cellcast.operators.ranking import quantiles
from cellcast.plans.cleaning import encode_categories, interaction_codes


def test_label_codes_sorted_by_code_point(spark):
    df = spark.createDataFrame([(1, "Street"), (2, " Highway"), (3, None), (4, "Street")], "i int, RoadType string")
    cleaned = df.select("i", clean_category(F.col("RoadType")).alias("RoadType_raw"),
                        F.lit("x").alias("Weather_raw"))
    got = {r.i: r.RoadType_le for r in encode_categories(cleaned).collect()}
    assert got == {1: 1, 2: 0, 3: 2, 4: 1}


def test_rank_is_global_across_partitions(spark):
    values = [f"v{i:04d}" for i in range(500)] + ["B", "a", "nan", "Z"]
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(7)
    ranked = sorted((r.code, r.k) for r in rank_distinct(df, "k").collect())
    assert [c for c, _ in ranked] == list(range(len(values)))
    assert [k for _, k in ranked] == sorted(values, key=lambda s: s.encode())


def test_ranks_have_no_gaps_when_no_shuffle_is_reused(spark):
    spark.conf.set("spark.sql.exchange.reuse", False)
    try:
        ranks = rank_distinct(spark.range(200_000).selectExpr("md5(cast(id as string)) as k"), "k")
        found = ranks.selectExpr("count(distinct code)", "min(code)", "max(code)").first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(found) == (200_000, 0, 199_999)


def test_interaction_codes_sort_as_text(spark):
    df = spark.createDataFrame([(1, 2, 0), (2, 10, 0), (3, 1, 0)], "i int, RoadType_le int, Weather_le int")
    got = {r.i: r.road_weather_le for r in interaction_codes(df).collect()}
    assert got == {1: 2, 2: 0, 3: 1}


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "t double")
    assert exact_median(df, "t").collect()[0][0] == pytest.approx(2.5)


def test_median_without_values_is_null(spark):
    assert exact_median(spark.createDataFrame([(None,)], "t double"), "t").collect() == [(None,)]


def test_quantiles_of_groups(spark):
    rng = np.random.default_rng(3)
    groups = {"a": rng.integers(0, 5, 400).astype(float), "b": rng.random(37), "c": np.array([0.25])}
    df = spark.createDataFrame([(k, float(v)) for k, vs in groups.items() for v in vs] + [("d", None)], "k string, v double").repartition(5)
    got = {r.k: r for r in quantiles(df, ["k"], "v", {"low": 0.1, "high": 0.9}).collect()}
    assert set(got) == set(groups)
    for k, vs in groups.items():
        assert got[k]["values"] == len(vs)
        assert (got[k].low, got[k].high) == pytest.approx(tuple(np.quantile(vs, [0.1, 0.9])))


def test_one_hot_names_disambiguate_case():
    assert one_hot_names("W", ["Rain", "rain", "RAIN", "Fog"]) == ["W_Rain", "W_rain#2", "W_RAIN#3", "W_Fog"]
