import os

from tests.oracle import duck
from cellcast.plans import cleaning, profiles
from cellcast.plans.cleaning import NUMERIC_COERCE_SQL


def test_approx_median_rank_within_one_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    con = duck(data_dir)
    vals = sorted(v for (v,) in con.sql(f"SELECT Temperature FROM ({NUMERIC_COERCE_SQL}) WHERE split = 'train' AND Temperature IS NOT NULL").fetchall())
    n = len(vals)
    out = cleaning.approx_median_impute(spark, data_dir)
    fills = {r.Temperature for r in out.where("filled").select("Temperature").distinct().collect()}
    assert len(fills) == 1
    m = fills.pop()
    lo, hi = n / 2 - 0.01 * n, n / 2 + 0.01 * n
    ranks = [i + 1 for i, v in enumerate(vals) if v == m]
    assert any(lo <= r <= hi for r in ranks)
    kept = out.where("NOT filled AND Temperature IS NOT NULL").count()
    assert kept == n + con.sql(f"SELECT count(*) FROM ({NUMERIC_COERCE_SQL}) WHERE split = 'test' AND Temperature IS NOT NULL").fetchall()[0][0]


def test_approx_distinct_cells_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = dict(duck(data_dir).sql(
        "SELECT day, count(DISTINCT geohash) FROM demand_train WHERE day IS NOT NULL AND geohash IS NOT NULL GROUP BY day"
    ).fetchall())
    got = {r.day: r.approx_cells for r in profiles.approx_distinct_cells(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_one_hot_matches_cleaned_values(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    oh = cleaning.one_hot(spark, data_dir)
    clean = {(r.split, r.Index): r for r in cleaning.category_clean(spark, data_dir).collect()}
    road_cols = [c for c in oh.columns if c.startswith("RoadType_raw_")]
    weather_cols = [c for c in oh.columns if c.startswith("Weather_raw_")]
    roads = {v.RoadType_raw for v in clean.values()}
    assert len(road_cols) == len(roads)
    for r in oh.limit(500).collect():
        c = clean[(r.split, r.Index)]
        assert sum(r[k] for k in road_cols) == 1 and sum(r[k] for k in weather_cols) == 1
        hot = [k for k in road_cols if r[k] == 1][0]
        assert hot.split("#")[0] == "RoadType_raw_" + c.RoadType_raw
