import pytest
from pyspark.sql import functions as F

from cellcast.operators import target_stats as ts
from cellcast.plans.common import with_clock
from tests.rows import split_test_rows, train_rows


def test_cell_encoding_with_fallbacks(spark):
    train = train_rows(spark, [
        dict(Index=1, geohash="a", timestamp="8:0", demand=0.2),
        dict(Index=2, geohash="a", timestamp="8:0", demand=0.4),
        dict(Index=3, geohash="b", timestamp="8:0", demand=0.9),
    ])
    rows = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "geohash string")
    got = {r.geohash: r for r in ts.target_encode(rows, train).collect()}
    std_all = 0.360555127546
    assert got["a"].geohash_demand_mean == pytest.approx(0.3)
    assert got["a"].geohash_demand_std == pytest.approx(0.141421356)
    assert got["a"].geohash_count == 2
    assert got["b"].geohash_demand_std == pytest.approx(std_all) and got["b"].geohash_count == 1
    assert got["c"].geohash_demand_mean == pytest.approx(0.5) and got["c"].geohash_count == 0
    assert got[None].geohash_demand_mean == pytest.approx(0.5)


def test_composite_falls_back_to_global_not_cell(spark):
    train = with_clock(train_rows(spark, [
        dict(Index=1, geohash="a", timestamp="8:0", demand=0.2),
        dict(Index=2, geohash="a", timestamp="8:30", demand=0.4),
        dict(Index=3, geohash="b", timestamp="8:0", demand=0.9),
    ]))
    rows = with_clock(split_test_rows(spark, [dict(Index=9, geohash="a", timestamp="9:0")]))
    (r,) = ts.target_encode_composite(rows, train).collect()
    assert r.geo_hour_demand_mean == pytest.approx(0.5)


def test_out_of_fold_mean_never_sees_own_label(spark):
    base = [dict(Index=i, geohash="a" if i % 2 else "b", demand=0.1 * (i % 7)) for i in range(1, 60)]
    def run(rows):
        train = train_rows(spark, rows).withColumn("fold", (F.col("Index") % 5 + 1).cast("int"))
        out = ts.out_of_fold_mean(train, train, ["geohash"], "oof")
        return {r.Index: r.oof for r in out.collect()}
    before = run(base)
    changed = [dict(r, demand=0.99) if r["Index"] == 7 else r for r in base]
    after = run(changed)
    assert after[7] == before[7]
    assert any(after[i] != pytest.approx(before[i]) for i in after if i != 7)


def test_out_of_fold_mean_of_a_fold_without_labels(spark):
    rows = [
        dict(Index=1, geohash="a", demand=None), dict(Index=2, geohash="a", demand=0.2),
        dict(Index=3, geohash="a", demand=0.6), dict(Index=4, geohash="b", demand=0.9),
    ]
    train = train_rows(spark, rows).withColumn("fold", F.col("Index").cast("int"))
    asked = train.unionByName(train.where("Index = 2").withColumn("fold", F.lit(None).cast("int")))
    got = {(r.Index, r.fold): r.oof for r in ts.out_of_fold_mean(asked, train, ["geohash"], "oof").collect()}
    assert got[1, 1] == pytest.approx(0.4) and got[2, 2] == pytest.approx(0.6)
    assert got[2, None] == pytest.approx(0.4)
    # No other fold holds cell b: the mean of everything outside fold 4.
    assert got[4, 4] == pytest.approx(0.4)


def test_out_of_fold_mean_is_exactly_the_same_whatever_a_row_holds_itself(spark):
    def own(demand):
        rows = [dict(Index=i, geohash="a", demand=0.5) for i in (1, 2, 3)] + [dict(Index=4, geohash="a", demand=demand)]
        train = train_rows(spark, rows).withColumn("fold", F.col("Index").cast("int"))
        return {r.Index: r.oof for r in ts.out_of_fold_mean(train, train, ["geohash"], "oof").collect()}[4]

    assert own(0.1) == own(0.9) == 0.5


def test_pooled_moments_equal_direct_statistics(spark):
    rows = [dict(Index=i, geohash="abc"[i % 3], day=i % 4, demand=None if i % 5 == 0 else 0.7 if i % 3 == 1 else (i * 37 % 100) / 100) for i in range(90)]
    rows += [dict(Index=90, geohash="d", demand=None), dict(Index=91, geohash="e", demand=0.5), dict(Index=92, demand=float("nan"))]
    train = train_rows(spark, rows)
    parts = ts.moments(train, ["geohash", "day"])
    direct = {r.geohash: r for r in ts.cell_stats(train).collect()}
    found = {r.geohash: r for r in ts.pooled(parts.where("geohash is not null"), ["geohash"]).collect()}
    assert found.keys() == direct.keys()
    for key, r in direct.items():
        assert found[key]["count"] == r["count"]
        assert (found[key].mean, found[key].std) == (r.mean and pytest.approx(r.mean), r.std if r.std is None else pytest.approx(r.std, abs=1e-12))
    whole, plain = ts.pooled(parts, []).first(), ts.global_stats(train).first()
    assert (whole["count"], whole.mean, whole.std) == (plain.rows, pytest.approx(plain.mean), pytest.approx(plain.std))
    assert ts.pooled(parts.where("false"), []).first().mean is None
