import pytest

from cellcast.plans.drift import input_drift
from tests.rows import split_test_rows, train_rows


def drift(spark, folder, train, test):
    train_rows(spark, train).write.parquet(f"{folder}/demand_train.parquet")
    split_test_rows(spark, test).write.parquet(f"{folder}/demand_test.parquet")
    return {r.input: r for r in input_drift(spark, str(folder)).collect()}


def test_drift_of_known_shares(spark, tmp_path):
    train = [dict(Index=i, geohash="a", lanes=2, Temperature=str(i)) for i in range(4)]
    test = [dict(Index=9, geohash="a", lanes=3, Temperature="1"), dict(Index=8, geohash="b", Temperature="inf")]
    found = drift(spark, tmp_path, train, test)
    assert len(found) == 9
    assert found["geohash"].drift == pytest.approx(0.5) and found["lanes"].drift == 1 and found["lanes"].test_missing == 0.5
    # Up to 3 degrees: all of train, half of test.
    assert found["Temperature"].drift == pytest.approx(0.5)
    assert found["hour"].drift is None and found["hour"].train_missing == 1


def test_equal_and_empty_tables(spark, tmp_path):
    rows = [dict(Index=i, geohash="abc"[i % 3], timestamp=f"{i}:0", day=i, Temperature=str(i / 7)) for i in range(20)]
    same = drift(spark, tmp_path / "same", rows, rows + rows)
    assert all(r.drift in (0, None) for r in same.values()) and same["Temperature"].drift == 0
    empty = drift(spark, tmp_path / "empty", rows, [])
    assert len(empty) == 9 and all(r.drift is None and r.test_missing is None for r in empty.values())
    assert len(drift(spark, tmp_path / "nothing", [], [])) == 9
