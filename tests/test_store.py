"""Tables kept in parts of neighbouring keys."""

import os

from cellcast.plans.observations import observation_upsert
from cellcast.streaming.versions import CurrentVersions


def rows(df):
    return dict(df.collect())


def test_a_replayed_batch_returns_the_same_changes(spark, tmp_path):
    base = spark.createDataFrame([(1, 0.1), (50, 0.5)], "Index bigint, demand double")
    versions = CurrentVersions(spark, str(tmp_path), {"demand": "double"}, base, width=10)

    def batch(*messages):
        return spark.createDataFrame(messages, "Index bigint, msg_id bigint, second bigint, demand double").selectExpr(
            "Index", "msg_id", "timestamp_seconds(second) received_at", "demand"
        )

    first = batch((1, 7, 100, 0.2), (1, 8, 100, 0.3), (2, 9, 100, 0.4))
    expected = [(-1, 0.1), (1, 0.3), (1, 0.4)]
    assert sorted(map(tuple, versions.update(first, 0).collect())) == expected
    assert versions.update(batch((1, 5, 99, 0.9)), 1).count() == 0
    again = CurrentVersions(spark, str(tmp_path), {"demand": "double"}, base, width=10)
    assert sorted(map(tuple, again.update(first, 0).collect())) == expected
    assert {r.Index: r.version.demand for r in again.table.read().collect()} == {1: 0.3, 2: 0.4, 50: 0.5}


def test_merges_in_small_parts_equal_one_in_a_single_part(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    whole, cut = (observation_upsert(spark, data_dir, str(tmp_path / str(width)), width) for width in (10**9, 4_000))
    assert sorted(map(str, whole.collect())) == sorted(map(str, cut.collect()))
