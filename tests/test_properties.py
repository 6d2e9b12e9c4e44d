"""Operators give the same rows however their inputs are partitioned."""

import os
from cellcast.operators import target_stats as ts
from cellcast.plans.common import observation_rows, with_clock
from cellcast.sources.observations import read_train
from tests.oracle import rows_of_spark


def _same(a, b):
    assert sorted(rows_of_spark(a)[1], key=str) == sorted(rows_of_spark(b)[1], key=str)


def test_target_encoding_survives_repartition_and_keeps_rows(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = with_clock(observation_rows(spark, data_dir))
    train = with_clock(read_train(spark, data_dir))
    plain = ts.target_encode(rows, train)
    shuffled = ts.target_encode(rows.repartition(7), train.repartition(3, "geohash"))
    assert plain.count() == rows.count()
    _same(plain, shuffled)
    _same(ts.target_encode_composite(rows, train), ts.target_encode_composite(rows.repartition(5), train.repartition(2)))
