"""What jobs leave on disk: prediction files, validated observations, the observation store."""

import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cellcast.plans.observations import observation_upsert, observation_validate
from cellcast.plans.submissions import ChecksFailed, write_prediction_file
from cellcast.sources.observations import read_feed


def _aligned(spark, demands):
    """A template whose Index runs against its positions, and predictions in mixed order."""
    rows = [(i, 1000 - i, d) for i, d in enumerate(demands)]
    table = spark.createDataFrame(rows, "position long, Index long, demand double")
    return table.repartition(5, "Index"), table.select("Index", "position")


def _lines(path):
    return [line for part in sorted(Path(path).glob("part-*")) for line in part.read_text().splitlines()]


def test_prediction_file_follows_template_order(spark, tmp_path):
    aligned, template = _aligned(spark, [i / 500 for i in range(500)])
    report = write_prediction_file(aligned, template, str(tmp_path / "one"))
    assert all(r.passed for r in report.collect())
    expected = [f"{1000 - i},{i / 500}" for i in range(500)]
    assert len(list((tmp_path / "one").glob("part-*"))) == 1
    assert _lines(tmp_path / "one") == ["Index,demand", *expected]
    write_prediction_file(aligned, template, str(tmp_path / "many"), single_file=False)
    assert [line for line in _lines(tmp_path / "many") if line != "Index,demand"] == expected


def test_nothing_is_written_after_a_failed_check(spark, tmp_path):
    aligned, template = _aligned(spark, [0.1, None, 0.3])
    with pytest.raises(ChecksFailed, match="no_nulls=1"):
        write_prediction_file(aligned, template, str(tmp_path / "out"))
    with pytest.raises(ChecksFailed, match="key_alignment"):
        write_prediction_file(aligned.where("demand is not null"), template, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_a_file_with_another_column_is_not_written(spark, tmp_path):
    aligned, template = _aligned(spark, [0.1, 0.2])
    with pytest.raises(ChecksFailed, match="columns"):
        write_prediction_file(aligned.withColumn("run", F.lit("a")), template, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_an_existing_prediction_file_is_not_replaced(spark, tmp_path):
    aligned, template = _aligned(spark, [0.1, 0.2])
    write_prediction_file(aligned, template, str(tmp_path / "out"))
    before = _lines(tmp_path / "out")
    with pytest.raises(AnalysisException):
        write_prediction_file(aligned.withColumn("demand", F.lit(0.5)), template, str(tmp_path / "out"))
    assert _lines(tmp_path / "out") == before


def test_validation_splits_rows_between_accepted_and_quarantine(spark, data_root, tmp_path):
    report = observation_validate(spark, os.path.join(data_root, "odd"), str(tmp_path))
    accepted, quarantine = (spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine"))
    keys = ["split", "Index"]
    assert sorted(map(tuple, accepted.select(keys).collect()), key=str) == sorted(map(tuple, report.where("accepted").select(keys).collect()), key=str)
    assert quarantine.count() == report.where("not accepted").count() > 0
    assert quarantine.where("size(reasons) = 0").count() == 0


def test_merging_the_feed_again_changes_nothing(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    first = observation_upsert(spark, data_dir, str(tmp_path / "store"))
    rows = sorted(first.collect(), key=str)
    assert sorted(observation_upsert(spark, data_dir, str(tmp_path / "store")).collect(), key=str) == rows
    assert len(rows) == len({r.Index for r in rows})
    assert sum(r.source == "feed" for r in rows) == read_feed(spark, data_dir).select("Index").distinct().count()
