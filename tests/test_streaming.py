"""Streaming jobs resume from their checkpoints without loss or duplicates."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellcast.streaming import jobs
from tests.oracle import rows_of_spark

JOBS = [
    ("feed_ingest_stream", ["msg_id"]),
    ("stream_cell_hour_profile", ["geohash", "hour"]),
    ("stream_hourly_cell_demand", ["geohash", "window_start"]),
    ("stream_late_rows", ["day"]),
    ("stream_baseline_scoring", ["msg_id"]),
    ("incremental_cell_stats", ["geohash"]),
]


@pytest.fixture(scope="module")
def feed_parts(data_root):
    """The odd-rows feed cut into three files in arrival order."""
    table = pq.read_table(os.path.join(data_root, "odd", "observation_feed.parquet"))
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    folder = tempfile.mkdtemp(prefix="feed-parts-")
    paths = []
    for i in range(3):
        p = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), p)
        paths.append(p)
    return paths


def _sorted(df):
    _, rows = rows_of_spark(df)
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _approx_equal(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-12)
            else:
                assert u == v


@pytest.mark.parametrize("name,key", JOBS)
def test_restart_resumes_without_loss_or_duplicates(spark, data_root, feed_parts, name, key):
    job = getattr(jobs, name)
    data_dir = os.path.join(data_root, "odd")
    whole = _sorted(job(spark, data_dir, work_dir=tempfile.mkdtemp(prefix="whole-"),
                        source=os.path.dirname(feed_parts[0]), max_files_per_trigger=1))
    src = tempfile.mkdtemp(prefix="arriving-")
    work = tempfile.mkdtemp(prefix="resumed-")
    for p in feed_parts[:2]:
        shutil.copy(p, src)
    job(spark, data_dir, work_dir=work, source=src, max_files_per_trigger=1)
    shutil.copy(feed_parts[2], src)
    resumed = job(spark, data_dir, work_dir=work, source=src, max_files_per_trigger=1)
    got = _sorted(resumed)
    _approx_equal(got, whole)
    assert resumed.count() == resumed.dropDuplicates(key).count()
    again = _sorted(job(spark, data_dir, work_dir=work, source=src, max_files_per_trigger=1))
    _approx_equal(again, whole)


def test_windows_are_emitted_once_when_they_close(spark, data_root, feed_parts):
    data_dir, work = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="windows-")
    result = jobs.stream_hourly_cell_demand(spark, data_dir, work_dir=work, source=os.path.dirname(feed_parts[0]), max_files_per_trigger=1)
    closed = spark.read.parquet(f"{work}/closed")
    newest = result.agg(F.max("window_start")).first()[0]
    due = result.where(F.col("window_start") + F.expr("interval 7 hours") <= F.lit(newest))
    keys = ["geohash", "window_start"]
    assert closed.count() == closed.dropDuplicates(keys).count() > 0
    assert due.select(keys).exceptAll(closed.select(keys)).isEmpty()


@pytest.mark.parametrize("name", [n for n, _ in JOBS])
def test_messages_that_arrive_newest_first_are_all_kept(spark, data_root, feed_parts, name):
    job, data_dir = getattr(jobs, name), os.path.join(data_root, "odd")
    whole = _sorted(job(spark, data_dir))
    source = tempfile.mkdtemp(prefix="newest-first-")
    for when, path in enumerate(reversed(feed_parts)):
        copy = shutil.copy(path, source)
        os.utime(copy, (1_700_000_000 + when, 1_700_000_000 + when))
    _approx_equal(whole, _sorted(job(spark, data_dir, source=source, max_files_per_trigger=1)))
