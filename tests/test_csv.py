import os
import tempfile

import pyarrow.csv as pacsv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cellcast.sources.observations import (
    TRAIN_SCHEMA,
    read_csv_table,
    read_csv_text,
    read_raw_observations,
    write_csv_table,
)
from tests.oracle import rows_of_spark
from tests.rows import train_rows


def test_csv_round_trip_matches_raw_read(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "train.csv")
    pacsv.write_csv(pq.read_table(os.path.join(data_dir, "demand_train.parquet")), path)
    got = read_csv_table(spark, path, TRAIN_SCHEMA)
    want = read_raw_observations(spark, data_dir).where(F.col("split") == "train").drop("split")
    # The CSV writer quotes text, so empty text and null both read back as null.
    a = sorted(rows_of_spark(got)[1], key=str)
    b = sorted(rows_of_spark(want)[1], key=str)
    assert len(a) == len(b)
    assert a == b


def test_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "bad.csv")
    with open(path, "w") as fh:
        fh.write("Index,geohash\n1,w4rk7d\n")
    try:
        read_csv_table(spark, path, TRAIN_SCHEMA)
    except ValueError as e:
        assert "day" in str(e)
    else:
        raise AssertionError("expected a missing-column error")


def test_every_character_survives_csv(spark):
    texts = [' a "quoted", text ', "back\\slash\\", 'ends with "', "two\r\nlines\n", "\t", "東京 🙂", "1.0", "07:05", "#", "\\\"", "'"]
    rows = [{"Index": 2**60 + i, "geohash": t, "timestamp": t, "RoadType": t, "demand": 0.1 + i / 3, "day": i, "lanes": None} for i, t in enumerate(texts)]
    df = train_rows(spark, [*rows, {"Index": 1, "RoadType": "NA", "Weather": ""}])
    folder = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv_table(df.withColumn("day", F.col("day").cast("double")), folder)
    got = {tuple(r) for r in read_csv_table(spark, folder, TRAIN_SCHEMA).collect()}
    want = {tuple(r) for r in df.where("Index > 1").collect()} | {(1,) + (None,) * 10}
    assert got == want


def test_one_task_writes_several_csv_files_of_limited_length(spark):
    rows = spark.range(35).select("id", F.lit('a "quoted"\nline').alias("text")).coalesce(1)
    folder = tempfile.mkdtemp(prefix="csv-") + "/rows"
    write_csv_table(rows, folder, rows_a_file=10)
    assert len([name for name in os.listdir(folder) if name.endswith(".csv")]) == 4
    found = read_csv_text(spark, folder).collect()
    assert sorted((int(r.id), r.text) for r in found) == [(i, 'a "quoted"\nline') for i in range(35)]
