"""Small hand-built observation tables for unit tests."""

from cellcast.sources.observations import TEST_SCHEMA, TRAIN_SCHEMA

TRAIN_COLS = [f.name for f in TRAIN_SCHEMA.fields]


def train_rows(spark, rows):
    """rows: dicts with any subset of the train columns (others null)."""
    return spark.createDataFrame([tuple(r.get(c) for c in TRAIN_COLS) for r in rows], TRAIN_SCHEMA)


def split_test_rows(spark, rows):
    cols = [f.name for f in TEST_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], TEST_SCHEMA)
