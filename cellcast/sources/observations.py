"""Schema'd readers for the observation tables.

Tables are Parquet files named ``<table>.parquet`` inside a data folder.  Each
reader checks that every required column is present, then selects and casts
to the fixed schema, so later operators see stable types and Parquet scans
prune unused columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcast.functions.text import null_na_tokens

OBSERVATION_FIELDS = [
    T.StructField("Index", T.LongType()),
    T.StructField("geohash", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("demand", T.DoubleType()),
    T.StructField("RoadType", T.StringType()),
    T.StructField("Weather", T.StringType()),
    T.StructField("lanes", T.IntegerType()),
    T.StructField("LargeVehicles", T.StringType()),
    T.StructField("Landmarks", T.StringType()),
    T.StructField("Temperature", T.StringType()),
]
OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_FIELDS]
TRAIN_SCHEMA = T.StructType(OBSERVATION_FIELDS)
TEST_SCHEMA = T.StructType([f for f in OBSERVATION_FIELDS if f.name != "demand"])
TEMPLATE_SCHEMA = T.StructType(
    [T.StructField("Index", T.LongType()), T.StructField("position", T.LongType())]
)
SUBMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("Index", T.LongType()),
        T.StructField("demand", T.DoubleType()),
    ]
)
FEED_SCHEMA = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("received_at", T.TimestampType())]
    + OBSERVATION_FIELDS
)


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and conform it to ``schema``.

    Raises ValueError when a required column is missing.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_train", TRAIN_SCHEMA)


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_test", TEST_SCHEMA)


def read_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submission_template", TEMPLATE_SCHEMA)


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submissions", SUBMISSIONS_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observation_feed", FEED_SCHEMA)


def stack_splits(train: DataFrame, test: DataFrame, tag: str = "_split") -> DataFrame:
    """UNION ALL by name: train rows tagged 'train', test rows 'test' with a null target."""
    t = train.withColumn(tag, F.lit("train"))
    s = test.withColumn("demand", F.lit(None).cast("double")).withColumn(tag, F.lit("test"))
    return t.unionByName(s.select(t.columns))


def unstack_splits(stacked: DataFrame, tag: str = "_split") -> tuple[DataFrame, DataFrame]:
    """Split a stacked table into (train rows, test rows without the target)."""
    train = stacked.filter(F.col(tag) == "train").drop(tag)
    test = stacked.filter(F.col(tag) == "test").drop(tag, "demand")
    return train, test


def tagged_rows(spark: SparkSession, data_dir: str, tag: str = "split") -> DataFrame:
    """Every stored train and test row, stacked with a split tag."""
    return stack_splits(read_train(spark, data_dir), read_test(spark, data_dir), tag)


def read_raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits with exact NA tokens in text columns turned into nulls."""
    rows = tagged_rows(spark, data_dir, "split")
    text_cols = {f.name for f in OBSERVATION_FIELDS if isinstance(f.dataType, T.StringType)}
    return rows.select(
        [null_na_tokens(F.col(c)).alias(c) if c in text_cols else F.col(c) for c in rows.columns]
    )


# Quotes inside a quoted field are doubled; backslashes and white space mean themselves.
CSV_FORM = {
    "header": True, "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


# A field may hold line breaks, so a reader cannot start in the middle of a file: each file is read by one task.
ROWS_A_CSV_FILE = 100_000


def write_csv_table(df: DataFrame, path: str, rows_a_file: int = ROWS_A_CSV_FILE) -> None:
    """Write a folder of headed CSV files that keep every character; nulls are empty fields."""
    df.write.options(**CSV_FORM, quoteAll=True, emptyValue="", maxRecordsPerFile=rows_a_file).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All fields of a headed CSV file or folder as text; quoted line breaks belong to their field."""
    return spark.read.options(**CSV_FORM, multiLine=True, inferSchema=False).csv(path)


def _typed(text: Column, kind: T.DataType) -> Column:
    """Text as ``kind``; whole numbers may be written with a decimal point."""
    if isinstance(kind, T.IntegralType):
        return F.regexp_replace(text, r"\.0*\z", "").try_cast(kind)
    return text.try_cast(kind)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV file or folder and conform it to ``schema``.

    Every field is read as text; exact NA tokens become null and the rest is
    cast to the schema's types (an uncastable value becomes null).  Raises
    ValueError when a required column is missing from the header.
    """
    raw = read_csv_text(spark, path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks required columns {missing}")
    return raw.select([_typed(null_na_tokens(F.col(f.name)), f.dataType).alias(f.name) for f in schema.fields])


def read_csv_observations(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Both splits from their CSV exports, as ``read_raw_observations`` reads them from tables."""
    return stack_splits(
        read_csv_table(spark, train_path, TRAIN_SCHEMA), read_csv_table(spark, test_path, TEST_SCHEMA), "split"
    ).select(*OBSERVATION_COLUMNS, "split")
