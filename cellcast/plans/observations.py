"""Observation quality: validation with quarantine, deduplication and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.clock import parse_clock
from cellcast.functions.geohash import is_decodable
from cellcast.plans.common import SQL_ROWS, sql_geo_valid, sql_sod
from cellcast.session import new_work_dir
from cellcast.sources.observations import OBSERVATION_COLUMNS, OBSERVATION_FIELDS, read_feed, read_test, read_train
from cellcast.sources.store import KEYS_A_PART, KeyedTable

# Validation rules in the sorted order they are reported.
RULES = ("clock", "day", "demand", "geohash")


def validation_reasons(rows: DataFrame) -> DataFrame:
    """Add ``reasons`` (sorted failed rules) and ``accepted`` to tagged rows."""
    clock_ok = parse_clock(F.col("timestamp"))["hour"].isNotNull()
    d = F.col("demand")
    demand_bad = (F.col("split") == "train") & (d.isNull() | F.isnan(d) | (d < 0) | (d > 1))
    checks = {
        "clock": ~clock_ok,
        "day": F.col("day").isNull(),
        "demand": demand_bad,
        "geohash": ~is_decodable(F.col("geohash")),
    }
    reasons = F.filter(
        F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]), lambda x: x.isNotNull()
    )
    return rows.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_train(spark, data_dir).withColumn("split", F.lit("train"))
    test = read_test(spark, data_dir).withColumn("demand", F.lit(None).cast("double")).withColumn("split", F.lit("test"))
    return train.unionByName(test.select(train.columns))


def validate_observations(rows: DataFrame) -> DataFrame:
    """One row per (split, Index): a representative row, reasons, accepted, copies."""
    checked = validation_reasons(rows)
    cols = [c for c in checked.columns if c not in ("split", "Index")]
    one = F.max(F.struct(*cols))
    return checked.groupBy("split", "Index").agg(one.alias("r"), F.count(F.lit(1)).alias("copies")).select(
        "split", "Index", "r.*", "copies"
    )


def observation_validate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every observation; write accepted and quarantined tables.

    Returns (split, Index, reasons, accepted, copies) read back from the
    written report.
    """
    out_dir = out_dir or new_work_dir(spark, "observation_validate")
    report = validate_observations(_tagged(spark, data_dir))
    report.write.parquet(f"{out_dir}/report")
    written = spark.read.parquet(f"{out_dir}/report")
    obs = ["split"] + OBSERVATION_COLUMNS + ["copies"]
    written.where("accepted").select(*obs).write.parquet(f"{out_dir}/accepted")
    written.where("NOT accepted").select(*obs, "reasons").write.parquet(f"{out_dir}/quarantine")
    return written.select("split", "Index", "reasons", "accepted", "copies")


OBSERVATION_VALIDATE_SQL = f"""
WITH r AS (SELECT split, Index, geohash, day, timestamp, demand FROM ({SQL_ROWS}) x),
c AS (SELECT split, Index, count(*) AS copies, any_value(geohash) AS geohash, any_value(day) AS day,
      any_value(timestamp) AS ts, any_value(demand) AS demand FROM r GROUP BY split, Index),
f AS (SELECT *, list_filter([
        CASE WHEN {sql_sod('ts')} IS NULL THEN 'clock' END,
        CASE WHEN day IS NULL THEN 'day' END,
        CASE WHEN split = 'train' AND (demand IS NULL OR isnan(demand) OR demand < 0 OR demand > 1) THEN 'demand' END,
        CASE WHEN NOT {sql_geo_valid('geohash')} THEN 'geohash' END], lambda x: x IS NOT NULL) AS reasons FROM c)
SELECT split, Index, reasons, len(reasons) = 0 AS accepted, copies FROM f
"""


def dedupe_observations(train: DataFrame) -> DataFrame:
    """One row per Index (a whole stored row, unchanged) with its copy count."""
    cols = [c for c in train.columns if c != "Index"]
    return train.groupBy("Index").agg(
        F.max(F.struct(*cols)).alias("r"), F.count(F.lit(1)).alias("copies")
    ).select("Index", *[F.col(f"r.{c}").alias(c) for c in cols], "copies")


def observation_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return demand_train with repeated rows removed, copies counted."""
    out_dir = out_dir or new_work_dir(spark, "observation_dedupe")
    dedupe_observations(read_train(spark, data_dir)).write.parquet(f"{out_dir}/observations")
    return spark.read.parquet(f"{out_dir}/observations")


OBSERVATION_DEDUPE_SQL = """
SELECT Index, any_value(geohash) AS geohash, any_value(day) AS day, any_value(timestamp) AS timestamp,
  any_value(demand) AS demand, any_value(RoadType) AS RoadType, any_value(Weather) AS Weather,
  any_value(lanes) AS lanes, any_value(LargeVehicles) AS LargeVehicles, any_value(Landmarks) AS Landmarks,
  any_value(Temperature) AS Temperature, count(*) AS copies
FROM demand_train GROUP BY Index
"""

STORE_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATION_FIELDS) + ", source string, version_at timestamp, version_msg bigint"


def initial_store(train: DataFrame) -> DataFrame:
    """The observation store seeded from deduplicated training rows."""
    return dedupe_observations(train).select(
        *OBSERVATION_COLUMNS, F.lit("train").alias("source"),
        F.lit(None).cast("timestamp").alias("version_at"), F.lit(None).cast("long").alias("version_msg"),
    )


def upsert(store: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge messages into the store: newest (received_at, msg_id) wins per Index."""
    old = store.select(
        *OBSERVATION_COLUMNS,
        F.col("version_at").alias("received_at"), F.col("version_msg").alias("msg_id"), "source",
    )
    new = messages.select(*OBSERVATION_COLUMNS, "received_at", "msg_id", F.lit("feed").alias("source"))
    payload = [c for c in OBSERVATION_COLUMNS if c != "Index"]
    latest = F.max(F.struct("received_at", "msg_id", *payload, "source"))
    merged = old.unionByName(new).groupBy("Index").agg(latest.alias("v"))
    return merged.select(
        "Index", *[F.col(f"v.{c}").alias(c) for c in payload], F.col("v.source").alias("source"),
        F.col("v.received_at").alias("version_at"), F.col("v.msg_id").alias("version_msg"),
    )


def observation_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None, width: int = KEYS_A_PART) -> DataFrame:
    """Merge observation_feed into the stored training observations by Index.

    The merge reads and rewrites only the parts of the store that hold an
    Index of the feed (``width`` Index values each).  Seeding and merging are
    idempotent, so a rerun after a stop applies no message twice.
    """
    store = KeyedTable(spark, store_dir or new_work_dir(spark, "observation_store"), "Index", STORE_SCHEMA, width)
    if not store.exists():
        store.write(initial_store(read_train(spark, data_dir)), version=0)
    feed = read_feed(spark, data_dir)
    store.write(upsert(store.read(touched_by=feed), feed))
    return store.read().select(*OBSERVATION_COLUMNS, "source", "version_at")


OBSERVATION_UPSERT_SQL = """
WITH t AS (SELECT DISTINCT * FROM demand_train),
f AS (SELECT * FROM observation_feed QUALIFY row_number() OVER (PARTITION BY Index ORDER BY received_at DESC, msg_id DESC) = 1)
SELECT Index, geohash, day, timestamp, demand, RoadType, Weather, lanes, LargeVehicles, Landmarks, Temperature,
  'feed' AS source, received_at AS version_at FROM f
UNION ALL
SELECT Index, geohash, day, timestamp, demand, RoadType, Weather, lanes, LargeVehicles, Landmarks, Temperature,
  'train', NULL FROM t WHERE Index NOT IN (SELECT Index FROM f)
"""
