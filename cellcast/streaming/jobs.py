"""Streaming jobs over observation_feed; each runs to the end of the feed.

Every job takes ``data_dir`` (the feed is ``observation_feed.parquet`` inside
it) and optional ``work_dir`` (checkpoint and output tables) and ``source``
(another file or folder to stream from, e.g. a folder receiving new files).
Running a job again with the same ``work_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators import target_stats as ts
from cellcast.operators.target_stats import cell_hour_profile, global_stats
from cellcast.plans.baselines import cell_hour_baseline
from cellcast.plans.common import with_clock
from cellcast.plans.observations import dedupe_observations
from cellcast.session import new_work_dir
from cellcast.sources.observations import read_train
from cellcast.sources.store import SnapshotTable, path_exists
from cellcast.streaming.feed import (
    Deliveries,
    feed_path,
    lag_micros,
    lag_seconds,
    read_feed_stream,
    rejection_reason,
    with_event_time,
)
from cellcast.streaming.versions import CurrentVersions

# Lateness limits in microseconds: compared exactly, not after rounding.
ON_TIME_MICROS = 6 * 3600 * 1_000_000
VERY_LATE_MICROS = 24 * 3600 * 1_000_000


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch_id bigint").parquet(path).drop("batch_id")


def _stored(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A static input computed once per work folder and read back after."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_snapshot(table: SnapshotTable, batch_id: int, delta: DataFrame, merge: Callable[[DataFrame], DataFrame],
                   seed: DataFrame | None = None) -> None:
    """Fold one batch's delta into a snapshot table, once per batch id.

    Version 0 is the seed (or empty); batch b writes version b + 1 from the
    newest earlier version, so a replayed batch is skipped.
    """
    versions = table.versions()
    target = batch_id + 1
    if target in versions:
        return
    earlier = [v for v in versions if v < target]
    if earlier:
        base = table.read(earlier[-1])
        merged = merge(base.unionByName(delta, allowMissingColumns=True))
    else:
        merged = merge(delta if seed is None else seed.unionByName(delta, allowMissingColumns=True))
    table.write(merged, version=target)


# ---- ingest -----------------------------------------------------------------

ACCEPTED_SCHEMA = (
    "msg_id bigint, Index bigint, received_at timestamp, event_time timestamp, geohash string, "
    "demand double, lag_seconds bigint"
)


def feed_ingest_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse, validate and deduplicate the feed; append accepted rows, quarantine the rest."""
    work = work_dir or new_work_dir(spark, "feed_ingest")
    stream = read_feed_stream(spark, source or feed_path(data_dir), max_files_per_trigger)
    parsed = with_event_time(stream)
    parsed = parsed.withColumn("reason", rejection_reason(parsed)).withColumn(
        "lag_seconds", lag_seconds(F.col("received_at"), F.col("event_time"))
    )

    deliveries = Deliveries(spark, f"{work}/deliveries")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = deliveries.first(batch, batch_id).persist()
        batch.where(F.col("reason").isNull()).select(
            "msg_id", "Index", "received_at", "event_time", "geohash", "demand", "lag_seconds"
        ).write.mode("overwrite").parquet(f"{work}/observations/batch_id={batch_id}")
        batch.where(F.col("reason").isNotNull()).drop("hour", "lag_seconds", "received_day").write.mode("overwrite").parquet(
            f"{work}/quarantine/batch_id={batch_id}"
        )
        deliveries.record(batch, batch_id)
        batch.unpersist()

    _run(parsed, sink, f"{work}/checkpoint")
    return _read_batches(spark, f"{work}/observations", ACCEPTED_SCHEMA)


# ---- current-version aggregates ---------------------------------------------

def _versioned_messages(stream: DataFrame) -> DataFrame:
    d = F.col("demand")
    return with_event_time(stream).withColumn("demand", F.when(~F.isnan(d), d))


def stream_cell_hour_profile(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed cell-hour mean demand over each Index's current version, kept per batch."""
    work = work_dir or new_work_dir(spark, "stream_cell_hour_profile")
    msgs = _versioned_messages(read_feed_stream(spark, source or feed_path(data_dir), max_files_per_trigger))
    versions = CurrentVersions(spark, f"{work}/versions", {"geohash": "string", "hour": "int", "demand": "double"})
    table = SnapshotTable(spark, f"{work}/profile")

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("geohash", "hour").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = versions.update(batch, batch_id)
        counted = changes.where(F.col("geohash").isNotNull() & F.col("hour").isNotNull() & F.col("demand").isNotNull())
        delta = counted.groupBy("geohash", "hour").agg(
            F.sum(F.col("weight") * F.col("demand")).alias("s"), F.sum("weight").cast("long").alias("n")
        )
        merge_snapshot(table, batch_id, delta, merge)

    _run(msgs, sink, f"{work}/checkpoint")
    if not table.exists():
        return spark.createDataFrame([], "geohash string, hour int, rows bigint, mean_demand double")
    snap = table.read().where(F.col("n") > 0)
    return snap.select("geohash", "hour", F.col("n").alias("rows"), (F.col("s") / F.col("n")).alias("mean_demand"))


WINDOW_COLUMNS = ["geohash", "window_start", "n as rows", "s as total_demand", "s / n as mean_demand"]


def stream_hourly_cell_demand(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                              source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """On-time feed demand per cell in one-hour event-time windows.

    A message is on time when it arrives at most six hours after its event;
    per Index only the newest on-time version counts, so the result does not
    depend on how messages fall into micro-batches.  Once the newest event hour
    seen is six hours past a window's end, the window is appended to the table
    ``closed``, once.
    """
    work = work_dir or new_work_dir(spark, "stream_hourly_cell_demand")
    msgs = _versioned_messages(read_feed_stream(spark, source or feed_path(data_dir), max_files_per_trigger))
    lag = lag_micros(F.col("received_at"), F.col("event_time"))
    on_time = msgs.where(F.col("event_time").isNotNull() & (lag <= ON_TIME_MICROS)).withColumn(
        "window_start", F.timestamp_seconds(F.floor(F.unix_seconds(F.col("event_time")) / 3600) * 3600)
    )
    versions = CurrentVersions(spark, f"{work}/versions", {"geohash": "string", "window_start": "timestamp", "demand": "double"})
    table = SnapshotTable(spark, f"{work}/windows")
    clock = SnapshotTable(spark, f"{work}/clock")

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = versions.update(batch, batch_id)
        newest = changes.agg(F.max("window_start")).collect()[0][0]
        earlier = [v for v in clock.versions() if v <= batch_id]
        prev = clock.read(earlier[-1]).collect()[0][0] if earlier else None
        horizon = max([t for t in (newest, prev) if t is not None], default=None)
        clock.write(spark.createDataFrame([(horizon,)], "seen timestamp"), version=batch_id + 1)
        counted = changes.where(F.col("geohash").isNotNull() & F.col("demand").isNotNull())
        delta = counted.groupBy("geohash", "window_start").agg(
            F.sum(F.col("weight") * F.col("demand")).alias("s"), F.sum("weight").cast("long").alias("n"),
        ).withColumn("closed_batch", F.lit(None).cast("long"))

        def merge(df: DataFrame) -> DataFrame:
            m = df.groupBy("geohash", "window_start").agg(
                F.sum("s").alias("s"), F.sum("n").alias("n"), F.min("closed_batch").alias("closed_batch")
            )
            if horizon is None:
                return m
            # Event times run at most six hours behind arrivals for on-time rows.
            closes = F.col("window_start") + F.expr("INTERVAL 7 HOURS") <= F.lit(horizon)
            return m.withColumn("closed_batch", F.coalesce("closed_batch", F.when(closes, F.lit(batch_id))))

        merge_snapshot(table, batch_id, delta, merge)
        closed = table.read(batch_id + 1).where((F.col("closed_batch") == batch_id) & (F.col("n") > 0))
        closed.selectExpr(*WINDOW_COLUMNS).write.mode("overwrite").parquet(f"{work}/closed/batch_id={batch_id}")

    _run(on_time, sink, f"{work}/checkpoint")
    if not table.exists():
        return spark.createDataFrame([], "geohash string, window_start timestamp, rows bigint, total_demand double, mean_demand double")
    return table.read().where(F.col("n") > 0).selectExpr(*WINDOW_COLUMNS)


def stream_late_rows(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per event day: distinct messages, late (> 6 h) and very late (> 24 h) counts, max lag."""
    work = work_dir or new_work_dir(spark, "stream_late_rows")
    stream = with_event_time(read_feed_stream(spark, source or feed_path(data_dir), max_files_per_trigger))
    deliveries = Deliveries(spark, f"{work}/deliveries")
    timed = stream.withColumn(
        "lag_us", lag_micros(F.col("received_at"), F.col("event_time"))
    ).withColumn("lag", lag_seconds(F.col("received_at"), F.col("event_time")))
    table = SnapshotTable(spark, f"{work}/late")

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("day").agg(
            F.sum("messages").alias("messages"), F.sum("late").alias("late"),
            F.sum("very_late").alias("very_late"), F.max("max_lag_seconds").alias("max_lag_seconds"),
        )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = deliveries.first(batch, batch_id).persist()
        delta = batch.where(F.col("event_time").isNotNull()).groupBy("day").agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("lag_us") > ON_TIME_MICROS).alias("late"),
            F.count_if(F.col("lag_us") > VERY_LATE_MICROS).alias("very_late"),
            F.max("lag").alias("max_lag_seconds"),
        )
        merge_snapshot(table, batch_id, delta, merge)
        deliveries.record(batch, batch_id)
        batch.unpersist()

    _run(timed, sink, f"{work}/checkpoint")
    if not table.exists():
        return spark.createDataFrame([], "day int, messages bigint, late bigint, very_late bigint, max_lag_seconds bigint")
    return table.read().select(
        "day", *[F.col(c).cast("long").alias(c) for c in ("messages", "late", "very_late", "max_lag_seconds")]
    )


def stream_baseline_scoring(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each distinct message with the clipped train cell-hour baseline."""
    work = work_dir or new_work_dir(spark, "stream_baseline_scoring")
    # The baseline is fitted once and stored; each micro-batch joins the
    # stored table instead of re-aggregating the training rows.
    train = with_clock(read_train(spark, data_dir))
    profile = _stored(spark, f"{work}/baseline_profile", lambda: cell_hour_profile(train).where(F.col("mean").isNotNull()))
    overall = _stored(spark, f"{work}/baseline_global", lambda: global_stats(train))
    stream = with_event_time(read_feed_stream(spark, source or feed_path(data_dir), max_files_per_trigger))
    deliveries = Deliveries(spark, f"{work}/deliveries")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = deliveries.first(batch, batch_id).persist()
        scored = cell_hour_baseline(batch.select("msg_id", "Index", "geohash", "hour", "demand"), train,
                                    profile=profile, overall=overall)
        d = F.col("demand")
        scored.select(
            "msg_id", "Index", F.col("baseline").alias("prediction"),
            F.when(~F.isnan(d), d - F.col("baseline")).alias("error"),
        ).write.mode("overwrite").parquet(f"{work}/scores/batch_id={batch_id}")
        deliveries.record(batch, batch_id)
        batch.unpersist()

    _run(stream, sink, f"{work}/checkpoint")
    return _read_batches(spark, f"{work}/scores", "msg_id bigint, Index bigint, prediction double, error double")


def incremental_cell_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-cell demand stats over current versions (train rows corrected by the feed).

    The state table holds per cell the row count, non-null demand count, sum
    and sum of squares; it is seeded from the deduplicated training rows and
    updated per batch by what it changed, so it always equals a full
    recomputation over the merged observations.
    """
    work = work_dir or new_work_dir(spark, "incremental_cell_stats")
    # Stored once: each batch then reads a table.
    base = _stored(spark, f"{work}/base_versions", lambda: dedupe_observations(read_train(spark, data_dir)).select(
        "Index", "geohash", ts.target().alias("demand")
    ))
    stream = read_feed_stream(spark, source or feed_path(data_dir), max_files_per_trigger)
    d = F.col("demand")
    msgs = stream.select("Index", "received_at", "msg_id", "geohash", F.when(~F.isnan(d), d).alias("demand"))
    versions = CurrentVersions(spark, f"{work}/versions", {"geohash": "string", "demand": "double"}, base)
    table = SnapshotTable(spark, f"{work}/cell_stats")

    def contributions(df: DataFrame, weight) -> DataFrame:
        y = F.col("demand")
        return df.where(F.col("geohash").isNotNull()).groupBy("geohash").agg(
            F.sum(weight).cast("long").alias("r"),
            F.sum(F.when(y.isNotNull(), weight)).cast("long").alias("n"),
            F.sum(weight * y).alias("s"),
            F.sum(weight * y * y).alias("ss"),
        )

    seed = contributions(base, F.lit(1))

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("geohash").agg(*[F.sum(c).alias(c) for c in ("r", "n", "s", "ss")])

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = versions.update(batch, batch_id)
        merge_snapshot(table, batch_id, contributions(changes, F.col("weight")), merge, seed=seed)

    _run(msgs, sink, f"{work}/checkpoint")
    snap = table.read() if table.exists() else merge(seed)
    n = F.coalesce(F.col("n"), F.lit(0))
    var = (F.col("ss") - F.col("s") * F.col("s") / n) / (n - 1)
    return snap.where(F.col("r") > 0).select(
        "geohash",
        F.when(n > 0, F.col("s") / n).alias("mean"),
        F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("std"),
        n.cast("long").alias("count"),
    )


# ---- DuckDB statements of the final results ---------------------------------

def _sql_event_seconds() -> str:
    from cellcast.functions.clock import DAY_ONE
    from cellcast.plans.common import sql_sod

    return f"({int(DAY_ONE.timestamp())} + (CAST(day AS BIGINT) - 1) * 86400 + {sql_sod('timestamp')})"


def _sql_timed(source: str) -> str:
    es = _sql_event_seconds()
    return f"""(SELECT *, {es} AS es,
      CAST(floor((epoch_us(received_at) - {es} * 1000000) / 1000000) AS BIGINT) AS lag,
      epoch_us(received_at) - {es} * 1000000 AS lag_us,
      make_timestamp({es} * 1000000) AS event_time,
      CASE WHEN isnan(demand) THEN NULL ELSE demand END AS y FROM {source})"""


_SQL_DEDUPED = "(SELECT * FROM observation_feed QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at) = 1)"
_SQL_CURRENT = "QUALIFY row_number() OVER (PARTITION BY Index ORDER BY received_at DESC, msg_id DESC) = 1"


def _feed_sql() -> dict[str, str]:
    from cellcast.plans.common import sql_geo_valid, sql_hour
    from cellcast.plans.observations import OBSERVATION_UPSERT_SQL
    from cellcast.plans.profiles import Y

    timed = _sql_timed(_SQL_DEDUPED)
    return {
        "feed_ingest_stream": f"""
SELECT msg_id, Index, received_at, event_time, geohash, demand, lag AS lag_seconds FROM {timed} t
WHERE {sql_geo_valid('geohash')} AND es IS NOT NULL AND y IS NOT NULL AND y BETWEEN 0 AND 1
""",
        "stream_cell_hour_profile": f"""
WITH c AS (SELECT * FROM observation_feed {_SQL_CURRENT}),
h AS (SELECT geohash, {sql_hour('timestamp')} AS hour, {Y} AS y FROM c)
SELECT geohash, hour, count(y) AS rows, avg(y) AS mean_demand FROM h
WHERE geohash IS NOT NULL AND hour IS NOT NULL AND y IS NOT NULL GROUP BY ALL
""",
        "stream_hourly_cell_demand": f"""
WITH o AS (SELECT * FROM {_sql_timed('observation_feed')} t WHERE es IS NOT NULL AND lag_us <= 21600000000 {_SQL_CURRENT})
SELECT geohash, make_timestamp((es // 3600) * 3600 * 1000000) AS window_start, count(*) AS rows,
  sum(y) AS total_demand, avg(y) AS mean_demand
FROM o WHERE geohash IS NOT NULL AND y IS NOT NULL GROUP BY ALL
""",
        "stream_late_rows": f"""
SELECT day, count(*) AS messages, count(*) FILTER (WHERE lag_us > 21600000000) AS late,
  count(*) FILTER (WHERE lag_us > 86400000000) AS very_late, max(lag) AS max_lag_seconds
FROM {timed} t WHERE es IS NOT NULL GROUP BY day
""",
        "stream_baseline_scoring": f"""
WITH g AS (SELECT avg({Y}) AS m FROM demand_train),
ch AS (SELECT geohash, {sql_hour('timestamp')} AS hour, avg({Y}) AS m FROM demand_train
       WHERE geohash IS NOT NULL AND {sql_hour('timestamp')} IS NOT NULL GROUP BY ALL HAVING avg({Y}) IS NOT NULL),
f AS (SELECT msg_id, Index, geohash, {sql_hour('timestamp')} AS hour, {Y} AS y FROM {_SQL_DEDUPED} d),
p AS (SELECT f.*, least(1.0, greatest(0.0, coalesce(ch.m, g.m))) AS prediction FROM f
      LEFT JOIN ch ON f.geohash = ch.geohash AND f.hour = ch.hour CROSS JOIN g)
SELECT msg_id, Index, prediction, y - prediction AS error FROM p
""",
        "incremental_cell_stats": f"""
WITH m AS ({OBSERVATION_UPSERT_SQL}), v AS (SELECT geohash, {Y} AS y FROM m WHERE geohash IS NOT NULL)
SELECT geohash, avg(y) AS mean, stddev_samp(y) AS std, count(y) AS count FROM v GROUP BY geohash
""",
    }


FEED_SQL = _feed_sql()
FEED_INGEST_STREAM_SQL = FEED_SQL["feed_ingest_stream"]
STREAM_CELL_HOUR_PROFILE_SQL = FEED_SQL["stream_cell_hour_profile"]
STREAM_HOURLY_CELL_DEMAND_SQL = FEED_SQL["stream_hourly_cell_demand"]
STREAM_LATE_ROWS_SQL = FEED_SQL["stream_late_rows"]
STREAM_BASELINE_SCORING_SQL = FEED_SQL["stream_baseline_scoring"]
INCREMENTAL_CELL_STATS_SQL = FEED_SQL["incremental_cell_stats"]
