"""Shared building blocks for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.clock import parse_clock
from cellcast.functions.geohash import decode_geohash
from cellcast.functions.text import UNICODE_SPACE
from cellcast.sources.observations import tagged_rows

CLOCK_COLUMNS = ["hour", "minute", "second", "time_minutes"]
GEO_COLUMNS = ["latitude", "longitude", "lat_err", "lon_err"]


def observation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored train and test rows with a ``split`` tag ('train'/'test')."""
    return tagged_rows(spark, data_dir, "split")


def with_clock(df: DataFrame, ts: str = "timestamp", keep_sod: bool = False) -> DataFrame:
    c = parse_clock(F.col(ts))
    cols = CLOCK_COLUMNS + (["second_of_day"] if keep_sod else [])
    return df.withColumn("_clk", c).select("*", *[F.col(f"_clk.{n}").alias(n) for n in cols]).drop("_clk")


def with_geo(df: DataFrame, geohash: str = "geohash") -> DataFrame:
    g = decode_geohash(F.col(geohash))
    return df.withColumn("_geo", g).select("*", *[F.col(f"_geo.{n}").alias(n) for n in GEO_COLUMNS]).drop("_geo")


def quoted(name: str) -> str:
    """A column name as an identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


# ---- SQL fragments for the DuckDB oracles -------------------------------

SQL_ROWS = """
  SELECT 'train' AS split, Index, geohash, day, timestamp, demand, RoadType, Weather, lanes,
         LargeVehicles, Landmarks, Temperature FROM demand_train
  UNION ALL
  SELECT 'test' AS split, Index, geohash, day, timestamp, CAST(NULL AS DOUBLE), RoadType, Weather,
         lanes, LargeVehicles, Landmarks, Temperature FROM demand_test
"""


def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{UNICODE_SPACE}+|{UNICODE_SPACE}+$', '', 'g')"


def sql_clean(x: str) -> str:
    return f"coalesce({sql_strip(x)}, 'nan')"


SQL_CLOCK_RE = r"^([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?$"


def sql_sod(ts: str) -> str:
    """Seconds of day of a clock text, null when invalid."""
    h = f"TRY_CAST(regexp_extract({ts}, '{SQL_CLOCK_RE}', 1) AS INT)"
    m = f"TRY_CAST(regexp_extract({ts}, '{SQL_CLOCK_RE}', 2) AS INT)"
    s = f"coalesce(TRY_CAST(nullif(regexp_extract({ts}, '{SQL_CLOCK_RE}', 4), '') AS INT), 0)"
    return (
        f"(CASE WHEN regexp_matches({ts}, '{SQL_CLOCK_RE}') AND {h} <= 23 AND {m} <= 59 AND {s} <= 61 "
        f"THEN ({h} * 3600 + {m} * 60 + {s}) % 86400 END)"
    )


def sql_hour(ts: str) -> str:
    return f"CAST({sql_sod(ts)} // 3600 AS INT)"


def sql_geo_valid(g: str) -> str:
    return f"coalesce(regexp_matches(lower({g}), '^[0-9b-hjkmnp-z]+$'), false)"


def sql_geo_axis(g: str, lon: bool) -> str:
    """Box centre of one axis: -R + (2i+1) * R / 2^n, i summed bit by bit."""
    r = 180.0 if lon else 90.0
    parity = 0 if lon else 1
    n = f"((5 * length({g}) + {1 - parity}) // 2)"
    bit = (
        f"(((strpos('0123456789bcdefghjkmnpqrstuvwxyz', substr(lower({g}), CAST(b // 5 AS INT) + 1, 1)) - 1)"
        f" >> CAST(4 - b % 5 AS INT)) & 1)"
    )
    i = (
        f"(SELECT sum({bit} * pow(2, {n} - 1 - b // 2)) FROM range(5 * length({g})) t(b) "
        f"WHERE b % 2 = {parity})"
    )
    err = f"({r} / pow(2, {n}))"
    return f"(CASE WHEN {sql_geo_valid(g)} THEN -{r} + (2 * {i} + 1) * {err} END)"


def sql_geo_err(g: str, lon: bool) -> str:
    r = 180.0 if lon else 90.0
    n = f"((5 * length({g}) + {1 if lon else 0}) // 2)"
    return f"(CASE WHEN {sql_geo_valid(g)} THEN {r} / pow(2, {n}) END)"
