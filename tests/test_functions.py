import math

import pytest
from pyspark.sql import functions as F

from cellcast.functions import (
    clean_category,
    cyclical,
    day_of_week,
    decode_geohash,
    flag_to_int,
    geohash_precision,
    parse_clock,
    time_bin,
    to_number,
)


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_geohash_vectors(spark):
    rows = _one_col(
        spark,
        ["ezs42", "EZS42", "s", "0", "zzzzzz", "", None, "qp0ail", " ezs42", "ezs4 2"],
        decode_geohash,
    )
    assert tuple(rows[0]) == (42.60498046875, -5.60302734375, 0.02197265625, 0.02197265625)
    assert tuple(rows[1]) == tuple(rows[0])
    assert tuple(rows[2]) == (22.5, 22.5, 22.5, 22.5)
    assert tuple(rows[3]) == (-67.5, -157.5, 22.5, 22.5)
    assert tuple(rows[4]) == (89.99725341796875, 179.9945068359375, 0.00274658203125, 0.0054931640625)
    for r in rows[5:]:
        assert tuple(r) == (None, None, None, None)


def test_geohash_precision(spark):
    assert _one_col(spark, ["w4rk7d", "", None, " ab c"], geohash_precision) == [6, 0, None, 5]


def test_clock_cases(spark):
    values = ["0:0", "07:05:09", "10:00:61", "23:45", "23:59:60", "24:00", "12:60", "x", None,
              " 8:45", "9.15", "noon", "1:2:3:4", "12:30:62"]
    rows = _one_col(spark, values, parse_clock)
    got = [(r.hour, r.minute, r.second, r.time_minutes) for r in rows]
    assert got[0] == (0, 0, 0, 0)
    assert got[1] == (7, 5, 9, 425)
    assert got[2] == (10, 1, 1, 601)
    assert got[3] == (23, 45, 0, 1425)
    assert got[4] == (0, 0, 0, 0)
    for g in got[5:]:
        assert g == (None, None, 0, None)


def test_time_bin(spark):
    hours = [0, 5, 6, 9, 10, 12, 13, 17, 18, 20, 21, 23, None]
    got = _one_col(spark, hours, time_bin, "int")
    assert got == ["night", "night", "morning_rush", "morning_rush", "midday", "midday",
                   "afternoon_rush", "afternoon_rush", "evening", "evening", "late_night",
                   "late_night", "nan"]


def test_day_of_week(spark):
    assert _one_col(spark, [-1, 0, 48, None], day_of_week, "int") == [6, 0, 6, None]


def test_flags(spark):
    values = [" Allowed ", "TRUE", "Not Allowed", "maybe", None, "1", "1.0", "\tyes ", "0"]
    assert _one_col(spark, values, flag_to_int) == [1, 1, 0, 0, 0, 1, 0, 1, 0]


def test_clean_category(spark):
    values = [" Street ", "\tHighway ", None, "NA", "street"]
    assert _one_col(spark, values, clean_category) == ["Street", "Highway", "nan", "NA", "street"]


def test_to_number(spark):
    values = ["27.5", " 27.5 ", "1e1", "+4", ".5", "inf", "-inf", "27,5", "28C", "err",
              " 27.5", "", "NaN", "NA", None, "\t3\t", "5.", "Infinity", "+INF", "+inf"]
    got = _one_col(spark, values, to_number)
    assert got[:5] == [27.5, 27.5, 10.0, 4.0, 0.5]
    assert got[5] == math.inf and got[6] == -math.inf
    assert got[7:15] == [None] * 8
    assert got[15:] == [3.0, 5.0, None, None, None]


def test_cyclical(spark):
    df = spark.createDataFrame([(6,), (None,)], "h int")
    s, c = cyclical(F.col("h"), 24)
    rows = df.select(s.alias("s"), c.alias("c")).collect()
    assert rows[0].s == pytest.approx(1.0) and rows[0].c == pytest.approx(0.0, abs=1e-12)
    assert rows[1].s is None and rows[1].c is None


def test_long_and_short_geohash_paths_agree(spark):
    import random

    from cellcast.functions.geohash import ALPHABET

    rnd = random.Random(5)
    hashes = ["".join(rnd.choice(ALPHABET) for _ in range(n)) for n in list(range(1, 16)) * 6]
    rows = _one_col(spark, hashes, decode_geohash)
    for h, r in zip(hashes, rows):
        lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
        even = True
        for ch in h:
            v = ALPHABET.index(ch)
            for mask in (16, 8, 4, 2, 1):
                if even:
                    mid = (lon_lo + lon_hi) / 2
                    lon_lo, lon_hi = (mid, lon_hi) if v & mask else (lon_lo, mid)
                else:
                    mid = (lat_lo + lat_hi) / 2
                    lat_lo, lat_hi = (mid, lat_hi) if v & mask else (lat_lo, mid)
                even = not even
        assert r.latitude == pytest.approx((lat_lo + lat_hi) / 2, abs=1e-12)
        assert r.longitude == pytest.approx((lon_lo + lon_hi) / 2, abs=1e-12)
        assert r.lat_err == pytest.approx((lat_hi - lat_lo) / 2)
        assert r.lon_err == pytest.approx((lon_hi - lon_lo) / 2)


def test_trailing_newline_is_not_part_of_a_clock_or_a_geohash(spark):
    from cellcast.functions.clock import parse_clock
    from cellcast.functions.geohash import decode_geohash

    row = spark.createDataFrame([("8:45\n", "w4rk7d\n")], "clock string, cell string").select(
        parse_clock(F.col("clock")).alias("clock"), decode_geohash(F.col("cell")).alias("cell")
    ).first()
    assert row["clock"]["hour"] is None and row["cell"]["latitude"] is None


def test_a_hash_of_450_characters_decodes_like_its_beginning(spark):
    from cellcast.functions.geohash import decode_geohash

    rows = spark.createDataFrame([("w4rk7d" + "s" * 6,), ("w4rk7d" + "s" * 444,)], "cell string")
    short, long = [r["box"] for r in rows.select(decode_geohash(F.col("cell")).alias("box")).collect()]
    assert long["latitude"] == pytest.approx(short["latitude"], abs=1e-6)
    assert long["longitude"] == pytest.approx(short["longitude"], abs=1e-6)
