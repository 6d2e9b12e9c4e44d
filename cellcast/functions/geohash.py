"""Geohash decoding as native column expressions.

A geohash is base-32 text; each character carries five bits, high bit first,
and the bit stream alternates longitude, latitude, longitude, ...  For an axis
with n bits forming the integer i over the range [-R, R], the box half-width
is R / 2^n and the centre is -R + (2i + 1) * R / 2^n.  Characters add up
as binary fractions, so a hash of any length decodes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in digit order.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
VALID_PATTERN = r"^[0-9b-hjkmnp-z]+\z"


def _bit(v: Column, k: int) -> Column:
    return F.shiftright(v, k).bitwiseAND(1)


def is_decodable(geohash: Column) -> Column:
    """True when the text is a non-empty, case-insensitive geohash."""
    return F.coalesce(F.lower(geohash).rlike(VALID_PATTERN), F.lit(False))


SHORT_HASH = 12


def _short_fractions(g: Column) -> tuple[Column, Column]:
    """(lon fraction, lat fraction) of a hash of at most SHORT_HASH characters."""
    lon, lat = F.lit(0.0), F.lit(0.0)
    lon_bits = lat_bits = 0
    for p in range(SHORT_HASH):
        v = F.instr(F.lit(ALPHABET), F.substring(g, p + 1, 1)) - 1
        three = _bit(v, 4) * 4 + _bit(v, 2) * 2 + _bit(v, 0)
        two = _bit(v, 3) * 2 + _bit(v, 1)
        if p % 2 == 0:
            lon_bits, lat_bits = lon_bits + 3, lat_bits + 2
            lon, lat = lon + three * 2.0 ** -lon_bits, lat + two * 2.0 ** -lat_bits
        else:
            lon_bits, lat_bits = lon_bits + 2, lat_bits + 3
            lon, lat = lon + two * 2.0 ** -lon_bits, lat + three * 2.0 ** -lat_bits
    return lon, lat


def _box(lat_frac: Column, lon_frac: Column, lat_err: Column, lon_err: Column) -> Column:
    return F.struct(
        (lat_frac * 180.0 + lat_err - 90.0).alias("latitude"),
        (lon_frac * 360.0 + lon_err - 180.0).alias("longitude"),
        lat_err.alias("lat_err"),
        lon_err.alias("lon_err"),
    )


def _long_box(g: Column, lat_err: Column, lon_err: Column) -> Column:
    """The box of a hash of any length, folding over its characters."""
    digits = F.transform(F.split(g, ""), lambda ch: F.instr(F.lit(ALPHABET), ch) - 1)

    def step(acc, v):
        # Five bits v4..v0 in stream order; even positions feed longitude.
        three = _bit(v, 4) * 4 + _bit(v, 2) * 2 + _bit(v, 0)
        two = _bit(v, 3) * 2 + _bit(v, 1)
        lon_first = acc["n"] % 2 == 0
        bits = (acc["n"] + 1) * 5
        lon_unit, lat_unit = F.pow(F.lit(2.0), -F.floor((bits + 1) / 2)), F.pow(F.lit(2.0), -F.floor(bits / 2))
        return F.struct(
            (acc["lon"] + F.when(lon_first, three).otherwise(two) * lon_unit).alias("lon"),
            (acc["lat"] + F.when(lon_first, two).otherwise(three) * lat_unit).alias("lat"),
            (acc["n"] + 1).alias("n"),
        )

    def finish(acc):
        return _box(acc["lat"], acc["lon"], lat_err, lon_err)

    init = F.struct(F.lit(0.0).alias("lon"), F.lit(0.0).alias("lat"), F.lit(0).alias("n"))
    return F.aggregate(digits, init, step, finish)


def decode_geohash(geohash: Column) -> Column:
    """Struct(latitude, longitude, lat_err, lon_err); all null when invalid.

    No trimming: any character outside the alphabet, spaces included, makes
    the hash invalid.  Upper and lower case decode alike.  Each case builds
    the whole struct in its own branch, so the general fold runs only for
    hashes longer than SHORT_HASH.
    """
    g = F.lower(geohash)
    nbits = F.length(g) * 5
    lon_err = F.lit(180.0) / F.pow(F.lit(2.0), F.floor((nbits + 1) / 2))
    lat_err = F.lit(90.0) / F.pow(F.lit(2.0), F.floor(nbits / 2))
    lon_frac, lat_frac = _short_fractions(g)
    null = F.lit(None).cast("double")
    invalid = F.struct(null.alias("latitude"), null.alias("longitude"), null.alias("lat_err"), null.alias("lon_err"))
    return (
        F.when(~is_decodable(geohash), invalid)
        .when(F.length(g) <= SHORT_HASH, _box(lat_frac, lon_frac, lat_err, lon_err))
        .otherwise(_long_box(g, lat_err, lon_err))
    )


def geohash_precision(geohash: Column) -> Column:
    """Number of characters of the stored text, valid or not; null stays null."""
    return F.length(geohash)
