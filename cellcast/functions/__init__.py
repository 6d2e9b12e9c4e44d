"""Column expressions: pure, row-wise, JVM-side (no Python UDFs)."""

from cellcast.functions.text import (
    clean_category,
    flag_to_int,
    null_na_tokens,
    strip_unicode,
    to_number,
)
from cellcast.functions.geohash import decode_geohash, geohash_precision, is_decodable
from cellcast.functions.clock import (
    cyclical,
    day_of_week,
    event_time,
    parse_clock,
    time_bin,
)

__all__ = [
    "clean_category",
    "cyclical",
    "day_of_week",
    "decode_geohash",
    "event_time",
    "flag_to_int",
    "geohash_precision",
    "is_decodable",
    "null_na_tokens",
    "parse_clock",
    "strip_unicode",
    "time_bin",
    "to_number",
]
