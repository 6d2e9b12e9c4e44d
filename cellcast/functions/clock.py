"""Clock-text parsing and calendar-free time features.

Observations carry a sequential ``day`` counter and a clock text such as
``'0:0'``, ``'17:45'`` or ``'07:05:09'``.  ``H:M:S`` is tried first, then
``H:M``; fields have one or two digits, hour 0-23, minute 0-59 and second
0-61.  Leap seconds 60 and 61 carry forward through seconds of day modulo one
day.  An invalid clock gives null hour, minute and minutes since midnight and
a second of 0.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?\z"

# Named parts of the day, as (last hour, label), right-closed.
TIME_BINS = (
    (5, "night"),
    (9, "morning_rush"),
    (12, "midday"),
    (17, "afternoon_rush"),
    (20, "evening"),
    (23, "late_night"),
)

# Natural periods for the cyclical encodings.
PERIODS = {"hour": 24, "minute": 60, "time_minutes": 1440, "day_of_week": 7}

# Day 1 of the counter starts at this instant (UTC).
DAY_ONE = datetime(2026, 3, 2, tzinfo=timezone.utc)


def parse_clock(text: Column) -> Column:
    """Struct(hour, minute, second, time_minutes, second_of_day) from clock text.

    The parts of the text and its second of day are bound as lambda arguments,
    so a row's text is matched once, however many fields are read.
    """
    def second_of_day(parts: Column) -> Column:
        h, m, s = (F.get(parts, F.lit(i)).try_cast("int") for i in range(3))
        s = F.coalesce(s, F.lit(0))
        return F.when((h <= 23) & (m <= 59) & (s <= 61), (h * 3600 + m * 60 + s) % 86400)

    def fields(sod: Column) -> Column:
        return F.struct(
            (sod / 3600).cast("int").alias("hour"),
            ((sod / 60).cast("int") % 60).alias("minute"),
            F.coalesce(sod % 60, F.lit(0)).alias("second"),
            (sod / 60).cast("int").alias("time_minutes"),
            sod.alias("second_of_day"),
        )

    parts = F.when(text.rlike(CLOCK_PATTERN), F.split(text, ":"))
    return F.transform(F.transform(F.array(parts), second_of_day), fields)[0]


def day_of_week(day: Column) -> Column:
    """Floor modulo 7 of the day counter, always 0-6; null stays null."""
    return F.pmod(day, F.lit(7)).cast("int")


def time_bin(hour: Column) -> Column:
    """Named part of the day; a missing hour gives the text 'nan'."""
    expr = F.when(hour.isNull(), F.lit("nan"))
    lo = 0
    for last, label in TIME_BINS:
        expr = expr.when((hour >= lo) & (hour <= last), F.lit(label))
        lo = last + 1
    return expr.otherwise(F.lit("nan"))


def cyclical(x: Column, period: Column | float) -> tuple[Column, Column]:
    """(sin, cos) of 2*pi*x/period; null input gives nulls."""
    angle = F.lit(2 * math.pi) * x / period
    return F.sin(angle), F.cos(angle)


def event_time(day: Column, second_of_day: Column) -> Column:
    """Absolute UTC event time of (day counter, seconds of day)."""
    base = int(DAY_ONE.timestamp())
    secs = F.lit(base) + (day.cast("long") - 1) * 86400 + second_of_day
    return F.timestamp_seconds(secs)
