"""Time expressions. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds to a UTC timestamp."""
    return F.timestamp_seconds(col_of(c))


def epoch_millis(c: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp."""
    return F.timestamp_millis(col_of(c))


def floor_to(c: Column | str, step: int) -> Column:
    """Largest multiple of ``step`` at or below ``c`` (integer arithmetic, also below zero)."""
    c = col_of(c)
    return c - F.pmod(c, F.lit(step))


def ceil_to(c: Column | str, step: int) -> Column:
    """Smallest multiple of ``step`` at or above ``c``."""
    return floor_to(col_of(c) + F.lit(step - 1), step)


def utc_day(ts_seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(col_of(ts_seconds) / F.lit(SECONDS_PER_DAY)).cast("int"))


def seconds_of(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp."""
    return F.unix_seconds(col_of(ts))


def parse_utc(text: Column | str, pattern: str) -> Column:
    """Parse local-time text as UTC, NULL when it does not match ``pattern``."""
    return F.try_to_timestamp(F.concat(col_of(text), F.lit("Z")), F.lit(pattern + "X"))
