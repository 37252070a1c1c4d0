"""Watermarks as seen by each row, and lateness classes.

The watermark a row meets on arrival is the largest event time among all rows
delivered before it (smaller ``seq``) minus the disorder delay. That is an
exclusive running max over the whole table in arrival order, computed with the
bucketed scan so that no single task sees the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.prefix import bucket_by, running, running_max


def with_max_before(df: DataFrame, ts: str = "ts", seq: str = "seq", out: str = "max_before", bucket: Column | None = None) -> DataFrame:
    """Add ``out``: the largest ``ts`` among rows with a smaller ``seq`` (NULL for the first).

    ``seq`` must be unique (one row per delivery).
    """
    bucket = bucket if bucket is not None else bucket_by(df, seq)
    return running(df, [], [seq], {out: running_max(ts, inclusive=False)}, bucket)


def not_late(df: DataFrame, delay: int, ts: str = "ts", seq: str = "seq") -> DataFrame:
    """Rows whose event time is not below the watermark they meet (``max_before - delay``)."""
    marked = with_max_before(df, ts, seq, "_max_before")
    keep = F.col("_max_before").isNull() | (F.col(ts) >= F.col("_max_before") - F.lit(delay))
    return marked.filter(keep).drop("_max_before")


def window_closed_at_arrival(window_end: Column, max_before: Column, delay: int) -> Column:
    """True when the window had already closed for a row: ``end <= max_before - delay``."""
    return max_before.isNotNull() & (window_end <= max_before - F.lit(delay))


def lateness_class(window_end: Column, max_before: Column, delay: int, lateness: int) -> Column:
    """``on_time``, ``late_accepted`` or ``too_late`` for a row of a window ending at ``window_end``.

    on_time: no earlier row, or ``wm < end``; late_accepted: ``end <= wm < end + lateness``.
    """
    wm = max_before - F.lit(delay)
    return (
        F.when(max_before.isNull() | (wm < window_end), F.lit("on_time"))
        .when(wm < window_end + F.lit(lateness), F.lit("late_accepted"))
        .otherwise(F.lit("too_late"))
    )
