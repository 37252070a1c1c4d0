"""Loads of event files that other systems deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_seconds
from eventide.sources.delimited import read_delimited, replace_days

CLICK_FIELDS = "user_id long, item_id long, category_id int, behavior string, ts long"


def import_behavior_files(spark: SparkSession, files: str, table: str) -> DataFrame:
    """Load a folder of comma-separated click files into the table at ``table``, split by UTC day; returns the table.

    Every record is an event of its own. A later load replaces the days that it brings, so a repeated one changes nothing.
    """
    time = epoch_seconds("ts")
    # Days in UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    clicks = read_delimited(spark, files, CLICK_FIELDS)
    # One task for each day and hour, so that a day is neither one file nor thousands.
    events = clicks.select("user_id", "item_id", "category_id", "behavior", time.alias("event_time"), day.alias("day"))
    return replace_days(events.repartition("day", F.floor(F.col("event_time").cast("long") / 3600)), table)
