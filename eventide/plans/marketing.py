"""Campaign statistics and a per-user activity feed across the event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_millis, epoch_seconds
from eventide.operators.windows import sliding_counts, window_bounds
from eventide.sources.tables import once_per_seq, read_table


def channel_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events per (behaviour, channel); a NULL channel is its own group."""
    events = read_table(spark, base_dir, "marketing_events")
    return events.groupBy("behavior", "channel").agg(F.count(F.lit(1)).alias("cnt"))


def channel_stats_windowed(spark: SparkSession, base_dir: str, size: int = 3_600_000, slide: int = 5_000) -> DataFrame:
    """Marketing events per (behaviour, channel) in 1-hour windows sliding by 5 seconds; times are milliseconds."""
    events = read_table(spark, base_dir, "marketing_events")
    counts = sliding_counts(events, ["behavior", "channel"], "ts", size, slide)
    return counts.select(*window_bounds(F.col("_w"), size, epoch_millis), "behavior", "channel", "cnt")


ACTIVITY_COLUMNS = ["source", "seq", "user_id", "event_time", "action"]


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """One activity feed from clicks, ad clicks, logins and marketing events, in one row shape.

    Each input is mapped on its own (one ``select`` per side) and the results
    are a bag union; rows of different sources are never merged.
    """
    behavior = once_per_seq(read_table(spark, base_dir, "user_behavior").select("seq", "user_id", "behavior", "ts")).select(
        F.lit("behavior").alias("source"), "seq", "user_id", epoch_seconds("ts").alias("event_time"), F.col("behavior").alias("action")
    )
    clicks = once_per_seq(read_table(spark, base_dir, "ad_click_log").select("seq", "user_id", "ts")).select(
        F.lit("ad_click").alias("source"), "seq", "user_id", epoch_seconds("ts").alias("event_time"), F.lit("click").alias("action")
    )
    logins = read_table(spark, base_dir, "login_log").select(
        F.lit("login").alias("source"), "seq", "user_id", epoch_seconds("ts").alias("event_time"), F.col("event_type").alias("action")
    )
    marketing = read_table(spark, base_dir, "marketing_events").select(
        F.lit("marketing").alias("source"), "seq", "user_id", epoch_millis("ts").alias("event_time"), F.col("behavior").alias("action")
    )
    return behavior.unionByName(clicks).unionByName(logins).unionByName(marketing)
