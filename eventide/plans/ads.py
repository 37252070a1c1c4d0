"""Advertising jobs over the ad-click log: counts, rankings and the daily click cap.

Rows sharing a ``seq`` are one click; rows differing only in ``seq`` are
separate clicks. Provinces are compared exactly (a trailing space makes a
different province).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import utc_day
from eventide.operators.prefix import bucket_by, running, running_count
from eventide.operators.ranking import top_n
from eventide.operators.windows import ranking_tasks, sliding_counts, window_bounds
from eventide.sources.tables import once_per_seq, read_table

HOUR = 3600
DAILY_CAP = 100


def clicks_of(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """One row per click, with ``seq`` and the given columns."""
    return once_per_seq(read_table(spark, base_dir, "ad_click_log").select("seq", *cols))


def ad_clicks_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per (province, ad) over the whole log."""
    clicks = clicks_of(spark, base_dir, "province", "ad_id")
    return clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("cnt"))


def top_pairs_per_window(
    clicks: DataFrame, pair: list[str], size: int = HOUR, slide: int = 300, n: int = 3
) -> DataFrame:
    """Top ``n`` key pairs by clicks in each sliding window; one ranking per window.

    Ties go to the smaller pair, compared column by column.
    """
    counts = sliding_counts(clicks, pair, "ts", size, slide, tasks=ranking_tasks(clicks.count(), size, slide))
    ranked = top_n(counts, ["_w"], [F.col("cnt").desc(), *[F.col(k) for k in pair]], n)
    return ranked.select(*window_bounds(F.col("_w"), size), "rank", *pair, "cnt")


def hot_ads_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 (province, ad) pairs per 1-hour window sliding by 5 minutes."""
    return top_pairs_per_window(clicks_of(spark, base_dir, "province", "ad_id", "ts"), ["province", "ad_id"])


def hot_ads_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 (user, ad) pairs per 1-hour window sliding by 5 minutes."""
    return top_pairs_per_window(clicks_of(spark, base_dir, "user_id", "ad_id", "ts"), ["user_id", "ad_id"])


class CappedClicks(NamedTuple):
    clicks: DataFrame
    warnings: DataFrame


def cap_clicks(clicks: DataFrame, cap: int = DAILY_CAP) -> CappedClicks:
    """Number each click per (user, ad, UTC day) in arrival order and apply the cap.

    Positions 1..cap pass, cap + 1 warns (and does not pass), later clicks are
    dropped. The count restarts with each click's own UTC day. A click bot's
    (user, ad, day) can hold very many rows, so the numbering is a bucketed
    running count, not one sorted window per key.
    """
    dated = clicks.withColumn("day", utc_day("ts"))
    numbered = running(dated, ["user_id", "ad_id", "day"], ["seq"], {"position": running_count()}, bucket_by(dated, "seq"))
    status = (
        F.when(F.col("position") <= cap, F.lit("pass"))
        .when(F.col("position") == cap + 1, F.lit("warn"))
        .otherwise(F.lit("drop"))
    )
    decided = numbered.withColumn("status", status)
    warnings = decided.filter(F.col("status") == "warn").select("user_id", "ad_id", "day", "seq")
    return CappedClicks(decided, warnings)


def click_blacklist_outputs(spark: SparkSession, base_dir: str, cap: int = DAILY_CAP) -> CappedClicks:
    clicks = clicks_of(spark, base_dir, "user_id", "ad_id", "ts")
    decided, warnings = cap_clicks(clicks, cap)
    return CappedClicks(decided.select("seq", "user_id", "ad_id", "day", "position", "status"), warnings)


def click_blacklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per click: its position in the (user, ad, day) count and pass / warn / drop."""
    return click_blacklist_outputs(spark, base_dir).clicks


def click_blacklist_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warning side output: one row per (user, ad, day) that reached the cap."""
    return click_blacklist_outputs(spark, base_dir).warnings


def hot_ads_after_blacklist(spark: SparkSession, base_dir: str, cap: int = DAILY_CAP) -> DataFrame:
    """Top 3 (user, ad) pairs per 1-hour window sliding by 5 minutes over clicks that pass the cap."""
    decided = cap_clicks(clicks_of(spark, base_dir, "user_id", "ad_id", "ts"), cap).clicks
    passed = decided.filter(F.col("status") == "pass")
    return top_pairs_per_window(passed, ["user_id", "ad_id"])


def blacklist_daily_report(spark: SparkSession, base_dir: str, cap: int = DAILY_CAP) -> DataFrame:
    """Per UTC day: clicks passed, clicks withheld and pairs blacklisted by the cap."""
    decided = cap_clicks(clicks_of(spark, base_dir, "user_id", "ad_id", "ts"), cap).clicks
    return decided.groupBy("day").agg(
        F.count_if(F.col("status") == "pass").alias("passed"),
        F.count_if(F.col("status") != "pass").alias("withheld"),
        F.count_if(F.col("status") == "warn").alias("blacklisted_pairs"),
    )
