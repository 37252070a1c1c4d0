"""Login-attack detection over the login log.

Event order per user is ``(ts, seq)``. Attacked users can hold many rows, so the
per-user scans are bucketed running aggregates over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_seconds
from eventide.operators.prefix import bucket_by, running, running_count, running_last
from eventide.operators.windows import tumbling_aggregate
from eventide.sources.tables import read_table

FAIL = "fail"


def _pair_output(df: DataFrame, first: str, second: str) -> DataFrame:
    return df.select(
        "user_id",
        F.col(f"{first}.seq").alias("first_seq"),
        F.col(f"{second}.seq").alias("second_seq"),
        epoch_seconds(f"{first}.ts").alias("first_time"),
        epoch_seconds(f"{second}.ts").alias("second_time"),
    )


def failure_alerts(logins: DataFrame, within: int = 2, bucket: Column | None = None) -> DataFrame:
    """Alert on two failures of a user with no success between and at most ``within`` seconds apart.

    Failures form runs, cut by a success or by a gap over ``within`` between
    consecutive failures; inside a run they pair up 1st-2nd, 3rd-4th, ... so
    an alert uses up both failures.
    """
    b = bucket if bucket is not None else bucket_by(logins, "ts")
    s = running(logins, ["user_id"], ["ts", "seq"], {"_prev": running_last(F.struct("event_type", "ts", "seq"), inclusive=False)}, b)
    fails = s.filter(F.col("event_type") == FAIL)
    starts = (
        F.col("_prev").isNull()
        | (F.col("_prev.event_type") != FAIL)
        | (F.col("ts") - F.col("_prev.ts") > within)
    )
    fails = fails.withColumn("_start", starts)
    fails = running(fails, ["user_id"], ["ts", "seq"], {"_n": running_count()}, b)
    fails = running(fails, ["user_id"], ["ts", "seq"], {"_start_n": running_last(F.when(F.col("_start"), F.col("_n")))}, b)
    second = fails.filter(F.pmod(F.col("_n") - F.col("_start_n"), F.lit(2)) == 1)
    # In a run every row's predecessor is the previous failure of the run.
    return _pair_output(second.withColumn("_cur", F.struct("ts", "seq")), "_prev", "_cur")


def login_failure_alerts(spark: SparkSession, base_dir: str, within: int = 2) -> DataFrame:
    """Alerts for two failed logins within 2 seconds with no success between; pairs do not overlap."""
    logins = read_table(spark, base_dir, "login_log")
    return failure_alerts(logins, within)


def failure_pairs(logins: DataFrame, within: int = 2, bucket: Column | None = None) -> DataFrame:
    """Every failure directly followed (in event order) by another failure less than ``within`` seconds later."""
    b = bucket if bucket is not None else bucket_by(logins, "ts")
    s = running(logins, ["user_id"], ["ts", "seq"], {"_prev": running_last(F.struct("event_type", "ts", "seq"), inclusive=False)}, b)
    pairs = s.filter(
        (F.col("event_type") == FAIL) & (F.col("_prev.event_type") == FAIL) & (F.col("ts") - F.col("_prev.ts") < within)
    )
    return _pair_output(pairs.withColumn("_cur", F.struct("ts", "seq")), "_prev", "_cur")


def login_failure_pairs(spark: SparkSession, base_dir: str, within: int = 2) -> DataFrame:
    """Adjacent failed-login pairs of a user less than 2 seconds apart; pairs may overlap."""
    return failure_pairs(read_table(spark, base_dir, "login_log"), within)


def failing_ips_hourly(spark: SparkSession, base_dir: str, size: int = 3600) -> DataFrame:
    """Failed logins and distinct targeted users per source IP and hour."""
    fails = read_table(spark, base_dir, "login_log").filter((F.col("event_type") == FAIL) & F.col("ip").isNotNull())
    out = tumbling_aggregate(fails, ["ip"], "ts", size, {"failures": F.count(F.lit(1)), "users": F.count_distinct("user_id")})
    return out.select("window_start", "window_end", "ip", "failures", "users")
