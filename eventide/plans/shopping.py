"""What shoppers do over days: purchase funnel, retention, baskets and ad conversions.

The click log may repeat deliveries. Jobs that only need distinct values, first or last
times take it as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import SECONDS_PER_DAY, utc_day
from eventide.operators.prefix import bucket_by, running, running_last
from eventide.sources.tables import once_per_seq, read_table


def purchase_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-item pairs per UTC day of their first view, and how many were later put in the cart and bought."""
    pair = Window.partitionBy("user_id", "item_id")
    kind = F.col("behavior")
    events = read_table(spark, base_dir, "user_behavior").where(kind.isin("pv", "cart", "buy")).select("user_id", "item_id", "behavior", "ts")
    events = events.withColumn("viewed", F.min(F.when(kind == "pv", F.col("ts"))).over(pair)).where("ts >= viewed")
    pairs = events.groupBy("user_id", "item_id", "viewed").agg(
        F.min(F.when(kind == "cart", F.col("ts"))).alias("cart"), F.max(F.when(kind == "buy", F.col("ts"))).alias("buy")
    )
    return pairs.groupBy(utc_day("viewed").alias("day")).agg(
        F.count(F.lit(1)).alias("viewed"), F.count("cart").alias("carted"), F.count("buy").alias("bought"),
        F.count_if(F.col("buy") >= F.col("cart")).alias("bought_from_cart"),
    )


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the users first seen on a day who are active again n days later."""
    days = read_table(spark, base_dir, "user_behavior").select("user_id", utc_day("ts").alias("day")).distinct()
    days = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    active = days.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("day_number") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("users") / F.col("cohort_size"))


def items_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many baskets (a user's purchases of a UTC day) hold both of two items, and each of them."""
    bought = read_table(spark, base_dir, "user_behavior").where(F.col("behavior") == "buy")
    baskets = bought.select("user_id", utc_day("ts").alias("day"), "item_id").distinct()
    alone = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = (baskets.withColumnRenamed("item_id", name) for name in ("item_a", "item_b"))
    pairs = a.join(b, ["user_id", "day"]).where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
    for item in ("a", "b"):
        pairs = pairs.join(alone.toDF(f"item_{item}", f"baskets_{item}"), f"item_{item}")
    return pairs.select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")


def ad_conversions(spark: SparkSession, base_dir: str, within: int = SECONDS_PER_DAY) -> DataFrame:
    """Clicks per ad, and the purchases credited to it as the buyer's last ad click within a day.

    Clicks and purchases of a user are put in one order, clicks first at equal
    times, and each purchase takes the latest click before it.
    """
    clicks = once_per_seq(read_table(spark, base_dir, "ad_click_log").select("seq", "user_id", "ad_id", "ts"))
    bought = read_table(spark, base_dir, "user_behavior").where(F.col("behavior") == "buy")
    bought = once_per_seq(bought.select("seq", "user_id", F.lit(None).cast("long").alias("ad_id"), "ts"))
    both = clicks.withColumn("purchase", F.lit(0)).unionByName(bought.withColumn("purchase", F.lit(1)))
    click = F.when(F.col("purchase") == 0, F.struct("ad_id", "ts"))
    both = running(both, ["user_id"], ["ts", "purchase", "seq"], {"click": running_last(click)}, bucket_by(both, "ts"))
    credited = both.where((F.col("purchase") == 1) & (F.col("click.ts") >= F.col("ts") - within)).select("user_id", F.col("click.ad_id").alias("ad_id"))
    sales = credited.groupBy("ad_id").agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"))
    ads = clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return ads.join(sales, "ad_id", "left").select("ad_id", "clicks", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("purchases", "buyers")))
