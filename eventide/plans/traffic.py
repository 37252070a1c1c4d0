"""Shop traffic jobs over the click log: page views, visitors and hot items.

Page views are rows whose ``behavior`` is exactly ``'pv'``. Rows sharing a
``seq`` are one event. Where a result only depends on distinct values (distinct
users, first views, membership), copies are harmless and no de-duplication
shuffle is spent on them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import epoch_seconds, floor_to
from eventide.operators.prefix import bucket_by, running, running_count
from eventide.operators.ranking import top_n
from eventide.operators.windows import (
    session_aggregate,
    ranking_tasks,
    sliding_counts,
    tumbling_aggregate,
    window_bounds,
)
from eventide.session import work_dir
from eventide.sources.tables import once_per_seq, read_table

HOUR = 3600
PAGE_VIEW = "pv"
# The four behaviours of the click log, spelled exactly.
BEHAVIORS = ("pv", "cart", "fav", "buy")


def page_views_of(behavior: DataFrame, *cols: str) -> DataFrame:
    """Page-view rows with the given columns (copies kept)."""
    return behavior.filter(F.col("behavior") == F.lit(PAGE_VIEW)).select(*cols)


def view_events(behavior: DataFrame, *cols: str) -> DataFrame:
    """One row per page-view event, with ``seq`` and the given columns."""
    return once_per_seq(page_views_of(behavior, "seq", *cols))


# ---------------------------------------------------------------- hot items

def hot_items_from(
    behavior: DataFrame, size: int = HOUR, slide: int = 300, n: int = 3, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Top ``n`` viewed items per sliding window (and per ``keys``), ties to the smaller item.

    Filter at the scan, one shuffle to drop copies, a per-pane partial count, and
    the counts of each window. With ``keys``, a task has all items of a window and
    key and ranks them; without, it sends on its top ``n`` of a window only.
    """
    views = view_events(behavior, "item_id", "ts", *keys)
    tasks = ranking_tasks(behavior.count(), size, slide)
    counts = sliding_counts(views, [*keys, "item_id"], "ts", size, slide, list(keys) or None, tasks)
    ranked = top_n(counts, ["_stretch", "_w", *keys] if keys else ["_w"], [F.col("cnt").desc(), F.col("item_id")], n)
    return ranked.select(*window_bounds(F.col("_w"), size), *keys, "rank", "item_id", "cnt")


def hot_items(spark: SparkSession, base_dir: str, view: str = "click_log") -> DataFrame:
    """Top 3 viewed items in every 1-hour window sliding by 5 minutes.

    The click log is registered as a named view and the job reads it by name.
    """
    read_table(spark, base_dir, "user_behavior").createOrReplaceTempView(view)
    return hot_items_from(spark.table(view))


def category_hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 viewed items of each category per 1-hour window sliding by 5 minutes."""
    behavior = read_table(spark, base_dir, "user_behavior").filter(F.col("category_id").isNotNull())
    out = hot_items_from(behavior, keys=("category_id",))
    return out.select("window_start", "window_end", "category_id", "rank", "item_id", "cnt")


def item_views(spark: SparkSession, base_dir: str, size: int = HOUR, slide: int = 180) -> DataFrame:
    """Page views per item in every 1-hour window sliding by 3 minutes, unranked."""
    views = view_events(read_table(spark, base_dir, "user_behavior"), "item_id", "ts")
    counts = sliding_counts(views, ["item_id"], "ts", size, slide)
    return counts.select(*window_bounds(F.col("_w"), size), "item_id", "cnt")


# ---------------------------------------------------------------- page views

def page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total number of page-view events (0 when there are none)."""
    views = view_events(read_table(spark, base_dir, "user_behavior"))
    return views.agg(F.count(F.lit(1)).alias("pv"))


def page_views_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page-view event in arrival order, the number of views so far."""
    behavior = read_table(spark, base_dir, "user_behavior")
    views = view_events(behavior)
    traced = running(views, [], ["seq"], {"pv_so_far": running_count()}, bucket_by(behavior, "seq"))
    return traced.select("seq", "pv_so_far")


def windowed_page_views(spark: SparkSession, base_dir: str, size: int = HOUR, slide: int = 300) -> DataFrame:
    """Page views in every 1-hour window sliding by 5 minutes."""
    views = view_events(read_table(spark, base_dir, "user_behavior"), "ts")
    counts = sliding_counts(views, [], "ts", size, slide)
    return counts.select(*window_bounds(F.col("_w"), size), F.col("cnt").alias("pv"))


# ---------------------------------------------------------------- visitors

def unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct users with a page view (0 when there are none)."""
    views = page_views_of(read_table(spark, base_dir, "user_behavior"), "user_id")
    return views.agg(F.count_distinct("user_id").alias("uv"))


def unique_visitors_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page-view event in arrival order, the distinct users seen so far.

    A user's first view is its smallest ``seq`` (an aggregate, so a crawler with
    many views is reduced map-side); the trace is a running count of first views.
    """
    behavior = read_table(spark, base_dir, "user_behavior")
    views = view_events(behavior, "user_id")
    firsts = page_views_of(behavior, "user_id", "seq").groupBy("user_id").agg(F.min("seq").alias("seq"))
    flagged = views.join(firsts.select("seq", F.lit(1).alias("_first")), "seq", "left")
    traced = running(flagged, [], ["seq"], {"uv_so_far": running_count("_first")}, bucket_by(behavior, "seq"))
    return traced.select("seq", "user_id", "uv_so_far")


def windowed_visitors(spark: SparkSession, base_dir: str, size: int = HOUR) -> DataFrame:
    """Exact distinct page-view users per tumbling hour."""
    views = page_views_of(read_table(spark, base_dir, "user_behavior"), "user_id", "ts")
    counts = tumbling_aggregate(views, [], "ts", size, {"uv": F.count_distinct("user_id")})
    return counts.select("window_start", "window_end", "uv")


def cumulative_visitors(spark: SparkSession, base_dir: str, size: int = HOUR) -> DataFrame:
    """Distinct page-view users from the start up to the end of each hour with views.

    Each user counts from the hour of its first view; the per-hour table is one
    row per hour of the data's time span, so its running sum is small work.
    """
    views = page_views_of(read_table(spark, base_dir, "user_behavior"), "user_id", "ts")
    first_hour = views.groupBy("user_id").agg(floor_to(F.min("ts"), size).alias("_w"))
    newcomers = first_hour.groupBy("_w").agg(F.count(F.lit(1)).alias("_new"))
    hours = views.select(floor_to("ts", size).alias("_w")).distinct()
    per_hour = hours.join(newcomers, "_w", "left").withColumn("_new", F.coalesce("_new", F.lit(0)))
    total = F.sum("_new").over(Window.orderBy("_w").rowsBetween(Window.unboundedPreceding, 0))
    return per_hour.select(*window_bounds(F.col("_w"), size), total.cast("long").alias("uv_cumulative"))


def approx_visitors(spark: SparkSession, base_dir: str, size: int = HOUR, lg_k: int = 14) -> DataFrame:
    """Approximate distinct page-view users per hour from mergeable HLL sketches.

    ``lg_k=14`` gives a relative standard error near 0.8 %; sketches of small
    sets are exact. Copies and row order do not change a sketch.
    """
    views = page_views_of(read_table(spark, base_dir, "user_behavior"), "user_id", "ts")
    sketches = tumbling_aggregate(views, [], "ts", size, {"_sk": F.hll_sketch_agg("user_id", lg_k)})
    return sketches.select(
        "window_start", "window_end", F.hll_sketch_estimate("_sk").cast("double").alias("uv_estimate")
    )


def bloom_parameters(capacity: int, fpp: float) -> tuple[int, int]:
    """Bits and hash count of a Bloom filter for ``capacity`` ids at false-positive rate ``fpp``."""
    bits = math.ceil(-capacity * math.log(fpp) / (math.log(2) ** 2))
    hashes = max(1, round(bits / capacity * math.log(2)))
    return bits, hashes


def bloom_positions(user: Column, bits: int, hashes: int) -> Column:
    """The ``hashes`` bit positions of ``user`` (double hashing of two 64-bit hashes)."""
    a = F.pmod(F.xxhash64(user), F.lit(bits))
    b = F.pmod(F.xxhash64(user, F.lit("bloom")), F.lit(bits))
    return F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)), lambda i: F.pmod(a + i.cast("long") * b, F.lit(bits)))


FILTER_BLOCK = 512


def _enter(filled: Column, user: Column) -> Column:
    """A block's bits and its count of users after one more user."""
    unseen = F.size(F.array_except(user["bits"], filled["bits"])) > 0
    return F.struct(F.array_union(filled["bits"], user["bits"]).alias("bits"), (filled["n"] + unseen.cast("long")).alias("n"))


def bloom_visitors(
    spark: SparkSession, base_dir: str, size: int = HOUR, capacity: int = 1_000_000_000, fpp: float = 0.01
) -> DataFrame:
    """Hourly page-view users as a per-hour Bloom filter would count them.

    The filter is cut into blocks of ``FILTER_BLOCK`` bits, and all bits of a user lie in one of them. Users enter
    their block in arrival order; a user counts when one of its bits isn't yet set. So one row per
    (hour, user) is shuffled, and a task holds the bits of one block at a time, never a whole filter.
    """
    bits, hashes = bloom_parameters(capacity, fpp)
    views = page_views_of(read_table(spark, base_dir, "user_behavior"), "user_id", "ts", "seq")
    entries = views.groupBy(floor_to("ts", size).alias("_w"), "user_id").agg(F.min("seq").alias("_first"))
    block = F.pmod(F.xxhash64("user_id", F.lit("block")), F.lit(math.ceil(bits / FILTER_BLOCK)))
    user = F.struct("_first", bloom_positions(F.col("user_id"), FILTER_BLOCK, hashes).alias("bits"))
    users = entries.groupBy("_w", block.alias("_block")).agg(F.sort_array(F.collect_list(user)).alias("_users"))
    empty = F.struct(F.array().cast("array<bigint>").alias("bits"), F.lit(0).cast("long").alias("n"))
    counted = users.select("_w", F.aggregate("_users", empty, _enter, lambda filled: filled["n"]).alias("_n"))
    per_hour = counted.groupBy("_w").agg(F.sum("_n").alias("uv_estimate"))
    return per_hour.select(*window_bounds(F.col("_w"), size), "uv_estimate")


def hourly_behavior_report(spark: SparkSession, base_dir: str, size: int = HOUR) -> DataFrame:
    """Per hour: events of each behaviour and distinct page-view users."""
    events = once_per_seq(read_table(spark, base_dir, "user_behavior").select("seq", "user_id", "behavior", "ts"))
    aggs = {b: F.count_if(F.col("behavior") == F.lit(b)) for b in BEHAVIORS}
    aggs["uv"] = F.count_distinct(F.when(F.col("behavior") == F.lit(PAGE_VIEW), F.col("user_id")))
    report = tumbling_aggregate(events, [], "ts", size, aggs)
    return report.select("window_start", "window_end", *BEHAVIORS, "uv")


def user_sessions(spark: SparkSession, base_dir: str, gap: int = 1800) -> DataFrame:
    """Sessions of each user's activity, split where consecutive events are over 30 minutes apart."""
    raw = read_table(spark, base_dir, "user_behavior")
    aggs = {
        "_start": F.min("ts"),
        "_last": F.max("ts"),
        "events": F.count(F.lit(1)),
        "page_views": F.count_if(F.col("behavior") == F.lit(PAGE_VIEW)),
        "distinct_items": F.count_distinct("item_id"),
    }
    events = raw.select("seq", "user_id", "item_id", "behavior", "ts")
    out = session_aggregate(events, ["user_id"], "ts", gap, aggs, bucket_by(raw, "ts"))
    return out.select(
        "user_id",
        epoch_seconds("_start").alias("session_start"),
        epoch_seconds(F.col("_last") + F.lit(gap)).alias("session_end"),
        "events",
        "page_views",
        "distinct_items",
    )


# ---------------------------------------------------------------- ingest

def typed_events(behavior: DataFrame) -> DataFrame:
    """Click-log events as delivered, one per ``seq``, with ``event_time`` for ``ts``."""
    return once_per_seq(behavior).select(
        "seq", "user_id", "item_id", "category_id", "behavior", epoch_seconds("ts").alias("event_time")
    )


def validated_behavior(behavior: DataFrame) -> DataFrame:
    """Events with ``valid`` and ``reason``: the behaviour must be one of the four, spelled exactly."""
    known = F.col("behavior").isin(*BEHAVIORS)
    return typed_events(behavior).select(
        "*",
        F.coalesce(known, F.lit(False)).alias("valid"),
        F.when(known, F.lit(None).cast("string")).otherwise(F.lit("unknown_behavior")).alias("reason"),
    )


def validate_behavior(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split events into a clean table and a quarantine table, written in one pass.

    Both tables are folders of one partitioned write (``valid=true`` is the
    clean table, ``valid=false`` the quarantine). Returns what was written.
    """
    out_dir = out_dir or work_dir(spark, "validate_behavior")
    checked = validated_behavior(read_table(spark, base_dir, "user_behavior"))
    checked.write.mode("overwrite").partitionBy("valid").parquet(out_dir)
    written = spark.read.schema(checked.schema).parquet(out_dir)
    return written.select(*checked.columns)


def catalog_behavior_table(spark: SparkSession, base_dir: str, database: str = "shop", table: str = "user_behavior") -> DataFrame:
    """Save the click log as ``database.table`` in the catalog and read it back by name.

    A database that does not exist yet is created in a fresh folder under the
    shared checkpoint folder, so a run never collides with files an earlier
    session left behind in the warehouse.
    """
    if not spark.catalog.databaseExists(database):
        location = f"{work_dir(spark, 'catalog_behavior_table')}/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    events = typed_events(read_table(spark, base_dir, "user_behavior"))
    events.write.mode("overwrite").saveAsTable(f"{database}.{table}")
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.table(table)
    finally:
        spark.catalog.setCurrentDatabase(previous)
