"""Order life-cycle jobs: status, create-then-pay matching and log validation.

Event order within an order is ``(ts, seq)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_seconds, utc_day
from eventide.operators.prefix import bucket_by, running, running_last
from eventide.session import work_dir
from eventide.sources.tables import read_table

PAY_TIMEOUT = 900


def order_status_of(orders: DataFrame, timeout: int = PAY_TIMEOUT) -> DataFrame:
    """One row per order from its first create and first pay.

    ``paid`` when ``0 <= delay <= timeout``, ``paid_late`` above it,
    ``paid_before_create`` below zero, ``unpaid`` and ``pay_without_create``
    when one side is missing. A plain aggregate per order: partial on the map
    side, so re-sent rows and busy orders cost nothing extra.
    """
    firsts = orders.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("_c"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("_p"),
    ).filter(F.col("_c").isNotNull() | F.col("_p").isNotNull())
    delay = F.col("_p") - F.col("_c")
    status = (
        F.when(F.col("_p").isNull(), F.lit("unpaid"))
        .when(F.col("_c").isNull(), F.lit("pay_without_create"))
        .when(delay < 0, F.lit("paid_before_create"))
        .when(delay <= timeout, F.lit("paid"))
        .otherwise(F.lit("paid_late"))
    )
    return firsts.select(
        "order_id",
        status.alias("status"),
        epoch_seconds("_c").alias("create_time"),
        epoch_seconds("_p").alias("pay_time"),
        delay.alias("delay_s"),
    )


def order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every order: paid within 15 minutes, late, unpaid, without or before its create."""
    return order_status_of(read_table(spark, base_dir, "order_log"))


def order_status_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of each status per UTC day of their create, or of their pay if there is none."""
    orders = order_status(spark, base_dir)
    day = utc_day(F.unix_seconds(F.coalesce("create_time", "pay_time")))
    kinds = ["paid", "paid_late", "unpaid", "paid_before_create", "pay_without_create"]
    return orders.groupBy(day.alias("day")).agg(*(F.count_if(F.col("status") == kind).alias(kind) for kind in kinds))


def order_timeouts_of(orders: DataFrame, within: int = PAY_TIMEOUT, bucket_source: DataFrame | None = None) -> DataFrame:
    """Each create matched with the first later pay of its order, or timed out.

    The first later pay is a running ``last`` over the reversed event order
    (rows after a create come before it when read backwards). A match needs
    ``pay ts - create ts < within``.
    """
    rev = orders.withColumn("_nts", -F.col("ts")).withColumn("_nseq", -F.col("seq"))
    src = (bucket_source if bucket_source is not None else orders).select((-F.col("ts")).alias("_nts"))
    pay = F.when(F.col("event_type") == "pay", F.struct("ts", "seq"))
    s = running(rev, ["order_id"], ["_nts", "_nseq"], {"_pay": running_last(pay, inclusive=False)}, bucket_by(src, "_nts"))
    creates = s.filter(F.col("event_type") == "create")
    matched = F.col("_pay").isNotNull() & (F.col("_pay.ts") - F.col("ts") < within)
    return creates.select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.when(matched, F.lit("matched")).otherwise(F.lit("timeout")).alias("status"),
        epoch_seconds("ts").alias("create_time"),
        epoch_seconds(F.col("ts") + F.lit(within)).alias("deadline"),
        F.when(matched, F.col("_pay.seq")).alias("pay_seq"),
        F.when(matched, epoch_seconds("_pay.ts")).alias("pay_time"),
    )


def order_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order create matched with the first later pay under 15 minutes, or timed out."""
    orders = read_table(spark, base_dir, "order_log")
    return order_timeouts_of(orders)


def validated_orders(orders: DataFrame) -> DataFrame:
    """Order rows with a normalised ``tx_id`` (empty becomes NULL), ``valid`` and ``reason``."""
    tx = F.when(F.col("tx_id") != "", F.col("tx_id"))
    kind = F.col("event_type")
    reason = (
        F.when(kind.isNull() | ~kind.isin("create", "pay"), F.lit("bad_event_type"))
        .when((kind == "create") & tx.isNotNull(), F.lit("create_with_tx"))
        .when((kind == "pay") & tx.isNull(), F.lit("pay_without_tx"))
    )
    return orders.select(
        "seq", "order_id", "event_type", tx.alias("tx_id"), epoch_seconds("ts").alias("event_time"),
        reason.isNull().alias("valid"), reason.alias("reason"),
    )


def validate_order_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise the order log, writing valid rows to a clean table and the rest to a quarantine table."""
    out_dir = out_dir or work_dir(spark, "validate_order_log")
    checked = validated_orders(read_table(spark, base_dir, "order_log"))
    checked.write.mode("overwrite").partitionBy("valid").parquet(out_dir)
    return spark.read.schema(checked.schema).parquet(out_dir).select(*checked.columns)
