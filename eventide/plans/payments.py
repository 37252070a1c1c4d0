"""Payment reconciliation: order pays against provider receipts by transaction id.

Pays are order-log rows with ``event_type = 'pay'`` and a non-empty ``tx_id``;
rows without a transaction are dropped before any shuffle, so they never pile
up on one empty key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_seconds, floor_to
from eventide.operators.prefix import bucket_by, running, running_count, running_last
from eventide.sources.tables import read_table

HOUR = 3600


def pays_of(orders: DataFrame) -> DataFrame:
    return orders.filter((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))


def pays_and_receipts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    pays = pays_of(read_table(spark, base_dir, "order_log")).select(
        "tx_id", "order_id", F.col("seq").alias("pay_seq"), F.col("ts").alias("pay_ts")
    )
    receipts = read_table(spark, base_dir, "receipt_log").select(
        "tx_id", "pay_channel", F.col("seq").alias("receipt_seq"), F.col("ts").alias("receipt_ts")
    )
    return pays, receipts


def _pair_columns() -> list:
    return [
        "tx_id",
        "order_id",
        "pay_seq",
        "receipt_seq",
        epoch_seconds("pay_ts").alias("pay_time"),
        epoch_seconds("receipt_ts").alias("receipt_time"),
        "pay_channel",
    ]


def interval_join(pays: DataFrame, receipts: DataFrame, lower: int, upper: int) -> DataFrame:
    """Pairs with equal ``tx_id`` and ``pay_ts + lower <= receipt_ts <= pay_ts + upper``.

    The time bound becomes part of the join key: receipts are keyed by the
    bucket of their time and each pay by the buckets its range touches, so one
    busy transaction id only pairs rows that are close in time.
    """
    width = max(upper - lower, 1)
    keyed_receipts = receipts.withColumn("_b", floor_to("receipt_ts", width))
    first = floor_to(F.col("pay_ts") + F.lit(lower), width)
    last = floor_to(F.col("pay_ts") + F.lit(upper), width)
    keyed_pays = pays.withColumn("_b", F.explode(F.sequence(first, last, F.lit(width).cast("long"))))
    joined = keyed_pays.join(keyed_receipts, ["tx_id", "_b"])
    return joined.filter(
        (F.col("receipt_ts") >= F.col("pay_ts") + F.lit(lower)) & (F.col("receipt_ts") <= F.col("pay_ts") + F.lit(upper))
    ).drop("_b")


def reconcile_within(spark: SparkSession, base_dir: str, bound: int = HOUR) -> DataFrame:
    """Pay and receipt pairs with the same transaction id at most an hour apart (bounds included)."""
    pays, receipts = pays_and_receipts(spark, base_dir)
    return interval_join(pays, receipts, -bound, bound).select(*_pair_columns())


def pay_receipt_window_join(spark: SparkSession, base_dir: str, size: int = 3) -> DataFrame:
    """Pays and receipts with the same transaction id in the same tumbling window."""
    pays, receipts = pays_and_receipts(spark, base_dir)
    p = pays.withColumn("_w", floor_to("pay_ts", size))
    r = receipts.withColumn("_w", floor_to("receipt_ts", size))
    return p.join(r, ["tx_id", "_w"]).select(
        "tx_id",
        epoch_seconds("_w").alias("window_start"),
        epoch_seconds(F.col("_w") + F.lit(size)).alias("window_end"),
        "pay_seq",
        "receipt_seq",
        epoch_seconds("pay_ts").alias("pay_time"),
        epoch_seconds("receipt_ts").alias("receipt_time"),
    )


def receipts_with_pays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Right outer join of pays to receipts: every receipt with each pay of its transaction id."""
    pays, receipts = pays_and_receipts(spark, base_dir)
    joined = pays.join(receipts, "tx_id", "right")
    return joined.select(
        "receipt_seq",
        "tx_id",
        "pay_channel",
        epoch_seconds("receipt_ts").alias("receipt_time"),
        "order_id",
        "pay_seq",
        epoch_seconds("pay_ts").alias("pay_time"),
    )


def receipts_without_pay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts whose ``tx_id`` is NOT IN the pays' transaction ids (SQL NULL semantics).

    A NULL among the pays' ids makes ``NOT IN`` unknown for every receipt, so
    nothing is kept; that is checked with one small existence query. Otherwise
    it is an anti join on ``tx_id``, which shuffles both sides instead of
    broadcasting the pays as a null-aware anti join would.
    """
    orders = read_table(spark, base_dir, "order_log")
    pay_ids = orders.filter(F.col("event_type") == "pay").select("tx_id")
    receipts = read_table(spark, base_dir, "receipt_log")
    out = receipts.select(
        F.col("seq").alias("receipt_seq"), "tx_id", "pay_channel", epoch_seconds("ts").alias("receipt_time")
    )
    if pay_ids.filter(F.col("tx_id").isNull()).limit(1).count() > 0:
        return out.filter(F.lit(False))
    return out.filter(F.col("tx_id").isNotNull()).join(pay_ids.distinct(), "tx_id", "left_anti").select(*out.columns)


def payment_audit(spark: SparkSession, base_dir: str, bound: int = HOUR) -> DataFrame:
    """Per pay: receipted within an hour, receipted only outside it, or never receipted."""
    pays, receipts = pays_and_receipts(spark, base_dir)
    joined = pays.join(receipts.select("tx_id", "receipt_ts"), "tx_id", "left")
    near = F.abs(F.col("receipt_ts") - F.col("pay_ts")) <= bound
    per_pay = joined.groupBy("pay_seq", "order_id", "tx_id", "pay_ts").agg(
        F.count("receipt_ts").alias("receipts"), F.max(F.coalesce(near, F.lit(False))).alias("_near")
    )
    status = (
        F.when(F.col("receipts") == 0, F.lit("no_receipt"))
        .when(F.col("_near"), F.lit("receipted"))
        .otherwise(F.lit("receipt_out_of_window"))
    )
    return per_pay.select("pay_seq", "order_id", "tx_id", epoch_seconds("pay_ts").alias("pay_time"), status.alias("status"), "receipts")


def match_once(pays: DataFrame, receipts: DataFrame, bucket_source: DataFrame | None = None) -> DataFrame:
    """Two-sided matching per ``tx_id`` in arrival order with at most one waiting row.

    A row meeting a waiting row of the other side matches it and clears the
    wait; otherwise it becomes the waiting row (replacing one of its own side).
    So matches pair up rows inside each maximal run of alternating sides:
    the run's 1st with its 2nd row, 3rd with 4th, and so on. Runs and
    positions are running aggregates per ``tx_id``.
    """
    side_rows = pays.select(
        "tx_id", F.col("pay_seq").alias("seq"), F.lit("pay").alias("side"),
        F.struct("order_id", "pay_seq", "pay_ts").alias("_pay"), F.lit(None).cast("struct<receipt_seq:bigint,receipt_ts:bigint,pay_channel:string>").alias("_receipt"),
    ).unionByName(
        receipts.select(
            "tx_id", F.col("receipt_seq").alias("seq"), F.lit("receipt").alias("side"),
            F.lit(None).cast("struct<order_id:bigint,pay_seq:bigint,pay_ts:bigint>").alias("_pay"), F.struct("receipt_seq", "receipt_ts", "pay_channel").alias("_receipt"),
        )
    )
    b = bucket_by(bucket_source if bucket_source is not None else side_rows, "seq")
    s = running(
        side_rows,
        ["tx_id"],
        ["seq"],
        {"_prev": running_last(F.struct("side", "_pay", "_receipt"), inclusive=False), "_n": running_count()},
        b,
    )
    s = s.withColumn("_start", F.col("_prev").isNull() | (F.col("_prev.side") == F.col("side")))
    s = running(s, ["tx_id"], ["seq"], {"_start_n": running_last(F.when(F.col("_start"), F.col("_n")))}, b)
    matches = s.filter(F.pmod(F.col("_n") - F.col("_start_n"), F.lit(2)) == 1)
    pay = F.coalesce(F.col("_pay"), F.col("_prev._pay"))
    receipt = F.coalesce(F.col("_receipt"), F.col("_prev._receipt"))
    return matches.select(
        "tx_id",
        pay.getField("order_id").alias("order_id"),
        pay.getField("pay_seq").alias("pay_seq"),
        receipt.getField("receipt_seq").alias("receipt_seq"),
        pay.getField("pay_ts").alias("pay_ts"),
        receipt.getField("receipt_ts").alias("receipt_ts"),
        receipt.getField("pay_channel").alias("pay_channel"),
    )


def reconcile_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match pays to receipts by transaction id, any time apart; a match uses up the waiting row."""
    pays, receipts = pays_and_receipts(spark, base_dir)
    return match_once(pays, receipts).select(*_pair_columns())
