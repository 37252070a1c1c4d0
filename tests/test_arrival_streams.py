"""Streams that withdraw reports, and their second outputs. Orders, receipts and levels are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.plans.sensors import readings_of
from eventide.sources.tables import SCHEMAS
from eventide.streaming.arrival import late_readings_stream, level_sums
from eventide.streaming.jobs import StreamRun
from eventide.streaming.live import receipts_with_pays_stream
from eventide.streaming.runner import read_output


def write(spark, folder, table: str, rows: list[dict]) -> None:
    names = SCHEMAS[table].names
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{table}.parquet")


def test_late_pay_withdraws_a_receipt_without_one(spark, tmp_path):
    day = 86400
    receipt = lambda seq, tx, ts: {"seq": seq, "tx_id": tx, "pay_channel": None, "ts": ts}
    pay = lambda seq, tx, ts: {"seq": seq, "order_id": 2**60 + seq, "event_type": "pay", "tx_id": tx, "ts": ts}
    write(spark, tmp_path, "receipt_log", [receipt(1, "a", day), receipt(2, "b", day), receipt(9, "c", 9 * day), receipt(20, "d", 9 * day)])
    # The pays of "a" and "b" come days later, that of "b" over an hour from its receipt.
    write(spark, tmp_path, "order_log", [pay(3, "x", day), pay(10, "x", 9 * day), pay(30, "a", day + 3600), pay(31, "b", day - 3601), pay(40, "d", 9 * day - 3600)])
    run = StreamRun(spark, "receipts", chunks=8)
    found = {(r.receipt_seq, r.order_id, r.pay_seq) for r in receipts_with_pays_stream(spark, str(tmp_path), run).collect()}
    assert found == {(1, 2**60 + 30, 30), (2, None, None), (9, None, None), (20, 2**60 + 40, 40)}
    reports = read_output(spark, run.output, "reports").where("receipt_seq = 1 AND pay_seq IS NULL").orderBy("batch_id").collect()
    assert [r.holds for r in reports] == [True, False]


def test_sums_hold_what_is_not_late(spark, small_dir):
    run = StreamRun(spark, "levels", chunks=3)
    late = late_readings_stream(spark, small_dir, run).select("seq")
    kept = readings_of(spark, small_dir).join(late, "seq", "left_anti")
    expected = kept.groupBy("sensor_id", F.window(F.timestamp_seconds("ts"), "5 seconds").start.alias("start")).agg(F.count("*"), F.sum("vc"))
    found = level_sums(spark, run.output).drop("window_end")
    assert late.count() > 0 and sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)
