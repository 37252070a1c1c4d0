"""Jobs whose answers come from a sequential rule, checked against a plain
Python walk over the same rows, and stream jobs checked against their batch form."""

from __future__ import annotations

import datetime
import os

import duckdb
import pytest

from compare import assert_same_rows, spark_answer
from eventide.plans import payments, sensors
from eventide.streaming import jobs as stream_jobs


def _rows(tables_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    try:
        cur = con.execute(sql.replace("$DIR", tables_dir))
        names = [d[0] for d in cur.description]
        return [dict(zip(names, r)) for r in cur.fetchall()]
    finally:
        con.close()


def _ts(seconds: int) -> datetime.datetime:
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=seconds)


def walk_reconcile(tables_dir: str) -> list[tuple]:
    pays = _rows(tables_dir, "SELECT * FROM '$DIR/order_log.parquet' WHERE event_type = 'pay' AND tx_id <> ''")
    receipts = _rows(tables_dir, "SELECT * FROM '$DIR/receipt_log.parquet'")
    by_tx: dict[str, list] = {}
    for p in pays:
        by_tx.setdefault(p["tx_id"], []).append((p["seq"], "pay", p))
    for r in receipts:
        if r["tx_id"] is not None:
            by_tx.setdefault(r["tx_id"], []).append((r["seq"], "receipt", r))
    out = []
    for tx, events in by_tx.items():
        waiting = None
        for _, side, row in sorted(events, key=lambda e: (e[0], e[1])):
            if waiting is not None and waiting[0] != side:
                p, r = (row, waiting[1]) if side == "pay" else (waiting[1], row)
                out.append((tx, p["order_id"], p["seq"], r["seq"], _ts(p["ts"]), _ts(r["ts"]), r["pay_channel"]))
                waiting = None
            else:
                waiting = (side, row)
    return out


def walk_alarms(tables_dir: str, hold: int = 5, tolerance: int | None = None) -> list[tuple]:
    """Alarms over readings in event order; with ``tolerance``, readings later than
    the largest earlier-arrived time minus ``tolerance`` are left out first."""
    late = "FALSE" if tolerance is None else f"ts < wm - {tolerance}"
    readings = _rows(
        tables_dir,
        "SELECT DISTINCT seq, sensor_id, ts, vc FROM ("
        " SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm"
        " FROM '$DIR/sensor_readings.parquet')"
        f" WHERE vc IS NOT NULL AND NOT coalesce({late}, FALSE)",
    )
    per_sensor: dict[str, list] = {}
    for r in readings:
        per_sensor.setdefault(r["sensor_id"], []).append(r)
    out = []
    for sensor, rs in per_sensor.items():
        rs.sort(key=lambda r: (r["ts"], r["seq"]))
        a = 0
        while a is not None and a < len(rs):
            deadline = rs[a]["ts"] + hold
            nxt = None
            fell = False
            for j in range(a + 1, len(rs)):
                if rs[j]["ts"] > deadline:
                    nxt = j
                    break
                if rs[j]["vc"] < rs[j - 1]["vc"]:
                    nxt, fell = j, True
                    break
            if not fell:
                anchor = rs[a]
                out.append((sensor, anchor["seq"], _ts(anchor["ts"]), anchor["vc"], _ts(deadline)))
            a = nxt
    return out


TABLE_SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_reconcile_payments(spark, table_set):
    d = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    df = payments.reconcile_payments(spark, d)
    assert_same_rows(spark_answer(df), (df.columns, walk_reconcile(d)))


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_rising_level_alarm(spark, table_set):
    d = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    df = sensors.rising_level_alarm(spark, d)
    assert_same_rows(spark_answer(df), (df.columns, walk_alarms(d)))


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_reconcile_payments_stream_equals_batch(spark, table_set):
    d = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    assert_same_rows(
        spark_answer(stream_jobs.reconcile_payments_stream(spark, d)),
        spark_answer(payments.reconcile_payments(spark, d)),
    )


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_rising_level_alarm_stream(spark, table_set):
    d = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    df = stream_jobs.rising_level_alarm_stream(spark, d)
    assert_same_rows(spark_answer(df), (df.columns, walk_alarms(d, tolerance=3)))


@pytest.mark.parametrize("width", [1, 3, 6, 50, 4000])
def test_rising_level_alarm_any_bucket_width(spark, width):
    from eventide.operators.prefix import fixed_buckets

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = sensors.level_alarms(sensors.readings_of(spark, d), 5, fixed_buckets("ts", width, 0))
    assert_same_rows(spark_answer(df), (df.columns, walk_alarms(d)))
