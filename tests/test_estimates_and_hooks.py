"""Estimating jobs stay inside their error bounds; user extension points are
checked against plain pandas over the same rows or as exact round trips."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import assert_same_rows, spark_answer
from eventide.operators.udx import incremental_aggregate, process_windows
from eventide.plans import extensions, traffic

TABLE_SETS = ["sf0.001", "odd"]


def _dir(table_set: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], table_set)


def _exact_hours(spark, d):
    return {r["window_start"]: r["uv"] for r in traffic.windowed_visitors(spark, d).collect()}


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_approx_visitors_within_five_percent(spark, table_set):
    exact = _exact_hours(spark, _dir(table_set))
    est = {r["window_start"]: r["uv_estimate"] for r in traffic.approx_visitors(spark, _dir(table_set)).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_bloom_visitors_never_over_and_within_one_percent(spark, table_set):
    exact = _exact_hours(spark, _dir(table_set))
    est = {r["window_start"]: r["uv_estimate"] for r in traffic.bloom_visitors(spark, _dir(table_set)).collect()}
    assert est.keys() == exact.keys()
    assert all(0.99 * exact[h] <= est[h] <= exact[h] for h in exact)


def test_bloom_parameters_for_a_billion_ids():
    bits, hashes = traffic.bloom_parameters(1_000_000_000, 0.01)
    assert 9.5e9 < bits < 9.7e9
    assert hashes == 7


def _readings_pdf(d: str) -> pd.DataFrame:
    pdf = pd.read_parquet(os.path.join(d, "sensor_readings.parquet"))
    return pdf.drop_duplicates("seq")


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_window_process_function_matches_pandas(spark, table_set):
    d = _dir(table_set)
    pdf = _readings_pdf(d).dropna(subset=["ts"])
    expected = []
    for (sensor, w), g in pdf.groupby(["sensor_id", pdf["ts"] // 5 * 5]):
        g = g.sort_values("seq")
        levels = g["vc"].dropna()
        expected.append((
            sensor, pd.Timestamp(int(w), unit="s").to_pydatetime(), pd.Timestamp(int(w) + 5, unit="s").to_pydatetime(),
            len(g), int(g["seq"].iloc[0]), int(g["seq"].iloc[-1]),
            int(levels.max() - levels.min()) if len(levels) else None,
            bool(levels.is_monotonic_increasing) if len(levels) else None,
        ))
    df = extensions.window_process_function(spark, d)
    assert_same_rows(spark_answer(df), (df.columns, expected))


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_row_function_hooks_match_pandas(spark, table_set):
    d = _dir(table_set)
    pdf = _readings_pdf(d)
    kept = pdf[pdf["vc"].notna() & (pdf["vc"] % 2 == 0)]
    expected = []
    for r in kept.itertuples():
        site = r.sensor_id[:10] if r.sensor_id is not None else None
        expected.append((r.seq, r.sensor_id, site, "square", int(r.vc) ** 2))
        expected.append((r.seq, r.sensor_id, site, "minus_ten", int(r.vc) - 10))
    df = extensions.row_function_hooks(spark, d)
    assert df.columns[-1] == "task_rows"
    got = df.drop("task_rows")
    assert_same_rows(spark_answer(got), (got.columns, expected))
    # Each task numbers its rows from the resource opened once for it.
    assert df.filter(F.col("task_rows") < 1).count() == 0


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_replayable_source_round_trips_the_table(spark, table_set):
    d = _dir(table_set)
    replayed = extensions.replayable_custom_source(spark, d, partitions=4)
    raw = spark.read.parquet(os.path.join(d, "sensor_readings.parquet")).select(*replayed.columns)
    assert_same_rows(spark_answer(replayed), spark_answer(raw))


def test_incremental_aggregate_does_not_depend_on_the_split(spark):
    # Made-up readings for the test: NULL levels, a key with no levels at all, repeated keys.
    rows = [("a", 1), ("a", 3), ("a", None), ("b", None), ("c", 5)] * 7 + [("a", 10)]
    df = spark.createDataFrame(rows, "k string, v int")
    acc = T.StructType([T.StructField("n", T.LongType()), T.StructField("total", T.LongType())])
    out = T.StructType([T.StructField("n", T.LongType()), T.StructField("avg", T.DoubleType())])

    def add(a, g):
        vals = g["v"].dropna()
        return {"n": a["n"] + int(vals.count()), "total": a["total"] + int(vals.sum())}

    def merge(a, b):
        return {"n": a["n"] + int(b["n"]), "total": a["total"] + int(b["total"])}

    def finish(a):
        return {"n": a["n"], "avg": a["total"] / a["n"] if a["n"] else None}

    def run(parts):
        return spark_answer(incremental_aggregate(df.repartition(parts), ["k"], lambda: {"n": 0, "total": 0}, add, merge, finish, acc, out))

    expected = (["k", "n", "avg"], [("a", 15, (7 * 4 + 10) / 15), ("b", 0, None), ("c", 7, 5.0)])
    for parts in (1, 3, 8):
        assert_same_rows(run(parts), expected)


def test_process_windows_sees_each_key_and_window_once(spark):
    # Made-up readings: two keys, one window boundary crossed, a repeated time.
    rows = [("s1", 0, 1), ("s1", 4, 2), ("s1", 5, 3), ("s2", 4, 7), ("s2", 4, 8)]
    df = spark.createDataFrame(rows, "k string, ts long, v int")

    def summary(key, start, end, pdf):
        return pd.DataFrame([{"k": key[0], "start": start, "n": len(pdf), "total": int(pdf["v"].sum())}])

    got = spark_answer(process_windows(df, ["k"], "ts", 5, summary, "k string, start timestamp, n long, total long"))
    ts = lambda s: pd.Timestamp(s, unit="s").to_pydatetime()
    assert_same_rows(got, (["k", "start", "n", "total"], [("s1", ts(0), 2, 3), ("s1", ts(5), 1, 3), ("s2", ts(0), 2, 15)]))


def test_process_windows_takes_tuples_and_windows_longer_than_a_batch(spark):
    # Made-up readings: one window with more rows than Arrow sends at once, between many small ones.
    readings = spark.range(25_000).selectExpr("'long' AS k", "id % 5 AS ts").union(spark.range(5_000).selectExpr("'short' AS k", "id AS ts"))
    counted = process_windows(readings, ["k"], "ts", 5, lambda key, start, end, pdf: [(key[0], start, len(pdf))], "k string, start timestamp, n long")
    assert {(r.k, r.n): r["count"] for r in counted.groupBy("k", "n").count().collect()} == {("long", 25_000): 1, ("short", 5): 1_000}


def test_incremental_aggregate_hands_over_arrays(spark):
    df = spark.range(3_000).selectExpr("id % 1000 AS k", "id AS v")
    largest = incremental_aggregate(
        df, ["k"], lambda: {"top": -1}, lambda acc, rows: {"top": max(acc["top"], int(rows["v"].max()))}, lambda a, b: {"top": max(a["top"], int(b["top"]))},
        lambda acc: acc, T.StructType([T.StructField("top", T.LongType())]), T.StructType([T.StructField("top", T.LongType())]), arrays=True,
    )
    assert {(r.k, r.top) for r in largest.collect()} == {(k, k + 2_000) for k in range(1_000)}
