"""Streams keep little state: an entry for a span of windows, and one for many keys. The rows are made up for the test."""

from __future__ import annotations

import pytest

from eventide.streaming.jobs import _window_spans
from eventide.streaming.processors import DAY, failure_counts, receipt_pairs, silence_watch
from eventide.streaming.runner import STATE_PER_CORE, run_available

ROW = "seq long, k string, ts long, max_ts_before long, end_of_input boolean"


@pytest.mark.parametrize(("size", "slide", "delay"), [(600, 5, 60), (3600, 180, 3), (3600, 300, 3)])
def test_a_row_is_one_span_of_windows(spark, size, slide, delay):
    late = (3, "late", 7200, 7200 + size // 2 + delay, False)  # half of its windows have closed
    rows = [(1, "first", 7200, None, False), (1, "first", 7200, None, False), (2, "closed", 7200, 7200 + size + delay, False), late]
    spans = _window_spans(spark.createDataFrame(rows, ROW), ["k"], size, slide, delay)
    found = {r.k: (int(r._closes.timestamp()) - size, r._last, r.cnt) for r in spans.collect()}
    start = 7200 - size // 2
    assert found == {"first": (7200 - size + slide, 7200, 1), "late": (start - start % slide + slide, 7200, 1)}


def test_a_late_pay_withdraws_the_report_of_an_unpaid_receipt():
    step = receipt_pairs(3600, 3600, 1)
    out, kept, timer = step(("tx", 0), [(1, 100, False, "card")], None, 0)
    assert (out, timer) == ([], 3_700_000)
    out, kept, _ = step(("tx", 0), [], kept, 3_700_000)
    assert out == [(1, "tx", "card", 100, None, None, None, True)]
    out, _, _ = step(("tx", 0), [(2, 200, True, "9")], kept, 3_800_000)
    assert out == [(1, "tx", "card", 100, "9", 2, 200, True), (1, "tx", "card", 100, None, None, None, False)]


def test_a_late_reading_withdraws_a_silence():
    step = silence_watch(5)
    out, kept, timer = step(("s",), [(10, 1), (30, 2)], None, 0)
    assert (out, timer) == ([], 15_000)
    out, kept, _ = step(("s",), [], kept, 15_000)
    assert out == [("s", 1, 10, 30, True)]
    out, _, _ = step(("s",), [(14, 3)], kept, 20_000)
    assert out == [("s", 1, 10, None, False), ("s", 3, 14, 30, True)]


def test_failures_are_reported_before_they_are_dropped():
    step = failure_counts(3600, 1)
    out, kept, timer = step((0, "ip"), [(7,), (7,), (8,)], None, 0)
    assert (out, timer) == ([], 3_600_000)
    assert step((0, "ip"), [], kept, 10 * DAY * 1000) == ([(0, "ip", 3, 2)], None, None)


def test_state_has_no_more_partitions_than_cores_keep_busy(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    most = STATE_PER_CORE * spark.sparkContext.defaultParallelism
    spark.range(100).write.parquet(f"{tmp_path}/in")
    seen = []

    def keep(batch, batch_id):
        seen.append(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        batch.write.format("noop").mode("overwrite").save()

    spark.conf.set("spark.sql.shuffle.partitions", str(most + 5))
    try:
        counts = spark.readStream.schema("id long").parquet(f"{tmp_path}/in").groupBy("id").count()
        writer = counts.writeStream.outputMode("update").foreachBatch(keep)
        run_available(writer, f"{tmp_path}/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(most + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert set(seen) == {str(most)}
