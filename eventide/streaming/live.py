"""Streams that report early and correct themselves when late rows arrive.

None of these jobs looks at its input before it streams it, and none loses a row for being late.
A result is reported once event time has passed it, and again whenever a later row changes it. The last
report of each key is the final answer, whatever the order of arrival.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import ceil_to, epoch_seconds, floor_to
from eventide.streaming.jobs import StreamRun, _events
from eventide.streaming.processors import FAILURES, RECEIPTS, SILENCES, BucketSteps, failure_counts, receipt_pairs, silence_watch
from eventide.streaming.recording import END
from eventide.streaming.runner import BATCH, batch_writer, latest_per_key, read_output, run_available
from eventide.streaming.stateful import BUCKETS, Step

#: How long a delivery that repeats a ``seq`` may come after the first one.
REPEATS_WITHIN = "7 days"


def once(stream: DataFrame, within: str = REPEATS_WITHIN) -> DataFrame:
    """The first delivery of each ``seq``.

    State is dropped by the time of arrival, not by event time, so a late row is never taken for a repeated one.
    """
    arrived = stream.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", within)
    return arrived.dropDuplicatesWithinWatermark(["seq"]).drop("_arrived")


# ---------------------------------------------------------------- windows

def changed_windows(rows: DataFrame, size: int, slide: int) -> DataFrame:
    """Running counts per sliding window, for a query in update mode.

    ``rows`` has ``ts`` and ``counted``. Rows that aren't counted only tell the time: the row without a ``start``
    has the largest ``ts`` of all rows so far.
    """
    starts = F.sequence(ceil_to(F.col("ts") - F.lit(size - 1), slide), floor_to("ts", slide), F.lit(slide).cast("long"))
    clock = F.array(F.lit(None).cast("long"))
    each = rows.select("ts", F.explode(F.when(F.col("counted"), F.concat(starts, clock)).otherwise(clock)).alias("start"))
    return each.groupBy("start").agg(F.count("*").alias("n"), F.max("ts").alias("latest"))


def closing_reports(folder: str, size: int, delay: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each of the ``changed_windows`` when it closes, and again when it changes later.

    A window closes when the largest event time so far, less ``delay``, reaches its end. Windows still open are
    carried from batch to batch, so a batch reads no more than these. A batch that is run again replaces what it wrote.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        known = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
        if batch_id:
            still_open = batch.sparkSession.read.schema(batch.schema).parquet(f"{folder}/open/{BATCH}={batch_id - 1}")
            known = known.unionByName(still_open.withColumn(BATCH, F.lit(batch_id - 1).cast("long")))
        known = latest_per_key(known, ["start"], [BATCH]).drop(BATCH).persist()
        try:
            clock = known.where("start IS NULL").agg(F.max("latest")).first()[0]
            closed = F.coalesce(F.col("start") + F.lit(size) <= F.lit(clock).cast("long") - F.lit(delay), F.lit(False))
            known.where(closed).write.mode("overwrite").parquet(f"{folder}/reports/{BATCH}={batch_id}")
            known.where(~closed).write.mode("overwrite").parquet(f"{folder}/open/{BATCH}={batch_id}")
        finally:
            known.unpersist()

    return write


def page_views_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None, size: int = 3600, slide: int = 300, delay: int = 3) -> DataFrame:
    """Page views per 1-hour window sliding by 5 minutes: reported when a window closes, corrected for later views."""
    run = run or StreamRun(spark, "page_views_stream")
    events = run.replay(run.record(base_dir, ["user_behavior"], stamped=False), "user_behavior")
    is_view = F.coalesce(F.col("behavior") == "pv", F.lit(False)) & ~F.col(END)
    windows = changed_windows(once(events).select("ts", is_view.alias("counted")), size, slide)
    run_available(windows.writeStream.outputMode("update").foreachBatch(closing_reports(run.output, size, delay)), run.checkpoint)
    last = latest_per_key(read_output(spark, run.output, "reports"), ["start"], [BATCH])
    return last.select(epoch_seconds("start").alias("window_start"), epoch_seconds(F.col("start") + F.lit(size)).alias("window_end"), F.col("n").alias("pv"))


# ---------------------------------------------------------------- state per key

def _reports(run: StreamRun, rows: DataFrame, keys: list[str], columns: list[str], step: Step, report: str) -> DataFrame:
    """All reports that ``step`` makes of ``columns`` of the rows, with the batch of each."""
    # Keyed state and timers need this store.
    run.spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    dealt = rows.select(F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).alias("_bucket"), *keys, *columns)
    reports = dealt.groupBy("_bucket").transformWithStateInPandas(BucketSteps(keys, columns, step, report), report, "Append", "EventTime")
    run_available(reports.writeStream.outputMode("append").foreachBatch(batch_writer({"reports": lambda b: b}, run.output)), run.checkpoint)
    return read_output(run.spark, run.output, "reports", report)


def failing_ips_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None, size: int = 3600, delay: int = 10, keep_days: int = 366) -> DataFrame:
    """Failed logins and distinct users they aimed at, per source IP and hour: reported when an hour closes, corrected for later failures.

    The state of an hour is dropped after ``keep_days``; failures that are later still would be counted anew.
    """
    run = run or StreamRun(spark, "failing_ips_stream")
    logins = run.replay(run.record(base_dir, ["login_log"], stamped=False), "login_log")
    failures = _events(logins, f"{delay} seconds", (F.col("event_type") == "fail") & F.col("ip").isNotNull())
    rows = failures.select(floor_to("ts", size).alias("start"), "ip", "user_id")
    last = latest_per_key(_reports(run, rows, ["start", "ip"], ["user_id"], failure_counts(size, keep_days), FAILURES), ["start", "ip"], [BATCH])
    return last.select(epoch_seconds("start").alias("window_start"), epoch_seconds(F.col("start") + F.lit(size)).alias("window_end"), "ip", "failures", "users")


def silent_sensors_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None, gap: int = 5, delay: int = 3) -> DataFrame:
    """Stretches of more than 5 seconds without a reading of a sensor: reported as they happen, corrected or withdrawn for late readings."""
    run = run or StreamRun(spark, "silent_sensors_stream")
    readings = run.replay(run.record(base_dir, ["sensor_readings"], stamped=False), "sensor_readings")
    rows = _events(readings, f"{delay} seconds").select("sensor_id", "ts", "seq")
    last = latest_per_key(_reports(run, rows, ["sensor_id"], ["ts", "seq"], silence_watch(gap), SILENCES), ["last_seq"], [BATCH]).where("holds")
    times = [epoch_seconds(c).alias(name) for c, name in (("last_ts", "last_time"), (F.col("last_ts") + F.lit(gap), "alarm_time"), ("back_ts", "back_time"))]
    return last.select("sensor_id", "last_seq", *times)


def receipts_with_pays_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None, bound: int = 3600, delay: int = 3, keep_days: int = 366) -> DataFrame:
    """Every receipt with the pays of its transaction id within an hour, or with none: an outer join that late pays correct.

    State is kept per transaction and stretch of ``bound`` seconds, so a transaction id that fills the log is spread over
    many keys. A pay goes to its own stretch and to both next to it, and so meets every receipt within the bound.
    """
    run = run or StreamRun(spark, "receipts_with_pays_stream")
    recorded = run.record(base_dir, ["order_log", "receipt_log"], stamped=False)
    is_pay = F.coalesce((F.col("event_type") == "pay") & (F.col("tx_id") != ""), F.lit(False))
    pays = _events(run.replay(recorded, "order_log"), f"{delay} seconds", is_pay)
    receipts = _events(run.replay(recorded, "receipt_log"), f"{delay} seconds")
    own = floor_to("ts", bound)
    rows = pays.select(
        "tx_id", F.explode(F.array(own - F.lit(bound), own, own + F.lit(bound))).alias("start"), "seq", "ts", F.lit(True).alias("is_pay"), F.col("order_id").cast("string").alias("detail")
    ).unionByName(receipts.select("tx_id", own.alias("start"), "seq", "ts", F.lit(False).alias("is_pay"), F.col("pay_channel").alias("detail")))
    reports = _reports(run, rows, ["tx_id", "start"], ["seq", "ts", "is_pay", "detail"], receipt_pairs(bound, bound, keep_days), RECEIPTS)
    last = latest_per_key(reports, ["receipt_seq", "pay_seq"], [BATCH]).where("holds")
    return last.select(
        "receipt_seq", "tx_id", "pay_channel", epoch_seconds("receipt_ts").alias("receipt_time"), F.col("order_id").cast("long").alias("order_id"), "pay_seq", epoch_seconds("pay_ts").alias("pay_time")
    )


# ---------------------------------------------------------------- views and boards

def sensor_view_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None, view: str = "sensor") -> DataFrame:
    """Readings as the streaming view ``sensor``, and the rows that a query in SQL text gets from it as they arrive."""
    run = run or StreamRun(spark, "sensor_view_stream")
    readings = run.replay(run.record(base_dir, ["sensor_readings"], stamped=False), "sensor_readings").where(~F.col(END))
    once(readings).select(F.col("sensor_id").alias("id"), "ts", "vc").createOrReplaceTempView(view)
    answer = spark.sql(f"SELECT id, ts, vc FROM {view}")
    run_available(answer.writeStream.format("parquet").option("path", run.output).outputMode("append"), run.checkpoint)
    return spark.read.schema(answer.schema).parquet(run.output)


READING = "seq long, sensor_id string, ts long, vc int"


def sensor_board(messages: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Start keeping the latest and highest level of every sensor, as messages arrive.

    ``messages`` is a stream with the text of a reading as JSON in ``value``. The query runs until it is stopped, and
    goes on from ``checkpoint`` when it is started again. ``read_board`` returns what it has so far.
    """
    readings = once(messages.select(F.from_json("value", READING, {"mode": "FAILFAST"}).alias("r")).select("r.*"))
    board = readings.groupBy("sensor_id").agg(
        F.count("*").alias("readings"), F.max(F.struct("ts", "seq", "vc")).alias("last"), F.max("vc").alias("max_vc")
    )
    changes = board.select("sensor_id", "readings", epoch_seconds("last.ts").alias("last_time"), F.col("last.vc").alias("last_vc"), "max_vc")
    writer = changes.writeStream.outputMode("update").foreachBatch(batch_writer({"board": lambda b: b}, folder))
    return writer.option("checkpointLocation", checkpoint).start()


def read_board(spark: SparkSession, folder: str) -> DataFrame:
    """The board as it stands: one row per sensor."""
    schema = "sensor_id string, readings long, last_time timestamp, last_vc int, max_vc int"
    return latest_per_key(read_output(spark, folder, "board", schema), ["sensor_id"], [BATCH]).drop(BATCH)
