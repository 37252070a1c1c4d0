"""Streaming forms of the jobs, on Structured Streaming.

Each job records its input tables as a replayable log (``recording``), runs one
streaming query over it to the end of input, and returns the final result as
the query's sink holds it. The jobs use Spark's stateful operators: windowed
aggregations with watermarks in append mode, de-duplication with a watermark,
stream-stream joins, and ``applyInPandasWithState`` where per-key order or
timers are needed. Rankings of sliding windows carry the counts of open windows
from batch to batch in files instead, as a row in the state for every event took longer than ranking them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.text import space_tokens
from eventide.functions.time import ceil_to, epoch_seconds, floor_to
from eventide.operators.ranking import top_n
from eventide.operators.windows import counts_of_spans, leading_spans, ranking_tasks, window_bounds
from eventide.session import work_dir
from eventide.sources.access_log import parse_access_lines
from eventide.sources.tables import ACCESS_LOG, SCHEMAS, read_table
from eventide.streaming import recording
from eventide.streaming.recording import END, MAX_BEFORE
from eventide.streaming.runner import BATCH, batch_writer, latest_per_key, read_output, run_available

CHUNKS = 8
# The access log as recorded for streaming: each line with the parsed time of its request.
ACCESS_LOG_WITH_TIME = T.StructType(list(ACCESS_LOG.fields) + [T.StructField("ts", T.LongType())])


class StreamRun:
    """Folders of one run of a streaming job: recording, checkpoint and outputs.

    The log arrives in ``chunks``, one for each micro-batch.
    """

    def __init__(self, spark: SparkSession, job: str, base: str | None = None, chunks: int = CHUNKS):
        self.spark = spark
        self.chunks = chunks
        self.base = base or work_dir(spark, job)
        self.recording = f"{self.base}/recording"
        self.checkpoint = f"{self.base}/checkpoint"
        self.output = f"{self.base}/output"

    def record(self, base_dir: str, tables: list[str], upto_chunk: int | None = None, ts_millis=frozenset(), stamped: bool = True):
        frames = {t: read_table(self.spark, base_dir, t) for t in tables}
        return recording.record(self.spark, frames, self.recording, self.chunks, upto_chunk, ts_millis, stamped)

    def replay(self, rec: recording.Recording, table: str) -> DataFrame:
        return recording.replay(self.spark, rec, table, SCHEMAS[table])


def _events(stream: DataFrame, delay: str, keep: Column | None = None, never_late: bool = False) -> DataFrame:
    """Rows passing ``keep``, with event time and a watermark ``delay`` behind it.

    ``never_late``: Spark drops rows whose event time is below the watermark. Jobs
    that count every row, however late, take the largest time delivered so far as
    event time instead. It never falls, so no row is below the watermark, which
    still advances as the events' own times do.

    The end-of-input row must reach the watermark to close the last windows,
    so row filters go in ``keep`` (applied before the watermark, never to that
    row) rather than after this call: the optimizer moves a later filter that
    does not name the event-time column below the watermark, where it would
    drop the end-of-input row. For the same reason the row is dropped after
    the watermark by a condition that names the event-time column.
    """
    if keep is not None:
        stream = stream.filter(F.col(END) | keep)
    time = F.greatest("ts", MAX_BEFORE) if never_late else F.col("ts")
    timed = stream.withColumn("event_time", epoch_seconds(time)).withWatermark("event_time", delay)
    return timed.filter(~(F.col(END) & F.col("event_time").isNotNull()))


# ---------------------------------------------------------------- word counts

def word_count_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Running word counts over text lines read as a stream; returns the final counts.

    Each micro-batch emits the counts it changed (update mode); the last
    change per word is its total.
    """
    run = run or StreamRun(spark, "word_count_stream")
    rec = run.record(base_dir, ["text_lines"])
    lines = run.replay(rec, "text_lines").filter(~F.col(END))
    counts = lines.select(F.explode(space_tokens("line")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer({"counts": lambda b: b}, run.output))
    run_available(writer, run.checkpoint)
    changes = read_output(spark, run.output, "counts", "word string, cnt long")
    return latest_per_key(changes, ["word"], ["batch_id"]).select("word", "cnt")


# ---------------------------------------------------------------- visitors

def unique_visitors_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Distinct page-view users so far, updated per micro-batch; returns the final count.

    The set of users seen is the de-duplication state; nothing is dropped for lateness.
    """
    run = run or StreamRun(spark, "unique_visitors_stream")
    rec = run.record(base_dir, ["user_behavior"])
    views = run.replay(rec, "user_behavior").filter(~F.col(END) & (F.col("behavior") == "pv"))
    users = views.select("user_id").dropDuplicates(["user_id"]).groupBy().agg(F.count(F.lit(1)).alias("uv"))
    writer = users.writeStream.outputMode("update").foreachBatch(batch_writer({"uv": lambda b: b}, run.output))
    run_available(writer, run.checkpoint)
    changes = read_output(spark, run.output, "uv", "uv long")
    # The count only grows, so the largest emitted value is the final one.
    return changes.agg(F.coalesce(F.max("uv"), F.lit(0)).cast("long").alias("uv"))


# ---------------------------------------------------------------- windowed rankings

def _open_windows(events: DataFrame, size: int, slide: int, delay: int) -> DataFrame:
    """Rows with every window they fall in, minus the windows already closed when the row arrived.

    A window is closed for a row when its end is at or below the watermark the
    row met on arrival (``max_ts_before - delay``).
    """
    windowed = events.withColumn("w", F.window("event_time", f"{size} seconds", f"{slide} seconds"))
    closed = F.col(MAX_BEFORE).isNotNull() & (F.unix_seconds(F.col("w.end")) <= F.col(MAX_BEFORE) - F.lit(delay))
    return windowed.filter(~closed)


def _window_spans(
    rows: DataFrame, keys: list[str], size: int, slide: int, delay: int, keep: Column | None = None, copies: bool = True
) -> DataFrame:
    """Counts per key and span of sliding windows, from the rows of a micro-batch.

    A row counts in the windows still open when it arrives, from the first of these (which ends at ``_closes``) to the
    last one that holds its time. So it is one entry, not one for each of its windows. ``copies``: deliveries that
    repeat a ``seq`` count once. A recording has them in one micro-batch, and they share their span, so rows are shuffled once.
    """
    rows = rows.filter(~F.col(END) if keep is None else ~F.col(END) & keep)
    still_open = ceil_to(F.col(MAX_BEFORE) - F.lit(delay + size - 1), slide)
    first = F.greatest(ceil_to(F.col("ts") - F.lit(size - 1), slide), still_open)  # a row that comes first meets no watermark
    span = ["_closes", "_last", *keys]
    spans = rows.select("seq", *keys, floor_to("ts", slide).alias("_last"), (first + F.lit(size)).alias("_closes"))
    spans = spans.filter(F.col("_closes") <= F.col("_last") + F.lit(size)).withColumn("_closes", epoch_seconds("_closes"))
    if copies:
        spans = spans.repartition(*span).dropDuplicates(["seq", *span])
    return spans.groupBy(*span).agg(F.count(F.lit(1)).alias("cnt"))


def _ranking_writer(
    folder: str, keys: list[str], size: int, slide: int, delay: int, n: int | None, keep: Column | None = None, copies: bool = True
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that ranks the keys of each window once it has closed.

    A window is closed when the watermark that some row met has reached its end, since no later row counts in it, or at
    the end of input. Spans that reach into windows still open are carried to the next batch, and are all that is kept
    of earlier ones. A batch that is run again replaces what it wrote.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = batch.agg(F.max(F.when(F.col(END), F.col("ts")).otherwise(F.col(MAX_BEFORE)))).first()[0]
        closed = F.lit(None if latest is None else (latest - delay - size) // slide * slide).cast("long")  # the last start of a closed window
        spans = _window_spans(batch, keys, size, slide, delay, keep, copies)
        known = spans.select(*keys, (F.unix_seconds("_closes") - F.lit(size)).alias("_first"), "_last", "cnt")
        if batch_id:
            known = known.unionByName(spark.read.schema(known.schema).parquet(f"{folder}/open/{BATCH}={batch_id - 1}"))
        known = known.persist()
        try:
            due = known.where(F.col("_first") <= closed).withColumn("_last", F.least("_last", closed))
            tasks = ranking_tasks(due.count(), size, slide)
            if n is not None and tasks > spark.sparkContext.defaultParallelism:  # with fewer, ranking all keys is quicker
                due = leading_spans(due, keys, size, slide, n)
            counts = counts_of_spans(due, keys, size, slide, [], tasks)
            ranked = top_n(counts, ["_stretch", "_w"] if n is None else ["_w"], [F.col("cnt").desc(), *[F.col(k) for k in keys]], n)
            ranked = ranked.select(*window_bounds(F.col("_w"), size), "rank", *keys, "cnt")
            ranked.write.mode("overwrite").parquet(f"{folder}/ranked/{BATCH}={batch_id}")
            later = known.withColumn("_first", F.greatest("_first", closed + F.lit(slide))).where("_first <= _last")
            later.write.mode("overwrite").parquet(f"{folder}/open/{BATCH}={batch_id}")
        finally:
            known.unpersist()

    return write


def _ranked_windows(
    spark: SparkSession, run: StreamRun, stream: DataFrame, keys: list[str], size: int, slide: int, delay: int, n: int | None,
    keep: Column | None = None, copies: bool = True,
) -> DataFrame:
    """Each window's keys, ranked by count when the window closes; all windows of the run so far."""
    writer = stream.writeStream.foreachBatch(_ranking_writer(run.output, keys, size, slide, delay, n, keep, copies))
    run_available(writer, run.checkpoint)
    return read_output(spark, run.output, "ranked").select("window_start", "window_end", "rank", *keys, "cnt")


def _top_keys_stream(
    spark: SparkSession, base_dir: str, job: str, table: str, keys: list[str], size: int, slide: int, delay: int,
    n: int | None, keep: Column | None = None, run: StreamRun | None = None,
) -> DataFrame:
    run = run or StreamRun(spark, job)
    rec = run.record(base_dir, [table])
    return _ranked_windows(spark, run, run.replay(rec, table), keys, size, slide, delay, n, keep)


def hot_items_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Top 3 viewed items per 1-hour window sliding by 3 minutes, 3 s disorder tolerance.

    Each window is emitted once, after the watermark passes its end.
    """
    return _top_keys_stream(
        spark, base_dir, "hot_items_stream", "user_behavior", ["item_id"], 3600, 180, 3, 3,
        keep=F.col("behavior") == "pv", run=run,
    )


def hot_ads_by_province_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Top 3 (province, ad) pairs per 1-hour window sliding by 5 minutes, 3 s disorder tolerance."""
    return _top_keys_stream(spark, base_dir, "hot_ads_by_province_stream", "ad_click_log", ["province", "ad_id"], 3600, 300, 3, 3, run=run)


def hot_urls_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None) -> DataFrame:
    """All urls ranked per 10-minute window sliding by 5 seconds, 1 minute disorder tolerance.

    Lines are parsed inside the stream; malformed ones are written to a
    quarantine output by a second, stateless query over the same log. The
    watermark a request meets is the largest event time among the requests
    delivered before it, so the recording carries each request's parsed time.
    """
    run = run or StreamRun(spark, "hot_urls_stream")
    raw = read_table(spark, base_dir, "access_log")
    requests = parse_access_lines(raw).requests.select("seq", F.unix_seconds("event_time").alias("ts"))
    rec = recording.record(spark, {"access_log": raw.join(requests, "seq", "left")}, run.recording, run.chunks)
    stream = recording.replay(spark, rec, "access_log", ACCESS_LOG_WITH_TIME)

    parsed = parse_access_lines(stream.filter(~F.col(END)).select("seq", "line"))
    quarantine = parsed.quarantine.writeStream.format("parquet").option("path", f"{run.output}/quarantine")
    run_available(quarantine, f"{run.checkpoint}/quarantine")

    urls = stream.filter(F.col("ts").isNotNull()).withColumn("url", F.split(F.col("line"), " ", -1).getItem(6))
    return _ranked_windows(spark, StreamRun(spark, "hot_urls_stream", run.base + "/ranking"), urls, ["url"], 600, 5, 60, None, copies=False)


def windowed_visitors_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Exact distinct page-view users per UTC hour, 3 s disorder tolerance; each hour emitted once.

    Two chained aggregations in append mode: one row per (hour, user), then a
    count per hour.
    """
    run = run or StreamRun(spark, "windowed_visitors_stream")
    rec = run.record(base_dir, ["user_behavior"])
    events = _events(run.replay(rec, "user_behavior"), "3 seconds", F.col("behavior") == "pv")
    hours = _open_windows(events, 3600, 3600, 3)
    per_user = hours.groupBy("w", "user_id").agg(F.count(F.lit(1)).alias("_views"))
    per_hour = per_user.groupBy("w").agg(F.count(F.lit(1)).alias("uv"))
    out = per_hour.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv")
    run_available(out.writeStream.format("parquet").option("path", run.output).outputMode("append"), run.checkpoint)
    return spark.read.schema("window_start timestamp, window_end timestamp, uv long").parquet(run.output)


# ---------------------------------------------------------------- exactly-once ingest

INGEST_COLUMNS = ["seq", "user_id", "item_id", "category_id", "behavior", "event_time"]


def behavior_ingest_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None, dedup_delay: str = "1 day") -> DataFrame:
    """Stream the click log into an append-only table of typed events, each event once.

    Replayed deliveries (same ``seq``) are dropped by de-duplication state
    that the watermark clears ``dedup_delay`` after an event's arrival; the file
    sink and the checkpoint make the table exactly-once across restarts. The
    log is delivered in two installments with a stop and restart between them.
    """
    run = run or StreamRun(spark, "behavior_ingest_stream")
    for upto in (run.chunks // 2, None):
        rec = run.record(base_dir, ["user_behavior"], upto_chunk=upto)
        events = _events(run.replay(rec, "user_behavior"), dedup_delay, never_late=True)
        once = events.dropDuplicates(["seq", "event_time"]).withColumn("event_time", epoch_seconds("ts")).select(*INGEST_COLUMNS)
        run_available(once.writeStream.format("parquet").option("path", run.output).outputMode("append"), run.checkpoint)
    schema = "seq long, user_id long, item_id long, category_id int, behavior string, event_time timestamp"
    return spark.read.schema(schema).parquet(run.output)


# ---------------------------------------------------------------- keyed state

def _drop_late(stream: DataFrame, delay: int) -> DataFrame:
    """Rows whose event time is not below the watermark they met on arrival."""
    return stream.filter(F.col(MAX_BEFORE).isNull() | (F.col("ts") >= F.col(MAX_BEFORE) - F.lit(delay)))


def _keys_of(key: tuple, names: list[str]) -> dict:
    return dict(zip(names, key))


def click_blacklist_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None, cap: int = 100, keep_days: int = 30) -> DataFrame:
    """Streaming click cap: a counter per (user, ad, UTC day) in arrival order.

    Passing clicks go to the main output and warnings to a side output as they
    occur; all decisions are kept for the final result. A day's counter is
    dropped by an event-time timeout ``keep_days`` after that day, so clicks that
    arrive days late still count on.
    """
    from eventide.streaming.stateful import by_bucket, cap_counter

    run = run or StreamRun(spark, "click_blacklist_stream")
    rec = run.record(base_dir, ["ad_click_log"])
    clicks = _events(run.replay(rec, "ad_click_log"), "1 day", never_late=True).dropDuplicates(["seq", "event_time"])
    keyed = clicks.withColumn("day_start", F.col("ts") - F.pmod("ts", F.lit(86400)))
    decided = by_bucket(
        keyed, ["user_id", "ad_id", "day_start"], ["seq"], cap_counter(cap, keep_days),
        "seq long, user_id long, ad_id long, day_start long, position long, status string",
    )
    outputs = {
        "decisions": lambda b: b,
        "passed": lambda b: b.filter(F.col("status") == "pass"),
        "warnings": lambda b: b.filter(F.col("status") == "warn"),
    }
    run_available(decided.writeStream.outputMode("append").foreachBatch(batch_writer(outputs, run.output)), run.checkpoint)
    out = read_output(spark, run.output, "decisions")
    return out.select("seq", "user_id", "ad_id", F.date_from_unix_date((F.col("day_start") / 86400).cast("int")).alias("day"), "position", "status")


def order_status_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None, delay: str = "1 day") -> DataFrame:
    """Streaming order timeout: report unpaid orders at their deadline, correct on later rows.

    Per-order state holds the first create and first pay times for the whole
    span; an event-time timer fires at the deadline. Every report carries a
    version; the last report per order is its final status.
    """
    from eventide.streaming.stateful import by_bucket, order_tracker

    run = run or StreamRun(spark, "order_status_stream")
    rec = run.record(base_dir, ["order_log"])
    rows = _events(run.replay(rec, "order_log"), delay, never_late=True)
    reports = by_bucket(
        rows, ["order_id"], ["event_type", "ts"], order_tracker(), "order_id long, status string, create_ts long, pay_ts long, version long"
    )
    run_available(reports.writeStream.outputMode("append").foreachBatch(batch_writer({"reports": lambda b: b}, run.output)), run.checkpoint)
    final = latest_per_key(read_output(spark, run.output, "reports"), ["order_id"], ["version"])
    return final.select(
        "order_id", "status", epoch_seconds("create_ts").alias("create_time"), epoch_seconds("pay_ts").alias("pay_time"),
        (F.col("pay_ts") - F.col("create_ts")).alias("delay_s"),
    )


PAIR_COLUMNS = ["tx_id", "order_id", "pay_seq", "receipt_seq", "pay_time", "receipt_time", "pay_channel"]


def reconcile_payments_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Streaming match of pays and receipts by transaction id, one waiting row per id.

    Both logs are recorded on the same ``seq`` chunks, so each micro-batch
    holds the same stretch of the shared arrival clock from both streams;
    inside a batch a key's rows are taken in ``seq`` order.
    """
    from eventide.streaming.stateful import by_bucket, one_waiting_row

    run = run or StreamRun(spark, "reconcile_payments_stream")
    rec = run.record(base_dir, ["order_log", "receipt_log"])
    pays = run.replay(rec, "order_log").filter(
        ~F.col(END) & (F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != "")
    ).select("tx_id", "seq", F.lit("pay").alias("side"), "ts", "order_id", F.lit(None).cast("string").alias("pay_channel"))
    receipts = run.replay(rec, "receipt_log").filter(~F.col(END)).select(
        "tx_id", "seq", F.lit("receipt").alias("side"), "ts", F.lit(None).cast("long").alias("order_id"), "pay_channel"
    )
    matches = by_bucket(
        pays.unionByName(receipts), ["tx_id"], ["seq", "side", "ts", "order_id", "pay_channel"], one_waiting_row(),
        "tx_id string, order_id long, pay_seq long, receipt_seq long, pay_ts long, receipt_ts long, pay_channel string", timers=False,
    )
    run_available(matches.writeStream.outputMode("append").foreachBatch(batch_writer({"matches": lambda b: b}, run.output)), run.checkpoint)
    out = read_output(spark, run.output, "matches")
    return out.select(
        "tx_id", "order_id", "pay_seq", "receipt_seq", epoch_seconds("pay_ts").alias("pay_time"),
        epoch_seconds("receipt_ts").alias("receipt_time"), "pay_channel",
    )


def reconcile_within_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None, bound: int = 3600) -> DataFrame:
    """Streaming one-hour pay-receipt join with in-order timestamps.

    A row earlier than the latest time of its own table is late and ignored;
    the rest meet in a stream-stream interval join whose time bound lets Spark
    drop join state once both watermarks have passed it.
    """
    run = run or StreamRun(spark, "reconcile_within_stream")
    rec = run.record(base_dir, ["order_log", "receipt_log"])
    orders = _drop_late(run.replay(rec, "order_log"), 0)
    receipts = _drop_late(run.replay(rec, "receipt_log"), 0)
    is_pay = (F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != "")
    pays = _events(orders, "1 second", is_pay).select(
        F.col("tx_id").alias("p_tx"), "order_id", F.col("seq").alias("pay_seq"), F.col("event_time").alias("pay_time")
    )
    rcpts = _events(receipts, "1 second").select(
        F.col("tx_id").alias("r_tx"), "pay_channel", F.col("seq").alias("receipt_seq"), F.col("event_time").alias("receipt_time")
    )
    cond = (
        (F.col("p_tx") == F.col("r_tx"))
        & (F.col("receipt_time") >= F.col("pay_time") - F.expr(f"INTERVAL {bound} SECONDS"))
        & (F.col("receipt_time") <= F.col("pay_time") + F.expr(f"INTERVAL {bound} SECONDS"))
    )
    pairs = pays.join(rcpts, cond, "inner").select(F.col("p_tx").alias("tx_id"), "order_id", "pay_seq", "receipt_seq", "pay_time", "receipt_time", "pay_channel")
    run_available(pairs.writeStream.format("parquet").option("path", run.output).outputMode("append"), run.checkpoint)
    schema = "tx_id string, order_id long, pay_seq long, receipt_seq long, pay_time timestamp, receipt_time timestamp, pay_channel string"
    return spark.read.schema(schema).parquet(run.output)


def order_timeouts_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None, within: int = 900) -> DataFrame:
    """Streaming create-then-pay match within 15 minutes with in-order timestamps.

    Matches go to the main output and timeouts to a side output; a pending
    create times out when the watermark passes its deadline (an event-time
    timer per order).
    """
    from eventide.streaming.stateful import by_bucket, create_then_pay

    run = run or StreamRun(spark, "order_timeouts_stream")
    rec = run.record(base_dir, ["order_log"])
    rows = _events(_drop_late(run.replay(rec, "order_log"), 0), "1 second")
    results = by_bucket(
        rows, ["order_id"], ["ts", "seq", "event_type"], create_then_pay(within),
        "create_seq long, order_id long, status string, create_ts long, pay_seq long, pay_ts long",
    )
    outputs = {"matches": lambda b: b.filter(F.col("status") == "matched"), "timeouts": lambda b: b.filter(F.col("status") == "timeout")}
    run_available(results.writeStream.outputMode("append").foreachBatch(batch_writer(outputs, run.output)), run.checkpoint)
    out = read_output(spark, run.output, "matches").unionByName(read_output(spark, run.output, "timeouts"))
    return out.select(
        "create_seq", "order_id", "status", epoch_seconds("create_ts").alias("create_time"),
        epoch_seconds(F.col("create_ts") + F.lit(within)).alias("deadline"), "pay_seq", epoch_seconds("pay_ts").alias("pay_time"),
    )


def login_failure_alerts_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None, tolerance: int = 10, within: int = 2) -> DataFrame:
    """Streaming login-failure alerts with 10 s disorder tolerance.

    Each user's rows wait in state until the watermark passes them and are
    then released in event order into the run-and-pair logic.
    """
    from eventide.streaming.stateful import by_bucket, failure_pairs_in_order

    run = run or StreamRun(spark, "login_failure_alerts_stream")
    rec = run.record(base_dir, ["login_log"])
    rows = _events(_drop_late(run.replay(rec, "login_log"), tolerance), f"{tolerance + 1} seconds")
    alerts = by_bucket(
        rows, ["user_id"], ["ts", "seq", "event_type"], failure_pairs_in_order(within),
        "user_id long, first_seq long, second_seq long, first_ts long, second_ts long",
    )
    run_available(alerts.writeStream.outputMode("append").foreachBatch(batch_writer({"alerts": lambda b: b}, run.output)), run.checkpoint)
    out = read_output(spark, run.output, "alerts")
    return out.select("user_id", "first_seq", "second_seq", epoch_seconds("first_ts").alias("first_time"), epoch_seconds("second_ts").alias("second_time"))


def rising_level_alarm_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None, tolerance: int = 3, hold: int = 5) -> DataFrame:
    """Streaming rising-level alarm with 3 s disorder tolerance and event-time timers.

    Readings wait per sensor until the watermark passes them and are released
    in event order; a timer at each anchor's deadline raises the alarm when no
    fall came in time. Alarm times are also written to a side output.
    """
    from eventide.streaming.stateful import by_bucket, level_alarm_in_order

    run = run or StreamRun(spark, "rising_level_alarm_stream")
    rec = run.record(base_dir, ["sensor_readings"])
    rows = _events(_drop_late(run.replay(rec, "sensor_readings"), tolerance), f"{tolerance + 1} seconds", F.col("vc").isNotNull())
    alarms = by_bucket(
        rows.dropDuplicates(["seq", "event_time"]), ["sensor_id"], ["ts", "seq", "vc"], level_alarm_in_order(hold),
        "sensor_id string, anchor_seq long, anchor_ts long, anchor_vc int",
    )
    outputs = {
        "alarms": lambda b: b,
        "alarm_times": lambda b: b.select("sensor_id", epoch_seconds(F.col("anchor_ts") + F.lit(hold)).alias("alarm_time")),
    }
    run_available(alarms.writeStream.outputMode("append").foreachBatch(batch_writer(outputs, run.output)), run.checkpoint)
    out = read_output(spark, run.output, "alarms")
    return out.select(
        "sensor_id", "anchor_seq", epoch_seconds("anchor_ts").alias("anchor_time"), "anchor_vc",
        epoch_seconds(F.col("anchor_ts") + F.lit(hold)).alias("alarm_time"),
    )


def reading_timers(spark: SparkSession, base_dir: str, run: StreamRun | None = None, after: int = 5) -> DataFrame:
    """Follow-up events ``after`` seconds past each reading, one per sensor and time.

    Every reading sets an event-time timer for its sensor; timers for the same
    time are one. A timer fires when the watermark passes it. A reading that arrives
    after that fires at once, and adds to the event it belongs to.
    """
    from eventide.streaming.stateful import follow_ups

    run = run or StreamRun(spark, "reading_timers")
    rec = run.record(base_dir, ["sensor_readings"])
    rows = _events(run.replay(rec, "sensor_readings"), "1 second", never_late=True).dropDuplicates(["seq", "event_time"])
    fired = rows.select("sensor_id", "ts", "event_time").groupBy("sensor_id").applyInPandasWithState(
        follow_ups(after), "sensor_id string, fire_ts long, readings long", "waiting string", "append", "EventTimeTimeout",
    )
    run_available(fired.writeStream.outputMode("append").foreachBatch(batch_writer({"fired": lambda b: b}, run.output)), run.checkpoint)
    out = read_output(spark, run.output, "fired").groupBy("sensor_id", "fire_ts").agg(F.sum("readings").alias("readings"))
    return out.select("sensor_id", epoch_seconds("fire_ts").alias("fire_time"), "readings")
