"""Water-level sensor jobs: windows, sessions, running state, lateness and alarms.

A reading is one row per distinct ``seq`` of ``sensor_readings``. Arrival order
is ``seq``; event order is ``(ts, seq)``. A sensor may carry a large share of
all readings, so every per-sensor scan is a bucketed running aggregate
(``eventide.operators.prefix``) rather than one sorted window per sensor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import epoch_seconds, floor_to
from eventide.operators.lateness import lateness_class, with_max_before
from eventide.operators.prefix import (
    bucket_by,
    running,
    running_count,
    running_first,
    running_last,
    running_max,
    running_min,
    running_sum,
)
from eventide.operators.windows import (
    count_windows,
    gap_sessions,
    session_aggregate,
    sliding_aggregate,
    tumbling_aggregate,
)
from eventide.sources.tables import once_per_seq, read_table

MICROS = 1_000_000
#: Levels of a sensor whose histories one task puts together.
RANKS_PER_BLOCK = 100_000


def readings_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per reading."""
    return once_per_seq(read_table(spark, base_dir, "sensor_readings"))


def _buckets(spark: SparkSession, base_dir: str, column: str) -> Column | None:
    """Scan buckets over ``column``, sized from the raw table (a cheap scan of one column)."""
    return bucket_by(read_table(spark, base_dir, "sensor_readings"), column)


def _window_stats(df: DataFrame) -> dict:
    return {"cnt": F.count(F.lit(1)), "vc_sum": F.sum("vc")}


# ---------------------------------------------------------------- windows

def sensor_tumbling_stats(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Readings and level sum per sensor in 5-second tumbling event-time windows."""
    r = readings_of(spark, base_dir)
    return tumbling_aggregate(r, ["sensor_id"], "ts", size, _window_stats(r)).select(
        "sensor_id", "window_start", "window_end", "cnt", F.col("vc_sum").cast("long")
    )


def sensor_sliding_stats(spark: SparkSession, base_dir: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Readings and level sum per sensor in 5-second windows starting every 2 seconds."""
    r = readings_of(spark, base_dir)
    return sliding_aggregate(r, ["sensor_id"], "ts", size, slide, _window_stats(r)).select(
        "sensor_id", "window_start", "window_end", "cnt", F.col("vc_sum").cast("long")
    )


def _ingest_micros(df: DataFrame) -> DataFrame:
    return df.withColumn("_ingest_us", F.unix_micros("ingest_ts"))


def _micro_bounds(start_us_col: str, size: int) -> list:
    return [
        F.timestamp_micros(F.col(start_us_col)).alias("window_start"),
        F.timestamp_micros(F.col(start_us_col) + F.lit(size * MICROS)).alias("window_end"),
    ]


def sensor_ingest_time_counts(spark: SparkSession, base_dir: str, size: int = 4) -> DataFrame:
    """Readings per sensor in 4-second tumbling windows of arrival (ingest) time."""
    r = _ingest_micros(readings_of(spark, base_dir))
    grouped = r.groupBy("sensor_id", floor_to("_ingest_us", size * MICROS).alias("_w")).agg(F.count(F.lit(1)).alias("cnt"))
    return grouped.select("sensor_id", *_micro_bounds("_w", size), "cnt")


def sensor_ingest_time_sliding(spark: SparkSession, base_dir: str, size: int = 5, slide: int = 3) -> DataFrame:
    """Readings per sensor in 5-second windows of ingest time starting every 3 seconds."""
    r = _ingest_micros(readings_of(spark, base_dir))
    counts = sliding_aggregate(
        r, ["sensor_id"], "_ingest_us", size * MICROS, slide * MICROS, {"cnt": F.count(F.lit(1))}, to_time=F.timestamp_micros
    )
    return counts.select("sensor_id", "window_start", "window_end", "cnt")


def sensor_sessions(spark: SparkSession, base_dir: str, gap: int = 3) -> DataFrame:
    """Bursts of readings per sensor: consecutive readings at most ``gap`` seconds apart."""
    aggs = {"_start": F.min("ts"), "_last": F.max("ts"), "cnt": F.count(F.lit(1)), "vc_sum": F.sum("vc")}
    readings = read_table(spark, base_dir, "sensor_readings").select("seq", "sensor_id", "ts", "vc")
    out = session_aggregate(readings, ["sensor_id"], "ts", gap, aggs, _buckets(spark, base_dir, "ts"))
    return out.select(
        "sensor_id",
        epoch_seconds("_start").alias("session_start"),
        epoch_seconds(F.col("_last") + F.lit(gap)).alias("session_end"),
        "cnt",
        F.col("vc_sum").cast("long"),
    )


def sensor_dynamic_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions whose gap is set per reading: a reading covers ``[ts, ts + vc)`` seconds."""
    r = readings_of(spark, base_dir).filter(F.col("vc") > 0)
    reach = F.col("ts") + F.col("vc").cast("long")
    s = gap_sessions(r, ["sensor_id"], "ts", reach, _buckets(spark, base_dir, "ts"))
    out = s.groupBy("sensor_id", "session_no").agg(
        F.min("ts").alias("_start"),
        F.max(reach).alias("_end"),
        F.count(F.lit(1)).alias("cnt"),
        F.sum("vc").alias("vc_sum"),
    )
    return out.select(
        "sensor_id",
        epoch_seconds("_start").alias("session_start"),
        epoch_seconds("_end").alias("session_end"),
        "cnt",
        F.col("vc_sum").cast("long"),
    )


def sensor_count_windows(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Level sum over every ``n`` consecutive readings of a sensor in arrival order; full groups only."""
    r = readings_of(spark, base_dir)
    grouped = count_windows(r, ["sensor_id"], ["seq"], n, _buckets(spark, base_dir, "seq")).groupBy("sensor_id", "group_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum("vc").alias("vc_sum"),
    )
    return grouped.filter(F.col("_n") == n).select("sensor_id", "group_no", "first_seq", "last_seq", F.col("vc_sum").cast("long"))


# ---------------------------------------------------------------- running state in arrival order

def _arrival_scan(r: DataFrame, specs: dict, bucket: Column | None) -> DataFrame:
    return running(r, ["sensor_id"], ["seq"], specs, bucket)


def rolling_level_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running level sum per sensor; ``ts`` stays that of the sensor's first reading."""
    r = readings_of(spark, base_dir)
    s = _arrival_scan(r, {"_first_ts": running_first("ts"), "vc_sum": running_sum(F.col("vc").cast("long"))}, _buckets(spark, base_dir, "seq"))
    return s.select("seq", "sensor_id", epoch_seconds("_first_ts").alias("ts"), "vc_sum")


def rolling_level_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum and minimum level per sensor."""
    r = readings_of(spark, base_dir)
    s = _arrival_scan(r, {"_first_ts": running_first("ts"), "vc_max": running_max("vc"), "vc_min": running_min("vc")}, _buckets(spark, base_dir, "seq"))
    return s.select("seq", "sensor_id", epoch_seconds("_first_ts").alias("ts"), "vc_max", "vc_min")


def rolling_max_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, the sensor's reading with the highest level so far; ties go to the newest."""
    r = readings_of(spark, base_dir)
    best = F.when(F.col("vc").isNotNull(), F.struct("vc", "seq", "ts"))
    s = _arrival_scan(r, {"_best": running_max(best)}, _buckets(spark, base_dir, "seq"))
    return s.select(
        "seq",
        "sensor_id",
        F.col("_best.seq").alias("max_seq"),
        epoch_seconds("_best.ts").alias("max_ts"),
        F.col("_best.vc").alias("max_vc"),
    )


def rolling_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field-wise running fold per sensor: the key, the latest arrival's time, the summed level."""
    r = readings_of(spark, base_dir)
    s = _arrival_scan(r, {"vc_sum": running_sum(F.col("vc").cast("long"))}, _buckets(spark, base_dir, "seq"))
    return s.select("seq", "sensor_id", epoch_seconds("ts").alias("ts"), "vc_sum")


def level_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading count per sensor as a retraction changelog (retract the old count, add the new)."""
    r = readings_of(spark, base_dir)
    s = _arrival_scan(r, {"n": running_count()}, _buckets(spark, base_dir, "seq"))
    changes = F.when(
        F.col("n") == 1, F.array(F.struct(F.lit(True).alias("is_add"), F.col("n").alias("cnt")))
    ).otherwise(
        F.array(
            F.struct(F.lit(False).alias("is_add"), (F.col("n") - 1).alias("cnt")),
            F.struct(F.lit(True).alias("is_add"), F.col("n").alias("cnt")),
        )
    )
    return s.select("seq", "sensor_id", F.inline(changes))


def keyed_state_history(spark: SparkSession, base_dir: str, history: int = 5) -> DataFrame:
    """Per reading: the previous level, the last ``history`` levels and how often this level was seen.

    Each reading is ranked by the levels so far. The history is a window over the last ``history`` ranks, cut into
    blocks of ranks. The last levels of a block are copied to the next one, so that no task needs a whole sensor.
    """
    r = readings_of(spark, base_dir).select("seq", "sensor_id", "vc")
    b = _buckets(spark, base_dir, "seq")
    s = _arrival_scan(r, {"_prev": running_last(F.struct("vc"), inclusive=False), "_rank": running_count("vc")}, b)
    s = running(s, ["sensor_id", "vc"], ["seq"], {"_same": running_count()}, b)
    block, next_block = (F.floor((F.col("_rank") + F.lit(n)) / F.lit(RANKS_PER_BLOCK)) for n in (0, history - 1))
    blocks = F.when(F.col("vc").isNotNull() & (next_block > block), F.array(block, next_block)).otherwise(F.array(block))
    dealt = s.select("*", block.alias("_own"), F.explode(blocks).alias("_block"))
    latest = Window.partitionBy("sensor_id", "_block").orderBy("_rank").rangeBetween(1 - history, 0)
    return dealt.withColumn("recent", F.collect_list("vc").over(latest)).where("_block = _own").select(
        "seq",
        "sensor_id",
        F.col("_prev.vc").alias("prev_vc"),
        "recent",
        F.when(F.col("vc").isNotNull(), F.col("_same")).alias("same_level_count"),
    )


# ---------------------------------------------------------------- running counts in event order

def reading_counts_over_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of each reading in its sensor's event order (ROWS frame)."""
    r = readings_of(spark, base_dir)
    s = running(r, ["sensor_id"], ["ts", "seq"], {"cnt": running_count()}, _buckets(spark, base_dir, "ts"))
    return s.select("seq", "sensor_id", epoch_seconds("ts").alias("ts"), "cnt")


def reading_counts_over_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of the sensor up to this reading's time; equal times share a count (RANGE frame)."""
    r = readings_of(spark, base_dir)
    per_time = r.groupBy("sensor_id", "ts").agg(F.count(F.lit(1)).alias("_n"))
    upto = running(per_time, ["sensor_id"], ["ts"], {"cnt": running_sum("_n")}, _buckets(spark, base_dir, "ts"))
    return r.join(upto.select("sensor_id", "ts", "cnt"), ["sensor_id", "ts"]).select(
        "seq", "sensor_id", epoch_seconds("ts").alias("ts"), "cnt"
    )


# ---------------------------------------------------------------- switches, routes

def control_switch_of(readings: DataFrame, control: DataFrame, on_value: str = "1") -> DataFrame:
    """Tag each reading by the latest control row delivered before it (an as-of join on ``seq``).

    Both inputs are put in one arrival order; the latest control value is a
    running ``last`` over that order, so neither side is broadcast whatever
    its size. A control row at the same ``seq`` as a reading does not count.
    """
    tagged = readings.select("seq", "sensor_id", F.lit(0).alias("_kind"), F.lit(None).cast("struct<value:string>").alias("_ctl")).unionByName(
        control.select("seq", F.lit(None).cast("string").alias("sensor_id"), F.lit(1).alias("_kind"), F.struct("value").alias("_ctl"))
    )
    s = running(tagged, [], ["seq", "_kind"], {"_latest": running_last("_ctl")}, bucket_by(tagged, "seq"))
    switch = F.when(F.col("_latest.value") == F.lit(on_value), F.lit(on_value)).otherwise(F.lit("other"))
    return s.filter(F.col("_kind") == 0).select("seq", "sensor_id", switch.alias("switch"))


def control_switch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading tagged '1' or 'other' by the latest switch value delivered before it."""
    readings = readings_of(spark, base_dir)
    control = read_table(spark, base_dir, "control_events")
    return control_switch_of(readings, control)


def routed_readings(readings: DataFrame) -> DataFrame:
    """Readings with ``route``: 'missing' for a NULL level, else 'even' or 'odd'."""
    route = (
        F.when(F.col("vc").isNull(), F.lit("missing"))
        .when(F.pmod(F.col("vc"), F.lit(2)) == 0, F.lit("even"))
        .otherwise(F.lit("odd"))
    )
    return readings.select("seq", "sensor_id", epoch_seconds("ts").alias("ts"), "vc", route.alias("route"))


# ---------------------------------------------------------------- lateness

def disorder_audit(spark: SparkSession, base_dir: str, delay: int = 3) -> DataFrame:
    """Per reading: the watermark in force at arrival and how far behind it the reading is."""
    r = readings_of(spark, base_dir)
    s = with_max_before(r, bucket=_buckets(spark, base_dir, "seq"))
    wm = F.col("max_before") - F.lit(delay)
    behind = F.when(F.col("max_before").isNull(), F.lit(0)).otherwise(F.greatest(F.col("max_before") - F.col("ts"), F.lit(0)))
    return s.select(
        "seq",
        "sensor_id",
        epoch_seconds("ts").alias("ts"),
        epoch_seconds(wm).alias("watermark"),
        behind.cast("long").alias("behind_s"),
        F.coalesce(F.col("ts") < wm, F.lit(False)).alias("late"),
    )


class LatenessOutputs(NamedTuple):
    emissions: DataFrame
    too_late: DataFrame


def too_late_output(classified: DataFrame, size: int, delay: int) -> DataFrame:
    """Readings of class ``too_late`` with their window (by its start ``_w``) and the watermark that they met."""
    return classified.filter(F.col("_class") == "too_late").select(
        "seq",
        "sensor_id",
        epoch_seconds("ts").alias("ts"),
        "vc",
        epoch_seconds("_w").alias("window_start"),
        epoch_seconds(F.col("_w") + F.lit(size)).alias("window_end"),
        epoch_seconds(F.col("max_before") - F.lit(delay)).alias("watermark"),
    )


def allowed_lateness_outputs(
    spark: SparkSession, base_dir: str, size: int = 5, delay: int = 3, lateness: int = 2
) -> LatenessOutputs:
    """Window sums with a watermark delay and allowed lateness, plus the too-late side output.

    A window's first emission totals its on-time readings; each accepted late
    reading, in arrival order, adds one emission with running totals. Windows
    are per sensor and a few seconds long, so the per-window ordering is small.
    """
    r = readings_of(spark, base_dir)
    s = with_max_before(r, bucket=_buckets(spark, base_dir, "seq")).withColumn("_w", floor_to("ts", size))
    s = s.withColumn("_class", lateness_class(F.col("_w") + F.lit(size), F.col("max_before"), delay, lateness))
    win = ["sensor_id", "_w"]

    on_time = s.filter(F.col("_class") == "on_time").groupBy(*win).agg(
        F.count(F.lit(1)).alias("_base_cnt"), F.sum(F.col("vc").cast("long")).alias("_base_sum")
    )
    late = s.filter(F.col("_class") == "late_accepted")
    w = Window.partitionBy(*win).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    late = late.select(
        *win,
        F.count(F.lit(1)).over(w).alias("_k"),
        F.sum(F.col("vc").cast("long")).over(w).alias("_late_sum"),
    ).join(on_time, win, "left")
    late_rows = late.select(
        *win,
        F.when(F.col("_base_cnt").isNull(), F.col("_k") - 1).otherwise(F.col("_k")).cast("int").alias("emission"),
        (F.coalesce(F.col("_base_cnt"), F.lit(0)) + F.col("_k")).alias("cnt"),
        F.when(F.col("_base_sum").isNull(), F.col("_late_sum"))
        .when(F.col("_late_sum").isNull(), F.col("_base_sum"))
        .otherwise(F.col("_base_sum") + F.col("_late_sum"))
        .alias("vc_sum"),
    )
    first_rows = on_time.select(*win, F.lit(0).alias("emission"), F.col("_base_cnt").alias("cnt"), F.col("_base_sum").alias("vc_sum"))
    emissions = first_rows.unionByName(late_rows).select(
        "sensor_id",
        epoch_seconds("_w").alias("window_start"),
        epoch_seconds(F.col("_w") + F.lit(size)).alias("window_end"),
        "emission",
        "cnt",
        "vc_sum",
    )
    return LatenessOutputs(emissions, too_late_output(s, size, delay))


def allowed_lateness_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-second window sums with 3 s delay and 2 s allowed lateness: the on-time result and each late update."""
    return allowed_lateness_outputs(spark, base_dir).emissions


def late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings too late even with the allowed lateness: the windowed job's side output."""
    return allowed_lateness_outputs(spark, base_dir).too_late


# ---------------------------------------------------------------- rising-level alarm

ALARM_SCHEMA = "sensor_id string, anchor_seq long, anchor_ts long, anchor_vc int"
_RUN_KEYS = ["sensor_id", "_run"]
_SEGMENT_KEYS = ["sensor_id", "_run", "_seg"]


def _complete_slices(batches, keys: list[str]):
    """Batches of a partition sorted by ``keys``, cut so that no group of equal
    ``keys`` is split, with the start index of every group.

    The last group of a batch is carried into the next one; it is one segment
    (or one run's summaries), so the carry stays bounded.
    """
    carry = None
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        starts = _group_starts(pdf, keys)
        if len(starts) > 1:
            yield pdf.iloc[: starts[-1]].reset_index(drop=True), starts[:-1]
        carry = pdf.iloc[starts[-1]:].reset_index(drop=True)
    if carry is not None and len(carry):
        yield carry, np.array([0])


def _group_starts(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    change = np.zeros(len(pdf), dtype=bool)
    change[0] = True
    for k in keys:
        v = pdf[k].to_numpy()
        change[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(change)


# Times inside a batch are packed with their segment number into one sortable
# key: segment << _SPAN_BITS | (ts - batch minimum), for spans up to ~1000 years.
_SPAN_BITS = 35


def _packed(ts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Packed keys of ``ts``, each row's segment number, and the time origin."""
    seg_no = np.zeros(len(ts), dtype="int64")
    seg_no[starts[1:]] = 1
    seg_no = np.cumsum(seg_no)
    origin = int(ts.min()) - 1
    return (seg_no << _SPAN_BITS) | (ts - origin), seg_no, origin


def _next_anchor(packed: np.ndarray, hold: int) -> np.ndarray:
    """For each reading taken as anchor, the index of the first reading of its
    segment past its deadline (the segment's end when there is none)."""
    return np.searchsorted(packed, packed + hold, side="right")


def _segment_exits(batches, hold: int):
    """Per segment, the pending deadline after it for every deadline it may be entered with.

    A segment starts at or after its time bucket, and the anchor pending when it
    is entered lies in an earlier bucket, so the entering deadline ``d`` is below
    ``m + hold`` (``m`` the segment's first time); every ``d < m`` acts like
    ``m - 1``. That leaves ``hold + 1`` entry values.
    """
    for pdf, starts in _complete_slices(batches, _SEGMENT_KEYS):
        ts = pdf["ts"].to_numpy(dtype="int64")
        n = len(ts)
        packed, seg_no, origin = _packed(ts, starts)
        ends = np.r_[starts[1:], n]
        nxt = _next_anchor(packed, hold).tolist()
        seg_end = ends[seg_no].tolist()
        exit_list = (ts + hold).tolist()
        for i in range(n - 1, -1, -1):
            if nxt[i] < seg_end[i]:
                exit_list[i] = exit_list[nxt[i]]
        exit_from = np.asarray(exit_list, dtype="int64")
        m = ts[starts]
        entries = m[:, None] - 1 + np.arange(hold + 1, dtype="int64")[None, :]
        keys = (np.arange(len(starts), dtype="int64")[:, None] << _SPAN_BITS) | (entries - origin)
        first = np.searchsorted(packed, keys, side="right")
        inside = first < ends[:, None]
        exits = np.where(inside, exit_from[np.minimum(first, n - 1)], entries)
        yield pd.DataFrame({
            "sensor_id": pdf["sensor_id"].to_numpy()[starts], "_run": pdf["_run"].to_numpy()[starts],
            "_seg": pdf["_seg"].to_numpy()[starts], "_m": m, "_exits": list(exits),
        })


def _resolve_entries(batches, hold: int):
    """Fold each run's segment summaries in time order into the deadline each segment is entered with."""
    for pdf, starts in _complete_slices(batches, _RUN_KEYS):
        m = pdf["_m"].to_numpy(dtype="int64")
        exits = np.stack(pdf["_exits"].to_numpy())
        n = len(m)
        entry = np.empty(n, dtype="int64")
        final = np.empty(n, dtype="int64")
        ends = np.r_[starts[1:], n]
        for lo, hi in zip(starts.tolist(), ends.tolist()):
            deadline = None
            for j in range(lo, hi):
                k = 0 if deadline is None else min(max(deadline - (m[j] - 1), 0), hold)
                entry[j] = m[j] - 1 + k
                deadline = int(exits[j, k])
            final[lo:hi] = deadline
        yield pd.DataFrame({
            "sensor_id": pdf["sensor_id"].to_numpy(), "_run": pdf["_run"].to_numpy(), "_seg": pdf["_seg"].to_numpy(),
            "_entry": entry, "_final": final,
        })


def _spread(values: np.ndarray, at: list[int], seg_no: np.ndarray) -> np.ndarray:
    """Each row gets the value set at the given row of its segment."""
    per_segment = np.zeros(int(seg_no[-1]) + 1 if len(seg_no) else 0, dtype="int64")
    per_segment[seg_no[at]] = values[at]
    return per_segment[seg_no]


def _walk_segments(batches, hold: int, whole_runs: bool = False):
    """Walk every segment from its resolved entry deadline and emit its alarming anchors.

    Every anchor alarms except a run's last one (deadline ``_final``) when the
    next fall comes at or before that deadline. With ``whole_runs`` every
    segment is a whole run: it is entered with no pending deadline and its own
    last anchor is the run's last.
    """
    for pdf, starts in _complete_slices(batches, _SEGMENT_KEYS):
        ts = pdf["ts"].to_numpy(dtype="int64")
        n = len(ts)
        packed, seg_no, origin = _packed(ts, starts)
        ends = np.r_[starts[1:], n]
        nxt = _next_anchor(packed, hold).tolist()
        if whole_runs:
            first = starts
        else:
            entry = pdf["_entry"].to_numpy(dtype="int64")[starts]
            keys = (np.arange(len(starts), dtype="int64") << _SPAN_BITS) | (entry - origin)
            first = np.searchsorted(packed, keys, side="right")
        fall = pdf["next_fall_ts"].to_numpy(dtype="float64", na_value=np.nan)
        picked = []
        last = []
        for i, end in zip(first.tolist(), ends.tolist()):
            while i < end:
                picked.append(i)
                i = nxt[i]
            if whole_runs and picked:
                last.append(picked[-1])
        picked = np.asarray(picked, dtype="int64")
        if whole_runs:
            final = _spread(ts + hold, last, seg_no)
        else:
            final = pdf["_final"].to_numpy(dtype="int64")
        if len(picked):
            last_of_run = ts[picked] + hold == final[picked]
            quiet = ~np.isnan(fall[picked]) & (fall[picked] <= final[picked])
            picked = picked[~(last_of_run & quiet)]
        out = pdf.iloc[picked]
        yield pd.DataFrame({
            "sensor_id": out["sensor_id"].to_numpy(),
            "anchor_seq": out["seq"].to_numpy(dtype="int64"),
            "anchor_ts": out["ts"].to_numpy(dtype="int64"),
            "anchor_vc": out["vc"].to_numpy(dtype="int32"),
        })


def level_alarms(readings: DataFrame, hold: int = 5, bucket: Column | None = None) -> DataFrame:
    """Alarm when a sensor's level has not fallen for ``hold`` seconds.

    Per sensor in event order, a strict fall starts a new run. Within a run the
    anchors are its first reading and then each first reading past the previous
    anchor's deadline; every anchor alarms except a run's last one when the next
    fall comes at or before its deadline. Falls and runs come from bucketed
    running aggregates. The deadline chain is sequential, so a run is cut into
    segments by time bucket and walked in parallel: each segment first states
    its outgoing deadline for every possible incoming one, a fold over each
    run's segment summaries fixes the real incoming deadlines, and each segment
    is then walked once. No task holds more than one bucket of one sensor, and
    Python sees sorted partitions, never one call per group.
    """
    r = readings.filter(F.col("vc").isNotNull())
    b = bucket if bucket is not None else bucket_by(r, "ts")
    s = running(r, ["sensor_id"], ["ts", "seq"], {"_prev_vc": running_last("vc", inclusive=False)}, b)
    s = s.withColumn("_start", F.when(F.col("_prev_vc").isNull() | (F.col("vc") < F.col("_prev_vc")), F.lit(1)))
    s = running(s, ["sensor_id"], ["ts", "seq"], {"_run": running_count("_start")}, b)
    starts = s.filter(F.col("_start") == 1).select(
        F.col("sensor_id").alias("_sid"), (F.col("_run") - 1).alias("_prev_run"), F.col("ts").alias("next_fall_ts")
    )
    runs = s.join(starts, (F.col("sensor_id") == F.col("_sid")) & (F.col("_run") == F.col("_prev_run")), "left")
    rows = runs.select(
        "sensor_id", "_run", "seq", "ts", "vc", "next_fall_ts",
        (b if b is not None else F.lit(0).cast("long")).alias("_seg"),
    )
    ordered = rows.repartition(*_SEGMENT_KEYS).sortWithinPartitions(*_SEGMENT_KEYS, "ts", "seq")
    if b is None:
        walked = ordered.mapInPandas(lambda it: _walk_segments(it, hold, whole_runs=True), ALARM_SCHEMA)
        return _alarm_columns(walked, hold)
    summaries = ordered.mapInPandas(
        lambda it: _segment_exits(it, hold), "sensor_id string, _run long, _seg long, _m long, _exits array<long>"
    )
    entries = summaries.repartition(*_RUN_KEYS).sortWithinPartitions(*_RUN_KEYS, "_seg").mapInPandas(
        lambda it: _resolve_entries(it, hold), "sensor_id string, _run long, _seg long, _entry long, _final long"
    )
    walked = (
        rows.join(entries, _SEGMENT_KEYS)
        .repartition(*_SEGMENT_KEYS)
        .sortWithinPartitions(*_SEGMENT_KEYS, "ts", "seq")
        .mapInPandas(lambda it: _walk_segments(it, hold), ALARM_SCHEMA)
    )
    return _alarm_columns(walked, hold)


def _alarm_columns(walked: DataFrame, hold: int) -> DataFrame:
    return walked.select(
        "sensor_id",
        "anchor_seq",
        epoch_seconds("anchor_ts").alias("anchor_time"),
        "anchor_vc",
        epoch_seconds(F.col("anchor_ts") + F.lit(hold)).alias("alarm_time"),
    )


class AlarmOutputs(NamedTuple):
    alarms: DataFrame
    alarm_times: DataFrame


def rising_level_alarm_outputs(spark: SparkSession, base_dir: str, hold: int = 5) -> AlarmOutputs:
    alarms = level_alarms(readings_of(spark, base_dir), hold, _buckets(spark, base_dir, "ts"))
    return AlarmOutputs(alarms, alarms.select("sensor_id", "alarm_time"))


def rising_level_alarm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms for levels that have not fallen for 5 seconds; alarm times are the second output."""
    return rising_level_alarm_outputs(spark, base_dir).alarms
