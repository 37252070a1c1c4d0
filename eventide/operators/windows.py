"""Event-time windows: tumbling, sliding (via panes), sessions and count windows.

Times are whole epoch seconds (``long``); windows are epoch aligned and hold
``start <= t < end``. Window bounds come out as UTC timestamps.

Sliding windows are computed on panes: a pane is ``gcd(size, slide)`` long and
lies wholly inside every window that touches it. Counting per pane first and
then fanning each pane's partial result out to its ``size / slide`` windows does
the fan-out on pre-aggregated rows instead of raw events (for 10 min / 5 s
windows that is 120 copies per pane group, not per event).

Plain counts need no copies at all: ``sliding_counts`` walks the times at which a
key's count changes and writes each window once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import ceil_to, epoch_seconds, floor_to
from eventide.operators.prefix import Running, running, running_count, running_max


def pane_length(size: int, slide: int) -> int:
    return math.gcd(size, slide)


def tumbling_start(ts: Column | str, size: int) -> Column:
    """Start (epoch seconds) of the tumbling window holding ``ts``."""
    return floor_to(ts, size)


def window_starts_of_pane(pane_start: Column, size: int, slide: int) -> Column:
    """Array of the starts of all sliding windows that contain a whole pane."""
    pane = pane_length(size, slide)
    first = ceil_to(pane_start + F.lit(pane - size), slide)
    last = floor_to(pane_start, slide)
    return F.sequence(first, last, F.lit(slide).cast("long"))


def window_bounds(start: Column, size: int, to_time: Callable[[Column], Column] = epoch_seconds) -> list[Column]:
    """``window_start`` and ``window_end`` timestamps of a window starting at ``start``.

    ``to_time`` turns the time unit of ``start`` and ``size`` into a timestamp
    (epoch seconds by default).
    """
    return [
        to_time(start).alias("window_start"),
        to_time(start + F.lit(size)).alias("window_end"),
    ]


def sliding_aggregate_by_start(
    df: DataFrame,
    keys: list[str],
    ts: str,
    size: int,
    slide: int,
    pane_aggs: dict[str, Column],
    merge: dict[str, str] | None = None,
    start_col: str = "_w",
) -> DataFrame:
    """Aggregate ``df`` per key and sliding window, through panes; windows are
    named by their start (``start_col``, in the unit of ``ts``).

    ``pane_aggs`` are aggregate expressions evaluated per (key, pane); ``merge``
    says how the pane results of one window are combined (``sum`` by default,
    or ``max`` / ``min``). Pane results are combined before and after a shuffle
    by window and key, so a busy window is spread over many tasks. A top-n
    ranking that follows forwards only n rows per window and task.
    """
    merge = merge or {}
    pane = pane_length(size, slide)
    panes = df.groupBy(*keys, floor_to(ts, pane).alias("_pane")).agg(
        *[expr.alias(name) for name, expr in pane_aggs.items()]
    )
    fanned = panes.select(
        *keys, F.explode(window_starts_of_pane(F.col("_pane"), size, slide)).alias(start_col), *pane_aggs
    )
    return fanned.groupBy(start_col, *keys).agg(
        *[getattr(F, merge.get(name, "sum"))(name).alias(name) for name in pane_aggs]
    )


def sliding_aggregate(
    df: DataFrame,
    keys: list[str],
    ts: str,
    size: int,
    slide: int,
    pane_aggs: dict[str, Column],
    merge: dict[str, str] | None = None,
    to_time: Callable[[Column], Column] = epoch_seconds,
) -> DataFrame:
    """Aggregate ``df`` per key and sliding window, through panes.

    Returns keys, ``window_start``, ``window_end`` and one column per
    aggregate, only for windows holding rows.
    """
    merged = sliding_aggregate_by_start(df, keys, ts, size, slide, pane_aggs, merge)
    return merged.select(*keys, *window_bounds(F.col("_w"), size, to_time), *pane_aggs)


#: Counts of windows that one task ranks, about.
RANKED_PER_TASK = 2_000_000


def ranking_tasks(events: int, size: int, slide: int) -> int:
    """How many tasks rank the windows of so many events, so that each sorts its share in memory."""
    return max(1, math.ceil(events * math.ceil(size / slide) / RANKED_PER_TASK))


def counts_of_spans(
    spans: DataFrame, keys: list[str], size: int, slide: int, within: list[str] | None = None, tasks: int | None = None
) -> DataFrame:
    """Counts per key and window start, from spans of windows: ``cnt`` events in every window from ``_first`` to ``_last``.

    A key's count only changes where a span begins or ends. So each span is shuffled once or twice, not once for
    each of its windows, and a running sum over the changes gives the count of every window up to the next change.
    Time is cut into stretches as long as a window, so that no task walks all of a key's time. Returns the keys,
    ``_stretch``, ``_w`` (the start) and ``cnt``.

    ``within``: those of the keys that windows are ranked by. All counts of a window and these keys then come from one
    task, and a ranking by ``_stretch``, ``_w`` and these keys needs no further shuffle. ``tasks`` sets their number.
    """
    step = F.lit(slide).cast("long")
    stretch = math.ceil(size / slide) * slide
    touched = F.sequence(floor_to("_first", stretch), floor_to("_last", stretch), F.lit(stretch).cast("long"))
    cut = spans.where("_first <= _last").select(*keys, "_first", "_last", "cnt", F.explode(touched).alias("_stretch"))
    together = [*(keys if within is None else within), "_stretch"]
    dealt = cut.repartition(tasks, *together) if tasks else cut.repartition(*together)
    begins = F.struct(F.greatest("_first", "_stretch").alias("_at"), F.col("cnt").alias("_change"))
    ends = F.struct(F.least(F.col("_last") + step, F.col("_stretch") + F.lit(stretch)).alias("_at"), (-F.col("cnt")).alias("_change"))
    changes = dealt.select(*keys, "_stretch", F.explode(F.array(begins, ends)).alias("_c")).select(*keys, "_stretch", "_c.*")
    in_time = Window.partitionBy("_stretch", *keys).orderBy("_at")
    so_far = F.sum("_change").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    held = changes.select(*keys, "_stretch", "_at", so_far.alias("cnt"), F.lead("_at").over(in_time).alias("_next"))
    # Of changes at the same time, only the last one has a later change next to it, and its sum holds them all.
    held = held.where((F.col("_next") > F.col("_at")) & (F.col("cnt") > 0))
    return held.select(*keys, "_stretch", F.explode(F.sequence("_at", F.col("_next") - step, step)).alias("_w"), "cnt")


#: So many of the keys with most events give a lower bound for the counts that are ranked.
WELL_KNOWN = 100


def leading_spans(spans: DataFrame, keys: list[str], size: int, slide: int, n: int) -> DataFrame:
    """The spans of keys that can be among the ``n`` highest of some window, ties included; see ``counts_of_spans``.

    Most keys never come near a ranking, and need no count for each window. Time is cut into stretches. The counts of
    well-known keys tell how high the ``n``-th count of each window is at least. A key with fewer events than that in a whole
    stretch is left out of it. Where a window has fewer than ``n`` well-known keys, all keys stay.
    """
    step, stretch = F.lit(slide).cast("long"), math.ceil(size / slide) * slide
    touched = F.sequence(floor_to("_first", stretch), floor_to("_last", stretch), F.lit(stretch).cast("long"))
    cut = spans.where("_first <= _last").select(*keys, "_first", "_last", "cnt", F.explode(touched).alias("_part"))
    ends = F.least("_last", F.col("_part") + F.lit(stretch) - step)
    cut = cut.select(*keys, F.greatest("_first", "_part").alias("_first"), ends.alias("_last"), "cnt", "_part")
    same_key = lambda other: [F.col(k).eqNullSafe(F.col(f"{other}{i}")) for i, k in enumerate(keys)]
    named = lambda other: [F.col(k).alias(f"{other}{i}") for i, k in enumerate(keys)]

    known = spans.groupBy(*keys).agg(F.sum("cnt").alias("_all")).orderBy(F.desc("_all")).limit(WELL_KNOWN).select(*named("_known"))
    counts = counts_of_spans(cut.join(F.broadcast(known), same_key("_known"), "left_semi"), keys, size, slide)
    by_count = Window.partitionBy("_stretch", "_w").orderBy(F.desc("cnt"), *keys)
    nth = counts.withColumn("_rank", F.row_number().over(by_count)).where(F.col("_rank") == n)
    least = nth.groupBy(F.col("_stretch").alias("_part")).agg(F.min("cnt").alias("_least"), F.count(F.lit(1)).alias("_windows"))

    in_part = cut.groupBy("_part", *keys).agg(F.sum("cnt").alias("_most"))
    bounds = F.when(F.col("_windows") == F.lit(stretch // slide), F.col("_least"))
    leading = in_part.join(F.broadcast(least), "_part", "left").where(F.col("_most") >= F.coalesce(bounds, F.lit(0)))
    leading = leading.select(F.col("_part").alias("_in"), *named("_leading"))
    return cut.join(leading, [F.col("_part") == F.col("_in"), *same_key("_leading")], "left_semi").select(*spans.columns)


def sliding_counts(
    df: DataFrame, keys: list[str], ts: str, size: int, slide: int, within: list[str] | None = None, tasks: int | None = None
) -> DataFrame:
    """Rows per key and sliding window, for windows that hold rows; see ``counts_of_spans`` for the columns."""
    pane = pane_length(size, slide)
    panes = df.where(F.col(ts).isNotNull()).groupBy(*keys, floor_to(ts, pane).alias("_pane")).agg(F.count(F.lit(1)).alias("cnt"))
    first = ceil_to(F.col("_pane") + F.lit(pane - size), slide)
    spans = panes.select(*keys, first.alias("_first"), floor_to("_pane", slide).alias("_last"), "cnt")
    return counts_of_spans(spans, keys, size, slide, within, tasks)


def tumbling_aggregate(
    df: DataFrame, keys: list[str], ts: str, size: int, aggs: dict[str, Column]
) -> DataFrame:
    """Aggregate per key and tumbling window of ``size`` seconds."""
    grouped = df.groupBy(*keys, tumbling_start(ts, size).alias("_w")).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return grouped.select(*keys, *window_bounds(F.col("_w"), size), *aggs)


def gap_sessions(
    df: DataFrame,
    keys: list[str],
    ts: str,
    reach: Column,
    bucket: Column | None = None,
    order_tiebreak: str = "seq",
) -> DataFrame:
    """Number sessions per key: a row starts a new session when its ``ts`` lies
    beyond the reach of every earlier row (in ``ts`` order).

    ``reach`` is the time up to which a row keeps its session open: ``ts + gap``
    for a fixed gap, ``ts + own_gap`` for per-row gaps. A row joins when
    ``ts <= max(reach of earlier rows)``. Adds ``session_no`` (1, 2, ...).
    """
    with_reach = df.withColumn("_reach", reach)
    scanned = running(
        with_reach,
        keys,
        [ts, order_tiebreak],
        {"_reach_before": running_max("_reach", inclusive=False)},
        bucket,
    )
    flagged = scanned.withColumn(
        "_starts",
        F.when(F.col("_reach_before").isNull() | (F.col(ts) > F.col("_reach_before")), F.lit(1)),
    )
    numbered = running(flagged, keys, [ts, order_tiebreak], {"session_no": running_count("_starts")}, bucket)
    return numbered.drop("_reach_before", "_starts")


#: Time is cut into parts of so many gaps. Only sessions at the edge of a part may go on in the next one.
GAPS_PER_PART = 48


def session_aggregate(df: DataFrame, keys: list[str], ts: str, gap: int, aggs: dict[str, Column], bucket: Column | None = None) -> DataFrame:
    """Aggregate ``df`` per key and session, which ends where the next row is more than ``gap`` later. Rows that repeat a ``seq`` count once.

    Sessions are found in each part of a key's time, and aggregated there unless they reach an edge of the part.
    Only the rows of those that do are shuffled again, for ``gap_sessions``. Returns the keys and the aggregates.
    """
    width = GAPS_PER_PART * gap
    part = [*keys, "_part"]
    in_time = Window.partitionBy(*part).orderBy(ts, "seq")
    so_far, whole_part = in_time.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy(*part)
    rows = df.withColumn("_part", floor_to(ts, width)).withColumn("_before", F.lag(F.struct("seq", F.col(ts).alias("ts"))).over(in_time))
    rows = rows.where(F.col("_before").isNull() | (F.col("_before.seq") != F.col("seq")))
    starts = F.col("_before").isNull() | (F.col(ts) > F.col("_before.ts") + F.lit(gap))
    rows = rows.withColumn("_session", F.max(F.when(starts, F.col(ts))).over(so_far))
    rows = rows.withColumn("_last", F.max(F.struct("_session", F.col(ts).alias("ts"))).over(whole_part))
    goes_on = (F.col("_session") == F.col("_last._session")) & (F.col("_last.ts") + F.lit(gap) >= F.col("_part") + F.lit(width))
    at_edge = (F.col("_session") < F.col("_part") + F.lit(gap)) | goes_on
    named = [expr.alias(name) for name, expr in aggs.items()]
    inside = rows.where(~at_edge).groupBy(*part, "_session").agg(*named)
    across = gap_sessions(rows.where(at_edge).select(*df.columns), keys, ts, F.col(ts) + F.lit(gap), bucket).groupBy(*keys, "session_no").agg(*named)
    return inside.select(*keys, *aggs).unionByName(across.select(*keys, *aggs))


def count_windows(
    df: DataFrame, keys: list[str], order: list[str], n: int, bucket: Column | None = None
) -> DataFrame:
    """Number rows per key in ``order`` and put every ``n`` consecutive rows in one group.

    Adds ``position`` (1, 2, ...) and ``group_no`` (1 for rows 1..n, ...).
    """
    numbered = running(df, keys, order, {"position": Running("count", F.lit(1))}, bucket)
    return numbered.withColumn("group_no", F.floor((F.col("position") - 1) / F.lit(n)).cast("long") + 1)
