"""State functions for ``applyInPandasWithState``.

Most jobs have far more keys than rows for each, and a call of Python for every key takes longer than its work.
So keys share the state of a bucket, and ``by_bucket`` calls a small function per key on plain tuples. Each such
``step(key, rows, kept, watermark)`` gets the rows that arrived for its key and what it kept before (None at first). It
returns the rows to send, what to keep (None for nothing), and the time in ms at which to call it again without rows,
or None. Functions that must see rows in event order keep them and release those at or below the watermark: no
later row that the job keeps can be older than that.
"""

from __future__ import annotations

import json
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.udx import frame_of

#: Keys are dealt to so many buckets. A stream that is started again needs the same number.
BUCKETS = 256

Step = Callable[[tuple, list[tuple], tuple | None, int], tuple[list[tuple], tuple | None, int | None]]


def _rows(batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [b for b in batches if len(b)]
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()


def _tuples(pdf: pd.DataFrame, columns: list[str]) -> Iterator[tuple]:
    """Rows as tuples of Python values, with None for missing ones."""
    return zip(*((c if not c.isna().any() else c.astype(object).where(c.notna(), None)).tolist() for c in (pdf[name] for name in columns)))


def by_bucket(rows: DataFrame, keys: list[str], columns: list[str], step: Step, schema: str, timers: bool = True) -> DataFrame:
    """What ``step`` sends for each key of a stream. ``columns`` are handed to it; an ``event_time`` column drives the timers."""
    sent_schema = T.StructType.fromDDL(schema)

    def run(bucket, batches, state):
        kept = pickle.loads(state.get[0]) if state.exists else {}
        watermark = state.getCurrentWatermarkMs() if timers else 0
        arrived = defaultdict(list)
        for pdf in batches:
            for key, row in zip(_tuples(pdf, keys), _tuples(pdf, columns)):
                arrived[key].append(row)
        for key, (_, timer) in kept.items():
            if timer is not None and timer < watermark:
                arrived[key]  # called without rows, unless some came
        sent = []
        for key, new in arrived.items():
            out, keep, timer = step(key, new, kept.pop(key, (None, None))[0], watermark)
            sent += out
            if keep is not None:
                kept[key] = keep, timer
        state.update((pickle.dumps(kept),))
        due = min((timer for _, timer in kept.values() if timer is not None), default=None)
        if due is not None:
            state.setTimeoutTimestamp(max(due, watermark + 1))
        if sent:
            yield frame_of(sent, sent_schema)

    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).alias("_bucket")
    timed = ["event_time"] if timers else []
    dealt = rows.select(bucket, *dict.fromkeys([*keys, *columns, *timed]))
    return dealt.groupBy("_bucket").applyInPandasWithState(run, schema, "kept binary", "append", "EventTimeTimeout" if timers else "NoTimeout")


def cap_counter(cap: int, keep_days: int) -> Step:
    """Number a (user, ad, day)'s clicks, rows of (seq,), in arrival order: 1..cap pass, cap + 1 warns, the rest drop.

    The counter is dropped when the watermark is ``keep_days`` past the end of its day.
    """

    def step(key, rows, kept, watermark):
        if not rows:
            return [], None, None
        start = kept[0] if kept else 0
        numbered = enumerate(sorted(rows), start + 1)
        out = [(seq, *key, n, "pass" if n <= cap else "warn" if n == cap + 1 else "drop") for n, (seq,) in numbered]
        return out, (start + len(rows),), (int(key[2]) + 86400 * (1 + keep_days)) * 1000

    return step


def _order_status(create_ts, pay_ts, due: bool, timeout: int) -> str | None:
    if pay_ts is None:
        return "unpaid" if due else None
    if create_ts is None:
        return "pay_without_create"
    delay = pay_ts - create_ts
    if delay < 0:
        return "paid_before_create"
    return "paid" if delay <= timeout else "paid_late"


def order_tracker(timeout: int = 900) -> Step:
    """Keep an order's first create and first pay of rows (event_type, ts); report at the deadline and on every change."""

    def step(key, rows, kept, watermark):
        create_ts, pay_ts, reported, version = kept or (None, None, None, 0)
        create_ts = min((ts for kind, ts in [*rows, ("create", create_ts)] if kind == "create" and ts is not None), default=None)
        pay_ts = min((ts for kind, ts in [*rows, ("pay", pay_ts)] if kind == "pay" and ts is not None), default=None)
        due = create_ts is not None and (create_ts + timeout) * 1000 < watermark
        status = _order_status(create_ts, pay_ts, due, timeout)
        out = []
        if status is not None and (status, create_ts, pay_ts) != reported:
            version, reported = version + 1, (status, create_ts, pay_ts)
            out = [(*key, status, create_ts, pay_ts, version)]
        waiting = status is None and create_ts is not None
        return out, (create_ts, pay_ts, reported, version), (create_ts + timeout) * 1000 if waiting else None

    return step


def one_waiting_row() -> Step:
    """At most one waiting row (seq, side, ts, order_id, pay_channel) per transaction id; a row of the other side matches and clears it."""

    def step(key, rows, waiting, watermark):
        out = []
        for row in sorted(rows, key=lambda r: r[0]):
            if waiting is not None and waiting[1] != row[1]:
                pay, receipt = (waiting, row) if waiting[1] == "pay" else (row, waiting)
                out.append((*key, pay[3], pay[0], receipt[0], pay[2], receipt[2], receipt[4]))
                waiting = None
            else:
                waiting = row
        return out, waiting, None

    return step


def create_then_pay(within: int = 900) -> Step:
    """Match each create with the first later pay under ``within`` seconds, else time it out.

    Kept rows (ts, seq, event_type) of an order arrive in event order (nothing older than the
    latest time is kept), so rows are handled as they come, sorted by
    ``(ts, seq)`` inside a call. A pending create times out once the
    watermark is past its deadline: no later row can be in time.
    """

    def step(key, rows, pending, watermark):
        pending, out = list(pending or ()), []
        for ts, seq, kind in sorted(rows, key=lambda r: r[:2]):
            if kind == "create":
                pending.append((seq, ts))
            elif kind == "pay":
                for c_seq, c_ts in pending:
                    paid = ts - c_ts < within
                    out.append((c_seq, *key, "matched" if paid else "timeout", c_ts, seq if paid else None, ts if paid else None))
                pending = []
        over = lambda c_ts: (c_ts + within) * 1000 < watermark
        out += [(c_seq, *key, "timeout", c_ts, None, None) for c_seq, c_ts in pending if over(c_ts)]
        keep = tuple(c for c in pending if not over(c[1]))
        return out, keep or None, min(((c_ts + within) * 1000 for _, c_ts in keep), default=None)

    return step


def follow_ups(after: int):
    """Timers ``after`` seconds past each row; those that the watermark has passed fire with the number of rows that set them."""

    def fn(key, batches, state):
        (sensor_id,) = key
        waiting = {int(t): n for t, n in json.loads(state.get[0]).items()} if state.exists else {}
        rows = _rows(batches)
        if not rows.empty:
            for ts, n in rows["ts"].value_counts().items():
                waiting[int(ts) + after] = waiting.get(int(ts) + after, 0) + int(n)
        wm = state.getCurrentWatermarkMs()
        due = sorted(t for t in waiting if t * 1000 <= wm)
        out = pd.DataFrame({"sensor_id": sensor_id, "fire_ts": due, "readings": [waiting.pop(t) for t in due]})
        if waiting:
            state.update((json.dumps(waiting),))
            state.setTimeoutTimestamp(max(min(waiting) * 1000, wm + 1))
        else:
            state.remove()
        if len(out):
            yield out

    return fn


def _released(waiting: tuple, rows: list[tuple], watermark: int) -> tuple[list[tuple], tuple]:
    """Of rows that begin with (ts, seq): those that the watermark has reached, in event order, and the others."""
    rows = sorted([*waiting, *rows], key=lambda r: r[:2])
    ready = [r for r in rows if r[0] * 1000 <= watermark]
    return ready, tuple(rows[len(ready):])


def failure_pairs_in_order(within: int = 2) -> Step:
    """Login-failure alerts over a user's rows (ts, seq, event_type) released in event order.

    A success ends a run of failures, and so does a gap over ``within``
    seconds between consecutive failures; inside a run failures pair up
    1st-2nd, 3rd-4th, ...
    """

    def step(key, rows, kept, watermark):
        waiting, prev_type, prev_ts, first = kept or ((), None, None, None)
        ready, rest = _released(waiting, rows, watermark)
        out = []
        for ts, seq, kind in ready:
            if kind != "fail":
                first = None
            elif prev_type == "fail" and ts - prev_ts <= within and first is not None:
                out.append((*key, first[0], seq, first[1], ts))
                first = None
            else:
                first = seq, ts
            prev_type, prev_ts = kind, ts
        return out, (rest, prev_type, prev_ts, first), rest[0][0] * 1000 if rest else None

    return step


def level_alarm_in_order(hold: int = 5) -> Step:
    """Rising-level alarms over a sensor's readings (ts, seq, vc) released in event order.

    An anchor is the first reading, a strict fall, or the first reading after
    a deadline; it alarms at ``anchor + hold`` unless a fall comes at or
    before then. The deadline is an event-time timer.
    """

    def step(key, rows, kept, watermark):
        waiting, prev_vc, anchor = kept or ((), None, None)
        ready, rest = _released(waiting, rows, watermark)
        out = []
        alarm = lambda: out.append((*key, anchor[1], anchor[0], anchor[2]))
        for reading in ready:
            ts, _, vc = reading
            if anchor is None:
                anchor = reading
            elif ts > anchor[0] + hold:
                alarm()
                anchor = reading
            elif prev_vc is not None and vc < prev_vc:
                anchor = reading
            prev_vc = vc
        if anchor is not None and (anchor[0] + hold) * 1000 <= watermark:
            alarm()
            anchor = None
        timers = [r[0] * 1000 for r in rest[:1]] + ([(anchor[0] + hold) * 1000] if anchor else [])
        return out, (rest, prev_vc, anchor), min(timers, default=None)

    return step
