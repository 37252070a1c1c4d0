"""State per key that outlives its reports, for ``transformWithStateInPandas``.

Reports are sent when event time reaches them, and rows that arrive later correct or withdraw them. The rows given
to ``BucketSteps`` carry no event-time column, so Spark drops none of them as late. Keys share the state of a bucket, as in
``stateful``: a call of Python for every key, and one for each of its entries in the state, take longer than the work.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.operators.udx import frame_of
from eventide.streaming.stateful import Step, _tuples

DAY = 86400


class BucketSteps(StatefulProcessor):
    """Calls ``step`` for each key of a bucket that has new rows, or whose time has come."""

    def __init__(self, keys: list[str], columns: list[str], step: Step, report: str) -> None:
        self.keys, self.columns, self.step, self.report = keys, columns, step, T.StructType.fromDDL(report)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.kept = handle.getValueState("kept", "kept binary")

    def _call(self, arrived: dict[tuple, list[tuple]], watermark: int) -> Iterator[pd.DataFrame]:
        kept = pickle.loads(self.kept.get()[0]) if self.kept.exists() else {}
        for key, (_, timer) in kept.items():
            if timer is not None and timer <= watermark:
                arrived[key]  # called without rows, unless some came
        sent = []
        for key, rows in arrived.items():
            out, keep, timer = self.step(key, rows, kept.pop(key, (None, None))[0], watermark)
            sent += out
            if keep is not None:
                kept[key] = keep, timer
        self.kept.update((pickle.dumps(kept),))
        due = min((timer for _, timer in kept.values() if timer is not None), default=None)
        if due is not None:
            self.handle.registerTimer(due)
        if sent:
            yield frame_of(sent, self.report)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived = defaultdict(list)
        for pdf in rows:
            for of, row in zip(_tuples(pdf, self.keys), _tuples(pdf, self.columns)):
                arrived[of].append(row)
        yield from self._call(arrived, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._call(defaultdict(list), timerValues.getCurrentWatermarkInMs())


FAILURES = "start long, ip string, failures long, users long"


def failure_counts(size: int, keep_days: int) -> Step:
    """Failures, rows of (user_id,), and distinct users of one (hour start, ip), reported when the hour closes and at every later failure.

    ``keep_days`` after its hour the state is dropped.
    """

    def step(key, rows, kept, watermark):
        failures, users, reported = kept or (0, set(), False)
        end, dropped = (int(key[0]) + size) * 1000, (int(key[0]) + size + keep_days * DAY) * 1000
        new = [user for (user,) in rows if user is not None]
        failures += len(new)
        users.update(new)
        closed = end <= watermark
        out = [(*key, failures, len(users))] if closed and (rows or not reported) else []
        if not rows and dropped <= watermark:
            return out, None, None
        return out, (failures, users, closed), dropped if closed else end

    return step


def joined_runs(runs: np.ndarray, gap: int) -> np.ndarray:
    """Runs (first time, last time, seq of the last reading) with those at most ``gap`` apart made one."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    reach = np.maximum.accumulate(runs[:, 1])
    first = np.flatnonzero(np.append(True, runs[1:, 0] > reach[:-1] + gap))
    last = np.lexsort((runs[:, 2], runs[:, 1], np.cumsum(np.isin(np.arange(len(runs)), first))))[np.append(first[1:], len(runs)) - 1]
    return np.column_stack([runs[first, 0], runs[last, 1:]])


SILENCES = "sensor_id string, last_seq long, last_ts long, back_ts long, holds boolean"


def _around(days: dict[int, bytes], first: int, last: int) -> tuple[list[int], np.ndarray]:
    """The runs that start on the days of these times, on the nearest day before, and on the nearest after."""
    near = sorted(days)
    near = near[max(bisect_left(near, first // DAY) - 1, 0):bisect_right(near, last // DAY) + 1]
    runs = [np.frombuffer(days[day], dtype=np.int64) for day in near]
    return near, np.concatenate([*runs, np.empty(0, dtype=np.int64)]).reshape(-1, 3)


def _silences(runs: np.ndarray) -> dict[int, tuple[int, int | None]]:
    """By the seq of the reading before it: that reading's time, and that of the next reading."""
    return {seq: (end, back) for (_, end, seq), back in zip(runs.tolist(), [*runs[1:, 0].tolist(), None])}


def silence_watch(gap: int) -> Step:
    """Silences of one sensor: stretches of more than ``gap`` seconds after a reading, a row of (ts, seq).

    Kept are runs of readings without a silence, not the readings, by the day on which they start, and the
    ends of runs whose silence isn't due yet. A silence is reported ``gap`` seconds after its last reading. Later
    readings change its end, or withdraw it.
    """

    def step(key, rows, kept, watermark):
        days, waiting = kept or ({}, set())
        out = []
        if rows:
            new = np.array([(ts, ts, seq) for ts, seq in rows], dtype=np.int64)
            near, before = _around(days, int(new[:, 0].min()), int(new[:, 0].max()))
            after = joined_runs(np.concatenate([before, new]), gap)
            for day in near:
                del days[day]
            starts = after[:, 0] // DAY
            for day in np.unique(starts).tolist():
                days[day] = after[starts == day].tobytes()
            old, now = _silences(before), _silences(after)
            out += [(*key, seq, end, None, False) for seq, (end, _) in old.items() if seq not in now]
            for seq, (end, back) in now.items():
                if old.get(seq) != (end, back):
                    if (end + gap) * 1000 <= watermark:
                        out.append((*key, seq, end, back, True))
                    else:
                        waiting.add(end)
        due = {end for end in waiting if (end + gap) * 1000 <= watermark}
        if due:
            _, runs = _around(days, min(due), max(due))
            out += [(*key, seq, end, back, True) for seq, (end, back) in _silences(runs).items() if end in due]
            waiting -= due
        return out, (days, waiting), (min(waiting) + gap) * 1000 if waiting else None

    return step


RECEIPTS = "receipt_seq long, tx_id string, pay_channel string, receipt_ts long, order_id string, pay_seq long, pay_ts long, holds boolean"
WAITING, UNPAID, PAID = range(3)


def receipt_pairs(size: int, bound: int, keep_days: int) -> Step:
    """Receipts of one transaction and hour, with the pays at most ``bound`` seconds from them; rows are (seq, ts, is_pay, detail).

    Pairs are reported as they arise. A receipt without a pay is reported when the watermark has passed its time by
    ``bound``; a pay that comes later still withdraws that report. Rows given twice count once. The state is
    dropped ``keep_days`` after the hour.
    """

    def step(key, rows, kept, watermark):
        pays, receipts = kept or ({}, {})
        dropped = (int(key[1]) + size + keep_days * DAY) * 1000
        new_pays, new_receipts = {}, {}
        for seq, ts, is_pay, detail in rows:
            if is_pay and seq not in pays:
                new_pays[seq] = ts, detail
            elif not is_pay and seq not in receipts:
                new_receipts[seq] = ts, detail, WAITING
        pays |= new_pays
        receipts |= new_receipts
        out = []
        for seq, (ts, channel, status) in receipts.items():
            receipt = seq, key[0], channel, ts
            partners = pays if seq in new_receipts else new_pays
            pairs = [(*receipt, order, pay, at, True) for pay, (at, order) in partners.items() if abs(at - ts) <= bound]
            alone = *receipt, None, None, None
            if pairs:
                out += [*pairs, *([(*alone, False)] if status == UNPAID else [])]
                receipts[seq] = ts, channel, PAID
            elif status == WAITING and (ts + bound) * 1000 <= watermark:
                out.append((*alone, True))
                receipts[seq] = ts, channel, UNPAID
        if not rows and dropped <= watermark:
            return out, None, None
        return out, (pays, receipts), min([(ts + bound) * 1000 for ts, _, status in receipts.values() if status == WAITING], default=dropped)

    return step
