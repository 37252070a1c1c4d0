"""Sessions that cross the edges of parts, against a plain walk. The events are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.prefix import fixed_buckets
from eventide.operators.windows import session_aggregate
from eventide.plans.catalog import JOBS


@pytest.mark.parametrize("width", [None, 70])
def test_equal_to_a_plain_walk(spark, width):
    rng = random.Random(5)
    rows = [(seq, rng.choice(["x", "y", None]), rng.randrange(-300, 900)) for seq in range(500)]
    expected = []
    for key in ("x", "y", None):
        last = None
        for ts in sorted(ts for _, k, ts in rows if k == key):
            if last is None or ts > last + 2:
                expected.append([key, ts, ts, 0])
            expected[-1][2:] = [ts, expected[-1][3] + 1]
            last = ts
    events = spark.createDataFrame(rows + rows[::7], "seq long, k string, ts long")  # some are delivered twice
    aggs = {"first": F.min("ts"), "last": F.max("ts"), "n": F.count(F.lit(1))}
    found = session_aggregate(events, ["k"], "ts", 2, aggs, None if width is None else fixed_buckets("ts", width, -300)).collect()
    assert sorted(map(str, map(list, found))) == sorted(map(str, expected))


@pytest.mark.parametrize("name", ["user_sessions", "sensor_sessions"])
def test_events_are_not_shuffled_to_find_repeated_ones(spark, small_dir, name):
    assert "hashpartitioning(seq" not in JOBS[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
