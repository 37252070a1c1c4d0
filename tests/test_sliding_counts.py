"""Counts of sliding windows: against a plain count, and without shuffling a row for each window. The events are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.operators.windows import counts_of_spans, leading_spans, sliding_counts
from eventide.plans.catalog import JOBS


@pytest.mark.parametrize(("size", "slide", "within"), [(60, 20, None), (60, 25, ["a"]), (50, 50, []), (7, 3, []), (10, 1, None)])
def test_equal_to_a_plain_count(spark, size, slide, within):
    rng = random.Random(size)
    rows = [(rng.choice(["x", "y", None]), rng.randrange(3), rng.choice([None, *range(-90, 200)])) for _ in range(300)]
    expected = Counter(
        (a, b, start) for a, b, ts in rows if ts is not None for start in range(-400, 400) if start % slide == 0 and start <= ts < start + size
    )
    counts = sliding_counts(spark.createDataFrame(rows, "a string, b long, ts long"), ["a", "b"], "ts", size, slide, within, 3)
    found = [((r.a, r.b, r._w), r.cnt) for r in counts.collect()]
    assert len(found) == len(expected) and dict(found) == expected


@pytest.mark.parametrize("name", ["item_views", "hot_urls", "category_hot_items", "channel_stats_windowed"])
def test_windows_are_not_shuffled_one_by_one(spark, small_dir, name):
    plan = JOBS[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    after_copying = plan[:plan.index("Generate explode(sequence(")]
    assert "Exchange" not in after_copying and "HashAggregate" not in after_copying


@pytest.mark.parametrize("gap", [False, True])
def test_only_keys_that_can_be_ranked_are_counted_per_window(spark, gap):
    """Views made up for the test: four popular keys, and many keys with one view. With a gap, some windows have only the latter."""
    rng = random.Random(5)
    spans = [(k, first, first + 540, 5 + k) for k in range(4) for first in range(0, 36000, 60) if not (gap and 12000 < first < 20000)]
    spans += [(100 + k, first, first + 540, 1) for k in range(3000) for first in [rng.randrange(600) * 60]]
    spans = spark.createDataFrame([*spans, (None, 6000, 6540, 400)], "k long, _first long, _last long, cnt long")
    left = leading_spans(spans, ["k"], 600, 60, 3)
    top = lambda rows: {tuple(r) for r in top_n(counts_of_spans(rows, ["k"], 600, 60), ["_w"], [F.desc("cnt"), F.col("k")], 3).select("_w", "rank", "k", "cnt").collect()}
    assert top(left) == top(spans)
    assert left.where("k >= 100").select("k").distinct().count() < (1500 if gap else 300)
