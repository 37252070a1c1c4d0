"""The bucketed running scan equals one plain window per key, whatever the bucket width."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_answer
from eventide.operators.prefix import (
    bucket_by,
    fixed_buckets,
    running,
    running_count,
    running_first,
    running_last,
    running_max,
    running_min,
    running_sum,
)


@pytest.fixture(scope="module")
def events(spark):
    # Made-up rows for the test: one hot key with most rows, NULL values, NULL keys and gaps in seq.
    rnd = random.Random(7)
    rows = []
    for seq in range(1, 3000):
        if rnd.random() < 0.3:
            continue
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        value = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        rows.append((seq, key, value))
    return spark.createDataFrame(rows, "seq long, k string, v long")


def specs():
    return {
        "sum_in": running_sum("v"),
        "sum_ex": running_sum("v", inclusive=False),
        "cnt_in": running_count(),
        "cnt_v_ex": running_count("v", inclusive=False),
        "max_in": running_max("v"),
        "min_ex": running_min("v", inclusive=False),
        "first_in": running_first("v"),
        "last_ex": running_last("v", inclusive=False),
    }


@pytest.mark.parametrize("keys", [["k"], []])
@pytest.mark.parametrize("width", [1, 17, 400, 100_000])
def test_buckets_match_single_window(spark, events, keys, width):
    plain = running(events, keys, ["seq"], specs(), None)
    bucketed = running(events, keys, ["seq"], specs(), fixed_buckets("seq", width, 1))
    assert_same_rows(spark_answer(bucketed.select(plain.columns)), spark_answer(plain))


def test_bucket_by_sizes_from_the_data(spark, events):
    assert bucket_by(events, "seq") is None
    b = bucket_by(events, "seq", rows_per_bucket=100)
    n_buckets = events.select(b.alias("b")).distinct().count()
    assert 15 <= n_buckets <= 25
    plain = running(events, ["k"], ["seq"], specs(), None)
    bucketed = running(events, ["k"], ["seq"], specs(), b)
    assert_same_rows(spark_answer(bucketed.select(plain.columns)), spark_answer(plain))


def test_empty_table_needs_no_buckets(spark, events):
    assert bucket_by(events.filter(F.lit(False)), "seq") is None
