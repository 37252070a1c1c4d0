"""Recorded logs: the largest time before each row, and installments that are written once. The rows are made up for the test."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from eventide.streaming import recording


def test_installments_are_written_once_with_the_time_before_each_row(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(recording, "ROWS_PER_FILE", 20)
    rng = random.Random(3)
    rows = [(seq, rng.randrange(1000)) for seq in range(1, 400) if rng.random() < 0.7]
    expected, latest = {}, None
    for seq, ts in rows:
        expected[seq] = latest
        latest = ts if latest is None else max(latest, ts)
    log = spark.createDataFrame(rows + rows[::9], "seq long, ts long")  # some are delivered twice
    recording.record(spark, {"log": log}, str(tmp_path), 4, upto_chunk=2)
    recording.record(spark, {"log": log}, str(tmp_path), 4)
    written = sorted(name for name in os.listdir(tmp_path / "log" / "_staging") if name.startswith("_chunk"))
    assert written == ["_chunk=2", "_chunk=3"]
    found = spark.read.parquet(f"{tmp_path}/log/chunk-*.parquet").where(~F.col(recording.END)).collect()
    assert len(found) == len(rows + rows[::9])
    assert {r.seq: r[recording.MAX_BEFORE] for r in found} == expected
