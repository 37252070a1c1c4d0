"""Stream jobs that are stopped halfway go on where they stopped, and runs of readings against a plain walk.

Messages and readings are made up for the tests, apart from the small tables.
"""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from eventide.streaming.jobs import StreamRun
from eventide.streaming.live import read_board, sensor_board
from eventide.streaming.processors import joined_runs
from eventide.streaming.stateful import BUCKETS, by_bucket


class Halfway(StreamRun):
    """A run whose input ends, without notice, in the middle."""

    def record(self, base_dir, tables, upto_chunk=None, **more):
        return super().record(base_dir, tables, upto_chunk=self.chunks // 2, **more)


def test_board_follows_messages(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    start = lambda: sensor_board(spark.readStream.text(str(inbox)), f"{tmp_path}/board", f"{tmp_path}/checkpoint")

    def deliver(name: str, *readings: tuple) -> None:
        lines = [json.dumps(dict(zip(("seq", "sensor_id", "ts", "vc"), r))) for r in readings]
        (inbox / f".{name}").write_text("\n".join(lines))
        (inbox / f".{name}").rename(inbox / name)

    def board() -> dict:
        return {r.sensor_id: (r.readings, int(r.last_time.timestamp()), r.last_vc, r.max_vc) for r in read_board(spark, f"{tmp_path}/board").collect()}

    deliver("a", (1, "s1", 100, 7), (2, 'odd\n"id" ', 100, None))
    query = start()
    query.processAllAvailable()
    assert board() == {"s1": (1, 100, 7, 7), 'odd\n"id" ': (1, 100, None, None)}
    deliver("b", (3, "s1", 90, 9), (1, "s1", 100, 7))  # one late, one repeated
    query.processAllAvailable()
    query.stop()
    assert board()["s1"] == (2, 100, 7, 9)
    deliver("c", (4, "s1", 101, None))
    query = start()
    query.processAllAvailable()
    query.stop()
    assert board()["s1"] == (3, 101, None, 9)


def test_keys_share_the_state_of_their_bucket(spark, tmp_path):
    def count(key, rows, kept, watermark):
        n = (kept[0] if kept else 0) + len(rows)
        return [(*key, n)], (n,), None

    def total(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{tmp_path}/out/batch={batch_id}")

    for part in range(2):  # the second one arrives when the keys have state
        spark.range(part, 6_000, 1, 1).selectExpr("nullif(id % 3000, 7) AS k", "id AS v").write.mode("append").parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema("k long, v long").option("maxFilesPerTrigger", "1").parquet(f"{tmp_path}/in")
    counts = by_bucket(stream, ["k"], ["v"], count, "k long, n long", timers=False)
    query = counts.writeStream.foreachBatch(total).option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= BUCKETS
    last = {r.k: r.n for r in spark.read.parquet(f"{tmp_path}/out").groupBy("k").agg({"n": "max"}).toDF("k", "n").collect()}
    assert last == {None if k == 7 else k: 4 - (k == 0) for k in range(3_000)}


def test_runs_join_like_sorted_readings():
    rng = random.Random(4)
    for _ in range(200):
        readings = [(rng.randrange(60), seq) for seq in range(rng.randint(1, 15))]
        expected, runs = [], np.empty((0, 3), dtype=np.int64)
        for ts, seq in sorted(readings):
            if expected and ts <= expected[-1][1] + 5:
                expected[-1][1:] = [ts, seq]
            else:
                expected.append([ts, ts, seq])
        rng.shuffle(readings)
        for part in (readings[:5], readings[5:]):
            runs = joined_runs(np.concatenate([runs, np.array([(t, t, s) for t, s in part], dtype=np.int64).reshape(-1, 3)]), 5)
        assert runs.tolist() == expected
