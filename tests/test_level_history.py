"""Level histories go on from one block of ranks to the next, without a copy of each reading for every place in them."""

from __future__ import annotations

from compare import assert_same_rows, duckdb_answer, spark_answer
from eventide.plans import sensors
from eventide.plans.catalog import reference_sql


def test_histories_cross_blocks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(sensors, "RANKS_PER_BLOCK", 7, raising=False)
    history = sensors.keyed_state_history(spark, small_dir)
    assert "Join" not in history._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(spark_answer(history), duckdb_answer(reference_sql("keyed_state_history"), small_dir))
