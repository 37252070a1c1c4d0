"""Fitting numpy models on a bounded sample, in a task of their own."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")


def sampled(rows: DataFrame, key: str, most: int, label: str) -> DataFrame:
    """About ``most`` rows of each ``label``, or all if there are fewer; the same for the same rows.

    The labels must be few: their numbers of rows go through the driver.
    """
    rows = rows.dropna(subset=[key, label])
    counts = rows.groupBy(label).count()
    chosen = F.pmod(F.xxhash64(key, F.lit("sample")), F.col("count")) < most
    return rows.join(F.broadcast(counts), label).where(chosen).drop("count")


def fitted(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """``fit`` applied to all rows of a small table by one task. Only the model reaches the driver."""
    sample = sample.repartition(1)
    empty = sample.limit(0).toArrow()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, empty.schema)
        order = [(name, "ascending") for name in table.schema.names]  # rows arrive in any order
        yield pa.record_batch({"model": pa.array([pickle.dumps(fit(table.sort_by(order)))])})

    row = sample.mapInArrow(run, "model binary").first()
    return pickle.loads(row.model) if row else fit(empty)
