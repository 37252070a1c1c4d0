"""A user-defined, partitioned source of typed records that can be replayed by offset.

Registered as the ``eventide_replay`` data source. It reads a Parquet table of
events in ``seq`` ranges: a batch read splits the table's ``seq`` range into
``partitions`` input partitions, and a stream read treats ``seq`` values as
offsets, so any recorded offset range can be read again with the same rows.
Each partition reads its range with an Arrow filter on ``seq`` (row-group
statistics skip what lies outside) and returns Arrow record batches.

Options: ``path`` (a Parquet file or folder), ``partitions`` (default 8),
``start_seq`` and ``end_seq`` (inclusive start, exclusive end; default the
whole table).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from eventide.session import local_path


@dataclass
class SeqRange(InputPartition):
    lo: int
    hi: int


def _seq_bounds(path: str) -> tuple[int, int] | None:
    """Smallest ``seq`` and one past the largest, from the row-group statistics of the files."""
    import pyarrow.dataset as ds

    lo = hi = None
    for fragment in ds.dataset(path, format="parquet").get_fragments():
        meta = fragment.metadata
        column = meta.schema.names.index("seq")
        for g in range(meta.num_row_groups):
            group = meta.row_group(g)
            stats = group.column(column).statistics
            if group.num_rows == 0 or stats is None or not stats.has_min_max:
                continue
            lo = stats.min if lo is None else min(lo, stats.min)
            hi = stats.max if hi is None else max(hi, stats.max)
    return None if lo is None else (lo, hi + 1)


def _split(lo: int, hi: int, parts: int) -> list[SeqRange]:
    parts = max(1, min(parts, hi - lo))
    step = -(-(hi - lo) // parts)
    return [SeqRange(a, min(a + step, hi)) for a in range(lo, hi, step)]


def _read_range(path: str, schema: StructType, part: SeqRange) -> Iterator:
    import pyarrow.dataset as ds

    dataset = ds.dataset(path, format="parquet")
    wanted = (ds.field("seq") >= part.lo) & (ds.field("seq") < part.hi)
    yield from dataset.to_batches(columns=schema.fieldNames(), filter=wanted)


class ReplayReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = local_path(options["path"])
        self.schema = schema
        self.parts = int(options.get("partitions", 8))
        self.start = options.get("start_seq")
        self.end = options.get("end_seq")

    def partitions(self) -> list[SeqRange]:
        bounds = _seq_bounds(self.path)
        if bounds is None:
            return [SeqRange(0, 0)]
        lo = int(self.start) if self.start is not None else bounds[0]
        hi = int(self.end) if self.end is not None else bounds[1]
        return _split(lo, hi, self.parts) if hi > lo else [SeqRange(lo, lo)]

    def read(self, partition: SeqRange) -> Iterator:
        return _read_range(self.path, self.schema, partition)


class ReplayStreamReader(DataSourceStreamReader):
    """Offsets are ``{"seq": next_seq}``; a micro-batch reads ``[start, end)``."""

    def __init__(self, options: dict, schema: StructType):
        self.path = local_path(options["path"])
        self.schema = schema
        self.parts = int(options.get("partitions", 8))

    def initialOffset(self) -> dict:
        bounds = _seq_bounds(self.path)
        return {"seq": bounds[0] if bounds else 0}

    def latestOffset(self) -> dict:
        bounds = _seq_bounds(self.path)
        return {"seq": bounds[1] if bounds else 0}

    def partitions(self, start: dict, end: dict) -> list[SeqRange]:
        lo, hi = int(start["seq"]), int(end["seq"])
        return _split(lo, hi, self.parts) if hi > lo else []

    def read(self, partition: SeqRange) -> Iterator:
        return _read_range(self.path, self.schema, partition)

    def commit(self, end: dict) -> None:
        pass


class ReplaySource(DataSource):
    """Partitioned, replayable reads of an event table by ``seq`` range."""

    @classmethod
    def name(cls) -> str:
        return "eventide_replay"

    def schema(self) -> str:
        raise ValueError("eventide_replay needs a declared schema: spark.read.format(...).schema(...)")

    def reader(self, schema: StructType) -> ReplayReader:
        return ReplayReader(self.options, schema)

    def streamReader(self, schema: StructType) -> ReplayStreamReader:
        return ReplayStreamReader(self.options, schema)


def register(spark: SparkSession) -> None:
    """Make ``format("eventide_replay")`` available in this session."""
    spark.dataSource.register(ReplaySource)
