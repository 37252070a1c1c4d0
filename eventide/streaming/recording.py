"""Recorded event logs that streaming jobs replay in arrival order.

A recording is a folder per table of chunk files. Chunk ``i`` holds the rows
whose ``seq`` falls in the ``i``-th of equal ``seq`` ranges, the same ranges for
every table of the recording, so streams of several tables advance together one
chunk per micro-batch. A chunk is written as a fixed number of files per table
(more for bigger tables, padded with empty files), each by its own task, and a
stream takes that many files per micro-batch. Files get modification times in
chunk order, which is the order Spark's file source takes them in.

Each row carries ``max_ts_before``: the largest event time among rows of its
table delivered before it (smaller ``seq``). That is the watermark a row meets
when watermarks advance per record; Spark's own watermark only advances per
micro-batch, so jobs use this column to decide which rows were late on arrival
and leave Spark's watermark to close windows and drop state.

The last chunk holds one end-of-input row per table (``end_of_input = true``,
event time at the end of the time range) that moves every watermark past all
windows and deadlines; trailing empty chunks give Spark further micro-batches
to emit what that closed, one batch per stage of chained stateful operators
(a window result feeding a second aggregation or a ranking waits one batch
per stage). Jobs drop the marker right after their watermark.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.prefix import fixed_buckets
from eventide.session import local_path

# Event time of the end-of-input row: 9999-12-31 23:59:59 UTC in epoch seconds.
END_OF_TIME = 253402300799
# Empty micro-batches after the end-of-input row: enough for three chained stateful stages.
TRAILING_EMPTY_CHUNKS = 3
# Rows per recorded file; a chunk of a bigger table is split into more files.
ROWS_PER_FILE = 1_000_000
END = "end_of_input"
MAX_BEFORE = "max_ts_before"


@dataclass(frozen=True)
class Recording:
    folder: str
    chunks: int
    files_per_chunk: dict[str, int]

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"


def record(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    folder: str,
    chunks: int = 8,
    upto_chunk: int | None = None,
    ts_millis: frozenset[str] = frozenset(),
    stamped: bool = True,
) -> Recording:
    """Write ``tables`` (each with ``seq`` and ``ts``) as a recording under ``folder``.

    ``upto_chunk`` writes only chunks ``[0, upto_chunk)``, for a log delivered in
    installments; a later call with the same tables writes the rest, and the
    call that reaches the last chunk adds the end-of-input marker. Tables in
    ``ts_millis`` keep ``ts`` in milliseconds and get their marker in
    milliseconds. Without ``stamped``, rows don't carry the watermark they meet, for jobs that find it out themselves.
    """
    bounds = {name: t.agg(F.min("seq"), F.max("seq"), F.count(F.lit(1))).first() for name, t in tables.items()}
    lo = min(b[0] for b in bounds.values() if b[0] is not None)
    hi = max(b[1] for b in bounds.values() if b[1] is not None)
    width = max(1, -(-(hi - lo + 1) // chunks))
    stop = chunks if upto_chunk is None else upto_chunk
    files = {name: max(1, -(-b[2] // (chunks * ROWS_PER_FILE))) for name, b in bounds.items()}
    for name, df in tables.items():
        base = local_path(f"{folder}/{name}")
        in_chunk = F.pmod(F.col("seq") - F.lit(lo), F.lit(width))
        placed = df.withColumn("_chunk", fixed_buckets("seq", width, lo)).withColumn("_part", (in_chunk / F.lit(-(-width // files[name]))).cast("int"))
        written = next((chunk for chunk in range(stop) if not os.path.exists(_chunk_file(base, chunk, 0))), stop)
        if written < stop:
            due = F.col("_chunk").between(written, stop - 1)
            rows = _stamped(placed, due) if stamped and "ts" in df.columns else placed.where(due).withColumn(MAX_BEFORE, F.lit(None).cast("long"))
            _write_chunks(rows.withColumn(END, F.lit(False)), base, range(written, stop), files[name])
        if stop >= chunks:
            end_ts = END_OF_TIME * 1000 if name in ts_millis else END_OF_TIME
            _write_end(spark, df, base, chunks, hi + 1, end_ts, files[name])
    return Recording(folder, chunks, files)


def _stamped(placed: DataFrame, due: Column) -> DataFrame:
    """The rows that are ``due``, with the largest ``ts`` among rows of a smaller ``seq``.

    Each part of a chunk is a range of ``seq``. It is scanned where it is written, and gets the largest time of all
    earlier parts from a small table, so rows are shuffled once. Repeated deliveries of a ``seq`` get the same value.
    """
    place = ["_chunk", "_part"]
    earlier = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*place).agg(F.max("ts").alias("_latest")).select(*place, F.max("_latest").over(earlier).alias("_carry"))
    smaller = Window.partitionBy(*place).orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    scanned = placed.where(due).repartition(*place).withColumn(MAX_BEFORE, F.max("ts").over(smaller))
    return scanned.join(F.broadcast(parts), place).withColumn(MAX_BEFORE, F.greatest(MAX_BEFORE, "_carry")).drop("_carry")


def _chunk_file(base: str, chunk: int, part: int) -> str:
    return os.path.join(base, f"chunk-{chunk:06d}-{part:05d}.parquet")


def _place(path: str, chunk: int) -> None:
    os.utime(path, (chunk + 1, chunk + 1))


def _write_chunks(rows: DataFrame, base: str, chunks: range, files_per_chunk: int) -> None:
    """``files_per_chunk`` Parquet files per chunk, written by Spark and renamed into place.

    Each ``_part`` of a chunk is written by one task, so every task writes a
    bounded share of one chunk. A chunk with fewer files (a part with no rows)
    is padded with empty files, so that each micro-batch, taking
    ``files_per_chunk`` files, takes exactly one chunk.
    """
    staging = os.path.join(base, "_staging")
    rows.repartition("_chunk", "_part").drop("_part").write.mode("overwrite").partitionBy("_chunk").parquet(staging)
    schema = pq.read_schema(_chunk_file(base, 0, 0)) if chunks.start else _schema_from(staging)
    for chunk in chunks:
        part_dir = os.path.join(staging, f"_chunk={chunk}")
        written = sorted(f for f in os.listdir(part_dir) if f.endswith(".parquet")) if os.path.isdir(part_dir) else []
        if len(written) > files_per_chunk:
            raise RuntimeError(f"chunk {chunk} was written as {len(written)} files, more than {files_per_chunk}")
        for i in range(files_per_chunk):
            target = _chunk_file(base, chunk, i)
            if i < len(written):
                os.replace(os.path.join(part_dir, written[i]), target)
            else:
                pq.write_table(schema.empty_table(), target)
            _place(target, chunk)


def _schema_from(staging: str) -> pa.Schema:
    for root, _, files in os.walk(staging):
        for f in sorted(files):
            if f.endswith(".parquet"):
                return pq.read_schema(os.path.join(root, f))
    raise ValueError(f"nothing recorded under {staging}")


def _write_end(spark: SparkSession, df: DataFrame, base: str, chunks: int, seq: int, end_ts: int, files_per_chunk: int) -> None:
    """The end-of-input chunk (the marker row plus empty files) and the trailing empty chunks."""
    schema = pq.read_schema(_chunk_file(base, 0, 0))
    values = {f.name: None for f in schema}
    values.update({"seq": seq, END: True})
    if "ts" in values:
        values["ts"] = end_ts
    marker = pa.Table.from_pylist([values], schema=schema)
    for chunk in range(chunks, chunks + 1 + TRAILING_EMPTY_CHUNKS):
        for i in range(files_per_chunk):
            target = _chunk_file(base, chunk, i)
            pq.write_table(marker if (chunk == chunks and i == 0) else schema.empty_table(), target)
            _place(target, chunk)


def stream_schema(base: T.StructType) -> T.StructType:
    """Schema of a recorded table: the raw columns plus the recording's columns."""
    return T.StructType(list(base.fields) + [T.StructField(MAX_BEFORE, T.LongType()), T.StructField(END, T.BooleanType())])


def replay(spark: SparkSession, rec: Recording, table: str, base_schema: T.StructType, chunks_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame over one recorded table, ``chunks_per_batch`` chunks per micro-batch."""
    return (
        spark.readStream.schema(stream_schema(base_schema))
        .option("maxFilesPerTrigger", str(chunks_per_batch * rec.files_per_chunk[table]))
        .parquet(rec.path(table))
    )
