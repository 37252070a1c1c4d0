"""Running streaming queries over a recording, and the sinks they write to.

Queries run with the ``availableNow`` trigger: every recorded chunk is
processed (one or more per micro-batch) and the query stops; a later run with
the same checkpoint resumes after the last committed batch. Outputs are
Parquet folders, written either by the exactly-once file sink (append mode) or
by ``foreachBatch`` writing each batch under its batch id, so a replayed batch
replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH = "batch_id"
PARTITIONS = "spark.sql.shuffle.partitions"


#: Partitions of a stream's state for each core. Every partition is opened and saved in every micro-batch, however few rows it gets.
STATE_PER_CORE = 2


def start_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query over everything available, with its state in no more partitions than the cluster's cores keep busy.

    A query that goes on from its checkpoint keeps the number it began with.
    """
    spark = SparkSession.getActiveSession()
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(before), STATE_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(PARTITIONS, before)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a query over everything available, then stop; raise if it failed."""
    query = start_available(writer, checkpoint)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def batch_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]], folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing several outputs of each micro-batch.

    Each output is ``folder/<name>/batch_id=<n>``, replaced when a batch is
    replayed after a failure. The batch is persisted while its outputs are
    written so that it is computed once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, select in outputs.items():
                select(batch).write.mode("overwrite").parquet(f"{folder}/{name}/{BATCH}={batch_id}")
        finally:
            batch.unpersist()

    return write


def read_output(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    """All batches of one output written by ``batch_writer`` (with their ``batch_id``)."""
    reader = spark.read.option("basePath", f"{folder}/{name}")
    if schema:
        reader = reader.schema(schema + f", {BATCH} long")
    return reader.parquet(f"{folder}/{name}")


def latest_per_key(changes: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last change per key, by ``order`` (e.g. batch id, then a version)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return changes.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
