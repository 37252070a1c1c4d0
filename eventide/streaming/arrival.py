"""Streams in which the order of arrival decides: switch values that steer later rows, and lateness.

What a row needs to know of earlier batches is one row that each batch leaves for the next: the
switch in force, or the latest time so far. Within a batch, rows are put in order by a running scan.
So the answers don't depend on how the input is cut into batches, and every key sees the same past.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_seconds, floor_to
from eventide.operators.lateness import lateness_class, with_max_before
from eventide.plans.sensors import control_switch_of, too_late_output
from eventide.streaming.jobs import StreamRun
from eventide.streaming.live import once
from eventide.streaming.recording import END
from eventide.streaming.runner import BATCH, read_output, run_available

CARRIED = "carried"
Step = Callable[[DataFrame, DataFrame], dict[str, DataFrame]]


def carrying_writer(step: Step, carried_schema: str, folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function whose batches leave something for the next one.

    ``step`` gets a batch and what the one before it left (no rows for the first), and returns named outputs.
    The one named ``carried`` is for the next batch. A batch that is run again after a failure reads the
    same rows and replaces what it wrote.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = f"{folder}/{CARRIED}/{BATCH}={batch_id - 1}"
        carried = spark.read.schema(carried_schema).parquet(before) if batch_id else spark.createDataFrame([], carried_schema)
        batch.persist()
        try:
            for name, rows in step(batch, carried).items():
                rows.write.mode("overwrite").parquet(f"{folder}/{name}/{BATCH}={batch_id}")
        finally:
            batch.unpersist()

    return write


# ---------------------------------------------------------------- switch values

def tagged_readings(batch: DataFrame, carried: DataFrame) -> dict[str, DataFrame]:
    """Readings of a batch with the switch in force, and the last control row for the next batch."""
    control = batch.where("is_control").select("seq", "value").unionByName(carried)
    last = control.agg(F.max(F.struct("seq", "value")).alias("last")).where("last IS NOT NULL")
    return {"tags": control_switch_of(batch.where("NOT is_control"), control), CARRIED: last.select("last.*")}


def control_switch_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Each reading tagged '1' or 'other' by the switch value in force when it arrives, with both tables read as streams."""
    run = run or StreamRun(spark, "control_switch_stream")
    recorded = run.record(base_dir, ["sensor_readings", "control_events"], stamped=False)
    readings, control = (run.replay(recorded, table).where(~F.col(END)) for table in ("sensor_readings", "control_events"))
    both = once(readings).select("seq", "sensor_id", F.lit(None).cast("string").alias("value"), F.lit(False).alias("is_control")).unionByName(
        control.select("seq", F.lit(None).cast("string").alias("sensor_id"), "value", F.lit(True).alias("is_control"))
    )
    run_available(both.writeStream.foreachBatch(carrying_writer(tagged_readings, "seq long, value string", run.output)), run.checkpoint)
    return read_output(spark, run.output, "tags", "seq long, sensor_id string, switch string").drop(BATCH)


# ---------------------------------------------------------------- lateness

def sums_and_late_readings(size: int, delay: int, lateness: int) -> Step:
    """Level sums per sensor and window, and the readings that came too late for theirs.

    The output ``sums`` holds what each batch adds to a window; ``level_sums`` adds it up.
    """

    def step(batch: DataFrame, carried: DataFrame) -> dict[str, DataFrame]:
        latest = carried.agg(F.max("ts")).first()[0]
        met = F.greatest("max_before", F.lit(latest).cast("long"))
        rows = with_max_before(batch).withColumn("max_before", met).withColumn("_w", floor_to("ts", size))
        rows = rows.withColumn("_class", lateness_class(F.col("_w") + F.lit(size), F.col("max_before"), delay, lateness))
        sums = rows.where("_class <> 'too_late'").groupBy("sensor_id", "_w").agg(F.count("*").alias("cnt"), F.sum(F.col("vc").cast("long")).alias("vc_sum"))
        return {
            "sums": sums,
            "late": too_late_output(rows, size, delay),
            CARRIED: batch.select("ts").unionByName(carried).agg(F.max("ts").alias("ts")),
        }

    return step


def level_sums(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Readings and level sum per sensor and window, as far as the stream that writes to ``folder`` has come."""
    added = read_output(spark, folder, "sums", "sensor_id string, _w long, cnt long, vc_sum long")
    sums = added.groupBy("sensor_id", "_w").agg(F.sum("cnt").alias("cnt"), F.sum("vc_sum").alias("vc_sum"))
    return sums.select("sensor_id", epoch_seconds("_w").alias("window_start"), epoch_seconds(F.col("_w") + F.lit(size)).alias("window_end"), "cnt", "vc_sum")


def late_readings_stream(spark: SparkSession, base_dir: str, run: StreamRun | None = None, size: int = 5, delay: int = 3, lateness: int = 2) -> DataFrame:
    """Readings too late for their 5-second window: the second output of a stream that sums levels per sensor and window."""
    run = run or StreamRun(spark, "late_readings_stream")
    readings = run.replay(run.record(base_dir, ["sensor_readings"], stamped=False), "sensor_readings").where(~F.col(END))
    rows = once(readings).select("seq", "sensor_id", "ts", "vc")
    run_available(rows.writeStream.foreachBatch(carrying_writer(sums_and_late_readings(size, delay, lateness), "ts long", run.output)), run.checkpoint)
    schema = "seq long, sensor_id string, ts timestamp, vc int, window_start timestamp, window_end timestamp, watermark timestamp"
    return read_output(spark, run.output, "late", schema).drop(BATCH)
