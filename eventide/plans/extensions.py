"""Jobs built on the user extension points: row functions, window functions,
incremental aggregates and the replayable source."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import epoch_seconds, floor_to
from eventide.operators.udx import (
    filter_by,
    flat_map,
    incremental_aggregate,
    map_column,
    process_windows,
    with_partition_resources,
)
from eventide.plans.sensors import readings_of
from eventide.sources import replay
from eventide.sources.tables import SENSOR_READINGS, table_path

# ---------------------------------------------------------------- incremental aggregate

AVG_ACC = T.StructType([T.StructField("_w", T.LongType()), T.StructField("n", T.LongType()), T.StructField("total", T.LongType())])
AVG_OUT = T.StructType([T.StructField("n", T.LongType()), T.StructField("vc_avg", T.DoubleType())])


def _present(levels: np.ndarray) -> np.ndarray:
    """The levels that aren't missing."""
    return levels[~np.isnan(levels)]


def _avg_zero() -> dict:
    return {"n": 0, "total": 0}


def _avg_add(acc: dict, rows: dict[str, np.ndarray]) -> dict:
    levels = _present(rows["vc"])
    return {"n": acc["n"] + len(levels), "total": acc["total"] + int(levels.sum())}


def _avg_merge(a: dict, b: dict) -> dict:
    return {"n": a["n"] + int(b["n"]), "total": a["total"] + int(b["total"])}


def _avg_finish(acc: dict) -> dict:
    return {"n": acc["n"], "vc_avg": acc["total"] / acc["n"] if acc["n"] else None}


def window_average_aggregate(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Average level per sensor and 5-second tumbling window through an incremental
    aggregate (count and sum of non-NULL levels) whose partial results are merged by adding."""
    r = readings_of(spark, base_dir).withColumn("_w", floor_to("ts", size))
    acc_schema = T.StructType(AVG_ACC.fields[1:])
    out = incremental_aggregate(
        r.select("sensor_id", "_w", "vc"), ["sensor_id", "_w"], _avg_zero, _avg_add, _avg_merge, _avg_finish, acc_schema, AVG_OUT, arrays=True
    )
    return out.select(
        "sensor_id",
        epoch_seconds("_w").alias("window_start"),
        epoch_seconds(F.col("_w") + F.lit(size)).alias("window_end"),
        "n",
        "vc_avg",
    )


# ---------------------------------------------------------------- window process function

WINDOW_SUMMARY = (
    "sensor_id string, window_start timestamp, window_end timestamp, readings long, "
    "first_seq long, last_seq long, level_range int, rising boolean"
)


def _summarise_window(key: tuple, start: pd.Timestamp, end: pd.Timestamp, rows: dict[str, np.ndarray]) -> list[tuple]:
    """Sees one sensor's window: its bounds and all its readings, here put in arrival order."""
    seq = rows["seq"]
    levels = _present(rows["vc"][np.argsort(seq)])
    level_range = int(levels.max() - levels.min()) if len(levels) else None
    rising = bool((levels[1:] >= levels[:-1]).all()) if len(levels) else None
    return [(key[0], start, end, len(seq), int(seq.min()), int(seq.max()), level_range, rising)]


def window_process_function(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """User code per sensor and 5-second window: reading count, first and last
    arrival, level range and whether levels only rose, computed from all the
    window's readings."""
    return process_windows(readings_of(spark, base_dir), ["sensor_id"], "ts", size, _summarise_window, WINDOW_SUMMARY, arrays=True)


# ---------------------------------------------------------------- row functions and partition hooks

def _square(vc: pd.Series) -> pd.Series:
    return vc.astype("Int64") * vc.astype("Int64")


def _is_even(vc: pd.Series) -> pd.Series:
    return (vc % 2 == 0).fillna(False)


def _site(sensor_id: pd.Series) -> pd.Series:
    return sensor_id.str.slice(0, 10)


def _square_and_shift(pdf: pd.DataFrame) -> pd.DataFrame:
    squared = pdf.assign(kind="square", value=pdf["vc"].astype("int64") ** 2)
    shifted = pdf.assign(kind="minus_ten", value=pdf["vc"].astype("int64") - 10)
    return pd.concat([squared, shifted])[["seq", "sensor_id", "site", "kind", "value"]]


def row_function_hooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """User map, filter, key and flat-map functions plus a per-task set-up over readings.

    Levels are squared (map), odd and missing levels dropped (filter), sensors
    keyed by their site prefix (key function), every reading expanded into its
    square and its level minus ten (flat map), and each task stamps the rows
    with the number of rows it has handled (a resource opened once per task).
    """
    r = readings_of(spark, base_dir).select("seq", "sensor_id", "vc")
    r = map_column(r, "vc_squared", _square, T.LongType(), "vc")
    r = filter_by(r, _is_even, "vc")
    r = map_column(r, "site", _site, T.StringType(), "sensor_id")
    expanded = flat_map(r, _square_and_shift, "seq long, sensor_id string, site string, kind string, value long")

    def open_counter() -> dict:
        return {"rows": 0}

    def stamp(counter: dict, pdf: pd.DataFrame) -> pd.DataFrame:
        counter["rows"] += len(pdf)
        return pdf.assign(task_rows=counter["rows"])

    return with_partition_resources(
        expanded, open_counter, stamp, lambda counter: None,
        "seq long, sensor_id string, site string, kind string, value long, task_rows long",
    )


# ---------------------------------------------------------------- replayable source

def replayable_custom_source(spark: SparkSession, base_dir: str, partitions: int = 8) -> DataFrame:
    """Sensor readings through the user-defined ``eventide_replay`` source, split by ``seq`` range."""
    replay.register(spark)
    return (
        spark.read.format("eventide_replay")
        .schema(SENSOR_READINGS)
        .option("path", table_path(base_dir, "sensor_readings"))
        .option("partitions", str(partitions))
        .load()
    )
