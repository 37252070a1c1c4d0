"""Declared schemas of the raw event tables and their readers.

Schemas are fixed, never inferred. ``seq`` is the arrival position on one clock
shared by all tables (except ``text_lines``, where it is the line number); rows
sharing a ``seq`` are the same delivery repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])

AD_CLICK_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.LongType()),
])

LOGIN_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.LongType()),
])

ORDER_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("ts", T.LongType()),
])

RECEIPT_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("ts", T.LongType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

MARKETING_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.LongType()),
])

CONTROL_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

RESPONSE_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("request_seq", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": USER_BEHAVIOR,
    "ad_click_log": AD_CLICK_LOG,
    "login_log": LOGIN_LOG,
    "order_log": ORDER_LOG,
    "receipt_log": RECEIPT_LOG,
    "sensor_readings": SENSOR_READINGS,
    "access_log": ACCESS_LOG,
    "marketing_events": MARKETING_EVENTS,
    "control_events": CONTROL_EVENTS,
    "text_lines": TEXT_LINES,
    "response_log": RESPONSE_LOG,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def once_per_seq(df: DataFrame) -> DataFrame:
    """One row per delivery: rows sharing ``seq`` are identical copies.

    Planned as a partial aggregate on ``seq`` before one shuffle on ``seq``;
    ``seq`` values are unique per delivery, so no task receives a hot key.
    """
    return df.dropDuplicates(["seq"])
