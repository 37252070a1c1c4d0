"""Delimited text files without headers, read with declared types, and tables loaded from them by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quotes in a field are doubled, and spaces belong to the text.
_FORMAT = {
    "header": "false", "lineSep": "\n", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, separator: str = ",") -> DataFrame:
    """Records of the files in ``path`` with the fields of ``schema``, in order.

    An empty field is NULL, and ``""`` is empty text. Fields may hold separators, quotes and line breaks if they are quoted. A record that doesn't fit
    the schema, such as text in a number's field, fails the query. Since a record may span lines, a
    file is read by one task: deliver many files of moderate size.
    """
    # The reader gives empty fields its null value, which must differ from empty text.
    options = {**_FORMAT, "sep": separator, "mode": "FAILFAST", "multiLine": "true", "nullValue": "\0", "emptyValue": ""}
    return spark.read.options(**options).schema(schema).csv(path)


def write_delimited(rows: DataFrame, path: str, separator: str = ",") -> None:
    """Write ``rows`` as files that ``read_delimited`` reads back unchanged."""
    rows.write.options(**_FORMAT, sep=separator, nullValue="", emptyValue='""').csv(path)


def replace_days(rows: DataFrame, path: str, day: str = "day") -> DataFrame:
    """Write ``rows`` into the Parquet table at ``path``, which has a folder for each ``day``; returns the table.

    Days that occur in ``rows`` are replaced and all others stay, so loading the same rows again changes nothing.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
