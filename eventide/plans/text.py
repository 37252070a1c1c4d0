"""Word counts over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import space_tokens
from eventide.sources.tables import read_table


def word_counts(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Occurrences of each space-separated word, case-sensitive; tabs stay inside words."""
    words = lines.select(F.explode(space_tokens("line", keep_empty)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of each space-separated word over all text lines."""
    return word_counts(read_table(spark, base_dir, "text_lines"))
