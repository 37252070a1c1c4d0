"""Rankings inside windows.

``row_number`` over the window followed by a filter on the rank is planned by
Spark with a ``WindowGroupLimit`` on both sides of the shuffle, so each map task
forwards at most ``n`` rows per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    partition: list[str],
    order: list[Column],
    n: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Rank rows per ``partition`` by ``order`` (1, 2, ... without gaps) and keep
    ranks up to ``n``; ``n=None`` keeps every row. ``order`` must break all ties.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        ranked = ranked.filter(F.col(rank_col) <= n)
    return ranked
