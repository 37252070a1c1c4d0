"""Running aggregates in a fixed order, split into ordered buckets.

A running sum, count, max, min, first or last value per key (or over the whole
table) is a prefix scan. Done with one window per key, a key holding a third of
all rows would be sorted by a single task, and a scan over the whole table would
run in one partition. Here the order is cut into buckets (ranges of the first
order column): each (key, bucket) is scanned by its own task, one summary row
per (key, bucket) is reduced to a carry from all earlier buckets, and the carry
is joined back. The summary has one row per (key, bucket), so it is a small
fraction of the input; a task never holds more than one bucket of one key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket when the bucket width is derived from the data.
DEFAULT_ROWS_PER_BUCKET = 2_000_000

_BUCKET = "_scan_bucket"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``value`` over rows up to the current one.

    kind: ``sum``, ``count``, ``max``, ``min``, ``first`` (first non-NULL value)
    or ``last`` (latest non-NULL value). ``inclusive=False`` stops one row
    before the current row.
    """

    kind: str
    value: Column
    inclusive: bool = True


def running_sum(value: Column | str, inclusive: bool = True) -> Running:
    return Running("sum", _c(value), inclusive)


def running_count(value: Column | str | None = None, inclusive: bool = True) -> Running:
    """Running count of non-NULL ``value`` (of rows when ``value`` is None)."""
    return Running("count", F.lit(1) if value is None else _c(value), inclusive)


def running_max(value: Column | str, inclusive: bool = True) -> Running:
    return Running("max", _c(value), inclusive)


def running_min(value: Column | str, inclusive: bool = True) -> Running:
    return Running("min", _c(value), inclusive)


def running_first(value: Column | str, inclusive: bool = True) -> Running:
    return Running("first", _c(value), inclusive)


def running_last(value: Column | str, inclusive: bool = True) -> Running:
    return Running("last", _c(value), inclusive)


def _c(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


_LOCAL = {
    "sum": F.sum,
    "count": F.count,
    "max": F.max,
    "min": F.min,
    "first": lambda c: F.first(c, ignorenulls=True),
    "last": lambda c: F.last(c, ignorenulls=True),
}

_CARRY = {
    "sum": F.sum,
    "count": F.sum,
    "max": F.max,
    "min": F.min,
    "first": lambda c: F.first(c, ignorenulls=True),
    "last": lambda c: F.last(c, ignorenulls=True),
}


def _summary(kind: str, value: Column, order: list[str]) -> Column:
    if kind in ("sum", "count", "max", "min"):
        return _LOCAL[kind](value)
    keyed = F.when(value.isNotNull(), F.struct(*[F.col(o) for o in order], value.alias("v")))
    return (F.min(keyed) if kind == "first" else F.max(keyed)).getField("v")


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    if kind == "first":
        return F.coalesce(carry, local)
    return F.coalesce(local, carry)


def bucket_by(df: DataFrame, column: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Column | None:
    """Ordered buckets of equal width over ``column``, sized from its range and count.

    Runs one small aggregate (min, max, count) over that column only. Returns
    None when all rows fit in one bucket: a scan then needs no carry between
    buckets, and one window per key (or one for the table) holds at most
    ``rows_per_bucket`` rows.
    """
    lo, hi, n = df.agg(F.min(column), F.max(column), F.count(F.lit(1))).first()
    if not n or lo is None or n <= rows_per_bucket:
        return None
    n_buckets = math.ceil(n / rows_per_bucket)
    width = max(1, math.ceil((hi - lo + 1) / n_buckets))
    return fixed_buckets(column, width, lo)


def fixed_buckets(column: str, width: int, origin: int = 0) -> Column:
    """Ordered buckets of a given width: ``(column - origin) div width``."""
    shifted = F.col(column) - F.lit(origin)
    return ((shifted - F.pmod(shifted, F.lit(width))) / F.lit(width)).cast("long")


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    specs: dict[str, Running],
    bucket: Column | None = None,
) -> DataFrame:
    """Add one column per spec: the running aggregate per ``keys`` in ``order``.

    ``order`` must be a total order within a key (end it with ``seq``).
    ``bucket`` must not decrease along ``order`` (see ``bucket_by``). Without
    it each key (or, with no ``keys``, the whole table) is scanned by one
    window; pass None only where ``bucket_by`` found that the rows fit in one
    bucket.
    """
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
        for name, spec in specs.items():
            frame = w.rowsBetween(Window.unboundedPreceding, 0 if spec.inclusive else -1)
            df = df.withColumn(name, _LOCAL[spec.kind](spec.value).over(frame))
        return df

    names = list(specs)
    value_cols = {n: f"_scan_v_{i}" for i, n in enumerate(names)}
    base_cols = df.columns
    staged = df.select("*", bucket.alias(_BUCKET), *[specs[n].value.alias(value_cols[n]) for n in names])

    summary = staged.groupBy(*keys, _BUCKET).agg(
        *[_summary(specs[n].kind, F.col(value_cols[n]), order).alias(f"_scan_t_{i}") for i, n in enumerate(names)]
    )
    carry_w = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *[F.col(k).alias(f"_scan_k_{j}") for j, k in enumerate(keys)],
        F.col(_BUCKET).alias("_scan_kb"),
        *[_CARRY[specs[n].kind](F.col(f"_scan_t_{i}")).over(carry_w).alias(f"_scan_c_{i}") for i, n in enumerate(names)],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_scan_k_{j}")) for j, k in enumerate(keys)]
    cond.append(F.col(_BUCKET) == F.col("_scan_kb"))
    joined = staged.join(carry, cond, "inner")

    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    out = [F.col(c) for c in base_cols]
    for i, n in enumerate(names):
        spec = specs[n]
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if spec.inclusive else -1)
        local = _LOCAL[spec.kind](F.col(value_cols[n])).over(frame)
        out.append(_combine(spec.kind, F.col(f"_scan_c_{i}"), local).alias(n))
    return joined.select(*out)
