"""Extension points for user code: row functions, per-partition hooks, window functions
and incremental aggregates.

The built-in jobs use column expressions; these are for logic a user brings as
Python. All of them move data in Arrow batches (pandas UDFs, ``mapInPandas``); none works row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import epoch_seconds, floor_to

#: Accumulators that a task holds at once.
KEYS_AT_ONCE = 100_000


def scalar_udf(fn: Callable[..., pd.Series], return_type: T.DataType | str) -> Callable[..., Column]:
    """A vectorised user function of one or more columns (map, predicate or key function)."""
    return F.pandas_udf(fn, returnType=return_type)


def map_column(df: DataFrame, out: str, fn: Callable[..., pd.Series], return_type: T.DataType | str, *cols: str) -> DataFrame:
    """Add ``out = fn(*cols)``: one value per row."""
    return df.withColumn(out, scalar_udf(fn, return_type)(*[F.col(c) for c in cols]))


def filter_by(df: DataFrame, predicate: Callable[..., pd.Series], *cols: str) -> DataFrame:
    """Keep rows where the user predicate is true."""
    return df.filter(scalar_udf(predicate, T.BooleanType())(*[F.col(c) for c in cols]))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Zero or more output rows per input row; ``fn`` gets a batch of rows with all their fields."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def with_partition_resources(
    df: DataFrame,
    open_fn: Callable[[], Any],
    fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
    close_fn: Callable[[Any], None],
    schema: T.StructType | str,
) -> DataFrame:
    """Run ``fn`` over every batch of a partition with a resource opened once per task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_fn()
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            close_fn(resource)

    return df.mapInPandas(run, schema)


def frame_of(rows: list[tuple], schema: T.StructType) -> pd.DataFrame:
    """Rows as a frame whose whole numbers stay exact beside missing ones, which pandas would make floats."""
    columns = zip(*rows) if rows else [()] * len(schema.fields)
    return pd.DataFrame({f.name: pd.Series(c, dtype="Int64" if isinstance(f.dataType, T.IntegralType) else None) for f, c in zip(schema.fields, columns)})


def _in_runs(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with equal ``keys`` next to each other in one partition; ``_first`` marks where they begin.

    The number of partitions is given, as Spark would else size them by bytes, and user code takes longer than its bytes tell.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run = Window.partitionBy(*keys).orderBy(*keys)
    return df.repartition(parts, *keys).withColumn("_first", F.row_number().over(run) == 1)


def _whole_runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[int]]]:
    """Frames of whole runs that ``_first`` begins, with the edges of these runs; a batch's last run may go on in the next one."""
    open_run: list[pd.DataFrame] = []
    for pdf in batches:
        starts = np.flatnonzero(pdf["_first"].to_numpy())
        if len(starts):
            before = pd.concat([*open_run, pdf.iloc[:starts[-1]]])
            yield before, [*np.flatnonzero(before.pop("_first").to_numpy()).tolist(), len(before)]
            open_run, pdf = [], pdf.iloc[starts[-1]:]
        open_run.append(pdf)
    if open_run:
        last = pd.concat(open_run).drop(columns="_first")
        yield last, [0, len(last)]


def _parts(pdf: pd.DataFrame, edges: list[int], arrays: bool) -> Iterator[pd.DataFrame | dict[str, np.ndarray]]:
    """The rows between each two ``edges``, as frames or as dicts of arrays."""
    columns = {c: pdf[c].to_numpy() for c in pdf.columns} if arrays else {}
    for a, b in zip(edges, edges[1:]):
        yield {c: values[a:b] for c, values in columns.items()} if arrays else pdf.iloc[a:b]


def incremental_aggregate(
    df: DataFrame,
    keys: list[str],
    zero: Callable[[], dict],
    add: Callable[[dict, pd.DataFrame], dict],
    merge: Callable[[dict, dict], dict],
    finish: Callable[[dict], dict],
    acc_schema: T.StructType,
    out_schema: T.StructType,
    arrays: bool = False,
) -> DataFrame:
    """A user aggregate with a real merge: partial accumulators per task, merged per key.

    ``add`` folds a batch of one key's rows into an accumulator (a dict of the
    ``acc_schema`` fields); tasks emit the accumulators of the keys they saw, at
    most ``KEYS_AT_ONCE`` at a time, so only accumulators are shuffled. ``merge`` combines two accumulators and
    ``finish`` turns the merged one into the output fields. A correct ``merge``
    makes the result independent of how rows are split across tasks. With ``arrays``, ``add`` gets
    the rows as a dict of numpy arrays, which takes far less time where keys have few rows.
    """
    key_fields = [df.schema[k] for k in keys]
    acc_names = [f.name for f in acc_schema.fields]
    partial_schema = T.StructType(key_fields + list(acc_schema.fields))
    result_schema = T.StructType(key_fields + list(out_schema.fields))

    def frame(accs: Iterable[tuple[tuple, dict]], schema: T.StructType) -> pd.DataFrame:
        return pd.DataFrame([dict(zip(keys, key)) | acc for key, acc in accs], columns=schema.names)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, dict] = {}
        for pdf in batches:
            group = pdf.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
            order = np.argsort(group, kind="stable")
            pdf, edges = pdf.iloc[order], np.flatnonzero(np.diff(group[order], prepend=-1, append=-1)).tolist()
            for key, rows in zip(pdf[keys].iloc[edges[:-1]].itertuples(index=False, name=None), _parts(pdf, edges, arrays)):
                accs[key] = add(accs[key] if key in accs else zero(), rows)
            if len(accs) > KEYS_AT_ONCE:
                yield frame(accs.items(), partial_schema)
                accs = {}
        yield frame(accs.items(), partial_schema)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = acc = None
        for pdf in batches:
            merged = []
            rows = zip(pdf["_first"], pdf[keys].itertuples(index=False, name=None), pdf[acc_names].to_dict("records"))
            for first, key, part in rows:
                if first:
                    if last is not None:
                        merged.append((last, finish(acc)))
                    last, acc = key, zero()
                acc = merge(acc, part)
            yield frame(merged, result_schema)
        if last is not None:
            yield frame([(last, finish(acc))], result_schema)

    return _in_runs(df.mapInPandas(partials, partial_schema), keys).mapInPandas(combine, result_schema)


def process_windows(
    df: DataFrame,
    keys: list[str],
    ts: str,
    size: int,
    fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, pd.DataFrame | dict[str, np.ndarray]], pd.DataFrame | list[tuple]],
    schema: T.StructType | str,
    arrays: bool = False,
) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` once per key and tumbling window.

    The group handed to ``fn`` is one key's rows of one window (bounded by the
    window length, not by the data size). ``fn`` returns a frame, or a list of tuples in the order of
    ``schema``. Tuples, and with ``arrays`` rows as a dict of numpy arrays, take far less time where windows
    are small and many.
    """
    staged = df.withColumn("window_start", epoch_seconds(floor_to(ts, size))).withColumn(
        "window_end", epoch_seconds(floor_to(ts, size) + F.lit(size))
    )
    schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    group = [*keys, "window_start", "window_end"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, edges in _whole_runs(batches):
            rows, made = [], []
            for (*key, start, end), part in zip(pdf[group].iloc[edges[:-1]].itertuples(index=False, name=None), _parts(pdf, edges, arrays)):
                out = fn(tuple(key), start, end, part)
                if isinstance(out, pd.DataFrame):
                    made.append(out)
                else:
                    rows.extend(out)
            if rows:
                yield frame_of(rows, schema)
            if made:
                yield pd.concat(made)

    return _in_runs(staged, group).mapInPandas(run, schema)
