"""Each job with a reference SQL returns exactly the rows DuckDB computes for it."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_answer, spark_answer
from eventide.plans.catalog import JOBS, reference_sql

WITH_SQL = sorted(name for name in JOBS if reference_sql(name) is not None)


@pytest.mark.parametrize("name", WITH_SQL)
def test_small_tables(spark, small_dir, name):
    actual = spark_answer(JOBS[name](spark, small_dir))
    assert_same_rows(actual, duckdb_answer(reference_sql(name), small_dir))


@pytest.mark.parametrize("name", WITH_SQL)
def test_odd_tables(spark, odd_dir, name):
    actual = spark_answer(JOBS[name](spark, odd_dir))
    assert_same_rows(actual, duckdb_answer(reference_sql(name), odd_dir))
