"""Delimited files: what comes back, what fails, and what a repeated load changes. All records are made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from eventide.plans.imports import CLICK_FIELDS, import_behavior_files
from eventide.sources.delimited import read_delimited, write_delimited

TEXTS = ["pv", "", " ", " pv ", "a,b", 'say "hi"', '"', "two\nlines", "cr\rlf\r\n", "back\\slash", "\\", "#x", "Ü東", "'", "\t", 'end\\"', "NULL"]


def rows() -> list[tuple]:
    return [(i, 2 ** 62, None if i % 2 else i, text, 1778000000 + 40000 * i) for i, text in enumerate(TEXTS)]


def test_text_comes_back_unchanged(spark, tmp_path):
    write_delimited(spark.createDataFrame(rows(), CLICK_FIELDS).repartition(3), f"{tmp_path}/files")
    assert sorted(map(tuple, read_delimited(spark, f"{tmp_path}/files", CLICK_FIELDS).collect()), key=lambda r: r[0]) == rows()


@pytest.mark.parametrize("line", ["1,2,x,pv,3", "1.5,2,3,pv,4", "1,2,3,pv,", "1,2,3,pv", " 1,2,3,pv,4", "1,2,99999999999,pv,4"])
def test_bad_records_fail(spark, tmp_path, line):
    (tmp_path / "clicks.csv").write_text(f"1,2,3,pv,4\n{line}\n")
    if line.endswith("pv,"):  # an empty number is NULL
        assert read_delimited(spark, str(tmp_path), CLICK_FIELDS).where("ts IS NULL").count() == 1
        return
    with pytest.raises(Exception, match="MALFORMED"):
        read_delimited(spark, str(tmp_path), CLICK_FIELDS).collect()


def test_loads_replace_only_their_days(spark, tmp_path):
    clicks = spark.createDataFrame([*rows(), rows()[0]], CLICK_FIELDS)
    write_delimited(clicks, f"{tmp_path}/all")
    write_delimited(clicks.where("ts < 1778112000"), f"{tmp_path}/first")
    loads = [sorted(map(str, import_behavior_files(spark, f"{tmp_path}/{f}", f"{tmp_path}/table").collect())) for f in ("all", "all", "first")]
    assert len(loads[0]) == len(TEXTS) + 1 and loads[0] == loads[1] == loads[2]
    found = spark.read.parquet(f"{tmp_path}/table").where("user_id = 0").first()
    assert found.day == datetime.date(2026, 5, 5) and found.event_time == datetime.datetime.fromtimestamp(1778000000)
