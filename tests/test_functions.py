"""Column functions: keys, time zones, periods and labels."""

from __future__ import annotations

import datetime as dt
import hashlib


from ledgerline.functions.keys import NULL_MARKER, surrogate_key, version_key
from ledgerline.functions.periods import (
    fiscal_quarter, fiscal_quarter_name_fy, fiscal_quarter_start, fiscal_year, fiscal_year_start, slice_label,
)
from ledgerline.functions.timezones import to_gmt, to_local


def _md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_keys_hash_text_with_null_marker(spark):
    df = spark.createDataFrame([(7, dt.datetime(2024, 1, 2, 3, 4, 5, 6)), (None, None)],
                               "k bigint, t timestamp_ntz")
    rows = df.select(surrogate_key("k").alias("a"), version_key("k", "t").alias("b")).collect()
    assert rows[0]["a"] == _md5("7")
    assert rows[0]["b"] == _md5("7-2024-01-02 03:04:05.000006")
    assert rows[1]["a"] == _md5(NULL_MARKER)
    assert rows[1]["b"] == _md5(f"{NULL_MARKER}-{NULL_MARKER}")


def test_time_zone_conversions(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 7, 1, 12, 0),)], "t timestamp_ntz")
    r = df.select(to_gmt("t", "America/New_York").alias("g"), to_local("t", "Europe/Berlin").alias("l"),
                  to_gmt("t").alias("same")).first()
    assert r["g"] == dt.datetime(2024, 7, 1, 16, 0)
    assert r["l"] == dt.datetime(2024, 7, 1, 14, 0)
    assert r["same"] == dt.datetime(2024, 7, 1, 12, 0)


def test_fiscal_periods(spark):
    days = [dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 4, 30), dt.date(2024, 5, 1),
            dt.date(2024, 10, 31), dt.date(2024, 11, 1), dt.date(2024, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [(r[0], r[1], r[2], r[3], r[4]) for r in df.select(
        fiscal_year("d"), fiscal_quarter("d"), fiscal_quarter_start("d"), fiscal_year_start("d"),
        fiscal_quarter_name_fy("d")).collect()]
    assert got == [
        (2024, 4, dt.date(2023, 11, 1), dt.date(2023, 2, 1), "FY24-Q4"),
        (2025, 1, dt.date(2024, 2, 1), dt.date(2024, 2, 1), "FY25-Q1"),
        (2025, 1, dt.date(2024, 2, 1), dt.date(2024, 2, 1), "FY25-Q1"),
        (2025, 2, dt.date(2024, 5, 1), dt.date(2024, 2, 1), "FY25-Q2"),
        (2025, 3, dt.date(2024, 8, 1), dt.date(2024, 2, 1), "FY25-Q3"),
        (2025, 4, dt.date(2024, 11, 1), dt.date(2024, 2, 1), "FY25-Q4"),
        (2025, 4, dt.date(2024, 11, 1), dt.date(2024, 2, 1), "FY25-Q4"),
    ]


def test_slice_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5),), (dt.date(2024, 12, 31),)], "d date")
    got = df.select(*[slice_label("d", g).alias(g) for g in ("year", "quarter", "month", "day")]).collect()
    assert [tuple(r) for r in got] == [("2024", "20241", "20241", "2024-01-05"), ("2024", "20244", "202412", "2024-12-31")]
