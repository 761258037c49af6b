"""Comparing a Spark result with the same result stated another way."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

SOURCE_TABLES = ("customers", "loan_applications", "loans", "payments")


def canon(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(canon(x) for x in v)
    if isinstance(v, list):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


def duck_rows(sql: str, root: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(canon(v) for v in r) for r in cur.fetchall())


def assert_same(got: Counter, expected: Counter, limit: int = 5) -> None:
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())}: {list(missing)[:limit]}\nextra {sum(extra.values())}: {list(extra)[:limit]}"
    )
