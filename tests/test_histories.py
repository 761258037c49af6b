"""The closed-form change histories equal applying loads one at a time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import canon
from ledgerline.operators.history import apply_loads, build_history
from ledgerline.plans import warehouse
from ledgerline.sources.readers import loads_between, read_source
from ledgerline.sources.schemas import SOURCES
from replay_model import replay_fact, replay_history


def _as_set(records, cols):
    return sorted((tuple(canon(r[c]) for c in cols) for r in records), key=repr)


@pytest.mark.parametrize("source", list(SOURCES))
def test_history_equals_load_by_load_replay(spark, odd, source):
    df = read_source(spark, odd, source)
    got = build_history(df, source)
    expected = replay_history(df.toPandas(), source)
    cols = got.columns
    assert _as_set([r.asDict() for r in got.collect()], cols) == _as_set(expected, cols)


@pytest.mark.parametrize("source", list(SOURCES))
def test_applying_in_two_parts_equals_one_pass(spark, small, source):
    df = read_source(spark, small, source)
    cut = "2023-01-01 00:00:00"
    first = build_history(loads_between(df, through=cut), source)
    both = apply_loads(first, loads_between(df, after=cut), source)
    once = build_history(df, source)
    assert sorted(map(tuple, both.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


@pytest.mark.parametrize("source", list(SOURCES))
def test_reapplying_applied_loads_changes_nothing(spark, small, source):
    df = read_source(spark, small, source)
    once = build_history(df, source)
    # Copies of already-applied rows offered again as a later load.
    last = df.agg(F.max("loaded_at")).first()[0]
    replay = df.where(F.col("loaded_at") == last).withColumn("loaded_at", F.lit(str(last.replace(year=2030))).cast("timestamp_ntz"))
    again = apply_loads(once, replay, source)
    if SOURCES[source].strategy == "timestamp":
        assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    else:
        assert again.count() == once.count()


@pytest.mark.parametrize("source", list(SOURCES))
def test_history_laws(spark, odd, source):
    key = SOURCES[source].key
    h = build_history(read_source(spark, odd, source), source)
    assert h.groupBy(key).agg(F.sum(F.col("valid_to").isNull().cast("int")).alias("n")).where("n > 1").count() == 0
    assert h.where("valid_to <= valid_from").count() == 0


@pytest.mark.parametrize("lookback", [0, 7])
def test_incremental_fact_equals_run_per_load(spark, small, lookback):
    df = read_source(spark, small, "payments")
    expected = {k: (canon(v["payment_date"]), canon(v["payment_amount"]), canon(v["valid_from"]))
                for k, v in replay_fact(df.toPandas(), lookback).items()}
    history = warehouse.payment_history(df)
    # Marks from the versions themselves, and from the raw rows of the loads.
    for rows in (None, df):
        versions = warehouse.admitted_versions(history, None, lookback, rows)
        got = {r["payment_id"]: (canon(r["payment_date"]), canon(r["payment_amount"]), canon(r["valid_from"]))
               for r in versions.collect()}
        assert got == expected


def test_full_refresh_contains_incremental_fact(spark, small):
    h = warehouse.payment_history(read_source(spark, small, "payments"))
    inc = warehouse.fct_payment(h).select("payment_id")
    full = warehouse.fct_payment_full_refresh(h).select("payment_id")
    assert inc.join(full, "payment_id", "left_anti").count() == 0
    assert full.count() >= inc.count()


def test_skipped_payments_are_those_missing_from_the_fact(spark, small):
    h = warehouse.payment_history(read_source(spark, small, "payments"))
    skipped = warehouse.skipped_late_payments(h).agg(F.sum("skipped_rows")).first()[0] or 0
    versions = h.count()
    admitted_any = warehouse._versions_with_marks(h).where(
        F.col("mark").isNull() | (F.col("payment_date") >= F.col("mark"))).count()
    assert skipped + admitted_any == versions
