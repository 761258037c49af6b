"""Committed stores: uncommitted versions are invisible, steps equal one pass, reruns change nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from ledgerline.operators.history import apply_loads, build_history, often_delivered
from ledgerline.plans.incremental import FactLog, FactStore, HistoryLog, HistoryStore
from ledgerline.plans.warehouse import fct_payment
from ledgerline.sources.readers import read_source
from ledgerline.sources.sinks import UNSORTED, TableStore, upsert


def test_uncommitted_version_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, f"{root}/t")
    assert store.latest() is None and store.read() is None
    store.commit(spark.range(3), {"step": 1})
    # A version whose data was written but never marked, as after a stop.
    spark.range(10).write.parquet(f"{root}/t/v{store.next_number():06d}")
    assert store.meta() == {"step": 1}
    assert store.read().count() == 3
    store.commit(spark.range(5), {"step": 2})
    assert store.meta() == {"step": 2} and store.read().count() == 5


def test_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    assert sorted(map(tuple, upsert(target, batch, ["k"]).collect())) == [(1, "a"), (2, "B"), (3, "c")]


def test_history_store_steps_equal_one_pass(spark, small):
    loans = read_source(spark, small, "loans")
    loads = [r[0] for r in loans.select("loaded_at").distinct().orderBy("loaded_at").limit(4).collect()]
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "loans")
    for load in loads:
        assert store.apply(loans.where(F.col("loaded_at") <= F.lit(load)))
    # Offering the same loads again applies nothing.
    assert not store.apply(loans.where(F.col("loaded_at") <= F.lit(loads[-1])))
    assert store.apply(loans)
    assert spark_rows(store.read()) == spark_rows(build_history(loans, "loans"))


def test_many_parts_equal_one_pass(spark, small):
    """Histories and fact, taken in by steps that touch several parts."""
    payments = read_source(spark, small, "payments")
    loads = [r[0] for r in payments.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    history, fact = HistoryStore(spark, f"{root}/history", "payments", part_rows=payments.count() // 4), FactStore(spark, f"{root}/fact")
    for load in (loads[len(loads) // 2], loads[-1]):
        assert history.apply(payments.where(F.col("loaded_at") <= F.lit(load))) and fact.run(history)
    assert history.table.meta()["part_count"] > 1
    whole = build_history(payments, "payments")
    assert spark_rows(history.read()) == spark_rows(whole)
    assert spark_rows(fact.read().drop("model_metadata")) == spark_rows(fct_payment(whole).drop("model_metadata"))


def test_few_changed_rows_leave_the_parts_as_they_are(spark, small):
    """Later loads with few rows are written beside the parts, and merged into them once there is no more room."""
    payments = read_source(spark, small, "payments")
    loads = [r[0] for r in payments.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    history, fact = HistoryStore(spark, f"{root}/history", "payments", part_rows=payments.count() // 4), FactStore(spark, f"{root}/fact")
    for load in (loads[-4], loads[-3], loads[-2]):
        assert history.apply(payments.where(F.col("loaded_at") <= F.lit(load))) and fact.run(history)
    for table in (history.table, fact.table):
        assert set(table.meta()["parts"].values()) == {1}
        assert table.versions.read_version(table.version()).count() < payments.count() // 4
    for table in (history.table, fact.table):  # as if a great many rows had been added
        table.versions.mark(table.version(), table.meta() | {"added_rows": 10**9})
    assert history.apply(payments) and fact.run(history)
    whole = build_history(payments, "payments")
    assert spark_rows(history.read()) == spark_rows(whole)
    assert spark_rows(fact.read().drop("model_metadata")) == spark_rows(fct_payment(whole).drop("model_metadata"))


def test_stored_history_shuffles_rows_once(spark, small):
    payments = read_source(spark, small, "payments")
    table = HistoryStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "payments").table
    last, rows, often = often_delivered(payments, "payments")
    assert rows == payments.count() and often == []
    plan = apply_loads(None, payments, "payments", often, lambda df: table.deal(df, 3))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Aggregate" not in plan


def test_parts_are_dealt_without_a_sort(spark, small):
    """However the rows fall, each slot is a task of its own, and more tasks than Spark shuffles unsorted are used only for as many parts."""
    payments = read_source(spark, small, "payments")
    table = HistoryStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "payments").table
    assert [table.deal(payments, count).rdd.getNumPartitions() for count in (3, 47, 300)] == [24, 188, 300]
    assert 188 <= UNSORTED
    held = table.deal(payments, 3).groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("_slot").alias("slots"))
    assert held.where("slots > 1").count() == 0 and held.count() == 24


def test_small_steps_write_only_their_rows(spark, small):
    """Payments taken in by many small steps: the same history and fact as in one pass, without writing the tables anew each time."""
    payments = read_source(spark, small, "payments").cache()
    loads = [r[0] for r in payments.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    history, fact = HistoryLog(spark, f"{root}/history", "payments"), FactLog(spark, f"{root}/fact")
    for load in loads[len(loads) // 10 :: len(loads) // 10] + loads[-1:]:
        history.apply(payments.where(F.col("loaded_at") <= F.lit(load)))
        fact.run(history)
    assert not history.apply(payments) and not fact.run(history)
    whole = build_history(payments, "payments")
    assert spark_rows(history.read()) == spark_rows(whole)
    assert spark_rows(fact.read().drop("model_metadata")) == spark_rows(fct_payment(whole).drop("model_metadata"))
    for table in (history.table, fact.table):
        versions = table.versions
        written = sum(versions.read_version(n).count() for n in range(1, versions.next_number()))
        assert written < 4 * payments.count()


def test_rows_delivered_often_are_reduced_first(spark, small):
    payments = read_source(spark, small, "payments").limit(300).cache()
    hot = payments.limit(1).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("n")
    batch = payments.unionByName(hot)
    often = often_delivered(batch, "payments", rows=1000)[2]
    assert len(often) == 1
    assert spark_rows(apply_loads(None, batch, "payments", often)) == spark_rows(build_history(payments, "payments"))


def test_append_store_keeps_only_committed_parts(spark):
    from ledgerline.sources.sinks import AppendStore

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = AppendStore(spark, f"{root}/a")
    assert store.read() is None
    store.append(spark.range(3), {"last": 1})
    store.append(spark.range(3, 5), {"last": 2})
    # A part written without its marker, as after a stop.
    spark.range(100, 110).write.parquet(f"{root}/a/v{store.parts.next_number():06d}")
    assert sorted(r[0] for r in store.read().collect()) == [0, 1, 2, 3, 4]
    assert store.meta()["last"] == 2


def test_stacked_grains_keep_duplicates_and_views_publish(spark):
    from ledgerline.plans.marts import stack_slices
    from ledgerline.sources.sinks import publish_view

    year = spark.createDataFrame([("2024", 1)], "time_value string, n int")
    day = spark.createDataFrame([("2024-01-01", 1), ("2024-01-01", 1)], "time_value string, n int")
    stacked = stack_slices(year=year, day=day)
    assert sorted(map(tuple, stacked.select("time_slice", "time_value").collect())) == [
        ("day", "2024-01-01"), ("day", "2024-01-01"), ("year", "2024")]
    publish_view(stacked, "stacked_grains")
    assert spark.table("stacked_grains").count() == 3
