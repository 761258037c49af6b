"""Stored tables: runs in several steps equal one build, small loads rewrite little, refreshes take effect together."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, canon, duck_rows, spark_rows
from ledgerline.plans import warehouse as plans
from ledgerline.plans.daily_run import DIMENSIONS, KEYS, Warehouse, table_changes
from ledgerline.plans.incremental import HistoryStore
from ledgerline.plans.reference_sql import render
from ledgerline.operators.history import build_history
from ledgerline.sources.readers import read_source

STATEMENTS = {
    "fct_payment": "incremental_payment_fact",
    "mart_loan_performance": "daily_portfolio_counts",
    "mart_loan_metric": "loan_metrics_by_grain",
    "mart_customer_segmentation": "customer_profile",
}
CUTS = (dt.datetime(2022, 6, 1), dt.datetime(2024, 1, 29), None)
REFRESH = dt.datetime(2024, 2, 1, 12)


def tables(warehouse):
    return {"fct_payment": warehouse.fact.read(), "mart_customer_segmentation": warehouse.profiles.read(),
            **{name: warehouse.tables[name].read() for name in ("mart_loan_performance", "mart_loan_metric")}}


@pytest.fixture(scope="module")
def stepped(spark, small):
    """A warehouse that took its loads in several runs, with many small parts."""
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for store in (*(h.table for h in warehouse.histories.values()), warehouse.profiles):
        store.part_rows = 50 if store.key == "customer_id" else 500
    for cut in CUTS:
        warehouse.load(small, through=cut)
        warehouse.payment_fact()
        for name in ("mart_loan_performance", "mart_loan_metric"):
            warehouse.merge_day_mart(name)
        warehouse.merge_profiles()
    return warehouse


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_several_runs_equal_one_build(stepped, small, name):
    columns, expected = duck_rows(render(STATEMENTS[name]), small)
    found = tables(stepped)[name]
    assert found.columns == columns
    assert_same(spark_rows(found), expected)


def test_last_run_left_most_profiles_alone(stepped):
    parts = stepped.profiles.meta()["parts"]
    assert len(parts) > 3
    before = stepped.profiles.versions.meta(stepped.profiles.version() - 1)["inputs"]
    changed = stepped._changed_customers(before).count()
    assert 0 < changed < stepped.profiles.read().count()


def test_small_load_rewrites_only_its_parts(spark, small):
    customers = read_source(spark, small, "customers")
    last = customers.agg(F.max("loaded_at")).first()[0]
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "customers", part_rows=20)
    store.apply(customers)
    one = customers.where(F.col("created_at").isNotNull()).limit(1).withColumns({
        "loaded_at": F.lit(last + dt.timedelta(days=1)), "created_at": F.lit(last)})
    one = spark.createDataFrame(one.collect(), customers.schema)
    assert store.apply(one) and not store.apply(one)
    assert len(store.table.moved(1)) == 1 and len(store.table.meta()["parts"]) > 5
    assert_same(spark_rows(store.read()), spark_rows(build_history(customers.unionByName(one), "customers")))


def test_dimensions_are_stored_without_hashed_ids(spark, small, stepped):
    for name in ("dim_customer", "dim_loan_application", "dim_loan"):
        source = DIMENSIONS[name]
        assert_same(spark_rows(stepped.dimension(name)), spark_rows(getattr(plans, name)(build_history(read_source(spark, small, source), source))))
        stored = stepped.tables[name].read()
        assert "version" in stored.columns and not [c for c in stored.columns if c.endswith("scd2_id")]


def keyed(df, keys):
    skipped = {*keys, "model_metadata", "audit_created_at", "audit_updated_at"}
    return {tuple(canon(r[k]) for k in keys): tuple(canon(r[c]) for c in df.columns if c not in skipped) for r in df.collect()}


def test_full_refresh_reports_what_it_changed(spark, stepped, small):
    old = {name: keyed(df, KEYS[name]) for name, df in tables(stepped).items()}
    report = {r.table_name: r for r in stepped.full_refresh(REFRESH).collect()}
    assert_same(spark_rows(stepped.fact.read().drop("audit_created_at", "audit_updated_at", "model_metadata")),
                spark_rows(spark.createDataFrame(*_rows(render("payment_fact_full_refresh"), small, stepped.fact.read().schema))))
    for name, df in tables(stepped).items():
        before, after, row = old[name], keyed(df, KEYS[name]), report[name]
        assert (row.rows_before, row.rows_after) == (len(before), len(after))
        assert (row.added, row.removed) == (len(after.keys() - before.keys()), len(before.keys() - after.keys()))
        assert row.changed == sum(before[k] != after[k] for k in before.keys() & after.keys())
        assert (row.created_before, row.created_after) == (dt.datetime(2024, 1, 31, 12), REFRESH)
        assert row.removed == 0
    assert report["fct_payment"].added > 0 and report["mart_loan_performance"].changed == 0
    again = stepped.full_refresh(REFRESH).collect()
    assert all((r.added, r.removed, r.changed) == (0, 0, 0) for r in again)


def _rows(sql, root, schema):
    """A statement's rows without audit columns, typed like the table."""
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW payments AS SELECT * FROM read_parquet('{root}/payments.parquet')")
    fields = [f for f in schema.fields if not f.name.startswith(("audit", "model"))]
    return con.execute(f"SELECT {', '.join(f.name for f in fields)} FROM ({sql})").fetchall(), type(schema)(fields)


def test_refresh_stopped_midway_is_finished_on_opening(spark, stepped, monkeypatch):
    version = stepped.fact.table.version()
    monkeypatch.setattr(Warehouse, "_finish_refresh", lambda self: None)
    stepped.full_refresh(REFRESH)
    assert stepped.fact.table.version() == version
    monkeypatch.undo()
    opened = Warehouse(spark, stepped.root)
    assert opened.fact.table.version() > version and opened.fact.table.version() == opened.refreshes.meta()["tables"]["fct_payment"][0]
    assert opened.fact.read().count() == stepped.fact.read().count()


def test_failing_values_with_examples(spark):
    from ledgerline.operators.quality import null_rows, repeated_values, unaccepted_values, with_examples

    rows = [("a", "x", f"{i:02}") for i in range(9)] + [("b", "OK", "20"), (None, None, "21"), (None, "X", None), ("c", "ok", "22"), ("c", "ok", "22")]
    table = spark.createDataFrame(rows, "id string, label string, number string")
    found = lambda failing, column: {r.value: (r.rows, r.examples) for r in with_examples(failing, "t", column, "test", "number").collect()}
    assert found(repeated_values(table, "id"), "id") == {"a": (9, ["00", "01", "02", "03", "04"]), "c": (2, ["22"])}
    assert found(null_rows(table, "id"), "id") == {None: (2, ["21"])}
    assert found(unaccepted_values(table, "label", ("ok",)), "label") == {"x": (9, ["00", "01", "02", "03", "04"]), "X": (1, [])}


def test_failures_agree_with_the_tests(spark, small):
    from ledgerline import jobs

    failures = jobs.warehouse_test_failures(spark, small).collect()
    tests = {(r.model, r.column_name, r.test): r.failures for r in jobs.warehouse_tests(spark, small).collect()}
    assert len(tests) == 17 and failures
    for key, n in tests.items():
        own = [r for r in failures if tuple(r)[:3] == key]
        assert n == (sum(r.rows for r in own) if key[2] == "not_null" else len(own))
    assert all(0 < len(r.examples) <= 5 for r in failures)


def test_changes_are_found_without_shuffling_values(spark):
    columns = "id long, a long, b long, note string, audit_created_at timestamp_ntz"
    at = dt.datetime(2024, 1, 1)
    old = spark.createDataFrame([(1, None, 5, "x", at), (2, 1, 2, None, at), (3, 1, 2, "y", at), (4, 0, 0, "z", at)], columns)
    new = spark.createDataFrame([(1, 5, None, "x", REFRESH), (2, 1, 2, None, REFRESH), (3, 1, 2, "", REFRESH), (5, 0, 0, "z", REFRESH)], columns)
    report = table_changes("t", old, new, ["id"])
    assert tuple(report.first()) == ("t", 4, 4, 1, 1, 2, at, REFRESH)
    joined = report._jdf.queryExecution().optimizedPlan().toString().split("Join FullOuter")[1]
    assert "struct(" not in joined and "xxhash64(" in joined
