"""Physical plans: no Python in the hot path, no nested-loop joins over data, pruned scans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import reports
from ledgerline.sources.schemas import SOURCES

PLANNED = [
    "snapshot_loans", "dim_loan_application", "fct_payment", "mart_loan_performance", "mart_loan_metric",
    "mart_customer_segmentation", "payments_with_customer_as_of", "approx_active_borrowers_daily",
    "orphan_references", "source_load_validation", "collections_forecast", "dim_date", "frequent_payers",
    "application_decision_time", "payments_with_loan_state", "warehouse_tests",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED)
def test_plan_has_no_python_udf_or_data_nested_loop(spark, small, job):
    plan = _plan(getattr(jobs, job)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            pytest.fail(f"nested loop join in {job}")


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.monthly_collections(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "loan_id" not in scan.split("ReadSchema")[1]


def test_as_of_join_splits_a_customer_with_most_payments(spark, small, tmp_path):
    """With 70 % of payments on one customer, their partition is dealt to several tasks."""
    customer = jobs.snapshot_customers(spark, small).where("valid_to is null").first()["customer_id"]
    payments = jobs.snapshot_payments(spark, small).withColumn("customer_id", F.when(F.crc32("payment_id") % 10 < 7, F.lit(customer)).otherwise(F.col("customer_id")))
    payments.repartition(12).write.parquet(f"{tmp_path}/payments")
    low = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.shuffle.partitions": "16",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.maxPartitionBytes": "32k", "spark.sql.files.openCostInBytes": "1k"}
    before = {name: spark.conf.get(name) for name in low}
    try:
        for name, value in low.items():
            spark.conf.set(name, value)
        joined = reports.payments_with_customer_as_of(spark.read.parquet(f"{tmp_path}/payments"), jobs.snapshot_customers(spark, small))
        joined.collect()
        assert "skew=true" in _plan(joined)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_arrived_loads_compare_whole_rows_only_where_a_key_has_several(spark, monkeypatch):
    """The rows are made up for the test: the first load has only copies, the second one payment with three states."""
    def row(key, load, loan=1, customer=2, kind="scheduled"):
        return key, loan, customer, None, dt.date(2024, 1, 1), kind, dt.datetime(2024, 1, load)

    copies = [row("a", 1), row("a", 1), row("b", 1, None), row("b", 1, None), row("c", 1, kind=None)]
    states = [row("a", 2, None, 5), row("a", 2, 5, None), row("a", 2, 5, None), row("a", 2, 5, 5), row("d", 2)]
    both = spark.createDataFrame(copies + states, SOURCES["payments"].schema)
    expected = {tuple(r) for r in reports.load_validation(both, "payments").collect()}
    whole, compared = reports.load_validation, []
    monkeypatch.setattr(reports, "load_validation", lambda df, name: compared.append(df.count()) or whole(df, name))
    found = reports.arrived_load_validation(both, "payments")
    assert {tuple(r) for r in found.collect()} == expected and len(expected) == 2
    assert compared == [len(states)]
    assert found.dtypes == whole(both, "payments").dtypes
    first = reports.arrived_load_validation(both.where("day(loaded_at) = 1"), "payments").first()
    assert tuple(first)[2:] == (5, 2, 3, 2, 1) and len(compared) == 1
