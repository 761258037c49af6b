"""Each job with a plain SQL statement of its result matches it, on clean and on odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck_rows, spark_rows
from ledgerline import jobs
from ledgerline.plans.reference_sql import render

CASES = {
    "snapshot_customers": "snapshot_customers",
    "snapshot_loan_applications": "snapshot_loan_applications",
    "snapshot_loans": "snapshot_loans",
    "snapshot_payments": "snapshot_payments",
    "mart_loan_performance": "daily_portfolio_counts",
    "fct_payment_full_refresh": "payment_fact_full_refresh",
    "latest_application_state": "latest_application_state",
    "first_load_per_state": "first_load_per_state",
    "status_label_map": "status_label_counts",
    "source_freshness": "source_freshness",
    "payments_with_loan_state": "loan_state_on_payment_date",
    "payments_with_customer_as_of": "customer_on_payment_date",
    "monthly_collections": "monthly_collections",
    "loan_repricings": "loan_repricings",
    "vintage_default_rates": "vintage_default_rates",
    "fct_payment": "incremental_payment_fact",
    "dim_customer": "customer_dimension",
    "dim_loan_application": "application_dimension",
    "dim_loan": "loan_dimension",
    "daily_payers": "daily_distinct_payers",
    "active_exposure": "active_exposure",
    "customer_loans_current_only": "current_loan_summary",
    "mart_customer_segmentation": "customer_profile",
    "mart_loan_metric": "loan_metrics_by_grain",
    "mart_loan_metric_chronological": "loan_metrics_by_grain_chronological",
    "customer_as_of": "customer_attributes_at",
    "loan_book_as_of": "loan_book_at",
    "maturity_schedule": "maturity_schedule",
    "top_customers_by_exposure": "top_customers_by_exposure",
    "loan_status_transitions": "loan_status_transitions",
    "application_funnel_monthly": "application_funnel",
    "loan_repayment_progress": "loan_repayment_progress",
    "fiscal_quarter_collections": "fiscal_quarter_collections",
    "orphan_references": "orphan_references",
    "skipped_late_payments": "skipped_late_payments",
    "loan_versions_by_day": "loan_versions_by_day",
    "source_load_validation": "load_validation",
    "load_lag_by_load": "load_lag",
    "fiscal_quarter_to_date_collections": "quarter_to_date_collections",
    "application_decision_time": "decision_time",
    "ignored_source_edits": "ignored_edits",
    "warehouse_tests": "declared_tests",
    "history_integrity_check": "history_laws",
    "approx_active_borrowers_daily": "active_borrowers_by_day",
    "frequent_payers": "frequent_payers",
    "collections_forecast": "collections_forecast",
    "arrears_roll_rates": "arrears_roll_rates",
    "person_profiles": "person_profiles",
    "payment_reconciliation": "payment_reconciliation",
    "default_curve": "default_curve",
    "loan_statements": "loan_statements",
}


@pytest.mark.parametrize("job,statement", sorted(CASES.items()))
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_job_matches_sql(spark, request, job, statement, tables):
    root = request.getfixturevalue(tables)
    df = getattr(jobs, job)(spark, root)
    cols, expected = duck_rows(render(statement), root)
    assert cols == df.columns
    assert_same(spark_rows(df), expected)


def test_lookback_fact_matches_sql(spark, small):
    df = jobs.fct_payment_lookback(spark, small)
    cols, expected = duck_rows(render("incremental_payment_fact", lookback_days=7), small)
    assert cols == df.columns
    assert_same(spark_rows(df), expected)
