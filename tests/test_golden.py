"""Small hand-checked cases: loan history to daily counts, payments, labels, calendar edges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.labels import status_label
from ledgerline.operators.daily import loan_day_counts
from ledgerline.plans import calendar, marts, warehouse
from ledgerline.sources.schemas import LOANS, PAYMENTS

D = dt.date
T = dt.datetime


def _loans(spark):
    rows = [
        # load 1 at 01-01 00:00
        (1, 11, 100, Decimal("1000.00"), Decimal("5.0000"), D(2024, 1, 1), D(2024, 1, 5), "active", T(2024, 1, 1)),
        (2, 12, 100, Decimal("2000.00"), Decimal("5.0000"), D(2024, 1, 2), D(2024, 1, 4), "active", T(2024, 1, 1)),
        # load 2 at 01-03 10:00: loan 1 paid, loan 2 only application_id, loan 3 new
        (1, 11, 100, Decimal("1000.00"), Decimal("5.0000"), D(2024, 1, 1), D(2024, 1, 5), "paid", T(2024, 1, 3, 10)),
        (2, 99, 100, Decimal("2000.00"), Decimal("5.0000"), D(2024, 1, 2), D(2024, 1, 4), "active", T(2024, 1, 3, 10)),
        (3, 13, 200, Decimal("3000.00"), Decimal("6.0000"), D(2024, 1, 3), D(2024, 1, 6), "active", T(2024, 1, 3, 10)),
        # load 3 at 01-05 00:00: loan 1 unchanged, loan 2 missing, loan 3 defaulted
        (1, 11, 100, Decimal("1000.00"), Decimal("5.0000"), D(2024, 1, 1), D(2024, 1, 5), "paid", T(2024, 1, 5)),
        (3, 13, 200, Decimal("3000.00"), Decimal("6.0000"), D(2024, 1, 3), D(2024, 1, 6), "defaulted", T(2024, 1, 5)),
    ]
    return spark.createDataFrame(rows, LOANS)


def test_loan_history_versions(spark):
    h = warehouse.loan_history(_loans(spark))
    counts = {r["loan_id"]: r["n"] for r in h.groupBy("loan_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 2, 2: 1, 3: 2}
    assert h.where("loan_id = 2").first()["application_id"] == 12


def test_daily_counts_golden(spark):
    dl = warehouse.dim_loan(warehouse.loan_history(_loans(spark)))
    days = calendar.calendar_days(spark, D(2024, 1, 1), D(2024, 1, 7))
    got = loan_day_counts(dl, days, D(2024, 1, 1), D(2024, 1, 7)).orderBy("date_day").collect()
    table = [(r["total_loans"], r["total_loans_disbursed"], r["total_loans_active"], r["total_loans_paid"],
              r["total_loans_defaulted"], r["total_loans_matured"]) for r in got]
    assert table == [
        (1, 1, 1, 0, 0, 0),
        (2, 1, 2, 0, 0, 0),
        (2, 0, 2, 0, 0, 0),
        (3, 0, 2, 1, 0, 1),
        (2, 0, 0, 1, 1, 1),
        (1, 0, 0, 0, 1, 1),
        (0, 0, 0, 0, 0, 0),
    ]


def test_month_sums_loan_days(spark):
    dl = warehouse.dim_loan(warehouse.loan_history(_loans(spark)))
    empty_fact = spark.createDataFrame([], "payment_date date, payment_type string, payment_amount decimal(18,2)")
    m = marts.mart_loan_metric(spark, dl, empty_fact, as_of=D(2024, 1, 31), start=D(2024, 1, 1))
    row = m.where("time_slice = 'month' AND time_value = '20241'").first()
    assert row["total_loans"] == 11
    totals = m.groupBy("time_slice").agg(F.sum("total_loans").alias("t")).collect()
    assert {r["t"] for r in totals} == {11}


def _payments(spark, with_second_load: bool):
    rows = [
        ("p1", 1, 1, Decimal("100.00"), D(2024, 1, 2), "scheduled", T(2024, 1, 5, 2)),
        ("p2", 1, 1, Decimal("50.00"), D(2024, 1, 4), "prepayment", T(2024, 1, 5, 2)),
        ("p3", 1, 1, Decimal("25.00"), D(2024, 1, 4), "scheduled", T(2024, 1, 5, 2)),
    ]
    if with_second_load:
        rows += [
            ("p4", 2, 2, Decimal("10.00"), D(2024, 1, 3), "scheduled", T(2024, 1, 6, 2)),
            ("p5", 2, 2, Decimal("20.00"), D(2024, 1, 4), "scheduled", T(2024, 1, 6, 2)),
        ]
    return spark.createDataFrame(rows, PAYMENTS)


def test_incremental_fact_skips_late_payment(spark):
    h = warehouse.payment_history(_payments(spark, True))
    inc = warehouse.fct_payment(h)
    full = warehouse.fct_payment_full_refresh(h)
    assert inc.agg(F.sum("payment_amount")).first()[0] == Decimal("195.00")
    assert full.agg(F.sum("payment_amount")).first()[0] == Decimal("205.00")
    skipped = warehouse.skipped_late_payments(h).collect()
    assert [(r["skipped_rows"], r["skipped_amount"]) for r in skipped] == [(1, Decimal("10.00"))]
    lookback = warehouse.fct_payment(h, lookback_days=7)
    assert lookback.agg(F.sum("payment_amount")).first()[0] == Decimal("205.00")


def test_last_payment_breaks_ties_by_number(spark):
    fact = warehouse.fct_payment_full_refresh(warehouse.payment_history(_payments(spark, False)))
    last = marts.last_payment(fact).first()
    assert (last["last_payment_date"], last["last_payment_amount"]) == (D(2024, 1, 4), Decimal("25.00"))


def test_status_labels(spark):
    values = ["ACTIVE", "inactive", "unpaid", "default", None, "closed - paid", "charged off"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(status_label("s", "loans")).collect()]
    assert got == ["Active", "Active", "Paid", "Other Loan Status", "Other Loan Status", "Paid", "Other Loan Status"]
    assert df.select(status_label("s", "elsewhere")).first()[0] == "Other"
    apps = spark.createDataFrame([("Pending_Review",), ("auto-approved",), ("withdrawn",)], "s string")
    assert [r[0] for r in apps.select(status_label("s", "loan_applications")).collect()] == [
        "Pending", "Approved", "Other Loan Application Status"]


def test_calendar_edges(spark):
    cal = calendar.dim_date(spark, as_of=D(2024, 1, 31))
    assert cal.count() == 39110
    assert cal.agg(F.max("date_day")).first()[0] == D(2124, 1, 30)
    assert cal.select("fiscal_year", "fiscal_quarter").distinct().count() == 429
    assert len(cal.columns) == 85
    rows = {r["date_day"]: r for r in cal.where(F.col("date_day").isin(
        D(2017, 1, 1), D(2023, 11, 1), D(2024, 2, 1))).collect()}
    first = rows[D(2017, 1, 1)]
    assert (first["first_day_of_fiscal_quarter"], first["last_day_of_fiscal_quarter"],
            first["days_in_fiscal_quarter_count"], first["day_of_fiscal_quarter_normalised"],
            first["week_of_fiscal_quarter_normalised"]) == (D(2017, 1, 1), D(2017, 1, 31), 31, 60, 8)
    q4 = rows[D(2023, 11, 1)]
    assert (q4["days_in_fiscal_quarter_count"], q4["day_of_fiscal_quarter_normalised"],
            q4["week_of_fiscal_quarter_normalised"]) == (92, -1, -1)
    q1 = rows[D(2024, 2, 1)]
    assert (q1["fiscal_quarter_name_fy"], q1["fiscal_month_name_fy"], q1["fiscal_quarter_name"],
            q1["quarter_name"], q1["days_in_fiscal_quarter_count"]) == ("FY25-Q1", "FY25-Feb", "2025-Q1", "2024-Q1", 90)
    third = {r["date_day"] for r in cal.where("is_third_business_day_of_fiscal_quarter = 1").where(
        F.col("date_day") < D(2024, 3, 1)).collect()}
    assert {D(2017, 1, 4), D(2023, 11, 3), D(2024, 2, 5)} <= third
    today = cal.where("is_current_date = 1").collect()
    assert len(today) == 1 and today[0]["fiscal_days_ago"] == 0
