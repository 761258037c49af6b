"""Ready-to-run jobs: each takes a Spark session and the folder holding the
four source tables, and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls. Histories, the fact and
the marts are kept between calls; everything else is planned from them.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.daily import versions_by_day
from ledgerline.plans import analytics, calendar, marts, portfolio, reports, warehouse
from ledgerline.plans.daily_run import DAY_MARTS, DIMENSIONS, Warehouse
from ledgerline.plans.declared import declared_test_failures, declared_tests
from ledgerline.plans.incremental import FactStore
from ledgerline.session import ensure_checkpoint_dir, work_root
from ledgerline.sources.readers import read_source, read_sources
from ledgerline.sources.schemas import SOURCES
from ledgerline.sources.sinks import TableStore

#: Names how tables are stored. Those of an earlier layout are left alone and built anew from the sources, which hold every load.
LAYOUT = "source-ids"


def stored_warehouse(spark: SparkSession, root: str, name: str = "tables", histories: str | None = None) -> Warehouse:
    """The warehouse kept for a folder of sources under the session's shared work folder.

    It lasts between calls and sessions that share the work folder: a job called
    again takes in only the loads that came since.
    """
    own = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    folder = f"{work_root(spark)}/warehouse/{LAYOUT}/{own}"
    return Warehouse(spark, f"{folder}/{name}", histories and f"{folder}/{histories}")


class Lending:
    """The sources of one lending system and the tables kept from them.

    Reports read the stored histories, so none replays the loads, and a join on
    a history can split a customer or loan with very many rows between tasks.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.stored = stored_warehouse(spark, root)

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    def history(self, name: str) -> DataFrame:
        self.stored.load(self.root, name)
        return self.stored.history(name)

    def customer_history(self) -> DataFrame:
        return self.history("customers")

    def application_history(self) -> DataFrame:
        return self.history("loan_applications")

    def loan_history(self) -> DataFrame:
        return self.history("loans")

    def payment_history(self) -> DataFrame:
        return self.history("payments")

    def histories(self) -> dict[str, DataFrame]:
        return {name: self.history(name) for name in SOURCES}

    def dim_customer(self) -> DataFrame:
        return warehouse.dim_customer(self.customer_history())

    def dim_loan_application(self) -> DataFrame:
        return warehouse.dim_loan_application(self.application_history())

    def dim_loan(self) -> DataFrame:
        return warehouse.dim_loan(self.loan_history())

    def fct_payment(self) -> DataFrame:
        self.stored.load(self.root, "payments")
        return self.stored.payment_fact()

    def tested_tables(self) -> dict[str, DataFrame]:
        return {"dim_customer": self.dim_customer(), "dim_loan_application": self.dim_loan_application(),
                "dim_loan": self.dim_loan(), "fct_payment": self.fct_payment()}


# ------------------------------------------------------------- warehouse


def snapshot_customers(spark: SparkSession, root: str) -> DataFrame:
    return Lending(spark, root).customer_history()


def snapshot_loan_applications(spark: SparkSession, root: str) -> DataFrame:
    return Lending(spark, root).application_history()


def snapshot_loans(spark: SparkSession, root: str) -> DataFrame:
    return Lending(spark, root).loan_history()


def snapshot_payments(spark: SparkSession, root: str) -> DataFrame:
    return Lending(spark, root).payment_history()


def _dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    stored = stored_warehouse(spark, root)
    stored.load(root, DIMENSIONS[name])
    return stored.dimension(name)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _dimension(spark, root, "dim_customer")


def dim_loan_application(spark: SparkSession, root: str) -> DataFrame:
    return _dimension(spark, root, "dim_loan_application")


def dim_loan(spark: SparkSession, root: str) -> DataFrame:
    return _dimension(spark, root, "dim_loan")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The fiscal calendar; it depends on the reporting date, not on the sources."""
    return calendar.dim_date(spark)


def fct_payment(spark: SparkSession, root: str) -> DataFrame:
    return Lending(spark, root).fct_payment()


def fct_payment_lookback(spark: SparkSession, root: str, lookback_days: int = 7) -> DataFrame:
    stored = stored_warehouse(spark, root)
    stored.load(root, "payments")
    fact = FactStore(spark, f"{stored.root}/fct_payment_lookback_{lookback_days}", lookback_days)
    fact.run(stored.histories["payments"])
    return fact.read()


def fct_payment_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    lend = Lending(spark, root)
    table = TableStore(spark, f"{lend.stored.root}/fct_payment_full_refresh")
    table.commit(warehouse.fct_payment_full_refresh(lend.payment_history()), {})
    return table.read()


def skipped_late_payments(spark: SparkSession, root: str) -> DataFrame:
    lend = Lending(spark, root)
    return warehouse.skipped_late_payments(lend.payment_history(), lend.source("payments"))


# ------------------------------------------------------------------ marts


def mart_loan_performance(spark: SparkSession, root: str) -> DataFrame:
    stored = stored_warehouse(spark, root)
    stored.load(root, "loans")
    return stored.merge_day_mart("mart_loan_performance")


def mart_loan_metric(spark: SparkSession, root: str) -> DataFrame:
    stored = stored_warehouse(spark, root)
    stored.load(root, "loans", "payments")
    stored.payment_fact()
    return stored.merge_day_mart("mart_loan_metric")


def mart_loan_metric_chronological(spark: SparkSession, root: str) -> DataFrame:
    lend = Lending(spark, root)
    return marts.mart_loan_metric(spark, lend.dim_loan(), lend.fct_payment(), chronological=True, audit=False)


def mart_customer_segmentation(spark: SparkSession, root: str) -> DataFrame:
    stored = stored_warehouse(spark, root)
    stored.load(root)
    stored.payment_fact()
    return stored.merge_profiles()


def loan_versions_by_day(spark: SparkSession, root: str) -> DataFrame:
    days = calendar.calendar_days(spark, calendar.CALENDAR_START, calendar.DEFAULT_AS_OF)
    return versions_by_day(
        Lending(spark, root).dim_loan(), days, calendar.CALENDAR_START, calendar.DEFAULT_AS_OF,
        ("loan_scd2_id", "source_approved_loan_number", "loan_status"),
    ).select("date_day", "loan_scd2_id", "source_approved_loan_number", "loan_status")


def daily_payers(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_payers(Lending(spark, root).fct_payment())


def active_exposure(spark: SparkSession, root: str) -> DataFrame:
    return marts.active_exposure(Lending(spark, root).dim_loan())


def customer_loans_current_only(spark: SparkSession, root: str) -> DataFrame:
    return marts.loan_summary(Lending(spark, root).dim_loan(), current_only=True)


# ---------------------------------------------------------------- quality

def warehouse_tests(spark: SparkSession, root: str) -> DataFrame:
    """The seventeen declared tests on the built dimensions and fact, one row each."""
    return declared_tests(Lending(spark, root).tested_tables())


def warehouse_test_failures(spark: SparkSession, root: str) -> DataFrame:
    """What fails the declared tests: each offending value with its rows and a few records, kept in a table of its own."""
    lend = Lending(spark, root)
    table = TableStore(spark, f"{lend.stored.root}/test_failures")
    table.commit(declared_test_failures(lend.tested_tables()), {})
    return table.read()


def warehouse_daily_run(spark: SparkSession, root: str, daily_steps: int = 2) -> DataFrame:
    """Run the days not yet run, and return the run log: one line per step.

    The first call catches up to a few days before the last load in one step.
    """
    last = read_source(spark, root, "payments").agg(F.max("loaded_at")).first()[0].date()
    return stored_warehouse(spark, root, "daily").run(root, through=last, catch_up_through=last - dt.timedelta(days=daily_steps))


def warehouse_full_refresh(spark: SparkSession, root: str, refresh_ts: dt.datetime = dt.datetime(2024, 2, 1, 12)) -> DataFrame:
    """Rebuild the incrementally kept payment fact and marts in full, and report what that changed in each.

    It works on tables of its own, so the incremental ones stay as they are for
    comparison. If no load came since the last refresh, its report is returned.
    """
    stored = stored_warehouse(spark, root, "refreshed", histories="tables")
    before = stored.fact.table.version()
    stored.load(root)
    stored.payment_fact()
    if stored.fact.table.version() == before and stored.refreshes.latest():
        return stored.refreshes.read()
    for name in DAY_MARTS:
        stored.merge_day_mart(name)
    stored.merge_profiles()
    return stored.full_refresh(refresh_ts)


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    return reports.source_freshness(read_sources(spark, root))


def source_load_validation(spark: SparkSession, root: str) -> DataFrame:
    return reports.source_load_validation(read_sources(spark, root))


def load_lag_by_load(spark: SparkSession, root: str) -> DataFrame:
    return reports.load_lag_by_load(read_sources(spark, root))


def status_label_map(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_label_map(read_sources(spark, root))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return reports.orphan_references(read_sources(spark, root))


def history_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    return reports.history_integrity_check(Lending(spark, root).histories())


def ignored_source_edits(spark: SparkSession, root: str) -> DataFrame:
    return reports.ignored_source_edits(read_sources(spark, root))


# ----------------------------------------------------------------- reports


def latest_application_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_application_state(read_source(spark, root, "loan_applications"))


def first_load_per_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.first_load_per_state(read_source(spark, root, "loan_applications"))


def customer_as_of(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_as_of(Lending(spark, root).customer_history())


def loan_book_as_of(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_book_as_of(Lending(spark, root).loan_history())


def loan_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_status_transitions(Lending(spark, root).loan_history())


def loan_repricings(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_repricings(Lending(spark, root).loan_history())


def vintage_default_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.vintage_default_rates(Lending(spark, root).loan_history())


def maturity_schedule(spark: SparkSession, root: str) -> DataFrame:
    return reports.maturity_schedule(Lending(spark, root).loan_history())


def top_customers_by_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers_by_exposure(Lending(spark, root).loan_history())


def loan_repayment_progress(spark: SparkSession, root: str) -> DataFrame:
    lend = Lending(spark, root)
    return reports.loan_repayment_progress(lend.loan_history(), lend.payment_history())


def application_funnel_monthly(spark: SparkSession, root: str) -> DataFrame:
    lend = Lending(spark, root)
    return reports.application_funnel_monthly(lend.application_history(), lend.source("loans"))


def application_decision_time(spark: SparkSession, root: str) -> DataFrame:
    return reports.application_decision_time(Lending(spark, root).application_history())


def monthly_collections(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_collections(Lending(spark, root).payment_history())


def fiscal_quarter_collections(spark: SparkSession, root: str) -> DataFrame:
    return reports.fiscal_quarter_collections(Lending(spark, root).payment_history())


def fiscal_quarter_to_date_collections(spark: SparkSession, root: str) -> DataFrame:
    return reports.fiscal_quarter_to_date_collections(Lending(spark, root).payment_history())


def payments_with_customer_as_of(spark: SparkSession, root: str) -> DataFrame:
    lend = Lending(spark, root)
    return reports.payments_with_customer_as_of(lend.payment_history(), lend.customer_history())


def payments_with_loan_state(spark: SparkSession, root: str) -> DataFrame:
    lend = Lending(spark, root)
    return reports.payments_with_loan_state(lend.payment_history(), lend.loan_history())


def arrears_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    lend = Lending(spark, root)
    return portfolio.arrears_roll_rates(lend.source("loans"), lend.loan_history(), lend.payment_history())


def matured_loan_yield(spark: SparkSession, root: str) -> DataFrame:
    lend = Lending(spark, root)
    return portfolio.matured_loan_yield(lend.loan_history(), lend.payment_history())


def default_curve(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.default_curve(Lending(spark, root).loan_history())


def loan_statements(spark: SparkSession, root: str) -> DataFrame:
    lend = Lending(spark, root)
    return portfolio.loan_statements(lend.loan_history(), lend.payment_history())


def person_profiles(spark: SparkSession, root: str) -> DataFrame:
    lend = Lending(spark, root)
    return portfolio.person_profiles(lend.source("customers"), lend.customer_history(), lend.loan_history(), lend.payment_history())


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    lend = Lending(spark, root)
    return portfolio.payment_reconciliation(lend.source("payments"), lend.payment_history())


# -------------------------------------------------------------- analytics


def approx_daily_payers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_daily_payers(Lending(spark, root).payment_history())


def approx_payment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_payment_quantiles(Lending(spark, root).payment_history())


def approx_active_borrowers_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.active_borrowers_daily(spark, Lending(spark, root).dim_loan())


def frequent_payers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.frequent_payers(Lending(spark, root).payment_history())


def loan_audit_sample(spark: SparkSession, root: str) -> DataFrame:
    return analytics.loan_audit_sample(Lending(spark, root).loan_history())


def duplicate_customer_clusters(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return analytics.duplicate_customer_clusters(read_source(spark, root, "customers"))


def customer_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    lend = Lending(spark, root)
    feats = analytics.customer_features(
        lend.customer_history(), lend.application_history(), lend.loan_history(), lend.payment_history()
    )
    return analytics.customer_kmeans_segments(feats)


def default_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return analytics.default_risk_model(Lending(spark, root).histories())


def collections_forecast(spark: SparkSession, root: str) -> DataFrame:
    lend = Lending(spark, root)
    return analytics.collections_forecast(lend.loan_history(), lend.payment_history())
