"""Histories, dimensions and the payment fact.

Every function takes DataFrames and returns a DataFrame; nothing here reads
the clock or writes. ``run_ts`` stamps audit columns and defaults to a fixed
time so results are reproducible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.audit import DEFAULT_RUN_TS, ModelMeta, with_audit
from ledgerline.functions.keys import surrogate_key, version_key
from ledgerline.functions.labels import status_label
from ledgerline.functions.timezones import to_gmt, to_local
from ledgerline.operators.history import build_history, current_rows, with_validity
from ledgerline.operators.ranking import row_number_by

# ---------------------------------------------------------------- histories


def customer_history(customers: DataFrame) -> DataFrame:
    """Customer history keyed by customer_id, versioned on created_at."""
    return build_history(customers, "customers")


def application_history(applications: DataFrame) -> DataFrame:
    """Application history keyed by application_id, versioned on updated_at."""
    return build_history(applications, "loan_applications")


def loan_history(loans: DataFrame) -> DataFrame:
    """Loan history keyed by loan_id; a change in a compared column opens a version at load time."""
    return build_history(loans, "loans")


def payment_history(payments: DataFrame) -> DataFrame:
    """Payment history keyed by payment_id, versioned on payment_date."""
    return build_history(payments, "payments")


# --------------------------------------------------------------- dimensions


def numbered(history: DataFrame, key: str) -> DataFrame:
    """The history with its versions numbered 1, 2, ... per customer by valid_from, ties by ``key`` as text.

    All else in a dimension follows from single rows. A numbered history is returned as it is.
    """
    if "version" in history.columns:
        return history
    return row_number_by(
        history,
        ["customer_id"],
        [F.col("valid_from").asc(), F.col(key).cast("string").asc()],
        bucket=F.unix_date(F.to_date("valid_from")),
        out="version",
    )


def dim_customer(
    history: DataFrame,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    source_tz: str = "UTC",
    local_tz: str = "UTC",
    meta: ModelMeta = ModelMeta(),
) -> DataFrame:
    """Versioned customer dimension with hashed keys, converted times and current flags."""
    out = with_validity(numbered(history, "customer_id")).select(
        version_key(F.col("customer_id"), F.col("valid_from")).alias("customer_scd2_id"),
        surrogate_key("customer_id").alias("customer_id"),
        F.col("customer_id").cast("string").alias("source_customer_number"),
        to_gmt("created_at", source_tz).alias("created_at_gmt"),
        to_local("created_at", local_tz).alias("created_at_local"),
        "first_name",
        "last_name",
        "email",
        "version",
        "is_current",
        "valid_from",
        "valid_to",
    )
    return with_audit(out, run_ts, meta)


def dim_loan_application(
    history: DataFrame,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    source_tz: str = "UTC",
    local_tz: str = "UTC",
    meta: ModelMeta = ModelMeta(),
) -> DataFrame:
    """Versioned application dimension; versions are numbered per applicant."""
    out = with_validity(numbered(history, "application_id")).select(
        version_key(F.col("application_id"), F.col("valid_from")).alias("loan_application_scd2_id"),
        surrogate_key("application_id").alias("application_id"),
        surrogate_key("customer_id").alias("customer_id"),
        F.col("application_id").cast("string").alias("source_application_number"),
        F.col("application_date").alias("application_submit_date"),
        F.col("loan_amount_requested").alias("requested_loan_amount"),
        status_label("status", "loan_applications").alias("application_status"),
        to_gmt("updated_at", source_tz).alias("updated_at_gmt"),
        to_local("updated_at", local_tz).alias("updated_at_local"),
        "version",
        "is_current",
        "valid_from",
        "valid_to",
    )
    return with_audit(out, run_ts, meta)


def dim_loan(history: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS, meta: ModelMeta = ModelMeta()) -> DataFrame:
    """Versioned loan dimension with status labels; versions are numbered per borrower."""
    out = with_validity(numbered(history, "loan_id")).select(
        version_key(F.col("loan_id"), F.col("valid_from")).alias("loan_scd2_id"),
        surrogate_key("loan_id").alias("loan_id"),
        surrogate_key("application_id").alias("application_id"),
        surrogate_key("customer_id").alias("customer_id"),
        F.col("loan_id").cast("string").alias("source_approved_loan_number"),
        F.col("loan_amount").alias("approved_loan_amount"),
        F.col("interest_rate").alias("annual_interest_rate"),
        F.col("start_date").alias("disbursement_date"),
        F.col("end_date").alias("maturity_date"),
        status_label("status", "loans").alias("loan_status"),
        "version",
        "is_current",
        "valid_from",
        "valid_to",
    )
    return with_audit(out, run_ts, meta)


def profile_inputs(histories: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What customer profiles need of the customer, application and loan dimensions, with the ids of the source.

    Profiles need no version numbers, and numbers are a fraction of the bytes of hashed ids when rows are shuffled.
    """
    customers, applications, loans = (with_validity(histories[name]) for name in ("customers", "loan_applications", "loans"))
    return (
        customers.select("customer_id", "email", "first_name", "last_name", "is_current"),
        applications.select("customer_id", F.col("application_date").alias("application_submit_date"), "is_current"),
        loans.select("customer_id", "loan_id", F.col("loan_amount").alias("approved_loan_amount"),
                     status_label("status", "loans").alias("loan_status"), "is_current"),
    )


# --------------------------------------------------------------------- fact

FACT_KEY = "payment_id"


def payment_rows(versions: DataFrame, hashed: bool = True, *more: Column | str) -> DataFrame:
    """Payment versions in the fact's shape: hashed ids (or those of the source), type labels and ``more`` columns."""
    def key(name: str) -> Column:
        return (surrogate_key(name) if hashed else F.col(name)).alias(name)

    return versions.select(
        key("payment_id"),
        F.col("payment_id").alias("source_payment_number"),
        key("loan_id"),
        key("customer_id"),
        "payment_amount",
        "payment_date",
        status_label("payment_type", "payments").alias("payment_type"),
        *more,
    )


def load_marks(rows: DataFrame, prior_max=None, lookback_days: int = 0) -> DataFrame:
    """Per payments load, the fact's high-water mark just before that load's run.

    Each run admits the open versions dated on or after the greatest
    payment_date already in the fact. That greatest date, after a run, is the
    greatest payment_date of every load so far: the row holding it always
    opens or extends the newest version of its payment, and it is always
    admitted. So the mark before load L is the greatest date among versions
    opened by earlier loads (and ``prior_max``, the fact's greatest date
    before these loads), less ``lookback_days``; null before the first load.
    ``rows`` may be those versions or the raw payment rows of the same
    loads: a row that opens no version is never dated later than one that
    did, so both give the same running maximum, and the raw rows need no
    history. The result has one row per load: tiny, and safe to broadcast.
    """
    per_load = rows.groupBy("loaded_at").agg(F.max("payment_date").alias("_load_max"))
    # One row per load; a single ordered partition is bounded by the load count.
    earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    running = F.max("_load_max").over(earlier)
    if prior_max is not None:
        running = F.greatest(running, F.lit(str(prior_max)).cast("date"))
    return per_load.select("loaded_at", F.date_sub(running, lookback_days).alias("mark"))


def _versions_with_marks(versions: DataFrame, prior_max=None, lookback_days: int = 0,
                         rows: DataFrame | None = None) -> DataFrame:
    marks = load_marks(versions if rows is None else rows, prior_max, lookback_days)
    # A version's loaded_at is the load that opened it.
    return versions.join(F.broadcast(marks), "loaded_at", "left")


def admitted_versions(new_versions: DataFrame, prior_max=None, lookback_days: int = 0, rows: DataFrame | None = None,
                      deal: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Payment versions the incremental fact takes in, newest per payment.

    ``new_versions`` are the versions opened by the loads being run (all of
    them for a first load). A version enters the fact in the run of the load
    that opened it when its date is on or after that run's mark; the mark only
    its newest admitted version, exactly as upserting load by load would. For all
    but a few payments that is the open version, which needs no look at others: only
    where that one came too late are older versions compared. ``deal`` shuffles those
    by a column ``_slot`` that follows from the payment's number.
    """
    marked = _versions_with_marks(new_versions, prior_max, lookback_days, rows)
    on_time, is_open = F.col("mark").isNull() | (F.col("payment_date") >= F.col("mark")), F.col("valid_to").isNull()
    missed = marked.where(~on_time & is_open).select("payment_id")
    older, by = marked.where(on_time & ~is_open).join(missed, "payment_id", "left_semi"), ["payment_id"]
    if deal is not None:
        older, by = deal(older), ["_slot", "payment_id"]
    # A payment has no more versions than there are loads, so each window is small.
    later = F.lead(F.lit(1)).over(Window.partitionBy(*by).orderBy("valid_from"))
    newest = older.withColumn("_later", later).where("_later is null")
    return marked.where(on_time & is_open).select(*new_versions.columns).unionByName(newest.select(*new_versions.columns))


def fct_payment(
    history: DataFrame,
    lookback_days: int = 0,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    meta: ModelMeta = ModelMeta(),
    payments: DataFrame | None = None,
) -> DataFrame:
    """The payment fact after loading every payments load incrementally, from the full history.

    Passing the raw ``payments`` rows lets the per-load marks come from a
    plain aggregate instead of a second pass over the history.
    """
    return with_audit(payment_rows(admitted_versions(history, None, lookback_days, payments)), run_ts, meta)


def fct_payment_full_refresh(
    history: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS, meta: ModelMeta = ModelMeta()
) -> DataFrame:
    """The payment fact rebuilt in one run from every open payment version."""
    return with_audit(payment_rows(current_rows(history)), run_ts, meta)


def skipped_late_payments(history: DataFrame, payments: DataFrame | None = None) -> DataFrame:
    """Per load, the new payment versions the incremental fact skipped as too old."""
    skipped = _versions_with_marks(history, rows=payments).where(
        F.col("mark").isNotNull() & (F.col("payment_date") < F.col("mark"))
    )
    return skipped.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("skipped_rows"),
        F.coalesce(F.sum("payment_amount"), F.lit(0)).cast("decimal(28,2)").alias("skipped_amount"),
    )
