"""The three reporting marts: daily portfolio counts, metrics at four grains
and one profile row per customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.audit import DEFAULT_RUN_TS, ModelMeta, with_audit
from ledgerline.functions.labels import label_is
from ledgerline.functions.periods import slice_label
from ledgerline.operators.daily import loan_day_counts
from ledgerline.operators.ranking import latest_per_group
from ledgerline.plans.calendar import CALENDAR_START, DEFAULT_AS_OF, calendar_days

LOAN_MEASURES = (
    "total_loans",
    "total_loans_disbursed",
    "total_loans_matured",
    "total_loans_active",
    "total_loans_paid",
    "total_loans_defaulted",
)
PAYMENT_MEASURES = ("total_scheduled_payment_amount", "total_prepayment_payment_amount", "total_payment_amount")
GRAINS = ("year", "quarter", "month", "day")


def daily_loan_counts(spark: SparkSession, dim_loan: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                      start: dt.date = CALENDAR_START) -> DataFrame:
    days = calendar_days(spark, start, as_of)
    return loan_day_counts(dim_loan, days, start, as_of)


def performance_report(counts: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS, meta: ModelMeta = ModelMeta()) -> DataFrame:
    """The performance mart from loan counts per day."""
    out = counts.select(
        "date_day", "date_actual", "day_name", "month_actual", "year_actual", "quarter_actual",
        "total_loans", "total_loans_disbursed", "total_loans_active", "total_loans_paid",
        "total_loans_defaulted", "total_loans_matured",
    )
    return with_audit(out, run_ts, meta)


def mart_loan_performance(
    spark: SparkSession,
    dim_loan: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    start: dt.date = CALENDAR_START,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    meta: ModelMeta = ModelMeta(),
) -> DataFrame:
    """Per calendar day through ``as_of``: loans in term, disbursed, matured and by status."""
    return performance_report(daily_loan_counts(spark, dim_loan, as_of, start), run_ts, meta)


def payment_amounts(fact: DataFrame) -> DataFrame:
    """What each payment adds to its ``day``: for each measure an amount and whether there is one."""
    amount = F.col("payment_amount")
    zero = F.lit(0).cast("decimal(18,2)")
    values = [F.when(F.col("payment_type") == label, amount).otherwise(zero) for label in ("Scheduled", "Prepayment")] + [amount]
    return fact.select(
        F.col("payment_date").alias("day"),
        *(F.coalesce(v, zero).cast("decimal(28,2)").alias(c) for c, v in zip(PAYMENT_MEASURES, values, strict=True)),
        *(v.isNotNull().cast("long").alias(f"n_{c}") for c, v in zip(PAYMENT_MEASURES, values, strict=True)),
    )


def payments_by_day(totals: DataFrame) -> DataFrame:
    """Amounts per ``date_day`` from sums of `payment_amounts`; null where no payment has an amount."""
    return totals.select(F.col("day").alias("date_day"), *(F.when(F.col(f"n_{c}") > 0, F.col(c)).alias(c) for c in PAYMENT_MEASURES))


def daily_payments(fact: DataFrame) -> DataFrame:
    """Per payment date: scheduled, prepayment and total amounts (other types in the total only)."""
    amounts = payment_amounts(fact)
    return payments_by_day(amounts.groupBy("day").agg(*(F.sum(c).alias(c) for c in amounts.columns if c != "day")))


def daily_payers(fact: DataFrame) -> DataFrame:
    """Per payment date, distinct paying customers by payment type.

    Deduplicating (date, customer) pairs first keeps the distinct count a
    plain aggregate; the pairs are spread over dates, so no group dominates.
    """
    pairs = fact.select(
        "payment_date",
        "customer_id",
        (F.col("payment_type") == "Scheduled").cast("int").alias("s"),
        (F.col("payment_type") == "Prepayment").cast("int").alias("p"),
    )
    per_payer = pairs.groupBy("payment_date", "customer_id").agg(F.max("s").alias("s"), F.max("p").alias("p"))
    return per_payer.groupBy("payment_date").agg(
        F.sum("s").cast("long").alias("count_scheduled_payment_customer"),
        F.sum("p").cast("long").alias("count_prepayment_payment_customer"),
    )


def stack_slices(**frames: DataFrame) -> DataFrame:
    """Stack per-grain frames, tagging each row with its grain in ``time_slice``; duplicates kept."""
    out = None
    for grain, frame in frames.items():
        tagged = frame.withColumn("time_slice", F.lit(grain))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def time_slices(daily: DataFrame, chronological: bool = False) -> DataFrame:
    """Sum daily measures by year, quarter, month and day, ranking labels within each grain.

    Each day is stacked once per grain and all grains are summed in one
    aggregation over a table bounded by the calendar. By default labels are
    ranked newest first as text (so months run 9, 8, ..., 2, 12, 11, 10, 1);
    ``chronological`` ranks them by the period's true start.
    """
    stacked = daily.select(
        F.inline(
            F.array(*[F.struct(F.lit(g).alias("time_slice"), slice_label("date_day", g).alias("time_value")) for g in GRAINS])
        ),
        "date_day",
        *LOAN_MEASURES,
        *PAYMENT_MEASURES,
    )
    summed = stacked.groupBy("time_slice", "time_value").agg(
        *[F.sum(c).cast("long").alias(c) for c in LOAN_MEASURES],
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in PAYMENT_MEASURES],
        F.min("date_day").alias("_period_start"),
    )
    order = F.col("_period_start").desc() if chronological else F.col("time_value").desc()
    ranked = summed.withColumn(
        "time_order", F.row_number().over(Window.partitionBy("time_slice").orderBy(order))
    )
    return ranked.drop("_period_start")


def mart_loan_metric(
    spark: SparkSession,
    dim_loan: DataFrame,
    fact: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    start: dt.date = CALENDAR_START,
    chronological: bool = False,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    meta: ModelMeta = ModelMeta(),
    audit: bool = True,
) -> DataFrame:
    """Loan counts and payment amounts summed by year, quarter, month and day.

    Loan counts are loan-days when summed over a period. Payments dated
    outside the calendar's days are dropped; days without payments have null
    amounts.
    """
    counts = daily_loan_counts(spark, dim_loan, as_of, start)
    return metric_report(counts, daily_payments(fact), chronological, run_ts, meta, audit)


def metric_report(counts: DataFrame, payments: DataFrame, chronological: bool = False, run_ts: dt.datetime = DEFAULT_RUN_TS,
                  meta: ModelMeta = ModelMeta(), audit: bool = True) -> DataFrame:
    """The metric mart from loan counts and payment amounts per day."""
    # Both sides are bounded by the calendar's days.
    daily = counts.join(payments, "date_day", "left")
    out = time_slices(daily, chronological).select(
        "time_slice", "time_value", *LOAN_MEASURES, *PAYMENT_MEASURES, F.col("time_order").cast("int")
    )
    return with_audit(out, run_ts, meta) if audit else out


def application_summary(dim_application: DataFrame) -> DataFrame:
    """Per customer: latest submission date and number of current applications."""
    return (
        dim_application.where("is_current")
        .groupBy("customer_id")
        .agg(
            F.max("application_submit_date").alias("last_application_date"),
            F.count(F.lit(1)).alias("loan_application_count"),
        )
    )


def loan_summary(dim_loan: DataFrame, current_only: bool = False) -> DataFrame:
    """Per customer: distinct loans, and distinct loans with a version in each status.

    Flags are first reduced per loan, then summed per customer: two plain
    aggregations, each combined map-side, instead of several distinct counts.
    """
    src = dim_loan.where("is_current") if current_only else dim_loan
    flags = {w: F.max(F.when(label_is("loan_status", w), 1).otherwise(0)).alias(w) for w in ("active", "paid", "defaulted")}
    active_amount = F.sum(
        F.when(label_is("loan_status", "active"), F.col("approved_loan_amount"))
    ).alias("active_amount")
    per_loan = src.groupBy("customer_id", "loan_id").agg(*flags.values(), active_amount)
    return per_loan.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum("active").cast("long").alias("total_loans_active"),
        F.sum("paid").cast("long").alias("total_loans_paid"),
        F.sum("defaulted").cast("long").alias("total_loans_defaulted"),
        F.coalesce(F.sum("active_amount"), F.lit(0)).cast("decimal(28,2)").alias("total_active_loan_amount"),
    )


def active_exposure(dim_loan: DataFrame) -> DataFrame:
    """Per customer, approved amount summed over every active version, current or not."""
    return dim_loan.groupBy("customer_id").agg(
        F.coalesce(
            F.sum(F.when(label_is("loan_status", "active"), F.col("approved_loan_amount"))), F.lit(0)
        ).cast("decimal(28,2)").alias("total_active_loan_amount")
    )


def last_payment(fact: DataFrame) -> DataFrame:
    """Each customer's latest payment; ties go to the greatest payment number."""
    return latest_per_group(
        fact,
        ["customer_id"],
        ["payment_date", "source_payment_number"],
        ["payment_date", "payment_type", "payment_amount"],
    ).select(
        "customer_id",
        F.col("payment_date").alias("last_payment_date"),
        F.col("payment_type").alias("last_payment_type"),
        F.col("payment_amount").alias("last_payment_amount"),
    )


def mart_customer_segmentation(
    dim_customer: DataFrame,
    dim_application: DataFrame,
    dim_loan: DataFrame,
    fact: DataFrame,
    current_only: bool = False,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    meta: ModelMeta = ModelMeta(),
) -> DataFrame:
    """One profile row per current customer: applications, loans by status, latest payment.

    Every feature is aggregated per customer before joining, so each join is
    one-to-one on the hashed customer_id and the joins share one partitioning.
    """
    base = dim_customer.where("is_current").select("customer_id", "email", "first_name", "last_name")
    loans = loan_summary(dim_loan, current_only).drop("total_active_loan_amount")
    out = (
        base.join(application_summary(dim_application), "customer_id", "left")
        .join(loans, "customer_id", "left")
        .join(last_payment(fact), "customer_id", "left")
        .select(
            "customer_id", "email", "first_name", "last_name", "last_application_date",
            "loan_application_count", "total_loans", "total_loans_active", "total_loans_paid",
            "total_loans_defaulted", "last_payment_date", "last_payment_type", "last_payment_amount",
        )
    )
    return with_audit(out, run_ts, meta)
