"""Portfolio reports across sources: arrears, realised yield, people behind registrations, fact against source."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.labels import status_label
from ledgerline.operators.graph import connected_components
from ledgerline.operators.history import current_rows
from ledgerline.plans.calendar import DEFAULT_AS_OF
from ledgerline.plans.warehouse import admitted_versions

MONEY = "decimal(28,2)"


def arrears_roll_rates(loans: DataFrame, loan_history: DataFrame, payment_history: DataFrame,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Loans and amounts moving between arrears buckets from one month end to the next.

    A month end is named by the day after it (``next``). Payments are first
    reduced to the latest day per loan and month, so a loan's window holds at
    most a row per month from each side, and all windows share one shuffle.
    """
    last = (as_of + dt.timedelta(days=1)).replace(day=1)
    first = loans.select(F.trunc(F.min("loaded_at"), "month")).scalar()
    low = F.add_months(F.trunc("valid_from", "month"), 1)
    high = F.least(F.trunc("valid_to", "month"), F.lit(last))  # an open version has no end: least skips nulls
    versions = loan_history.where(low <= high).select(
        "loan_id", F.explode(F.sequence(low, high, F.expr("interval 1 month"))).alias("next"),
        status_label("status", "loans").alias("label"), "loan_amount", "start_date", F.lit(None).cast("date").alias("paid"),
    )
    paid = current_rows(payment_history).where((F.col("payment_amount") > 0) & F.col("loan_id").isNotNull()).groupBy(
        "loan_id", F.add_months(F.trunc("payment_date", "month"), 1).alias("next")
    ).agg(F.max("payment_date").alias("paid"))
    by_month = Window.partitionBy("loan_id").orderBy("next")
    held = versions.unionByName(paid, allowMissingColumns=True).withColumn("paid", F.max("paid").over(by_month)).where("label is not null")
    days = F.datediff(F.date_sub("next", 1), F.coalesce("paid", "start_date"))
    bucket = F.when(days <= 30, "0-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("over 90")
    states = held.withColumn("to_state", F.when(F.col("label") == "Active", bucket).otherwise(F.col("label")))
    moves = states.withColumn("from_state", F.coalesce(F.lag("to_state").over(by_month), F.lit("New")))
    return moves.where(F.col("next") > F.add_months(first, 1)).groupBy(
        F.date_sub("next", 1).alias("month_end"), "from_state", "to_state"
    ).agg(F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").cast(MONEY).alias("amount"))


#: Yearly growth rates (as logarithms) between which roots are looked for: dense near 0, to far beyond any real loan.
RATES = np.sinh(np.linspace(-10.0, 10.0, 4001))


def yearly_yield(days: np.ndarray, flows: np.ndarray) -> float | None:
    """The yearly rate nearest 0 at which the discounted flows sum to 0; None if there is none."""
    flows, days = flows[flows != 0], days[flows != 0] / 365
    if not (flows > 0).any() or not (flows < 0).any():
        return None

    def value(rates: np.ndarray) -> np.ndarray:
        power = -np.outer(rates, days)
        return np.exp(power - power.max(axis=1, keepdims=True)) @ flows  # scaled, which moves no root

    signs = np.sign(np.concatenate([value(part) for part in np.array_split(RATES, 16)]))
    found = list(RATES[signs == 0])
    at = np.flatnonzero(signs[:-1] * signs[1:] < 0)
    if len(at):
        low, high, sign = RATES[at], RATES[at + 1], signs[at]
        for _ in range(80):
            middle = (low + high) / 2
            same = np.sign(value(middle)) == sign
            low, high = np.where(same, middle, low), np.where(same, high, middle)
        found += list((low + high) / 2)
    return float(min(np.expm1(found), key=abs)) if found else None


def _with_yield(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rates = [yearly_yield(np.array([f["day"] for f in row]), np.array([f["flow"] for f in row])) for row in frame["flows"]]
        yield frame.drop(columns="flows").assign(yearly_yield=pd.array(rates, dtype="Float64"))


def matured_loan_yield(loan_history: DataFrame, payment_history: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Realised yearly yield of matured loans per disbursement month.

    Flows are summed per day before a month's are brought together, so a row
    holds no more than one flow for each calendar day.
    """
    matured = current_rows(loan_history).where(F.col("end_date") <= F.lit(as_of)).select(
        "loan_id", F.trunc("start_date", "month").alias("vintage"), "start_date", "loan_amount")
    paid = current_rows(payment_history).where((F.col("payment_date") <= F.lit(as_of)) & F.col("loan_id").isNotNull()).groupBy(
        "loan_id", "payment_date").agg(F.sum("payment_amount").alias("collected"))
    lent = matured.select("vintage", F.col("start_date").alias("date"), F.lit(1).alias("loans"), F.col("loan_amount").cast(MONEY).alias("disbursed"),
                          F.lit(0).cast(MONEY).alias("collected"))
    back = paid.join(matured, "loan_id").select("vintage", F.col("payment_date").alias("date"), F.lit(0).alias("loans"), F.lit(0).cast(MONEY).alias("disbursed"), "collected")
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("disbursed", "collected")]
    daily = lent.unionByName(back).groupBy("vintage", "date").agg(F.sum("loans").alias("loans"), *totals)
    flow = F.struct(F.datediff("date", "vintage").alias("day"), (F.col("collected") - F.col("disbursed")).cast("double").alias("flow"))
    months = daily.groupBy("vintage").agg(F.sum("loans").alias("loans"), *totals, F.collect_list(flow).alias("flows"))
    return months.mapInPandas(_with_yield, f"vintage date, loans long, disbursed {MONEY}, collected {MONEY}, yearly_yield double")


def default_curve(loan_history: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The chance of having defaulted by each age in months of 30 days, running loans counted for as long as they were observed.

    A product-limit estimate: at each age, the share of the loans observed then
    that default is taken off the chance of having come so far. Loans are reduced
    to one row each, and those to counts by age, before anything is ordered.
    """
    label = status_label("status", "loans")
    opened = loan_history.where(F.to_date("valid_from") <= F.lit(as_of)).select("loan_id", "valid_from", "start_date", label.alias("label"))
    left = F.min_by(F.struct("valid_from", "label"), F.when(F.col("label") != "Active", F.col("valid_from")))
    loans = opened.groupBy("loan_id").agg(F.min_by(F.struct("valid_from", "start_date", "label"), "valid_from").alias("first"), left.alias("left"))

    def age(day: Column) -> Column:
        return F.greatest(F.floor(F.datediff(day, F.col("first.start_date")) / 30), F.lit(0)).cast("int")

    seen = loans.where(F.col("first.label") == "Active").select(
        age(F.to_date("first.valid_from")).alias("entry"), age(F.coalesce(F.to_date("left.valid_from"), F.lit(as_of))).alias("exit"),
        (F.coalesce("left.label", F.lit("")) == "Defaulted").cast("long").alias("defaulted"))
    steps = seen.select(F.inline(F.array(
        F.struct(F.col("entry").alias("age"), F.lit(1).alias("enter"), F.lit(0).alias("leave"), F.lit(0).cast("long").alias("defaults")),
        F.struct(F.col("exit").alias("age"), F.lit(0).alias("enter"), F.lit(1).alias("leave"), F.col("defaulted").alias("defaults")))))
    by_age = steps.groupBy("age").agg(*(F.sum(c).alias(c) for c in ("enter", "leave", "defaults")))
    # ages between those at which loans enter or leave have rows too; there are as many as months
    ages = by_age.agg(F.explode(F.sequence(F.min("age"), F.max("age"))).alias("age")).join(by_age, "age", "left")
    upto = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    at_risk = F.sum(zero("enter") - zero("leave")).over(upto) + zero("leave")
    counted = ages.select("age", at_risk.alias("at_risk"), zero("defaults").alias("defaults")).where("at_risk > 0")
    stays = F.product(1 - F.col("defaults") / F.col("at_risk")).over(upto)
    return counted.select("age", "at_risk", "defaults", (1 - stays).alias("default_chance"))


def _rate_days(loan_history: DataFrame, dated: DataFrame) -> DataFrame:
    """Add to each (loan_id, day) row the yearly rates of all days before it, summed up.

    A day has the rate of the version valid at its start, or before the first one
    that version's. Versions and rows are ordered together, per loan.
    """
    by_start = Window.partitionBy("loan_id").orderBy("valid_from")
    begins = F.date_add(F.to_date(F.col("valid_from") - F.expr("interval 1 microsecond")), 1)  # the first day that starts with it
    rates = loan_history.select("loan_id", F.when(F.row_number().over(by_start) == 1, F.lit("1900-01-01").cast("date")).otherwise(begins).alias("day"),
                                "valid_from", F.coalesce("interest_rate", F.lit(0)).cast("decimal(9,4)").alias("rate"))
    order = Window.partitionBy("loan_id").orderBy("day", F.col("valid_from").asc_nulls_last())
    rows = dated.unionByName(rates, allowMissingColumns=True).withColumn("held", F.last("rate", ignorenulls=True).over(order))
    passed = F.lag("held").over(order) * F.datediff("day", F.lag("day").over(order))
    summed = rows.withColumn("passed", passed).withColumn("rate_days", F.coalesce(F.sum("passed").over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
    return summed.where("rate is null").select(*dated.columns, F.col("rate_days").cast("decimal(18,4)").alias("rate_days"))


def loan_statements(loan_history: DataFrame, payment_history: DataFrame) -> DataFrame:
    """Every loan's payments by day, split into interest and principal, with what is left of both after each.

    What a payment leaves decides the next period's interest, so a loan's days are
    worked through in order, as one array. It has no more entries than there are
    payment dates, however many payments a loan gets.
    """
    terms = current_rows(loan_history).select("loan_id", "loan_amount", "start_date")
    paid = current_rows(payment_history).where("payment_amount is not null").groupBy("loan_id", "payment_date").agg(F.sum("payment_amount").cast(MONEY).alias("paid"))
    days = paid.join(terms, "loan_id").withColumn("day", F.greatest("payment_date", "start_date"))
    # the start of each loan's first period: a row without a payment, which alone gives no statement
    starts = terms.withColumn("day", F.col("start_date"))
    dated = _rate_days(loan_history, days.unionByName(starts, allowMissingColumns=True))
    entry = F.struct("payment_date", "paid", "rate_days")  # a null date sorts first
    loans = dated.groupBy("loan_id", "loan_amount").agg(F.sort_array(F.collect_list(entry)).alias("entries"))

    money = lambda c: c.cast(MONEY)
    nothing = F.lit(0).cast(MONEY)
    row = "struct<payment_date:date,paid:decimal(28,2),interest_paid:decimal(28,2),principal_paid:decimal(28,2),interest_due:decimal(28,2),principal:decimal(28,2)>"

    def step(state: Column, now: Column) -> Column:
        passed = (now["rate_days"] - state["rate_days"]).cast("decimal(13,4)")
        # with these precisions the quotient keeps 12 digits, enough to round to cents as the exact one would
        grown = F.round(F.greatest(state["principal"], nothing).cast("decimal(18,2)") * passed / F.lit(36500).cast("decimal(5,0)"), 2)
        due = money(state["interest_due"] + grown)
        interest = F.greatest(F.least(now["paid"], due), nothing)
        left = money(state["principal"] - (now["paid"] - interest))
        done = F.struct(now["payment_date"].alias("payment_date"), now["paid"].alias("paid"), interest.alias("interest_paid"), money(now["paid"] - interest).alias("principal_paid"),
                        money(due - interest).alias("interest_due"), left.alias("principal"))
        return F.struct(now["rate_days"].alias("rate_days"), money(due - interest).alias("interest_due"), left.alias("principal"),
                        F.concat(state["rows"], F.array(done.cast(row))).alias("rows"))

    begin = F.struct(F.col("entries")[0]["rate_days"].alias("rate_days"), nothing.alias("interest_due"), money(F.col("loan_amount")).alias("principal"),
                     F.array().cast(f"array<{row}>").alias("rows"))
    worked = F.aggregate(F.slice("entries", 2, F.size("entries")), begin, step, lambda state: state["rows"])
    return loans.select("loan_id", F.inline(worked))


def person_profiles(customers: DataFrame, customer_history: DataFrame, loan_history: DataFrame, payment_history: DataFrame) -> DataFrame:
    """One profile per person: registrations linked by email, the newest name, loans and repayments.

    Loans and payments are summed per customer number first, so no person's rows meet in one task.
    """
    email = F.lower(F.trim("email"))
    ids = customers.where("customer_id is not null").select("customer_id").distinct()
    linked = connected_components(customers.where(email != "").select("customer_id", email.alias("email_key")).where("customer_id is not null"), "customer_id", "email_key")
    named = current_rows(customer_history).select("customer_id", F.struct("first_name", "last_name", "email").alias("name"), "valid_from")
    lent = current_rows(loan_history).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum(F.when(status_label("status", "loans") == "Active", F.col("loan_amount"))).alias("active_amount"))
    paid = current_rows(payment_history).groupBy("customer_id").agg(F.sum("payment_amount").alias("paid_amount"))
    each = ids.join(linked, "customer_id", "left").join(named, "customer_id", "left").join(lent, "customer_id", "left").join(paid, "customer_id", "left")
    newest = F.max_by("name", F.when(F.col("valid_from").isNotNull(), F.struct("valid_from", -F.col("customer_id"))))
    people = each.groupBy(F.coalesce("component", "customer_id").alias("person_id")).agg(
        F.count(F.lit(1)).alias("registrations"), newest.alias("name"), F.coalesce(F.sum("loans"), F.lit(0)).alias("loans"),
        *(F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("active_amount", "paid_amount")))
    return people.select("person_id", "registrations", "name.*", "loans", "active_amount", "paid_amount")


def payment_reconciliation(payments: DataFrame, payment_history: DataFrame) -> DataFrame:
    """Payments whose row in the incremental fact departs from the newest source row, and why.

    ``skipped_late``: the fact never took in the newest version; ``ignored_edit``:
    the source changed without a later payment date, so no version was opened.
    """
    def state(date: str, amount: str):
        return F.struct(F.col(date).alias("date"), F.col(amount).alias("amount"))

    own = state("payment_date", "payment_amount")
    source = payments.where("payment_id is not null").groupBy("payment_id").agg(F.max_by(own, "loaded_at").alias("source"))
    history = current_rows(payment_history).select("payment_id", own.alias("history"))
    fact = admitted_versions(payment_history, rows=payments).select("payment_id", own.alias("fact"))
    found = source.join(history, "payment_id", "left").join(fact, "payment_id", "left").where(~F.col("fact").eqNullSafe(F.col("source")))
    cause = F.when(F.col("fact").isNull() | ~F.col("fact").eqNullSafe(F.col("history")), "skipped_late").otherwise("ignored_edit")
    return found.select("payment_id", F.col("source.date").alias("source_date"), F.col("source.amount").alias("source_amount"),
                        F.col("fact.date").alias("fact_date"), F.col("fact.amount").alias("fact_amount"), cause.alias("cause"))
