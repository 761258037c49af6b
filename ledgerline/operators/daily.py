"""Daily loan counts without a day-by-loan range join.

A loan version counts on day ``d`` when it is valid at ``d`` 00:00
(``valid_from <= d < valid_to``) and ``d`` lies in the loan's term
(``disbursement_date <= d <= maturity_date``). Joining every day to every
version is a nested-loop join whose output is loan-days. Instead each
version becomes the closed day range ``[lo, hi]`` on which it counts; it
emits +1 at ``lo`` and -1 after ``hi``, the events are summed per day
(combined map-side, so skew-proof), and a running sum over the calendar's
days gives the count. The window holds one row per day however many loans
there are. A loan's versions never overlap, so a plain count equals a count
of distinct loans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.labels import label_is

STATUS_WORDS = ("active", "paid", "defaulted")


def _first_midnight_on_or_after(ts: Column) -> Column:
    """The first day whose 00:00 is at or after ``ts``."""
    day = F.to_date(ts)
    return F.when(ts == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def counting_ranges(versions: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per version, the first and last calendar day on which it counts.

    Versions that never count (empty range, or a null term date) are dropped.
    The null test is explicit because ``greatest`` and ``least`` skip nulls.
    """
    lo = F.greatest(
        _first_midnight_on_or_after(F.col("valid_from")), F.col("disbursement_date"), F.lit(first_day)
    )
    hi = F.least(
        F.date_sub(_first_midnight_on_or_after(F.col("valid_to")), 1), F.col("maturity_date"), F.lit(last_day)
    )
    return (
        versions.where(F.col("disbursement_date").isNotNull() & F.col("maturity_date").isNotNull())
        .withColumns({"lo": lo, "hi": hi})
        .where(F.col("lo") <= F.col("hi"))
    )


def _event(day: Column, total, disbursed, matured, status: Column, sign) -> Column:
    s = F.lit(sign)
    fields = [
        day.alias("day"),
        (s * total).cast("long").alias("total"),
        F.lit(disbursed).cast("long").alias("disbursed"),
        F.lit(matured).cast("long").alias("matured"),
    ]
    for word in STATUS_WORDS:
        fields.append((s * total * F.when(label_is(status, word), 1).otherwise(0)).cast("long").alias(word))
    return F.struct(*fields)


EVENT_COUNTS = ("total", "disbursed", "matured", *STATUS_WORDS)


def loan_day_events(dim_loan: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """What each version adds to (or takes off) the counts from a ``day`` on: rows to be summed per day.

    ``dim_loan`` needs valid_from, valid_to (far future when open),
    disbursement_date, maturity_date and loan_status.
    """
    ranges = counting_ranges(dim_loan, first_day, last_day)
    status = F.col("loan_status")
    disb_in = F.col("disbursement_date").between(F.col("lo"), F.col("hi"))
    mat_in = F.col("maturity_date").between(F.col("lo"), F.col("hi"))
    events = F.array(
        _event(F.col("lo"), 1, 0, 0, status, 1),
        _event(F.date_add(F.col("hi"), 1), 1, 0, 0, status, -1),
        _event(F.col("disbursement_date"), 0, F.when(disb_in, 1).otherwise(0), 0, status, 0),
        _event(F.col("maturity_date"), 0, 0, F.when(mat_in, 1).otherwise(0), status, 0),
    )
    return ranges.select(F.inline(events))


def counts_by_day(per_day: DataFrame, days: DataFrame) -> DataFrame:
    """Running counts from events summed per ``day``; ``days`` holds ``date_day`` from the first day on."""
    # The calendar is bounded by its days, not by the data; one partition suffices.
    running = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)
    joined = days.join(per_day, days["date_day"] == per_day["day"], "left").drop("day")
    zero = F.lit(0).cast("long")
    return joined.select(
        *[c for c in days.columns],
        F.sum(F.coalesce("total", zero)).over(running).alias("total_loans"),
        F.coalesce("disbursed", zero).alias("total_loans_disbursed"),
        F.sum(F.coalesce("active", zero)).over(running).alias("total_loans_active"),
        F.sum(F.coalesce("paid", zero)).over(running).alias("total_loans_paid"),
        F.sum(F.coalesce("defaulted", zero)).over(running).alias("total_loans_defaulted"),
        F.coalesce("matured", zero).alias("total_loans_matured"),
    )


def loan_day_counts(dim_loan: DataFrame, days: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per calendar day: total_loans, _disbursed, _matured, _active, _paid, _defaulted."""
    events = loan_day_events(dim_loan, first_day, last_day).where(F.col("day") <= F.lit(last_day))
    return counts_by_day(events.groupBy("day").agg(*[F.sum(c).alias(c) for c in EVENT_COUNTS]), days)


def versions_by_day(dim_loan: DataFrame, days: DataFrame, first_day: dt.date, last_day: dt.date,
                    cols: tuple[str, ...], task_rows: int = 10_000_000) -> DataFrame:
    """One row per day and counting version; a day with none gets one row of nulls.

    Each version is expanded over its own counting range, so no comparison
    is made between a day and a version that does not count on it. Empty
    days are those whose running count is zero, so they cost no second expansion.
    A version becomes hundreds of rows, so versions are first dealt over as many
    tasks as their days need, about ``task_rows`` each.
    """
    ranges = counting_ranges(dim_loan, first_day, last_day).select("lo", "hi", *cols)
    total = ranges.agg(F.sum(F.datediff("hi", "lo") + 1)).first()[0] or 0
    if total > task_rows:
        ranges = ranges.repartition(total // task_rows + 1)
    expanded = ranges.select(F.explode(F.sequence("lo", "hi")).alias("date_day"), *cols)
    empty = loan_day_counts(dim_loan, days, first_day, last_day).where("total_loans = 0").select("date_day")
    for c in cols:
        empty = empty.withColumn(c, F.lit(None).cast(dim_loan.schema[c].dataType))
    return expanded.unionByName(empty)
