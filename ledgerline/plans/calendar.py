"""The fiscal calendar dimension.

One row per day from ``start`` up to, but excluding, ``as_of`` plus 100
years. Period bounds, ordinals and lengths are those of the days present, so
the first and last periods are cut short where the calendar starts or ends.
As the days are gap-free, every bound is the true period bound clipped to the
calendar, which is computed per row with no window; only the business-day
rank needs one, partitioned by fiscal quarter. ``as_of`` is "today": the
``current_*`` columns repeat its row and the comparison columns measure each
day against it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.audit import DEFAULT_RUN_TS, ModelMeta, with_audit
from ledgerline.functions.periods import fiscal_quarter, fiscal_quarter_start, fiscal_year, fiscal_year_start

CALENDAR_START = dt.date(2017, 1, 1)
DEFAULT_AS_OF = dt.date(2024, 1, 31)
HORIZON_YEARS = 100

# Fixed-date holidays: (month, day, description).
HOLIDAYS = ((1, 1, "New Year's Day"), (12, 25, "Christmas Day"), (12, 26, "Boxing Day"))

# Attributes of today's row repeated on every day, as current_<name>.
CURRENT_COLUMNS = (
    "date_actual",
    "day_name",
    "first_day_of_week",
    "day_of_fiscal_quarter_normalised",
    "week_of_fiscal_quarter_normalised",
    "week_of_fiscal_quarter",
    "fiscal_year",
    "first_day_of_fiscal_year",
    "fiscal_quarter_name_fy",
    "first_day_of_month",
    "first_day_of_fiscal_quarter",
    "days_in_fiscal_quarter_count",
    "day_of_month",
    "day_of_fiscal_quarter",
    "day_of_fiscal_year",
)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One ``date_day`` per day from ``start`` up to, but excluding, ``end``."""
    n = (end - start).days
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def calendar_days(spark: SparkSession, start: dt.date, through: dt.date) -> DataFrame:
    """Days from ``start`` through ``through`` with their calendar parts."""
    d = F.col("date_day")
    return date_spine(spark, start, through + dt.timedelta(days=1)).select(
        "date_day",
        d.alias("date_actual"),
        F.date_format(d, "E").alias("day_name"),
        F.month(d).alias("month_actual"),
        F.year(d).alias("year_actual"),
        F.quarter(d).alias("quarter_actual"),
    )


def _clip_lo(c: Column, lo: dt.date) -> Column:
    return F.greatest(c, F.lit(lo))


def _clip_hi(c: Column, hi: dt.date) -> Column:
    return F.least(c, F.lit(hi))


def _weeks_between(a: Column, b: Column) -> Column:
    """Mondays crossed going from ``a`` to ``b``."""
    return (F.datediff(F.trunc(b, "week"), F.trunc(a, "week")) / 7).cast("int")


def _months_between(a: Column, b: Column) -> Column:
    return (F.year(b) * 12 + F.month(b)) - (F.year(a) * 12 + F.month(a))


def calendar_attributes(spark: SparkSession, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """The 57 per-day attributes, before comparison with today."""
    last = end_exclusive - dt.timedelta(days=1)
    d = F.col("date_day")
    fy, fq = fiscal_year(d), fiscal_quarter(d)
    fq_start = fiscal_quarter_start(d)
    fy_start = fiscal_year_start(d)
    q_start = F.make_date(F.year(d), (F.quarter(d) - 1) * 3 + 1, F.lit(1))
    y_start = F.make_date(F.year(d), F.lit(1), F.lit(1))
    holiday = None
    for month, day, desc in HOLIDAYS:
        cond = (F.month(d) == month) & (F.dayofmonth(d) == day)
        holiday = F.when(cond, F.lit(desc)) if holiday is None else holiday.when(cond, F.lit(desc))

    stage1 = date_spine(spark, start, end_exclusive).select(
        "date_day",
        d.alias("date_actual"),
        F.date_format(d, "E").alias("day_name"),
        F.month(d).alias("month_actual"),
        F.year(d).alias("year_actual"),
        F.quarter(d).alias("quarter_actual"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.trunc(d, "week").alias("first_day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        fy.alias("fiscal_year"),
        fq.cast("string").alias("fiscal_quarter"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.trunc(d, "month").alias("first_day_of_month"),
        _clip_hi(F.last_day(d), last).alias("last_day_of_month"),
        _clip_lo(y_start, start).alias("first_day_of_year"),
        _clip_hi(F.date_sub(F.add_months(y_start, 12), 1), last).alias("last_day_of_year"),
        _clip_lo(q_start, start).alias("first_day_of_quarter"),
        _clip_hi(F.date_sub(F.add_months(q_start, 3), 1), last).alias("last_day_of_quarter"),
        _clip_lo(fq_start, start).alias("first_day_of_fiscal_quarter"),
        _clip_hi(F.date_sub(F.add_months(fq_start, 3), 1), last).alias("last_day_of_fiscal_quarter"),
        _clip_lo(fy_start, start).alias("first_day_of_fiscal_year"),
        _clip_hi(F.date_sub(F.add_months(fy_start, 12), 1), last).alias("last_day_of_fiscal_year"),
        F.when(F.month(d) == 1, 12).otherwise(F.month(d) - 1).alias("month_of_fiscal_year"),
        _clip_hi(F.date_add(F.trunc(d, "week"), 6), last).alias("last_day_of_week"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.concat(fy.cast("string"), F.lit("-Q"), fq.cast("string")).alias("fiscal_quarter_name"),
        F.concat(F.lit("FY"), F.substring(fy.cast("string"), 3, 2), F.lit("-Q"), fq.cast("string")).alias(
            "fiscal_quarter_name_fy"
        ),
        ((fy * 4 + fq) - F.lit(0)).alias("_fq_index"),
        F.concat(fy.cast("string"), F.lit("-"), F.date_format(d, "MMM")).alias("fiscal_month_name"),
        F.concat(F.lit("FY"), F.substring(fy.cast("string"), 3, 2), F.lit("-"), F.date_format(d, "MMM")).alias(
            "fiscal_month_name_fy"
        ),
        holiday.alias("holiday_desc"),
        holiday.isNotNull().alias("is_holiday"),
    )
    first_index = fiscal_year(F.lit(start)) * 4 + fiscal_quarter(F.lit(start))
    days_left_fq = F.datediff(F.col("last_day_of_fiscal_quarter"), d)
    wq = (F.lit(12) - F.floor(days_left_fq / 7)).cast("int")
    business = (F.col("day_of_week") < 6) & ~F.col("is_holiday")
    quarter_window = Window.partitionBy("fiscal_year", "fiscal_quarter").orderBy(
        F.when(business, d).asc_nulls_last(), d.asc()
    )
    stage2 = stage1.withColumns(
        {
            "day_of_quarter": F.datediff(d, F.col("first_day_of_quarter")) + 1,
            "day_of_year": F.datediff(d, F.col("first_day_of_year")) + 1,
            "day_of_fiscal_quarter": F.datediff(d, F.col("first_day_of_fiscal_quarter")) + 1,
            "day_of_fiscal_year": F.datediff(d, F.col("first_day_of_fiscal_year")) + 1,
            "week_of_fiscal_year": _weeks_between(F.col("first_day_of_fiscal_year"), d) + 1,
            "week_of_fiscal_quarter": F.floor(F.datediff(d, F.col("first_day_of_fiscal_quarter")) / 7).cast("int"),
            "fiscal_quarter_number_absolute": (F.col("_fq_index") - first_index + 1).cast("int"),
            "last_month_of_fiscal_quarter": F.trunc(F.col("last_day_of_fiscal_quarter"), "month"),
            "is_first_day_of_last_month_of_fiscal_quarter": F.trunc(F.col("last_day_of_fiscal_quarter"), "month") == d,
            "last_month_of_fiscal_year": F.trunc(F.col("last_day_of_fiscal_year"), "month"),
            "is_first_day_of_last_month_of_fiscal_year": F.trunc(F.col("last_day_of_fiscal_year"), "month") == d,
            "snapshot_date_fpa": F.date_add(F.add_months(F.col("first_day_of_month"), 1), 7),
            "snapshot_date_fpa_fifth": F.date_add(F.add_months(F.col("first_day_of_month"), 1), 4),
            "snapshot_date_fpa_fourth": F.date_add(F.add_months(F.col("first_day_of_month"), 1), 3),
            "snapshot_date_billings": F.date_add(F.add_months(F.col("first_day_of_month"), 1), 44),
            "days_in_month_count": (
                F.datediff(F.col("last_day_of_month"), _clip_lo(F.col("first_day_of_month"), start)) + 1
            ).cast("long"),
            "days_in_fiscal_quarter_count": (
                F.datediff(F.col("last_day_of_fiscal_quarter"), F.col("first_day_of_fiscal_quarter")) + 1
            ).cast("long"),
            "week_of_month_normalised": F.when(wq < 5, wq).when(wq < 9, wq - 4).otherwise(wq - 8),
            "day_of_fiscal_quarter_normalised": F.lit(90) - days_left_fq,
            "week_of_fiscal_quarter_normalised": wq,
            "day_of_fiscal_year_normalised": F.lit(365) - F.datediff(F.col("last_day_of_fiscal_year"), d),
            "is_first_day_of_fiscal_quarter_week": F.when(
                (F.pmod(days_left_fq, F.lit(7)) == 6) | (d == F.col("first_day_of_fiscal_quarter")), 1
            ).otherwise(0),
            "days_until_last_day_of_month": F.datediff(F.col("last_day_of_month"), d),
            "is_third_business_day_of_fiscal_quarter": F.when(F.row_number().over(quarter_window) == 3, 1).otherwise(0),
        }
    )
    return stage2.drop("_fq_index")


ATTRIBUTE_ORDER = (
    "date_day date_actual day_name month_actual year_actual quarter_actual day_of_week first_day_of_week "
    "week_of_year day_of_month day_of_quarter day_of_year fiscal_year fiscal_quarter day_of_fiscal_quarter "
    "day_of_fiscal_year month_name first_day_of_month last_day_of_month first_day_of_year last_day_of_year "
    "first_day_of_quarter last_day_of_quarter first_day_of_fiscal_quarter last_day_of_fiscal_quarter "
    "first_day_of_fiscal_year last_day_of_fiscal_year week_of_fiscal_year week_of_fiscal_quarter "
    "month_of_fiscal_year last_day_of_week quarter_name fiscal_quarter_name fiscal_quarter_name_fy "
    "fiscal_quarter_number_absolute fiscal_month_name fiscal_month_name_fy holiday_desc is_holiday "
    "last_month_of_fiscal_quarter is_first_day_of_last_month_of_fiscal_quarter last_month_of_fiscal_year "
    "is_first_day_of_last_month_of_fiscal_year snapshot_date_fpa snapshot_date_fpa_fifth "
    "snapshot_date_fpa_fourth snapshot_date_billings days_in_month_count days_in_fiscal_quarter_count "
    "week_of_month_normalised day_of_fiscal_quarter_normalised week_of_fiscal_quarter_normalised "
    "day_of_fiscal_year_normalised is_first_day_of_fiscal_quarter_week days_until_last_day_of_month "
    "is_third_business_day_of_fiscal_quarter is_last_week_from_current_date"
).split()


def dim_date(
    spark: SparkSession,
    as_of: dt.date = DEFAULT_AS_OF,
    start: dt.date = CALENDAR_START,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    meta: ModelMeta = ModelMeta(),
) -> DataFrame:
    """The full fiscal calendar: 57 attributes, 15 of today's and 10 comparisons with today."""
    end = dt.date(as_of.year + HORIZON_YEARS, as_of.month, 1) + dt.timedelta(days=as_of.day - 1) \
        if not (as_of.month == 2 and as_of.day == 29) else dt.date(as_of.year + HORIZON_YEARS, 2, 28)
    if not (start <= as_of < end):
        raise ValueError(f"as_of {as_of} lies outside the calendar")
    today = F.lit(as_of)
    attrs = calendar_attributes(spark, start, end).withColumn(
        "is_last_week_from_current_date", F.trunc(F.col("date_day"), "week") == F.trunc(F.date_sub(today, 7), "week")
    )
    # Today's row, as one scalar subquery of a struct.
    today_row = attrs.where(F.col("date_day") == today).select(F.struct(*CURRENT_COLUMNS)).scalar()
    # Selected once as a column, so the subquery runs once, not once per field.
    joined = attrs.select(*ATTRIBUTE_ORDER, today_row.alias("_today")).select(
        *ATTRIBUTE_ORDER, *[F.col("_today").getField(c).alias(f"current_{c}") for c in CURRENT_COLUMNS]
    )
    d = F.col("date_actual")
    out = joined.withColumns(
        {
            "is_fiscal_month_to_date": F.col("day_of_month") <= F.col("current_day_of_month"),
            "is_fiscal_quarter_to_date": F.col("day_of_fiscal_quarter") <= F.col("current_day_of_fiscal_quarter"),
            "is_fiscal_year_to_date": F.col("day_of_fiscal_year") <= F.col("current_day_of_fiscal_year"),
            "fiscal_days_ago": F.datediff(today, d),
            "fiscal_weeks_ago": _weeks_between(d, today),
            "fiscal_months_ago": _months_between(F.col("first_day_of_month"), F.col("current_first_day_of_month")),
            "fiscal_quarters_ago": F.round(
                _months_between(F.col("first_day_of_fiscal_quarter"), F.col("current_first_day_of_fiscal_quarter")) / 3,
                0,
            ).cast("int"),
            "fiscal_years_ago": F.round(
                _months_between(F.col("first_day_of_fiscal_year"), F.col("current_first_day_of_fiscal_year")) / 12,
                0,
            ).cast("int"),
            "is_current_date": F.when(d == today, 1).otherwise(0),
            "is_last_week_of_prior_quarter": d.between(
                F.date_sub(F.col("current_first_day_of_fiscal_quarter"), 7),
                F.date_sub(F.col("current_first_day_of_fiscal_quarter"), 1),
            ),
        }
    )
    return with_audit(out, run_ts, meta)
