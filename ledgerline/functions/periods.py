"""Calendar and fiscal periods.

The fiscal year starts on 1 February and is named after the calendar year in
which it ends: 2024-02-01 is the first day of FY2025, quarter 1. Quarters are
Feb-Apr, May-Jul, Aug-Oct and Nov-Jan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 2


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fiscal_year(day: Column | str) -> Column:
    d = _c(day)
    return F.when(F.month(d) < FISCAL_START_MONTH, F.year(d)).otherwise(F.year(d) + 1)


def fiscal_quarter(day: Column | str) -> Column:
    """Fiscal quarter 1-4 as an integer."""
    d = _c(day)
    return (F.floor(F.pmod(F.month(d) - FISCAL_START_MONTH, F.lit(12)) / 3) + 1).cast("int")


def fiscal_quarter_start(day: Column | str) -> Column:
    """True first day of the fiscal quarter holding ``day``."""
    d = _c(day)
    return F.add_months(F.trunc(d, "month"), -F.pmod(F.month(d) - FISCAL_START_MONTH, F.lit(3)))


def fiscal_year_start(day: Column | str) -> Column:
    d = _c(day)
    return F.add_months(F.trunc(d, "month"), -F.pmod(F.month(d) - FISCAL_START_MONTH, F.lit(12)))


def fiscal_quarter_name_fy(day: Column | str) -> Column:
    """Label such as ``FY25-Q1``."""
    d = _c(day)
    return F.concat(
        F.lit("FY"),
        F.substring(fiscal_year(d).cast("string"), 3, 2),
        F.lit("-Q"),
        fiscal_quarter(d).cast("string"),
    )


def month_start(day: Column | str) -> Column:
    return F.trunc(_c(day), "month")


def slice_label(day: Column | str, grain: str) -> Column:
    """Label of the period of ``day`` at a grain.

    year ``2024``; quarter ``20241``; month ``20241`` to ``202412`` (unpadded);
    day ``2024-01-05``.
    """
    d = _c(day)
    if grain == "year":
        return F.year(d).cast("string")
    if grain == "quarter":
        return F.concat(F.year(d).cast("string"), F.quarter(d).cast("string"))
    if grain == "month":
        return F.concat(F.year(d).cast("string"), F.month(d).cast("string"))
    if grain == "day":
        return F.date_format(d, "yyyy-MM-dd")
    raise ValueError(f"unknown grain {grain!r}")
