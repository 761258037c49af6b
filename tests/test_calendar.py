"""Every column of the fiscal calendar against a plain Python count over its days."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from ledgerline.plans import calendar

DAY = dt.timedelta(days=1)
CLOSED = {(1, 1): "New Year's Day", (12, 25): "Christmas Day", (12, 26): "Boxing Day"}


def monday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def months(a: dt.date, b: dt.date) -> int:
    return (b.year - a.year) * 12 + b.month - a.month


def fiscal(day: dt.date) -> tuple[int, int]:
    """Fiscal year and quarter; the year starts in February and is named after its end."""
    quarter = {2: 1, 3: 1, 4: 1, 5: 2, 6: 2, 7: 2, 8: 3, 9: 3, 10: 3, 11: 4, 12: 4, 1: 4}[day.month]
    return (day.year if day.month == 1 else day.year + 1), quarter


def modelled(start: dt.date, end: dt.date, today: dt.date) -> dict[dt.date, dict]:
    """All attributes of each day, found by listing the days of each period."""
    days = [start + DAY * i for i in range((end - start).days)]
    periods: dict[tuple, list[dt.date]] = defaultdict(list)

    def keys(d: dt.date) -> dict[str, tuple]:
        year, quarter = fiscal(d)
        return {"week": ("week", monday(d)), "month": ("month", d.year, d.month), "quarter": ("quarter", d.year, (d.month + 2) // 3), "year": ("year", d.year),
                "fiscal_quarter": ("fiscal_quarter", year, quarter), "fiscal_year": ("fiscal_year", year)}

    for d in days:
        for key in keys(d).values():
            periods[key].append(d)
    quarters = sorted({fiscal(d) for d in days})
    third = set()
    for key, members in periods.items():
        if key[0] == "fiscal_quarter":
            open_days = [d for d in members if d.weekday() < 5 and (d.month, d.day) not in CLOSED]
            third.add((open_days + [d for d in members if d not in open_days])[2])

    rows = {}
    for d in days:
        own = {name: periods[key] for name, key in keys(d).items()}
        year, quarter = fiscal(d)
        left = (own["fiscal_quarter"][-1] - d).days
        week = 12 - left // 7
        short, next_month = f"FY{year % 100:02d}", (d.replace(day=1) + DAY * 32).replace(day=1)
        quarter_close, year_close = own["fiscal_quarter"][-1].replace(day=1), own["fiscal_year"][-1].replace(day=1)
        row = {
            "date_day": d, "date_actual": d, "day_name": d.strftime("%a"), "month_name": d.strftime("%B"),
            "month_actual": d.month, "year_actual": d.year, "quarter_actual": (d.month + 2) // 3,
            "day_of_week": d.isoweekday(), "week_of_year": d.isocalendar().week, "day_of_month": d.day,
            "first_day_of_week": monday(d), "first_day_of_month": d.replace(day=1),
            "fiscal_year": year, "fiscal_quarter": str(quarter), "month_of_fiscal_year": (d.month - 2) % 12 + 1,
            "week_of_fiscal_year": sum(m.weekday() == 0 for m in own["fiscal_year"][1:] if m <= d) + 1,
            "week_of_fiscal_quarter": own["fiscal_quarter"].index(d) // 7,
            "quarter_name": f"{d.year}-Q{(d.month + 2) // 3}", "fiscal_quarter_name": f"{year}-Q{quarter}", "fiscal_quarter_name_fy": f"{short}-Q{quarter}",
            "fiscal_month_name": f"{year}-{d:%b}", "fiscal_month_name_fy": f"{short}-{d:%b}",
            "fiscal_quarter_number_absolute": quarters.index((year, quarter)) + 1,
            "holiday_desc": CLOSED.get((d.month, d.day)), "is_holiday": (d.month, d.day) in CLOSED,
            "last_month_of_fiscal_quarter": quarter_close, "is_first_day_of_last_month_of_fiscal_quarter": d == quarter_close,
            "last_month_of_fiscal_year": year_close, "is_first_day_of_last_month_of_fiscal_year": d == year_close,
            "snapshot_date_fpa": next_month + DAY * 7, "snapshot_date_fpa_fifth": next_month + DAY * 4,
            "snapshot_date_fpa_fourth": next_month + DAY * 3, "snapshot_date_billings": next_month + DAY * 44,
            "days_in_month_count": len(own["month"]), "days_in_fiscal_quarter_count": len(own["fiscal_quarter"]),
            "day_of_fiscal_quarter_normalised": 90 - left, "week_of_fiscal_quarter_normalised": week,
            "week_of_month_normalised": week if week < 5 else week - 4 if week < 9 else week - 8,
            "day_of_fiscal_year_normalised": 365 - (own["fiscal_year"][-1] - d).days,
            "is_first_day_of_fiscal_quarter_week": int(left % 7 == 6 or d == own["fiscal_quarter"][0]),
            "days_until_last_day_of_month": (own["month"][-1] - d).days,
            "is_third_business_day_of_fiscal_quarter": int(d in third),
            "is_last_week_from_current_date": monday(d) == monday(today) - DAY * 7,
            "last_day_of_week": own["week"][-1], "last_day_of_month": own["month"][-1],
        }
        for name in ("quarter", "year", "fiscal_quarter", "fiscal_year"):
            row |= {f"first_day_of_{name}": own[name][0], f"last_day_of_{name}": own[name][-1], f"day_of_{name}": own[name].index(d) + 1}
        rows[d] = row

    now = rows[today]
    for d, row in rows.items():
        row |= {f"current_{name}": now[name] for name in calendar.CURRENT_COLUMNS}
        for period, ordinal in (("month", "day_of_month"), ("quarter", "day_of_fiscal_quarter"), ("year", "day_of_fiscal_year")):
            row[f"is_fiscal_{period}_to_date"] = row[ordinal] <= now[ordinal]
        row |= {
            "fiscal_days_ago": (today - d).days, "fiscal_weeks_ago": (monday(today) - monday(d)).days // 7,
            "fiscal_months_ago": months(d, today),
            # from start to start, rounded, so the first, cut periods count as the next ones do
            "fiscal_quarters_ago": round(months(row["first_day_of_fiscal_quarter"], now["first_day_of_fiscal_quarter"]) / 3),
            "fiscal_years_ago": round(months(row["first_day_of_fiscal_year"], now["first_day_of_fiscal_year"]) / 12),
            "is_current_date": int(d == today),
            "is_last_week_of_prior_quarter": now["first_day_of_fiscal_quarter"] - DAY * 7 <= d < now["first_day_of_fiscal_quarter"],
        }
    return rows


@pytest.mark.parametrize("today", [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2023, 8, 14)])
def test_every_column_of_every_day(spark, monkeypatch, today):
    monkeypatch.setattr(calendar, "HORIZON_YEARS", 4)
    end = today.replace(year=today.year + 4)
    if today == dt.date(2024, 2, 29):
        end = dt.date(2028, 2, 28)
    expected = modelled(calendar.CALENDAR_START, end, today)
    found = [row.asDict() for row in calendar.dim_date(spark, as_of=today).collect()]
    assert len(found) == len(expected)
    audited = set(found[0]) - set(expected[today])
    assert len(set(found[0]) - audited) == 82 and set(expected[today]) <= set(found[0])
    wrong = [(row["date_day"], name, row[name], value) for row in found for name, value in expected[row["date_day"]].items() if row[name] != value]
    assert not wrong, wrong[:10]


def test_a_day_outside_the_calendar_is_refused(spark):
    with pytest.raises(ValueError):
        calendar.dim_date(spark, as_of=dt.date(2016, 12, 31))
