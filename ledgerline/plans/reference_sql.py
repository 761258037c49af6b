"""Plain SQL statements of what some jobs return, for checking the jobs.

The statements are written the direct way (a range join for daily counts,
window functions replaying the change rules, a four-way union for the
grains) over the four source tables registered as views under their names.
Shared definitions (the histories, the incremental fact, the daily
measures) are named CTEs kept in their own files and substituted where a
statement names them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = ("history_customers", "history_loan_applications", "history_loans", "history_payments",
          "fact_payments", "daily_measures")


def _shared(name: str, lookback_days: int) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    text = "\n".join(line for line in lines if not line.startswith("--"))
    return text.replace("{lookback_days}", str(lookback_days))


def render(name: str, lookback_days: int = 0) -> str:
    """The statement in ``sql/<name>.sql`` with the shared CTEs filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return text.format(**{s: _shared(s, lookback_days) for s in SHARED})
