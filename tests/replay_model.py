"""Plain-Python models of the load-by-load rules, used to check the Spark jobs.

They apply one load at a time exactly as the rules read, with no cleverness,
so agreement with the closed-form Spark operators is a meaningful check.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd

from ledgerline.sources.schemas import SOURCES


def _none(v):
    if v is None or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def replay_history(rows: pd.DataFrame, source: str) -> list[dict]:
    """Apply each load in loaded_at order to a history held in plain dicts."""
    spec = SOURCES[source]
    cols = spec.schema.fieldNames()
    recs = [{c: _none(r[c]) for c in cols} for r in rows.to_dict("records")]
    recs = [r for r in recs if r[spec.key] is not None]
    by_load: dict = {}
    for r in recs:
        by_load.setdefault(r["loaded_at"], {})[r[spec.key]] = r  # copies are identical
    history: list[dict] = []
    open_version: dict = {}
    for load in sorted(by_load):
        for key, r in by_load[load].items():
            cur = open_version.get(key)
            if spec.strategy == "timestamp":
                change = r[spec.change_col]
                if change is None:
                    continue
                start = change if isinstance(change, dt.datetime) else dt.datetime.combine(change, dt.time())
                if cur is not None and not start > cur["valid_from"]:
                    continue
            else:
                start = load
                if cur is not None and all(r[c] == cur[c] for c in spec.check_cols):
                    continue
            if cur is not None:
                cur["valid_to"] = start
            new = dict(r, valid_from=start, valid_to=None)
            history.append(new)
            open_version[key] = new
    return history


def replay_fact(rows: pd.DataFrame, lookback_days: int = 0) -> dict:
    """Run the incremental payment fact once per load; return payment_id -> version."""
    spec = SOURCES["payments"]
    cols = spec.schema.fieldNames()
    recs = [{c: _none(r[c]) for c in cols} for r in rows.to_dict("records")]
    loads = sorted({r["loaded_at"] for r in recs})
    fact: dict = {}
    for load in loads:
        upto = pd.DataFrame([r for r in recs if r["loaded_at"] <= load], columns=cols)
        hist = replay_history(upto, "payments")
        mark = max((v["payment_date"] for v in fact.values()), default=None)
        if mark is not None:
            mark = mark - dt.timedelta(days=lookback_days)
        for v in hist:
            if v["valid_to"] is None and (mark is None or v["payment_date"] >= mark):
                fact[v["payment_id"]] = v
    return fact
