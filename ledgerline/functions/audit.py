"""Audit columns appended to every built table.

``model_metadata`` records who owns the model and when its definition last
changed; ``audit_updated_at`` is the run time and ``audit_created_at`` the
time the table was first built (kept across incremental runs).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("model_metadata", "audit_updated_at", "audit_created_at")


@dataclass(frozen=True)
class ModelMeta:
    created_by: str = "ledgerline"
    updated_by: str = "ledgerline"
    created_date: dt.date = dt.date(2024, 1, 1)
    updated_date: dt.date = dt.date(2024, 1, 1)


DEFAULT_RUN_TS = dt.datetime(2024, 1, 31, 12, 0, 0)


def metadata_struct(meta: ModelMeta) -> Column:
    return F.struct(
        F.lit(meta.created_by).alias("created_by"),
        F.lit(meta.updated_by).alias("updated_by"),
        F.lit(meta.created_date).alias("model_created_date"),
        F.lit(meta.updated_date).alias("model_updated_date"),
    )


def ts_literal(ts: dt.datetime) -> Column:
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def with_audit(
    df: DataFrame,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    meta: ModelMeta = ModelMeta(),
    created_at: Column | None = None,
) -> DataFrame:
    """Append the three audit columns.

    ``created_at`` is the table's first build time on incremental runs (the
    earlier of it and ``run_ts`` is kept); by default it is ``run_ts``.
    """
    now = ts_literal(run_ts)
    created = now if created_at is None else F.least(F.coalesce(created_at, now), now)
    return df.withColumns(
        {
            "model_metadata": metadata_struct(meta),
            "audit_updated_at": now,
            "audit_created_at": created,
        }
    )
