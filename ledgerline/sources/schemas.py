"""Declared schemas of the four lending sources and of their change histories.

Every source is read with its declared schema, never inferred, so a drifted
extract fails fast instead of silently changing types downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 4)
MONEY_SUM = T.DecimalType(28, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

LOAN_APPLICATIONS = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("application_date", T.DateType()),
        T.StructField("loan_amount_requested", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

LOANS = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("application_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("loan_amount", MONEY),
        T.StructField("interest_rate", RATE),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.StringType()),
        T.StructField("loan_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("payment_amount", MONEY),
        T.StructField("payment_date", T.DateType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class SourceSpec:
    """How one source is keyed, versioned and labelled.

    ``strategy`` is ``"timestamp"`` (a new version opens when ``change_col``
    moves strictly later) or ``"check"`` (a new version opens when any of
    ``check_cols`` differs, null-safely, and starts at the load time).
    ``event_col`` is the business time used for freshness and lag reports.
    """

    name: str
    schema: T.StructType
    key: str
    strategy: str
    change_col: str | None
    check_cols: tuple[str, ...]
    event_col: str
    status_col: str | None
    status_domain: str | None
    ref_cols: tuple[str, ...]


SOURCES: dict[str, SourceSpec] = {
    "customers": SourceSpec(
        "customers", CUSTOMERS, "customer_id", "timestamp", "created_at", (),
        "created_at", None, None, (),
    ),
    "loan_applications": SourceSpec(
        "loan_applications", LOAN_APPLICATIONS, "application_id", "timestamp",
        "updated_at", (), "updated_at", "status", "loan_applications",
        ("customer_id",),
    ),
    "loans": SourceSpec(
        "loans", LOANS, "loan_id", "check", None,
        ("customer_id", "loan_amount", "interest_rate", "start_date", "end_date", "status"),
        "start_date", "status", "loans", ("application_id", "customer_id"),
    ),
    "payments": SourceSpec(
        "payments", PAYMENTS, "payment_id", "timestamp", "payment_date", (),
        "payment_date", "payment_type", "payments", ("loan_id", "customer_id"),
    ),
}


def history_schema(source: str) -> T.StructType:
    """Schema of a change history: the source columns plus the validity interval."""
    return T.StructType(
        list(SOURCES[source].schema.fields)
        + [
            T.StructField("valid_from", T.TimestampNTZType()),
            T.StructField("valid_to", T.TimestampNTZType()),
        ]
    )
