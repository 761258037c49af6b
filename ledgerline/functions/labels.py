"""Status and payment-type labels.

Raw status text is free-form. A label is chosen by the first rule whose word
the lower-cased value contains; anything else, null included, gets the
domain's fallback label. Containment is deliberate: ``inactive`` reads as
Active and ``closed - paid`` as Paid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per domain: ordered (word, label) rules, then the fallback label.
STATUS_RULES: dict[str, tuple[tuple[tuple[str, str], ...], str]] = {
    "loan_applications": (
        (("pending", "Pending"), ("approved", "Approved"), ("rejected", "Rejected")),
        "Other Loan Application Status",
    ),
    "loans": (
        (("active", "Active"), ("paid", "Paid"), ("defaulted", "Defaulted")),
        "Other Loan Status",
    ),
    "payments": (
        (("scheduled", "Scheduled"), ("prepayment", "Prepayment")),
        "Other Loan Status",
    ),
}
# Label for a domain that has no rules.
OTHER = "Other"


def rules_for(domain: str) -> tuple[tuple[tuple[str, str], ...], str]:
    """Rules of the first known domain name that ``domain`` contains."""
    for name, rules in STATUS_RULES.items():
        if name in domain:
            return rules
    return (), OTHER


def status_label(col: Column | str, domain: str) -> Column:
    """Label of a raw status value in ``domain`` (one of ``STATUS_RULES``)."""
    rules, fallback = rules_for(domain)
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    expr = None
    for word, label in rules:
        cond = c.contains(word)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(fallback)
    return expr.otherwise(F.lit(fallback))


def fallback_label(domain: str) -> str:
    return rules_for(domain)[1]


def label_is(col: Column | str, word: str) -> Column:
    """True when a label, compared in lower case, equals ``word``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c) == F.lit(word)
