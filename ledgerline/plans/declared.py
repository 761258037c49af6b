"""The seventeen data tests declared on the dimensions and the payment fact: their outcome, and what fails them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.operators.quality import (check_accepted, check_not_null, check_unique, null_rows, repeated_values,
                                          unaccepted_values, union_all, with_examples)

#: Table: its id for versions, its natural id, its number in the source, and the column with accepted values, if any.
DECLARED = {
    "dim_customer": ("customer_scd2_id", "customer_id", "source_customer_number", None, ()),
    "dim_loan_application": ("loan_application_scd2_id", "application_id", "source_application_number", "application_status", ("pending", "approved", "rejected")),
    "dim_loan": ("loan_scd2_id", "loan_id", "source_approved_loan_number", "loan_status", ("active", "paid", "defaulted")),
    "fct_payment": (None, "payment_id", "source_payment_number", "payment_type", ("scheduled", "prepayment")),
}


def declared_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per test: its failures, and whether it passed."""
    found = []
    for name, (version_id, natural_id, number, labelled, values) in DECLARED.items():
        ids = [c for c in (version_id, natural_id, number) if c]
        found += [check_unique(tables[name], name, version_id)] if version_id else []
        found += check_not_null(tables[name], name, ids)
        found += [check_accepted(tables[name], name, labelled, values)] if labelled else []
    return union_all(found)


def declared_test_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per failing test and offending value: the rows that have it, and up to five records by their source number."""
    found = []
    for name, (version_id, natural_id, number, labelled, values) in DECLARED.items():
        table = tables[name]
        rows = [("unique", version_id, repeated_values(table, version_id))] if version_id else []
        rows += [("not_null", c, null_rows(table, c)) for c in (version_id, natural_id, number) if c]
        rows += [("accepted_values", labelled, unaccepted_values(table, labelled, values))] if labelled else []
        found += [with_examples(failing, name, column, test, number) for test, column, failing in rows]
    return union_all(found)
