"""Realised yield: hand-worked flows, and every reported rate discounts its month's flows to 0."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline import jobs
from ledgerline.plans.portfolio import loan_statements, yearly_yield
from ledgerline.plans.warehouse import loan_history, payment_history
from ledgerline.sources.readers import read_source


@pytest.mark.parametrize("flows,rate", [
    ({0: -100, 365: 110}, 0.1),
    ({0: -100, 365: 10, 730: 110}, 0.1),
    ({0: -100, 365: 50}, -0.5),
    ({0: -100, 365: 230, 730: -132}, 0.1),  # also 0.2
    ({0: -100}, None),
    ({0: -100, 365: 100}, 0.0),
])
def test_yield_of_hand_worked_flows(flows, rate):
    got = yearly_yield(np.array(list(flows)), np.array(list(flows.values()), float))
    assert got == (None if rate is None else pytest.approx(rate, abs=1e-9))


def test_reported_rates_balance_the_flows(spark, small):
    loans = {r.loan_id: r for r in jobs.snapshot_loans(spark, small).where("valid_to is null and end_date <= '2024-01-31'").collect()}
    flows: dict = {}
    for r in loans.values():
        flows.setdefault(r.start_date.replace(day=1), []).append((r.start_date, -float(r.loan_amount)))
    for p in jobs.snapshot_payments(spark, small).where("valid_to is null and payment_date <= '2024-01-31' and payment_amount is not null").collect():
        if p.loan_id in loans:
            flows[loans[p.loan_id].start_date.replace(day=1)].append((p.payment_date, float(p.payment_amount)))
    got = jobs.matured_loan_yield(spark, small).collect()
    assert {r.vintage for r in got} == set(flows) and sum(r.loans for r in got) == len(loans)
    for r in got:
        own = flows[r.vintage]
        assert float(r.collected - r.disbursed) == pytest.approx(sum(a for _, a in own), abs=0.01)
        if r.yearly_yield is not None:
            terms = [a * (1 + r.yearly_yield) ** (-(d - r.vintage).days / 365) for d, a in own]
            assert abs(sum(terms)) <= 1e-6 * sum(map(abs, terms))
        else:
            assert all(a <= 0 for _, a in own)


def test_statements_sum_the_payments_once(spark, small):
    loans, payments = (read_source(spark, small, name) for name in ("loans", "payments"))
    plan = loan_statements(loan_history(loans), payment_history(payments))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet [payment_id") == 1
