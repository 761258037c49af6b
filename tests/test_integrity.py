"""Histories that break their laws, made up for the test, and how often checking them shuffles the rows."""

from __future__ import annotations

from ledgerline.plans.reports import history_integrity


def test_each_broken_rule_is_found_in_one_shuffle(spark):
    day = "2024-01-0{}".format
    rows = [
        (1, day(1), day(3)), (1, day(3), None),  # sound
        (2, day(1), None), (2, day(2), None),
        (3, day(1), day(4)), (3, day(2), day(5)),
        (4, day(1), day(3)), (4, day(2), day(2)), (4, day(3), None),  # the empty interval overlaps nothing
        (5, day(3), day(2)), (5, day(1), None), (5, day(4), None),
    ]
    history = spark.createDataFrame(rows, "customer_id long, a string, b string").selectExpr("customer_id", "cast(a as timestamp_ntz) valid_from", "cast(b as timestamp_ntz) valid_to")
    found = history_integrity(history, "customers")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ", plan.index("Generate")) == 1  # what is shuffled after that is only the rules found
    assert sorted((r["natural_key"], r["rule"]) for r in found.collect()) == [
        ("2", "overlap"), ("2", "two_open"), ("3", "overlap"), ("4", "empty_interval"), ("5", "empty_interval"), ("5", "overlap"), ("5", "two_open")]
