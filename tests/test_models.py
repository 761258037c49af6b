"""Models and forecasts: held-out accuracy, complete assignment, and the forecast's own arithmetic."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from ledgerline import jobs
from ledgerline.functions.labels import status_label
from ledgerline.operators.history import build_history, latest_per_key
from ledgerline.plans import analytics
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.sources.readers import read_source
from ledgerline.sources.schemas import LOANS, SOURCES, history_schema


def test_every_current_customer_gets_one_segment(spark, small):
    seg = jobs.customer_kmeans_segments(spark, small)
    customers = jobs.Lending(spark, small).customer_history().where("valid_to IS NULL").select("customer_id")
    assert seg.count() == customers.count() == seg.select("customer_id").distinct().count()
    assert seg.join(customers, "customer_id", "left_anti").count() == 0
    assert 1 < seg.select("segment").distinct().count() <= 5


def later_loans(histories, as_of):
    """Loans scored half a year before ``as_of`` by a model that knew no more than that day did, with what came of them."""
    at = as_of - dt.timedelta(days=analytics.RISK_DAYS)
    later = analytics.with_outcome(analytics.loan_risk_features(histories, at), histories["loans"], at)
    return analytics.fit_default_risk(histories, at, periods=2).transform(later)


def test_mean_risk_is_near_the_rate_of_later_defaults(spark):
    histories = jobs.Lending(spark, f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01").histories()
    chance, rate = later_loans(histories, dt.date(2024, 1, 31)).select(F.avg(vector_to_array("probability")[1]), F.avg("defaulted")).first()
    assert rate / 2 < chance < rate * 2


def test_risk_model_tells_later_defaults_apart(spark):
    """Over made-up loans of which the dear ones tend to default."""
    ensure_checkpoint_dir(spark)
    rng, first, rows = random.Random(3), dt.date(2022, 1, 1), []
    for loan in range(1500):
        rate = rng.uniform(1, 30)
        row = lambda day, status: (loan, loan, loan, Decimal(1000), Decimal(f"{rate:.4f}"), first, dt.date(2027, 1, 1), status, dt.datetime.combine(day, dt.time(1)))
        rows.append(row(first, "active"))
        if rng.random() < (0.8 if rate > 20 else 0.05):
            rows.append(row(first + dt.timedelta(days=rng.randint(30, 750)), "defaulted"))
    histories = {name: spark.createDataFrame([], history_schema(name)) for name in SOURCES} | {"loans": build_history(spark.createDataFrame(rows, LOANS), "loans").checkpoint()}
    assert BinaryClassificationEvaluator(labelCol="defaulted").evaluate(later_loans(histories, dt.date(2024, 1, 31))) > 0.75


def test_known_versions_of_several_days_share_a_shuffle(spark, small):
    history = jobs.Lending(spark, small).loan_history()
    moments = [dt.datetime(2022, 9, 1), dt.datetime(2023, 6, 1), dt.datetime(2024, 1, 31)]
    known = [analytics.known_at(history, "loan_id", at) for at in moments]
    for at, versions in zip(moments, known, strict=True):
        assert spark_rows(versions) == spark_rows(latest_per_key(history.where(F.col("loaded_at") <= F.lit(at)), ["loan_id"], ["valid_from"]))
    both = known[0].unionByName(known[1]).unionByName(known[2])
    both.collect()
    assert both._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("ReusedExchange") == 2


def test_risk_features_use_nothing_later(spark, small):
    histories = jobs.Lending(spark, small).histories()
    at = dt.date(2023, 3, 31)
    cut = {name: build_history(read_source(spark, small, name).where(F.col("loaded_at") < F.lit(dt.datetime(2023, 4, 1))), name) for name in histories}
    assert_same(spark_rows(analytics.loan_risk_features(histories, at)), spark_rows(analytics.loan_risk_features(cut, at)))


def test_scores_are_probabilities_for_active_loans(spark, small):
    scored = jobs.default_risk_model(spark, small)
    active = jobs.Lending(spark, small).loan_history().where("valid_to IS NULL").where(
        status_label("status", "loans") == "Active")
    assert scored.count() == active.count()
    bad = scored.where((F.col("default_probability") < 0) | (F.col("default_probability") > 1)).count()
    assert bad == 0


def test_forecast_follows_its_definition(spark, small):
    lend = jobs.Lending(spark, small)
    got = {r["month"]: r for r in jobs.collections_forecast(spark, small).collect()}
    loans = lend.loan_history().where("valid_to IS NULL").where(status_label("status", "loans") == "Active").collect()
    pays = lend.payment_history().where("valid_to IS NULL").withColumn(
        "label", status_label("payment_type", "payments")).collect()
    start, end = dt.date(2023, 10, 1), dt.date(2024, 1, 1)
    sched = sum((p["payment_amount"] or Decimal(0)) for p in pays
                if start <= p["payment_date"] < end and p["label"] == "Scheduled")
    prepay = sum((p["payment_amount"] or Decimal(0)) for p in pays
                 if start <= p["payment_date"] < end and p["label"] == "Prepayment")
    loans_now = max(1, sum(1 for ln in loans if ln["end_date"] >= start))
    per_loan = float(sched) / 3 / loans_now
    assert len(got) == 6
    for i in range(1, 7):
        month = dt.date(2024 + (i // 12), 1 + i, 1) if i < 12 else None
        active = sum(1 for ln in loans if ln["end_date"] >= month)
        row = got[month]
        assert row["active_loans"] == active
        assert abs(float(row["scheduled_forecast"]) - round(per_loan * active, 2)) < 0.02
        assert abs(float(row["prepayment_forecast"]) - round(float(prepay) / 3, 2)) < 0.02


def test_audit_sample_is_repeatable(spark, small):
    a = jobs.loan_audit_sample(spark, small)
    b = jobs.loan_audit_sample(spark, small)
    assert sorted(a.collect()) == sorted(b.collect())
