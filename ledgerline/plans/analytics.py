"""Estimates, samples, entity resolution and models over the lending tables.

Estimates use mergeable sketches; models use Spark ML, which trains with
distributed passes over the data; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.labels import label_is, status_label
from ledgerline.operators.daily import counting_ranges
from ledgerline.operators.graph import connected_components
from ledgerline.operators.history import current_rows
from ledgerline.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters, stratified_sample
from ledgerline.plans.calendar import DEFAULT_AS_OF, date_spine
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.sources.schemas import SOURCES

LOADING_START = dt.date(2022, 1, 3)


def approx_daily_payers(payment_history: DataFrame) -> DataFrame:
    """Per payment date, an estimate of distinct paying customers."""
    return (
        current_rows(payment_history)
        .groupBy("payment_date")
        .agg(approx_distinct("customer_id").cast("long").alias("payers"))
    )


def approx_payment_quantiles(payment_history: DataFrame) -> DataFrame:
    """Per month and payment-type label: row count and approximate p50, p90, p99 amounts."""
    cur = current_rows(payment_history).where(F.col("payment_amount").isNotNull())
    q = approx_quantiles("payment_amount", (0.5, 0.9, 0.99))
    out = cur.groupBy(
        F.trunc("payment_date", "month").alias("month"),
        status_label("payment_type", "payments").alias("payment_type"),
    ).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "month", "payment_type", "n",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def active_borrowers_daily(spark: SparkSession, dim_loan: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                           start: dt.date = LOADING_START) -> DataFrame:
    """Per day from ``start`` to ``as_of``: customers holding a counting active loan version.

    Exact, and cheap: each active version contributes +1 and -1 events to its
    customer; events are summed per customer and day (map-side combined), so
    a customer's window holds at most one row per day, however many loans it
    has. A customer starts or stops borrowing where its running sum leaves or
    returns to zero, and those transitions are summed over the calendar.
    """
    active = dim_loan.where(label_is("loan_status", "active"))
    ranges = counting_ranges(active, start, as_of)
    events = ranges.select(
        "customer_id",
        F.inline(F.array(
            F.struct(F.col("lo").alias("day"), F.lit(1).alias("delta")),
            F.struct(F.date_add("hi", 1).alias("day"), F.lit(-1).alias("delta")),
        )),
    ).groupBy("customer_id", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = events.withColumn("after", F.sum("delta").over(w))
    before = F.col("after") - F.col("delta")
    change = F.when((before == 0) & (F.col("after") > 0), 1).when((before > 0) & (F.col("after") == 0), -1).otherwise(0)
    per_day = running.groupBy("day").agg(F.sum(change).alias("change"))
    days = date_spine(spark, start, as_of + dt.timedelta(days=1))
    total = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(per_day, days["date_day"] == per_day["day"], "left").select(
        "date_day", F.sum(F.coalesce("change", F.lit(0))).over(total).cast("long").alias("borrowers")
    )


def frequent_payers(payment_history: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers behind more than ``share`` of current payments, with their payment counts."""
    return heavy_hitters(current_rows(payment_history), "customer_id", share)


def loan_audit_sample(loan_history: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of current loans per status label, at least one per label."""
    cur = current_rows(loan_history).select("loan_id", status_label("status", "loans").alias("loan_status"))
    return stratified_sample(cur, "loan_status", "loan_id", fraction, seed)


def duplicate_customer_clusters(customers: DataFrame) -> DataFrame:
    """Customer ids linked, transitively, by a shared email (trimmed, any case)."""
    email = F.lower(F.trim(F.col("email")))
    edges = customers.where(email.isNotNull() & (email != "")).select("customer_id", email.alias("email_key"))
    comp = connected_components(edges, "customer_id", "email_key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


def customer_features(customer_history: DataFrame, application_history: DataFrame, loan_history: DataFrame,
                      payment_history: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row of numeric behaviour features per current customer (zeros where absent)."""
    customers = current_rows(customer_history).select("customer_id")
    apps = current_rows(application_history).groupBy("customer_id").agg(F.count(F.lit(1)).alias("applications"))
    loans = current_rows(loan_history).withColumn("label", status_label("status", "loans")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.when(F.col("label") == "Active", F.col("loan_amount"))).cast("double").alias("active_exposure"),
        F.sum((F.col("label") == "Defaulted").cast("int")).alias("defaulted_loans"),
    )
    pays = current_rows(payment_history).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_amount").cast("double").alias("paid_amount"),
        F.datediff(F.lit(as_of), F.max("payment_date")).alias("days_since_payment"),
    )
    feats = customers.join(apps, "customer_id", "left").join(loans, "customer_id", "left").join(pays, "customer_id", "left")
    cols = ["applications", "loans", "active_exposure", "defaulted_loans", "payments", "paid_amount"]
    return feats.select(
        "customer_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols],
        F.coalesce(F.col("days_since_payment").cast("double"), F.lit(3650.0)).alias("days_since_payment"),
    )


FEATURES = ["applications", "loans", "active_exposure", "defaulted_loans", "payments", "paid_amount",
            "days_since_payment"]


def customer_kmeans_segments(features: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Segment every customer by k-means on standardised (log-scaled) behaviour features.

    The features are stored once, for every pass of the fit and for the result.
    """
    ensure_checkpoint_dir(features.sparkSession)
    logged = features.checkpoint().select("*", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"log_{c}") for c in FEATURES])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"log_{c}" for c in FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=30),
    ])
    model = pipeline.fit(logged)
    return model.transform(logged).select("customer_id", F.col("segment").cast("int").alias("segment"), *features.columns[1:])


RISK_FEATURES = ["loan_amount", "interest_rate", "term_days", "age_days", "days_left", "applicant_applications", "applicant_rejections",
                 "applicant_defaults", "applicant_days", "loan_payments", "paid_ratio", "days_since_payment"]
#: How far ahead a default is foretold.
RISK_DAYS = 180


def known_at(history: DataFrame, key: str, end: dt.datetime) -> DataFrame:
    """The version of each key that was open after the loads up to ``end``.

    The shuffle under it doesn't depend on ``end``, so one serves several moments of a query.
    """
    replaced = F.lead("loaded_at").over(Window.partitionBy(key).orderBy("valid_from"))
    known = history.withColumn("_replaced", replaced).where((F.col("loaded_at") <= F.lit(end)) & (F.col("_replaced").isNull() | (F.col("_replaced") > F.lit(end))))
    return known.drop("_replaced")


def loan_risk_features(histories: dict[str, DataFrame], at: dt.date) -> DataFrame:
    """What was known at the end of a day about each loan active then: terms, applicant and payments, nothing later.

    Each record counts in the version that was open after that day's loads.
    """
    end = dt.datetime.combine(at, dt.time.max)
    known = {name: known_at(history, SOURCES[name].key, end) for name, history in histories.items()}
    days = lambda since: F.datediff(F.lit(at), since).cast("double")
    number = lambda condition: F.count_if(condition).cast("double")
    loans = known["loans"].withColumn("label", status_label("status", "loans"))
    active = loans.where(F.col("label") == "Active").select(
        "loan_id", "customer_id", F.col("loan_amount").cast("double").alias("loan_amount"), F.col("interest_rate").cast("double").alias("interest_rate"),
        F.datediff("end_date", "start_date").cast("double").alias("term_days"), days(F.col("start_date")).alias("age_days"), (-days(F.col("end_date"))).alias("days_left"))
    defaults = loans.groupBy("customer_id").agg(number(F.col("label") == "Defaulted").alias("applicant_defaults"))
    rejected = status_label("status", "loan_applications") == "Rejected"
    applications = known["loan_applications"].groupBy("customer_id").agg(number(F.lit(True)).alias("applicant_applications"), number(rejected).alias("applicant_rejections"))
    customers = known["customers"].select("customer_id", days(F.col("created_at")).alias("applicant_days"))
    payments = known["payments"].where("loan_id is not null").groupBy("loan_id").agg(
        number(F.lit(True)).alias("loan_payments"), F.sum("payment_amount").cast("double").alias("loan_paid"), days(F.max("payment_date")).alias("days_since_payment"))
    out = active.join(payments, "loan_id", "left")
    for frame in (defaults, applications, customers):
        out = out.join(frame, "customer_id", "left")
    out = out.withColumns({"paid_ratio": F.col("loan_paid") / F.greatest("loan_amount", F.lit(1.0)), "days_since_payment": F.coalesce("days_since_payment", "age_days")})
    return out.select("loan_id", "customer_id", *RISK_FEATURES).fillna(0.0, RISK_FEATURES)


def with_outcome(features: DataFrame, loan_history: DataFrame, at: dt.date, days: int = RISK_DAYS) -> DataFrame:
    """Add ``defaulted``: 1 if the loan became Defaulted within ``days`` after the day of its features."""
    opened = F.to_date("valid_from")
    later = loan_history.where((opened > F.lit(at)) & (opened <= F.lit(at + dt.timedelta(days=days))) & (status_label("status", "loans") == "Defaulted"))
    outcome = later.select("loan_id").distinct().withColumn("defaulted", F.lit(1.0))
    return features.join(outcome, "loan_id", "left").fillna(0.0, ["defaulted"])


def fit_default_risk(histories: dict[str, DataFrame], as_of: dt.date, periods: int = 3) -> PipelineModel:
    """Learn from the loans active at several days whose outcome is known by ``as_of``, each as it was known then.

    The examples are stored once, for every pass of the fit.
    """
    ensure_checkpoint_dir(histories["loans"].sparkSession)
    examples = None
    for k in range(1, periods + 1):
        at = as_of - dt.timedelta(days=k * RISK_DAYS)
        some = with_outcome(loan_risk_features(histories, at), histories["loans"], at)
        examples = some if examples is None else examples.unionByName(some)
    return Pipeline(stages=[
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="defaulted", regParam=0.001, maxIter=50),
    ]).fit(examples.checkpoint())


def default_risk_model(histories: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each active loan's chance of defaulting within the next 180 days, with a risk band against the average loan."""
    scored = fit_default_risk(histories, as_of).transform(loan_risk_features(histories, as_of))
    chance = vector_to_array("probability")[1]
    scored = scored.select("loan_id", "customer_id", chance.alias("default_probability"))
    average = scored.select(F.avg("default_probability")).scalar()
    band = F.when(F.col("default_probability") >= 2 * average, "high").when(F.col("default_probability") >= average, "medium").otherwise("low")
    return scored.withColumn("risk_band", band)


def collections_forecast(loan_history: DataFrame, payment_history: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                         horizon: int = 6, trailing: int = 3) -> DataFrame:
    """Scheduled and prepayment collections forecast for the months after ``as_of``.

    Scheduled collections are the trailing average collected per active loan
    times the loans still active in each future month (by maturity); the
    prepayment forecast is the trailing monthly average. The trailing totals
    are scalar subqueries and one aggregate over the active book counts the
    loans running in every future month, so no join is needed.
    """
    pays = current_rows(payment_history).withColumn("label", status_label("payment_type", "payments"))
    month_now = F.trunc(F.lit(as_of), "month")
    recent = pays.where(
        (F.col("payment_date") >= F.add_months(month_now, -trailing)) & (F.col("payment_date") < month_now)
    )
    # Two scalar subqueries: trailing scheduled and prepayment totals.
    sched = recent.select(
        F.coalesce(F.sum(F.when(F.col("label") == "Scheduled", F.col("payment_amount"))).cast("double"), F.lit(0.0))
    ).scalar()
    prepay = recent.select(
        F.coalesce(F.sum(F.when(F.col("label") == "Prepayment", F.col("payment_amount"))).cast("double"), F.lit(0.0))
    ).scalar()
    active = current_rows(loan_history).where(status_label("status", "loans") == "Active")
    # One pass over the active book counts the loans still running in each future month.
    counts = active.agg(
        F.count(F.when(F.col("end_date") >= F.add_months(month_now, -trailing), 1)).alias("loans_now"),
        *[F.count(F.when(F.col("end_date") >= F.add_months(month_now, i), 1)).alias(f"m{i}")
          for i in range(1, horizon + 1)],
    )
    months = counts.select(
        "loans_now",
        F.inline(F.array(*[
            F.struct(F.add_months(month_now, i).alias("month"), F.col(f"m{i}").alias("active_loans"))
            for i in range(1, horizon + 1)
        ])),
    )
    per_loan = sched / F.lit(float(trailing)) / F.greatest(F.col("loans_now"), F.lit(1))
    return months.select(
        "month", F.col("active_loans").cast("long").alias("active_loans"),
        F.round(per_loan * F.col("active_loans"), 2).cast("decimal(28,2)").alias("scheduled_forecast"),
        F.round(prepay / F.lit(float(trailing)), 2).cast("decimal(28,2)").alias("prepayment_forecast"),
    )
