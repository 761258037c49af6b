"""Operational and analytical reports over the sources, histories, dimensions and fact.

Each report is a function of DataFrames. Histories are those built by
``ledgerline.plans.warehouse``; status labels follow
``ledgerline.functions.labels``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.audit import DEFAULT_RUN_TS, ts_literal
from ledgerline.functions.keys import fingerprint
from ledgerline.functions.labels import fallback_label, status_label
from ledgerline.functions.periods import fiscal_quarter, fiscal_quarter_name_fy, fiscal_quarter_start, fiscal_year
from ledgerline.operators.history import current_rows, first_per_key, ignored_edits, latest_per_key, valid_at
from ledgerline.operators.joins import left_join_spreading_nulls
from ledgerline.operators.quality import union_all
from ledgerline.operators.quantiles import exact_median
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.sources.schemas import SOURCES

# ------------------------------------------------------------- load checks


def event_time(source: str) -> Column:
    """The source's change column as a timestamp (dates at 00:00)."""
    return F.col(SOURCES[source].event_col).cast("timestamp_ntz")


def source_freshness(sources: dict[str, DataFrame], run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per source: latest change time, latest load time and the change's age at ``run_ts``."""
    frames = []
    for name in SOURCES:
        frames.append(
            sources[name].agg(
                F.lit(name).alias("source"),
                F.max(event_time(name)).alias("latest_event_at"),
                F.max("loaded_at").alias("latest_loaded_at"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn(
        "age_seconds", F.timestamp_diff("SECOND", F.col("latest_event_at"), ts_literal(run_ts)).cast("long")
    )


def _ref_null(name: str) -> Column:
    refs = SOURCES[name].ref_cols
    cond = F.lit(False)
    for c in refs:
        cond = cond | F.col(c).isNull()
    return cond


def _unknown_label(name: str) -> Column:
    spec = SOURCES[name]
    if spec.status_col is None:
        return F.lit(False)
    return status_label(spec.status_col, spec.status_domain) == F.lit(fallback_label(spec.status_domain))


def load_validation(df: DataFrame, name: str) -> DataFrame:
    """Per load of one source: rows, duplicate deliveries, keys, null references, unknown labels.

    Identical rows are first counted per distinct row (shuffled on all
    columns, so a heavy load spreads over many tasks), then summed per load.
    """
    spec = SOURCES[name]
    copies = df.groupBy(*spec.schema.fieldNames()).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    return copies.groupBy("loaded_at").agg(
        F.lit(name).alias("source"),
        F.sum(n).alias("rows"),
        F.sum(n - 1).alias("duplicate_rows"),
        F.count_distinct(spec.key).alias("keys"),
        F.sum(F.when(_ref_null(name), n).otherwise(0)).cast("long").alias("null_refs"),
        F.sum(F.when(_unknown_label(name), n).otherwise(0)).cast("long").alias("unknown_labels"),
    ).select("source", "loaded_at", "rows", "duplicate_rows", "keys", "null_refs", "unknown_labels")


def arrived_load_validation(df: DataFrame, name: str) -> DataFrame:
    """`load_validation` of loads that have just arrived, computed at once with one shuffle of narrow rows.

    Rows of one key and load are copies of each other as a rule, so counts per key
    tell all. Fingerprints show the loads in which some are not: only there are whole rows compared.
    """
    spec = SOURCES[name]
    row = fingerprint(*(c for c in spec.schema.fieldNames() if c not in (spec.key, "loaded_at")))
    per_key = df.groupBy("loaded_at", spec.key).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(_ref_null(name)).alias("_null_refs"), F.count_if(_unknown_label(name)).alias("_unknown"),
        F.min(row).alias("_least"), F.max(row).alias("_most"),
    )
    ensure_checkpoint_dir(df.sparkSession)
    found = per_key.groupBy("loaded_at").agg(
        F.lit(name).alias("source"),
        F.sum("_n").alias("rows"),
        F.sum(F.col("_n") - 1).alias("duplicate_rows"),
        F.count(spec.key).alias("keys"),
        F.sum("_null_refs").alias("null_refs"),
        F.sum("_unknown").alias("unknown_labels"),
        F.max(F.col("_least") != F.col("_most")).alias("_differ"),
    ).checkpoint()
    report = ["source", "loaded_at", "rows", "duplicate_rows", "keys", "null_refs", "unknown_labels"]
    differ = found.where("_differ").select("loaded_at")
    if differ.isEmpty():
        return found.select(*report)
    whole = load_validation(df.join(F.broadcast(differ), "loaded_at", "left_semi"), name)
    return found.where("not _differ").select(*report).unionByName(whole)


def source_load_validation(sources: dict[str, DataFrame]) -> DataFrame:
    frames = [load_validation(sources[name], name) for name in SOURCES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_lag(df: DataFrame, name: str) -> DataFrame:
    """Per load: distinct rows, earliest and latest change carried, and the load's lag behind it."""
    spec = SOURCES[name]
    distinct_rows = df.select(*spec.schema.fieldNames()).distinct()
    out = distinct_rows.groupBy("loaded_at").agg(
        F.lit(name).alias("source"),
        F.count(F.lit(1)).alias("rows"),
        F.min(event_time(name)).alias("min_event_at"),
        F.max(event_time(name)).alias("max_event_at"),
    )
    return out.select(
        "source", "loaded_at", "rows", "min_event_at", "max_event_at",
        F.timestamp_diff("SECOND", F.col("max_event_at"), F.col("loaded_at")).cast("long").alias("lag_seconds"),
    )


def load_lag_by_load(sources: dict[str, DataFrame]) -> DataFrame:
    frames = [load_lag(sources[name], name) for name in SOURCES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def status_label_map(sources: dict[str, DataFrame]) -> DataFrame:
    """Every raw status or payment type with its label and row count."""
    frames = []
    for name in ("loan_applications", "loans", "payments"):
        spec = SOURCES[name]
        frames.append(
            sources[name]
            .groupBy(F.col(spec.status_col).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(name).alias("source"),
                "raw_value",
                status_label("raw_value", spec.status_domain).alias("label"),
                "rows",
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# Child table, its key, reference column, parent table and parent key.
REFERENCES = (
    ("loan_applications", "application_id", "customer_id", "customers", "customer_id"),
    ("loans", "loan_id", "customer_id", "customers", "customer_id"),
    ("payments", "payment_id", "customer_id", "customers", "customer_id"),
    ("loans", "loan_id", "application_id", "loan_applications", "application_id"),
    ("payments", "payment_id", "loan_id", "loans", "loan_id"),
)


def orphan_references(sources: dict[str, DataFrame]) -> DataFrame:
    """References to keys that no row of the parent source has, in any load.

    All references are checked at once, so each source is read once as a child and
    once as a parent. The distinct referenced values are anti-joined with the
    distinct parent keys (both one row per id, so no key is hot), and only then are
    child rows semi-joined to the orphans found.
    """
    def references(child: str) -> DataFrame:
        own = [(key, ref, parent) for name, key, ref, parent, _ in REFERENCES if name == child]
        found = F.array(*(F.struct(F.lit(ref).alias("ref_column"), F.lit(parent).alias("parent"), F.col(ref).alias("ref_value")) for _, ref, parent in own))
        return sources[child].select(F.lit(child).alias("child"), F.col(own[0][0]).cast("string").alias("child_key"), F.inline(found)).where("ref_value is not null")

    pairs = union_all([references(child) for child in dict.fromkeys(r[0] for r in REFERENCES)]).distinct()
    keys = dict.fromkeys((parent, key) for *_, parent, key in REFERENCES)
    parents = union_all([sources[parent].select(F.lit(parent).alias("parent"), F.col(key).alias("ref_value")) for parent, key in keys]).distinct()
    orphans = pairs.select("parent", "ref_value").distinct().join(parents, ["parent", "ref_value"], "left_anti")
    return pairs.join(orphans, ["parent", "ref_value"], "left_semi").select("child", "child_key", "ref_column", "ref_value")


def history_integrity(history: DataFrame, name: str) -> DataFrame:
    """Keys breaking a history law: two open versions, overlapping or empty intervals.

    Sorted by start, any overlap shows between neighbours, so one window per
    key finds them all. An empty interval overlaps nothing and is sorted last.
    Only versions that break a rule are left when keys are made distinct.
    """
    key = SOURCES[name].key
    is_open = F.col("valid_to").isNull()
    order = Window.partitionBy(key).orderBy("empty", "valid_from", F.col("valid_to").asc_nulls_last())
    versions = history.select(key, "valid_from", "valid_to", F.coalesce(F.col("valid_to") <= F.col("valid_from"), F.lit(False)).alias("empty"))
    flagged = versions.withColumns({
        "following": F.lead(F.when(~F.col("empty"), F.col("valid_from"))).over(order),
        "opened": F.count_if(is_open).over(order.rowsBetween(Window.unboundedPreceding, 0)),
    })
    rules = F.array(
        F.when(is_open & (F.col("opened") > 1), F.lit("two_open")),
        F.when(~F.col("empty") & F.col("following").isNotNull() & (is_open | (F.col("following") < F.col("valid_to"))), F.lit("overlap")),
        F.when(F.col("empty"), F.lit("empty_interval")),
    )
    return flagged.select(
        F.lit(name).alias("history"),
        F.col(key).cast("string").alias("natural_key"),
        F.explode(F.array_compact(rules)).alias("rule"),
    ).distinct()


def history_integrity_check(histories: dict[str, DataFrame]) -> DataFrame:
    frames = [history_integrity(h, name) for name, h in histories.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ignored_source_edits(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and load, edits the timestamp-versioned histories ignore."""
    frames = [
        ignored_edits(sources[name], name).groupBy("source", "loaded_at").agg(F.count(F.lit(1)).alias("ignored_rows"))
        for name in ("customers", "loan_applications", "payments")
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# ----------------------------------------------------------- point in time


def customer_as_of(history: DataFrame, at: dt.datetime = dt.datetime(2023, 7, 1)) -> DataFrame:
    return valid_at(history, at).select("customer_id", "first_name", "last_name", "email", "created_at", "valid_from")


def loan_book_as_of(history: DataFrame, at: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    return valid_at(history, at).select(
        "loan_id", "customer_id", "loan_amount", "interest_rate", "start_date", "end_date",
        status_label("status", "loans").alias("loan_status"), "valid_from",
    )


def _as_of_join(left: DataFrame, history: DataFrame, key: str, at: Column, cols: list[Column]) -> DataFrame:
    """Left join each row to the version of its key valid at ``at``: one join on the key, with validity as its condition."""
    valid = (F.col("r.valid_from") <= at) & (F.col("r.valid_to").isNull() | (at < F.col("r.valid_to")))
    return left_join_spreading_nulls(left, history, key, valid, cols)


def payments_with_customer_as_of(payment_history: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Each current payment with the customer's details as they stood on the payment date."""
    pays = current_rows(payment_history).select("payment_id", "customer_id", "payment_date", "payment_amount")
    at = F.col("l.payment_date").cast("timestamp_ntz")
    return _as_of_join(
        pays, customer_history, "customer_id", at,
        [F.col("r.email"), F.col("r.last_name"), F.col("r.valid_from").alias("customer_valid_from")],
    )


def payments_with_loan_state(payment_history: DataFrame, loan_history: DataFrame) -> DataFrame:
    """Each current payment with its loan's status label and rate on the payment date."""
    pays = current_rows(payment_history).select("payment_id", "loan_id", "payment_date", "payment_amount")
    at = F.col("l.payment_date").cast("timestamp_ntz")
    return _as_of_join(
        pays, loan_history, "loan_id", at,
        [F.when(F.col("r.loan_id").isNotNull(), status_label("r.status", "loans")).alias("loan_status"),
         F.col("r.interest_rate")],
    )


# ------------------------------------------------------------ loan history


def _consecutive(history: DataFrame, key: str, cols: list[str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy("valid_from")
    return history.select(key, "valid_from", *cols, *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
                          (F.row_number().over(w) > 1).alias("has_prev"))


def loan_status_transitions(loan_history: DataFrame) -> DataFrame:
    """Monthly counts of label changes between consecutive loan versions."""
    labelled = loan_history.withColumn("label", status_label("status", "loans"))
    pairs = _consecutive(labelled, "loan_id", ["label"])
    changes = pairs.where(F.col("has_prev") & (F.col("label") != F.col("prev_label")))
    return changes.groupBy(
        F.trunc(F.to_date("valid_from"), "month").alias("month"),
        F.col("prev_label").alias("from_status"),
        F.col("label").alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


def loan_repricings(loan_history: DataFrame) -> DataFrame:
    """Every change of a loan's interest rate between consecutive versions, null-safely."""
    pairs = _consecutive(loan_history, "loan_id", ["interest_rate"])
    changes = pairs.where(F.col("has_prev") & ~F.col("interest_rate").eqNullSafe(F.col("prev_interest_rate")))
    return changes.select(
        "loan_id", F.col("valid_from").alias("changed_at"),
        F.col("prev_interest_rate").alias("old_rate"), F.col("interest_rate").alias("new_rate"),
    )


def _label_counts(label: Column, words: dict[str, str]) -> list[Column]:
    return [F.sum(F.when(label == F.lit(lab), 1).otherwise(0)).cast("long").alias(name) for name, lab in words.items()]


def vintage_default_rates(loan_history: DataFrame) -> DataFrame:
    """Per disbursement month: loans and their current status mix and default rate."""
    cur = current_rows(loan_history).withColumn("label", status_label("status", "loans"))
    out = cur.groupBy(F.trunc("start_date", "month").alias("vintage")).agg(
        F.count(F.lit(1)).alias("loans"),
        *_label_counts(F.col("label"), {"active": "Active", "paid": "Paid", "defaulted": "Defaulted",
                                        "other": "Other Loan Status"}),
    )
    return out.withColumn("default_rate", (F.col("defaulted") / F.col("loans")).cast("double"))


def maturity_schedule(loan_history: DataFrame, as_of: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    """Active loans maturing after ``as_of``, by month of maturity."""
    cur = current_rows(loan_history).where(
        (status_label("status", "loans") == "Active") & (F.col("end_date") > F.lit(as_of))
    )
    return cur.groupBy(F.trunc("end_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").cast("decimal(28,2)").alias("amount")
    )


def top_customers_by_exposure(loan_history: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest amount in active loans, ranked.

    The per-customer sums are combined map-side, and the top ``n`` is taken
    with a distributed top-k before ranking the ``n`` rows.
    """
    active = current_rows(loan_history).where(status_label("status", "loans") == "Active")
    per_customer = active.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("active_loans"), F.sum("loan_amount").cast("decimal(28,2)").alias("exposure")
    )
    top = per_customer.orderBy(F.col("exposure").desc(), F.col("customer_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("exposure").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "active_loans", "exposure")


def loan_repayment_progress(loan_history: DataFrame, payment_history: DataFrame) -> DataFrame:
    """Per current loan: amount repaid, payment count, last payment date and repaid share."""
    loans = current_rows(loan_history).select("loan_id", "customer_id", "loan_amount")
    paid = (
        current_rows(payment_history)
        .where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.sum("payment_amount").alias("paid_amount"),
            F.count(F.lit(1)).alias("payments"),
            F.max("payment_date").alias("last_payment_date"),
        )
    )
    out = loans.join(paid, "loan_id", "left")
    paid_amount = F.coalesce(F.col("paid_amount"), F.lit(0)).cast("decimal(28,2)")
    return out.select(
        "loan_id", "customer_id", "loan_amount",
        paid_amount.alias("paid_amount"),
        F.coalesce(F.col("payments"), F.lit(0)).cast("long").alias("payments"),
        "last_payment_date",
        F.when(F.col("loan_amount") != 0, paid_amount.cast("double") / F.col("loan_amount").cast("double")).alias(
            "paid_ratio"
        ),
    )


# ------------------------------------------------------------ applications


def latest_application_state(applications: DataFrame) -> DataFrame:
    """Newest state of each application by update time, then load time."""
    cols = SOURCES["loan_applications"].schema.fieldNames()
    return latest_per_key(applications.select(*cols), ["application_id"], ["updated_at", "loaded_at"])


def first_load_per_state(applications: DataFrame) -> DataFrame:
    """First-loaded copy of each application state (application and update time)."""
    cols = SOURCES["loan_applications"].schema.fieldNames()
    return first_per_key(applications.select(*cols), ["application_id", "updated_at"], ["loaded_at"])


def application_funnel_monthly(application_history: DataFrame, loans: DataFrame) -> DataFrame:
    """Per submission month: applications by status, funded ones and the approval rate."""
    apps = current_rows(application_history).select(
        "application_id", "application_date", status_label("status", "loan_applications").alias("label")
    )
    funded_ids = loans.where(F.col("application_id").isNotNull()).select("application_id").distinct()
    flagged = apps.join(funded_ids.withColumn("funded", F.lit(1)), "application_id", "left")
    out = flagged.groupBy(F.trunc("application_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("applications"),
        *_label_counts(F.col("label"), {"pending": "Pending", "approved": "Approved", "rejected": "Rejected",
                                        "other": "Other Loan Application Status"}),
        F.sum(F.coalesce(F.col("funded"), F.lit(0))).cast("long").alias("funded"),
    )
    decided = F.col("approved") + F.col("rejected")
    return out.withColumn(
        "approval_rate", F.when(decided > 0, F.col("approved").cast("double") / decided.cast("double"))
    )


def application_decision_time(application_history: DataFrame) -> DataFrame:
    """Median hours from first pending version to the first later decision, per submission month."""
    labelled = application_history.withColumn("label", status_label("status", "loan_applications"))
    pending = labelled.where(F.col("label") == "Pending").groupBy("application_id").agg(
        F.min_by(F.struct("updated_at", "application_date"), F.col("updated_at")).alias("p")
    )
    decisions = labelled.where(F.col("label").isin("Approved", "Rejected")).select(
        "application_id", F.col("updated_at").alias("decided_at")
    )
    joined = pending.join(decisions, "application_id").where(F.col("decided_at") > F.col("p.updated_at"))
    per_app = joined.groupBy("application_id").agg(
        F.first("p").alias("p"), F.min("decided_at").alias("decided_at")
    )
    waits = per_app.select(
        F.trunc(F.col("p.application_date"), "month").alias("month"),
        F.timestamp_diff("MICROSECOND", F.col("p.updated_at"), F.col("decided_at")).alias("wait_us"),
    )
    medians = exact_median(waits, ["month"], "wait_us")
    return medians.select(
        "month", F.col("n").alias("decided"), (F.col("median") / F.lit(3_600_000_000.0)).alias("median_hours")
    )


# ------------------------------------------------------------- collections


def _typed_amounts(label: Column, amount: Column) -> list[Column]:
    zero = F.lit(0).cast("decimal(28,2)")

    def part(cond):
        return F.coalesce(F.sum(F.when(cond, amount)), zero).cast("decimal(28,2)")

    return [
        part(label == "Scheduled").alias("scheduled_amount"),
        part(label == "Prepayment").alias("prepayment_amount"),
        part(~label.isin("Scheduled", "Prepayment")).alias("other_amount"),
        F.coalesce(F.sum(amount), zero).cast("decimal(28,2)").alias("total_amount"),
    ]


def monthly_collections(payment_history: DataFrame) -> DataFrame:
    """Per calendar month: amounts by payment type, payments and distinct payers."""
    cur = current_rows(payment_history).withColumn("label", status_label("payment_type", "payments"))
    return cur.groupBy(F.trunc("payment_date", "month").alias("month")).agg(
        *_typed_amounts(F.col("label"), F.col("payment_amount")),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("customer_id").alias("payers"),
    )


def fiscal_quarter_collections(payment_history: DataFrame) -> DataFrame:
    """Per fiscal quarter (fiscal year from February): amounts by type and payment count."""
    cur = current_rows(payment_history).withColumn("label", status_label("payment_type", "payments"))
    d = F.col("payment_date")
    amounts = _typed_amounts(F.col("label"), F.col("payment_amount"))
    return cur.groupBy(
        fiscal_year(d).alias("fiscal_year"), fiscal_quarter(d).alias("fiscal_quarter"),
        fiscal_quarter_name_fy(d).alias("fiscal_quarter_name_fy"),
    ).agg(amounts[3], amounts[0], amounts[1], F.count(F.lit(1)).alias("payments"))


def fiscal_quarter_to_date_collections(payment_history: DataFrame, as_of: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    """Each fiscal quarter's collections through the same day of quarter as ``as_of``.

    Quarters run from the one holding the earliest payment through as_of's;
    the list of quarters is generated from that one aggregate, not collected.
    """
    today = F.lit(as_of)
    n = F.datediff(today, fiscal_quarter_start(today)) + 1
    cur = current_rows(payment_history)
    d = F.col("payment_date")
    in_range = cur.where(F.datediff(d, fiscal_quarter_start(d)) + 1 <= n)
    sums = in_range.groupBy(fiscal_quarter_start(d).alias("q_start")).agg(
        F.sum("payment_amount").alias("amount"), F.count(F.lit(1)).alias("payments")
    )
    first = cur.agg(fiscal_quarter_start(F.min("payment_date")).alias("first_q"))
    quarters = first.select(
        F.explode(F.sequence(F.col("first_q"), fiscal_quarter_start(today), F.expr("INTERVAL 3 MONTHS"))).alias("q_start")
    )
    q = F.col("q_start")
    length = F.datediff(F.add_months(q, 3), q)
    out = quarters.join(sums, "q_start", "left")
    return out.select(
        fiscal_year(q).alias("fiscal_year"),
        fiscal_quarter(q).alias("fiscal_quarter"),
        F.least(n, length).cast("int").alias("days_counted"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
        F.coalesce(F.col("payments"), F.lit(0)).cast("long").alias("payments"),
    )
