"""Operators checked against brute force: skew-safe numbering, sketches, sampling, clusters."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.daily import versions_by_day
from ledgerline.operators.ranking import row_number_by
from ledgerline.plans import analytics
from ledgerline.sources.readers import read_source


def test_row_number_splits_hot_groups_exactly(spark, small):
    apps = read_source(spark, small, "loan_applications")
    order = [F.col("updated_at").asc(), F.col("application_id").cast("string").asc(), F.col("loaded_at").asc()]
    # A tiny threshold makes every busy applicant hot, so the split path runs.
    got = row_number_by(apps, ["customer_id"], order, F.unix_date(F.to_date("updated_at")), "rn", hot_rows=3)
    plain = apps.withColumn("rn", F.row_number().over(Window.partitionBy("customer_id").orderBy(*order)))
    key = ["application_id", "loaded_at", "rn"]
    assert got.select(*key).exceptAll(plain.select(*key)).count() == 0
    assert got.count() == plain.count()


def test_active_borrowers_equal_day_by_day_count(spark, small):
    dl = jobs.Lending(spark, small).dim_loan()
    as_of = dt.date(2024, 1, 31)
    got = {r["date_day"]: r["borrowers"] for r in analytics.active_borrowers_daily(spark, dl, as_of).collect()}
    active = dl.where(F.lower("loan_status") == "active").where(
        F.col("disbursement_date").isNotNull() & F.col("maturity_date").isNotNull()).collect()
    day = dt.date(2022, 1, 3)
    while day <= as_of:
        t = dt.datetime.combine(day, dt.time())
        exact = len({r["customer_id"] for r in active
                     if r["valid_from"] <= t < r["valid_to"] and r["disbursement_date"] <= day <= r["maturity_date"]})
        assert got[day] == exact, day
        day += dt.timedelta(days=30)


def test_approximate_payers_within_bounds(spark, small):
    h = jobs.Lending(spark, small).payment_history()
    est = analytics.approx_daily_payers(h)
    exact = h.where("valid_to IS NULL").groupBy("payment_date").agg(F.count_distinct("customer_id").alias("x"))
    for r in est.join(exact, "payment_date").collect():
        assert abs(r["payers"] - r["x"]) <= (1 if r["x"] < 20 else 0.05 * r["x"])


def test_quantiles_within_rank_error(spark, small):
    h = jobs.Lending(spark, small).payment_history()
    q = analytics.approx_payment_quantiles(h).collect()
    cur = h.where("valid_to IS NULL AND payment_amount IS NOT NULL").withColumn(
        "month", F.trunc("payment_date", "month")).collect()
    from ledgerline.functions.labels import rules_for
    for r in q[:20]:
        rules, fb = rules_for("payments")

        def label(v):
            low = (v or "").lower() if v is not None else None
            for w, lab in rules:
                if low is not None and w in low:
                    return lab
            return fb
        amounts = sorted(x["payment_amount"] for x in cur if x["month"] == r["month"] and label(x["payment_type"]) == r["payment_type"])
        n = len(amounts)
        assert n == r["n"]
        for qv, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == r[col]]
            assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)


def test_sample_sizes_per_status(spark, small):
    sample = jobs.loan_audit_sample(spark, small)
    counts = {r["loan_status"]: r["count"] for r in sample.groupBy("loan_status").count().collect()}
    h = jobs.Lending(spark, small).loan_history()
    from ledgerline.functions.labels import status_label
    sizes = {r["l"]: r["count"] for r in h.where("valid_to IS NULL").groupBy(
        status_label("status", "loans").alias("l")).count().collect()}
    for label, n in sizes.items():
        m = 0.01 * n
        assert max(1, m - 3 * math.sqrt(m)) <= counts.get(label, 0) <= m + 3 * math.sqrt(m) + 1
    assert sample.count() == sample.select("loan_id").distinct().count()


def test_email_clusters_equal_union_find(spark, small):
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.duplicate_customer_clusters(spark, small).collect()}
    rows = read_source(spark, small, "customers").select("customer_id", "email").collect()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_email: dict = {}
    for r in rows:
        e = (r["email"] or "").strip().lower()
        if e:
            by_email.setdefault(e, set()).add(r["customer_id"])
    for ids in by_email.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict = {}
    for ids in by_email.values():
        for i in ids:
            groups.setdefault(find(i), set()).add(i)
    expected = {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    assert got == expected


def test_frequent_payers_exact(spark, small):
    got = {r["customer_id"]: r["payments"] for r in jobs.frequent_payers(spark, small).collect()}
    cur = jobs.Lending(spark, small).payment_history().where("valid_to IS NULL AND customer_id IS NOT NULL")
    n = cur.count()
    counts = {r["customer_id"]: r["count"] for r in cur.groupBy("customer_id").count().collect()}
    assert got == {c: k for c, k in counts.items() if k > 0.01 * n}


def test_as_of_join_with_hot_and_null_keys(spark):
    from ledgerline.operators.joins import left_join_spreading_nulls

    left = spark.createDataFrame([(i, None if i % 3 == 0 else 7 if i % 3 == 1 else i, i % 10) for i in range(600)], "n int, id long, at int")
    right = spark.createDataFrame([(7, 0, 5), (7, 5, 10), (8, 0, 10), (None, 0, 10)], "id long, low int, high int")
    valid = (F.col("r.low") <= F.col("l.at")) & (F.col("l.at") < F.col("r.high"))
    joined = left_join_spreading_nulls(left, right, "id", valid, [F.col("r.low")])
    got = {r["n"]: r["low"] for r in joined.collect()}
    assert joined.count() == 600 and joined.columns == ["n", "id", "at", "low"]
    assert got == {i: (5 if i % 10 >= 5 else 0) if i % 3 == 1 else 0 if i == 8 else None for i in range(600)}


def test_as_of_report_reads_each_source_once(spark, small):
    plan = jobs.payments_with_customer_as_of(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") <= 2


def test_a_long_chain_is_one_component(spark):
    from ledgerline.operators.graph import connected_components

    pairs = [(i, f"mail{k}") for i in range(300) for k in (i, i + 1)] + [(1000, "other"), (1001, None), (1002, None)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "id long, mail string"), "id", "mail").collect()}
    assert got == {**dict.fromkeys(range(300), 0), 1000: 1000, 1001: 1001, 1002: 1002}


def test_integrity_check_finds_broken_histories(spark):
    from ledgerline.plans.reports import history_integrity
    from ledgerline.sources.schemas import history_schema

    day = lambda n: None if n is None else dt.datetime(2024, 1, n)
    versions = {1: [(1, 5), (5, None)], 2: [(1, None), (3, None)], 3: [(1, 5), (4, None)], 4: [(1, 5), (3, 3), (5, None)]}
    schema = history_schema("loans")
    rows = [{**dict.fromkeys(schema.names), "loan_id": k, "valid_from": day(a), "valid_to": day(b)} for k, own in versions.items() for a, b in own]
    for field in schema.fields:
        field.nullable = True
    out = history_integrity(spark.createDataFrame([tuple(r[n] for n in schema.names) for r in rows], schema), "loans")
    found = {}
    for r in out.collect():
        found.setdefault(int(r[1]), set()).add(r[2])
    assert found == {2: {"two_open", "overlap"}, 3: {"overlap"}, 4: {"empty_interval"}}


def test_unique_and_not_null_checks_can_fail(spark):
    from ledgerline.operators.quality import check_not_null, check_unique

    table = spark.createDataFrame([(1,), (1,), (None,), (2,)], "k int")
    failures = lambda rows: (check_unique(rows, "t", "k").first()["failures"], check_not_null(rows, "t", ["k"])[0].first()["failures"])
    assert failures(table) == (1, 1)
    assert failures(table.where("k = 2")) == (0, 0)


def test_exact_median_equals_sorting(spark):
    import random
    import statistics

    from ledgerline.operators.quantiles import exact_median

    rnd = random.Random(3)
    rows = []
    for g in ["a", "b", "c", None]:
        n = rnd.randint(1, 60)
        # Made-up durations with heavy ties, to cross every bin level.
        rows += [(g, rnd.choice([rnd.randint(0, 10**7), 5_000_000, 5_000_001])) for _ in range(n)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: (r["n"], r["median"]) for r in exact_median(df, ["g"], "v", levels=(1_000_000, 1_000, 1)).collect()}
    for g in ["a", "b", "c", None]:
        vals = [v for k, v in rows if k == g]
        assert got[g] == (len(vals), float(statistics.median(vals)))


def test_versions_are_dealt_over_tasks_by_their_days(spark):
    """Ten loans of a thousand days each, in one partition."""
    first, last = dt.date(2020, 1, 1), dt.date(2022, 9, 26)
    loans = spark.range(10).coalesce(1).selectExpr(
        "id", "timestamp_ntz'2020-01-01' valid_from", "timestamp_ntz'9999-12-31' valid_to",
        "date'2020-01-01' disbursement_date", "date'2030-01-01' maturity_date", "'Active' loan_status")
    days = spark.sql("select explode(sequence(date'2020-01-01', date'2022-09-26')) date_day")
    out = versions_by_day(loans, days, first, last, ("id",), task_rows=2000)
    per_task = [r[0] for r in out.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(per_task) == 10_000 and max(per_task) <= 4000
