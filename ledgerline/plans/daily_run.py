"""The stored warehouse, and its daily run.

Every table is kept under one folder and committed with the loads it holds, so that
a job called again takes in only what is new. Histories and the fact write the
records their loads touch, the marts carry sums per day forward and recompute the
profiles of customers with changes, and dimensions are replaced whole.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.audit import AUDIT_COLUMNS, DEFAULT_RUN_TS
from ledgerline.functions.keys import fingerprint, surrogate_key
from ledgerline.operators.daily import counts_by_day, loan_day_events
from ledgerline.operators.joins import rows_among
from ledgerline.operators.quality import union_all
from ledgerline.plans import calendar, marts, warehouse
from ledgerline.plans.declared import declared_tests
from ledgerline.plans.incremental import DayTotals, FactStore, HistoryStore
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.sources.readers import loads_between, read_source, read_sources
from ledgerline.sources.schemas import SOURCES
from ledgerline.sources.sinks import PartStore, TableStore, upsert

DIMENSIONS = {"dim_customer": "customers", "dim_loan_application": "loan_applications", "dim_loan": "loans"}
DAY_MARTS = {"mart_loan_performance": ["date_day"], "mart_loan_metric": ["time_slice", "time_value"]}
PROFILES = "mart_customer_segmentation"
KEYS = {"fct_payment": ["payment_id"], **DAY_MARTS, PROFILES: ["customer_id"]}
#: Loans count to the end of their term, however far ahead: reports cut off what is later than their day.
NO_END = dt.date(9999, 12, 30)


def _loan_events(versions: DataFrame) -> DataFrame:
    return loan_day_events(warehouse.dim_loan(versions), calendar.CALENDAR_START, NO_END)


def _payment_amounts(stored: DataFrame) -> DataFrame:
    return marts.payment_amounts(warehouse.payment_rows(stored))


class Warehouse:
    """All tables of one warehouse under ``root``; ``histories`` may lie in another warehouse's folder."""

    def __init__(self, spark: SparkSession, root: str, histories: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.histories = {name: HistoryStore(spark, f"{histories or self.root}/history_{name}", name) for name in SOURCES}
        self.fact = FactStore(spark, f"{self.root}/fct_payment")
        self.tables = {name: TableStore(spark, f"{self.root}/{name}") for name in (*DIMENSIONS, "dim_date", *DAY_MARTS, "tests")}
        self.profiles = PartStore(spark, f"{self.root}/{PROFILES}", "customer_id")
        self.loan_days = DayTotals(spark, f"{self.root}/loan_days", self.histories["loans"].table, _loan_events)
        self.payment_days = DayTotals(spark, f"{self.root}/payment_days", self.fact.table, _payment_amounts)
        self.log = TableStore(spark, f"{self.root}/run_log")
        self.refreshes = TableStore(spark, f"{self.root}/refreshes")
        self._finish_refresh()

    def load(self, source_root: str, *names: str, through: dt.datetime | None = None, tag: dict | None = None) -> None:
        """Take the loads not yet applied into these sources' histories (all by default)."""
        for name in names or SOURCES:
            self.histories[name].apply(loads_between(read_source(self.spark, source_root, name), through=through), tag)

    def history(self, name: str) -> DataFrame:
        return self.histories[name].read()

    def replace(self, name: str, df: DataFrame, tag: dict | None = None) -> DataFrame:
        """Replace a table in full."""
        self.tables[name].commit(df, tag or {})
        return self.tables[name].read()

    def dimension(self, name: str, run_ts: dt.datetime = DEFAULT_RUN_TS, tag: dict | None = None) -> DataFrame:
        """Rebuild a dimension from its source's history.

        It is stored with the source's ids: hashed ones follow from them when it is
        read, and would be most of the bytes written.
        """
        source = DIMENSIONS[name]
        stored = self.replace(name, warehouse.numbered(self.history(source).drop("loaded_at"), SOURCES[source].key), tag)
        return getattr(warehouse, name)(stored, run_ts)

    def payment_fact(self, run_ts: dt.datetime = DEFAULT_RUN_TS, tag: dict | None = None) -> DataFrame:
        """Upsert the payments loaded since the fact's last run."""
        self.fact.run(self.histories["payments"], tag, run_ts)
        return self.fact.read()

    def _day_mart(self, name: str, payment_days: DataFrame | None, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
        counts = counts_by_day(self.loan_days.run(), calendar.calendar_days(self.spark, calendar.CALENDAR_START, as_of))
        if name == "mart_loan_performance":
            return marts.performance_report(counts, run_ts)
        return marts.metric_report(counts, marts.payments_by_day(payment_days), run_ts=run_ts)

    def merge_day_mart(self, name: str, as_of: dt.date = calendar.DEFAULT_AS_OF, run_ts: dt.datetime = DEFAULT_RUN_TS,
                       tag: dict | None = None) -> DataFrame:
        """Merge a mart of sums per day by its key; the table keeps its first build time."""
        new = self._day_mart(name, self.payment_days.run() if name == "mart_loan_metric" else None, as_of, run_ts)
        created = min(filter(None, [self.tables[name].meta().get("created"), str(run_ts)]))
        merged = upsert(self.tables[name].read(), new, DAY_MARTS[name]).withColumn("audit_created_at", F.lit(created).cast("timestamp_ntz"))
        return self.replace(name, merged, {**(tag or {}), "created": created})

    def _profile_inputs(self) -> dict:
        return {**{name: [store.table.version(), store.last_load()] for name, store in self.histories.items()}, "fact": self.fact.table.version()}

    def _changed_customers(self, since: dict) -> DataFrame:
        """Numbers of the customers that loads after ``since`` touch, those that lost a record to another included."""
        found = []
        for name, store in self.histories.items():
            version, last = since[name]
            before, now = store.table.changes(version)
            keys = loads_between(now, after=last).select(store.table.key).distinct().checkpoint()
            found.append(rows_among(now.unionByName(before), keys, store.table.key).select("customer_id"))
            if name == "payments":
                before, now = self.fact.table.changes(since["fact"])
                found.append(rows_among(now.unionByName(before), keys, store.table.key).select("customer_id"))
        return reduce(DataFrame.union, found).where("customer_id is not null").distinct()

    def _profiles(self, fact: DataFrame, run_ts: dt.datetime, only: DataFrame | None = None) -> DataFrame:
        """Profiles of all customers, or of ``only`` these; ``fact`` has the source's ids, which are hashed last."""
        inputs = (*warehouse.profile_inputs({name: self.history(name) for name in DIMENSIONS.values()}), fact)
        if only is not None:
            inputs = (rows_among(df, only, "customer_id") for df in inputs)
        return marts.mart_customer_segmentation(*inputs, run_ts=run_ts).withColumn("customer_id", surrogate_key("customer_id"))

    def merge_profiles(self, run_ts: dt.datetime = DEFAULT_RUN_TS, tag: dict | None = None) -> DataFrame:
        """Recompute the profiles of the customers with changes since the last run and merge them."""
        meta, inputs = self.profiles.meta(), self._profile_inputs()
        if meta.get("inputs") == inputs:
            return self.profiles.read()
        created = min(filter(None, [meta.get("created"), str(run_ts)]))
        if meta:
            ensure_checkpoint_dir(self.spark)
            changed = self._changed_customers(meta["inputs"]).checkpoint()
            touched = self.profiles.touched(changed.select(surrogate_key("customer_id").alias("customer_id")))
            rows = upsert(self.profiles.read(touched), self._profiles(self.fact.read(hashed=False), run_ts, changed), [self.profiles.key])
        else:
            touched, rows = None, self._profiles(self.fact.read(hashed=False), run_ts)
        rows = rows.withColumn("audit_created_at", F.lit(created).cast("timestamp_ntz"))
        expected = 0 if meta else self.history("customers").where("valid_to is null").count()
        self.profiles.commit(rows, touched, {**(tag or {}), "inputs": inputs, "created": created}, expected=expected)
        return self.profiles.read()

    def step(self, source_root: str, day: dt.date, run_ts: dt.datetime) -> dict:
        """Apply every load up to the end of ``day`` and bring all tables up to date."""
        tag = {"day": str(day)}
        self.load(source_root, through=dt.datetime.combine(day, dt.time.max), tag=tag)
        fact = self.payment_fact(run_ts, tag)
        built = {name: self.dimension(name, run_ts, tag) for name in DIMENSIONS} | {"fct_payment": fact}
        self.replace("dim_date", calendar.dim_date(self.spark, as_of=day, run_ts=run_ts), tag)
        performance, _ = (self.merge_day_mart(name, day, run_ts, tag) for name in DAY_MARTS)
        profiles = self.merge_profiles(run_ts, tag)
        tests = self.replace("tests", declared_tests(built), tag)
        return {
            "customer_versions": built["dim_customer"].count(),
            "application_versions": built["dim_loan_application"].count(),
            "loan_versions": built["dim_loan"].count(),
            "fact_rows": fact.count(),
            "performance_days": performance.count(),
            "profiles": profiles.count(),
            "failed_tests": tests.where(~F.col("passed")).count(),
        }

    def run(self, source_root: str, through: dt.date, catch_up_through: dt.date | None = None,
            run_ts: dt.datetime | None = None) -> DataFrame:
        """Run every pending day up to ``through``; days up to ``catch_up_through`` in one step, which gives the same tables."""
        last = self.log.meta().get("last_day")
        if last is None:
            day = max(s.agg(F.min("loaded_at")).first()[0] for s in read_sources(self.spark, source_root).values()).date()
        else:
            day = dt.date.fromisoformat(last) + dt.timedelta(days=1)
        day = max(day, catch_up_through or day)
        while day <= through:
            counts = self.step(source_root, day, run_ts or dt.datetime.combine(day, dt.time(12)))
            row = self.spark.createDataFrame([{"day": day, **counts}]).select("day", *counts)
            current = self.log.read()
            self.log.commit(row if current is None else current.unionByName(row), {"last_day": str(day)})
            day += dt.timedelta(days=1)
        return self.log.read()

    def full_refresh(self, run_ts: dt.datetime, as_of: dt.date = calendar.DEFAULT_AS_OF) -> DataFrame:
        """Rebuild the fact from all open payment versions, then the marts from it, and replace all four at once.

        Returns what the rebuild changed in each. The new tables are written first
        and take effect together, when the report is committed: a refresh stopped
        before that changes nothing, and one stopped after it is finished the next
        time the warehouse is opened.
        """
        old = {"fct_payment": self.fact.read(hashed=False), **{name: self.tables[name].read() for name in DAY_MARTS}, PROFILES: self.profiles.read()}
        pending = {"fct_payment": self.fact.refreshed(self.histories["payments"], run_ts)}
        new = {"fct_payment": self.fact.read_pending(pending["fct_payment"][1], hashed=False)}
        amounts = marts.payment_amounts(new["fct_payment"])
        payment_days = amounts.groupBy("day").agg(*(F.sum(c).alias(c) for c in amounts.columns if c != "day"))
        for name in DAY_MARTS:
            n = self.tables[name].write(self._day_mart(name, payment_days, as_of, run_ts))
            pending[name], new[name] = (n, {"created": str(run_ts)}), self.tables[name].read_version(n)
        n, own = self.profiles.write(self._profiles(new["fct_payment"], run_ts), None)
        inputs = self._profile_inputs() | {"fact": pending["fct_payment"][0]}
        pending[PROFILES], new[PROFILES] = (n, own | {"inputs": inputs, "created": str(run_ts)}), self.profiles.read_pending(own)
        for facts in (old, new):  # with the source's ids, the payment's number is its key
            facts["fct_payment"] = facts["fct_payment"].drop("source_payment_number")
        report = union_all([table_changes(name, old[name], new[name], KEYS[name]) for name in KEYS])
        self.refreshes.commit(report, {"tables": pending})
        self._finish_refresh()
        return self.refreshes.read()

    def _finish_refresh(self) -> None:
        """Commit the tables of the last refresh that aren't yet."""
        stores = {"fct_payment": self.fact.table.versions, PROFILES: self.profiles.versions, **self.tables}
        for name, (n, meta) in self.refreshes.meta().get("tables", {}).items():
            if not stores[name].meta(n):
                stores[name].mark(n, meta)


def table_changes(name: str, old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row: how ``new`` differs from ``old``, rows told apart by ``keys`` and compared in all but audit columns.

    Both tables are shuffled whole, so each row brings a fingerprint in place of its values.
    """
    values = [c for c in old.columns if c not in (*keys, *AUDIT_COLUMNS)]

    def side(df: DataFrame, which: str) -> DataFrame:
        return df.select(*keys, fingerprint(*values).alias(which), F.col("audit_created_at").alias(f"created_{which}"))

    both = side(old, "before").join(side(new, "after"), keys, "full")
    before, after = F.col("before").isNotNull(), F.col("after").isNotNull()
    return both.agg(
        F.count_if(before).alias("rows_before"), F.count_if(after).alias("rows_after"),
        F.count_if(~before).alias("added"), F.count_if(~after).alias("removed"),
        F.count_if(F.col("before") != F.col("after")).alias("changed"),
        F.min("created_before").alias("created_before"), F.min("created_after").alias("created_after"),
    ).select(F.lit(name).alias("table_name"), "*")
