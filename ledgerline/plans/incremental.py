"""Restartable maintenance of the histories, the payment fact and sums per day.

Each table is kept in parts and committed with the last load it holds. Loads up to
that one are skipped when offered again, so running a step again changes nothing,
and a stopped run resumes at the first load not yet applied. A step with few rows
writes only the records that its loads touch, a larger one the parts that they are in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.audit import DEFAULT_RUN_TS, ModelMeta, metadata_struct, ts_literal, with_audit
from ledgerline.operators.history import apply_loads, current_rows, often_delivered
from ledgerline.operators.joins import FEW_KEYS
from ledgerline.plans.warehouse import admitted_versions, load_marks, payment_rows
from ledgerline.sources.readers import loads_between
from ledgerline.sources.schemas import SOURCES, history_schema
from ledgerline.sources.sinks import MergeStore, PartStore, TableStore


class HistoryStore:
    """A change history under ``root``: open versions in parts by key, closed ones settled."""

    def __init__(self, spark: SparkSession, root: str, source: str, part_rows: int = 1_000_000):
        self.spark = spark
        self.source = source
        self.table = PartStore(spark, f"{root.rstrip('/')}/steps", SOURCES[source].key, part_rows)

    def last_load(self) -> str | None:
        return self.table.meta().get("last_load")

    def read(self) -> DataFrame:
        """The whole history; empty before the first load."""
        found = self.table.read()
        return self.spark.createDataFrame([], history_schema(self.source)) if found is None else found

    def apply(self, batch: DataFrame, tag: dict | None = None) -> bool:
        """Apply the loads of ``batch`` newer than the last applied one; False if none were new."""
        new = loads_between(batch, after=self.last_load())
        last, rows, often = often_delivered(new, self.source)
        if last is None:
            return False
        touched = self.table.touched(new.where(F.col(self.table.key).isNotNull()))
        count = self.table.count(rows)
        stored, same = self.table.read(touched, settled=False), None
        if stored is not None and rows <= FEW_KEYS:  # all other records stay as they are, and needn't be shuffled
            keys = F.broadcast(new.select(self.table.key).distinct())
            if self.table.has_room(rows):
                result = apply_loads(stored.join(keys, self.table.key, "left_semi"), new, self.source, often)
                self.table.add(result, keys, rows, {**(tag or {}), "last_load": str(last)}, settled=F.col("valid_to").isNotNull())
                return True
            stored, same = (stored.join(keys, self.table.key, how) for how in ("left_semi", "left_anti"))
        result = apply_loads(stored, new, self.source, often, lambda df: self.table.deal(df, count))
        result = result if same is None else result.unionByName(same)
        self.table.commit(result, touched, {**(tag or {}), "last_load": str(last)}, settled=F.col("valid_to").isNotNull(), part_count=count, dealt=True)
        return True


class FactStore:
    """The incrementally loaded payment fact, upserted after each payments step.

    It has the same parts as the payment history, by the payment's number in the
    source, so a step's touched parts are known without looking at its rows. Rows
    are stored with the source's ids: hashed ones follow from them when the fact is
    read, and would be most of the bytes that each step writes and shuffles.
    """

    COLUMNS = ("payment_id", "loan_id", "customer_id", "payment_amount", "payment_date", "payment_type", "audit_updated_at")

    def __init__(self, spark: SparkSession, root: str, lookback_days: int = 0):
        self.spark = spark
        self.table = PartStore(spark, root, "payment_id")
        self.lookback_days = lookback_days

    def read(self, hashed: bool = True) -> DataFrame | None:
        """The fact, with hashed ids or those of the source; None before the first run."""
        meta = self.table.meta()
        return self.read_pending(meta, hashed) if meta else None

    def read_pending(self, meta: dict, hashed: bool = True) -> DataFrame:
        """The fact as `refreshed` leaves it, not yet committed."""
        created = F.lit(meta["created"]).cast("timestamp_ntz").alias("audit_created_at")
        return payment_rows(self.table.read_pending(meta), hashed, metadata_struct(ModelMeta()).alias("model_metadata"), "audit_updated_at", created)

    def run(self, payment_history: HistoryStore, tag: dict | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS) -> bool:
        """Take in the payment versions opened since the fact's last run; the table keeps its first creation time."""
        meta, through = self.table.meta(), payment_history.last_load()
        if through is None or meta.get("last_load") == through:
            return False
        since, history = meta.get("history_version", 0), payment_history.table
        new = loads_between(history.changes(since)[1], after=meta.get("last_load"), through=through)
        prior_max = meta.get("max_date")
        created = min(filter(None, [meta.get("created"), str(run_ts)]))
        count = history.meta()["part_count"]
        admitted = admitted_versions(new, prior_max, self.lookback_days, deal=lambda df: history.deal(df, count))
        admitted = admitted.withColumn("audit_updated_at", ts_literal(run_ts)).select(*self.COLUMNS)
        top = new.agg(F.max("payment_date")).first()[0]
        own = {**(tag or {}), "last_load": through, "history_version": history.version(), "created": created,
               "max_date": max((d for d in (prior_max, top and str(top)) if d), default=None)}
        rows = admitted.count() if meta else 0
        if self.table.has_room(rows):
            self.table.add(admitted, admitted.select(self.table.key), rows, own)
        else:
            touched = history.moved(since) if meta else None
            self.table.commit(self._merged(self.table.read(touched), admitted, rows, count), touched, own, part_count=count, dealt=True)
        return True

    def _merged(self, stored: DataFrame | None, admitted: DataFrame, rows: int, count: int) -> DataFrame:
        """`upsert` by payment in one shuffle, which also deals the rows for writing; few ``rows`` are shuffled alone."""
        if stored is None:
            return admitted
        if rows <= FEW_KEYS:
            kept = stored.join(F.broadcast(admitted.select(self.table.key)), self.table.key, "left_anti")
            return kept.select(*admitted.columns).unionByName(self.table.deal(admitted, count).drop("_slot"))
        both = self.table.deal(stored.withColumn("_new", F.lit(0)).unionByName(admitted.withColumn("_new", F.lit(1))), count)
        newer = F.lead("_new").over(Window.partitionBy("_slot", self.table.key).orderBy("_new"))
        return both.withColumn("_newer", newer).where("_newer is null").select(*admitted.columns)

    def refreshed(self, payment_history: HistoryStore, run_ts: dt.datetime) -> tuple[int, dict]:
        """Write the fact anew from every open payment version, to be committed by the caller with the returned metadata."""
        history = payment_history.table
        rows = current_rows(payment_history.read()).withColumn("audit_updated_at", ts_literal(run_ts)).select(*self.COLUMNS)
        top = rows.agg(F.max("payment_date")).first()[0]
        # the history has the same parts, so a task that reads its files meets few of them
        n, own = self.table.write(rows, None, part_count=history.meta()["part_count"], dealt=True)
        return n, own | {"last_load": payment_history.last_load(), "history_version": history.version(), "created": str(run_ts), "max_date": top and str(top)}


class HistoryLog:
    """A change history for many small steps: each writes its own loads' rows, however large the history is.

    Rows that open no version are dropped when the stored rows are merged; the
    versions' ends follow from the rows when the history is read.
    """

    def __init__(self, spark: SparkSession, root: str, source: str):
        self.spark = spark
        self.source = source
        self.table = MergeStore(spark, root, lambda rows: self._history(rows).select(*SOURCES[source].schema.fieldNames()))

    def _history(self, rows: DataFrame) -> DataFrame:
        return apply_loads(None, rows, self.source, often_delivered(rows, self.source)[2])

    def last_load(self) -> str | None:
        return self.table.meta().get("last_load")

    def read(self) -> DataFrame:
        """The whole history; empty before the first load."""
        rows = self.table.rows()
        return self.spark.createDataFrame([], history_schema(self.source)) if rows is None else self._history(rows)

    def loads(self, after: str | None) -> DataFrame:
        """Stored rows of the loads later than ``after``, among them each one that opened a version."""
        return loads_between(self.table.rows(), after=after)

    def apply(self, batch: DataFrame, tag: dict | None = None) -> bool:
        """Apply the loads of ``batch`` newer than the last applied one; False if none were new."""
        new = loads_between(batch, after=self.last_load())
        last = new.agg(F.max("loaded_at")).first()[0]
        if last is None:
            return False
        self.table.add(new, {**(tag or {}), "last_load": str(last)})
        return True


def newest_payments(rows: DataFrame) -> DataFrame:
    """Per payment, the row with the latest payment date, as the first load brought it."""
    later = F.lead(F.lit(1)).over(Window.partitionBy("payment_id").orderBy("payment_date", F.col("loaded_at").desc()))
    return rows.withColumn("_later", later).where("_later is null").drop("_later")


class FactLog:
    """The incrementally loaded payment fact for many small steps: each upserts the payments of its own loads.

    A load's row is admitted when dated on or after the load's mark. One that opened
    no version does no harm: its payment has a version of that date or later, which
    came earlier, under a mark no later, and so is in the fact and stays.
    """

    def __init__(self, spark: SparkSession, root: str, lookback_days: int = 0):
        self.table = MergeStore(spark, root, newest_payments)
        self.lookback_days = lookback_days

    def read(self, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame | None:
        """The fact; None before the first run. Hashed ids are added here, as they follow from the stored ones."""
        rows = self.table.read()
        return None if rows is None else with_audit(payment_rows(rows), run_ts)

    def run(self, history: HistoryLog, tag: dict | None = None) -> bool:
        """Take in the payments loaded since the fact's last run."""
        meta, through = self.table.meta(), history.last_load()
        if through is None or meta.get("last_load") == through:
            return False
        new = history.loads(after=meta.get("last_load")).where("payment_id is not null and payment_date is not null")
        prior_max = meta.get("max_date")
        marks = load_marks(new, prior_max, self.lookback_days)
        admitted = new.join(F.broadcast(marks), "loaded_at").where("mark is null or payment_date >= mark").select(*new.columns)
        top = new.agg(F.max("payment_date")).first()[0]
        self.table.add(admitted, {**(tag or {}), "last_load": through, "max_date": max((d for d in (prior_max, top and str(top)) if d), default=None)})
        return True


class DayTotals:
    """Sums per day over a table kept in parts, carried forward from run to run.

    ``amounts`` turns rows of the table into rows of ``day`` and numbers to add up.
    A run adds what the rewritten parts now come to and takes off what they came to
    before; the rest of the table isn't read.
    """

    def __init__(self, spark: SparkSession, root: str, table: PartStore, amounts: Callable[[DataFrame], DataFrame]):
        self.store = TableStore(spark, root)
        self.table = table
        self.amounts = amounts

    def run(self) -> DataFrame:
        """Bring the sums up to date and return them, one row per day."""
        since = self.store.meta().get("version", 0)
        if since != self.table.version() or not since:
            before, now = self.table.changes(since)
            parts = self.amounts(now)
            names = [c for c in parts.columns if c != "day"]
            if before is not None:
                parts = parts.unionByName(self.amounts(before).select("day", *((-F.col(c)).alias(c) for c in names))).unionByName(self.store.read())
            totals = parts.groupBy("day").agg(*(F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in names))
            self.store.commit(totals.coalesce(1), {"version": self.table.version()})
        return self.store.read()
