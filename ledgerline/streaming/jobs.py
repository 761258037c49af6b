"""Streams that keep histories, the payment fact and daily collections current."""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.incremental import FactLog, HistoryLog, HistoryStore
from ledgerline.plans.reports import arrived_load_validation, load_lag
from ledgerline.sources.readers import loads_between
from ledgerline.sources.schemas import SOURCES
from ledgerline.sources.sinks import AppendStore

WATERMARK_DAYS = 7


def announce(spark: SparkSession, landing: str, folders: list[str]) -> None:
    """Tell the streams reading ``landing`` that these folders hold complete loads, later than all before.

    A load may have any number of files. Each announcement is one small file,
    which is written last and becomes one micro-batch.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{landing}/arrivals/{time.time_ns()}.json")
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = system.create(path, False)
    out.write(bytearray("".join(json.dumps({"folder": f}) + "\n" for f in folders).encode()))
    out.close()
    time.sleep(0.002)  # streams take files by their time, in milliseconds


def _run(spark: SparkSession, landing: str, source: str, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything announced so far, one announcement at a time, then stop; checkpointed after each."""
    def loaded(arrival: DataFrame, batch_id: int) -> None:
        folders = [r["folder"] for r in arrival.collect()]
        handle(spark.read.schema(SOURCES[source].schema).parquet(*folders), batch_id)

    query = (
        spark.readStream.schema("folder string")
        .option("maxFilesPerTrigger", 1)
        .json(f"{landing}/arrivals")
        .writeStream.foreachBatch(loaded)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def history_stream(spark: SparkSession, landing: str, source: str, state_root: str, checkpoint: str) -> DataFrame:
    """Keep a source's change history current from its landed extracts; return the history."""
    store = HistoryStore(spark, f"{state_root}/history_{source}", source)
    _run(spark, landing, source, lambda b, i: store.apply(b, {"batch_id": i}), checkpoint)
    return store.read()


def payment_fact_stream(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                        lookback_days: int = 0) -> DataFrame:
    """Update the payment history, then upsert the fact, per micro-batch; return the fact."""
    history = HistoryLog(spark, f"{state_root}/history_payments", "payments")
    fact = FactLog(spark, f"{state_root}/fct_payment", lookback_days)

    def handle(batch: DataFrame, batch_id: int) -> None:
        history.apply(batch, {"batch_id": batch_id})
        # Also catches up a fact run lost to a stop between the two commits.
        fact.run(history, {"batch_id": batch_id})

    _run(spark, landing, "payments", handle, checkpoint)
    return fact.read()


def admitted_collections(batch: DataFrame, prior_max, admitted: DataFrame | None,
                         days: int = WATERMARK_DAYS) -> DataFrame:
    """Rows of ``batch`` that pass the event-time watermark, for the first time.

    Before each load the watermark is the greatest payment_date of all
    earlier loads less ``days`` (``prior_max`` carries the loads of earlier
    micro-batches). A row is admitted when on or after it and when its
    payment_id was not admitted before; copies count once. Per-load maxima
    are one row per load, so their running maximum is cheap.
    """
    rows = batch.select("payment_id", "payment_date", "payment_amount", "loaded_at").distinct()
    per_load = rows.groupBy("loaded_at").agg(F.max("payment_date").alias("_m"))
    earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max("_m").over(earlier)
    if prior_max is not None:
        seen = F.greatest(seen, F.lit(str(prior_max)).cast("date"))
    marks = per_load.select("loaded_at", F.date_sub(seen, days).alias("_wm"))
    on_time = rows.join(F.broadcast(marks), "loaded_at").where(
        F.col("_wm").isNull() | (F.col("payment_date") >= F.col("_wm"))
    )
    first = on_time.groupBy("payment_id").agg(
        F.min_by(F.struct("payment_date", "payment_amount", "loaded_at"), F.col("loaded_at")).alias("_r")
    ).select("payment_id", "_r.*")
    if admitted is not None:
        first = first.join(admitted.select("payment_id"), "payment_id", "left_anti")
    return first


def daily_collections(admitted: DataFrame) -> DataFrame:
    return admitted.groupBy("payment_date").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("payment_amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
    )


def daily_collections_stream(spark: SparkSession, landing: str, state_root: str, checkpoint: str) -> DataFrame:
    """Collections per payment date from the payment stream under a 7-day watermark.

    State is the admitted rows themselves (they must be remembered so an id
    is never admitted twice), appended per micro-batch; the result is their
    per-date sums.
    """
    store = AppendStore(spark, f"{state_root}/admitted_payments")

    def handle(batch: DataFrame, batch_id: int) -> None:
        meta = store.meta()
        new = loads_between(batch, after=meta.get("last_load"))
        stats = new.agg(F.max("loaded_at").alias("last"), F.max("payment_date").alias("top")).first()
        if stats["last"] is None:
            return
        fresh = admitted_collections(new, meta.get("max_date"), store.read())
        tops = [d for d in (meta.get("max_date"), str(stats["top"]) if stats["top"] else None) if d]
        store.append(fresh, {"batch_id": batch_id, "last_load": str(stats["last"]),
                             "max_date": max(tops) if tops else None})

    _run(spark, landing, "payments", handle, checkpoint)
    admitted = store.read()
    if admitted is None:
        return spark.createDataFrame([], "payment_date date, payments bigint, amount decimal(28,2)")
    return daily_collections(admitted)


def per_load_report_stream(spark: SparkSession, landing: str, source: str, report, state_root: str,
                           checkpoint: str, name: str) -> DataFrame:
    """Append ``report(rows_of_new_loads, source)`` per micro-batch, as loads arrive.

    ``report`` must give one row per load from that load's rows alone (as
    the load validation and lag reports do), so appending per micro-batch
    equals running it once over all loads.
    """
    store = AppendStore(spark, f"{state_root}/{name}_{source}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        meta = store.meta()
        new = loads_between(batch, after=meta.get("last_load"))
        last = new.agg(F.max("loaded_at")).first()[0]
        if last is None:
            return
        store.append(report(new, source), {"batch_id": batch_id, "last_load": str(last)})

    _run(spark, landing, source, handle, checkpoint)
    return store.read()


def load_lag_stream(spark: SparkSession, landing: str, source: str, state_root: str, checkpoint: str) -> DataFrame:
    """Per-load row counts and lag of one source, written as its loads arrive."""
    return per_load_report_stream(spark, landing, source, load_lag, state_root, checkpoint, "load_lag")


def load_validation_stream(spark: SparkSession, landing: str, source: str, state_root: str,
                           checkpoint: str) -> DataFrame:
    """Per-load validation of one source (rows, copies, keys, null references, unknown labels), as loads arrive."""
    return per_load_report_stream(spark, landing, source, arrived_load_validation, state_root, checkpoint, "load_validation")
