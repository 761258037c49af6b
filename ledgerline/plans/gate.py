"""A gate before a stored history: a load with conflicting rows for one key is rejected whole and set aside.

A history takes rows of one key within a load for copies. If they differ, it can't
tell which to believe, and so none of that load is applied; later loads go on as
usual. Accepted loads, rows set aside and the log of loads are each committed with
the last load judged, so a stopped run resumes without judging a load twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.incremental import HistoryStore
from ledgerline.sources.readers import loads_between
from ledgerline.sources.schemas import SOURCES
from ledgerline.sources.sinks import AppendStore


def conflicting_keys(rows: DataFrame, source: str) -> DataFrame:
    """(loaded_at, key) of the keys whose rows differ within a load; identical copies don't."""
    spec = SOURCES[source]
    # nulls compare like any value, so rows that differ at all differ in their least and greatest
    row = F.struct(*(c for c in spec.schema.fieldNames() if c not in (spec.key, "loaded_at")))
    ends = rows.groupBy("loaded_at", spec.key).agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
    return ends.where(~F.col("least").eqNullSafe(F.col("greatest")) & F.col(spec.key).isNotNull()).select("loaded_at", spec.key)


class GatedHistory:
    """A change history that takes in sound loads only, with what was set aside and a log of all loads."""

    def __init__(self, spark: SparkSession, root: str, source: str):
        self.source = source
        self.history = HistoryStore(spark, f"{root}/history", source)
        self.quarantine = AppendStore(spark, f"{root}/quarantine")
        self.log = AppendStore(spark, f"{root}/log")

    def admit(self, batch: DataFrame) -> bool:
        """Judge the loads of ``batch`` newer than the last one judged; False if none were new."""
        done = self.log.meta()
        new = loads_between(batch, after=done.get("last_load"))
        last = new.agg(F.max("loaded_at")).first()[0]
        if last is None:
            return False
        key, meta = SOURCES[self.source].key, {"last_load": str(last)}
        if self.quarantine.meta().get("last_load") != str(last):
            bad = conflicting_keys(new, self.source).withColumnRenamed("loaded_at", "load")
            self.quarantine.append(new.join(bad, (F.col("load") == F.col("loaded_at")) & (bad[key] == new[key]), "left_semi"), meta)
        # read back, so that each later step sees the same verdict; one row per rejected load
        aside = loads_between(self.quarantine.read(), after=done.get("last_load"))
        rejected = aside.groupBy("loaded_at").agg(F.count_distinct(key).alias("conflicting_keys"))
        self.history.apply(new.join(F.broadcast(rejected), "loaded_at", "left_anti"))

        opened = loads_between(self.history.read(), after=done.get("last_load")).groupBy("loaded_at").agg(F.count(F.lit(1)).alias("opened"))
        loads = new.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("rows")).join(rejected, "loaded_at", "left").join(opened, "loaded_at", "left")
        upto = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)  # one row per load
        versions = F.coalesce(F.sum("opened").over(upto), F.lit(0)) + done.get("versions", 0)
        conflicts = F.coalesce("conflicting_keys", F.lit(0))
        judged = loads.select("loaded_at", "rows", conflicts.alias("conflicting_keys"), (conflicts == 0).alias("accepted"), versions.alias("versions"))
        self.log.append(judged, meta | {"versions": self.history.read().count()})
        return True
