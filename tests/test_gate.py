"""Loads with conflicting rows stay out of the history, over made-up loads."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerline.plans.gate import GatedHistory
from ledgerline.sources.schemas import CUSTOMERS


def row(key, name, day):
    return key, name, None, None, dt.datetime(2024, 1, day), dt.datetime(2024, 1, day, 1)


def test_unsound_loads_are_set_aside_whole(spark):
    rows = [row(1, "Ann", 1), row(1, "Ann", 1), row(2, None, 1)]  # copies are sound
    rows += [row(1, "Anna", 2), row(3, "Cy", 2), row(3, None, 2), row(3, None, 2)]  # a null differs from a value
    rows += [row(1, "Anne", 3), row(4, "Di", 3)]
    batch = spark.createDataFrame(rows, CUSTOMERS)
    gate = GatedHistory(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "customers")
    assert gate.admit(batch.where(F.dayofmonth("loaded_at") < 3)) and gate.admit(batch) and not gate.admit(batch)
    log = [tuple(r)[1:] for r in gate.log.read().orderBy("loaded_at").collect()]
    assert log == [(3, 0, True, 2), (4, 1, False, 2), (2, 0, True, 4)]
    assert sorted(r.customer_id for r in gate.quarantine.read().collect()) == [3, 3, 3]
    kept = {(r.customer_id, r.first_name) for r in gate.history.read().collect()}
    assert kept == {(1, "Ann"), (1, "Anne"), (2, None), (4, "Di")}
