"""Joins that spare a large side: from a shuffle, or from rows without a key.

In a left join, rows with a null key match nothing, yet an ordinary join sends them all to one
task. Here each gets a key of its own below zero, where no id lies, and so they
spread over all tasks. A key with a large share of the rows is left to adaptive
execution, which splits its partition between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: So many keys take some ten megabytes, which every task can hold.
FEW_KEYS = 1_000_000


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str, condition: Column, columns: list[Column]) -> DataFrame:
    """``left`` (as l) left-joined to ``right`` (as r) on a non-negative numeric ``key`` and ``condition``.

    Returns the left columns and ``columns``; unmatched rows have nulls there.
    """
    spread = -1 - F.pmod(F.xxhash64(*left.columns), F.lit(1 << 40))
    lhs = left.withColumn("_key", F.coalesce(F.col(key), spread)).alias("l")
    joined = lhs.join(right.alias("r"), (F.col("l._key") == F.col(f"r.{key}")) & condition, "left")
    return joined.select(*(F.col(f"l.{c}") for c in left.columns), *columns)


def rows_among(rows: DataFrame, keys: DataFrame, key: str, few: int = FEW_KEYS) -> DataFrame:
    """Those ``rows`` whose ``key`` is among ``keys``, without shuffling them when there are few keys.

    ``keys`` are counted first, so they should be stored or cheap to compute.
    """
    return rows.join(F.broadcast(keys) if keys.count() <= few else keys, key, "left_semi")
