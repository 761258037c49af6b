"""Row numbers and top-1 per group that stay balanced when one group is huge.

A plain ``row_number()`` window sorts each group inside a single task, so a
group holding a third of all rows becomes one straggler task. Here groups
larger than ``hot_rows`` are split into buckets of a caller-given column that
never decreases along the order (for example the day of a timestamp). Each
bucket is numbered on its own and shifted by the row counts of the earlier
buckets of its group. Small groups keep one bucket and need no shift.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOT_ROWS = 2_000_000
#: Groups are counted in so many parts by their hash.
GROUP_PARTS = 65_536


def group_keys(by: Sequence[str]) -> dict[str, Column]:
    """Non-null stand-ins for the group columns so they can be join keys."""
    out = {}
    for i, name in enumerate(by):
        out[f"_g{i}"] = F.coalesce(F.col(name).cast("string"), F.lit(""))
        out[f"_n{i}"] = F.col(name).isNull()
    return out


def row_number_by(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    out: str = "row_number",
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Add ``out``: 1, 2, ... within each ``by`` group along ``order``.

    Nulls in ``by`` form their own group. ``bucket`` must be non-decreasing
    along ``order`` within a group. ``order`` should break all ties. Rows are
    counted first, by a hash of their group, to find the large ones.
    """
    part = F.pmod(F.xxhash64(*by), F.lit(GROUP_PARTS))
    # At most count(df) / hot_rows parts have so many rows.
    hot = [r[0] for r in df.groupBy(part.alias("_part")).count().where(F.col("count") > hot_rows).collect()]
    number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    if not hot:
        return df.withColumn(out, number)
    return df.where(~part.isin(hot)).withColumn(out, number).unionByName(_number_in_buckets(df.where(part.isin(hot)), by, order, bucket, out))


def _number_in_buckets(df: DataFrame, by: Sequence[str], order: Sequence[Column], bucket: Column, out: str) -> DataFrame:
    """`row_number_by` with each bucket numbered on its own and shifted by the rows of the earlier ones."""
    rows = df.withColumn("_b", bucket.cast("long"))
    earlier = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_count")).withColumn("_offset", F.coalesce(F.sum("_count").over(earlier), F.lit(0)))
    number = F.row_number().over(Window.partitionBy(*by, "_b").orderBy(*order))
    same = reduce(Column.__and__, (F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in (*by, "_b")))
    joined = rows.withColumn("_local", number).alias("n").join(offsets.alias("o"), same)
    return joined.select(*(F.col(f"n.{c}") for c in df.columns), (F.col("n._local") + F.col("o._offset")).cast("int").alias(out))


def latest_per_group(df: DataFrame, by: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """For each group, the ``cols`` of the row that is greatest along ``order``.

    Built as an aggregate rather than a ranking window, so rows are combined
    map-side before the shuffle and a huge group costs no more than a small
    one. Nulls in ``order`` sort lowest; ``cols`` in their order break ties.
    """
    fields = [*order, *(c for c in cols if c not in order)]
    agg = df.groupBy(*by).agg(F.max(F.struct(*fields)).alias("_top"))
    return agg.select(*by, *[F.col(f"_top.{c}").alias(c) for c in cols])
