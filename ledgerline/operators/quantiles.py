"""Exact medians per group without gathering a group's values in one task.

An exact percentile aggregate keeps every distinct value of a group in one
task. Here the median's rank is located level by level instead: values (whole
integers, such as microseconds) are counted per coarse bin, a running count
over the bins finds the bin holding the wanted rank, and only that bin's
values are counted again at a finer width. Every window runs over bin counts
(at most ``width_ratio`` bins per group and level), never over raw rows, and
every count is an aggregate combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import group_keys
from ledgerline.session import ensure_checkpoint_dir

# Bin widths, coarse to exact, for microsecond durations: hours, seconds, microseconds.
MICROSECOND_LEVELS = (3_600_000_000, 1_000_000, 1)


def exact_median(df: DataFrame, by: Sequence[str], value: str,
                 levels: Sequence[int] = MICROSECOND_LEVELS) -> DataFrame:
    """Per group of ``by``: ``n`` and the exact median of the integer column ``value``.

    With an even count the median is the mean of the two middle values.
    ``levels`` are bin widths, each a multiple of the next, ending with 1. The
    values are stored first, as each level reads them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    originals = list(by)
    # Non-null stand-ins for the group columns, so a null group joins like any other.
    gcols = group_keys(originals)
    by = list(gcols)
    base = df.where(F.col(value).isNotNull()).select(
        *originals, *[c.alias(n) for n, c in gcols.items()], F.col(value).cast("long").alias("_v")).checkpoint()
    sizes = base.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in originals])
    # The two middle ranks (equal when the count is odd).
    labels = sizes.select(*by, *originals)
    state = sizes.select(
        *by, "n",
        F.inline(F.array(
            F.struct(F.lit(1).alias("_which"), F.floor((F.col("n") + 1) / 2).cast("long").alias("_k")),
            F.struct(F.lit(2).alias("_which"), (F.floor(F.col("n") / 2) + 1).cast("long").alias("_k")),
        )),
    ).withColumn("_prefix", F.lit(None).cast("long"))
    parent = None
    for width in levels:
        rows = base.withColumn("_bin", F.floor(F.col("_v") / F.lit(width)).cast("long"))
        if parent is None:
            counts = rows.groupBy(*by, "_bin").agg(F.count(F.lit(1)).alias("_c"))
            cand = state.join(counts, by)
        else:
            rows = rows.withColumn("_p", F.floor(F.col("_v") / F.lit(parent)).cast("long"))
            # One or two target bins per group: a small side, and the rows kept are only those bins'.
            targets = state.select(*by, "_which", "_k", "n", F.col("_prefix").alias("_p"))
            cand = rows.join(targets, [*by, "_p"]).groupBy(*by, "_which", "_k", "n", "_bin").agg(
                F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(*by, "_which").orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
        ranked = cand.withColumn("_cum", F.sum("_c").over(w))
        hit = ranked.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
        state = hit.select(*by, "n", "_which", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
                           F.col("_bin").alias("_prefix"))
        parent = width
    medians = state.groupBy(*by).agg(F.first("n").alias("n"), F.avg(F.col("_prefix").cast("double")).alias("median"))
    return medians.join(labels, by).select(*originals, "n", "median")
