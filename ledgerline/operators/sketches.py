"""Approximate and sampled summaries that stay cheap at any scale.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are merged map-side, so a huge group costs one sketch, not
its rows. Sampling decides per row from a seeded hash, so it needs no
shuffle and is repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of distinct-count sketches: 1% keeps every
# estimate well within 5% (five standard deviations).
DISTINCT_RSD = 0.01
# Rank accuracy of quantile summaries: error at most n / 10,000 ranks.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: str, qs: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    return F.percentile_approx(col, list(qs), accuracy)


def uniform_from_hash(seed: int, *cols: str) -> Column:
    """A repeatable number in [0, 1) per row, from a seeded 64-bit hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float, seed: int = 7) -> DataFrame:
    """Rows of each stratum kept with probability ``fraction``, at least one per stratum.

    Each row draws a seeded uniform from its key; rows under ``fraction`` are
    kept. The stratum's smallest draw is also kept (a ``min_by`` aggregate,
    combined map-side), so a small stratum is never empty. Sizes then follow
    a binomial law around ``fraction * n``.
    """
    drawn = df.withColumn("_u", uniform_from_hash(seed, key))
    chosen = drawn.where(F.col("_u") < fraction).drop("_u")
    cols = df.columns
    least = drawn.groupBy(stratum).agg(F.min_by(F.struct(*cols), F.col("_u")).alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in cols]
    )
    return chosen.unionByName(least).dropDuplicates([key])


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding more than ``share`` of the non-null rows, with their row counts.

    Counts per key are combined map-side, so a key with a third of the rows
    costs the same as any other; the total is a scalar subquery.
    """
    rows = df.where(F.col(key).isNotNull())
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("payments"))
    total = rows.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("payments") > total * F.lit(share))
