"""Declarative data tests and load checks.

Each test reduces a table to one row (model, column_name, test, failures,
passed), or to a row for each offending value with a few examples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _result(df: DataFrame, model: str, column: str, test: str) -> DataFrame:
    return df.select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(test).alias("test"),
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def check_unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """Failures: non-null values that occur more than once.

    Values are first counted by a short hash, which is a fraction of their bytes when
    shuffled. If no hash comes twice, no value does; otherwise the values are counted.
    """
    rows = df.where(F.col(column).isNotNull())
    if rows.groupBy(F.xxhash64(column).alias("hash")).count().where("count > 1").isEmpty():
        return _result(df.sparkSession.range(1).select(F.lit(0).alias("failures")), model, column, "unique")
    dup = rows.groupBy(column).count().where("count > 1")
    return _result(dup.agg(F.count(F.lit(1)).alias("failures")), model, column, "unique")


def check_not_null(df: DataFrame, model: str, columns: Sequence[str]) -> list[DataFrame]:
    """Failures per column: rows where it is null. All columns in one scan."""
    counts = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in columns])
    return [
        _result(counts.select(F.coalesce(F.col(c), F.lit(0)).alias("failures")), model, c, "not_null")
        for c in columns
    ]


def check_accepted(df: DataFrame, model: str, column: str, values: Sequence[str]) -> DataFrame:
    """Failures: distinct lower-cased values outside ``values``; nulls pass."""
    low = F.lower(F.col(column))
    bad = df.where(low.isNotNull() & ~low.isin(*values)).select(low.alias("v")).distinct()
    return _result(bad.agg(F.count(F.lit(1)).alias("failures")), model, column, "accepted_values")


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Rows whose non-null value others have too."""
    repeated = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1").select(column)
    return df.join(repeated, column, "left_semi")


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows without a value."""
    return df.where(F.col(column).isNull())


def unaccepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose lower-cased value is outside ``values``; nulls pass."""
    return df.where(~F.lower(F.col(column)).isin(*values))


def with_examples(failing: DataFrame, model: str, column: str, test: str, number: str, most: int = 5) -> DataFrame:
    """Rows that fail a test, as one row per offending value with its count and up to ``most`` of their ``number``s.

    Each task passes on no more than ``most`` numbers of a value, so a value that
    fails in very many rows does no harm.
    """
    rows = failing.select(F.col(column).cast("string").alias("value"), F.col(number).cast("string").alias("number"))
    counts = rows.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    place = F.row_number().over(Window.partitionBy("value").orderBy("number"))
    some = rows.where("number is not null").distinct().withColumn("place", place).where(F.col("place") <= most)
    examples = some.groupBy(F.col("value").alias("of")).agg(F.sort_array(F.collect_list("number")).alias("examples"))
    return counts.join(examples, F.col("value").eqNullSafe(F.col("of")), "left").select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"), "value", "rows",
        F.coalesce("examples", F.array().cast("array<string>")).alias("examples"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
