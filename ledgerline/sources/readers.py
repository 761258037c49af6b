"""Reading raw extracts with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.schemas import SOURCES


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows of one source (every load), read with its declared schema."""
    spec = SOURCES[name]
    return spark.read.schema(spec.schema).parquet(source_path(root, name))


def read_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, root, name) for name in SOURCES}


def loads_between(df: DataFrame, after=None, through=None) -> DataFrame:
    """Rows of the loads with ``after < loaded_at <= through`` (either bound open).

    The bounds are literals, so the filter reaches the Parquet scan and, on a
    table partitioned by load, prunes whole partitions.
    """
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("loaded_at") > F.lit(str(after)).cast("timestamp_ntz"))
    if through is not None:
        cond = cond & (F.col("loaded_at") <= F.lit(str(through)).cast("timestamp_ntz"))
    return df.where(cond)
