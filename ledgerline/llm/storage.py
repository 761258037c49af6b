"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import work_root


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_listing: list[list[str]] = []


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not yet in use, below the folder that ``spark.checkpoint.dir`` names."""
    return f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame) -> DataFrame:
    """Write a table and read it back: later steps start from files that all executors share.

    The files stay, since the result may be read at any later time; whoever
    knows when it is not can list them with `listed` and `remove` them.
    """
    path = new_folder(table.sparkSession, "table")
    for made in _listing:
        made.append(path)
    with _shuffles_removed(table.sparkSession):
        table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a query's shuffle files when it ends, not when its objects are next collected."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def listed(made: list[str]) -> Iterator[None]:
    """Add the folders of all tables stored meanwhile to this list."""
    _listing.append(made)
    try:
        yield
    finally:
        _listing.remove(made)


def remove(spark: SparkSession, made: list[str]) -> None:
    """Delete folders that `listed` has collected, and empty the list."""
    while made:
        path = spark._jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
