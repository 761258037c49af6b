"""Spark session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Shuffled rows take some ten times their compressed size once sorted. So that they
# fit a task's memory, partitions are joined up to 16 MB only, and a join splits one
# that a single key has made large long before Spark's default of 256 MB.
PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "24m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # A task that writes a table in parts keeps a file open for each, up to so many. By default
    # it sorts its rows by part first, which spills large inputs to disk.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}

# Settings every job relies on: UTC wall time, adaptive execution with skew
# handling and partition coalescing, checkpoint files removed once unused,
# and no web UI.
SESSION_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    **PARTITION_CONF,
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write restartable state and lineage-cutting tables under it. It must
    be set by whoever starts the session (as the session setting, or as the
    context's checkpoint folder); a job never invents a local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's shared work folder."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = work_root(spark)
    sc.setCheckpointDir(f"{root}/lineage")
    return f"{root}/lineage"
