"""Session helpers: building a local session for tests and locating the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "marketlake",
                  driver_memory: str = "16g") -> SparkSession:
    """A local session with the settings the jobs expect (UTC clock, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, stream checkpoints and landed files.

    It is the cluster's `spark.checkpoint.dir`. When a session leaves that unset, the jobs fall
    back to a folder inside the session's warehouse, which is shared storage as well, and make it
    the checkpoint folder too.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    context_dir = jdir.get() if jdir.isDefined() else None
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_marketlake_work"
    if not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
