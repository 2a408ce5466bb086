"""Intermediate tables in the cluster's shared folder, so that lost executors lose no work."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import work_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once as Parquet in a new folder of shared storage and return a read of it.

    Spark deletes the folder when the application ends.
    """
    spark = df.sparkSession
    folder = f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(conf).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def python_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most `rows` rows at once to Python workers in the jobs run meanwhile, for rows that hold long lists."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)
