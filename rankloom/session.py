"""Session helpers: the shared work folder, lineage cuts and scratch locations.

Iterative jobs (the ranking loops) and jobs that stage intermediate tables need a
folder that every executor can reach. The cluster names it in
``spark.checkpoint.dir``; where the session has none, a folder in its warehouse is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, or one in the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/rankloom-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused location under the shared folder for one run's tables."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/rankloom-{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder and return a plan that starts there.

    A reliable checkpoint survives the loss of the executor that computed it, which a
    local checkpoint does not.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and return a plan that reads it.

    It cuts the lineage as a checkpoint does, but stored by column the rows take less space, and a reader skips columns.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let each task of a file listing take many files, for the rest of the session.

    By default Spark lists up to 10,000 paths in a task each, and every task sends the driver about 3 KB besides its files.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
