"""Bucketed, sorted tables that one operator run or several share, and reading corpus tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SPACES = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def new_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def write_sorted(df: DataFrame, table: str, key: str, buckets: int, mode: str = "errorifexists") -> None:
    """Write ``df`` bucketed and sorted by ``key``: a merge join with it reads it in place, unshuffled."""
    (df.repartition(buckets, key).write.mode(mode).format("parquet").bucketBy(buckets, key).sortBy(key)
     .saveAsTable(table))


def drop(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")
