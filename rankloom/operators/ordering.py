"""Consecutive positions over a globally sorted table, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the
table is range-partitioned by the sort (so even one hot key spreads over several
partitions), each row gets its partition and a monotonically increasing id, and a
per-partition count table (one row per partition, so its size is bounded by the
partition count) is turned into offsets with a running sum and broadcast back.
The sorted table is materialised first, so the ids cannot change between the two
passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.session import cut_lineage

#: Offsets of this many runs (file splits or partitions, about 20 MB) are broadcast; more are joined by a shuffle.
BROADCAST_RUNS = 100_000


def with_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """``df`` plus a BIGINT column ``name``: 1, 2, 3, ... in ``order``, rows in that order."""
    cols = df.columns
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_seq", F.monotonically_increasing_id()))
    ordered = cut_lineage(ordered)
    return _number(ordered, cols, ["_part"], name)


def _number(marked: DataFrame, cols: list[str], group: list[str], name: str) -> DataFrame:
    """Number rows of ``marked`` whose ``group`` runs hold consecutive ``_seq`` values."""
    runs = marked.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut_lineage(runs.select(*group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    if offsets.count() <= BROADCAST_RUNS:
        offsets = F.broadcast(offsets)
    return marked.join(offsets, group, "inner").select(
        *cols, (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("bigint").alias(name))


def with_positions_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                          name: str = "position") -> DataFrame:
    """``df`` plus a BIGINT column ``name`` that counts 1, 2, 3, ... in ``order`` for each value of ``keys``.

    The rows of a frequent key spread over several range partitions; each of these is numbered by itself
    and continues where the ones before it end.
    """
    cols = df.columns
    # Equal as structs, null keys meet too.
    ordered = cut_lineage(df.orderBy(*keys, *order).withColumn("_key", F.struct(*keys))
                          .withColumn("_part", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id()))
    runs = ordered.groupBy("_part", "_key").agg(F.count("*").alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return ordered.join(starts, ["_part", "_key"]).select(
        *cols, (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("bigint").alias(name))


def number_in_file_order(marked: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Number lines across files and splits: ``marked`` carries ``_file``, ``_start`` and ``_seq``.

    Lines of one split are read in order and get consecutive ids; splits are ordered
    by file path and then by their start offset, which is the order of the text.
    """
    return _number(marked, cols, ["_file", "_start"], name)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with 1-based positions.

    ``orderBy().limit(k)`` plans as a distributed top-k (each task keeps k rows), so
    only k rows per task ever move; the final numbering sees at most k rows.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*order).limit(k).withColumn(
        name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
