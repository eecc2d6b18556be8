"""From raw documents to packed training pieces, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns the documents it keeps with their columns; the last
one returns the packed pieces. Each result is written as Parquet before the next stage reads it, so a run
that stops can go on from the last stage written.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankloom.llm import host_quality, packing, secret_scan, shingle_join
from rankloom.llm.digest_index import DigestIndex
from rankloom.llm.tables import documents, drop, new_name
from rankloom.session import cut_lineage, scratch_path

#: Columns added on the way, with names of their own for each run, so that none of a document's columns is lost.
ROW, FILE, FILE_NUMBER, GIVEN_ID = map(new_name, ("row", "file", "file_number", "given_id"))
#: Numbers of so many files are broadcast; more are joined by a shuffle.
BROADCAST_FILES = 100_000


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number for each row in the column ``ROW``, as ids may be null or repeat.

    A row's number is that of its file and its place there, the same each time it is read, so no text is stored
    again. Documents that don't come straight from files are stored first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        rows = docs.select("*", place["file_path"].alias(FILE), place["row_index"].alias(ROW))
    except AnalysisException:
        path = scratch_path(spark, "rows")
        docs.write.option("compression", "zstd").parquet(path)
        return numbered(spark, spark.read.parquet(path))
    # One task numbers the names of the files, no matter how many documents they hold.
    files = cut_lineage(rows.select(FILE).distinct().withColumn(FILE_NUMBER, F.row_number().over(Window.orderBy(FILE)).cast("long")))
    if files.count() <= BROADCAST_FILES:
        files = F.broadcast(files)
    return rows.join(files, FILE).withColumn(ROW, F.col(FILE_NUMBER) * F.lit(1 << 36) + F.col(ROW)).drop(FILE, FILE_NUMBER)


def by_row(rows: DataFrame) -> DataFrame:
    """The documents with their row numbers as ids."""
    return rows.withColumn("doc_id", F.col(ROW)).drop(ROW)


def only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Documents whose row number is in ``kept``."""
    return rows.join(kept, ROW, "left_semi").drop(ROW)


def first_of_each(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """The row of each group that is first by ``order``, then by id; ``groups`` has ``(ROW, group)``."""
    place = F.struct(*order, F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)
    return (rows.select(ROW, place.alias("place")).join(groups, ROW)
            .groupBy("group").agg(F.min("place").alias("place")).select(f"place.{ROW}"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rows = numbered(spark, docs)
    return only(rows, host_quality.judge(by_row(rows)).where("kept").select(F.col("doc_id").alias(ROW)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of those with equal texts: the longest, then the one with the smallest id."""
    rows, table = numbered(spark, docs), new_name("digest_index")
    groups = cut_lineage(DigestIndex(spark, table).add(by_row(rows))
                         .select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group")))
    drop(spark, table)
    longest = (-F.char_length(F.coalesce("text", F.lit("")))).alias("shorter")
    return only(rows, first_of_each(rows, groups, longest))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    rows = numbered(spark, docs)
    groups = shingle_join.near_duplicates(by_row(rows)).select(F.col("doc_id").alias(ROW),
                                                               F.col("component_id").alias("group"))
    return only(rows, first_of_each(rows, groups))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    rows = numbered(spark, docs).withColumn(GIVEN_ID, F.col("doc_id"))
    found = secret_scan.find_secrets(by_row(rows))
    return (secret_scan.redact(by_row(rows), found).withColumn("doc_id", F.col(GIVEN_ID))
            .withColumn("n_chars", F.char_length("text").cast("long")).drop(GIVEN_ID))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2,048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
