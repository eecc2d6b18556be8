"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.llm.tables import SPACES, write_sorted
from rankloom.session import cut_lineage

ENTRY = "digest binary, keep_id long, group_size long"


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_chars, digest)``: SHA-256 of each whole text without its ASCII white space.

    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.char_length(text).cast("long").alias("text_chars"),
                       F.unhex(F.sha2(F.translate(text, SPACES, ""), 256)).alias("digest"))


class DigestIndex:
    """A catalog table of the digests of all texts seen, bucketed and sorted by digest.

    The bucket count is part of the table: choose it for the size that the index will reach.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int = 64):
        self.spark, self.table, self.buckets = spark, table, buckets
        if not spark.catalog.tableExists(table):
            write_sorted(spark.createDataFrame([], ENTRY), table, "digest", buckets)

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate new documents among themselves and against the index, and append the new digests.

        Returns ``(doc_id, keep_id, group_size, kept, digest)`` for every row. Among equal new texts
        the one with the most code points stays, then the smallest ``doc_id``; a text that the index
        knows keeps the document of that entry, and none of the new ones. ``group_size`` counts the
        equal rows of this call. Of repeated rows with one id, all get the same verdict.
        """
        digests = cut_lineage(text_digests(docs))
        best = F.max(F.struct("text_chars", (-F.col("doc_id")).alias("order")))
        groups = cut_lineage(digests.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
                             .select("digest", (-F.col("best.order")).alias("keep_id"), "group_size"))
        index = self.spark.table(self.table)
        fresh = cut_lineage(groups.join(index.hint("merge"), "digest", "left_anti"))
        known = groups.drop("keep_id").join(index.drop("group_size").hint("merge"), "digest")
        verdicts = cut_lineage(fresh.withColumn("is_new", F.lit(True))
                               .unionByName(known.withColumn("is_new", F.lit(False))))
        write_sorted(fresh, self.table, "digest", self.buckets, "append")
        kept = F.col("is_new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return digests.join(verdicts, "digest").select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")
