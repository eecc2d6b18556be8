"""Removing lines that repeat across documents, with a levelled store of sorted line hashes.

Documents are taken in batches, highest ids first. A batch's line hashes are merge-anti-joined with
the sorted runs of the batches before it: a hash that no run holds is claimed by the highest id that
has it, and the claims form a new run. Several runs of one level are merged into one of the next, so
a hash is rewritten a few times only, however many batches come.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.llm.tables import LOWER, SPACES, UPPER, drop, new_name, write_sorted
from rankloom.session import cut_lineage


class LineRuns:
    """Sorted runs ``(line_hash, doc_id)`` by level; a hash is in one run at most."""

    def __init__(self, spark: SparkSession, buckets: int = 32, runs_per_level: int = 3):
        self.spark, self.buckets, self.runs_per_level = spark, buckets, runs_per_level
        self.levels: dict[int, list[str]] = defaultdict(list)

    def tables(self) -> list[str]:
        return [table for level in sorted(self.levels) for table in self.levels[level]]

    def claim(self, lines: DataFrame) -> None:
        """Add a run with the hashes of ``lines`` that no run has yet, each with its highest ``doc_id``."""
        fresh = lines.groupBy("line_hash").agg(F.max("doc_id").alias("doc_id"))
        for table in self.tables():
            fresh = fresh.join(self.spark.table(table).hint("merge"), "line_hash", "left_anti")
        self.write(fresh, 0)
        level = 0
        while len(self.levels[level]) >= self.runs_per_level:
            self.compact(level)
            level += 1

    def write(self, run: DataFrame, level: int) -> None:
        table = new_name("line_run")
        write_sorted(run, table, "line_hash", self.buckets)
        self.levels[level].append(table)

    def compact(self, level: int) -> None:
        """Merge a level's runs into one run of the next level."""
        old = self.levels.pop(level)
        self.write(reduce(DataFrame.unionByName, map(self.spark.table, old)), level + 1)
        for table in old:
            drop(self.spark, table)

    def read(self) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self.spark.table, self.tables()))

    def release(self) -> None:
        for table in self.tables():
            drop(self.spark, table)
        self.levels.clear()


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, pos, line_hash)`` of every line whose key has at least ``min_chars`` code points.

    A line's key is the line without white space at its ends and with A-Z in lower case.
    """
    lines = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("pos", "line"))
    key = F.btrim("line", F.lit(SPACES))
    return (lines.where(F.char_length(key) >= min_chars)
            .select("doc_id", "pos", F.unhex(F.md5(F.translate(key, UPPER, LOWER))).alias("line_hash")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents from all but the highest ``doc_id`` with them.

    Returns ``(doc_id, text, n_lines, n_dropped)``. Lines with shorter keys stay. A null or empty text is
    one empty line. ``doc_id`` identifies a text: repeated rows are treated alike, and a document
    with a null id is returned unchanged.
    """
    spark = docs.sparkSession
    lines = cut_lineage(line_hashes(docs.where("doc_id IS NOT NULL"), min_chars))
    common = (lines.select("doc_id", "line_hash").distinct().groupBy("line_hash").count()
              .where(F.col("count") >= min_docs).select("line_hash"))
    repeated = cut_lineage(lines.join(common, "line_hash", "left_semi"))
    low, high = repeated.agg(F.min("doc_id"), F.max("doc_id")).first()
    runs = LineRuns(spark)
    step = ((high or 0) - (low or 0)) // batches + 1
    for k in reversed(range(batches)):
        first = (low or 0) + k * step
        runs.claim(repeated.where((F.col("doc_id") >= first) & (F.col("doc_id") < first + step)))
    spare = cut_lineage(repeated.join(runs.read(), ["line_hash", "doc_id"], "left_anti")
                        .groupBy("doc_id").agg(F.collect_set("pos").alias("spare")))
    runs.release()
    all_lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    kept = F.filter(all_lines, lambda _, i: ~F.array_contains("spare", i))
    return (docs.select("doc_id", "text").join(spare, "doc_id", "left")
            .select("doc_id", F.when(F.col("spare").isNull(), F.coalesce("text", F.lit("")))
                    .otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.size(all_lines).cast("long").alias("n_lines"),
                    F.coalesce(F.size("spare"), F.lit(0)).cast("long").alias("n_dropped")))
