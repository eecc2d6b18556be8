"""Ingest links files as they arrive in a watched folder into an adjacency table.

Two queries read the folder as a text stream, each with its own checkpoint and an
exactly-once file sink: good lines go to the adjacency table ``(id, outlinks)``, bad
lines to a quarantine table ``(file, line)``. A bad line never stops the stream. The
file source records which files it has read, so after a stop a restart reads only
new files. A micro-batch takes files up to a number of bytes, so many small files cost
few batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankloom.functions.links import parsed_link_line

#: Text that one micro-batch reads, unless its number of files is set.
BYTES_PER_BATCH = 256 << 20


@dataclass(frozen=True)
class LinkIngestPaths:
    watch: str
    table: str
    quarantine: str
    checkpoints: str


def _lines(spark: SparkSession, watch: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    raw = reader.load(watch)
    return raw.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
                      parsed_link_line("value").alias("_p"))


def start(spark: SparkSession, paths: LinkIngestPaths, available_now: bool = True,
          files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Start the adjacency and quarantine queries."""
    lines = _lines(spark, paths.watch, files_per_batch)
    good = lines.where(F.col("_p.ok")).select(F.col("_p.id").alias("id"), F.col("_p.outlinks").alias("outlinks"))
    bad = lines.where(~F.col("_p.ok")).select("file", "line")
    queries = []
    for name, df, out in (("adjacency", good, paths.table), ("quarantine", bad, paths.quarantine)):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{paths.checkpoints.rstrip('/')}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start(out))
    return queries


def run_available(spark: SparkSession, paths: LinkIngestPaths, files_per_batch: int | None = None) -> None:
    """Process every file present now, then stop (a restartable, batch-like run)."""
    for q in start(spark, paths, available_now=True, files_per_batch=files_per_batch):
        q.awaitTermination()


def adjacency(spark: SparkSession, paths: LinkIngestPaths) -> DataFrame:
    return spark.read.schema("id BIGINT, outlinks ARRAY<BIGINT>").parquet(paths.table)


def quarantined(spark: SparkSession, paths: LinkIngestPaths) -> DataFrame:
    return spark.read.schema("file STRING, line STRING").parquet(paths.quarantine)
