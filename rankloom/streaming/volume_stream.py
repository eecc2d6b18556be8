"""Keep the volume index current from two streams.

* Files: volume files arriving in a watched folder are read whole (never split); each
  micro-batch's files are indexed and their records merged into the stored ones under
  the batch id. The file source reads every file once, and a committed batch id is never
  merged again, so each file counts once across stops.
* Updates: the correction feed read as a stream; each micro-batch is appended to a
  :class:`VolumeStore`, where an entry changes only for a newer update id, so
  redelivered rows or whole batches change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankloom.operators import volumes as V
from rankloom.operators.volume_store import VolumeStore
from rankloom.session import list_in_few_tasks
from rankloom.sources.folded import FoldedTable

BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
RECORD_SCHEMA = "term STRING, count BIGINT, volume_ids MAP<STRING, BIGINT>"
UPDATE_SCHEMA = ("update_id BIGINT, batch_id BIGINT, term STRING, volume_id STRING, value BIGINT, "
                 "sent_at TIMESTAMP")


def record_table(spark: SparkSession, root: str, compact_every: int = 10) -> FoldedTable:
    """The stored records; ``current()`` returns those of every file indexed so far."""
    return FoldedTable(spark, root, RECORD_SCHEMA, V.merge_records, compact_every)


def start_index(spark: SparkSession, watch: str, table: FoldedTable, checkpoint: str,
                volume_id: Callable[[Column], Column] | None = None, available_now: bool = True,
                files_per_batch: int | None = None) -> StreamingQuery:
    """Index files as they arrive; ``volume_id`` maps a file path to the id stored for it."""
    list_in_few_tasks(spark)
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(watch).select("path", "length", "content")
    if volume_id is not None:
        files = files.withColumn("path", volume_id(F.col("path")))

    def index_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(V.volume_index(batch), f"batch-{batch_id}")

    writer = files.writeStream.foreachBatch(index_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_updates(spark: SparkSession, watch: str, store: VolumeStore, checkpoint: str,
                  available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Merge the correction feed into the stored records, micro-batch by micro-batch."""
    reader = spark.readStream.schema(UPDATE_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    updates = reader.load(watch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, f"updates-{batch_id}")

    writer = updates.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
