"""The crawl merge run continuously on the crawl feed read as a stream.

Each micro-batch is merged into a :class:`CrawlStore` (quarantine, then upsert of the
link-list state). The store skips a batch id it has already committed, so a batch
replayed after a stop is applied once; late rows replace a page's state only if they
win, because the merge compares fetch times, never arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rankloom.operators.crawl_store import CrawlStore

FEED_SCHEMA = ("crawl_id BIGINT, page_id BIGINT, crawled_at TIMESTAMP, received_at TIMESTAMP, "
               "status INT, outlinks STRING, fetcher STRING")


def feed_stream(spark: SparkSession, watch: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(watch)


def start(spark: SparkSession, watch: str, store_root: str, checkpoint: str, available_now: bool = True,
          files_per_batch: int | None = None) -> StreamingQuery:
    store = CrawlStore(spark, store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, f"batch-{batch_id}")

    writer = feed_stream(spark, watch, files_per_batch).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_available(spark: SparkSession, watch: str, store_root: str, checkpoint: str,
                  files_per_batch: int | None = None) -> CrawlStore:
    start(spark, watch, store_root, checkpoint, True, files_per_batch).awaitTermination()
    return CrawlStore(spark, store_root)
