"""Hourly fetch counts per status from the crawl feed read as a stream.

* Rows with a null fetch time are dropped; rows received more than the lateness bound after
  their fetch time are late by definition and go to a side table, so the counts never
  depend on the order of arrival.
* On-time rows are kept as one entry per fetch, so redelivered copies count once. A window
  is final when the feed has moved the lateness bound past its end, as every later row
  of it would be late; it is counted and appended then.
* Files that arrive out of order can still bring on-time rows for a window that was appended
  already. Such a window is counted again and appended with a higher version; readers see
  the latest. Every fetch is kept, however far behind the feed it arrives.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankloom.operators.crawls import count_windows, on_time
from rankloom.sources.folded import FoldedTable
from rankloom.sources.versioned import CommittedAppends
from rankloom.streaming.crawl_stream import FEED_SCHEMA, feed_stream

FETCH_SCHEMA = "window_start TIMESTAMP, status INT, page_id BIGINT, crawl_id BIGINT"
COUNT_SCHEMA = "window_start TIMESTAMP, status INT, crawls BIGINT, pages BIGINT, version BIGINT, feed_at TIMESTAMP"


def latest_counts(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("window_start", "status").agg(
        F.max_by(F.struct("crawls", "pages", "version", "feed_at"), "version").alias("w"))
    return latest.select("window_start", "status", "w.*")


class StatusWindows:
    """The stored fetches, late rows and appended windows of one feed."""

    def __init__(self, spark: SparkSession, root: str, lateness_hours: int = 6, compact_every: int = 10):
        base = root.rstrip("/")
        self.lateness_hours = lateness_hours
        self.fetches = FoldedTable(spark, f"{base}/fetches", FETCH_SCHEMA, DataFrame.distinct, compact_every)
        self.counts = FoldedTable(spark, f"{base}/counts", COUNT_SCHEMA, latest_counts, compact_every)
        self.late_rows = CommittedAppends(spark, f"{base}/late", FEED_SCHEMA)

    def apply(self, batch: DataFrame, tag: str) -> None:
        """Take in a batch and append the windows that it makes final or corrects; a known tag changes nothing."""
        if self.counts.has_tag(tag):
            return
        timed = batch.where(F.col("crawled_at").isNotNull())
        self.late_rows.append(timed.where(~on_time(self.lateness_hours)), tag)
        hour = F.window("crawled_at", "1 hour").start.alias("window_start")
        fetches = timed.where(on_time(self.lateness_hours)).select(hour, "status", "page_id", "crawl_id").distinct()
        self.fetches.merge(fetches, tag)
        before, now = self._feed_at(), batch.agg(F.max("received_at")).first()[0]
        now = max((t for t in (before, now) if t is not None), default=None)
        if now is not None:
            self._append(fetches.select("window_start"), before, now, self._final_before(now), tag)

    def close(self) -> None:
        """Append the windows still open when a feed has ended. More batches may follow all the same."""
        at = self._feed_at()
        self._append(None, at, at, None, f"closed-{self.fetches.next_version()}")

    def _feed_at(self):
        """How far the feed had come when windows were last appended."""
        return self.counts.current().agg(F.max("feed_at")).first()[0]

    def _final_before(self, feed_at):
        """Windows that start up to this time can get no more rows that are on time."""
        return feed_at - timedelta(hours=self.lateness_hours + 1)

    def _append(self, touched: DataFrame | None, before, now, final_upto, tag: str) -> None:
        fetches = self.fetches.current()
        if final_upto is not None:
            fetches = fetches.where(F.col("window_start") <= F.lit(final_upto))
        due = fetches if before is None else fetches.where(F.col("window_start") > F.lit(self._final_before(before)))
        due = due.select("window_start")
        due = (due if touched is None else due.unionByName(touched)).distinct()
        counts = count_windows(fetches.join(due, "window_start", "left_semi"))
        self.counts.merge(counts.withColumns({"version": F.lit(self.counts.next_version()).cast("bigint"),
                                              "feed_at": F.lit(now).cast("timestamp")}), tag)

    def windows(self) -> DataFrame:
        """The appended windows: ``window_start, status, crawls, pages``."""
        return self.counts.current().select("window_start", "status", "crawls", "pages")

    def late(self) -> DataFrame:
        return self.late_rows.read()


def start(spark: SparkSession, watch: str, store: StatusWindows, checkpoint: str, available_now: bool = True,
          files_per_batch: int | None = None) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, f"batch-{batch_id}")

    writer = feed_stream(spark, watch, files_per_batch).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
