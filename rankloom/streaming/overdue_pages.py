"""Watch the crawl feed and report pages that go too long without a usable fetch.

Every batch is merged into the stored fetch spans. Then only pages that it touches, or
whose time ran out as the feed moved on, are looked at: their new reports are appended, those
that a later fetch ends get its time, and those that late rows disprove are withdrawn.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankloom.operators.fetch_gaps import SPAN_SCHEMA, fetch_spans, merge_spans, overdue
from rankloom.sources.folded import FoldedTable
from rankloom.streaming.crawl_stream import feed_stream

REPORT_COLUMNS = ["page_id", "last_fetched_at", "overdue_at", "fetched_again_at"]
REPORT_SCHEMA = ("page_id BIGINT, last_fetched_at TIMESTAMP, overdue_at TIMESTAMP, fetched_again_at TIMESTAMP, "
                 "withdrawn BOOLEAN, version BIGINT, feed_at TIMESTAMP")


def latest_reports(rows: DataFrame) -> DataFrame:
    rest = F.struct("overdue_at", "fetched_again_at", "withdrawn", "version", "feed_at")
    latest = rows.groupBy("page_id", "last_fetched_at").agg(F.max_by(rest, "version").alias("r"))
    return latest.select("page_id", "last_fetched_at", "r.*")


class OverdueReports:
    def __init__(self, spark: SparkSession, root: str, allowed_hours: int = 168, compact_every: int = 10):
        base = root.rstrip("/")
        self.allowed_hours = allowed_hours
        self.spans = FoldedTable(spark, f"{base}/spans", SPAN_SCHEMA, merge_spans, compact_every)
        self.reports = FoldedTable(spark, f"{base}/reports", REPORT_SCHEMA, latest_reports, compact_every)

    def apply(self, batch: DataFrame, tag: str) -> None:
        """Merge a batch of feed rows and append what it changes in the reports; a known tag changes nothing."""
        if self.reports.has_tag(tag):
            return
        touched = fetch_spans(batch, self.allowed_hours)
        self.spans.merge(touched, tag)
        spans, reports = self.spans.current(), self.reports.current()
        now = spans.agg(F.max("last_at")).first()[0]
        if now is None:
            return
        # Reports carry the feed's time, so that time which passed in a batch without changes is looked at again.
        before = reports.agg(F.max("feed_at")).first()[0]
        ran_out = spans.where(F.col("last_at") < F.lit(now - timedelta(hours=self.allowed_hours)))
        if before is not None:
            ran_out = ran_out.where(F.col("last_at") >= F.lit(before - timedelta(hours=self.allowed_hours)))
        pages = touched.select("page_id").unionByName(ran_out.select("page_id")).distinct()
        found = overdue(spans.join(pages, "page_id", "left_semi"), now, self.allowed_hours)
        known = reports.where("NOT withdrawn").join(pages, "page_id", "left_semi").select(
            "page_id", "last_fetched_at", F.col("overdue_at").alias("known_at"), F.col("fetched_again_at").alias("known_again"))
        changes = found.join(known, ["page_id", "last_fetched_at"], "full").where(
            F.col("overdue_at").isNull() | F.col("known_at").isNull() | ~F.equal_null("fetched_again_at", "known_again"))
        self.reports.merge(changes.select(
            "page_id", "last_fetched_at", F.coalesce("overdue_at", "known_at").alias("overdue_at"), "fetched_again_at",
            F.col("overdue_at").isNull().alias("withdrawn"), F.lit(self.reports.next_version()).cast("bigint").alias("version"),
            F.lit(now).cast("timestamp").alias("feed_at")), tag)

    def current(self) -> DataFrame:
        """The reports that hold as far as the feed has been read."""
        return self.reports.current().where("NOT withdrawn").select(*REPORT_COLUMNS)


def start(spark: SparkSession, watch: str, store: OverdueReports, checkpoint: str, available_now: bool = True,
          files_per_batch: int | None = None) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, f"batch-{batch_id}")

    writer = feed_stream(spark, watch, files_per_batch).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
