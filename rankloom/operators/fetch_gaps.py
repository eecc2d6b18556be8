"""Pages that go too long without a usable fetch.

Fetch times are cut into spans as long as the allowed gap. Two fetches of one span are never
too far apart, so the first and last fetch of each span say all there is to know: a page
that is fetched every second has as many rows as one fetched once per span. They also merge
in any order, whether rows are late or delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.operators.crawls import accepted

SPAN_SCHEMA = "page_id BIGINT, span BIGINT, first_at TIMESTAMP, last_at TIMESTAMP"


def merge_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("page_id", "span").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def fetch_spans(crawls: DataFrame, allowed_hours: int) -> DataFrame:
    """First and last usable fetch of each page and span: ``page_id, span, first_at, last_at``."""
    span = F.floor(F.unix_micros("crawled_at") / F.lit(allowed_hours * 3_600_000_000)).alias("span")
    return merge_spans(accepted(crawls).select("page_id", span, F.col("crawled_at").alias("first_at"),
                                               F.col("crawled_at").alias("last_at")))


def overdue(spans: DataFrame, feed_end, allowed_hours: int) -> DataFrame:
    """Fetches that no other followed in time: ``page_id, last_fetched_at, overdue_at, fetched_again_at``.

    A page's last fetch counts up to ``feed_end``. Exactly the allowed time is not overdue.
    """
    again = F.lead("first_at").over(Window.partitionBy("page_id").orderBy("span"))
    return (spans.select("page_id", F.col("last_at").alias("last_fetched_at"),
                         (F.col("last_at") + F.expr(f"INTERVAL {allowed_hours} HOURS")).alias("overdue_at"),
                         again.alias("fetched_again_at"))
            .where(F.coalesce("fetched_again_at", F.lit(feed_end).cast("timestamp")) > F.col("overdue_at")))
