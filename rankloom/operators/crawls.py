"""The crawl feed: fold page fetches into the current link list of every live page.

Feed rows: ``crawl_id, page_id, crawled_at, received_at, status, outlinks, fetcher``.
A redelivered fetch repeats its whole row, so rows equal in ``crawl_id`` are copies.

Rules:

* rejected (quarantined): ``crawled_at`` is null (``null_crawled_at``), or status 200
  with an outlinks token that is not a sign-and-digits number within 64 bits
  (``bad_outlinks``); null text counts as empty;
* of the other rows with status 200, 404 or 410 (other statuses are transient), the
  latest per page wins: greatest ``crawled_at``, then greatest ``crawl_id``; arrival
  order plays no part, so copies and late rows need no special handling;
* a page whose winner is 404 or 410 is absent; the state keeps that winner as a
  tombstone so that an older fetch arriving later cannot bring the page back.

Every per-page step is a partially aggregated ``max_by``: a page holding a large
share of the feed is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.links import outlinks_from_text, outlinks_text_ok
from rankloom.operators.ordering import with_positions

LIVE = 200
GONE = (404, 410)
FAILED = (500, 503)
STATE_COLUMNS = ["page_id", "status", "outlinks_text", "crawled_at", "crawl_id"]


def reject_reason(crawls: DataFrame) -> DataFrame:
    """The feed with a ``reason`` column: null for accepted rows."""
    reason = (F.when(F.col("crawled_at").isNull(), F.lit("null_crawled_at"))
              .when((F.col("status") == LIVE) & ~outlinks_text_ok("outlinks"), F.lit("bad_outlinks")))
    return crawls.withColumn("reason", reason)


def quarantine(crawls: DataFrame) -> DataFrame:
    """One row per distinct rejected fetch: ``crawl_id, page_id, status, reason``."""
    rejected = reject_reason(crawls).where(F.col("reason").isNotNull())
    return rejected.groupBy("crawl_id").agg(
        F.first("page_id").alias("page_id"), F.first("status").alias("status"), F.first("reason").alias("reason"))


def accepted(crawls: DataFrame) -> DataFrame:
    """Rows that take part in the merge: not rejected, status 200, 404 or 410."""
    return reject_reason(crawls).where(F.col("reason").isNull() & F.col("status").isin(LIVE, *GONE)).drop("reason")


def _winner_key():
    return F.struct("crawled_at", "crawl_id")


def winners(candidates: DataFrame) -> DataFrame:
    """Latest accepted fetch per page, as state rows ``page_id, status, outlinks_text, crawled_at, crawl_id``."""
    rows = candidates.select("page_id", F.struct(
        "status", F.col("outlinks").alias("outlinks_text") if "outlinks" in candidates.columns else F.col("outlinks_text"),
        "crawled_at", "crawl_id").alias("w"))
    best = rows.groupBy("page_id").agg(F.max_by("w", F.struct("w.crawled_at", "w.crawl_id")).alias("w"))
    return best.select("page_id", "w.status", "w.outlinks_text", "w.crawled_at", "w.crawl_id")


def merge_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of feed rows into the state (live pages and tombstones).

    A page's state row is replaced only by a fetch that wins against it.
    """
    fresh = winners(accepted(batch))
    if state is None:
        return fresh
    return winners(state.select(*STATE_COLUMNS).unionByName(fresh))


def live_links(state: DataFrame) -> DataFrame:
    """The current link-list table: pages whose winner has status 200."""
    return state.where(F.col("status") == LIVE).select(
        "page_id", outlinks_from_text("outlinks_text").alias("outlinks"), "crawled_at", "crawl_id")


def merge_page_crawls(crawls: DataFrame) -> DataFrame:
    """The live link lists of the whole feed: ``page_id, outlinks, crawled_at, crawl_id``."""
    return live_links(merge_state(None, crawls))


def broken_links(state: DataFrame) -> DataFrame:
    """One row per live page and gone page it links to: ``page_id, target_id, occurrences, status, gone_seen_at``."""
    entries = (live_links(state).select("page_id", F.explode("outlinks").alias("target_id"))
               .groupBy("page_id", "target_id").agg(F.count(F.lit(1)).alias("occurrences")))
    gone = state.where(F.col("status").isin(*GONE)).select(F.col("page_id").alias("target_id"), "status",
                                                          F.col("crawled_at").alias("gone_seen_at"))
    return entries.join(gone, "target_id").select("page_id", "target_id", "occurrences", "status", "gone_seen_at")


def graph_as_of(crawls: DataFrame, instant) -> DataFrame:
    """The live link lists using only fetches made at or before ``instant``, whenever received."""
    return merge_page_crawls(crawls.where(F.col("crawled_at") <= F.lit(instant).cast("timestamp")))


def redeliveries(crawls: DataFrame) -> DataFrame:
    """Fetches delivered more than once: ``crawl_id, page_id, copies``."""
    return (crawls.groupBy("crawl_id")
            .agg(F.first("page_id").alias("page_id"), F.count(F.lit(1)).cast("bigint").alias("copies"))
            .where(F.col("copies") > 1))


def distinct_fetches(crawls: DataFrame) -> DataFrame:
    """One row per fetch: copies of a redelivered fetch are identical, so any one stands for all."""
    return crawls.dropDuplicates(["crawl_id"])


def freshness(crawls: DataFrame) -> DataFrame:
    """Per page: distinct fetches, last fetch time and its status, failed fetches."""
    fetches = distinct_fetches(crawls)
    timed = F.when(F.col("crawled_at").isNotNull(), F.struct("crawled_at", "crawl_id"))
    return fetches.groupBy("page_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("crawls"),
        F.max("crawled_at").alias("last_crawled_at"),
        F.max_by("status", timed).alias("last_status"),
        F.count_if(F.col("status").isin(*FAILED)).cast("bigint").alias("failed_crawls"),
    )


def _list_digest(targets: Column) -> Column:
    """Length and SHA-256 of a list as a multiset: equal exactly when the lists are, but small to move."""
    return F.struct(F.size(targets), F.sha2(F.concat_ws(" ", F.sort_array(targets).cast("array<string>")), 256))


def link_churn(crawls: DataFrame) -> DataFrame:
    """Per page: successful fetches, how many changed the link multiset, and when it last changed.

    Fetches are put in one global order (page, time, crawl id) by a range-partitioned
    sort, so a page with a large share of the feed spreads over several tasks; each
    fetch then meets its predecessor through an equi-join on the global position.
    """
    fetches = distinct_fetches(accepted(crawls)).where(F.col("status") == LIVE).select(
        "page_id", "crawled_at", "crawl_id", _list_digest(outlinks_from_text("outlinks")).alias("links"))
    ordered = with_positions(fetches, ["page_id", "crawled_at", "crawl_id"], "_g")
    previous = ordered.select((F.col("_g") + 1).alias("_g"), F.col("page_id").alias("_prev_page"),
                              F.col("links").alias("_prev_links"))
    paired = ordered.join(previous, "_g", "left")
    changed = (F.col("_prev_page") == F.col("page_id")) & (F.col("_prev_links") != F.col("links"))
    return paired.groupBy("page_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("fetches"),
        F.count_if(F.coalesce(changed, F.lit(False))).cast("bigint").alias("changes"),
        F.max(F.when(changed, F.col("crawled_at"))).alias("last_change_at"),
    )


def link_changes(file_links: DataFrame, crawl_links: DataFrame) -> DataFrame:
    """Pages added, removed or changed between two adjacency tables ``(id, outlinks)``.

    Lists compare as multisets; the per-entry counts are joined on ``(id, target)`` so a
    page with a huge list spreads over many keys.
    """
    def entries(links: DataFrame, name: str) -> DataFrame:
        return (links.select("id", F.explode("outlinks").alias("dst"))
                .groupBy("id", "dst").agg(F.count(F.lit(1)).alias(name)))

    diff = entries(file_links, "_f").join(entries(crawl_links, "_c"), ["id", "dst"], "full").select(
        "id",
        F.greatest(F.coalesce(F.col("_c"), F.lit(0)) - F.coalesce(F.col("_f"), F.lit(0)), F.lit(0)).alias("_add"),
        F.greatest(F.coalesce(F.col("_f"), F.lit(0)) - F.coalesce(F.col("_c"), F.lit(0)), F.lit(0)).alias("_rem"),
    ).groupBy("id").agg(F.sum("_add").cast("bigint").alias("links_added"),
                        F.sum("_rem").cast("bigint").alias("links_removed"))
    pages = (file_links.select("id", F.lit(True).alias("_in_file"))
             .join(crawl_links.select("id", F.lit(True).alias("_in_crawl")), "id", "full"))
    state = (F.when(F.col("_in_file").isNull(), F.lit("added"))
             .when(F.col("_in_crawl").isNull(), F.lit("removed"))
             .otherwise(F.lit("changed")))
    out = pages.join(diff, "id", "left").select(
        "id", state.alias("state"),
        F.coalesce(F.col("links_added"), F.lit(0)).cast("bigint").alias("links_added"),
        F.coalesce(F.col("links_removed"), F.lit(0)).cast("bigint").alias("links_removed"))
    return out.where((F.col("state") != "changed") | (F.col("links_added") > 0) | (F.col("links_removed") > 0))


def on_time(lateness_hours: int) -> Column:
    """True for feed rows received within the lateness bound after their fetch."""
    return F.col("received_at") <= F.col("crawled_at") + F.expr(f"INTERVAL {lateness_hours} HOURS")


def count_windows(fetches: DataFrame) -> DataFrame:
    """Fetches and distinct pages per window and status, from one row ``(window_start, status, page_id)`` per fetch."""
    per_page = fetches.groupBy("window_start", "status", "page_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_page.groupBy("window_start", "status").agg(
        F.sum("_n").cast("bigint").alias("crawls"), F.count(F.lit(1)).cast("bigint").alias("pages"))


def status_windows(crawls: DataFrame, lateness_hours: int = 6) -> DataFrame:
    """Hourly distinct fetches and pages per status, leaving out null and late rows (batch form)."""
    fetches = distinct_fetches(crawls.where(F.col("crawled_at").isNotNull() & on_time(lateness_hours)))
    return count_windows(fetches.withColumn("window_start", F.window("crawled_at", "1 hour").start))


def fetch_latency(crawls: DataFrame, lateness_hours: int = 6, accuracy: int = 10_000) -> DataFrame:
    """Per fetcher and UTC hour of fetch: how long fetches took to reach the feed.

    Rows ``(fetcher, window_start, fetches, p50_delay_s, p99_delay_s, max_delay_s,
    late_fetches)`` over distinct fetches with a fetch time; the delay is received_at minus
    crawled_at in seconds (negative when the fetcher's clock runs ahead) and a fetch is
    late when it exceeds ``lateness_hours``. Quantiles are approximate (percentile_approx).
    """
    fetches = distinct_fetches(crawls).where(F.col("crawled_at").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("crawled_at")) / F.lit(1e6)
    timed = fetches.select("fetcher", F.window("crawled_at", "1 hour").start.alias("window_start"),
                           delay.alias("delay_s"))
    return timed.groupBy("fetcher", "window_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("fetches"),
        F.percentile_approx("delay_s", 0.5, accuracy).alias("p50_delay_s"),
        F.percentile_approx("delay_s", 0.99, accuracy).alias("p99_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
        F.count_if(F.col("delay_s") > lateness_hours * 3600).cast("bigint").alias("late_fetches"))
