"""Crawl-feed jobs over a data folder holding ``page_crawls`` (and the links and titles files)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.links import plain_link_line
from rankloom.operators import crawls as C
from rankloom.operators import pagerank as P
from rankloom.operators.crawl_store import CrawlStore
from rankloom.operators.link_history import link_history
from rankloom.operators.ordering import with_positions
from rankloom.operators.ranking import attach_titles, order_by_rank, rank_order
from rankloom.session import cut_lineage, scratch_path
from rankloom.sources import tables as T

AS_OF = "2026-06-15 00:00:00+00:00"


def merge_page_crawls(spark: SparkSession, folder: str, store_root: str | None = None,
                      feed: str | None = None) -> DataFrame:
    """Fold the whole feed into the stored link-list table and return the live pages.

    A ``feed`` name that the store has already merged is skipped; without a name the feed is
    always merged, which changes nothing where its fetches are already in the store.
    """
    store = CrawlStore(spark, store_root or scratch_path(spark, "crawl-store"))
    store.apply(T.page_crawls(spark, folder), feed or f"feed-{uuid.uuid4().hex}")
    store.compact()
    return store.live_links()


def crawl_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return C.quarantine(T.page_crawls(spark, folder))


def crawl_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return C.redeliveries(T.page_crawls(spark, folder))


def crawl_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return C.freshness(T.page_crawls(spark, folder))


def crawl_graph_as_of(spark: SparkSession, folder: str, instant: str = AS_OF) -> DataFrame:
    return C.graph_as_of(T.page_crawls(spark, folder), instant)


def crawl_link_churn(spark: SparkSession, folder: str) -> DataFrame:
    return C.link_churn(T.page_crawls(spark, folder))


def crawl_links(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl-built graph as an adjacency table ``(id, outlinks)``."""
    return C.merge_page_crawls(T.page_crawls(spark, folder)).select(F.col("page_id").alias("id"), "outlinks")


def crawl_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    file_links = T.links(spark, folder).select("id", "outlinks")
    return C.link_changes(file_links, crawl_links(spark, folder))


def crawl_graph_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Taxed ranking (25 rounds, damping 0.85) of the crawl-built graph, labelled and ordered."""
    ranks = P.pagerank_taxed(crawl_links(spark, folder))
    return order_by_rank(attach_titles(ranks, T.titles(spark, folder)))


def export_link_file(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the crawl-built graph as a plain links file sorted by page id; return its numbered lines.

    The text folder is written from a global sort, so its part files concatenate in
    line order.
    """
    lines = crawl_links(spark, folder).select("id", plain_link_line("id", "outlinks").alias("line"))
    numbered = with_positions(lines, ["id"], "line_no")
    out = out or scratch_path(spark, "links-export")
    numbered.orderBy("line_no").select("line").write.mode("errorifexists").text(out)
    return numbered.select("line_no", "line")


def crawl_status_windows_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly status counts computed over the whole feed at once (the batch form of the stream)."""
    return C.status_windows(T.page_crawls(spark, folder))


def crawl_rank_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each titled page's taxed rank and place on the links file next to those on the crawl graph.

    One row per id in either ranking: ``id, title, file_rank, file_position, crawl_rank,
    crawl_position`` (null where a page is missing from one), and ``position_change`` =
    crawl_position - file_position when both exist.
    """
    titles = T.titles(spark, folder)
    on_file = order_by_rank(attach_titles(P.pagerank_taxed(T.links(spark, folder).select("id", "outlinks")), titles))
    on_crawl = order_by_rank(attach_titles(P.pagerank_taxed(crawl_links(spark, folder)), titles))
    joined = (on_file.select("id", "title", F.col("rank").alias("file_rank"), F.col("position").alias("file_position"))
              .join(on_crawl.select("id", F.col("title").alias("_t"), F.col("rank").alias("crawl_rank"),
                                    F.col("position").alias("crawl_position")), "id", "full"))
    return joined.select(
        "id", F.coalesce("title", "_t").alias("title"), "file_rank", "file_position", "crawl_rank", "crawl_position",
        (F.col("crawl_position") - F.col("file_position")).alias("position_change"))


def crawl_fetch_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetcher and hour, the delay between fetch and arrival, to size the stream's lateness bound."""
    return C.fetch_latency(T.page_crawls(spark, folder))


def page_link_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's link lists with their periods of validity, to read the graph at any instant."""
    return link_history(T.page_crawls(spark, folder))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of live pages to pages that the crawl found gone."""
    return C.broken_links(C.merge_state(None, T.page_crawls(spark, folder)))


def crawl_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Linked pages of unknown state, most important first, with the fetches tried so far."""
    crawls = T.page_crawls(spark, folder)
    state = cut_lineage(C.merge_state(None, crawls))
    links = C.live_links(state).select(F.col("page_id").alias("id"), "outlinks")
    unknown = P.pagerank_taxed(links).join(state.select(F.col("page_id").alias("id")), "id", "left_anti")
    in_links = links.select(F.explode("outlinks").alias("id")).groupBy("id").agg(F.count("*").alias("in_links"))
    attempts = (C.distinct_fetches(crawls.select("crawl_id", F.col("page_id").alias("id")))
                .groupBy("id").agg(F.count("*").alias("attempts")))
    found = unknown.join(in_links, "id").join(attempts, "id", "left").fillna(0, ["attempts"])
    return with_positions(found, rank_order()).select("position", "id", "rank", "in_links", "attempts")
