"""How the link list of every page changed over time, from the crawl feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.links import outlinks_from_text
from rankloom.operators.crawls import LIVE, accepted
from rankloom.operators.ordering import with_positions


def page_states(crawls: DataFrame) -> DataFrame:
    """``page_id, crawled_at, outlinks``: what each fetch found, null for a page that is gone.

    Copies of a fetch count once; of a page's fetches in the same second the greatest crawl id counts.
    """
    found = F.when(F.col("status") == LIVE, F.coalesce("outlinks", F.lit("")))
    return (accepted(crawls).groupBy("page_id", "crawled_at").agg(F.max_by(F.struct(found.alias("text")), "crawl_id").alias("f"))
            .select("page_id", "crawled_at", outlinks_from_text("f.text").alias("list"), F.col("f.text").isNotNull().alias("live"))
            .select("page_id", "crawled_at", F.when(F.col("live"), F.col("list")).alias("outlinks")))


def link_history(crawls: DataFrame) -> DataFrame:
    """``page_id, valid_from, valid_to, outlinks, fetches``: periods in which fetches found the same list.

    ``valid_to`` is the start of the page's next period, null for the last one; ``outlinks`` is null where
    the page was gone. Fetches are put in one order over all pages by a distributed sort. Each meets the
    one before it, and each start of a period the next start, by their places in that order, so a page
    with a large share of the feed spreads over many tasks.
    """
    state = F.struct(F.col("outlinks").isNull().alias("gone"), F.size("outlinks").alias("n"),
                     F.sha2(F.array_join(F.col("outlinks").cast("array<string>"), " "), 256).alias("digest"))
    fetches = with_positions(page_states(crawls).withColumn("state", state), ["page_id", "crawled_at"], "place")
    before = fetches.select((F.col("place") + 1).alias("place"), F.col("page_id").alias("page_before"),
                            F.col("state").alias("state_before"))
    same = (F.col("page_before") == F.col("page_id")) & F.col("state_before").eqNullSafe(F.col("state"))
    starts = (fetches.join(before, "place", "left").where(~F.coalesce(same, F.lit(False)))
              .select("page_id", F.col("crawled_at").alias("valid_from"), "outlinks", "place"))
    periods = with_positions(starts, ["place"], "period")
    after = periods.select((F.col("period") - 1).alias("period"), F.col("page_id").alias("next_page"),
                           F.col("valid_from").alias("next_from"), F.col("place").alias("next_place"))
    end = F.coalesce("next_place", F.lit(fetches.count() + 1))
    return periods.join(after, "period", "left").select(
        "page_id", "valid_from", F.when(F.col("next_page") == F.col("page_id"), F.col("next_from")).alias("valid_to"),
        "outlinks", (end - F.col("place")).cast("bigint").alias("fetches"))
