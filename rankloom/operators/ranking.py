"""Turning rank vectors into title rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.ranks import significant_12
from rankloom.operators.ordering import top_k, with_positions


def attach_titles(ranks: DataFrame, titles: DataFrame) -> DataFrame:
    """Label ranks with titles; an id missing on either side is dropped. Equal titles stay apart."""
    return ranks.join(titles, "id", "inner").select("id", "title", "rank")


def rank_order():
    """Best first: descending rank at 12 significant digits, then ascending id."""
    return [significant_12("rank").desc(), F.col("id").asc()]


def order_by_rank(ranking: DataFrame) -> DataFrame:
    """Add ``position`` (1-based, best first) to every row, as a distributed sort."""
    return with_positions(ranking, rank_order()).select("position", "id", "title", "rank")


def top_by_rank(ranking: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of ``order_by_rank`` (distributed top-k, no full sort)."""
    return top_k(ranking, rank_order(), k).select("position", "id", "title", "rank")
