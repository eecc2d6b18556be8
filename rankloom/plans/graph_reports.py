"""Graph reports over a data folder holding ``link_lines`` and ``title_lines``.

Each function takes a session and the folder and returns a DataFrame; the links
file is parsed by the strict-but-lenient parser, so a bad line fails the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.links import id_text
from rankloom.operators import graph as G
from rankloom.operators.ordering import top_k
from rankloom.sources import tables as T

QUANTILE_ACCURACY = 10_000


def read_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """One adjacency row per links-file line: ``line_no, id, outlinks``."""
    return T.links(spark, folder).select("line_no", "id", "outlinks")


def edge_list(spark: SparkSession, folder: str) -> DataFrame:
    return G.edge_list(T.links(spark, folder))


def page_count(spark: SparkSession, folder: str) -> DataFrame:
    return G.page_count(T.links(spark, folder))


def uniform_ranks(spark: SparkSession, folder: str) -> DataFrame:
    links = T.links(spark, folder)
    return G.uniform_ranks(links)


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.out_degrees(T.links(spark, folder))


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    links = T.links(spark, folder)
    return G.rank_contributions(links, G.uniform_ranks(links))


def inbound_rank(spark: SparkSession, folder: str) -> DataFrame:
    links = T.links(spark, folder)
    return G.inbound_rank(G.rank_contributions(links, G.uniform_ranks(links)))


def dead_end_mass(spark: SparkSession, folder: str) -> DataFrame:
    links = T.links(spark, folder)
    return G.dead_end_mass(links, G.uniform_ranks(links))


def unlinked_pages(spark: SparkSession, folder: str) -> DataFrame:
    return G.unlinked_pages(T.links(spark, folder))


def taxed_step(spark: SparkSession, folder: str) -> DataFrame:
    links = T.links(spark, folder)
    n = G.declared_count(links)
    return G.taxed_step(links, G.uniform_ranks(links, n), 0.85, n)


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.in_degrees(T.links(spark, folder))


def inbound_links(spark: SparkSession, folder: str) -> DataFrame:
    return G.inbound_links(T.links(spark, folder))


def undeclared_targets(spark: SparkSession, folder: str) -> DataFrame:
    return G.undeclared_targets(T.links(spark, folder), T.titles(spark, folder))


def self_and_repeated_links(spark: SparkSession, folder: str) -> DataFrame:
    return G.self_and_repeated_links(T.links(spark, folder))


def duplicate_declarations(spark: SparkSession, folder: str) -> DataFrame:
    return G.duplicate_declarations(T.links(spark, folder))


def untitled_pages(spark: SparkSession, folder: str) -> DataFrame:
    return G.untitled_pages(T.links(spark, folder), T.titles(spark, folder))


def dead_end_pages(spark: SparkSession, folder: str) -> DataFrame:
    return G.dead_end_pages(T.links(spark, folder), T.titles(spark, folder))


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    return G.duplicate_titles(T.titles(spark, folder))


def graph_profile(spark: SparkSession, folder: str) -> DataFrame:
    return G.graph_profile(T.links(spark, folder), T.titles(spark, folder))


def most_linked_pages(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k ids with the most in-links (ties by id), with titles where they exist."""
    degrees = G.in_degrees(T.links(spark, folder))
    top = top_k(degrees, [F.col("in_links").desc(), F.col("id").asc()], k)
    return top.join(T.titles(spark, folder), "id", "left").select(
        "position", "id", "title", "in_links", "sources")


def hub_pages(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k declared pages with the longest lists (ties by id), with titles where they exist."""
    links = T.links(spark, folder)
    sized = links.select("id", "outlinks", F.size("outlinks").cast("bigint").alias("out_degree"))
    top = top_k(sized, [F.col("out_degree").desc(), F.col("id").asc()], k)
    return top.join(T.titles(spark, folder), "id", "left").select(
        "position", "id", "title", "out_degree",
        F.size(F.array_distinct("outlinks")).cast("bigint").alias("distinct_targets"))


def approx_in_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles (0.5, 0.9, 0.99, 0.999) of the in-link counts of targets."""
    qs = [0.5, 0.9, 0.99, 0.999]
    degrees = G.in_degrees(T.links(spark, folder))
    row = degrees.agg(F.percentile_approx("in_links", qs, QUANTILE_ACCURACY).alias("v"))
    return row.select(F.posexplode("v").alias("_i", "in_links")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("in_links").cast("bigint").alias("in_links"))


def approx_distinct_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Exact page count next to a HyperLogLog++ estimate of the distinct targets (0.5% rsd)."""
    links = T.links(spark, folder)
    pages = links.agg(F.count(F.lit(1)).alias("pages"))
    targets = links.select(F.explode("outlinks").alias("dst")).agg(
        F.approx_count_distinct("dst", rsd=0.005).alias("distinct_targets"))
    stacked = pages.select(F.col("pages"), F.lit(None).cast("bigint").alias("distinct_targets")).unionByName(
        targets.select(F.lit(None).cast("bigint").alias("pages"), "distinct_targets"))
    return stacked.agg(F.max("pages").cast("bigint").alias("pages"),
                       F.coalesce(F.max("distinct_targets"), F.lit(0)).cast("bigint").alias("distinct_targets"))


def approx_top_targets(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Targets receiving at least ``share`` of all list entries, with their in-link counts.

    The counts come from one partially aggregated pass, so they are exact; the entry
    total E is a one-number aggregate over list sizes.
    """
    links = T.links(spark, folder)
    total = links.agg(F.sum(F.size("outlinks")).alias("e")).first()["e"] or 0
    counts = links.select(F.explode("outlinks").alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("in_links_estimate"))
    return counts.where(F.col("in_links_estimate") >= F.lit(share * total))


# Text that is neither empty nor exactly one space before each target. A pattern that repeats a group for each
# target would need a deeper stack the longer the list is; this one looks for a single fault.
_IRREGULAR = r"^[^ ]|  |[\t\n\x0B\f\r]| \z"
LINK_ISSUES = ["extra_colon", "irregular_space", "leading_zero", "no_colon", "sign", "space_around_id"]


def link_line_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Links-file lines that parse only leniently, each with the sorted names of its departures."""
    lines = T.link_lines(spark, folder)
    parsed = G.parse_links(lines, keep=("line_no", "line"))
    line = F.col("line")
    parts = F.split(line, ":")
    head = F.get(parts, 0)
    after = F.get(parts, 1)
    pieces = F.regexp_extract_all(F.coalesce(after, F.lit("")), F.lit(r"\S+"), 0)
    id_raw = id_text(line)
    checks = {
        "sign": id_raw.rlike(r"^[+-]") | F.exists(pieces, lambda p: p.rlike(r"^[+-]")),
        "leading_zero": id_raw.rlike(r"^[+-]?0[0-9]") | F.exists(pieces, lambda p: p.rlike(r"^[+-]?0[0-9]")),
        "space_around_id": head.rlike(r"^\s") | (after.isNotNull() & head.rlike(r"\s$")),
        "no_colon": after.isNull(),
        "extra_colon": F.size(parts) > 2,
        "irregular_space": after.isNotNull() & after.rlike(_IRREGULAR),
    }
    issues = F.filter(F.array(*[F.when(checks[k], F.lit(k)) for k in LINK_ISSUES]), lambda x: x.isNotNull())
    return (parsed.select("line_no", "id", issues.alias("issues"))
            .where(F.size("issues") > 0))


TITLE_ISSUES = ["blank", "repeated", "tab", "untrimmed"]


def title_line_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Title lines that are blank, untrimmed, hold a tab, or repeat another line's exact text."""
    titles = T.title_lines(spark, folder)
    t = F.col("title")
    blank = t.rlike(r"^[ \t]*\z")
    named = titles.where(~blank)
    repeated = (named.groupBy("title").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select("title", F.lit(True).alias("_repeated")))
    # Blank titles never count as repeated; left out of the join, they don't meet in one task.
    marked = named.join(repeated, "title", "left").unionByName(
        titles.where(blank).withColumn("_repeated", F.lit(False)))
    checks = {
        "blank": blank,
        "repeated": F.col("_repeated"),
        "tab": t.contains("\t"),
        "untrimmed": ~blank & t.rlike(r"^[ \t]|[ \t]\z"),
    }
    issues = F.filter(F.array(*[F.when(checks[k], F.lit(k)) for k in TITLE_ISSUES]), lambda x: x.isNotNull())
    return (marked
            .select("line_no", "title", issues.alias("issues"))
            .where(F.size("issues") > 0))
