"""Link-graph operators over the adjacency table ``links(id BIGINT, outlinks ARRAY<BIGINT>)``.

A *declared page* has its own line in the links file; N is the number of such lines.
A *dead end* is a declared page with an empty list. An *undeclared target* appears
only inside lists. Repeated links and self-links are kept everywhere: every list
entry carries its own share of rank.

All operators are DataFrame plans. Per-target aggregations rely on partial
(map-side) aggregation, so a target that receives a large share of all links does
not concentrate raw rows in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.links import parsed_link_line


@dataclass(frozen=True)
class LinkGraph:
    """The links and titles tables over one id space, loaded side by side and not cross-checked."""

    links: DataFrame  # id, outlinks (plus line_no when read from a numbered source)
    titles: DataFrame  # id, title


def parse_links(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_no",),
                check: bool = True) -> DataFrame:
    """Parse links-file lines into ``(*keep, id, outlinks)``.

    With ``check`` a line outside the accepted form fails the job with an error that
    quotes it. The check guards both output columns, so any use of the table runs it;
    the parse itself is evaluated once per line (common subexpressions are shared).
    """
    kept = [c for c in keep if c in lines.columns]
    p = parsed_link_line(line_col)
    if not check:
        return lines.select(*kept, p["id"].alias("id"), p["outlinks"].alias("outlinks"))
    error = F.raise_error(F.concat(F.lit("bad link line: "), F.col(line_col)))
    return lines.select(*kept, F.when(p["ok"], p["id"]).otherwise(error).alias("id"),
                        F.when(p["ok"], p["outlinks"]).otherwise(error).alias("outlinks"))


def titles_from_lines(title_lines: DataFrame) -> DataFrame:
    """Titles table ``(id, title)`` from numbered title lines ``(line_no, title)``."""
    return title_lines.select(F.col("line_no").alias("id"), "title")


def page_count(links: DataFrame) -> DataFrame:
    """N: the number of declared pages (link lines)."""
    return links.agg(F.count("id").alias("n"))


def declared_count(links: DataFrame) -> int:
    return int(page_count(links).first()["n"])


def uniform_ranks(links: DataFrame, n: int | None = None) -> DataFrame:
    """Start vector: rank 1/N for every declared page."""
    if n is None:
        n = declared_count(links)
    if n == 0:
        return links.select("id", F.lit(0.0).alias("rank")).limit(0)
    return links.select("id", F.lit(1.0 / n).alias("rank"))


def out_degrees(links: DataFrame) -> DataFrame:
    """Out-degree of every declared page (repeats and self-links counted) and a dead-end flag."""
    deg = F.size("outlinks").cast("bigint")
    return links.select("id", deg.alias("out_degree"), (deg == 0).alias("is_dead_end"))


def edge_list(links: DataFrame) -> DataFrame:
    """One row per list entry: ``src``, 1-based ``pos`` in the list, ``dst``."""
    return links.select(F.col("id").alias("src"), F.posexplode("outlinks").alias("_pos", "dst")).select(
        "src", (F.col("_pos") + 1).cast("bigint").alias("pos"), "dst")


def rank_contributions(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """Split each ranked page's rank equally over its list: one ``(src, dst, share)`` row per entry.

    The share is computed once per page, before the list is exploded; dead ends give no rows.
    """
    ranked = links.where(F.size("outlinks") > 0).join(ranks, "id", "inner")
    return ranked.select(
        F.col("id").alias("src"),
        (F.col("rank") / F.size("outlinks")).alias("share"),
        F.explode("outlinks").alias("dst"),
    ).select("src", "dst", "share")


def inbound_rank(contributions: DataFrame) -> DataFrame:
    """Sum of shares per target: one ideal round when applied to ``rank_contributions``."""
    return contributions.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("rank"))


def dead_end_mass(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """One row: the total rank held by declared dead ends (0.0 when there are none)."""
    dead = links.where(F.size("outlinks") == 0).select("id")
    return dead.join(ranks, "id", "inner").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("mass"))


def link_targets(links: DataFrame) -> DataFrame:
    """Distinct ids that appear in any list."""
    return links.select(F.explode("outlinks").alias("id")).distinct()


def unlinked_pages(links: DataFrame) -> DataFrame:
    """Declared pages that appear in no list (a self-link counts as a link)."""
    return links.select("id").join(link_targets(links), "id", "left_anti")


def taxed_step(links: DataFrame, ranks: DataFrame, damping: float = 0.85, n: int | None = None) -> DataFrame:
    """One taxed round: ``b*s(v) + (1-b)/N + b*D/N`` for every declared page and every target."""
    check_damping(damping)
    if n is None:
        n = declared_count(links)
    if n == 0:
        return ranks.select("id", "rank").limit(0)
    mass = dead_end_mass(links, ranks).first()["mass"]
    inbound = inbound_rank(rank_contributions(links, ranks))
    ids = links.select("id").unionByName(link_targets(links)).distinct()
    base = (1.0 - damping) / n + damping * (mass / n)
    return ids.join(inbound, "id", "left").select(
        "id", (F.lit(damping) * F.coalesce(F.col("rank"), F.lit(0.0)) + F.lit(base)).alias("rank"))


def check_damping(damping: float) -> None:
    if not 0.0 <= damping <= 1.0:
        raise ValueError(f"damping must lie in [0, 1], got {damping}")


def in_degrees(links: DataFrame) -> DataFrame:
    """Per target: ``in_links`` (entries, repeats counted), distinct linking ``sources``, ``is_declared``."""
    entries = links.select(F.col("id").alias("src"), F.explode("outlinks").alias("id"))
    per_pair = entries.groupBy("id", "src").agg(F.count(F.lit(1)).alias("_m"))
    per_target = per_pair.groupBy("id").agg(
        F.sum("_m").cast("bigint").alias("in_links"), F.count(F.lit(1)).cast("bigint").alias("sources"))
    declared = links.select("id", F.lit(True).alias("_declared"))
    return per_target.join(declared, "id", "left").select(
        "id", "in_links", "sources", F.coalesce(F.col("_declared"), F.lit(False)).alias("is_declared"))


def inbound_links(links: DataFrame) -> DataFrame:
    """Reverse adjacency: per target, the ascending list of linking pages, one entry per occurrence."""
    entries = links.select(F.col("id").alias("src"), F.explode("outlinks").alias("id"))
    return entries.groupBy("id").agg(F.sort_array(F.collect_list("src")).alias("sources"))


def undeclared_targets(links: DataFrame, titles: DataFrame) -> DataFrame:
    """Targets without a line of their own, with their in-link count and whether they have a title."""
    entries = links.select(F.explode("outlinks").alias("id"))
    counts = entries.groupBy("id").agg(F.count(F.lit(1)).cast("bigint").alias("in_links"))
    undeclared = counts.join(links.select("id"), "id", "left_anti")
    titled = titles.select("id", F.lit(True).alias("_t"))
    return undeclared.join(titled, "id", "left").select(
        "id", "in_links", F.coalesce(F.col("_t"), F.lit(False)).alias("has_title"))


def self_and_repeated_links(links: DataFrame) -> DataFrame:
    """``(src, dst)`` pairs listed more than once, or pointing back at their own page."""
    pairs = links.select(F.col("id").alias("src"), F.explode("outlinks").alias("dst"))
    counted = pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    return counted.where((F.col("occurrences") > 1) | (F.col("src") == F.col("dst"))).select(
        "src", "dst", "occurrences", (F.col("src") == F.col("dst")).alias("is_self"))


def duplicate_declarations(links: DataFrame) -> DataFrame:
    """Ids that start two or more lines, with the line numbers (``links`` must carry ``line_no``)."""
    return (links.groupBy("id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))
            .where(F.col("n_lines") > 1))


def untitled_pages(links: DataFrame, titles: DataFrame) -> DataFrame:
    """Declared pages with no title line (a blank title counts as a title)."""
    return links.join(titles.select("id"), "id", "left_anti").select(
        "id", F.size("outlinks").cast("bigint").alias("out_degree"))


def dead_end_pages(links: DataFrame, titles: DataFrame) -> DataFrame:
    """Declared pages with an empty list, with their line number and title (null if untitled)."""
    dead = links.where(F.size("outlinks") == 0).select("id", "line_no")
    return dead.join(titles, "id", "left").select("id", "line_no", "title")


def duplicate_titles(titles: DataFrame) -> DataFrame:
    """Titles found on two or more lines, compared exactly, with the ids sharing them."""
    return (titles.groupBy("title")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"), F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("n_lines") > 1))


def graph_profile(links: DataFrame, titles: DataFrame) -> DataFrame:
    """One-row profile: pages, links, dead ends, undeclared and unlinked pages, odd links, titles.

    Three aggregations feed it: one over the lines, one over (source, target) pairs, and
    one over ids flagged as declared, linked and titled (which replaces anti-joins).
    """
    per_line = links.agg(
        F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum(F.size("outlinks")), F.lit(0)).alias("links"),
        F.count_if(F.size("outlinks") == 0).alias("dead_ends"))
    pairs = (links.select(F.col("id").alias("src"), F.explode("outlinks").alias("dst"))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m")))
    per_pair = pairs.agg(
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("m"))), F.lit(0)).alias("self_links"),
        F.coalesce(F.sum(F.col("m") - 1), F.lit(0)).alias("repeated_links"))
    flags = ["_declared", "_linked", "_titled"]

    def flagged(df: DataFrame, on: str) -> DataFrame:
        return df.select(F.col("id"), *[F.lit(f == on).alias(f) for f in flags])

    ids = (flagged(links, "_declared")
           .unionByName(flagged(pairs.select(F.col("dst").alias("id")), "_linked"))
           .unionByName(flagged(titles, "_titled"))
           .groupBy("id").agg(*[F.max(f).alias(f) for f in flags]))
    per_id = ids.agg(
        F.count_if(F.col("_linked") & ~F.col("_declared")).alias("undeclared_targets"),
        F.count_if(F.col("_declared") & ~F.col("_linked")).alias("unlinked_pages"),
        F.count_if(F.col("_declared") & ~F.col("_titled")).alias("untitled_pages"))
    n_titles = titles.agg(F.count(F.lit(1)).alias("titles"))
    names = ["pages", "links", "dead_ends", "undeclared_targets", "unlinked_pages", "self_links",
             "repeated_links", "titles", "untitled_pages"]
    stacked = None
    for part in (per_line, per_pair, per_id, n_titles):
        rows = part.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in part.columns]),
            F.array(*[F.col(c).cast("bigint") for c in part.columns]))).alias("k", "v"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked.agg(*[
        F.coalesce(F.max(F.when(F.col("k") == name, F.col("v"))), F.lit(0)).cast("bigint").alias(name)
        for name in names])


def side_by_side(graph: LinkGraph) -> DataFrame:
    """One row per id with a link line or a title line: ``id, outlinks, title`` (null where absent)."""
    return graph.links.select("id", "outlinks").join(graph.titles.select("id", "title"), "id", "full")
