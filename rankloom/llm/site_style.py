"""Main text of web pages, by what a site's pages have in common.

The pages of a host are merged into one style tree: nodes at the same place in the document structure are
one node. What differs from page to page is worth reading, what repeats is furniture. A node's importance is
the normalised entropy of its contents over the host's pages or, for a node with children, of their
arrangement together with the children's importance. Branches of low importance are cut from every page.
A host with few pages is judged mostly by the tree of all hosts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.words import slices
from rankloom.session import cut_lineage, scratch_path

THRESHOLD = 0.55
#: How many pages of its own a host needs to weigh as much as the tree of all hosts.
PRIOR_PAGES = 30
#: Share of a node's importance that comes from the arrangement of its children.
ARRANGEMENT = 0.1
#: Up to so many cut nodes in all and of one host, they are broadcast to the pages; beyond, each block is joined by itself.
BROADCAST_CUTS, BROADCAST_CUTS_OF_HOST = 200_000, 1_000

HIDDEN = {"head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object"}
#: Tags that a page's head may hold. Any other one, or text, ends a head without an end tag.
HEAD_TAGS = {"html", "head", "title", "script", "style", "noscript", "template", "base", "link", "meta"}
FURNITURE = {"nav", "footer", "aside", "menu", "dialog"}
#: Form controls. A form itself may hold the whole page.
CONTROLS = {"button", "select", "textarea"}
FURNITURE_NAME = re.compile(r"(^|[\s_-])(ads?|advert\w*|banner|sponsor\w*|cookies?|consent|notice|comments?|disqus|"
                            r"sidebar|menu|nav\w*|breadcrumbs?|footer|share|social|related|newsletter|popup)($|[\s_-])", re.I)
#: Names of elements that lie around a page's parts, furniture or not, or say which parts it has.
WRAPPER_NAME = re.compile(r"(^|[_-])(has|with|without|no)[_-]|[_-](wrap|wrapper|container|page|site|layout|main|outer|grid|row|"
                          r"open|closed|enabled|disabled)$", re.I)
#: Readers' words and links to other pages are articles of their own at times.
OTHERS_NAME = re.compile(r"(^|[\s_-])(comments?|disqus|related)($|[\s_-])", re.I)
#: Names of the main text itself, whatever else the element is called.
MAIN_NAMES = {"article", "entry", "hentry", "post", "story", "entry-content", "post-content", "article-body"}
#: How firmly an element's text is taken for something else than main text.
SHOWN, LOOKS_LIKE_FURNITURE, IS_FURNITURE, NEVER_SHOWN = range(4)
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li",
          "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Start tags that end an open element of these kinds.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}}
SPACE = re.compile(r"\s+")
#: What a name has of its page alone, as in post-1234, unlike col-3; a slash would split the node's place.
NUMBERS = re.compile(r"\d{3,}|/")


def mark_of(tag: str, names: str) -> int:
    """What an element's tag and names say about its text."""
    if tag in HIDDEN or tag in CONTROLS:
        return NEVER_SHOWN
    if tag in FURNITURE:
        return IS_FURNITURE
    # these keep their text whatever they are called
    if tag in ("html", "body", "article", "main"):
        return SHOWN
    names = " ".join(n for n in names.split() if not WRAPPER_NAME.search(n))
    if OTHERS_NAME.search(names):
        return IS_FURNITURE
    return LOOKS_LIKE_FURNITURE if FURNITURE_NAME.search(names) and not MAIN_NAMES & set(names.lower().split()) else SHOWN


def name_of(attrs: list) -> str:
    """The first of an element's names, which nodes at the same place share. Numbers in an id belong to the page."""
    for kind, names in attrs:
        if kind in ("class", "id", "role") and (names or "").split():
            name = names.split()[0]
            return "." + NUMBERS.sub("", re.sub(r"\d+", "", name) if kind == "id" else name)
    return ""


class Page(HTMLParser):
    """Collects a page's text blocks with their place in the tree, and each node's arrangement."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int]] = []  # tag, place, mark
        self.blocks: list[tuple[str, str]] = []
        self.children: dict[str, list[str]] = {}
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        self.text = []
        if text:
            self.blocks.append((self.open[-1][1] if self.open else "", text))

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag in CONTROLS:
            # inside a line of text, which goes on after it
            self.open.append((tag, self.open[-1][1] if self.open else "", NEVER_SHOWN))
            return
        if tag not in BLOCKS and tag not in HIDDEN:
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        ends = CLOSED_BY.get(tag, set()) | {"p"}
        while self.open and self.open[-1][0] in ends:
            self.open.pop()
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        _, above, mark = self.open[-1] if self.open else ("", "", SHOWN)
        place = f"{above}/{tag}{name_of(attrs)}"
        styles = self.children.setdefault(above, [])
        if not styles or styles[-1] != place:
            styles.append(place)
        if mark == LOOKS_LIKE_FURNITURE and tag == "article" or mark < NEVER_SHOWN and tag == "main":
            mark = SHOWN
        self.open.append((tag, place, max(mark, mark_of(tag, names))))

    def handle_endtag(self, tag: str) -> None:
        if any(tag == t for t, _, _ in self.open):
            if tag not in CONTROLS:
                self.end_block()
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.open or self.open[-1][2] == SHOWN:
            self.text.append(data)


def host_of(url: str | None) -> str:
    return re.sub(r"^[a-z][a-z0-9+.-]*://", "", (url or "").lower()).split("/")[0].split("?")[0]


def parse(pages: DataFrame) -> DataFrame:
    """Parse every page once and store its blocks and what it adds to its host's tree, under a number of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "html"):
                yield pa.RecordBatch.from_pylist([page_row(r) for r in rows.to_pylist()], schema)

    block = pa.list_(pa.struct([("node", pa.int64()), ("text", pa.string())]))
    node = pa.struct([("node", pa.int64()), ("path", pa.list_(pa.int64())), ("content", pa.int64())])
    schema = pa.schema([("row", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()), ("host", pa.string()),
                        ("digest", pa.int64()), ("blocks", block), ("nodes", pa.list_(node))])
    path = scratch_path(pages.sparkSession, "pages")
    pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "html").mapInArrow(
        run, "row long, page_id long, url string, host string, digest long, blocks array<struct<node long, text string>>, "
             "nodes array<struct<node long, path array<long>, content long>>"
    ).write.option("compression", "zstd").parquet(path)
    return pages.sparkSession.read.parquet(path)


def page_row(page: dict) -> dict:
    """Nodes are named by a hash of their place. Those with text have their path from the top, ending in themselves."""
    host, parsed = host_of(page["url"]), Page(page["html"] or "")
    contents: dict[str, list[str]] = {}
    for place, text in parsed.blocks:
        contents.setdefault(place, []).append(text.replace(host, "") if host else text)
    above = {p: [p[:i] for i in range(1, len(p) + 1) if p[i:i + 1] in ("/", "")] for p in contents}
    names = {p: fingerprint([p]) for p in {*contents, *parsed.children}.union(*above.values())}
    nodes = [{"node": names[p], "path": [names[a] for a in above[p]], "content": fingerprint(t)}
             for p, t in contents.items()]
    # The arrangement of children matters where there is text in them.
    filled = {a for path in above.values() for a in path[:-1]}
    nodes += [{"node": names[p], "path": None, "content": fingerprint(c)} for p, c in parsed.children.items() if p in filled]
    return {"row": page["row"], "page_id": page["page_id"], "url": page["url"], "host": host, "nodes": nodes,
            "digest": fingerprint([part for block in parsed.blocks for part in block]),
            "blocks": [{"node": names[p], "text": t} for p, t in parsed.blocks]}


def fingerprint(parts: list[str]) -> int:
    import xxhash

    return xxhash.xxh64_intdigest("\n".join(parts)) - (1 << 63)


def node_entropies(parsed: DataFrame) -> DataFrame:
    """``(host, node, path, pages, entropy)``; entropy runs from 0, all pages alike, to 1, all different.

    Rows with a path are about a node's text, the others about the arrangement of its children.
    Host ``*`` stands for all hosts together. Contents are counted before hosts are merged. Copies of a page
    on one host count once, as they would make its article look like furniture.
    """
    seen = (parsed.select("host", "digest", "nodes").dropDuplicates(["host", "digest"])
            .select("host", F.explode("nodes").alias("n"))
            .groupBy("host", F.col("n.node").alias("node"), F.col("n.path").alias("path"), "n.content")
            .agg(F.count("*").alias("k")))
    seen = cut_lineage(seen)
    everywhere = seen.groupBy("node", "path", "content").agg(F.sum("k").alias("k")).withColumn("host", F.lit("*"))
    total = F.sum("k")
    entropy = F.log(total) - F.sum(F.col("k") * F.log("k")) / total
    return (seen.unionByName(everywhere).groupBy("host", "node", "path")
            .agg(total.alias("pages"), F.when(total > 1, entropy / F.log(total)).otherwise(1.0).alias("entropy")))


def cut_nodes(parsed: DataFrame) -> DataFrame:
    """``(host, node)``: the text nodes of each host's tree that lie in a branch of low importance.

    A node is as important as its best text, seen through the arrangements on the way up to it. So each text
    node is carried up its path by itself, and no task holds a host's tree.
    """
    nodes = cut_lineage(node_entropies(parsed)).withColumn("leaf", F.col("path").isNotNull())
    overall = nodes.where("host = '*'").select("node", "leaf", F.col("entropy").alias("usual"))
    importance = (F.col("pages") * F.col("entropy") + PRIOR_PAGES * F.col("usual")) / (F.col("pages") + PRIOR_PAGES)
    own = cut_lineage(nodes.where("host <> '*'").join(overall, ["node", "leaf"]).select(
        "host", "node", "path", importance.alias("importance")))
    leaves = own.where("path IS NOT NULL")
    arrangements = own.where("path IS NULL").select("host", F.col("node").alias("above"),
                                                    F.col("importance").alias("arrangement"))
    steps = leaves.select("host", "node", "importance", F.posexplode("path").alias("depth", "above"))
    climbs = (steps.join(arrangements, ["host", "above"], "left").groupBy("host", "node", "importance")
              .agg(F.sort_array(F.collect_list(F.struct("depth", "above", "arrangement")), asc=False).alias("steps")))

    def climb(seen: Column, step: Column) -> Column:
        value = F.coalesce((1 - ARRANGEMENT) * seen["value"] + ARRANGEMENT * step["arrangement"], seen["value"])
        return F.struct(value.alias("value"), F.concat(seen["found"], F.array(
            F.struct(step["above"].alias("above"), value.alias("value")))).alias("found"))

    start = F.struct(F.col("importance").alias("value"),
                     F.array().cast("array<struct<above: long, value: double>>").alias("found"))
    low = (climbs.select("host", F.explode(F.aggregate("steps", start, climb)["found"]).alias("x"))
           .groupBy("host", F.col("x.above").alias("above")).agg(F.max("x.value").alias("value"))
           .where(F.col("value") < THRESHOLD))
    return (steps.join(low, ["host", "above"], "left_semi").select("host", "node")
            .unionByName(leaves.where(F.col("importance") < THRESHOLD).select("host", "node")).distinct())


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)``: the main text of every page, its blocks joined by an empty line.

    Character references are decoded and white space inside a block becomes one space. A null page, or
    one without main text, gives an empty text; pages with a null address share one tree.
    """
    parsed = parse(pages)
    cuts = cut_lineage(cut_nodes(parsed).withColumn("cut", F.lit(True)))
    total, most = cuts.groupBy("host").count().agg(F.sum("count"), F.max("count")).first()
    if (total or 0) <= BROADCAST_CUTS and (most or 0) <= BROADCAST_CUTS_OF_HOST:
        of_host = F.broadcast(cuts.groupBy("host").agg(F.collect_list("node").alias("cut")))
        keep = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("cut", b["node"]), F.lit(False)))
        return (parsed.select("page_id", "url", "host", "blocks").join(of_host, "host", "left")
                .select("page_id", "url", F.array_join(F.transform(keep, lambda b: b["text"]), "\n\n").alias("text")))
    blocks = parsed.select("row", "page_id", "url", "host", F.posexplode_outer("blocks").alias("pos", "block"))
    kept = F.when(F.col("cut").isNull() & F.col("block").isNotNull(), F.struct("pos", F.col("block.text").alias("text")))
    return (blocks.withColumn("node", F.col("block.node")).join(cuts, ["host", "node"], "left")
            .groupBy("row", "page_id", "url").agg(F.array_sort(F.collect_list(kept)).alias("kept"))
            .select("page_id", "url", F.array_join("kept.text", "\n\n").alias("text")))
