"""Power iteration over the link graph: ideal (undamped) and taxed (damped) PageRank.

Round rule, with N declared pages, ``deg(u)`` the length of u's list and
``m(u,v)`` the times v is in it::

    s(v)  = sum of r(u) * m(u,v) / deg(u)   over declared u that hold a rank, deg(u) > 0
    D     = sum of r(u)                     over declared dead ends
    ideal: r'(v) = s(v)                     a row only if some ranked u lists v
    taxed: r'(v) = b*s(v) + (1-b)/N + b*D/N for every declared id and every target
    topic: r'(v) = b*s(v) + (1-b + b*D)*t(v), with t(v) = 1/|S| on a topic's pages S and 0 elsewhere;
           ranks start at t(v)

Several modes (ideal, and taxed with any damping) run in one loop. All start at 1/N and
spread rank by the same links, so only the ideal ranks i_k move along them: with
``c_k = 1-b + b*D_(k-1)``, the taxed ranks of round k are the weighted sum ::

    r_k(v) = c_k/N + sum of b^j * c_(k-j) * i_j(v) over 0 < j < k, + b^k * i_k(v)

Topics start at different pages, so their vector carries one column for each.

Physical plan per round:

* The graph is prepared once: pages are dealt to blocks by the hash of their id, and
  all links of a block are stored as one row of arrays (see ``link_blocks``), as are its
  pages. A page declared on two lines fails the job here.
* The links are stored bucketed on ``(src, salt)``, the block they leave. A round shuffles
  only the rank vector to them, so links are read as they lie, neither moved nor sorted.
  The number of blocks follows the number of links, which bounds both a task's links and
  its slice of the vector. A page whose list is longer than ``hub_degree`` is split over
  ``fan`` salt values, so one huge list never lands in a single task.
* Each block adds up what its pages pass on to a target, so a heavily linked page receives
  one number from each block. These sums are all that moves besides the vector.
* Each round's vector is stored as Parquet in the shared checkpoint folder; the
  dead-end masses are one-row aggregates read back as scalars.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rankloom.functions.links import fail_unless
from rankloom.operators import link_blocks as B
from rankloom.operators.graph import check_damping
from rankloom.session import shuffle_partitions, stored

DEFAULT_ITERATIONS = 25
DEFAULT_DAMPING = 0.85
# Lists longer than this are split across several join keys (salts).
DEFAULT_HUB_DEGREE = 100_000
# Edges in one bucket, which one task reads (about 50 MB).
EDGES_PER_BUCKET = 2_000_000
# The same for the rank loop, whose blocks take about 10 bytes a link.
RANKED_EDGES_PER_BUCKET = 8_000_000


@dataclass(frozen=True)
class Mode:
    """One rank column: ideal when ``damping`` is None, otherwise taxed with that damping.

    ``restart`` names the column of the page table with the weights t(v) that readers restart with.
    """

    name: str
    damping: float | None = None
    restart: str | None = None

    @property
    def taxed(self) -> bool:
        return self.damping is not None


IDEAL = Mode("ideal")
TAXED = Mode("taxed", DEFAULT_DAMPING)


@dataclass
class PreparedGraph:
    edges: DataFrame  # a row for each block and salt: link_blocks.LINKS
    page_blocks: DataFrame  # a row for each block: dst, the columns of its pages, and places for the sums it receives
    pages: DataFrame  # id, declared, dead, fan (0 without links)
    n: int  # declared pages
    tables: list[str]
    size: int  # declared pages and targets
    blocks: int
    senders: list[int]  # numbers of the blocks that links leave

    def release(self) -> None:
        """Drop the tables this graph made, with their files."""
        for name in self.tables:
            self.edges.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass
class RoundStats:
    """Per mode after a round: rows, total rank and dead-end rank."""

    round: int
    rows: dict[str, int]
    total: dict[str, float]
    dead_end_mass: dict[str, float]


def prepare_graph(links: DataFrame, hub_degree: int = DEFAULT_HUB_DEGREE, n: int | None = None,
                  restarts: DataFrame | None = None) -> PreparedGraph:
    """Store the per-entry edge table and the page table that every round reuses.

    ``restarts (id, ...)`` has a column of restart weights for each topic; pages without a row have none.
    ``n`` overrides N (start rank 1/N, teleport and dead-end share); by default it is the
    number of declared pages, counted here.
    """
    spark = links.sparkSession
    if hub_degree < 1:
        raise ValueError("hub_degree must be at least 1")
    links = links.select("id", "outlinks").persist(StorageLevel.MEMORY_AND_DISK)
    deg = F.size("outlinks")
    declared_rows = links.select("id", F.lit(1).alias("_decl"), deg.alias("_deg"))
    target_rows = links.select(F.explode("outlinks").alias("id"), F.lit(0).alias("_decl"), F.lit(None).cast("int").alias("_deg"))
    pages = (declared_rows.unionByName(target_rows)
             .groupBy("id").agg(F.sum("_decl").alias("_n_decl"), F.max("_deg").alias("_deg"))
             .where(fail_unless(F.col("_n_decl") <= 1,
                                F.concat(F.lit("page id declared on more than one line: "), F.col("id").cast("string"))))
             .select("id", "_deg", (F.col("_n_decl") > 0).alias("declared"),
                     ((F.col("_n_decl") > 0) & (F.col("_deg") == 0)).alias("dead"),
                     F.ceil(F.coalesce(F.col("_deg"), F.lit(0)) / F.lit(hub_degree)).cast("int").alias("fan")))

    if restarts is not None:
        pages = pages.join(restarts, "id", "left").fillna(0.0, [c for c in restarts.columns if c != "id"])
    pages = pages.persist(StorageLevel.MEMORY_AND_DISK)
    counts = pages.agg(F.count_if("declared").alias("n"), F.sum("_deg").alias("entries"), F.count("*").alias("size")).first()
    if n is None:
        n = int(counts["n"])
    elif n < 0:
        raise ValueError("n must not be negative")
    tag = uuid.uuid4().hex[:12]
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    # Few blocks of many links, as links of one block to the same page leave it as a single sum.
    at_once = spark.sparkContext.defaultParallelism
    blocks = min(most, max(at_once, -(-int(counts["entries"] or 0) // RANKED_EDGES_PER_BUCKET)))
    senders, receivers = B.block_numbers(spark, blocks, F.lit(0)), B.block_numbers(spark, blocks)

    fan = F.ceil(deg / F.lit(hub_degree)).cast("int")
    piece = F.slice("outlinks", F.col("salt") * hub_degree + 1, hub_degree)
    lists = (links.where(deg > 0)
             .select("id", "outlinks", (F.lit(1.0) / deg).alias("w"), fan.alias("fan"), F.explode(F.sequence(F.lit(0), fan - 1)).alias("salt"))
             .select(B.block_of("id", senders).alias("src"), "salt", "id", "w",
                     F.when(F.col("fan") > 1, piece).otherwise(F.col("outlinks")).alias("targets"))
             .repartition(blocks, "src", "salt")
             .withColumn("blocks", F.transform("targets", lambda t: B.block_of(t, receivers))))
    edges = save_bucketed(lists.groupBy("src", "salt").applyInArrow(B.pack_links, B.LINKS), f"rankloom_edges_{tag}", blocks, "src", "salt")

    pages = pages.drop("_deg")
    named = (spark.table(edges).select("src", "salt", "dst", "ends", "target")
             .mapInArrow(B.targets_by_block, "dst int, src int, salt int, target binary").repartition(blocks, "dst"))
    packed = (pages.withColumn("dst", B.block_of("id", receivers)).repartition(blocks, "dst").groupBy("dst").cogroup(named.groupBy("dst"))
              .applyInArrow(B.pack_pages(pages.columns), ", ".join(["dst int, at binary", *[f"{c} binary" for c in pages.columns]])))
    page_blocks = spark.table(save_bucketed(packed, f"rankloom_pages_{tag}", blocks, "dst"))
    rows = page_blocks.select(*pages.columns).mapInArrow(B.unpack_pages(pages.columns), pages.schema)
    pages.unpersist()
    links.unpersist()
    return PreparedGraph(spark.table(edges), page_blocks, rows, n, [edges, f"rankloom_pages_{tag}"], counts["size"], blocks, senders)


def save_bucketed(df: DataFrame, table: str, buckets: int, *keys: str) -> str:
    df.write.format("parquet").bucketBy(buckets, *keys).saveAsTable(table)
    return table


def store_bucketed(df: DataFrame, table: str, buckets: int, *keys: str) -> str:
    return save_bucketed(df.repartition(buckets, *keys), table, buckets, *keys)


def start_vector(graph: PreparedGraph, modes: Sequence[Mode]) -> DataFrame:
    """Round 0: rank 1/N for every declared page, in every mode."""
    start = 1.0 / graph.n if graph.n else 0.0
    return graph.pages.where("declared").select(
        "id", "dead", "fan", *[(F.col(m.restart) if m.restart else F.lit(start)).alias(m.name) for m in modes])


def _stat_columns(modes: Sequence[Mode]) -> list:
    aggs = []
    for m in modes:
        c = F.col(m.name)
        aggs += [F.count(c).alias(f"{m.name}__rows"), F.sum(c).alias(f"{m.name}__total"),
                 F.sum(F.when(F.col("dead"), c)).alias(f"{m.name}__dead")]
    return aggs


def _stats_from(row, modes: Sequence[Mode], k: int) -> RoundStats:
    return RoundStats(
        round=k,
        rows={m.name: int(row[f"{m.name}__rows"] or 0) for m in modes},
        total={m.name: float(row[f"{m.name}__total"] or 0.0) for m in modes},
        dead_end_mass={m.name: float(row[f"{m.name}__dead"] or 0.0) for m in modes},
    )


def round_stats(ranks: DataFrame, modes: Sequence[Mode], k: int) -> RoundStats:
    """Sizes, totals and dead-end masses of a materialised vector, as one small aggregation."""
    return _stats_from(ranks.agg(*_stat_columns(modes)).first().asDict(), modes, k)


def _materialise(df: DataFrame, modes: Sequence[Mode], k: int, cut: "Cut") -> tuple[DataFrame, RoundStats]:
    """Cut ``df`` and collect its statistics in the same job (an observation, not a second scan)."""
    obs = Observation(f"rankloom_round_{k}_{uuid.uuid4().hex[:8]}")
    out = cut(df.observe(obs, *_stat_columns(modes)), k)
    return out, _stats_from(obs.get, modes, k)


def rank_round(graph: PreparedGraph, ranks: DataFrame, modes: Sequence[Mode], stats: RoundStats) -> DataFrame:
    """Apply one round of every mode to ``ranks(id, dead, fan, <mode columns>)``."""
    names = [m.name for m in modes]
    any_taxed = any(m.taxed for m in modes)
    columns = [c for c in graph.pages.columns if c != "declared"]
    senders = ranks.where("fan > 0").select(
        B.block_of("id", graph.senders).alias("src"), F.explode(F.sequence(F.lit(0), F.col("fan") - 1)).alias("salt"), "id", *names)
    slices = (senders.repartition(graph.blocks, "src", "salt").groupBy("src", "salt")
              .agg(F.collect_list("id").alias("ranked"), *[F.collect_list(F.coalesce(c, F.lit(float("nan")))).alias(c) for c in names]))
    sums = (graph.edges.drop("target").join(slices.hint("shuffle_hash"), ["src", "salt"], "left")
            .mapInArrow(B.sums_by_block(names), ", ".join(["dst int, src int, salt int", *[f"{c} binary" for c in names]])))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in graph.pages.schema if f.name in columns)
    summed = (graph.page_blocks.drop("declared").groupBy("dst").cogroup(sums.repartition(graph.blocks, "dst").groupBy("dst"))
              .applyInArrow(B.receive(columns, names), ", ".join([kept, *[f"{c} double" for c in names]])))
    cols = []
    for m in modes:
        if m.taxed:
            b = m.damping
            if m.restart:
                base = F.lit(1.0 - b + b * stats.dead_end_mass[m.name]) * F.col(m.restart)
            else:
                base = F.lit((1.0 - b) / graph.n + b * (stats.dead_end_mass[m.name] / graph.n))
            cols.append((F.lit(b) * F.coalesce(F.col(m.name), F.lit(0.0)) + base).alias(m.name))
        else:
            cols.append(F.col(m.name))
    out = summed.select("id", "dead", "fan", *cols)
    if not any_taxed:
        present = [F.col(c).isNotNull() for c in names]
        out = out.where(F.greatest(*present) if len(present) > 1 else present[0])
    return out


Cut = Callable[[DataFrame, int], DataFrame]


def store_round(ranks: DataFrame, k: int) -> DataFrame:
    return stored(ranks, f"ranks-{k:04d}")


def iterate(graph: PreparedGraph, modes: Sequence[Mode], iterations: int = DEFAULT_ITERATIONS,
            start: DataFrame | None = None, start_round: int = 0, cut: Cut | None = None,
            on_round: Callable[[RoundStats], None] | None = None) -> DataFrame:
    """Run rounds ``start_round+1 .. iterations`` and return the final vector.

    ``cut(df, k)`` materialises round k's vector and returns a plan reading it; the
    default stores it as Parquet. ``on_round`` receives every round's statistics,
    round ``start_round`` included.
    """
    if iterations < 0:
        raise ValueError("iterations must not be negative")
    for m in modes:
        if m.taxed:
            check_damping(m.damping)
    cut = cut or store_round
    if start is None:
        ranks, stats = _materialise(start_vector(graph, modes), modes, start_round, cut)
    else:
        ranks, stats = start, round_stats(start, modes, start_round)
    if on_round:
        on_round(stats)
    for k in range(start_round + 1, iterations + 1):
        if graph.n == 0:
            break
        ranks, stats = _materialise(rank_round(graph, ranks, modes, stats), modes, k, cut)
        if on_round:
            on_round(stats)
    return ranks


def taxed_weights(damping: float, dead: Sequence[float], k: int) -> list[float]:
    """Weights of the ideal ranks of rounds 0 to ``k`` in the taxed ranks of round ``k``.

    ``dead`` has the ideal dead-end mass of each round before ``k``. The first weight counts for every page.
    """
    weights, restarts = [1.0], []
    for i in range(1, k + 1):
        restarts.append(1.0 - damping + damping * sum(w * d for w, d in zip(weights, dead)))
        weights = [damping ** j * restarts[i - 1 - j] for j in range(i)] + [damping ** i]
    return weights


def follow_ideal(graph: PreparedGraph, modes: Sequence[Mode], iterations: int,
                 on_round: Callable[[RoundStats], None] | None = None, cut: Cut = store_round) -> list[float]:
    """Run the ideal rounds, tell ``on_round`` the statistics of every mode, and return the dead-end masses."""
    for m in modes:
        if m.taxed:
            check_damping(m.damping)
    totals: list[float] = []
    dead: list[float] = []

    def tell(s: RoundStats) -> None:
        totals.append(s.total[IDEAL.name])
        dead.append(s.dead_end_mass[IDEAL.name])
        if not on_round:
            return
        rows, total, mass = {}, {}, {}
        for m in modes:
            rows[m.name], total[m.name], mass[m.name] = s.rows[IDEAL.name], totals[-1], dead[-1]
            if m.taxed and s.round > 0:
                w = taxed_weights(m.damping, dead, s.round)
                rows[m.name] = graph.size
                total[m.name] = w[0] * graph.size / graph.n + sum(x * t for x, t in zip(w[1:], totals[1:]))
                mass[m.name] = sum(x * d for x, d in zip(w, dead))
        on_round(RoundStats(s.round, rows, total, mass))

    iterate(graph, [IDEAL], iterations, cut=cut, on_round=tell)
    return dead


def ranks_from_ideal(graph: PreparedGraph, modes: Sequence[Mode], iterations: int,
                     on_round: Callable[[RoundStats], None] | None = None) -> DataFrame:
    """The final vector of several modes, summed up from the ideal ranks of all rounds in one shuffle."""
    kept: list[DataFrame] = []

    def keep(df: DataFrame, k: int) -> DataFrame:
        out = store_round(df, k)
        kept.append(out.select("id", F.lit(k).alias("round"), F.col(IDEAL.name).alias("rank")))
        return out

    dead = follow_ideal(graph, modes, iterations, on_round, keep)
    rounds = kept[1]
    for part in kept[2:]:
        rounds = rounds.unionByName(part)
    sums, cols = [], []
    for m in modes:
        if m.taxed:
            first, *later = taxed_weights(m.damping, dead, iterations)
            weight = F.element_at(F.array(*map(F.lit, later)), F.col("round"))
            sums.append(F.sum(weight * F.col("rank")).alias(m.name))
            cols.append((F.coalesce(F.col(m.name), F.lit(0.0)) + F.lit(first / graph.n)).alias(m.name))
        else:
            sums.append(F.max(F.when(F.col("round") == iterations, F.col("rank"))).alias(m.name))
            cols.append(F.col(m.name))
    # Moved by id first, a row has one rank and not a sum for each mode.
    summed = rounds.repartition("id").groupBy("id").agg(*sums)
    return stored(graph.pages.join(summed.hint("shuffle_hash"), "id", "left").select("id", "dead", *cols), "ranks")


def run_modes(links: DataFrame, modes: Sequence[Mode], iterations: int = DEFAULT_ITERATIONS,
              hub_degree: int = DEFAULT_HUB_DEGREE,
              on_round: Callable[[RoundStats], None] | None = None, n: int | None = None,
              restarts: DataFrame | None = None) -> DataFrame:
    """Final vector ``(id, dead, <mode columns>)`` of several modes computed together."""
    graph = prepare_graph(links, hub_degree, n, restarts)
    try:
        shared = len(modes) > 1 and any(m.taxed for m in modes) and not any(m.restart for m in modes)
        if shared and iterations > 0 and graph.n > 0:
            ranks = ranks_from_ideal(graph, modes, iterations, on_round)
        else:
            ranks = iterate(graph, modes, iterations, on_round=on_round)
    finally:
        graph.release()
    return ranks.select("id", "dead", *[m.name for m in modes])


def mode_ranks(vector: DataFrame, mode: Mode | str) -> DataFrame:
    """The ``(id, rank)`` rows of one mode from a multi-mode vector."""
    name = mode if isinstance(mode, str) else mode.name
    return vector.where(F.col(name).isNotNull()).select("id", F.col(name).alias("rank"))


def pagerank_ideal(links: DataFrame, iterations: int = DEFAULT_ITERATIONS, **kw) -> DataFrame:
    """Undamped iteration: dead-end rank is lost and pages without inbound rank drop out."""
    return mode_ranks(run_modes(links, [IDEAL], iterations, **kw), IDEAL)


def pagerank_taxed(links: DataFrame, iterations: int = DEFAULT_ITERATIONS, damping: float = DEFAULT_DAMPING,
                   **kw) -> DataFrame:
    """Damped iteration with teleport and redistribution of dead-end rank."""
    check_damping(damping)
    mode = Mode("taxed", damping)
    return mode_ranks(run_modes(links, [mode], iterations, **kw), mode)


def topic_ranks(links: DataFrame, members: DataFrame, iterations: int = DEFAULT_ITERATIONS,
                damping: float = DEFAULT_DAMPING, **kw) -> DataFrame:
    """Ranks above 0 for readers who restart on a topic's pages only: rows ``(topic, id, rank)``.

    ``members (topic, id)`` names the pages of each topic; only declared ones count, and a topic without
    any gives no rows. All topics are ranked in one loop, so there should be few.
    """
    pages = members.select("topic", "id").distinct().join(links.select("id"), "id", "left_semi")
    sizes = {row["topic"]: row["count"] for row in pages.groupBy("topic").count().collect()}
    topics = sorted(sizes)
    modes = [Mode(f"topic_{i}", damping, f"restart_{i}") for i in range(len(topics))]
    if not topics:
        return links.sparkSession.createDataFrame([], "topic string, id long, rank double")
    restarts = pages.groupBy("id").agg(*[F.max(F.when(F.col("topic") == t, 1.0 / sizes[t]).otherwise(0.0)).alias(m.restart)
                                         for t, m in zip(topics, modes)])
    vector = run_modes(links, modes, iterations, restarts=restarts, **kw)
    each = F.explode(F.array(*[F.struct(F.lit(t).alias("topic"), F.col(m.name).alias("rank")) for t, m in zip(topics, modes)]))
    return vector.select("id", each.alias("r")).where("r.rank > 0").select("r.topic", "id", "r.rank")


def damping_sweep(links: DataFrame, dampings: Sequence[float], iterations: int = DEFAULT_ITERATIONS,
                  **kw) -> DataFrame:
    """Taxed ranks for several dampings in one loop: rows ``(damping, id, rank)``."""
    modes = [Mode(f"taxed_{i}", float(b)) for i, b in enumerate(dampings)]
    vector = run_modes(links, modes, iterations, **kw)
    parts = [mode_ranks(vector, m).select(F.lit(m.damping).alias("damping"), "id", "rank") for m in modes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rounds_trace(links: DataFrame, iterations: int = DEFAULT_ITERATIONS, **kw) -> list[RoundStats]:
    """Statistics of every round of the ideal and the taxed iteration, computed in one loop."""
    trace: list[RoundStats] = []
    graph = prepare_graph(links, **kw)
    try:
        follow_ideal(graph, [IDEAL, TAXED], iterations, trace.append)
    finally:
        graph.release()
    return trace


def convergence(links: DataFrame, iterations: int = DEFAULT_ITERATIONS, modes: Sequence[Mode] = (IDEAL, TAXED),
                **kw) -> DataFrame:
    """Per mode and round k >= 1: how far the vector moved from round k-1.

    Rows ``(mode, round, l1_change, max_change)``: the sum and the largest of
    ``|r_k(v) - r_{k-1}(v)|`` over ids in either vector (an id missing from one vector
    counts as rank 0 there). Every round's vector is kept as the loop
    stored it, and the ranks of an id lie side by side after a single shuffle.
    """
    names = [m.name for m in modes]
    kept: list[DataFrame] = []

    def keep(df: DataFrame, k: int) -> DataFrame:
        out = store_round(df, k)
        kept.append(out.select(F.lit(k).cast("bigint").alias("round"), "id", *names))
        return out

    graph = prepare_graph(links, **kw)
    try:
        iterate(graph, modes, iterations, cut=keep)
    finally:
        graph.release()
    rounds = kept[0]
    for part in kept[1:]:
        rounds = rounds.unionByName(part)
    rows = Window.partitionBy("id").orderBy("round")
    follows = F.lag("round").over(rows) == F.col("round") - 1
    goes_on = F.coalesce(F.lead("round").over(rows) == F.col("round") + 1, F.lit(False))
    beside = rounds.select("round", *names, goes_on.alias("_goes_on"),
                           *[F.when(follows, F.lag(c).over(rows)).alias(f"_prev_{c}") for c in names])

    def change(c: str) -> Column:
        present = F.col(c).isNotNull() | F.col(f"_prev_{c}").isNotNull()
        return F.when(present, F.abs(F.coalesce(F.col(c), F.lit(0.0)) - F.coalesce(F.col(f"_prev_{c}"), F.lit(0.0))))

    moved = beside.select("round", *[change(c).alias(c) for c in names])
    if not any(m.taxed for m in modes):
        # An id that the next vector lacks falls to 0 there. Taxed vectors keep all ids.
        moved = moved.unionByName(beside.where("NOT _goes_on").select((F.col("round") + 1).alias("round"), *names))
    totals = moved.where(F.col("round").between(1, iterations)).groupBy("round").agg(*[
        F.struct(F.lit(c).alias("mode"), F.coalesce(F.sum(c), F.lit(0.0)).alias("l1_change"),
                 F.coalesce(F.max(c), F.lit(0.0)).alias("max_change")).alias(c) for c in names])
    return totals.select("round", F.explode(F.array(*names)).alias("m")).select("m.mode", "round", "m.l1_change", "m.max_change")
