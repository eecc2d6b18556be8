"""Ranking jobs over a data folder holding ``link_lines`` and ``title_lines``.

All rankings use the same iteration (25 rounds; taxed damping 0.85). Jobs that need
both modes, or several dampings, compute them in one loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.operators import pagerank as P
from rankloom.operators.ranking import attach_titles, order_by_rank, top_by_rank
from rankloom.operators.resumable import RoundStore, Stopped, resume_iterate
from rankloom.operators.words import title_search_index as index_titles
from rankloom.session import scratch_path
from rankloom.sources import tables as T
from rankloom.sources import text as X

QUANTILE_ACCURACY = 10_000


def pagerank_ideal(spark: SparkSession, folder: str) -> DataFrame:
    """Final ideal vector ``(id, rank)`` after 25 rounds."""
    return P.pagerank_ideal(T.links(spark, folder))


def pagerank_taxed(spark: SparkSession, folder: str) -> DataFrame:
    """Final taxed vector ``(id, rank)`` after 25 rounds with damping 0.85."""
    return P.pagerank_taxed(T.links(spark, folder))


def ideal_ranking(spark: SparkSession, folder: str) -> DataFrame:
    ranks = P.pagerank_ideal(T.links(spark, folder))
    return order_by_rank(attach_titles(ranks, T.titles(spark, folder)))


def taxed_ranking(spark: SparkSession, folder: str) -> DataFrame:
    ranks = P.pagerank_taxed(T.links(spark, folder))
    return order_by_rank(attach_titles(ranks, T.titles(spark, folder)))


def top_taxed_pages(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    ranks = P.pagerank_taxed(T.links(spark, folder))
    return top_by_rank(attach_titles(ranks, T.titles(spark, folder)), k)


def ideal_vs_taxed(spark: SparkSession, folder: str) -> DataFrame:
    """Each titled page's taxed rank and place next to its ideal ones (null without an ideal row)."""
    vector = P.run_modes(T.links(spark, folder), [P.IDEAL, P.TAXED])
    titles = T.titles(spark, folder)
    taxed = order_by_rank(attach_titles(P.mode_ranks(vector, P.TAXED), titles))
    ideal = order_by_rank(attach_titles(P.mode_ranks(vector, P.IDEAL), titles))
    return taxed.join(ideal.select("id", F.col("rank").alias("ideal_rank"), F.col("position").alias("ideal_position")),
                      "id", "left").select(
        "id", "title", F.col("rank").alias("taxed_rank"), F.col("position").alias("taxed_position"),
        "ideal_rank", "ideal_position",
        (F.col("ideal_position") - F.col("position")).alias("position_change"))


def rank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per mode after 25 rounds: rows, total, smallest and largest rank, dead-end rank."""
    vector = P.run_modes(T.links(spark, folder), [P.IDEAL, P.TAXED])
    parts = []
    for m in (P.IDEAL, P.TAXED):
        c = F.col(m.name)
        parts.append(vector.agg(
            F.lit(m.name).alias("mode"), F.count(c).alias("n_rows"),
            F.coalesce(F.sum(c), F.lit(0.0)).alias("total_rank"),
            F.min(c).alias("min_rank"), F.max(c).alias("max_rank"),
            F.coalesce(F.sum(F.when(F.col("dead"), c)), F.lit(0.0)).alias("dead_end_mass")))
    return parts[0].unionByName(parts[1])


def rank_rounds_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Vector size, total and dead-end rank after every round 0..25 of both modes."""
    trace = P.rounds_trace(T.links(spark, folder))
    rows = [(m, s.round, s.rows[m], s.total[m], s.dead_end_mass[m]) for s in trace for m in ("ideal", "taxed")]
    return spark.createDataFrame(
        rows, "mode STRING, round BIGINT, n_rows BIGINT, total_rank DOUBLE, dead_end_mass DOUBLE")


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    ranks = P.pagerank_taxed(T.links(spark, folder))
    row = ranks.agg(F.percentile_approx("rank", qs, QUANTILE_ACCURACY).alias("v"))
    return row.select(F.posexplode("v").alias("_i", "rank")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "rank")


def taxed_damping_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return P.damping_sweep(T.links(spark, folder), [0.5, 0.85, 0.95])


def write_ranking(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the taxed ranking as one ``title<TAB>rank`` file and read it back in file order."""
    ranking = taxed_ranking(spark, folder)
    out = out or scratch_path(spark, "taxed-ranking")
    X.write_ranking(ranking, out)
    return X.read_ranking(spark, out)


def resumable_taxed_ranking(spark: SparkSession, links: DataFrame, titles: DataFrame, state: str,
                            iterations: int = P.DEFAULT_ITERATIONS, damping: float = P.DEFAULT_DAMPING,
                            max_rounds: int | None = None) -> DataFrame:
    """Taxed ranking whose rounds are saved under ``state``; a new start resumes after the last one.

    A state location holding a finished run returns its saved ranking without recomputing.
    """
    store = RoundStore(spark, state, f"taxed:{damping!r}:{iterations}")
    done = store.result_path()
    if done is not None:
        return store.read(done).select("position", "id", "title", "rank")
    mode = P.Mode("taxed", damping)
    graph = P.prepare_graph(links)
    try:
        vector = resume_iterate(graph, [mode], iterations, store, max_rounds)
    finally:
        graph.release()
    ranking = order_by_rank(attach_titles(P.mode_ranks(vector, mode), titles))
    return store.save_result(ranking).select("position", "id", "title", "rank")


def resume_taxed_ranking(spark: SparkSession, folder: str, rounds_per_run: int = 10) -> DataFrame:
    """Run the resumable taxed ranking as a series of time-boxed runs on one state location."""
    state = scratch_path(spark, "taxed-state")
    links, titles = T.links(spark, folder), T.titles(spark, folder)
    while True:
        try:
            return resumable_taxed_ranking(spark, links, titles, state, max_rounds=rounds_per_run)
        except Stopped:
            continue


def labelled_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The final taxed vector labelled with titles, unordered: ids missing on either side are dropped."""
    return attach_titles(P.pagerank_taxed(T.links(spark, folder)), T.titles(spark, folder))


def ordered_ideal_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled ideal vector with positions: best first, ties by ascending id."""
    return ideal_ranking(spark, folder)


def rank_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """Per mode and round, the L1 and largest change from the previous round's vector."""
    return P.convergence(T.links(spark, folder))


def title_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """For every word of the titles, the pages holding it, best taxed rank first."""
    return index_titles(taxed_ranking(spark, folder))
