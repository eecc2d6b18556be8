"""Physical-plan properties that matter at scale."""

import re

from rankloom.operators import graph as G
from rankloom.operators import pagerank as P
from rankloom.plans import crawl_reports, volume_reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_round_moves_only_the_vector_and_sorts_no_edges(spark):
    lines = [(i, f"{i}: " + " ".join(str((i * k) % 40 + 1) for k in range(1, 9))) for i in range(1, 41)]
    links = G.parse_links(spark.createDataFrame(lines, "line_no BIGINT, line STRING"))
    graph = P.prepare_graph(links, hub_degree=3)
    try:
        modes = [P.IDEAL, P.TAXED]
        ranks = P.start_vector(graph, modes).checkpoint()
        stats = P.round_stats(ranks, modes, 0)
        text = plan_text(P.rank_round(graph, ranks, modes, stats))
    finally:
        graph.release()
    scans = [line for line in text.split("\n") if "FileScan" in line]
    assert any("Bucketed: true" in s and "rankloom_edges_" in s for s in scans)
    assert any("Bucketed: true" in s and "rankloom_pages_" in s for s in scans)
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", text)
    keys = sorted(k for _, k in exchanges)
    assert len(exchanges) == 2, exchanges
    assert any(k.startswith("dst") for k in keys) and any(k.startswith("src") and "salt" in k for k in keys)
    assert "BroadcastExchange" not in text
    lines = text.split("\n")
    edges = next(i for i, line in enumerate(lines) if "rankloom_edges_" in line)
    join = max(i for i, line in enumerate(lines[:edges]) if "Join" in line)
    assert "ShuffledHashJoin" in lines[join] and not any("Sort " in line for line in lines[join:edges])


def test_term_totals_build_no_lists(spark, data_root):
    assert "collect_list" not in plan_text(volume_reports.top_terms(spark, f"{data_root}/sf0.001"))


def test_as_of_filter_and_columns_reach_the_scan(spark, data_root):
    text = plan_text(crawl_reports.crawl_graph_as_of(spark, f"{data_root}/sf0.01"))
    scan = [line for line in text.split("\n") if "FileScan" in line][0]
    assert "LessThanOrEqual(crawled_at" in scan
    read_schema = scan[scan.index("ReadSchema"):]
    assert "fetcher" not in read_schema and "received_at" not in read_schema
