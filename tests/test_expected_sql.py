"""Every report with a SQL statement of its result is compared with DuckDB on the same tables."""

import pytest

from rankloom.plans import crawl_reports, graph_reports, rankings, volume_reports
from rankloom.plans import crawl_reports_sql as CS
from rankloom.plans import graph_reports_sql as GS
from rankloom.plans import rankings_sql as RS
from rankloom.plans import volume_reports_sql as VS
from compare import assert_same, duck, rows_of

CASES = [
    ("read_adjacency", graph_reports.read_adjacency, GS.READ_ADJACENCY_SQL, ["line_no"]),
    ("edge_list", graph_reports.edge_list, GS.EDGE_LIST_SQL, ["src", "pos"]),
    ("page_count", graph_reports.page_count, GS.PAGE_COUNT_SQL, []),
    ("uniform_ranks", graph_reports.uniform_ranks, GS.UNIFORM_RANKS_SQL, ["id"]),
    ("out_degrees", graph_reports.out_degrees, GS.OUT_DEGREES_SQL, ["id"]),
    ("inbound_rank", graph_reports.inbound_rank, GS.INBOUND_RANK_SQL, ["id"]),
    ("dead_end_mass", graph_reports.dead_end_mass, GS.DEAD_END_MASS_SQL, []),
    ("unlinked_pages", graph_reports.unlinked_pages, GS.UNLINKED_PAGES_SQL, ["id"]),
    ("taxed_step", graph_reports.taxed_step, GS.TAXED_STEP_SQL, ["id"]),
    ("in_degrees", graph_reports.in_degrees, GS.IN_DEGREES_SQL, ["id"]),
    ("inbound_links", graph_reports.inbound_links, GS.INBOUND_LINKS_SQL, ["id"]),
    ("most_linked_pages", graph_reports.most_linked_pages, GS.MOST_LINKED_PAGES_SQL, ["id"]),
    ("hub_pages", graph_reports.hub_pages, GS.HUB_PAGES_SQL, ["id"]),
    ("undeclared_targets", graph_reports.undeclared_targets, GS.UNDECLARED_TARGETS_SQL, ["id"]),
    ("self_and_repeated_links", graph_reports.self_and_repeated_links, GS.SELF_AND_REPEATED_LINKS_SQL, ["src", "dst"]),
    ("untitled_pages", graph_reports.untitled_pages, GS.UNTITLED_PAGES_SQL, ["id"]),
    ("dead_end_pages", graph_reports.dead_end_pages, GS.DEAD_END_PAGES_SQL, ["id"]),
    ("duplicate_titles", graph_reports.duplicate_titles, GS.DUPLICATE_TITLES_SQL, ["title"]),
    ("duplicate_declarations", graph_reports.duplicate_declarations, GS.DUPLICATE_DECLARATIONS_SQL, ["id"]),
    ("graph_profile", graph_reports.graph_profile, GS.GRAPH_PROFILE_SQL, []),
    ("title_line_issues", graph_reports.title_line_issues, GS.TITLE_LINE_ISSUES_SQL, ["line_no"]),
    ("merge_page_crawls", crawl_reports.merge_page_crawls, CS.MERGE_PAGE_CRAWLS_SQL, ["page_id"]),
    ("crawl_graph_as_of", crawl_reports.crawl_graph_as_of, CS.CRAWL_GRAPH_AS_OF_SQL, ["page_id"]),
    ("crawl_quarantine", crawl_reports.crawl_quarantine, CS.CRAWL_QUARANTINE_SQL, ["crawl_id"]),
    ("crawl_redeliveries", crawl_reports.crawl_redeliveries, CS.CRAWL_REDELIVERIES_SQL, ["crawl_id"]),
    ("crawl_freshness", crawl_reports.crawl_freshness, CS.CRAWL_FRESHNESS_SQL, ["page_id"]),
    ("crawl_status_windows_batch", crawl_reports.crawl_status_windows_batch, CS.CRAWL_STATUS_WINDOWS_SQL,
     ["window_start", "status"]),
    ("volume_files_skipped", volume_reports.volume_files_skipped, VS.VOLUME_FILES_SKIPPED_SQL, ["path"]),
    ("duplicate_volume_files", volume_reports.duplicate_volume_files, VS.DUPLICATE_VOLUME_FILES_SQL, ["first_path"]),
]

RANK_CASES = [
    ("pagerank_ideal", rankings.pagerank_ideal, RS.PAGERANK_IDEAL_SQL, ["id"]),
    ("pagerank_taxed", rankings.pagerank_taxed, RS.PAGERANK_TAXED_SQL, ["id"]),
    ("taxed_ranking", rankings.taxed_ranking, RS.TAXED_RANKING_SQL, ["id"]),
    ("ideal_ranking", rankings.ideal_ranking, RS.IDEAL_RANKING_SQL, ["id"]),
    ("top_taxed_pages", rankings.top_taxed_pages, RS.TOP_TAXED_PAGES_SQL, ["id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,plan,sql,key", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, scale, name, plan, sql, key):
    folder = f"{data_root}/{scale}"
    assert_same(rows_of(plan(spark, folder)), duck(folder, sql), key)


@pytest.mark.parametrize("name,plan,sql,key", RANK_CASES, ids=[c[0] for c in RANK_CASES])
def test_ranking_matches_sql(spark, data_root, name, plan, sql, key):
    folder = f"{data_root}/sf0.001"
    assert_same(rows_of(plan(spark, folder)), duck(folder, sql), key, rel=1e-9)
