"""Reports checked against plain Python, round trips, and equal results by different paths."""

import os
import re
from collections import Counter

import pandas as pd
import pytest

from rankloom.plans import crawl_reports, graph_reports, rankings, volume_reports
from rankloom.plans import graph_reports_sql as GS
from rankloom.sources import text as X
from compare import assert_same, duck, rows_of

WS = " \t\n\x0b\f\r"


def python_issues(line):
    parts = line.split(":")
    head, after = parts[0], (parts[1] if len(parts) > 1 else None)
    ident = head.strip("".join(chr(c) for c in range(0x21)) + "\x7f")
    pieces = after.split() if after is not None else []
    issues = set()
    if ident[:1] in "+-" or any(p[:1] in "+-" for p in pieces):
        issues.add("sign")
    if re.match(r"[+-]?0[0-9]", ident) or any(re.match(r"[+-]?0[0-9]", p) for p in pieces):
        issues.add("leading_zero")
    if head[:1] in WS or (after is not None and head[-1:] in WS):
        issues.add("space_around_id")
    if after is None:
        issues.add("no_colon")
    if len(parts) > 2:
        issues.add("extra_colon")
    if after is not None and after != "".join(" " + p for p in pieces):
        issues.add("irregular_space")
    return int(ident), sorted(issues)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_link_line_issues_match_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    lines = pd.read_parquet(f"{folder}/link_lines.parquet")
    want = {}
    for no, line in zip(lines["line_no"], lines["line"]):
        ident, issues = python_issues(line)
        if issues:
            want[no] = (ident, issues)
    got = {r["line_no"]: (r["id"], list(r["issues"])) for r in graph_reports.link_line_issues(spark, folder).collect()}
    assert got == want


def test_issues_of_very_long_lists(spark, tmp_dir):
    targets = " 12345" * 200_000
    lines = [(1, f"1:{targets}"), (2, f"2:{targets}  7"), (3, f"3:{targets} "), (4, f"4: 1\t2{targets}"), (5, "5:6"), (6, "6:")]
    spark.createDataFrame(lines, "line_no long, line string").write.parquet(f"{tmp_dir}/link_lines.parquet")
    got = {r["line_no"]: r["issues"] for r in graph_reports.link_line_issues(spark, tmp_dir).collect()}
    assert got == {n: ["irregular_space"] for n in (2, 3, 4, 5)}


def test_rank_contributions_match_sql_as_multiset(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = Counter((r["src"], r["dst"], round(r["share"], 15)) for r in graph_reports.rank_contributions(spark, folder).collect())
    want = Counter((r["src"], r["dst"], round(r["share"], 15)) for r in duck(folder, GS.RANK_CONTRIBUTIONS_SQL))
    assert got == want


def test_exported_link_file_parses_back(spark, data_root, tmp_dir):
    folder = f"{data_root}/odd"
    out = os.path.join(tmp_dir, "export")
    numbered = crawl_reports.export_link_file(spark, folder, out)
    lines = X.read_numbered_lines(spark, out, "line_no")
    assert_same(rows_of(lines.withColumnRenamed("text", "line")), rows_of(numbered), ["line_no"])
    back = {r["id"]: r["outlinks"] for r in X.read_adjacency(spark, out).collect()}
    assert back == {r["id"]: r["outlinks"] for r in crawl_reports.crawl_links(spark, folder).collect()}
    ids = [r["line_no"] for r in numbered.orderBy("line_no").collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_generic_counter_and_map_upsert_agree_with_flat_paths(spark, data_root):
    folder = f"{data_root}/odd"
    assert_same(rows_of(volume_reports.term_volume_counts(spark, folder)),
                rows_of(volume_reports.volume_index(spark, folder)), ["term"])
    assert_same(rows_of(volume_reports.upserted_volume_counts(spark, folder)),
                rows_of(volume_reports.apply_volume_updates(spark, folder)), ["term"])


def test_labelled_ranks_are_the_ranking_without_positions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ranking = rows_of(rankings.taxed_ranking(spark, folder).drop("position"))
    assert_same(rows_of(rankings.labelled_ranks(spark, folder)), ranking, ["id"])
