"""Approximate and summary reports against exact values computed by DuckDB or plain Python."""

import math
from collections import Counter

import pytest

from rankloom.plans import graph_reports, rankings, volume_reports
from rankloom.plans import graph_reports_sql as GS
from rankloom.plans import rankings_sql as RS
from compare import duck
from test_volumes import python_index


def within_rank_tolerance(sorted_values, value, q, slack):
    n = len(sorted_values)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - q * n) <= slack * n + 1 for p in positions)


def test_in_degree_quantiles_and_heavy_targets(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = duck(folder, GS.IN_DEGREES_SQL)
    values = sorted(r["in_links"] for r in exact)
    rows = sorted(graph_reports.approx_in_degree_quantiles(spark, folder).collect(), key=lambda r: r["q"])
    assert [r["q"] for r in rows] == [0.5, 0.9, 0.99, 0.999]
    assert all(within_rank_tolerance(values, r["in_links"], r["q"], 0.001) for r in rows)
    assert [r["in_links"] for r in rows] == sorted(r["in_links"] for r in rows)
    total = sum(values)
    by_id = {r["id"]: r["in_links"] for r in exact}
    listed = {r["id"]: r["in_links_estimate"] for r in graph_reports.approx_top_targets(spark, folder).collect()}
    assert {i for i, n in by_id.items() if n >= 0.001 * total} <= set(listed)
    assert all(by_id[i] >= 0.0005 * total and abs(n - by_id[i]) <= 0.0001 * total for i, n in listed.items())


def test_distinct_targets_estimate(spark, data_root):
    folder = f"{data_root}/sf0.01"
    row = graph_reports.approx_distinct_targets(spark, folder).first()
    assert row["pages"] == duck(folder, GS.PAGE_COUNT_SQL)[0]["n"]
    exact = len(duck(folder, GS.IN_DEGREES_SQL))
    assert abs(row["distinct_targets"] - exact) <= 0.02 * exact


def test_totals_trace_and_comparison_match_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ideal = {r["id"]: r["rank"] for r in duck(folder, RS.PAGERANK_IDEAL_SQL)}
    taxed = {r["id"]: r["rank"] for r in duck(folder, RS.PAGERANK_TAXED_SQL)}
    totals = {r["mode"]: r for r in rankings.rank_totals(spark, folder).collect()}
    for mode, vec in (("ideal", ideal), ("taxed", taxed)):
        assert totals[mode]["n_rows"] == len(vec)
        assert totals[mode]["total_rank"] == pytest.approx(sum(vec.values()), rel=1e-9)
        assert totals[mode]["max_rank"] == pytest.approx(max(vec.values()), rel=1e-9)
        assert totals[mode]["min_rank"] == pytest.approx(min(vec.values()), rel=1e-9)
    trace = {(r["mode"], r["round"]): r for r in rankings.rank_rounds_trace(spark, folder).collect()}
    assert len(trace) == 52
    for mode in ("ideal", "taxed"):
        last = trace[(mode, 25)]
        assert (last["n_rows"], last["total_rank"]) == (totals[mode]["n_rows"], pytest.approx(totals[mode]["total_rank"]))
        assert last["dead_end_mass"] == pytest.approx(totals[mode]["dead_end_mass"], abs=1e-15)
    ideal_totals = [trace[("ideal", k)]["total_rank"] for k in range(26)]
    assert all(b <= a + 1e-15 for a, b in zip(ideal_totals, ideal_totals[1:]))
    taxed_pos = {r["id"]: r["position"] for r in duck(folder, RS.TAXED_RANKING_SQL)}
    ideal_pos = {r["id"]: r["position"] for r in duck(folder, RS.IDEAL_RANKING_SQL)}
    got = {r["id"]: r for r in rankings.ideal_vs_taxed(spark, folder).collect()}
    assert set(got) == set(taxed_pos)
    for i, r in got.items():
        assert r["taxed_position"] == taxed_pos[i]
        assert r["ideal_position"] == ideal_pos.get(i)
        assert r["position_change"] == (None if i not in ideal_pos else ideal_pos[i] - taxed_pos[i])


def test_rank_quantiles_follow_the_taxed_vector(spark, data_root):
    folder = f"{data_root}/sf0.001"
    values = sorted(r["rank"] for r in duck(folder, RS.PAGERANK_TAXED_SQL))
    rows = sorted(rankings.approx_rank_quantiles(spark, folder).collect(), key=lambda r: r["q"])
    assert [r["q"] for r in rows] == [0.01, 0.25, 0.5, 0.75, 0.99]
    for r in rows:
        near = [v for v in values if math.isclose(v, r["rank"], rel_tol=1e-9)]
        assert near and within_rank_tolerance(values, near[0], r["q"], 0.001)


def test_term_volume_entries_are_the_flat_index(spark, data_root):
    folder = f"{data_root}/odd"
    _, index = python_index(folder)
    want = Counter({(t, v): n for t, m in index.items() for v, n in m.items()})
    got = Counter({(r["term"], r["volume_id"]): r["occurrences"]
                   for r in volume_reports.term_volume_entries(spark, folder).collect()})
    assert got == want


def _convergence_sql(mode_sql):
    body = mode_sql
    steps = " UNION ALL ".join(
        f"SELECT {j} AS round, sum(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) AS l1, "
        f"max(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))) AS mx "
        f"FROM r{j} a FULL JOIN r{j - 1} b USING (id)" for j in range(1, 26))
    return body + steps


def test_convergence_matches_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {(r["mode"], r["round"]): (r["l1_change"], r["max_change"])
           for r in rankings.rank_convergence(spark, folder).collect()}
    assert len(got) == 50
    for mode, vec in (("ideal", RS.IDEAL_VECTOR), ("taxed", RS.TAXED_VECTOR)):
        for r in duck(folder, _convergence_sql(vec)):
            l1, mx = got[(mode, r["round"])]
            assert l1 == pytest.approx(r["l1"] or 0.0, rel=1e-9, abs=1e-15)
            assert mx == pytest.approx(r["mx"] or 0.0, rel=1e-9, abs=1e-15)


def test_crawl_rank_drift_joins_both_rankings(spark, data_root):
    from rankloom.plans import crawl_reports

    folder = f"{data_root}/sf0.001"
    drift = {r["id"]: r for r in crawl_reports.crawl_rank_drift(spark, folder).collect()}
    on_file = {r["id"]: r for r in rankings.taxed_ranking(spark, folder).collect()}
    on_crawl = {r["id"]: r for r in crawl_reports.crawl_graph_ranking(spark, folder).collect()}
    assert set(drift) == set(on_file) | set(on_crawl)
    for i, r in drift.items():
        f, c = on_file.get(i), on_crawl.get(i)
        assert r["file_position"] == (f["position"] if f else None)
        assert r["crawl_position"] == (c["position"] if c else None)
        assert r["title"] == (f or c)["title"]
        assert r["position_change"] == (c["position"] - f["position"] if f and c else None)


def test_term_growth_by_day_matches_python(spark, data_root):
    import gzip
    import re

    import pandas as pd

    folder = f"{data_root}/odd"
    files = pd.read_parquet(f"{folder}/volume_files.parquet")
    want = Counter()
    vols = Counter()
    for path, length, content, modified in zip(files["path"], files["length"], files["content"], files["modified"]):
        name = path.rsplit("/", 1)[-1]
        if length == 0 or name[:1] in "_." or not re.search(r"\.txt(\.gz)?$", name):
            continue
        raw = gzip.decompress(content) if name.endswith(".gz") else bytes(content)
        day = pd.Timestamp(modified).tz_convert("UTC").date() if pd.Timestamp(modified).tzinfo else pd.Timestamp(modified).date()
        counts = Counter(t for t in re.split("[ \n]+", raw.decode("utf-8", errors="replace")) if t)
        for term, n in counts.items():
            want[(term, day)] += n
            vols[(term, day)] += 1
    got = {(r["term"], r["day"]): (r["occurrences"], r["volumes"])
           for r in volume_reports.volume_term_growth(spark, folder).collect()}
    assert got == {k: (want[k], vols[k]) for k in want}
