"""Crawl jobs and ranking jobs without SQL, against brute-force Python on the same rows."""

import re
from collections import Counter
from datetime import datetime

import pandas as pd
import pytest

from rankloom.operators import crawls as C
from rankloom.operators import pagerank as P
from rankloom.operators.ordering import with_positions
from rankloom.plans import crawl_reports, rankings
from rankloom.sources import tables as T

INT = re.compile(r"[+-]?[0-9]+")


def python_accepted(folder):
    feed = pd.read_parquet(f"{folder}/page_crawls.parquet").drop_duplicates("crawl_id")
    rows = []
    for r in feed.itertuples():
        if pd.isna(r.crawled_at) or r.status not in (200, 404, 410):
            continue
        toks = (r.outlinks or "").split() if isinstance(r.outlinks, str) else []
        if r.status == 200 and not all(INT.fullmatch(t) and -2**63 <= int(t) < 2**63 for t in toks):
            continue
        rows.append((r.page_id, r.crawled_at, r.crawl_id, r.status, [int(t) for t in toks]))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_link_churn_matches_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    fetches = sorted(r for r in python_accepted(folder) if r[3] == 200)
    want, prev = {}, {}
    for page, at, cid, _, links in fetches:
        n, ch, last = want.get(page, (0, 0, None))
        changed = page in prev and Counter(prev[page]) != Counter(links)
        want[page] = (n + 1, ch + changed, at if changed else last)
        prev[page] = links
    got = {r["page_id"]: (r["fetches"], r["changes"], r["last_change_at"])
           for r in crawl_reports.crawl_link_churn(spark, folder).collect()}
    norm = lambda t: None if t is None else pd.Timestamp(t).tz_localize(None) if pd.Timestamp(t).tzinfo is None \
        else pd.Timestamp(t).tz_convert("UTC").tz_localize(None)
    assert {k: (a, b, norm(c)) for k, (a, b, c) in got.items()} == {k: (a, b, norm(c)) for k, (a, b, c) in want.items()}


def test_link_changes_matches_python(spark, data_root):
    folder = f"{data_root}/sf0.01"
    file_links = {r["id"]: r["outlinks"] for r in T.links(spark, folder).collect()}
    crawl = {r["id"]: r["outlinks"] for r in crawl_reports.crawl_links(spark, folder).collect()}
    want = {}
    for pid in set(file_links) | set(crawl):
        f, c = Counter(file_links.get(pid, [])), Counter(crawl.get(pid, []))
        added, removed = sum((c - f).values()), sum((f - c).values())
        state = "added" if pid not in file_links else "removed" if pid not in crawl else "changed"
        if state != "changed" or added or removed:
            want[pid] = (state, added, removed)
    got = {r["id"]: (r["state"], r["links_added"], r["links_removed"])
           for r in crawl_reports.crawl_link_changes(spark, folder).collect()}
    assert got == want


def test_late_fetch_replaces_state_only_if_it_wins(spark):
    schema = "crawl_id BIGINT, page_id BIGINT, crawled_at TIMESTAMP, status INT, outlinks STRING"
    first = spark.createDataFrame([(1, 7, datetime(2026, 6, 2), 200, "1 2"),
                                   (2, 8, datetime(2026, 6, 2), 404, None)], schema)
    late = spark.createDataFrame([(3, 7, datetime(2026, 6, 1), 200, "9"),
                                  (4, 8, datetime(2026, 6, 1), 200, "5"),
                                  (5, 9, None, 200, "1"), (6, 9, datetime(2026, 6, 3), 200, "1 x")], schema)
    state = C.merge_state(C.merge_state(None, first), late)
    live = {r["page_id"]: r["outlinks"] for r in C.live_links(state).collect()}
    assert live == {7: [1, 2]}
    reasons = {r["crawl_id"]: r["reason"] for r in C.quarantine(late).collect()}
    assert reasons == {5: "null_crawled_at", 6: "bad_outlinks"}


def test_positions_are_consecutive_over_a_hot_key(spark):
    df = spark.range(0, 5000).selectExpr("CASE WHEN id % 3 = 0 THEN 1 ELSE id END AS k", "id")
    rows = with_positions(df, ["k", "id"]).collect()
    assert sorted(r["position"] for r in rows) == list(range(1, 5001))
    ordered = sorted(rows, key=lambda r: r["position"])
    assert [(r["k"], r["id"]) for r in ordered] == sorted((r["k"], r["id"]) for r in rows)


def test_resumed_ranking_equals_uninterrupted(spark, data_root, tmp_dir):
    folder = f"{data_root}/sf0.001"
    links, titles = T.links(spark, folder), T.titles(spark, folder)
    state = f"{tmp_dir}/state"
    with pytest.raises(rankings.Stopped):
        rankings.resumable_taxed_ranking(spark, links, titles, state, max_rounds=7)
    with pytest.raises(rankings.Stopped):
        rankings.resumable_taxed_ranking(spark, links, titles, state, max_rounds=9)
    resumed = rankings.resumable_taxed_ranking(spark, links, titles, state)
    rounds = sorted(r["round"] for r in spark.read.parquet(f"{state}/progress").collect() if r["kind"] == "round")
    assert rounds == list(range(0, 26))
    full = {r["id"]: (r["position"], r["rank"]) for r in rankings.taxed_ranking(spark, folder).collect()}
    got = {r["id"]: (r["position"], r["rank"]) for r in resumed.collect()}
    assert set(got) == set(full)
    assert all(got[k][0] == full[k][0] and got[k][1] == pytest.approx(full[k][1], rel=1e-12) for k in full)
    again = rankings.resumable_taxed_ranking(spark, links, titles, state)
    assert again.count() == len(full)


def test_damping_sweep_contains_the_taxed_vector(spark, data_root):
    folder = f"{data_root}/sf0.001"
    sweep = rankings.taxed_damping_sweep(spark, folder).where("damping = 0.85").collect()
    taxed = {r["id"]: r["rank"] for r in P.pagerank_taxed(T.links(spark, folder)).collect()}
    assert {r["id"]: r["rank"] for r in sweep} == pytest.approx(taxed, rel=1e-12)


def test_fetch_latency_matches_pandas(spark, data_root):
    folder = f"{data_root}/odd"
    feed = pd.read_parquet(f"{folder}/page_crawls.parquet").drop_duplicates("crawl_id")
    groups = {}
    for fetcher, crawled, received in zip(feed["fetcher"], feed["crawled_at"], feed["received_at"]):
        if pd.isna(crawled):
            continue
        key = (None if pd.isna(fetcher) else fetcher, crawled.tz_convert("UTC").floor("h").tz_localize(None))
        groups.setdefault(key, []).append((received - crawled).total_seconds())
    got = {(r["fetcher"], pd.Timestamp(r["window_start"])): r
           for r in crawl_reports.crawl_fetch_latency(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, delays in groups.items():
        r = got[key]
        assert r["fetches"] == len(delays)
        assert r["max_delay_s"] == pytest.approx(max(delays))
        assert r["late_fetches"] == sum(d > 6 * 3600 for d in delays)
        assert min(delays) - 1e-6 <= r["p50_delay_s"] <= max(delays) + 1e-6
        assert min(delays) - 1e-6 <= r["p99_delay_s"] <= max(delays) + 1e-6
