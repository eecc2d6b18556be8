"""Jobs on the structure of the link graph, its history and its words, against plain Python on the same rows."""

import gzip
import math
import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from rankloom.operators import pagerank as P
from rankloom.operators.ordering import with_positions_within
from rankloom.plans import crawl_reports, rankings, volume_reports
from rankloom.sources import tables as T
from test_crawls_and_rankings import python_accepted

WORD = re.compile("[A-Za-z0-9\u0080-\U0010ffff]+")


def reach(start, edges):
    found, todo = set(start), list(start)
    while todo:
        for v in edges[todo.pop()]:
            if v not in found:
                found.add(v)
                todo.append(v)
    return found


def python_bow_tie(links):
    pages = set(links) | {v for vs in links.values() for v in vs}
    after, before, both = (defaultdict(set) for _ in range(3))
    for u, vs in links.items():
        for v in vs:
            after[u].add(v), before[v].add(u), both[u].add(v), both[v].add(u)
    core, left = set(), set(pages)
    while left:
        u = min(left)
        component = reach([u], after) & reach([u], before)
        left -= component
        if len(component) > len(core):
            core = component
    down, up, joined = reach(core, after), reach(core, before), reach(core, both)
    return {p: "core" if p in core else "in" if p in up else "out" if p in down else "tendril" if p in joined else "island"
            for p in pages}


def random_links(seed, n, links_per_page):
    rng = random.Random(seed)
    return {i: [rng.randrange(n + 5) for _ in range(rng.choice(links_per_page))] for i in range(n)}


def links_table(spark, links):
    return spark.createDataFrame(list(links.items()), "id long, outlinks array<long>")


GRAPHS = {
    "nothing": {},
    "one dead end": {3: []},
    "self-links only": {3: [3, 3], 9: [9]},
    "two cores of one size": {5: [6], 6: [5], 1: [9], 9: [1, 1], 7: [5], 2: [30]},
    "long ring with tails": {**{i: [(i + 1) % 9] for i in range(9)}, 20: [0], 21: [20, 40], 8: [0, 30], 30: [31], 50: [51]},
    "sparse": random_links(1, 60, [0, 0, 1, 1, 2]),
    "sparser": random_links(2, 80, [0, 1, 1]),
}


def python_hubs(links, rounds):
    pages = set(links) | {v for vs in links.values() for v in vs}
    hub = dict.fromkeys(pages, 1.0)
    for _ in range(rounds):
        authority = dict.fromkeys(pages, 0.0)
        for u, vs in links.items():
            for v in vs:
                authority[v] += hub[u]
        top = max(authority.values(), default=0) or 1
        authority = {p: a / top for p, a in authority.items()}
        hub = {p: sum(authority[v] for v in links.get(p, [])) for p in pages}
        top = max(hub.values(), default=0) or 1
        hub = {p: h / top for p, h in hub.items()}
    return {p: (hub[p] if hub[p] >= 1e-12 else 0, authority[p] if authority[p] >= 1e-12 else 0) for p in pages}


def python_ranks(links, start, rounds=25, b=0.85):
    """Ranks of readers that restart with the weights ``start``."""
    r = dict(start)
    for _ in range(rounds):
        s, dead = defaultdict(float), 0.0
        for u, vs in links.items():
            dead += 0 if vs else r.get(u, 0.0)
            for v in vs:
                s[v] += r.get(u, 0.0) / len(vs)
        r = {p: b * s[p] + (1 - b + b * dead) * start.get(p, 0.0) for p in set(s) | set(start)}
    return r


def best_first(ranks):
    return sorted(ranks, key=lambda p: (-float(f"{ranks[p]:.11e}"), p))


def instant(t):
    return None if t is None else pd.Timestamp(t).tz_localize("UTC") if pd.Timestamp(t).tzinfo is None else pd.Timestamp(t)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_link_history(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    last = {}
    for page, at, crawl, status, links in sorted(python_accepted(folder), key=lambda r: r[:3]):
        last[page, at] = links if status == 200 else None
    want = []
    for (page, at), links in last.items():
        if want and want[-1][0] == page and want[-1][3] == links:
            want[-1][4] += 1
            continue
        if want and want[-1][0] == page:
            want[-1][2] = at
        want.append([page, at, None, links, 1])
    got = [[r["page_id"], instant(r["valid_from"]), instant(r["valid_to"]), r["outlinks"], r["fetches"]]
           for r in crawl_reports.page_link_history(spark, folder).collect()]
    assert sorted(got, key=lambda r: r[:2]) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_broken_links_and_crawl_frontier(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    state = {}
    for page, at, crawl, status, links in sorted(python_accepted(folder), key=lambda r: r[:3]):
        state[page] = (status, at, links)
    live = {p: s[2] for p, s in state.items() if s[0] == 200}
    broken = {(p, q): (n, state[q][0], state[q][1]) for p, vs in live.items() for q, n in Counter(vs).items()
              if state.get(q, (200,))[0] != 200}
    got = crawl_reports.broken_links(spark, folder).collect()
    assert {(r["page_id"], r["target_id"]): (r["occurrences"], r["status"], instant(r["gone_seen_at"])) for r in got} == broken
    assert len(got) == len(broken)

    feed = pd.read_parquet(f"{folder}/page_crawls.parquet").drop_duplicates("crawl_id")
    tried, linked = Counter(feed["page_id"]), Counter(q for vs in live.values() for q in vs)
    rows = {r["id"]: r for r in crawl_reports.crawl_frontier(spark, folder).collect()}
    assert {p: (r["in_links"], r["attempts"]) for p, r in rows.items()} == {q: (n, tried[q]) for q, n in linked.items() if q not in state}
    ranks = {r["id"]: r["rank"] for r in P.pagerank_taxed(crawl_reports.crawl_links(spark, folder)).collect()}
    assert {p: r["rank"] for p, r in rows.items()} == pytest.approx({p: ranks[p] for p in rows}, rel=1e-9)
    assert [rows[p]["position"] for p in best_first({p: ranks[p] for p in rows})] == list(range(1, len(rows) + 1))


def test_title_search_index(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = defaultdict(list)
    for r in sorted(rankings.taxed_ranking(spark, folder).collect(), key=lambda r: r["position"]):
        for word in {w.lower() for w in WORD.findall(r["title"])}:
            want[word].append((len(want[word]) + 1, r["id"], r["title"]))
    got = defaultdict(list)
    for r in rankings.title_search_index(spark, folder).collect():
        got[r["word"]].append((r["position"], r["id"], r["title"]))
    assert {w: sorted(v) for w, v in got.items()} == want


def test_positions_within_a_hot_key(spark):
    df = spark.range(0, 5000).selectExpr("CASE WHEN id % 3 = 0 THEN null ELSE id % 50 END AS k", "id")
    got = defaultdict(list)
    for r in with_positions_within(df, ["k"], ["id"]).collect():
        got[r["k"]].append((r["position"], r["id"]))
    assert sum(map(len, got.values())) == 5000
    for rows in got.values():
        assert [i for i, _ in sorted(rows)] == list(range(1, len(rows) + 1)) and sorted(rows) == sorted(rows, key=lambda r: r[1])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_volume_keywords(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    skipped = {r["path"] for r in volume_reports.volume_files_skipped(spark, folder).collect()}
    counts = {}
    for r in pd.read_parquet(f"{folder}/volume_files.parquet").itertuples():
        if r.path not in skipped:
            raw = gzip.decompress(r.content) if r.path.endswith(".gz") else r.content
            counts[r.path] = Counter(w.lower() for w in WORD.findall(raw.decode()))
    volumes = Counter(w for c in counts.values() for w in c)
    want = {}
    for path, c in counts.items():
        scores = {w: n / c.total() * math.log(len(counts) / volumes[w]) for w, n in c.items() if volumes[w] < len(counts)}
        for i, w in enumerate(best_first(scores)[:10], 1):
            want[path, i] = (w, c[w], pytest.approx(scores[w], rel=1e-9))
    got = {(r["path"], r["position"]): (r["word"], r["occurrences"], r["score"])
           for r in volume_reports.volume_keywords(spark, folder).collect()}
    assert got == want
