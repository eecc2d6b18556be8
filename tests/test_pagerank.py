"""Golden graphs: exact values after 1 and 25 rounds, in both modes, with whole and with split lists."""

from fractions import Fraction as Fr

import pytest

from rankloom.operators import graph as G
from rankloom.operators import pagerank as P

GRAPHS = {
    "connected": "1: 2 3 4; 2: 1 4; 3: 1; 4: 2 3",
    "dead_end": "1: 2 3 4; 2: 1 4; 3:; 4: 2 3",
    "trap": "1: 2 3 4; 2: 1 4; 3: 3; 4: 2 3",
    "periodic": "1: 2; 2: 3; 3: 2",
    "chain": "1: 2; 2: 3; 3:",
    "undeclared": "1: 2 3; 2: 1",
    "multi": "1: 2 2 3; 2: 1 2; 3: 1",
    "all_dead": "1:; 2:",
}

AFTER_1 = {
    ("connected", "ideal"): {1: Fr(3, 8), 2: Fr(5, 24), 3: Fr(5, 24), 4: Fr(5, 24)},
    ("connected", "taxed"): {1: Fr(57, 160), 2: Fr(103, 480), 3: Fr(103, 480), 4: Fr(103, 480)},
    ("dead_end", "ideal"): {1: Fr(1, 8), 2: Fr(5, 24), 3: Fr(5, 24), 4: Fr(5, 24)},
    ("dead_end", "taxed"): {1: Fr(63, 320), 2: Fr(257, 960), 3: Fr(257, 960), 4: Fr(257, 960)},
    ("trap", "ideal"): {1: Fr(1, 8), 2: Fr(5, 24), 3: Fr(11, 24), 4: Fr(5, 24)},
    ("trap", "taxed"): {1: Fr(23, 160), 2: Fr(103, 480), 3: Fr(41, 96), 4: Fr(103, 480)},
    ("periodic", "ideal"): {2: Fr(2, 3), 3: Fr(1, 3)},
    ("periodic", "taxed"): {1: Fr(1, 20), 2: Fr(37, 60), 3: Fr(1, 3)},
    ("chain", "ideal"): {2: Fr(1, 3), 3: Fr(1, 3)},
    ("chain", "taxed"): {1: Fr(13, 90), 2: Fr(77, 180), 3: Fr(77, 180)},
    ("undeclared", "ideal"): {1: Fr(1, 2), 2: Fr(1, 4), 3: Fr(1, 4)},
    ("undeclared", "taxed"): {1: Fr(1, 2), 2: Fr(23, 80), 3: Fr(23, 80)},
    ("multi", "ideal"): {1: Fr(1, 2), 2: Fr(7, 18), 3: Fr(1, 9)},
    ("multi", "taxed"): {1: Fr(19, 40), 2: Fr(137, 360), 3: Fr(13, 90)},
    ("all_dead", "ideal"): {},
    ("all_dead", "taxed"): {1: Fr(1, 2), 2: Fr(1, 2)},
}

AFTER_25 = {
    ("connected", "ideal"): {1: 0.333333335817, 2: 0.222222221394, 3: 0.222222221394, 4: 0.222222221394},
    ("connected", "taxed"): {1: 0.324561403547, 2: 0.225146198818, 3: 0.225146198818, 4: 0.225146198818},
    ("dead_end", "ideal"): {1: 6.9712766947e-05, 2: 0.000101601276305, 3: 0.000101601276305, 4: 0.000101601276305},
    ("dead_end", "taxed"): {1: 0.20618556701, 2: 0.264604810997, 3: 0.264604810997, 4: 0.264604810997},
    ("trap", "ideal"): {1: 6.9712766947e-05, 2: 0.000101601276305, 3: 0.99972708468, 4: 0.000101601276305},
    ("trap", "taxed"): {1: 0.082493851965, 2: 0.105867236482, 3: 0.705771675071, 4: 0.105867236482},
    ("periodic", "ideal"): {2: 0.666666666667, 3: 0.333333333333},
    ("periodic", "taxed"): {1: 0.05, 2: 0.489120385293, 3: 0.460879614707},
    ("chain", "ideal"): {},
    ("chain", "taxed"): {1: 0.184416780951, 2: 0.341171042878, 3: 0.474412176171},
    ("undeclared", "ideal"): {1: 0.0001220703125, 2: 6.103515625e-05, 3: 6.103515625e-05},
    ("undeclared", "taxed"): {1: 0.217222531852, 2: 0.167319576037, 3: 0.167319576037},
    ("multi", "ideal"): {1: 0.375051479431, 2: 0.499972068656, 3: 0.124976451913},
    ("multi", "taxed"): {1: 0.380390455197, 2: 0.461832844238, 3: 0.157776700565},
    ("all_dead", "ideal"): {},
    ("all_dead", "taxed"): {1: 0.5, 2: 0.5},
}


def links_of(spark, text):
    lines = [(i + 1, s) for i, s in enumerate(text.split(";"))]
    return G.parse_links(spark.createDataFrame(lines, "line_no BIGINT, line STRING"))


def run(spark, text, mode, rounds, **kw):
    links = links_of(spark, text)
    fn = P.pagerank_ideal if mode == "ideal" else P.pagerank_taxed
    return {r["id"]: r["rank"] for r in fn(links, rounds, **kw).collect()}


@pytest.mark.parametrize("graph,mode", sorted(AFTER_1))
def test_one_round(spark, graph, mode):
    got = run(spark, GRAPHS[graph], mode, 1)
    want = AFTER_1[(graph, mode)]
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(float(v), abs=1e-15)


SPLIT = [k for k in sorted(AFTER_25) if k[0] in ("dead_end", "undeclared", "multi", "chain")]
CASES_25 = [(g, m, 100) for g, m in sorted(AFTER_25)] + [(g, m, 1) for g, m in SPLIT]


@pytest.mark.parametrize("graph,mode,hub_degree", CASES_25)
def test_twenty_five_rounds(spark, graph, mode, hub_degree):
    got = run(spark, GRAPHS[graph], mode, 25, hub_degree=hub_degree)
    want = AFTER_25[(graph, mode)]
    assert set(got) == set(want), "an id that is not listed must have no row"
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-11)


def test_zero_rounds_is_start_vector(spark):
    assert run(spark, GRAPHS["chain"], "ideal", 0) == {1: 1 / 3, 2: 1 / 3, 3: 1 / 3}


def test_negative_rounds_and_bad_damping_are_rejected(spark):
    links = links_of(spark, GRAPHS["connected"])
    with pytest.raises(ValueError):
        P.pagerank_ideal(links, -1)
    with pytest.raises(ValueError):
        P.pagerank_taxed(links, 3, damping=1.5)


def test_empty_graph_has_no_rows(spark):
    links = G.parse_links(spark.createDataFrame([], "line_no BIGINT, line STRING"))
    assert P.pagerank_taxed(links, 5).count() == 0
    assert P.pagerank_ideal(links, 5).count() == 0


def test_duplicate_declaration_fails_naming_the_id(spark):
    links = links_of(spark, "1: 2; 2: 1; 1: 2")
    with pytest.raises(Exception, match="declared on more than one line: 1"):
        P.pagerank_taxed(links, 2)


def test_link_to_minus_one_is_an_ordinary_id(spark):
    got = run(spark, "1: -1; 2: 1", "ideal", 1)
    assert got == {-1: 0.5, 1: 0.5}


def test_modes_in_one_loop_equal_separate_runs(spark):
    links = links_of(spark, GRAPHS["undeclared"] + "; 3: 1 1 2; 4:")
    vector = P.run_modes(links, [P.IDEAL, P.TAXED, P.Mode("t5", 0.5)], 7).collect()
    ideal = run(spark, GRAPHS["undeclared"] + "; 3: 1 1 2; 4:", "ideal", 7)
    taxed5 = {r["id"]: r["rank"] for r in P.pagerank_taxed(links, 7, damping=0.5).collect()}
    assert {r["id"]: r["ideal"] for r in vector if r["ideal"] is not None} == pytest.approx(ideal, abs=1e-15)
    assert {r["id"]: r["t5"] for r in vector} == pytest.approx(taxed5, abs=1e-15)


def test_taxed_ranks_sum_to_one_and_stay_above_teleport(spark):
    import random

    rnd = random.Random(7)
    n = 30
    lines = []
    for i in range(1, n + 1):
        targets = [rnd.randint(1, n) for _ in range(rnd.randint(0, 5))]
        lines.append(f"{i}: " + " ".join(map(str, targets)))
    got = run(spark, ";".join(lines), "taxed", 6)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
    assert min(got.values()) >= (1 - 0.85) / n - 1e-15
    ideal_totals = []
    P.run_modes(links_of(spark, ";".join(lines)), [P.IDEAL], 6,
                on_round=lambda s: ideal_totals.append(s.total["ideal"]))
    assert all(b <= a + 1e-15 for a, b in zip(ideal_totals, ideal_totals[1:]))


def test_plan_size_does_not_grow_with_rounds(spark):
    links = links_of(spark, GRAPHS["connected"])
    short = P.pagerank_taxed(links, 2)
    long = P.pagerank_taxed(links, 12)
    size = lambda df: len(df._jdf.queryExecution().optimizedPlan().toString())
    assert size(long) <= size(short) + 200
    assert "PythonUDF" not in long._jdf.queryExecution().executedPlan().toString()


def test_caller_supplied_n_sets_start_and_teleport(spark):
    links = links_of(spark, GRAPHS["all_dead"])
    got = {r["id"]: r["rank"] for r in P.pagerank_taxed(links, 1, n=4).collect()}
    # start 1/4 each, dead-end mass 1/2: (1-b)/4 + b * (1/2) / 4
    assert got == pytest.approx({1: 0.15 / 4 + 0.85 * 0.125, 2: 0.15 / 4 + 0.85 * 0.125}, abs=1e-15)


def test_convergence_compares_all_rounds_without_a_join(spark):
    """On a chain, one page after the other drops out of the ideal ranks."""
    moved = P.convergence(links_of(spark, GRAPHS["chain"]), 5, modes=(P.IDEAL,))
    assert {r["round"]: (r["l1_change"], r["max_change"]) for r in moved.collect()} == {
        k: pytest.approx((1 / 3, 1 / 3)) for k in (1, 2, 3)}
    assert "Join" not in moved._jdf.queryExecution().executedPlan().toString()


def test_tables_of_a_run_are_dropped(spark):
    run(spark, GRAPHS["chain"], "taxed", 1)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("rankloom_edges_")]


def test_edges_lie_in_few_buckets_with_many_shuffle_partitions(spark):
    key, before = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(key, "60")
    try:
        graph = P.prepare_graph(links_of(spark, GRAPHS["connected"]))
        try:
            start = P.start_vector(graph, [P.TAXED])
            ranks = P.rank_round(graph, start, [P.TAXED], P.round_stats(start, [P.TAXED], 0))
            assert {r["id"]: r["taxed"] for r in ranks.collect()} == pytest.approx(
                {k: float(v) for k, v in AFTER_1["connected", "taxed"].items()})
            about = spark.sql(f"DESCRIBE EXTENDED {graph.tables[0]}").where("col_name = 'Num Buckets'").first()
            assert int(about["data_type"]) == spark.sparkContext.defaultParallelism < 60
        finally:
            graph.release()
    finally:
        spark.conf.set(key, before)


def test_rounds_are_stored_by_column(spark):
    files = P.run_modes(links_of(spark, GRAPHS["connected"]), [P.TAXED], 2).inputFiles()
    assert files and all(f.endswith(".parquet") for f in files)


@pytest.mark.parametrize("graph", ["dead_end", "undeclared"])
def test_modes_of_one_loop_share_the_column_that_moves(spark, graph, monkeypatch):
    moved, one_round = [], P.rank_round
    monkeypatch.setattr(P, "rank_round", lambda g, ranks, modes, stats: moved.append(len(modes)) or one_round(g, ranks, modes, stats))
    told = []
    vector = P.run_modes(links_of(spark, GRAPHS[graph]), [P.IDEAL, P.TAXED, P.Mode("half", 0.5)], 25, on_round=told.append).collect()
    assert moved == [1] * 25
    for mode in ("ideal", "taxed"):
        got = {r["id"]: r[mode] for r in vector if r[mode] is not None}
        assert got == pytest.approx(AFTER_25[graph, mode], abs=1e-11)
        assert told[-1].rows[mode] == len(got)
        assert told[-1].total[mode] == pytest.approx(sum(got.values()), abs=1e-14)
        assert told[-1].dead_end_mass[mode] == pytest.approx(sum(r[mode] or 0 for r in vector if r["dead"]), abs=1e-14)


def test_trace_of_both_modes_moves_one_column(spark, monkeypatch):
    moved, one_round = [], P.rank_round
    monkeypatch.setattr(P, "rank_round", lambda g, ranks, modes, stats: moved.append(len(modes)) or one_round(g, ranks, modes, stats))
    trace = P.rounds_trace(links_of(spark, GRAPHS["undeclared"]), 1)
    assert moved == [1]
    assert [s.rows for s in trace] == [{"ideal": 2, "taxed": 2}, {"ideal": 3, "taxed": 3}]
    assert trace[1].total == pytest.approx({m: float(sum(AFTER_1["undeclared", m].values())) for m in ("ideal", "taxed")})


def test_links_of_a_block_are_one_row_in_a_bucket_of_its_own(spark):
    text = ";".join(f"{i}: " + " ".join(str(i * k % 101) for k in range(1, i % 7 + 1)) for i in range(1, 101))
    graph = P.prepare_graph(links_of(spark, text), hub_degree=4)
    try:
        rows = graph.edges.select("src", "salt").collect()
        assert len(rows) == len(set(rows)) <= 2 * graph.blocks
        assert len(graph.edges.where("salt = 0").inputFiles()) >= graph.blocks
        # Ranks of some pages only, as in late ideal rounds.
        start = P.start_vector(graph, [P.IDEAL]).where("id % 3 = 0")
        got = {r["id"]: r["ideal"] for r in P.rank_round(graph, start, [P.IDEAL], P.round_stats(start, [P.IDEAL], 0)).collect()}
    finally:
        graph.release()
    want = {}
    for i in range(3, 101, 3):
        for k in range(1, i % 7 + 1):
            want[i * k % 101] = want.get(i * k % 101, 0.0) + 0.01 / (i % 7)
    assert got == pytest.approx(want, abs=1e-15)
