"""Links parsing, line numbering across files and splits, ranking text round trips, whole files."""

import gzip
import os

import pytest

from rankloom.operators import graph as G
from rankloom.sources import text as X


def parse_one(spark, line):
    df = spark.createDataFrame([(1, line)], "line_no BIGINT, line STRING")
    return [(r["id"], r["outlinks"]) for r in G.parse_links(df).collect()]


@pytest.mark.parametrize("line,expected", [
    ("1: 2 3", (1, [2, 3])),
    (" 2 :\t3   4\t", (2, [3, 4])),
    ("3:", (3, [])),
    ("4", (4, [])),
    ("5:   ", (5, [])),
    ("8::2", (8, [])),
    ("6: 1 1 6", (6, [1, 1, 6])),
    ("7: 1:2", (7, [1])),
    ("+9: 007", (9, [7])),
    ("2147483648: 1", (2147483648, [1])),
    ("-3: -4", (-3, [-4])),
])
def test_lenient_lines_parse(spark, line, expected):
    assert parse_one(spark, line) == [expected]


@pytest.mark.parametrize("line", ["", ":", "x: 1", "1: 2,3", "1 2 3", "1: 2.5", "1: 99999999999999999999",
                                  "1: ٣٤"])
def test_bad_lines_fail_quoting_the_line(spark, line):
    with pytest.raises(Exception, match="bad link line"):
        parse_one(spark, line)


def test_page_count_still_checks_lines(spark):
    df = spark.createDataFrame([(1, "1: 2"), (2, "oops")], "line_no BIGINT, line STRING")
    with pytest.raises(Exception, match="bad link line: oops"):
        G.page_count(G.parse_links(df)).collect()


def test_first_bad_line_in_file_order(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "a.txt"), "w") as fh:
        fh.write("1: 2\n2: 3\n")
    with open(os.path.join(tmp_dir, "b.txt"), "w") as fh:
        fh.write("3: x\n4: y\n")
    assert X.first_bad_link_line(spark, tmp_dir) == "3: x"
    with pytest.raises(X.BadLinkLine, match="3: x"):
        X.read_adjacency(spark, tmp_dir, check_first=True)


def test_titles_keep_blank_and_repeated_lines(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "t.txt"), "w") as fh:
        fh.write("Alpha\n\nAlpha\n Beta \n")
    got = sorted((r["id"], r["title"]) for r in X.read_titles(spark, tmp_dir).collect())
    assert got == [(1, "Alpha"), (2, ""), (3, "Alpha"), (4, " Beta ")]


def test_line_numbers_across_many_splits(spark, tmp_dir):
    total_a, total_b = 30_000, 170_000

    def line(k):
        return "" if k % 1000 == 0 else f"t{k}"

    with open(os.path.join(tmp_dir, "a"), "w") as fh:
        fh.write("".join(line(k) + "\n" for k in range(1, total_a + 1)))
    with open(os.path.join(tmp_dir, "b"), "w") as fh:
        fh.write("".join(line(k) + "\n" for k in range(total_a + 1, total_a + total_b + 1)))
    keys = {"spark.sql.files.maxPartitionBytes": "100000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        titles = X.read_titles(spark, tmp_dir)
        rows = titles.collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == total_a + total_b
    wrong = [r for r in rows if r["title"] != ("" if r["id"] % 1000 == 0 else f"t{r['id']}")]
    assert not wrong


def test_ranking_text_round_trip(spark, tmp_dir):
    ranking = spark.createDataFrame(
        [(1, 10, "a\tb", 0.001), (2, 11, "c", 0.000999), (3, 12, "", 0.0001), (4, 13, "d", 1.0)],
        "position BIGINT, id BIGINT, title STRING, rank DOUBLE")
    out = os.path.join(tmp_dir, "ranking")
    X.write_ranking(ranking, out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        assert fh.read() == "a\tb\t0.001\nc\t9.99E-4\n\t1.0E-4\nd\t1.0\n"
    back = [(r["position"], r["title"], r["rank"]) for r in X.read_ranking(spark, out).orderBy("position").collect()]
    assert back == [(1, "a\tb", 0.001), (2, "c", 0.000999), (3, "", 0.0001), (4, "d", 1.0)]
    with pytest.raises(Exception):
        X.write_ranking(ranking, out)


def test_whole_files_skip_empty_and_hidden(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "a.txt"), "w") as fh:
        fh.write("x\ny\n")
    with open(os.path.join(tmp_dir, "b.bin"), "wb") as fh:
        fh.write(b"\x00\xff")
    with open(os.path.join(tmp_dir, "c.gz"), "wb") as fh:
        fh.write(gzip.compress(b"hello", mtime=0))
    for name in ("empty.txt", "_h", ".h"):
        with open(os.path.join(tmp_dir, name), "wb") as fh:
            fh.write(b"" if name == "empty.txt" else b"z")
    rows = {os.path.basename(r["path"]): (r["length"], bytes(r["content"]))
            for r in X.read_whole_files(spark, tmp_dir).collect()}
    assert set(rows) == {"a.txt", "b.bin", "c.gz"}
    assert rows["c.gz"][1] == gzip.compress(b"hello", mtime=0)
    assert rows["b.bin"] == (2, b"\x00\xff")


def test_ranking_in_ordered_part_files(spark, tmp_dir):
    ranking = spark.range(1, 2001).selectExpr("id AS position", "id", "concat('t', id) AS title",
                                               "1.0 / id AS rank").repartition(7)
    out = os.path.join(tmp_dir, "parts")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        X.write_ranking(ranking, out, single_file=False)
    finally:
        spark.conf.set(key, before)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) > 1
    back = X.read_ranking(spark, out).orderBy("position").collect()
    assert [(r["position"], r["title"]) for r in back] == [(i, f"t{i}") for i in range(1, 2001)]


def test_files_are_taken_in_the_order_of_their_real_names(spark, tmp_dir):
    for name, title in (("a!b", "third"), ("a b", "first"), ("a b+c", "second")):
        with open(f"{tmp_dir}/{name}", "w") as file:
            file.write(title + "\n")
    rows = X.read_titles(spark, tmp_dir).orderBy("id").collect()
    assert [r["title"] for r in rows] == ["first", "second", "third"]


def test_ranking_titles_with_odd_line_breaks_read_back(spark, tmp_dir):
    titles = ["a\rb", "c\u0085d", "e\u2028f", "tab\tinside", ""]
    ranking = spark.createDataFrame([(i + 1, t, 1.0 / (i + 1)) for i, t in enumerate(titles)],
                                    "position BIGINT, title STRING, rank DOUBLE")
    X.write_ranking(ranking.orderBy("rank"), f"{tmp_dir}/out")
    assert [r["title"] for r in X.read_ranking(spark, f"{tmp_dir}/out").orderBy("position").collect()] == titles
