"""The two-file ranking job: outputs, refusal to overwrite, and what survives a failed half."""

import os

import pytest

from rankloom.plans.rank_report import main, rank_report
from rankloom.sources.text import BadLinkLine


def write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


@pytest.fixture
def inputs(tmp_dir):
    links = os.path.join(tmp_dir, "links.txt")
    titles = os.path.join(tmp_dir, "titles.txt")
    write(links, "1: 2 3 4\n2: 1 4\n3:\n4: 2 3\n5: 9\n")
    write(titles, "Alpha\nBeta\tTab\n\nAlpha\n")
    return tmp_dir, links, titles


def read_part(folder):
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0])) as fh:
        return fh.read().splitlines()


def test_both_rankings_are_written_best_first(spark, inputs):
    base, links, titles = inputs
    result = rank_report(spark, links, titles, f"{base}/ideal", f"{base}/taxed", iterations=3)
    rows = {(r["mode"], r["id"]): r for r in result.collect()}
    taxed = read_part(f"{base}/taxed")
    assert len(taxed) == 4
    by_position = sorted((r for r in rows.values() if r["mode"] == "taxed"), key=lambda r: r["position"])
    assert [line.rsplit("\t", 1)[0] for line in taxed] == [r["title"] for r in by_position]
    assert [float(line.rsplit("\t", 1)[1]) for line in taxed] == [r["rank"] for r in by_position]
    assert {k[1] for k in rows if k[0] == "ideal"} <= {1, 2, 3, 4}


def test_existing_taxed_folder_fails_but_keeps_ideal(spark, inputs):
    base, links, titles = inputs
    os.makedirs(f"{base}/taxed")
    with pytest.raises(Exception):
        rank_report(spark, links, titles, f"{base}/ideal", f"{base}/taxed", iterations=2)
    assert read_part(f"{base}/ideal")


def test_bad_line_is_quoted_before_anything_is_written(spark, inputs):
    base, links, titles = inputs
    write(links, "1: 2\n2: 1 x7\n3: y\n")
    with pytest.raises(BadLinkLine, match="2: 1 x7"):
        rank_report(spark, links, titles, f"{base}/ideal", f"{base}/taxed")
    assert not os.path.exists(f"{base}/ideal")


def test_too_few_paths_print_usage(capsys):
    assert main(["links", "titles", "ideal"]) == 1
    assert "Usage" in capsys.readouterr().err
