"""Volume records against a plain-Python index of the same files."""

import gzip
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from rankloom.operators import volumes as V
from rankloom.plans import volume_reports
from rankloom.sources import tables as T


def python_index(folder):
    files = pd.read_parquet(f"{folder}/volume_files.parquet")
    per_volume = {}
    for path, length, content in zip(files["path"], files["length"], files["content"]):
        name = path.rsplit("/", 1)[-1]
        if length == 0 or name[:1] in "_." or not re.search(r"\.txt(\.gz)?$", name):
            continue
        raw = gzip.decompress(content) if name.endswith(".gz") else bytes(content)
        text = raw.decode("utf-8", errors="replace")
        per_volume[path] = (Counter(t for t in re.split("[ \n]+", text) if t), len(raw))
    index = defaultdict(dict)
    for path, (counts, _) in per_volume.items():
        for term, n in counts.items():
            index[term][path] = n
    return per_volume, index


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_index_and_totals_match_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    per_volume, index = python_index(folder)
    got = {r["term"]: (r["count"], dict(r["volume_ids"])) for r in volume_reports.volume_index(spark, folder).collect()}
    assert got == {t: (sum(m.values()), m) for t, m in index.items()}
    totals = {r["path"]: (r["tokens"], r["distinct_terms"], r["bytes"])
              for r in volume_reports.volume_token_totals(spark, folder).collect()}
    assert totals == {p: (sum(c.values()), len(c), b) for p, (c, b) in per_volume.items()}
    approx = volume_reports.approx_term_volumes(spark, folder).collect()
    within = [abs(r["n_volumes_estimate"] - len(index[r["term"]])) <= 0.05 * len(index[r["term"]]) for r in approx]
    assert sum(within) >= 0.95 * len(approx)
    assert all(r["n_volumes_estimate"] >= 1 for r in approx)


def test_top_terms_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    _, index = python_index(folder)
    want = sorted(index, key=lambda t: (-sum(index[t].values()), t.encode("utf-8")))[:100]
    got = [r["term"] for r in volume_reports.top_terms(spark, folder).orderBy("position").collect()]
    assert got == want


def test_records_updates_and_summary(spark):
    rows = spark.createDataFrame([("x", "a"), ("x", "a"), ("x", "b"), ("y", "a")], "key STRING, volume STRING")
    records = V.volume_counts(rows, ["key"], "volume").withColumnRenamed("key", "term")
    assert {r["term"]: (r["count"], dict(r["volume_ids"])) for r in records.collect()} == {
        "x": (3, {"a": 2, "b": 1}), "y": (1, {"a": 1})}
    updates = spark.createDataFrame([(1, "x", "a", 9), (2, "x", "c", 1), (3, "z", "a", 4)],
                                    "update_id BIGINT, term STRING, volume_id STRING, value BIGINT")
    merged = V.upsert_volumes(records, updates)
    assert {r["term"]: (r["count"], dict(r["volume_ids"])) for r in merged.collect()} == {
        "x": (3, {"a": 9, "b": 1, "c": 1}), "y": (1, {"a": 1}), "z": (0, {"a": 4})}
    summary = {r["term"]: r["summary"] for r in V.volume_summary(merged).collect()}
    assert summary == {"x": "3\t3", "y": "1\t1", "z": "0\t1"}


def test_later_update_wins_and_replays_change_nothing(spark):
    records = spark.createDataFrame([("x", 5, {"a": 5})], "term STRING, count BIGINT, volume_ids MAP<STRING,BIGINT>")
    batch1 = spark.createDataFrame([(1, "x", "a", 7), (3, "x", "a", -2), (2, "x", "a", 0)],
                                   "update_id BIGINT, term STRING, volume_id STRING, value BIGINT")
    batch_old = spark.createDataFrame([(2, "x", "a", 0)], "update_id BIGINT, term STRING, volume_id STRING, value BIGINT")
    flat = V.upsert_entries(V.flat_from_records(records), batch1)
    flat = V.upsert_entries(flat, batch_old)
    assert [(r["count"], dict(r["volume_ids"])) for r in V.records_from_flat(flat).collect()] == [(5, {"a": -2})]


def test_apply_updates_matches_python(spark, data_root):
    folder = f"{data_root}/odd"
    _, index = python_index(folder)
    counts = {t: sum(m.values()) for t, m in index.items()}
    maps = {t: dict(m) for t, m in index.items()}
    ups = pd.read_parquet(f"{folder}/volume_updates.parquet").drop_duplicates("update_id").sort_values("update_id")
    for term, vol, value in zip(ups["term"], ups["volume_id"], ups["value"]):
        maps.setdefault(term, {})[vol] = int(value)
        counts.setdefault(term, 0)
    got = {r["term"]: (r["count"], dict(r["volume_ids"])) for r in volume_reports.apply_volume_updates(spark, folder).collect()}
    assert got == {t: (counts[t], maps[t]) for t in maps}


def test_skipped_and_duplicate_files(spark, data_root):
    folder = f"{data_root}/sf0.01"
    files = pd.read_parquet(f"{folder}/volume_files.parquet")
    groups = defaultdict(list)
    for path, length, content in zip(files["path"], files["length"], files["content"]):
        if length > 0:
            groups[bytes(content)].append(path)
    want = {min(p): sorted(p) for p in groups.values() if len(p) > 1}
    got = {r["first_path"]: list(r["paths"]) for r in volume_reports.duplicate_volume_files(spark, folder).collect()}
    assert got == want
    assert T.volume_files(spark, folder).count() == len(files)


def test_record_with_an_empty_map_keeps_its_count(spark):
    records = spark.createDataFrame([("x", 5, {}), ("y", 2, {"a": 1, "b": 1})],
                                    "term STRING, count BIGINT, volume_ids MAP<STRING,BIGINT>")
    updates = spark.createDataFrame([(1, "y", "a", 7)], "update_id BIGINT, term STRING, volume_id STRING, value BIGINT")
    flat = V.upsert_entries(V.flat_from_records(records), updates)
    assert {r["term"]: (r["count"], dict(r["volume_ids"])) for r in V.records_from_flat(flat).collect()} == {
        "x": (5, {}), "y": (2, {"a": 7, "b": 1})}
    assert {r["term"]: r["summary"] for r in V.summary_from_flat(flat).collect()} == {"x": "5\t0", "y": "2\t2"}
