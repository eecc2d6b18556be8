"""Restart and replay behaviour of the stored and streaming jobs, on small rows built here."""

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rankloom.operators import crawls as C
from rankloom.operators.crawl_store import CrawlStore
from rankloom.sources.versioned import CommittedAppends, VersionedTable
from rankloom.streaming import crawl_stream, link_ingest, overdue_pages, status_windows, volume_stream

FEED = crawl_stream.FEED_SCHEMA
T0 = datetime(2026, 6, 10, 0, 0, 0)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED)


def row(cid, page, crawled, received, status=200, links="1 2", fetcher="node-01"):
    return (cid, page, crawled, received, status, links, fetcher)


def test_replayed_batch_changes_nothing(spark, tmp_dir):
    store = CrawlStore(spark, os.path.join(tmp_dir, "store"))
    batch = feed(spark, [row(1, 5, T0, T0), row(2, 5, T0 + timedelta(hours=1), T0, links="3"),
                         row(3, 6, None, T0), row(4, 7, T0, T0, links="1 +x")])
    store.apply(batch, "b0")
    store.apply(batch, "b0")
    assert {r["page_id"]: r["outlinks"] for r in store.live_links().collect()} == {5: [3]}
    assert sorted((r["crawl_id"], r["reason"]) for r in store.quarantine().collect()) == [
        (3, "null_crawled_at"), (4, "bad_outlinks")]
    assert len(store.deltas.tags()) == 1


def test_compaction_keeps_the_latest_fetch_per_page(spark, tmp_dir):
    store = CrawlStore(spark, os.path.join(tmp_dir, "store"), compact_every=2)
    batches = [
        [row(1, 5, T0, T0, links="1"), row(2, 6, T0, T0, links="2")],
        [row(3, 5, T0 + timedelta(hours=2), T0, links="3"), row(4, 6, T0 + timedelta(hours=1), T0, status=410)],
        [row(5, 5, T0 + timedelta(hours=1), T0, links="9"), row(6, 6, T0 - timedelta(hours=1), T0, links="8"),
         row(7, 7, T0, T0, links="")],
    ]
    for i, rows in enumerate(batches):
        store.apply(feed(spark, rows), f"b{i}")
    assert store.state.current_tag() == "upto-2"
    assert store.deltas.read(after=2).count() == 3
    assert {r["page_id"]: r["outlinks"] for r in store.live_links().collect()} == {5: [3], 7: []}
    store.compact()
    assert store.state.current_tag() == "upto-3"
    every = C.merge_page_crawls(feed(spark, [r for rows in batches for r in rows]))
    assert {r["page_id"]: r["outlinks"] for r in store.live_links().collect()} == {
        r["page_id"]: r["outlinks"] for r in every.collect()}


def test_committed_appends_skip_a_known_tag(spark, tmp_dir):
    table = CommittedAppends(spark, os.path.join(tmp_dir, "t"), "x BIGINT")
    assert table.append(spark.range(3).toDF("x"), "a")
    assert not table.append(spark.range(3).toDF("x"), "a")
    assert table.read().count() == 3
    versions = VersionedTable(spark, os.path.join(tmp_dir, "v"))
    assert versions.current() is None
    versions.commit(spark.range(2).toDF("x"), "one")
    versions.commit(spark.range(5).toDF("x"), "two")
    assert versions.current().count() == 5


@pytest.mark.parametrize("newest_first", [False, True])
def test_status_windows_are_whole_in_any_order_of_arrival(spark, tmp_dir, newest_first):
    watch = os.path.join(tmp_dir, "watch")
    store = status_windows.StatusWindows(spark, os.path.join(tmp_dir, "store"), compact_every=2)
    first = [
        row(1, 1, T0 + timedelta(minutes=5), T0 + timedelta(minutes=6)),
        row(1, 1, T0 + timedelta(minutes=5), T0 + timedelta(minutes=9)),        # redelivered copy
        row(2, 2, T0 + timedelta(minutes=50), T0 + timedelta(minutes=49), 404),  # clock ahead of the feed
        row(3, 1, None, T0 + timedelta(minutes=10), 500),                      # no fetch time
    ]
    second = [
        row(4, 3, T0 + timedelta(hours=1, minutes=1), T0 + timedelta(hours=7)),   # on time, 6 h later
        row(5, 3, T0 + timedelta(minutes=30), T0 + timedelta(hours=7)),          # late: over 6 h
        row(6, 4, T0 + timedelta(hours=9), T0 + timedelta(hours=9)),
    ]
    for rows in (second, first) if newest_first else (first, second):
        feed(spark, rows).coalesce(1).write.mode("append").parquet(watch)
        status_windows.start(spark, watch, store, os.path.join(tmp_dir, "ckpt")).awaitTermination()
    final = {(r["status"], r["crawls"]) for r in store.windows().collect()}
    assert final == {(200, 1), (404, 1)}  # the window of the ninth hour is still open
    assert store.windows().count() == 3
    store.close()
    rows = store.windows().collect()
    start = min(r["window_start"] for r in rows)
    got = sorted(((r["window_start"] - start) // timedelta(hours=1), r["status"], r["crawls"], r["pages"]) for r in rows)
    want = [(0, 200, 1, 1), (0, 404, 1, 1), (1, 200, 1, 1), (9, 200, 1, 1)]
    assert got == want
    assert [r["crawl_id"] for r in store.late().collect()] == [5]
    batch = feed(spark, first + second)
    assert sorted(rows) == sorted(C.status_windows(batch).collect())
    for tag in ("batch-0", "again"):  # a replayed batch, and all rows delivered once more
        store.apply(batch, tag)
    assert sorted(store.windows().collect()) == sorted(rows)


def test_link_ingest_quarantines_and_reads_new_files_once(spark, tmp_dir):
    paths = link_ingest.LinkIngestPaths(*(os.path.join(tmp_dir, p) for p in ("watch", "table", "bad", "ckpt")))
    os.makedirs(paths.watch)
    with open(os.path.join(paths.watch, "a.txt"), "w") as fh:
        fh.write("1: 2 3\n2:\nnot a line\n")
    link_ingest.run_available(spark, paths)
    with open(os.path.join(paths.watch, "b.txt"), "w") as fh:
        fh.write("3: 1\n")
    link_ingest.run_available(spark, paths)
    link_ingest.run_available(spark, paths)
    assert sorted((r["id"], r["outlinks"]) for r in link_ingest.adjacency(spark, paths).collect()) == [
        (1, [2, 3]), (2, []), (3, [1])]
    assert [r["line"] for r in link_ingest.quarantined(spark, paths).collect()] == ["not a line"]


def test_link_ingest_takes_many_files_in_a_batch(spark, tmp_dir, monkeypatch):
    for size, batches in ((link_ingest.BYTES_PER_BATCH, 1), (25, 4)):
        monkeypatch.setattr(link_ingest, "BYTES_PER_BATCH", size)
        paths = link_ingest.LinkIngestPaths(*(os.path.join(tmp_dir, str(size), p) for p in ("watch", "table", "bad", "ckpt")))
        os.makedirs(paths.watch)
        for i in range(10, 22):
            with open(os.path.join(paths.watch, f"{i}.txt"), "w") as fh:
                fh.write(f"{i}: 1 2\n")
        link_ingest.run_available(spark, paths)
        assert sorted(r["id"] for r in link_ingest.adjacency(spark, paths).collect()) == list(range(10, 22))
        assert len([f for f in os.listdir(f"{paths.checkpoints}/adjacency/commits") if f.isdigit()]) == batches


def test_volume_store_ignores_replayed_and_older_updates(spark, tmp_dir):
    from rankloom.operators.volume_store import VolumeStore

    schema = "update_id BIGINT, batch_id BIGINT, term STRING, volume_id STRING, value BIGINT, sent_at TIMESTAMP"
    store = VolumeStore(spark, os.path.join(tmp_dir, "vol"), compact_every=2)
    store.initialize(spark.createDataFrame([("x", 5, {"a": 5})], "term STRING, count BIGINT, volume_ids MAP<STRING,BIGINT>"))
    newer = spark.createDataFrame([(9, 2, "x", "a", -1, T0), (10, 2, "y", "b", 0, T0)], schema)
    older = spark.createDataFrame([(3, 1, "x", "a", 7, T0), (4, 1, "x", "c", 2, T0)], schema)
    for tag, batch in (("b2", newer), ("b1", older), ("b1", older), ("b1-again", older)):
        store.apply(batch, tag)
    got = {r["term"]: (r["count"], dict(r["volume_ids"])) for r in store.records().collect()}
    assert got == {"x": (5, {"a": -1, "c": 2}), "y": (0, {"b": 0})}


def python_overdue(rows):
    times = defaultdict(set)
    for _, page, crawled, _, status, links, _ in rows:
        if crawled and status in (200, 404, 410) and not (status == 200 and "x" in links):
            times[page].add(crawled)
    end = max(t for ts in times.values() for t in ts)
    week, found = timedelta(days=7), set()
    for page, ts in times.items():
        ts = sorted(ts)
        for t, again in zip(ts, [*ts[1:], None]):
            if (again or end) - t > week:
                found.add((page, t, t + week, again))
    return found


@pytest.mark.parametrize("order", ["as fetched", "newest first", "shuffled"])
def test_overdue_pages_in_any_order_of_arrival(spark, tmp_dir, order):
    rng = random.Random(5)
    rows = [row(i, rng.randrange(6), T0 + timedelta(hours=rng.randrange(1500)), T0, rng.choice([200, 200, 404, 500]),
                rng.choice(["1", "", "1 +x"])) for i in range(70)]
    rows += [row(100, 9, T0, T0), row(101, 9, T0 + timedelta(days=7), T0), row(102, 9, None, T0),
             row(103, 9, T0 + timedelta(days=14, microseconds=1), T0), row(104, 8, T0, T0, 500)]
    rows.sort(key=lambda r: r[2] or T0, reverse=order == "newest first")
    if order == "shuffled":
        rng.shuffle(rows)
    watch, ckpt = os.path.join(tmp_dir, "watch"), os.path.join(tmp_dir, "ckpt")
    for start in range(0, len(rows), 20):
        feed(spark, rows[start:start + 20] + rows[:3]).coalesce(1).write.mode("append").parquet(watch)
        store = overdue_pages.OverdueReports(spark, os.path.join(tmp_dir, "store"), compact_every=2)
        overdue_pages.start(spark, watch, store, ckpt).awaitTermination()
        seen = rows[:start + 20]
        got = [tuple(r) for r in store.current().collect()]
        assert len(got) == len(set(got)) and set(got) == python_overdue(seen)


def test_volume_records_are_merged_batch_by_batch(spark, tmp_dir):
    table = volume_stream.record_table(spark, os.path.join(tmp_dir, "records"), compact_every=2)
    texts = {"a.txt": "x y x", "b.txt": "x", "c.txt": "z z\ny"}  # made up for the test
    os.makedirs(os.path.join(tmp_dir, "watch"))
    for name, text in texts.items():
        with open(os.path.join(tmp_dir, "watch", name), "w") as fh:
            fh.write(text)
        volume_stream.start_index(spark, os.path.join(tmp_dir, "watch"), table, os.path.join(tmp_dir, "ckpt"),
                                  volume_id=lambda path: F.element_at(F.split(path, "/"), -1)).awaitTermination()
    got = {r["term"]: (r["count"], r["volume_ids"]) for r in table.current().collect()}
    assert got == {"x": (3, {"a.txt": 2, "b.txt": 1}), "y": (2, {"a.txt": 1, "c.txt": 1}), "z": (2, {"c.txt": 2})}
    assert table.state.current_tag() == "upto-2"


def test_new_volume_files_are_listed_in_few_tasks(spark, tmp_dir):
    most = 4 * spark.sparkContext.defaultParallelism
    os.makedirs(f"{tmp_dir}/watch")
    for i in range(most + 8):  # made-up volumes
        with open(f"{tmp_dir}/watch/{i}.txt", "w") as f:
            f.write("river stone")
    table = volume_stream.record_table(spark, f"{tmp_dir}/records")
    query = volume_stream.start_index(spark, f"{tmp_dir}/watch", table, f"{tmp_dir}/ckpt")
    query.awaitTermination()
    assert {r["term"]: r["count"] for r in table.current().collect()} == {"river": most + 8, "stone": most + 8}
    seen = spark.sparkContext.statusTracker()
    jobs = seen.getJobIdsForGroup(str(query.runId))
    tasks = [seen.getStageInfo(s).numTasks for j in jobs for s in seen.getJobInfo(j).stageIds if seen.getStageInfo(s)]
    assert tasks and max(tasks) <= most
