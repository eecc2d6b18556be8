import collections
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankloom.llm import centroids, toxicity, vector_codes

SCHEMA = "vec_id long, label int, embedding array<float>, cluster string, error string"


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(x, entries):
    return min((squared(x, e), j) for j, e in enumerate(entries))


def means(old, members):
    return [[sum(c) // len(m) for c in zip(*m)] if (m := members.get(j)) else e for j, e in enumerate(old)]


@pytest.fixture(scope="module")
def rows():
    """Loose groups of vectors with ties, repeats, nulls and values that aren't numbers."""
    rng = random.Random(5)
    middles = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    out = [(i, i % 3 or None, [float(np.float32(m + rng.gauss(0, 0.3))) for m in middles[i % 6]]) for i in range(300)]
    out += [(300 + i, 1, out[0][2]) for i in range(20)] + [out[7], (400, 1, [0.0] * 8), (401, 2, [-0.0] * 8)]
    bad = [(500, 1, None), (501, 1, [math.nan] + [0.0] * 7), (502, 1, [math.inf] * 8), (503, 1, [None] * 8),
           (504, 1, []), (505, None, [1.0] * 7)]
    return [(*r, "x", "y") for r in out + bad]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def kept(rows, scale):
    return [(r[0], r[1], [math.floor(scale * x) for x in r[2]]) for r in rows if r[0] < 500]


def test_clusters_equal_plain_rounds(spark, rows, vectors):
    points = kept(rows, 1024)
    first = sorted(points, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[2]))[:5]
    centres = [r[2] for r in first]
    for _ in range(10):
        members = collections.defaultdict(list)
        for _, _, x in points:
            members[nearest(x, centres)[1]].append(x)
        centres = means(centres, members)
    want = sorted((i, nearest(x, centres)[1], nearest(x, centres)[0]) for i, _, x in points)
    got = centroids.cluster(vectors, k=5, size=8).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == want
    for r in got:
        assert r["cluster_inertia"] == sum(d for _, c, d in want if c == r["cluster"])
        assert r["inertia"] == sum(d for _, _, d in want)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()
    assert centroids.cluster(vectors.limit(0), size=8).count() == 0


def test_most_distances_are_skipped_once_centroids_settle():
    rng = np.random.default_rng(1)
    middles = rng.integers(-900, 900, (4, 16))
    x = (middles[np.arange(400) % 4] + rng.integers(-50, 50, (400, 16))).astype(np.int64)
    history = np.array([middles + s for s in (30, 3, 0)], np.int64)
    cluster, taken, taken_in = np.zeros(400, int), np.zeros((400, 4), np.float32), np.full((400, 4), -1, np.int16)
    for now in range(1, 4):
        cluster = centroids.reassign(x, cluster, taken, taken_in, history[:now])
        assert cluster.tolist() == [nearest(p, history[now - 1])[1] for p in x]
    assert (taken_in == 0).mean() > 0.9


def test_codes_equal_plain_codebooks(spark, rows, vectors):
    points = kept(rows, 256)
    cut = [{(i, n): x[p * 2:p * 2 + 2] for n, (i, _, x) in enumerate(points)} for p in range(4)]
    books = []
    for part in cut:
        book = [part[key] for key in sorted(part, key=lambda k: (k[0], points[k[1]][2]))[:20]]
        for _ in range(2):
            members = collections.defaultdict(list)
            for x in part.values():
                members[nearest(x, book)[1]].append(x)
            book = means(book, members)
        books.append(book)
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    want, by_label = [], collections.Counter()
    for n, (i, label, _) in enumerate(points):
        found = [nearest(part[i, n], book) for part, book in zip(cut, books)]
        want.append((i, "".join(f"{j:02x}" for _, j in found), sum(d for d, _ in found), label))
        by_label[label] += want[-1][2]
    got = vector_codes.compress(vectors, parts=4, entries=20, size=8).collect()
    assert sorted(map(tuple, got)) == sorted((i, code, e, by_label[label], digest) for i, code, e, label in want)
    assert vector_codes.compress(vectors.limit(0), size=16).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 17])
def test_transformed_search_is_exact(size):
    rng = np.random.default_rng(size)
    parts, entries = rng.integers(-9, 9, (500, size)), rng.integers(-9, 9, (30, size))
    entry, distance = vector_codes.nearest(parts, entries)
    assert list(zip(distance.tolist(), entry.tolist())) == [nearest(p, entries) for p in parts.tolist()]


def kinds(text):
    found = toxicity.matches(text, toxicity.Lexicon({"moron$": 2.0}))
    return {kind: weight for kind, weight in zip(toxicity.KINDS, found) if weight}


def test_grammar_tells_clauses_apart():
    """The sentences are made up for the test."""
    assert kinds("What a moron.") == {"insult": 2}
    assert kinds("You are a moron!") == {"aimed": 2}
    assert kinds("That was not a moron") == {"denied": 2}
    assert kinds("He said he met a moron. Moron") == {"reported": 2, "insult": 2}
    assert kinds("I will hurt you") == {"threat": toxicity.THREAT_WEIGHT}
    assert kinds("Does it hurt? You should rest.") == {} == kinds(None) == kinds("")


def test_composed_machine_equals_machines_in_turn():
    rng = random.Random(3)
    machines = (toxicity.REPORTED, toxicity.DENIED, toxicity.AIMED, toxicity.THREAT)
    symbols = [rng.choice(toxicity.SYMBOLS[:7]) for _ in range(3000)]
    want = symbols
    for machine in machines:
        state, out = "", []
        for symbol in want:
            state, written = machine.get((state, symbol)) or machine.get((state, "*")) or (state, None)
            out.append(written or symbol)
        want = out
    state, got = toxicity.START, []
    for symbol in symbols:
        state, found = toxicity.GRAMMAR[state, symbol]
        got.append(found)
    assert got == want


def test_learned_words_flag_unseen_documents(spark):
    """Made-up insults "blork..." mark toxic texts; their inflected forms differ between documents."""
    rng = random.Random(8)
    plain = [f"{a}{b}{c}" for a in ("ta", "mi", "so") for b in ("len", "rat", "dov") for c in ("a", "er", "ing", "um")]

    def text(toxic, forms):
        words = rng.choices(plain, k=60)
        for at in rng.sample(range(60), 4 if toxic else 0):
            words[at] = "blork" + rng.choice(forms)
        return " ".join(words)

    known = [(i, text(i % 3 == 0, ["en", "ig", "ung", "s"]), i % 3 == 0) for i in range(400)]
    new = [(i, text(i % 3 == 0, ["heit", "lich"]), i % 3 == 0) for i in range(100)]
    odd = [(100, None, False), (101, "", False), (102, "talena " * 50_000, False), (None, new[0][1], True)]
    schema = "doc_id long, text string, toxic boolean"
    known = spark.createDataFrame(known, schema)
    model = toxicity.train(known.drop("toxic"), known.drop("text"))
    got = {r["doc_id"]: r["score"] for r in toxicity.score(spark.createDataFrame(new + odd, schema), model).collect()}
    assert len(got) == 104
    assert {i: s >= 0.7 for i, s in got.items()} == {i: toxic for i, _, toxic in new + odd}
    nothing = spark.createDataFrame([], schema)
    assert toxicity.score(nothing, toxicity.train(nothing, nothing)).count() == 0


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(rows.drop("toxic"), rows.where(~held_out).drop("text"))
    scored = toxicity.score(rows.where(held_out & (F.col("lang") == "en")), model).join(rows.select("doc_id", "toxic"), "doc_id")
    right = scored.groupBy("toxic").agg(F.avg(((F.col("score") >= 0.7) == (F.col("toxic") == 1)).cast("int")).alias("share"))
    assert min(r["share"] for r in right.collect()) > 0.8
