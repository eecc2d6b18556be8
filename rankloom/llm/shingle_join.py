"""Near-duplicate documents: an exact set-similarity join on five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at least 0.8. Sets are put in
one global order, rare shingles first, so that linked sets must share shingles near their starts. The
more candidates a document's prefix would bring, the longer it is made, and the more shared prefix
shingles a pair then needs before its texts are compared.

Documents in a group of near copies share their prefixes with the whole group. To keep the work from
growing with the square of the group, every prefix list is first compared with one of its members;
only documents that are still in different components are then paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.components import connected_components
from rankloom.llm.words import byte_column, mixed, shingle_sets, slices
from rankloom.session import cut_lineage, scratch_path

WORDS = 5
PERCENT = 80
LEVELS = 4
#: Most shingles whose frequency every task knows (18 MB). The order of the others is that of their hashes.
FREQUENT = 1 << 21
#: Largest partner of a set of n shingles that may share none of those before this place.
REACH = f"(n + 1 - place) * {100 + PERCENT} DIV {PERCENT} - n"
#: Cost of comparing two texts, in visited list entries.
COMPARE_COST = 50
PARTNERS_PER_STREAM = 500
#: Ids of documents to compare are broadcast up to this many rows (32 MB) and joined by a shuffle beyond.
BROADCAST_ROWS = 1_000_000


def sets_of(texts: pa.Array) -> Iterator[np.ndarray]:
    return shingle_sets(*byte_column(texts), WORDS)


def set_key(shingles: np.ndarray, salt: int) -> int:
    """A signed 64-bit name of a shingle set."""
    total = mixed(shingles ^ np.uint64(salt)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(np.array([total]))[0].astype(np.int64))


def describe(docs: DataFrame) -> DataFrame:
    """A row for each document, stored: ``doc_id, n_shingles`` and two names of its set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                sets = list(sets_of(rows["text"]))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([set_key(s, 1) for s in sets], pa.int64()), pa.array([set_key(s, 2) for s in sets], pa.int64())],
                    ["doc_id", "n_shingles", "set_id", "set_check"])

    path = scratch_path(docs.sparkSession, "shingles")
    (docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long, set_check long")
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


@dataclass
class Frequencies:
    """The most frequent shingles: the sorted first bits of their hashes and 8 * log2 of their numbers of documents."""

    keys: np.ndarray
    ranks: np.ndarray
    shift: np.uint64

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """A rank for each shingle, 0 for all that are not in the table."""
        if not len(self.keys):
            return np.zeros(len(shingles), np.uint8)
        keys = shingles >> self.shift
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], 0).astype(np.uint8)


def count_frequent(docs: DataFrame) -> Frequencies:
    """Count every shingle's documents and keep the ``FREQUENT`` most frequent shingles, fewer if ranks are equal.

    Shingles travel packed, four bytes each, to the task that counts their part of the hash range. Parts get smaller
    with more shuffle partitions. Two shingles whose first bits are equal count as one, which only changes the order.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = (8 * parts - 1).bit_length()
    low = np.uint64(32 - bits)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                keys = np.sort(np.concatenate(list(sets_of(rows["text"])))) >> low
                part = (keys >> np.uint64(32)).astype(np.int32)
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                cut = np.append(starts, len(keys)) * 4
                data = keys.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array(part[starts]), pa.array(
                    [data[a:b] for a, b in zip(cut[:-1], cut[1:])], pa.binary())], ["part", "keys"])

    def ranked(part: int, found: list[bytes]) -> pa.RecordBatch:
        keys, counts = np.unique(np.frombuffer(b"".join(found), "<u4"), return_counts=True)
        ranks = np.minimum(np.floor(8 * np.log2(counts)), 255).astype(int)
        levels = np.unique(ranks[ranks > 0])
        of_level = [keys[ranks == level] for level in levels]
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * len(levels), pa.int32()), pa.array(levels, pa.int32()),
             pa.array([len(k) for k in of_level], pa.int64()), pa.array([k.tobytes() for k in of_level], pa.binary())],
            ["part", "level", "n", "keys"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, found = None, []
        for batch in batches:
            for part, keys in zip(batch["part"].to_pylist(), batch["keys"].to_pylist()):
                if part != last and found:
                    yield ranked(last, found)
                    found = []
                last = part
                found.append(keys)
        if found:
            yield ranked(last, found)

    counted = cut_lineage(docs.select("text").mapInArrow(pack, "part int, keys binary").repartition(parts, "part")
                          .sortWithinPartitions("part").mapInArrow(count, "part int, level int, n long, keys binary"))
    least, total = 256, 0
    for row in sorted(counted.groupBy("level").agg(F.sum("n").alias("n")).collect(), reverse=True):
        total += row["n"]
        if total > FREQUENT:
            break
        least = row["level"]
    rows = counted.where(F.col("level") >= least).collect()
    keys = [np.frombuffer(r["keys"], "<u4").astype(np.uint64) | np.uint64(r["part"] << 32) for r in rows]
    keys = np.concatenate([np.zeros(0, np.uint64), *keys])
    order = np.argsort(keys)
    ranks = np.repeat(np.array([r["level"] for r in rows], np.uint8), [r["n"] for r in rows])
    return Frequencies(keys[order], ranks[order], low)


def prefix(shingles: np.ndarray, frequencies: Frequencies) -> np.ndarray:
    """The shingles under which a set is listed, in the global order.

    With n shingles, of which a partner shares at least m, the first n - m + k of both sets have k in common.
    A larger k, chosen where listing would bring many candidates, makes the list longer and asks more of them.
    """
    n = len(shingles)
    rank = frequencies.of(shingles)
    order = np.argsort((rank.astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8)), kind="stable")
    shortest = n - -(-n * PERCENT // 100)
    levels = np.arange(1, min(LEVELS, n - shortest) + 1)
    listed = np.cumsum(np.exp2(rank[order[:shortest + LEVELS]] / 8.0) - 1)[shortest + levels - 1]
    level = int(levels[np.argmin(listed + COMPARE_COST * listed / levels)])
    return shingles[order[:shortest + level]]


def shared_lists(docs: DataFrame, frequencies: Frequencies) -> DataFrame:
    """Prefix lists with two or more different sets: ``(token, set_id, n, listed, place, leader)``.

    ``listed`` is the length of the set's prefix and ``place`` the token's place in it, from 1. The
    leader is, among sets of about the same size, the one with the token in the first place: in a group
    of near copies, the one with the fewest shingles of its own. Equal sets count as one. Lists are
    sorted and read as a stream, so a task holds no list in memory.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequencies)
    names = ["token", "n", "set_id", "listed", "place"]

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                sets = {set_key(s, 1): s for s in sets_of(rows["text"]) if len(s)}
                if not sets:
                    continue
                found = [prefix(s, table.value) for s in sets.values()]
                size = np.array([len(p) for p in found], np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)),
                     pa.array(np.repeat(np.array([len(s) for s in sets.values()], np.int32), size)),
                     pa.array(np.repeat(np.array(list(sets), np.int64), size)), pa.array(np.repeat(size, size)),
                     pa.array(np.concatenate([np.arange(1, k + 1, dtype=np.int32) for k in size]))], names)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the previous row, the leader of its size class, and whether the row was passed on
        for batch in batches:
            columns = [batch[c].to_numpy() for c in (*names, "size_class")]
            if last:
                columns = [np.concatenate(([v], c)) for v, c in zip(last["row"], columns)]
            token, set_id = columns[0], columns[2]
            new = np.concatenate(([True], (token[1:] != token[:-1]) | (set_id[1:] != set_id[:-1])))
            columns = [c[new] for c in columns]
            token, _, set_id, _, _, size_class = columns
            same = token[1:] == token[:-1]
            starts = np.concatenate(([True], ~same | (size_class[1:] != size_class[:-1])))
            leader = set_id[np.maximum.accumulate(np.where(starts, np.arange(len(token)), 0))]
            if last:
                leader[:np.argmax(starts[1:]) + 1 if starts[1:].any() else len(leader)] = last["leader"]
            emit = np.concatenate(([False], same)) | np.concatenate((same, [False]))
            passed = bool(last and last["passed"])
            last = {"row": [c[-1] for c in columns], "leader": leader[-1],
                    "passed": bool(emit[-1]) or (len(token) == 1 and passed)}
            emit[0] &= not passed
            yield pa.RecordBatch.from_arrays([pa.array(c[emit]) for c in (*columns[:5], leader)], [*names, "leader"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(docs.sparkSession, "lists")
    (docs.select("text").mapInArrow(post, "token long, n int, set_id long, listed int, place int")
     .repartition(parts, "token")
     .withColumn("size_class", F.floor(F.log(100 / PERCENT, "n")).cast("int"))
     .sortWithinPartitions("token", "size_class", "place", "set_id")
     .mapInArrow(lead, "token long, n int, set_id long, listed int, place int, leader long").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def compare(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs (a, b)`` of document ids whose whole texts link.

    Each ``a`` is read once for up to 500 partners, which follow it in a sorted stream.
    """
    pairs = cut_lineage(pairs)
    salts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS_PER_STREAM).cast("int").alias("salts"))
    heads = salts.select(F.col("a").alias("doc_id"), "a",
                         F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
                         F.lit(None).cast("long").alias("b"))
    members = pairs.join(salts, "a").select(F.col("b").alias("doc_id"), "a",
                                            F.pmod(F.xxhash64("b"), "salts").cast("int").alias("salt"), "b")
    roles = cut_lineage(heads.unionByName(members))
    if roles.count() <= BROADCAST_ROWS:
        roles = F.broadcast(roles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.zeros(0, np.uint64)
        for batch in batches:
            for rows in slices(batch, "text"):
                linked = []
                for a, b, shingles in zip(rows["a"].to_pylist(), rows["b"].to_pylist(), sets_of(rows["text"])):
                    if b is None:
                        head = shingles
                        continue
                    both = len(np.intersect1d(head, shingles, assume_unique=True))
                    if both * 100 >= PERCENT * (len(head) + len(shingles) - both):
                        linked.append((a, b))
                yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in linked], pa.int64()) for k in (0, 1)],
                                                 ["a", "b"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(docs.select("doc_id", "text").join(roles, "doc_id").select("a", "salt", "b", "text")
                       .repartition(parts, "a", "salt").sortWithinPartitions("a", "salt", F.col("b").asc_nulls_first())
                       .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked directly or through others.

    Returns ``(doc_id, n_shingles, component_id)`` for every row; ``component_id`` is the smallest
    ``doc_id`` of the group. A-Z counts as a-z. A text with one to four words is one shingle; a
    null text or one without words is linked with nothing. ``doc_id`` must not be null or repeat.
    """
    rows, lists = describe(docs), shared_lists(docs, count_frequent(docs))
    classes = cut_lineage(rows.where("n_shingles > 0").groupBy("set_id", "set_check")
                          .agg(F.min("doc_id").alias("id")))
    path = scratch_path(docs.sparkSession, "listed")
    (lists.join(classes.select("set_id", "id"), "set_id")
     .select("token", "id", "n", "listed", F.expr(REACH).alias("reach")).write.parquet(path))
    listed = docs.sparkSession.read.parquet(path)
    prefixes = listed.groupBy("id").agg(F.first("n").alias("n"), F.first("listed").alias("listed"),
                                        F.collect_list("token").alias("tokens"))
    leaders = classes.select(F.col("set_id").alias("leader"), F.col("id").alias("a"))
    first = (lists.where("set_id <> leader").select("leader", "set_id").distinct().join(leaders, "leader")
             .join(classes.select("set_id", F.col("id").alias("b")), "set_id").select("a", "b"))
    links = compare(promising(first, prefixes), docs)
    between = pairs_between_groups(listed, connected_components(links))
    links = links.unionByName(compare(promising(between, prefixes), docs))
    groups = connected_components(links)
    named = (classes.join(groups, classes["id"] == groups["node"], "left")
             .select("set_id", "set_check", F.coalesce("component", "id").alias("component_id")))
    return (rows.join(named, ["set_id", "set_check"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def promising(pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Those of ``pairs (a, b)`` that share enough prefix shingles; ``prefixes`` has ``(id, n, listed, tokens)``.

    Linked sets of n and m shingles share at least c = 80 (n + m) / 180. Of the two prefixes, one ends first
    in the global order; what its set shares with the other is shared inside both prefixes or lies behind
    it, so l listed of n shingles must include c - (n - l) shared ones.
    """
    a, b = (prefixes.toDF(x, f"n_{x}", f"listed_{x}", f"tokens_{x}") for x in ("a", "b"))
    common = f"((n_a + n_b) * {PERCENT} + {99 + PERCENT}) DIV {100 + PERCENT}"
    needed = F.expr(f"least({common} - n_a + listed_a, {common} - n_b + listed_b)")
    return (pairs.join(a, "a").join(b, "b").where(F.size(F.array_intersect("tokens_a", "tokens_b")) >= needed)
            .select("a", "b"))


def pairs_between_groups(listed: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of documents from different groups whose first shared shingle this can be.

    A shingle can only be the first that two linked sets share if neither set has too many before it;
    ``reach`` says up to which partner size that holds. Groups are paired per list before their members
    are, so members of one group never meet.
    """
    members = listed.join(groups, listed["id"] == groups["node"], "left").select(
        "token", F.coalesce("component", "id").alias("grp"), "id", "n", "reach")
    spans = members.groupBy("token", "grp").agg(F.min("n").alias("low"), F.max("reach").alias("far"))
    lists = spans.groupBy("token").agg(F.min("low").alias("least"), F.count("*").alias("grps")).where("grps > 1")
    # A group that reaches no size in the list has no partner there.
    spans = cut_lineage(spans.join(lists, "token").where("far >= least").select("token", "grp", "low", "far"))
    grp_pairs = (spans.join(spans.toDF("token", "grp_b", "low_b", "far_b"), "token")
                 .where("grp < grp_b AND low <= far_b AND low_b <= far").select("token", "grp", "grp_b"))
    a, b = (members.select("token", F.col("grp").alias(g), F.col("id").alias(x), F.col("n").alias(f"n_{x}"),
                           F.col("reach").alias(f"reach_{x}")) for x, g in (("a", "grp"), ("b", "grp_b")))
    return (grp_pairs.join(a, ["token", "grp"]).join(b, ["token", "grp_b"])
            .where("n_a <= reach_b AND n_b <= reach_a").select("a", "b").distinct())
