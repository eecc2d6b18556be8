"""Exact k-means on integer vectors that skips most distances by bounds kept from earlier rounds.

With every vector the last distance to each centroid is stored, and the round it was taken in. All
earlier positions of the centroids are kept, so an old distance is loosened by how far the centroid
lies from where it was then. That is less than the sum of its steps since, as steps partly cancel.
Only centroids whose loosened distance could still beat the nearest one are looked at again, and
these with exact integer distances, so the result is that of comparing everything in every round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.tables import drop, new_name
from rankloom.llm.vectors import group_sums, integer_vector, list_column, matrix, moved_to_means
from rankloom.session import cut_lineage

STATE = "vec_id long, vector array<long>, cluster int, before int, taken array<float>, taken_in array<short>"
#: Relative error allowed for distances stored as 32-bit numbers and for their sums.
SLACK = 1e-6


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def displacements(history: np.ndarray) -> np.ndarray:
    """Distance of each centroid between now and every earlier round; ``history`` is rounds x k x size.

    A last row of infinities stands for distances that were never taken (round -1).
    """
    moved = np.sqrt(squared(history, history[-1]).astype(np.float64))
    return np.vstack((moved, np.full(history.shape[1], np.inf)))


def reassign(x: np.ndarray, cluster: np.ndarray, taken: np.ndarray, taken_in: np.ndarray,
             history: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector, the smaller number on ties; updates the stored distances."""
    now, k = len(history) - 1, history.shape[1]
    moved = displacements(history)
    centroids, rows = history[-1], np.arange(len(x))
    exact = np.full(taken.shape, np.iinfo(np.int64).max)

    def take(row: np.ndarray, centroid: np.ndarray | int) -> None:
        exact[row, centroid] = squared(x[row], centroids[centroid])
        taken[row, centroid] = np.sqrt(exact[row, centroid])
        taken_in[row, centroid] = now

    def rivals(row: np.ndarray) -> np.ndarray:
        loose = moved[taken_in[row], np.arange(k)]
        own = cluster[row]
        at_most = (taken[row, own] + loose[np.arange(len(row)), own]) * (1 + SLACK)
        near = taken[row] * (1 - SLACK) - loose * (1 + SLACK) <= at_most[:, None]
        near[np.arange(len(row)), own] = False
        return near

    unsure = rows[rivals(rows).any(axis=1)]
    take(unsure, cluster[unsure])
    near = rivals(unsure)
    for j in range(k):
        take(unsure[near[:, j]], j)
    out = cluster.copy()
    out[unsure] = exact[unsure].argmin(axis=1)
    return out


def step(state: DataFrame, history: np.ndarray) -> DataFrame:
    """One pass over all vectors with the newest centroids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            before = batch["cluster"].to_numpy()
            taken = matrix(batch["taken"], np.float32).copy()
            taken_in = matrix(batch["taken_in"], np.int16).copy()
            cluster = reassign(matrix(batch["vector"]), np.maximum(before, 0), taken, taken_in, history)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(cluster.astype(np.int32)), batch["cluster"],
                 list_column(taken), list_column(taken_in)], [c.split()[0] for c in STATE.split(", ")])

    return state.mapInArrow(run, STATE)


def add_moves(batch: pa.RecordBatch, sums: np.ndarray, counts: np.ndarray) -> None:
    """Add vectors to the cluster they came to and take them from the one they left (-1: none)."""
    x = matrix(batch["vector"]) if len(batch) else None
    for column, sign in (("cluster", 1), ("before", -1)):
        at = batch[column].to_numpy()
        for j in np.unique(at[at >= 0]):
            sums[j] += sign * x[at == j].sum(axis=0)
            counts[j] += sign * int((at == j).sum())


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3,
            vector: str = "embedding") -> DataFrame:
    """Assign every vector of ``size`` finite components to one of ``k`` centroids.

    Components become floor(scale * x). The centroids start as the ``k`` vectors whose hashed
    ``seed:vec_id`` is smallest (fewer if there are fewer vectors). Each round assigns every vector to
    the nearest centroid and moves each centroid to its vectors' floored mean; empty ones stay. Returns
    ``vec_id, cluster, distance`` (squared), the distances summed over the cluster and over all, and a
    digest of the centroid. Null vectors and those of another size or with null or non-finite
    components give no row, repeated rows one each; without vectors the result is empty.
    """
    spark = vectors.sparkSession
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    kept = vectors.select("vec_id", integer_vector(vector, scale, size).alias("vector")).where("vector IS NOT NULL")
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    history = np.array([[row["vector"] for row in first]], np.int64)
    k = len(first)
    start = kept.select(
        F.col("vec_id").cast("long").alias("vec_id"), "vector", F.lit(-1).alias("cluster"), F.lit(-1).alias("before"),
        F.array_repeat(F.lit(0.0).cast("float"), k).alias("taken"),
        F.array_repeat(F.lit(-1).cast("short"), k).alias("taken_in"))
    sums, counts, table = np.zeros((k, size), np.int64), np.zeros(k, np.int64), None
    for done in range(rounds + 1):
        state, last = new_name("centroid_state"), table
        step(start if table is None else spark.table(table), history).write.saveAsTable(state)
        table = state
        if last:
            drop(spark, last)
        if done == rounds:
            break
        moves = group_sums(spark.table(table).where("cluster <> before").select("vector", "cluster", "before"),
                           k, add_moves, size)
        if done and not moves[0].any() and not moves[1].any():
            break
        sums, counts = sums + moves[0], counts + moves[1]
        history = np.concatenate((history, [moved_to_means(history[-1], sums, counts)]))
    out = cut_lineage(with_inertia(spark.table(table), history[-1]))
    drop(spark, table)
    return out


def with_inertia(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Squared distances to the own centroid with their sums; the sums are one number for each centroid."""
    spark = state.sparkSession
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    named = F.broadcast(spark.createDataFrame(list(zip(range(len(centroids)), centroids.tolist(), digests)),
                                              "cluster int, centroid array<long>, centroid_sha256 string"))
    parts = F.zip_with("vector", "centroid", lambda a, b: (a - b) * (a - b))
    rows = state.join(named, "cluster").select(
        "vec_id", "cluster", F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a + b).alias("distance"),
        "centroid_sha256")
    totals = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = F.broadcast(spark.createDataFrame(totals, "cluster int, cluster_inertia long"))
    return rows.join(inertia, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia",
        F.lit(sum(t["cluster_inertia"] for t in totals)).cast("long").alias("inertia"), "centroid_sha256")
