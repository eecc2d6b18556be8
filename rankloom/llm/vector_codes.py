"""Short codes for vectors: each part of a vector is replaced by the number of a similar codebook entry.

The nearest entry is found exactly without floating point. Parts and entries, padded with zeros to a
power of two, go through an integer Walsh-Hadamard transform, which multiplies every squared distance
by that power. Squared differences are then added up from the slowest-changing coefficient to the
fastest, as the first ones tend to hold most of a distance, and an entry is given up as soon as its sum
passes the distance of an entry that was measured in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.vectors import group_sums, integer_vector, matrix, moved_to_means
from rankloom.session import scratch_path

#: Parts compared with all entries at a time, which bounds a task's work arrays.
BLOCK = 4096
#: Labels holding at least this share of all rows are few, so their totals can go to every task.
HEAVY_SHARE = 0.001


def walsh(size: int) -> np.ndarray:
    """Walsh-Hadamard matrix for ``size`` inputs, padded to a power of two; rows by number of sign changes."""
    h = np.ones((1, 1), np.int64)
    while len(h) < size:
        h = np.block([[h, h], [h, -h]])
    changes = (np.diff(h, axis=1) != 0).sum(axis=1)
    return h[np.argsort(changes)][:, :size]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, the number of its nearest entry (the smaller on ties) and the squared distance."""
    transform = walsh(parts.shape[1])
    entry = np.empty(len(parts), np.int64)
    distance = np.empty(len(parts), np.int64)
    b = entries @ transform.T
    for at in range(0, len(parts), BLOCK):
        a = parts[at:at + BLOCK] @ transform.T
        first = (a[:, :1] - b[:, 0]) ** 2
        limit = ((a - b[first.argmin(axis=1)]) ** 2).sum(axis=1)
        row, number = np.nonzero(first <= limit[:, None])
        total = first[row, number]
        for c in range(1, a.shape[1]):
            total = total + (a[row, c] - b[number, c]) ** 2
            left = total <= limit[row]
            row, number, total = row[left], number[left], total[left]
        # The entries left are in order of row and number, and the measured one is always among them.
        smallest = np.minimum.reduceat(total, np.searchsorted(row, np.arange(len(a))))
        best = np.flatnonzero(total == smallest[row])
        best = best[np.searchsorted(row[best], np.arange(len(a)))]
        entry[at:at + BLOCK], distance[at:at + BLOCK] = number[best], total[best] // len(transform)
    return entry, distance


def encode(x: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances, vectors x parts; ``books`` is parts x entries x part size."""
    found = [nearest(x[:, p * books.shape[2]:(p + 1) * books.shape[2]], book) for p, book in enumerate(books)]
    return np.column_stack([f[0] for f in found]), np.column_stack([f[1] for f in found])


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with every entry moved to the floored mean of the parts nearest to it."""
    parts, entries, size = books.shape

    def add(batch: pa.RecordBatch, sums: np.ndarray, counts: np.ndarray) -> None:
        if not len(batch):
            return
        x = matrix(batch["vector"])
        group = encode(x, books)[0] + np.arange(parts) * entries
        np.add.at(sums, group.ravel(), x.reshape(-1, size))
        counts += np.bincount(group.ravel(), minlength=len(counts))

    sums, counts = group_sums(vectors.select("vector"), parts * entries, add, size)
    return moved_to_means(books.reshape(-1, size), sums, counts).reshape(books.shape)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
             size: int = 64, vector: str = "embedding") -> DataFrame:
    """Code vectors of ``size`` finite components, as many as ``parts`` divides, by one entry a part.

    Components become floor(scale * x). The codebook of a part starts as that part of the ``entries``
    vectors with the smallest ids and is refined ``rounds`` times. Returns ``vec_id, code`` (two hex
    digits a part), ``error`` (squared, over all parts), ``label_error`` (summed over all rows with the
    label, null being a label too) and a digest of the codebooks. Null vectors and those of another size
    or with null or non-finite components give no row, repeated rows one each; without vectors the
    result is empty.
    """
    if size % parts or not 0 < entries <= 256:
        raise ValueError("size must be a multiple of parts, with 1 to 256 entries a codebook")
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                    integer_vector(vector, scale, size).alias("vector"))
     .where("vector IS NOT NULL").write.parquet(path))
    kept = spark.read.parquet(path)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    books = np.array([row["vector"] for row in first], np.int64).reshape(len(first), parts, size // parts)
    books = books.transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = refined(kept, books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                numbers, distances = encode(matrix(batch["vector"]), books)
                codes = [row.tobytes().hex() for row in numbers.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(codes),
                                                  pa.array(distances.sum(axis=1))],
                                                 ["vec_id", "label", "code", "error"])

    coded = scratch_path(spark, "codes")
    kept.mapInArrow(run, "vec_id long, label string, code string, error long").write.parquet(coded)
    return (with_label_error(spark.read.parquet(coded))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def with_label_error(rows: DataFrame) -> DataFrame:
    """Add the error summed over all rows with the same label.

    Totals of heavy labels, at most 1 / HEAVY_SHARE of them, go to every task, so that their rows stay
    where they are; only rows of other labels are shuffled.
    """
    totals = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"),
                                                          F.count("*").alias("n"))
    n = rows.count()
    heavy = F.broadcast(totals.where(F.col("n") >= HEAVY_SHARE * n).drop("n"))
    light = totals.where(F.col("n") < HEAVY_SHARE * n).drop("n")
    same = F.col("label").eqNullSafe(F.col("of"))
    return (rows.join(heavy, same)
            .unionByName(rows.join(heavy, same, "left_anti").join(light, same)).drop("of"))
