"""Vectors as exact integers: reading, blocks of them as matrices, and sums over groups of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest component, after scaling, for which squared distances of a few thousand dimensions fit a long.
LARGEST = 2**24


def integer_vector(vector: str, scale: int, size: int | None = None) -> Column:
    """Every component x as floor(scale * x); null unless all are finite and there are ``size`` of them.

    A component beyond ``LARGEST`` fails the job, as distances could overflow.
    """
    v = F.col(vector)
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    if size is not None:
        usable = usable & (F.size(v) == size)

    def scaled(x: Column) -> Column:
        y = F.floor(x.cast("double") * scale)
        return F.when(F.abs(y) <= LARGEST, y).otherwise(F.raise_error(F.lit(f"vector component beyond {LARGEST}/{scale}")))

    return F.when(usable, F.transform(v, scaled))


def matrix(column: pa.Array, dtype: type = np.int64) -> np.ndarray:
    """Lists of equal length without nulls as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(dtype, copy=False)


def list_column(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(rows.ravel()))


def group_sums(df: DataFrame, groups: int, add: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], None],
               width: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums and counts of the vectors in each of ``groups`` groups.

    ``add(batch, sums, counts)`` adds a batch to the totals of its partition; Spark adds up the
    partitions. The result has ``groups * width`` numbers, whatever the number of vectors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((groups, width), np.int64), np.zeros(groups, np.int64)
        for batch in batches:
            add(batch, sums, counts)
        total = np.column_stack((sums, counts)).ravel()
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "total"])

    out = np.zeros(groups * (width + 1), np.int64)
    for cell, total in df.mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        out[cell] = total
    out = out.reshape(groups, width + 1)
    return out[:, :-1], out[:, -1]


def moved_to_means(old: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each row of ``old`` replaced by floor(sum / count) of its group; rows of empty groups stay."""
    return np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], old)
