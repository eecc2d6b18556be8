"""The links of many pages in one row, so that a round of ranks handles them as arrays and moves no ids.

Pages lie in blocks by the hash of their id. The links that leave a block are stored by target, each as the place
of its page among the block's sorted ids. A block passes on one sum per target, and the block that receives the
sums has the places where they belong. The numbers of a block are kept as the bytes of a NumPy array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]
#: ``id`` and ``w``: pages and the share of each of their links. ``at``: for each link, ordered by target, the place of its page.
#: ``first``: where each target's links start. ``target`` has the targets, those in block ``dst[i]`` up to number ``ends[i]``.
LINKS = "src int, salt int, id binary, w binary, at binary, first binary, dst binary, ends binary, target binary"
#: Columns of pages; all others are weights.
PAGE_TYPES = {"id": np.int64, "declared": np.bool_, "dead": np.bool_, "fan": np.int32}


def block_numbers(spark: SparkSession, blocks: int, *key: Column) -> list[int]:
    """Numbers for the blocks that, followed by ``key``, all hash to different partitions, so that no task gets two blocks."""
    number = F.col("id").cast("int")
    found = spark.range(0, 50 * blocks, 1, 1).groupBy(F.pmod(F.hash(number, *key), F.lit(blocks))).agg(F.min(number).alias("number"))
    return sorted(row["number"] for row in found.collect())


def block_of(page: Column | str, numbers: Sequence[int]) -> Column:
    return F.element_at(F.array(*map(F.lit, numbers)), F.pmod(F.hash(page), F.lit(len(numbers))) + 1)


def one_row(**values: int | np.ndarray) -> pa.Table:
    return pa.table({name: pa.array([v.tobytes()], pa.binary()) if isinstance(v, np.ndarray) else pa.array([v], pa.int32())
                     for name, v in values.items()})


def numbers(column: pa.Array, row: int, dtype: type) -> np.ndarray:
    return np.frombuffer(column[row].as_buffer(), dtype)


def pack_links(key: tuple, lists: pa.Table) -> pa.Table:
    """One row of ``LINKS`` for lists ``id, w, targets, blocks`` that share a block and salt."""
    ids = lists["id"].to_numpy()
    order = np.argsort(ids)
    place = np.empty(len(ids), np.int32)
    place[order] = np.arange(len(ids), dtype=np.int32)
    at = np.repeat(place, pc.list_value_length(lists["targets"]).to_numpy())
    target, block = (pc.list_flatten(lists[c]).to_numpy() for c in ("targets", "blocks"))
    by_target = np.lexsort((target, block))
    target, block = target[by_target], block[by_target]
    first = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
    target, block = target[first], block[first]
    ends = np.append(np.flatnonzero(block[1:] != block[:-1]) + 1, len(block))
    return one_row(src=key[0].as_py(), salt=key[1].as_py(), id=ids[order], w=lists["w"].to_numpy()[order], at=at[by_target],
                   first=first.astype(np.int32), dst=block[ends - 1], ends=ends, target=target)


def by_block(batch: pa.RecordBatch, row: int, columns: dict[str, np.ndarray]) -> Batches:
    """Cut columns with a value per target of a ``LINKS`` row into one row for each receiving block."""
    start = 0
    for dst, end in zip(numbers(batch["dst"], row, np.int32).tolist(), numbers(batch["ends"], row, np.int64).tolist()):
        yield from one_row(dst=dst, src=batch["src"][row].as_py(), salt=batch["salt"][row].as_py(),
                           **{name: v[start:end] for name, v in columns.items()}).to_batches()
        start = end


def targets_by_block(batches: Batches) -> Batches:
    for batch in batches:
        for row in range(len(batch)):
            yield from by_block(batch, row, {"target": numbers(batch["target"], row, np.int64)})


def sums_by_block(names: Sequence[str]) -> Callable[[Batches], Batches]:
    """What the pages of a ``LINKS`` row pass on to each target, by the ranks ``names`` of the pages ``ranked``.

    It is NaN if no page with a rank links to the target.
    """
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                ids, w = numbers(batch["id"], row, np.int64), numbers(batch["w"], row, np.float64)
                at, first = numbers(batch["at"], row, np.int32), numbers(batch["first"], row, np.int32)
                sums = {}
                for name in names:
                    share = np.full(len(ids), np.nan)
                    if batch["ranked"][row].is_valid:
                        share[np.searchsorted(ids, batch["ranked"][row].values.to_numpy())] = batch[name][row].values.to_numpy()
                    share *= w
                    none = np.isnan(share)
                    share[none] = 0.0
                    sums[name] = np.add.reduceat(share[at], first)
                    if none.any():
                        sums[name][np.logical_and.reduceat(none[at], first)] = np.nan
                yield from by_block(batch, row, sums)

    return run


def pack_pages(columns: Sequence[str]) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """One row for the pages of a block. ``at`` has the places of all targets that other blocks name, one block after the other."""
    def run(key: tuple, pages: pa.Table, named: pa.Table) -> pa.Table:
        pages = pages.sort_by("id")
        ids = pages["id"].to_numpy()
        places = [np.searchsorted(ids, np.frombuffer(t.as_buffer(), np.int64)).astype(np.int32)
                  for t in named.sort_by([("src", "ascending"), ("salt", "ascending")])["target"]]
        return one_row(dst=key[0].as_py(), at=np.concatenate([np.empty(0, np.int32), *places]),
                       **{c: pages[c].to_numpy().astype(PAGE_TYPES.get(c, np.float64)) for c in columns})

    return run


def page_columns(row: pa.RecordBatch | pa.Table, columns: Sequence[str], at: int = 0) -> dict[str, pa.Array]:
    return {c: pa.array(np.frombuffer(row[c][at].as_buffer(), PAGE_TYPES.get(c, np.float64))) for c in columns}


def unpack_pages(columns: Sequence[str]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                yield pa.RecordBatch.from_pydict(page_columns(batch, columns, row))

    return run


def receive(columns: Sequence[str], names: Sequence[str]) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """The pages of a block with the total of the sums sent to each, null where no page with a rank links to it."""
    def run(key: tuple, pages: pa.Table, sent: pa.Table) -> pa.Table:
        out = page_columns(pages, columns)
        at, n = np.frombuffer(pages["at"][0].as_buffer(), np.int32), len(out["id"])
        sent = sent.sort_by([("src", "ascending"), ("salt", "ascending")])
        for name in names:
            sums = np.concatenate([np.empty(0), *(np.frombuffer(s.as_buffer(), np.float64) for s in sent[name])])
            some = ~np.isnan(sums)
            linked = np.zeros(n, np.bool_)
            linked[at[some]] = True
            out[name] = pa.array(np.bincount(at, np.where(some, sums, 0.0), n).astype(np.float64), mask=~linked)
        return pa.table(out)

    return run
