"""A table that many batches are merged into: one stored state and the batches appended since.

``fold`` brings the rows of several batches together (the latest version of a row, a sum, the
earliest and latest time). A batch costs work in proportion to its own size; every
``compact_every`` batches the fold is stored as the new state, so a read folds the state with
a few batches, never with the whole history. A tag is merged once, also across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rankloom.sources.versioned import CommittedAppends, VersionedTable


class FoldedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str, fold: Callable[[DataFrame], DataFrame],
                 compact_every: int = 10):
        base = root.rstrip("/")
        self.fold = fold
        self.compact_every = compact_every
        self.state = VersionedTable(spark, f"{base}/state")
        self.batches = CommittedAppends(spark, f"{base}/batches", schema)

    def _folded(self) -> int:
        tag = self.state.current_tag()
        return int(tag.split("-", 1)[1]) if tag else 0

    def has_tag(self, tag: str) -> bool:
        return self.batches.has_tag(tag)

    def next_version(self) -> int:
        """A number that grows with every merged batch, for folds that keep the latest row."""
        return self.batches.max_seq() + 1

    def merge(self, rows: DataFrame, tag: str) -> None:
        if self.batches.append(rows, tag) and self.batches.max_seq() - self._folded() >= self.compact_every:
            self.compact()

    def current(self) -> DataFrame:
        folded, state = self._folded(), self.state.current()
        if state is not None and self.batches.max_seq() == folded:
            return state
        pending = self.batches.read(after=folded)
        return self.fold(pending if state is None else state.unionByName(pending))

    def compact(self) -> None:
        upto = self.batches.max_seq()
        if upto > self._folded():
            self.state.commit(self.current(), f"upto-{upto}")
