"""Stored volume records with a correction feed applied batch by batch.

Log-structured like the crawl store: ``apply(updates, tag)`` appends only the batch's
latest value per (term, volume) as a committed delta, and every ``compact_every``
batches the records are rewritten with the deltas folded in. The fold keeps, for every
(term, volume), the value of the greatest update id, so it is commutative and
idempotent: a redelivered row or batch, or a batch applied late, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.operators import volumes as V
from rankloom.sources.versioned import CommittedAppends, VersionedTable

DELTA_SCHEMA = "update_id BIGINT, term STRING, volume_id STRING, value BIGINT"


class VolumeStore:
    def __init__(self, spark: SparkSession, root: str, compact_every: int = 10):
        base = root.rstrip("/")
        self.spark = spark
        self.compact_every = compact_every
        self.state = VersionedTable(spark, f"{base}/records")
        self.deltas = CommittedAppends(spark, f"{base}/updates", DELTA_SCHEMA)

    def _folded(self) -> int:
        tag = self.state.current_tag()
        return int(tag.split("-", 1)[1]) if tag else 0

    def initialize(self, records: DataFrame) -> None:
        """Store ``(term, count, volume_ids)`` records as the starting state (once)."""
        if self.state.current_tag() is None:
            self.state.commit(V.flat_from_records(records), "upto-0")

    def apply(self, updates: DataFrame, tag: str) -> None:
        if self.deltas.has_tag(tag):
            return
        latest = V.latest_updates(updates).select("update_id", "term", "volume_id", "value")
        self.deltas.append(latest, tag)
        if self.deltas.max_seq() - self._folded() >= self.compact_every:
            self.compact()

    def current_flat(self) -> DataFrame:
        pending = self.deltas.read(after=self._folded())
        base = self.state.current()
        if base is None:
            base = self.spark.createDataFrame(
                [], "term STRING, volume_id STRING, occurrences BIGINT, update_id BIGINT, count BIGINT")
        return V.upsert_entries(base, pending)

    def compact(self) -> None:
        upto = self.deltas.max_seq()
        if upto > self._folded():
            self.state.commit(self.current_flat(), f"upto-{upto}")

    def records(self) -> DataFrame:
        return V.records_from_flat(self.current_flat()).select(
            "term", "count", F.col("volume_ids"))
