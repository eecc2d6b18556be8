"""The crawl merge as a stored job: link-list state, per-batch deltas and a quarantine table.

The store is log-structured so a micro-batch costs work in proportion to the batch:

* ``apply(batch, tag)`` quarantines the batch's rejected rows and appends the batch's
  own winners (one row per page it touches) as a committed delta. A tag that is already
  committed is skipped, so replaying a batch after a stop changes nothing.
* The current state is the latest compacted state plus the deltas appended after it,
  folded with the same latest-fetch-wins rule. That rule is commutative and idempotent,
  so folding a delta twice or in any order gives the same pages.
* Every ``compact_every`` batches the fold is written as a new state version, which
  records the last delta it includes; reads then skip the folded deltas.

Pages whose winner is 404 or 410 stay in the state as tombstones, so an older fetch that
arrives late cannot bring them back; the link-list view shows status-200 winners only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators import crawls as C
from rankloom.sources.versioned import CommittedAppends, VersionedTable

QUARANTINE_SCHEMA = "crawl_id BIGINT, page_id BIGINT, status INT, reason STRING"
STATE_SCHEMA = "page_id BIGINT, status INT, outlinks_text STRING, crawled_at TIMESTAMP, crawl_id BIGINT"
LIVE_SCHEMA = "page_id BIGINT, outlinks ARRAY<BIGINT>, crawled_at TIMESTAMP, crawl_id BIGINT"


class CrawlStore:
    def __init__(self, spark: SparkSession, root: str, compact_every: int = 10):
        base = root.rstrip("/")
        self.spark = spark
        self.compact_every = compact_every
        self.state = VersionedTable(spark, f"{base}/link_state")
        self.deltas = CommittedAppends(spark, f"{base}/deltas", STATE_SCHEMA)
        self.rejected = CommittedAppends(spark, f"{base}/quarantine", QUARANTINE_SCHEMA)

    def _folded(self) -> int:
        tag = self.state.current_tag()
        return int(tag.split("-", 1)[1]) if tag else 0

    def apply(self, batch: DataFrame, tag: str) -> None:
        if self.deltas.has_tag(tag):
            return
        self.rejected.append(C.quarantine(batch), tag)
        self.deltas.append(C.winners(C.accepted(batch)).select(*C.STATE_COLUMNS), tag)
        if self.deltas.max_seq() - self._folded() >= self.compact_every:
            self.compact()

    def current_state(self) -> DataFrame:
        """Latest winner per page (live pages and tombstones)."""
        pending = self.deltas.read(after=self._folded())
        base = self.state.current()
        rows = pending if base is None else base.select(*C.STATE_COLUMNS).unionByName(pending)
        return C.winners(rows)

    def compact(self) -> None:
        upto = self.deltas.max_seq()
        if upto > self._folded():
            self.state.commit(self.current_state(), f"upto-{upto}")

    def live_links(self) -> DataFrame:
        return C.live_links(self.current_state())

    def quarantine(self) -> DataFrame:
        """Rejected fetches, each once even if it was delivered in several batches."""
        return self.rejected.read().dropDuplicates(["crawl_id"])
