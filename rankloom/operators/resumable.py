"""A rank iteration that survives a stop: every finished round is saved with its number.

State location layout (all written with Spark, nothing is ever deleted)::

    <state>/rounds/round-0007-<uuid>/   parquet vector of round 7
    <state>/progress/                   commit log: one row per saved round or result

A round counts as finished only once its commit row exists, so a stop while a round
is being written leaves an orphan folder and that round is computed again into a new
folder on restart: no round is applied twice or skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.operators.pagerank import Mode, PreparedGraph, iterate, start_vector

_PROGRESS_SCHEMA = "kind STRING, round BIGINT, path STRING, setup STRING"


class RoundStore:
    def __init__(self, spark: SparkSession, location: str, setup: str):
        self.spark = spark
        self.root = location.rstrip("/")
        self.setup = setup

    @property
    def _progress(self) -> str:
        return f"{self.root}/progress"

    def _log(self) -> list:
        try:
            rows = self.spark.read.schema(_PROGRESS_SCHEMA).parquet(self._progress).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        for r in rows:
            if r["setup"] != self.setup:
                raise ValueError(f"state at {self.root} belongs to another run: {r['setup']} != {self.setup}")
        return rows

    def _commit(self, kind: str, k: int, path: str) -> None:
        row = self.spark.createDataFrame([(kind, k, path, self.setup)], _PROGRESS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._progress)

    def last_round(self) -> tuple[int, str] | None:
        rounds = [r for r in self._log() if r["kind"] == "round"]
        if not rounds:
            return None
        best = max(rounds, key=lambda r: r["round"])
        return int(best["round"]), best["path"]

    def result_path(self) -> str | None:
        done = [r for r in self._log() if r["kind"] == "result"]
        return done[-1]["path"] if done else None

    def save_round(self, df: DataFrame, k: int) -> DataFrame:
        path = f"{self.root}/rounds/round-{k:04d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        self._commit("round", k, path)
        return self.spark.read.parquet(path)

    def save_result(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/result-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        self._commit("result", -1, path)
        return self.spark.read.parquet(path)

    def read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)


class Stopped(RuntimeError):
    """Raised when a run stops after its round budget; starting it again resumes."""


def resume_iterate(graph: PreparedGraph, modes: Sequence[Mode], iterations: int, store: RoundStore,
                   max_rounds: int | None = None) -> DataFrame:
    """Continue the iteration after the last saved round; return the final vector.

    ``max_rounds`` bounds the rounds computed by this call (a time-boxed run); when the
    budget ends before the last round, :class:`Stopped` is raised after saving.
    """
    last = store.last_round()
    if last is None:
        ranks = store.save_round(start_vector(graph, modes), 0)
        done = 0
    else:
        done, path = last
        ranks = store.read(path)
    target = iterations if max_rounds is None else min(iterations, done + max_rounds)
    ranks = iterate(graph, modes, target, start=ranks, start_round=done, cut=store.save_round)
    if target < iterations and graph.n > 0:
        raise Stopped(f"stopped after round {target} of {iterations}")
    return ranks.select("id", "dead", *[F.col(m.name) for m in modes])
