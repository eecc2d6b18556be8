"""Byte-level BPE encoding and decoding as DuckDB queries inside Spark tasks.

Encoding: every distinct piece of text is a set of rows, one per token position. Neighbouring rows
join the merge table, and a recursive query contracts each piece's leftmost pair of lowest rank
until no pair can be merged. Decoding joins ids with the vocabulary and puts the bytes together in
order. Spark splits the documents over tasks; a task keeps results for a bounded number of pieces.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rankloom.llm.vocabulary import PATTERN, read_ranks
from rankloom.llm.words import slices

CACHE_ENTRIES = 300_000
LONGEST_CACHED = 200
PIECES_PER_QUERY = 60_000
_AMBIGUOUS = re.compile(r"\s (?:\s|\Z)|\0")
_WORD_START = re.compile(r"(?= \S)")
_PIECES = regex.compile(PATTERN)

#: Each round contracts, in every piece, the leftmost pair of lowest rank.
CONTRACT_SQL = """
WITH RECURSIVE contraction(piece, pos, token, live) AS (
    SELECT piece, pos, token, true FROM start
  UNION ALL
    (WITH places AS MATERIALIZED (
        SELECT piece::BIGINT << 16 | pos AS place, token FROM contraction WHERE live),
     pairs AS MATERIALIZED (
        SELECT place, token, before, m.merged::BIGINT << 16 | (place & 65535) AS score
        FROM (SELECT place, token, lead(place) OVER (ORDER BY place) AS next, lead(token) OVER (ORDER BY place) AS after,
                     lag(place) OVER (ORDER BY place) AS before FROM places) p
        LEFT JOIN merges m ON m.lhs = p.token AND m.rhs = p.after AND next >> 16 = place >> 16),
     lowest AS (
        SELECT place >> 16 AS piece, min(score) AS best, (place >> 16) << 16 | (min(score) & 65535) AS pick
        FROM pairs GROUP BY place >> 16)
    SELECT piece::INT, place & 65535, CASE WHEN pick = place THEN (best >> 16)::INT ELSE token END, best IS NOT NULL
    FROM pairs JOIN lowest ON piece = place >> 16
    WHERE before IS DISTINCT FROM pick OR best IS NULL)
)
SELECT piece, list(token ORDER BY pos) AS ids FROM contraction WHERE NOT live GROUP BY piece ORDER BY piece
"""

#: The same for long pieces, with several contractions a round where their order can't matter. A merge
#: is steady if no pair that it creates has a lower rank: all its places are contracted, every second
#: one where they overlap. Of other merges, those places are contracted that have none before them
#: within reach, which is twice the longest token.
CONTRACT_LONG_SQL = """
WITH RECURSIVE contraction(piece, pos, token, live) AS (
    SELECT piece, pos, token, true FROM start
  UNION ALL
    SELECT piece, pos, CASE WHEN taken THEN best ELSE token END, best IS NOT NULL
    FROM (
        SELECT *, lag(taken) OVER (PARTITION BY piece ORDER BY pos) AS swallowed
        FROM (
            SELECT *, hit AND CASE
                WHEN steady THEN (nth - coalesce(max(CASE WHEN NOT hit THEN nth END) OVER earlier, 0)) % 2 = 1
                ELSE pos - coalesce(max(CASE WHEN hit THEN pos END) OVER earlier, -1 - $reach) > $reach END AS taken
            FROM (
                SELECT *, coalesce(merged = best, false) AS hit
                FROM (
                    SELECT p.*, m.merged, m.steady, min(m.merged) OVER (PARTITION BY piece) AS best
                    FROM (SELECT piece, pos, token, lead(token) OVER places AS after, row_number() OVER places AS nth
                          FROM contraction WHERE live WINDOW places AS (PARTITION BY piece ORDER BY pos)) p
                    LEFT JOIN merges m ON m.lhs = p.token AND m.rhs = p.after))
            WINDOW earlier AS (PARTITION BY piece ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))
    WHERE swallowed IS NOT TRUE
)
SELECT piece, list(token ORDER BY pos) AS ids FROM contraction WHERE NOT live GROUP BY piece ORDER BY piece
"""

DECODE_SQL = """
SELECT run, unhex(string_agg(bytes, '' ORDER BY pos)) AS bytes
FROM tokens JOIN vocabulary USING (token) GROUP BY run ORDER BY run
"""


class Codec:
    """One worker's DuckDB database with the merge table and vocabulary of a rank file."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        unsteady = {ranks[part] for t, rank in ranks.items() for i in range(1, len(t)) for part in (t[:i], t[i:])
                    if ranks.get(part, -1) > rank}
        lhs, rhs, merged = (pa.array(x, pa.int32()) for x in zip(*pairs))
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.fill("merges", {"lhs": lhs, "rhs": rhs, "merged": merged,
                             "steady": [pair[2] not in unsteady for pair in pairs]})
        self.fill("vocabulary", {"token": pa.array(ranks.values(), pa.int32()), "bytes": [t.hex() for t in ranks]})
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.reach = 2 * max(map(len, ranks))
        self.pieces, self.parts = Cache(self.contract_and_decode), Cache(self.split_and_encode)

    def fill(self, table: str, columns: dict) -> None:
        self.db.register("rows", pa.table(columns))
        self.db.execute(f"CREATE TABLE {table} AS SELECT * FROM rows")
        self.db.unregister("rows")

    def query(self, sql: str, table: str, columns: dict, result: str, **values) -> pa.ChunkedArray:
        self.db.register(table, pa.table(columns))
        out = self.db.sql(sql, params=values or None).to_arrow_table()[result]
        self.db.unregister(table)
        return out

    def contract(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of each piece; a piece that is a token needs no merging."""
        raw = [p.encode() for p in pieces]
        out = [np.array([self.ranks[r]], "<u4").tobytes() if r in self.ranks else b"" for r in raw]
        todo = [i for i, r in enumerate(raw) if r and not out[i]]
        short = [i for i in todo if len(raw[i]) <= LONGEST_CACHED]
        groups = [(CONTRACT_SQL, {}, short[at:at + PIECES_PER_QUERY]) for at in range(0, len(short), PIECES_PER_QUERY)]
        groups += [(CONTRACT_LONG_SQL, {"reach": self.reach}, [i]) for i in todo if len(raw[i]) > LONGEST_CACHED]
        for sql, values, group in groups:
            sizes = np.array([len(raw[i]) for i in group])
            ends = np.cumsum(sizes)
            start = {"piece": np.repeat(np.arange(len(group), dtype=np.int32), sizes),
                     "pos": np.arange(ends[-1]) - np.repeat(ends - sizes, sizes),
                     "token": self.of_byte[np.frombuffer(b"".join([raw[i] for i in group]), np.uint8)]}
            for i, ids in zip(group, unpacked(self.query(sql, "start", start, "ids", **values)), strict=True):
                out[i] = ids
        return out

    def decode(self, runs: list[bytes]) -> list[bytes]:
        """Bytes of runs of packed ids."""
        ids, sizes = np.frombuffer(b"".join(runs), "<u4"), np.array([len(r) // 4 for r in runs])
        tokens = {"run": np.repeat(np.arange(len(runs)), sizes), "pos": np.arange(len(ids)),
                  "token": ids.astype(np.int32)}
        return self.query(DECODE_SQL, "tokens", tokens, "bytes").to_pylist()

    def contract_and_decode(self, pieces: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Ids of each piece, and the bytes that these ids stand for."""
        ids = self.contract(pieces)
        return ids, self.decode(ids)

    def split_and_encode(self, parts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """The same for text parts, each split by the vocabulary's pattern."""
        return self.pieces.apply([_PIECES.findall(p) for p in parts])

    def encode_and_decode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Packed ids of whole texts, and the bytes of these ids. Ids are decoded once for each distinct piece."""
        return self.parts.apply([word_parts(t) for t in texts])


class Cache:
    """Ids and decoded bytes of keys met before, at most CACHE_ENTRIES of them between batches."""

    def __init__(self, compute: Callable[[list[str]], tuple[list[bytes], list[bytes]]]):
        self.compute, self.known = compute, {}

    def apply(self, rows: list[list[str]]) -> tuple[list[bytes], list[bytes]]:
        """Put the results for each row's keys together."""
        keys = set().union(*rows)
        missing = [k for k in keys if k not in self.known]
        if len(self.known) + len(missing) > CACHE_ENTRIES:
            self.known = {k: self.known[k] for k in keys.difference(missing)}
        if missing:
            self.known.update(zip(missing, zip(*self.compute(missing)), strict=True))
        ids, decoded = [], []
        for row in rows:
            if len(row) == 1:
                found = self.known[row[0]]
                ids.append(found[0])
                decoded.append(found[1])
            else:
                found = list(map(self.known.__getitem__, row))
                ids.append(b"".join([f[0] for f in found]))
                decoded.append(b"".join([f[1] for f in found]))
        for k in missing:
            if len(k) > LONGEST_CACHED:
                del self.known[k]
        return ids, decoded


def unpacked(lists: pa.ChunkedArray) -> Iterator[bytes]:
    """Each list of ids as packed little-endian 32-bit integers."""
    for chunk in lists.chunks:
        edges = (chunk.offsets.to_numpy() * 4).tolist()
        packed = chunk.values.to_numpy().astype("<u4").tobytes()
        yield from (packed[a:b] for a, b in zip(edges, edges[1:]))


def word_parts(text: str) -> list[str]:
    """Cut a text in front of spaces that start a word, where the split pattern always cuts too."""
    if _AMBIGUOUS.search(text):
        return _WORD_START.split(text)
    return text.replace(" ", "\0 ").split("\0")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The worker's own codec for a rank file."""
    return Codec(path)


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns ``(doc_id, n_tokens, ids, decoded)``: ``ids`` packed as little-endian 32-bit integers,
    ``decoded`` the bytes of the text. A null text counts as empty and has no ids; repeated rows
    each give a row; a null ``doc_id`` stays null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = codec(ranks_path)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, decoded = tables.encode_and_decode([t or "" for t in rows["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].cast(pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                    ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")
