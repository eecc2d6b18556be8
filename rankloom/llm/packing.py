"""Packing documents into fixed-length token sequences by concatenating and cutting.

All documents' tokens form one long stream, cut every ``length`` tokens. No task sees the
stream: a first pass encodes the documents and stores, with each, how many tokens its task
wrote before it; the totals per task then give every task its place in the stream, and a
second pass cuts each document where a sequence ends. Nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.vocabulary import encode_texts
from rankloom.llm.words import slices
from rankloom.session import scratch_path

TOKENS = "doc_id long, part int, before long, n_tokens long, ids binary"
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


def token_table(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Encode every whole text once, append ``end_id`` and store the result in the shared folder.

    ``ids`` holds little-endian 32-bit integers. ``before`` counts the tokens that the same
    task wrote earlier. A null text has ``end_id`` alone; a row's null id stays null.
    """
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text"):
                ids = encode_texts(rows["text"].to_pylist(), vocabulary, end_id)
                sizes = np.array([len(x) // 4 for x in ids])
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].cast(pa.int64()), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts),
                     pa.array(sizes), pa.array(ids, pa.binary())], ["doc_id", "part", "before", "n_tokens", "ids"])

    path = scratch_path(spark, "tokens")
    (docs.select("doc_id", "text").mapInArrow(encode, TOKENS)
     .write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", "5").parquet(path))
    return spark.read.parquet(path)


def stream_starts(tokens: DataFrame) -> tuple[dict[int, int], int]:
    """Where each writing task's tokens begin in the whole stream, and the stream's length.

    One number per task reaches the driver, however many documents there are.
    """
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    starts, total = {}, 0
    for row in sorted(totals, key=lambda r: r["part"]):
        starts[row["part"]] = total
        total += row["n"]
    return starts, total


def pack(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the stream of all documents' tokens into sequences of ``length`` tokens.

    Returns a row per piece of a document: its place in the document (``start``, ``length``), its
    place in the sequences (``sequence_id``, ``offset``), its packed ``ids`` and their CRC-32.
    Every sequence but the last is full. Repeated rows are packed as often as they occur, a
    null text as an empty one, and an empty table gives no pieces.
    """
    return cut(token_table(docs, vocabulary, end_id), length)


def cut(tokens: DataFrame, length: int) -> DataFrame:
    """The second pass of :func:`pack` over a stored token table."""
    starts = tokens.sparkSession.sparkContext.broadcast(stream_starts(tokens)[0])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["n_tokens"].to_numpy()
            at = batch["before"].to_numpy() + np.array([starts.value[p] for p in batch["part"].to_pylist()], np.int64)
            count = (at + n - 1) // length - at // length + 1
            row = np.repeat(np.arange(len(n)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            sequence = at[row] // length + nth
            begin = np.maximum(sequence * length, at[row])
            size = np.minimum((sequence + 1) * length, (at + n)[row]) - begin
            start = begin - at[row]
            views = [memoryview(x.as_buffer()) for x in batch["ids"]]
            ids = [bytes(views[r][4 * s:4 * (s + k)]) for r, s, k in zip(row.tolist(), start.tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(start), pa.array(size),
                 pa.array([zlib.crc32(x) for x in ids], pa.int64()), pa.array(n[row]), pa.array(sequence),
                 pa.array(begin - sequence * length), pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    return tokens.mapInArrow(pieces, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """Join the pieces of each sequence: ``(sequence_id, n_tokens, doc_ids, ids)``.

    A sequence has at most ``length`` pieces, so each group is bounded.
    """
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (pieces.groupBy("sequence_id").agg(ordered.alias("p"))
            .select("sequence_id",
                    F.aggregate("p", F.lit(0).cast("long"), lambda a, x: a + x["length"]).alias("n_tokens"),
                    F.col("p.doc_id").alias("doc_ids"),
                    F.aggregate("p", F.lit(b"").cast("binary"), lambda a, x: F.concat(a, x["ids"])).alias("ids")))
