"""Writing token sequences as binary shards in a shuffled order that needs no sort of the data.

A keyed Feistel network permutes the numbers 0 to N - 1: it encrypts a sequence's number, again
and again until the result is below N, and the result is the sequence's slot in training order.
Slots are split into ranges, a task per range, and every sequence takes the same number of bytes,
so slot s lies in shard ``s // per_shard`` at byte ``(s % per_shard) * stride``. A reader can
start at any slot.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from rankloom.llm.packing import cut, stream_starts, token_table
from rankloom.llm.vocabulary import read_ranks
from rankloom.llm.words import mixed

ROUNDS = 6
MANIFEST = ("slot long, sequence_id long, shard long, byte_offset long, n_tokens long, ids_crc32 long, "
            "doc_ids array<long>")


def slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """Slot of each sequence number; over 0 to ``total`` - 1 this is a permutation set by ``key``."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask, width = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))

    def encrypt(x: np.ndarray) -> np.ndarray:
        left, right = x >> width, x & mask
        for k in keys:
            left, right = right, left ^ (mixed(right + k) & mask)
        return (left << width) | right

    out = encrypt(numbers.astype(np.uint64))
    while (outside := out >= np.uint64(total)).any():
        out[outside] = encrypt(out[outside])
    return out.astype(np.int64)


def write_shards(docs: DataFrame, vocabulary: str, folder: str, length: int = 2048, end_id: int = 1, key: int = 1,
                 per_shard: int = 4096) -> DataFrame:
    """Pack documents into sequences and write them to ``folder`` in training order.

    Ids are stored as little-endian 16-bit integers if the vocabulary allows, else 32-bit; the
    last sequence is padded with ``end_id``. Returns the manifest, a row per sequence. The shards
    are written when the manifest is computed. Each is written under a temporary name and then
    renamed, so a task that runs again after a lost executor replaces it with equal bytes.

    ``folder`` is a URI that ``pyarrow.fs`` can open on every executor. Null texts count as empty;
    an empty table gives no shards.
    """
    tokens = token_table(docs, vocabulary, end_id)
    total_tokens = stream_starts(tokens)[1]
    total = -(-total_tokens // length)
    width = 2 if max(read_ranks(vocabulary).values()) < 1 << 16 and end_id < 1 << 16 else 4
    shards = max(1, -(-total // per_shard))
    tasks = min(shards, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = slots(batch["sequence_id"].to_numpy(), total, key)
            # Token ids pack better on their own than among the shuffle's other columns.
            ids = [zlib.compress(np.frombuffer(x.as_buffer(), "<u4").astype(f"<u{width}").tobytes(), 1) for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array((slot // per_shard * tasks // shards).astype(np.int32)), pa.array(slot),
                 batch["offset"], batch["sequence_id"], batch["doc_id"], pa.array(ids, pa.binary())],
                ["task", "slot", "offset", "sequence_id", "doc_id", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out = ShardWriter(store, base, per_shard, length * width, np.array([end_id], f"<u{width}").tobytes())
        for batch in batches:
            done = [row for piece in batch.to_pylist() for row in out.add(piece | {"ids": zlib.decompress(piece["ids"])})]
            if done:
                yield manifest(done)
        if last := out.finish():
            yield manifest(last)

    def manifest(rows: list[dict]) -> pa.RecordBatch:
        schema = pa.schema([(n, pa.int64()) for n in ("slot", "sequence_id", "shard", "byte_offset", "n_tokens",
                                                      "ids_crc32")] + [("doc_ids", pa.list_(pa.int64()))])
        return pa.RecordBatch.from_pylist(rows, schema)

    placed = (cut(tokens, length).select("sequence_id", "offset", "doc_id", "ids")
              .mapInArrow(place, "task int, slot long, offset long, sequence_id long, doc_id long, ids binary"))
    return (placed.repartitionById(tasks, "task").sortWithinPartitions("slot", "offset")
            .drop("task").mapInArrow(write, MANIFEST))


class ShardWriter:
    """Writes pieces that arrive in slot order to shard files, one sequence in memory at a time."""

    def __init__(self, store: fs.FileSystem, base: str, per_shard: int, stride: int, padding: bytes):
        self.store, self.base, self.per_shard, self.stride, self.padding = store, base, per_shard, stride, padding
        self.slot, self.parts, self.docs, self.sequence = None, [], [], None
        self.shard, self.file, self.temporary = None, None, None

    def add(self, piece: dict) -> list[dict]:
        """Take the next piece; returns the manifest row of the sequence that it completes, if any."""
        done = self.flush() if piece["slot"] != self.slot else []
        self.slot, self.sequence = piece["slot"], piece["sequence_id"]
        self.parts.append(piece["ids"])
        self.docs.append(piece["doc_id"])
        return done

    def flush(self) -> list[dict]:
        if self.slot is None:
            return []
        shard, place = divmod(self.slot, self.per_shard)
        if shard != self.shard:
            self.close()
            self.shard, self.temporary = shard, f"{self.base}/.{shard:08d}-{uuid.uuid4().hex}"
            self.file = self.store.open_output_stream(self.temporary)
        ids = b"".join(self.parts)
        self.file.write(ids + self.padding * ((self.stride - len(ids)) // len(self.padding)))
        row = {"slot": self.slot, "sequence_id": self.sequence, "shard": shard, "byte_offset": place * self.stride,
               "n_tokens": len(ids) // len(self.padding), "ids_crc32": zlib.crc32(ids), "doc_ids": self.docs}
        self.slot, self.parts, self.docs = None, [], []
        return [row]

    def close(self) -> None:
        if self.file:
            self.file.close()
            self.store.move(self.temporary, shard_path(self.base, self.shard))
            self.file = None

    def finish(self) -> list[dict]:
        last = self.flush()
        self.close()
        return last


def shard_path(base: str, shard: int) -> str:
    return f"{base.rstrip('/')}/shard-{shard:08d}.bin"


def read_slots(folder: str, first: int, count: int, length: int = 2048, per_shard: int = 4096,
               width: int = 2) -> Iterator[np.ndarray]:
    """Yield the token ids of ``count`` slots from ``first`` on, reading only their bytes."""
    store, base = fs.FileSystem.from_uri(folder)
    stride, slot = length * width, first
    while slot < first + count:
        shard, place = divmod(slot, per_shard)
        here = min(per_shard - place, first + count - slot)
        with store.open_input_file(shard_path(base, shard)) as file:
            data = file.read_at(here * stride, place * stride)
        yield from np.frombuffer(data, f"<u{width}").reshape(-1, length)
        slot += here
