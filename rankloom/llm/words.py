"""Words and word windows of many texts at once, as 64-bit hashes in numpy arrays.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Those characters are single bytes in UTF-8, so words are found and
hashed on the encoded bytes without making a Python string for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class Words:
    """Word hashes of a batch of texts; the words of text i are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """For every word, the position of its text in the batch."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(int(_BASE), BLOCK + 1)
_DOWN = _powers(pow(int(_BASE), -1, 2**64), BLOCK + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_column(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each text; a null text has no bytes."""
    texts = texts.fill_null("") if texts.null_count else texts
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def text_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Hash every word. ``fold_case`` treats A-Z as a-z."""
    inner = ~is_space(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inner[:-1])) if len(data) else inner
    after = np.concatenate((inner[1:], [False])) if len(data) else inner
    starts = np.flatnonzero(inner & (~before | edge[:-1]))
    ends = np.flatnonzero(inner & (~after | edge[1:])) + 1
    values = _BYTE_VALUES
    if fold_case:
        values = values.copy()
        values[65:91] = values[97:123]
    hashes = np.zeros(len(starts), np.uint64)
    # Words are hashed block by block, so that work arrays stay small however long a text is.
    for at in range(0, len(data), BLOCK):
        part = data[at:at + BLOCK]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[part] * _UP[:len(part)], dtype=np.uint64)))
        lo, hi = np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + len(part))
        s, e = np.maximum(starts[lo:hi], at), np.minimum(ends[lo:hi], at + len(part))
        piece = (sums[e - at] - sums[s - at]) * _DOWN[s - at]
        # a word cut by a block's edge: its later part counts with the power of the bytes before it
        cut = starts[lo:hi] < at
        if cut.any():
            piece[cut] *= np.uint64(pow(int(_BASE), int(at - starts[lo]), 2**64))
        hashes[lo:hi] += piece
    return Words(mixed(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, and the position of its first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = words.hashes[:n].copy()
    for k in range(1, size):
        out = mixed(out * np.uint64(0x100000001B3) + words.hashes[k:n + k])
    last = words.first[1:][words.owner()] - size
    at = np.flatnonzero(np.arange(n) <= last[:n])
    return out[at], at


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its word windows, A-Z folded.

    A text with fewer words than ``size`` has its whole word sequence as its only window, a
    text without words has none.
    """
    words = text_words(data, offsets, fold_case=True)
    hashes, at = windows(words, size)
    bounds = np.searchsorted(at, words.first)
    counts = np.diff(words.first)
    for i, n in enumerate(counts):
        if n >= size:
            yield np.unique(hashes[bounds[i]:bounds[i + 1]])
        elif n:
            whole = words.hashes[words.first[i]:words.first[i + 1]]
            out = whole[:1].copy()
            for h in whole[1:]:
                out = mixed(out * np.uint64(0x100000001B3) + h)
            yield mixed(out + np.uint64(n))
        else:
            yield np.zeros(0, np.uint64)


def slices(batch: pa.RecordBatch, column: str, size: int = 4 * BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes; one long text stays whole."""
    import pyarrow.compute as pc

    lengths = np.nan_to_num(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False).astype(float))
    group = (np.cumsum(lengths) // size).astype(np.int64)
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(group)])) if len(group) else [0, 0]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
