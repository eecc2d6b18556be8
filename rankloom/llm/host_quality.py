"""Document quality rules whose strictness depends on the host that a document comes from.

Every document is measured and tested against fixed rules. Failures are then counted per host, and
a host's failure rate is shrunk towards the rate of all hosts with a beta prior fitted to the hosts
themselves, so that a host with few documents isn't judged by chance. A document is dropped when
the odds from its own failures, weighed with its host's rate, say that it is junk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.words import byte_column, is_space, slices, text_words, windows
from rankloom.session import cut_lineage

FEATURES = ("doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long")
SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\v\f\r"

#: Rules besides the base rules: name, condition for failing, and how many times likelier a junk
#: document fails than a clean one.
SOFT_RULES: list[tuple[str, str, float]] = [
    ("symbols", "n_symbols * 10 > n_words", 200.0),
    ("repeated_lines", "n_dup_lines >= 3 AND n_dup_lines * 100 > n_words", 5.0),
    ("word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words", 5.0),
    ("repeated_words", "10 * n_repeat_words > 3 * n_words", 3.0),
]


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """Count words, characters, symbols and repetitions of every whole text.

    A null text has no words. ``n_repeat_words`` counts the words inside three-word windows that
    occur twice or more; ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                counts = count_features(rows["text"])
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].cast(pa.int64()), rows["host"], *map(pa.array, counts)],
                    [field.split()[0] for field in FEATURES.split(", ")])

    return docs.select("doc_id", F.col(host).cast("string").alias("host"), "text").mapInArrow(run, FEATURES)


def count_features(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = byte_column(texts)
    words = text_words(data, offsets)

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])

    symbols = np.zeros(256, bool)
    symbols[list(SYMBOLS)] = True
    hashes, at = windows(words, 3)
    owner = words.owner()
    # Windows that are equal in one text are neighbours once sorted by text and hash.
    keys = hashes ^ (owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = at[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(at) else at
    repeated = np.zeros(len(words.hashes) + 2, bool)
    for k in range(3):
        repeated[twice + k] = True
    repeats = np.bincount(owner[np.flatnonzero(repeated)], minlength=len(texts))
    return [np.diff(words.first), total(~is_space(data) & ((data & 0xC0) != 0x80)), total(symbols[data]),
            np.array([repeated_lines(t) for t in texts.to_pylist()], np.int64), repeats]


def repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def base_failed() -> Column:
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def host_rates(features: DataFrame) -> DataFrame:
    """Failure rate of each host, ``(host, n_docs, n_failed, rate)``, shrunk by a fitted beta prior.

    The prior's mean and strength are the moments of the hosts' own rates; only those sums of one
    pass over the host table are needed. A null host is a host of its own.
    """
    any_failed = base_failed()
    for _, condition, _ in SOFT_RULES:
        any_failed = any_failed | F.expr(condition)
    hosts = features.groupBy("host").agg(F.count("*").alias("n_docs"),
                                         F.sum(any_failed.cast("long")).alias("n_failed"))
    share = F.col("n_failed") / F.col("n_docs")
    m = hosts.agg(F.sum("n_docs").alias("n"), F.sum("n_failed").alias("failed"), F.count("*").alias("hosts"),
                  F.sum(F.col("n_docs") * share * share).alias("squares")).first()
    if not m["n"]:
        return hosts.withColumn("rate", F.lit(0.0))
    mean = (m["failed"] + 0.5) / (m["n"] + 1)
    between = max(m["squares"] / m["n"] - (m["failed"] / m["n"]) ** 2, 0.0)
    # What chance alone would spread the rates is not a difference between hosts.
    between = max(between - mean * (1 - mean) * m["hosts"] / m["n"], 1e-6)
    strength = min(max(mean * (1 - mean) / between - 1, 2.0), 1e6)
    return hosts.withColumn("rate", (F.col("n_failed") + strength * mean) / (F.col("n_docs") + strength))


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure every document and decide whether it stays.

    Returns the columns of :func:`measure`, ``base_failed``, the host's ``host_rate`` and ``kept``:
    false if a base rule fails, else true unless the document fails soft rules and these and the
    host's rate make junk likelier than not. A document that fails nothing always stays. Repeated
    rows get equal verdicts.
    """
    features = cut_lineage(measure(docs, host))
    rates = host_rates(features).select(F.col("host").alias("rated"), F.col("rate").alias("host_rate"))
    odds, failed = F.col("host_rate") / (1 - F.col("host_rate")), F.lit(False)
    for _, condition, weight in SOFT_RULES:
        odds = odds * F.when(F.expr(condition), weight).otherwise(1.0)
        failed = failed | F.expr(condition)
    return (features.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left").drop("rated")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~(failed & (odds > 1))))
