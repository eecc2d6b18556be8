"""Language of texts whose words may switch language, by a linear-chain conditional random field.

Every word gets scores from its affixes, character n-grams and itself as a lexicon entry; learned
transitions tie neighbouring words together, and forward-backward gives each word's probability of being in
each language. A text's language is the one with the largest share of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.llm.words import mixed, slices
from rankloom.session import cut_lineage

FEATURES = 1 << 16
#: Words in one chain. Longer texts are a row of chains, all of which count.
CHAIN = 64
CACHED_WORDS = 300_000
LONGEST_WORD = 40
#: Documents to learn a language from, however many languages there are.
LEAST_DOCS = 50
UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of letter strings and the position of each feature's word.

    A word's features are itself, its 2- and 3-grams with its ends marked, and its first and last three letters.
    """
    marked = [f"^{w}$" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.array([len(w) for w in marked], np.int64)
    owner, ends = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes)
    place = np.arange(len(codes)) - np.repeat(ends - sizes, sizes)
    left = np.repeat(ends, sizes) - np.arange(len(codes))
    hashes, owners, run = [], [], mixed(codes)
    for size in (2, 3, 4):
        run = mixed(run[:-1] * np.uint64(31) + codes[size - 1:])
        # Runs of four count only at a word's ends, as affixes.
        at = np.flatnonzero((left[:len(run)] >= size) if size < 4 else
                            (left[:len(run)] == size) | ((place[:len(run)] == 0) & (left[:len(run)] > size)))
        hashes.append(run[at])
        owners.append(owner[at])
    if words:
        hashes.append(np.add.reduceat(mixed(codes + (place.astype(np.uint64) << np.uint64(32))), ends - sizes))
        owners.append(np.arange(len(words)))
    return (np.concatenate(hashes) % np.uint64(FEATURES)).astype(np.int64), np.concatenate(owners)


def words_of(text: str | None) -> list[str]:
    """A text's words in lower case. The letters of long ones, as of texts without spaces, are cut into consecutive words."""
    words = (text or "").lower().split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    out: list[str] = []
    for w in words:
        if len(w) <= LONGEST_WORD:
            out.append(w)
        else:
            letters = "".join(_LETTERS.findall(w))
            out += [letters[i:i + LONGEST_WORD] for i in range(0, len(letters), LONGEST_WORD)]
    return out


class Lexicon:
    """Numbers distinct words; ``fresh`` has the letters of those that are new."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self.size, self.fresh = 0, []

    def sequences(self, texts: list[str | None]) -> list[np.ndarray]:
        """Numbers of each text's words that have letters."""
        rows = [words_of(t) for t in texts]
        for w in set().union(*rows).difference(self.numbers):
            letters = w if w.isalpha() else "".join(_LETTERS.findall(w))
            self.numbers[w] = self.size if letters else -1
            if letters:
                self.fresh.append(letters)
                self.size += 1
        found = [np.fromiter(map(self.numbers.__getitem__, row), np.int64, len(row)) for row in rows]
        return [f[f >= 0] for f in found]


def chains(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Cut sequences into rows of CHAIN words, padded with -1, and say which sequence each is from."""
    counts = [-(-len(s) // CHAIN) for s in sequences]
    out = np.full((sum(counts), CHAIN), -1, np.int64)
    at = 0
    for s, k in zip(sequences, counts):
        out[at:at + k].reshape(-1)[:len(s)] = s
        at += k
    return out, np.repeat(np.arange(len(sequences)), counts)


def marginals(scores: np.ndarray, present: np.ndarray, transitions: np.ndarray,
              moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward-backward over rows of word scores.

    Returns every word's label probabilities and, if ``moves`` is set, the expected transitions.
    """
    n, length, k = scores.shape
    factor = np.exp(scores - scores.max(2, keepdims=True))
    factor[~present] = 1.0
    step = np.exp(transitions).astype(scores.dtype)
    forward, backward = np.empty_like(factor), np.ones_like(factor)
    state = factor[:, 0]
    forward[:, 0] = state = state / state.sum(1, keepdims=True)
    for t in range(1, length):
        state = (state @ step) * factor[:, t]
        forward[:, t] = state = state / state.sum(1, keepdims=True)
    state = backward[:, -1]
    for t in range(length - 1, 0, -1):
        # Padding at a row's end must not weigh on its words.
        state = np.where(present[:, t, None], (state * factor[:, t]) @ step.T, 1.0)
        backward[:, t - 1] = state = state / state.sum(1, keepdims=True)
    share = forward * backward
    share /= share.sum(2, keepdims=True)
    if not moves:
        return share, None
    pair = np.einsum("nti,ij,ntj->ntij", forward[:, :-1], step, factor[:, 1:] * backward[:, 1:])
    pair *= present[:, 1:, None, None] / pair.sum((2, 3), keepdims=True)
    return share, pair.sum((0, 1))


def draw(labelled: DataFrame, max_docs: int) -> DataFrame:
    """``(text, lang)`` of an equal number of documents for each language, in random order."""
    counts = cut_lineage(labelled.groupBy("lang").agg(F.count("*").alias("n")))
    share = max(max_docs // max(counts.count(), 1), LEAST_DOCS)
    # About twice as many as needed are ranked, not all documents of a language.
    near = (labelled.select("text", "lang", F.xxhash64("doc_id", "text").alias("draw")).join(F.broadcast(counts), "lang")
            .where(F.pmod("draw", F.lit(1 << 30)) * F.col("n") < 2 * share * (1 << 30)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return near.withColumn("place", place).where(F.col("place") <= share).orderBy("draw", "lang").select("text", "lang")


def train(labelled: DataFrame, max_docs: int = 1500, rounds: int = 12, rate: float = 0.15) -> Model:
    """Fit the field on about ``max_docs`` whole documents of ``labelled (doc_id, text, lang)``.

    Every language has an equal part in them, of LEAST_DOCS or more, or all its documents if it has fewer. The
    sample is the same for the same rows. A document's words all carry its language.
    """
    sample = draw(labelled.where("text IS NOT NULL AND lang IS NOT NULL"), max_docs).collect()
    languages = sorted({r["lang"] for r in sample})
    if not languages:
        return Model([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)))
    lexicon, k = Lexicon(), len(languages)
    rows, owner = chains(lexicon.sequences([r["text"] for r in sample]))
    truth = np.array([languages.index(r["lang"]) for r in sample])[owner]
    order = np.random.default_rng(0).permutation(len(rows))
    weights, transitions = np.zeros((FEATURES, k)), np.eye(k)
    energy, energy_t = np.full((FEATURES, k), 1e-8), np.full((k, k), 1e-8)
    flat, word_of = word_features(lexicon.fresh)
    flat, size = flat[np.argsort(word_of, kind="stable")], np.bincount(word_of, minlength=lexicon.size)
    first = np.concatenate(([0], np.cumsum(size)))
    for _ in range(rounds):
        for part in np.array_split(order, max(1, len(order) // 512)):
            if not len(part):
                continue
            words, present = rows[part], rows[part] >= 0
            used, where = np.unique(words[present], return_inverse=True)
            at = np.repeat(first[used] - np.concatenate(([0], np.cumsum(size[used])[:-1])), size[used])
            features = flat[np.arange(size[used].sum()) + at]
            word = np.repeat(np.arange(len(used)), size[used])
            scores = np.zeros((*words.shape, k))
            emission = np.stack([np.bincount(word, weights[features, c], len(used)) for c in range(k)], 1)
            scores[present] = emission[where]
            share, moves = marginals(scores, present, transitions, moves=True)
            gap = np.eye(k)[truth[part]][:, None, :] - share
            by_word = np.stack([np.bincount(where, gap[present][:, c], len(used)) for c in range(k)], 1)
            slope = np.stack([np.bincount(features, by_word[word, c], FEATURES) for c in range(k)], 1)
            slope = slope / present.sum() - 1e-6 * weights
            observed = np.diag(np.bincount(truth[part], np.maximum(present.sum(1) - 1, 0), k))
            slope_t = (observed - moves) / present.sum() - 1e-4 * transitions
            energy += slope ** 2
            energy_t += slope_t ** 2
            weights += rate * slope / np.sqrt(energy)
            transitions += rate * slope_t / np.sqrt(energy_t)
    return Model(languages, weights.astype(np.float32), transitions)


class Labeller:
    """Applies a model in one task; word scores are kept for a bounded number of words."""

    def __init__(self, model: Model):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.lexicon, self.scores = Lexicon(), np.zeros((0, len(self.model.languages)), np.float32)

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        if len(self.lexicon.numbers) > CACHED_WORDS:
            self.clear()
        sequences = self.lexicon.sequences(texts)
        if self.lexicon.fresh:
            features, word = word_features(self.lexicon.fresh)
            scores = [np.bincount(word, self.model.weights[features, c], len(self.lexicon.fresh))
                      for c in range(len(self.model.languages))]
            self.scores = np.concatenate((self.scores, np.stack(scores, 1).astype(np.float32)))
            self.lexicon.fresh = []
        rows, owner = chains(sequences)
        totals = np.zeros((len(texts), len(self.model.languages)))
        for at in range(0, len(rows), 4096):
            words = rows[at:at + 4096]
            present = words >= 0
            share = label_shares(np.where(present[..., None], self.scores[words], np.float32(0)), present, self.model.transitions)
            np.add.at(totals, owner[at:at + 4096], share)
        best = totals.argmax(1) if totals.shape[1] else np.zeros(len(texts), int)
        return [(self.model.languages[b], min(float(t[b] / t.sum()), 1.0)) if t.sum() else (UNKNOWN, 0.0)
                for b, t in zip(best, totals)]


def label_shares(scores: np.ndarray, present: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Sum of every row's word probabilities per label."""
    return (marginals(scores, present, transitions)[0] * present[..., None]).sum(1)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row; ``score`` is the mean probability of the language per word.

    Only the text is looked at, all of it. A null text or one without letters is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(shared.value)
        for batch in batches:
            for rows in slices(batch, "text"):
                found = labeller.label(rows["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].cast(pa.int64()), pa.array([f[0] for f in found], pa.string()),
                     pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
