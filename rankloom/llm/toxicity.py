"""Toxicity of texts by a weighted grammar of insults and threats.

A clause is read as a sequence of word classes: insults, words of harm, persons addressed, negations,
verbs of speech and everything else. Small finite-state transducers rewrite the sequence: one marks what is
only reported, one what is denied, one what is aimed at somebody, one finds threats. They are composed
into one machine that says for each clause what was matched. So "he said you were an idiot" and "you are
an idiot" differ, though both hold the same words.

Insults are recognised by their letters, from the start of a word to its end or as far as known. Beginnings
and whole words are weighed by how much likelier they are in documents labelled toxic, so inflected forms
never seen before count as well. How much each kind of match says about a document is learned from others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.session import cut_lineage

#: Word classes in English, German, French and Spanish. Insults here count before any label is seen.
WORDS = {
    "insult": "arschloch bastard bitch cabrón connard connasse crétin cunt depp dickhead dumbass estúpido "
              "fotze gilipollas hurensohn idiot idiota imbécile imbécil jackass loser moron pendejo retard "
              "salaud salope schlampe scum slut stupid trottel twat whore wichser worthless",
    "harm": "burn die hang hurt kill shoot stab strangle töten töte umbringen verbrennen erschießen tuer tuerai crever "
            "matar mataré morir",
    "person": "you your u ur yourself du dich dir dein ihr euch tu te toi vous ton tú ti usted ustedes vosotros",
    "not": "not no never isn't aren't wasn't don't didn't nicht kein keine nie ne pas jamais nunca ni",
    "speech": "said says say told wrote claimed called quoted sagte schrieb nannte behauptete dit écrit appelé dijo escribió llamó",
}
CLASS_OF = {word: name for name, words in WORDS.items() if name != "insult" for word in words.split()}
CLASS_OF |= dict.fromkeys(".!?;\n", "end")
HARM = set(WORDS["harm"].split())
TOKENS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")

#: Transducers: state and symbol read -> next state and symbol written. Other symbols pass unchanged and
#: lead to the state named for "*", or leave the state as it is.
REPORTED = {("", "speech"): ("told", "speech"), ("told", "insult"): ("told", "reported"),
            ("told", "harm"): ("told", "other"), ("told", "end"): ("", "end")}
DENIED = {("", "not"): ("2", "not"), ("2", "*"): ("1", None), ("1", "*"): ("", None), ("2", "insult"): ("", "denied"),
          ("1", "insult"): ("", "denied"), ("2", "harm"): ("", "other"), ("1", "harm"): ("", "other")}
AIMED = {("", "person"): ("you3", "person"), ("you3", "*"): ("you2", None), ("you2", "*"): ("you1", None),
         ("you1", "*"): ("", None), ("you3", "insult"): ("you3", "aimed"), ("you2", "insult"): ("you3", "aimed"),
         ("you1", "insult"): ("you3", "aimed"), ("you3", "person"): ("you3", "person"),
         ("you2", "person"): ("you3", "person"), ("you1", "person"): ("you3", "person"),
         ("you3", "end"): ("", "end"), ("you2", "end"): ("", "end"), ("you1", "end"): ("", "end")}
THREAT = {("", "harm"): ("harm2", "harm"), ("harm2", "*"): ("harm1", None), ("harm1", "*"): ("", None),
          ("harm2", "person"): ("", "threat"), ("harm1", "person"): ("", "threat"),
          ("harm2", "end"): ("", "end"), ("harm1", "end"): ("", "end")}
SYMBOLS = ("other", "insult", "harm", "person", "not", "speech", "end", "reported", "denied", "aimed")
KINDS = ("insult", "aimed", "denied", "reported", "threat")
#: What a match is worth before labels say more, as a multiple of the word's own weight.
PRIOR = np.array([1.0, 1.5, 0.3, 0.3, 1.0, 0.0])
THREAT_WEIGHT = 3.0

#: Most labelled documents looked at for each label, about half for the words and half for the kinds.
SAMPLE = 8000
SHORTEST, LONGEST = 4, 12
LEAST_SEEN, LEAST_FORMS = 6, 3
#: Documents of the usual mix that every word is taken to occur in besides its own.
SHRINK = 10


def compose(*machines: dict) -> dict[tuple[tuple, str], tuple[tuple, str]]:
    """One transducer that passes every symbol through all ``machines`` in turn."""
    start = ("",) * len(machines)
    table, waiting = {}, [start]
    while waiting:
        states = waiting.pop()
        for read in SYMBOLS:
            if (states, read) in table:
                continue
            symbol, after = read, []
            for machine, state in zip(machines, states):
                state, written = machine.get((state, symbol)) or machine.get((state, "*")) or (state, None)
                symbol = written or symbol
                after.append(state)
            table[states, read] = tuple(after), symbol
            waiting.append(tuple(after))
    return table


GRAMMAR = compose(REPORTED, DENIED, AIMED, THREAT)
START = ("",) * 4


@dataclass
class Lexicon:
    """Weights of word beginnings, and of whole words, which end in ``$``."""

    weights: dict[str, float]

    def __post_init__(self) -> None:
        self.heads = {known[:SHORTEST] for known in self.weights}  # of a word of three letters, "$" included

    def weight(self, word: str) -> float:
        """Weight of the longest known beginning of the word, 0 if there is none."""
        word += "$"
        if word[:SHORTEST] not in self.heads:
            return 0.0
        if word in self.weights:
            return self.weights[word]
        for end in range(min(len(word), LONGEST), SHORTEST - 1, -1):
            if word[:end] in self.weights:
                return self.weights[word[:end]]
        return 0.0


def matches(text: str | None, lexicon: Lexicon) -> list[float]:
    """Summed weight of each kind of match in the text, and its number of tokens in hundreds."""
    tokens = TOKENS.findall((text or "").lower())
    total = dict.fromkeys(KINDS, 0.0)
    present = set(tokens)
    insults = {token: lexicon.weight(token) for token in present if token[:SHORTEST] in lexicon.heads or len(token) < SHORTEST}
    insults = {token: weight for token, weight in insults.items() if weight > 0}
    if insults or present & HARM:
        state = START
        for token in tokens:
            read = "insult" if token in insults else CLASS_OF.get(token, "other")
            state, found = GRAMMAR[state, read]
            if found in total:
                total[found] += insults.get(token, THREAT_WEIGHT)
    return [*total.values(), len(tokens) / 100]


def word_counts(docs: DataFrame) -> DataFrame:
    """In how many toxic and other documents each word and each beginning of words occurs."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    counts = (docs.select("toxic", F.explode(words).alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    marked = F.concat("word", F.lit("$"))
    ends = F.sequence(F.lit(SHORTEST), F.least(F.length(marked), F.lit(LONGEST)))
    known = F.array_distinct(F.concat(F.transform(ends, lambda n: F.substring(marked, F.lit(1), n)), F.array(marked)))
    return (counts.where(F.length("word") >= SHORTEST - 1).select(F.explode(known).alias("known"), "toxic", "clean")
            .groupBy("known").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                                  F.count("*").alias("forms")))


def learn_lexicon(docs: DataFrame) -> Lexicon:
    """Weigh words by the labels of ``docs (text, toxic)``: the log of how much likelier toxic texts hold them.

    A beginning counts if several words share it. What starts like a suspicious word is learned too, even if
    harmless, so that only the rest of a word family counts.
    """
    counts = cut_lineage(word_counts(docs))
    whole = counts.where(F.col("known").endswith("$"))
    n = whole.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    weights = {word + "$": 3.0 for word in WORDS["insult"].split()}
    if n["toxic"] and n["clean"]:
        odds = n["toxic"] / n["clean"]
        share = odds / (1 + odds)
        weight = F.log((F.col("toxic") + SHRINK * share) / (F.col("clean") + SHRINK * (1 - share)) / odds)
        weighed = (counts.where(F.col("known").endswith("$") | (F.col("forms") >= LEAST_FORMS))
                   .where(F.col("toxic") + F.col("clean") >= LEAST_SEEN).withColumn("weight", weight))
        head = F.substring("known", 1, SHORTEST)
        suspicious = (weighed.where((F.col("weight") > 1.5) & (F.col("toxic") >= LEAST_SEEN))
                      .select(head.alias("head")).distinct())
        family = weighed.join(suspicious, head == F.col("head"), "left_semi").select("known", "weight").collect()
        weights |= {known: weight if weight > 1 else 0.0 for known, weight in family}
    return Lexicon(weights)


def measure(docs: DataFrame, lexicon: Lexicon, *carried: str) -> DataFrame:
    """Add ``found``, the result of :func:`matches`, to the ``carried`` columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matches(text.as_py(), lexicon) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in carried], pa.array(found, pa.list_(pa.float64()))],
                                             [*carried, "found"])

    kept = docs.select(*carried, "text")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kept.drop("text").dtypes)
    return kept.mapInArrow(run, f"{schema}, found array<double>")


def fit(found: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards ``PRIOR``; the last coefficient is the constant."""
    x = np.column_stack((found, np.ones(len(found))))
    prior = np.append(PRIOR, -3.0)
    pull = np.append(np.full(len(PRIOR), 1.0), 0.01)

    def loss(beta: np.ndarray) -> float:
        z = x @ beta
        return float(weight @ (np.logaddexp(0, z) - toxic * z) + pull @ (beta - prior) ** 2 / 2)

    beta = prior
    for _ in range(100):
        p = np.exp(-np.logaddexp(0, -(x @ beta)))
        slope = x.T @ (weight * (toxic - p)) - pull * (beta - prior)
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(pull)
        change = np.linalg.solve(bend, slope)
        while loss(beta + change) > loss(beta) and np.abs(change).max() > 1e-6:
            change = change / 2
        beta = beta + change
        if np.abs(change).max() < 1e-6:
            break
    return beta


@dataclass
class Model:
    lexicon: Lexicon
    beta: np.ndarray


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from documents ``(doc_id, text)`` and their ``labels (doc_id, toxic)``.

    Of each label the ``SAMPLE`` rows whose hashed id is smallest are drawn before any text moves. Rows
    without text, id or label are ignored. Without documents of both labels the built-in insults and their
    prior worth are all there is.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    drawn = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for y in (0, 1)]
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    sample = cut_lineage(docs.select("doc_id", "text").where("text IS NOT NULL")
                         .join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
                         .select("text", "toxic", half.alias("half")))
    lexicon = learn_lexicon(sample.where("half = 0"))
    rows = measure(sample.where("half = 1"), lexicon, "toxic").collect()
    toxic = np.array([row["toxic"] for row in rows], float)
    if not 0 < toxic.sum() < len(toxic):
        return Model(lexicon, np.append(PRIOR, -3.0))
    weight = np.where(toxic == 1, sizes.get(1, 0) / toxic.sum(), sizes.get(0, 0) / (len(toxic) - toxic.sum()))
    return Model(lexicon, fit(np.array([row["found"] for row in rows]), toxic, weight / weight.mean()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is toxic, for every row.

    The whole text is read. A null or empty text gets the score of a text without matches; equal texts
    get equal scores.
    """
    def probability(found: Column) -> Column:
        logit = F.lit(float(model.beta[-1]))
        for i, b in enumerate(model.beta[:-1]):
            logit = logit + found[i] * float(b)
        return 1 / (1 + F.exp(-logit))

    return measure(docs, model.lexicon, "doc_id").select("doc_id", probability(F.col("found")).alias("score"))
