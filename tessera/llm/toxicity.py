"""Toxic texts, also where their words are disguised.

A disguised word is taken as the output of a noisy channel: letters become look-alike signs, are repeated, or are set
apart. Its possible readings form a character lattice, and a Viterbi search picks the reading that a character model
of the whole corpus finds likeliest. The restored words then are weighed by a logistic model of the labels.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import held_out, training_texts
from tessera.llm.tables import stored
from tessera.llm.words import slices

#: At most this many labelled documents are learned from, and at most so many words get a weight.
TRAINING_ROWS = 8000
LEXICON = 3000

#: Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
_EDGES = ".,;:?!\"'()[]{}<>*#%&$|=/\\"
_WORDS = re.compile(r"[^\W\d_]+")
_SIGNED = re.compile(r"(?<!\S)(?=[^\s0-9@$!|+(€£._*-]*[0-9@$!|+(€£._*-])\S+")
#: Letters set apart, without and with signs that stand for letters.
_APART = [re.compile(rf"(?<!\w){letter}(?:[ .*_-]{letter}(?!\w)){{2,}}") for letter in (r"\w", r"[\w@$!|+(€£]")]
_STRETCHED = re.compile(r"(\w)\1\1")

#: Character classes: 0 for what parts words, 1 to 26 for a to z, 27 for any other letter.
_CLASSES = 28
_BYTE_CLASS = np.zeros(256, np.uint8)
_BYTE_CLASS[97:123] = _BYTE_CLASS[65:91] = np.arange(1, 27)
_BYTE_CLASS[192:] = 27
_CONTINUED = np.zeros(256, bool)
_CONTINUED[128:192] = True


def _class_of(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_CLASSES**3, np.int64)
    for batch in batches:
        for _, data, _ in slices(batch):
            c = _BYTE_CLASS[data[~_CONTINUED[data]]].astype(np.int32)
            total += np.bincount((c[:-2] * _CLASSES + c[1:-1]) * _CLASSES + c[2:], minlength=len(total)) if len(c) > 2 else 0
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after two others, counted over all texts."""
    counts = docs.select("text").mapInArrow(_count_triples, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    triples = np.zeros(_CLASSES**3)
    for cell, n in counts.toLocalIterator():  # _CLASSES ** 3 rows at most
        triples[cell] = n
    triples = triples.reshape(_CLASSES, _CLASSES, _CLASSES)
    triples[:, 0, :] = triples[:, 0, :].sum(0)  # what came before the last word says nothing
    pairs = triples.sum(0) + 0.1
    pairs /= pairs.sum(1, keepdims=True)
    return np.log((triples + 2 * pairs) / (triples.sum(2, keepdims=True) + 2))


@dataclass
class Restorer:
    """Reads disguised words under a letter model."""

    letters: np.ndarray
    #: Log probabilities of the channel: a sign for a letter, a letter once more, a sign that only parts letters.
    sign: float = -0.5
    again: float = -0.5
    filler: float = -1.0
    _table: list = field(default_factory=list, repr=False)

    def __post_init__(self) -> None:
        self._table = self.letters.tolist()
        self.read = functools.lru_cache(200_000)(self._read)

    def _options(self, letter: str, before: str) -> list[tuple[str, int, float]]:
        found = [(r, _class_of(r), self.sign) for r in LOOKALIKES.get(letter, "")]
        if letter.isalpha():
            found.append((letter, _class_of(letter), 0.0))
        elif not letter.isdigit():
            found.append(("", 0, self.filler))
        if letter == before:
            found.append(("", 0, self.again))
        return found or [("", 0, 4 * self.filler)]

    def _read(self, text: str) -> str:
        """The likeliest reading of a text without spaces, as one word."""
        table, before = self._table, ""
        best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for letter in text:
            after: dict[tuple[int, int], tuple[float, tuple]] = {}
            for restored, kind, cost in self._options(letter, before):
                for (a, b), (value, path) in best.items():
                    if restored:
                        state, value, path = (b, kind), value + cost + table[a][b][kind], (path, restored)
                    else:
                        state, value = (a, b), value + cost
                    if state not in after or after[state][0] < value:
                        after[state] = (value, path)
            best, before = after, letter
        path = max((value + table[a][b][0], path) for (a, b), (value, path) in best.items())[1]
        read = []
        while path:
            path, letter = path
            read.append(letter)
        return "".join(reversed(read))

    def words(self, text: str) -> set[str]:
        """The distinct words of a text in lower case, and the readings of the disguised ones."""
        text = text.lower()
        found = set(_WORDS.findall(text))
        odd = {w for w in found if _STRETCHED.search(w)} if _STRETCHED.search(text) else set()
        odd.update(re.sub(r"[ .*_-]", "", w) for apart in _APART for w in apart.findall(text))
        for word in set(_SIGNED.findall(text)):
            word = word.strip(_EDGES)
            if not word.isalpha() and _WORDS.search(word):
                odd.add(word)
        found.update(map(self.read, odd))
        return found


@dataclass
class ToxicityModel:
    restorer: Restorer
    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        known = self.weights.keys() & self.restorer.words(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(sorted(self.weights[w] for w in known)), -30, 30))))


def _logistic(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, size: int, steps: int = 1000) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression on sparse 0/1 features, by accelerated gradient steps."""
    weights, ahead, bias, bias_ahead = np.zeros(size), np.zeros(size), 0.0, 0.0
    busiest = np.bincount(rows, minlength=1).max(initial=1) + 1
    # both labels weigh the same in total, and rare words take longer steps
    weight = np.where(target > 0, 0.5 / max(target.sum(), 1), 0.5 / max((1 - target).sum(), 1))
    share = np.bincount(columns, weights=weight[rows], minlength=size)
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(rows, weights=ahead[columns], minlength=len(target)) + bias_ahead, -30, 30)))
        error = (p - target) * weight
        slope = np.bincount(columns, weights=error[rows], minlength=size) + 2e-5 * ahead
        new = ahead - 4 / busiest * slope / share
        new_bias = bias_ahead - 4 / busiest * error.sum()
        pull = step / (step + 3)
        ahead, bias_ahead = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS, lexicon_size: int = LEXICON) -> ToxicityModel:
    """Learn word weights from at most ``rows`` documents with a label 0 or 1, and the letter model from all texts.

    Held-out ids and other labels are left out. Words get a weight if they are in several toxic documents and far
    more often there than elsewhere, ``lexicon_size`` words at most, the clearest ones first. Without toxic rows every text gets the same low score.
    """
    letters = letter_model(docs)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters)
        for batch in batches:
            words = [sorted(restorer.words(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.list_(pa.string())), batch.column("target")], ["words", "target"])

    sample = stored(training_texts(docs, labels, label, rows).mapInArrow(read, "words array<string>, target double"))
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("target"), F.lit(0.0))).first()
    share = (toxic + 1) / (total + 2)
    counted = sample.select("target", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("target").alias("toxic"), F.count("*").alias("n")
    )
    lead = F.col("toxic") - F.col("n") * (1 + share) / 2
    lexicon = [r.word for r in counted.where((F.col("toxic") >= 4) & (lead > 0)).orderBy(lead.desc(), "word").limit(lexicon_size).collect()]
    if not lexicon:
        return ToxicityModel(Restorer(letters), {}, float(np.log(share / (1 - share))))
    known = F.array_intersect("words", F.lit(lexicon))
    seen = sample.select("target", F.array_sort(known).alias("known")).collect()  # ``rows`` rows at most
    seen.sort()  # sums don't depend on the order in which Spark returns rows
    place = {w: k for k, w in enumerate(lexicon)}
    pairs = np.array([(i, place[w]) for i, r in enumerate(seen) for w in r.known])
    weights, bias = _logistic(pairs[:, 0], pairs[:, 1], np.array([r.target for r in seen]), len(lexicon))
    return ToxicityModel(Restorer(letters), dict(zip(lexicon, weights.tolist())), float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Score whole texts: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on), one row per input row.

    Null and empty texts have no words and get the model's lowest common score. A null doc_id is not held out. Only
    the text decides; other columns are ignored.
    """

    weights, bias, letters = model.weights, model.bias, model.restorer.letters

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(Restorer(letters), weights, bias)
        for batch in batches:
            scores = [own.score(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
