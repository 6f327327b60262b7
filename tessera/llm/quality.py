"""Text quality by attention over passages.

A document is a bag of passages; only the document has a label. Every passage is encoded from its characters and
words, a gated attention layer learns which passages decide the label, and the document's score comes from the
attention-weighted mean of its passages (attention-based multiple-instance learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import held_out, training_texts
from tessera.llm.words import slices, split_words

PASSAGE_WORDS = 64
#: At most this many labelled documents are learned from. Longer ones are learned from as so many parts.
TRAINING_ROWS = 2000
TRAINING_PARTS = 400

_SIGNS = '!"#$%&\'()*+,-./:;<=>?@[\\]^_`{|}~'
_CLASS = np.zeros(256, np.int64)  # 0: control characters
_CLASS[[9, 10, 11, 12, 13, 32]] = 1
_CLASS[48:58] = 2
_CLASS[65:91] = 3
_CLASS[97:123] = 4
_CLASS[128:] = 5
_CLASS[[ord(c) for c in _SIGNS]] = 6 + np.arange(len(_SIGNS))
CLASSES = 6 + len(_SIGNS)
FEATURES = CLASSES + 5


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the first passage of each text. A text without words has one passage."""
    words = split_words(data, offsets)
    per_text = words.per_text()
    passages = np.maximum(-(-per_text // PASSAGE_WORDS), 1)
    first = np.concatenate(([0], np.cumsum(passages)))
    text = np.repeat(np.arange(len(per_text)), per_text)
    place = np.arange(len(text)) - words.first[text]
    owner = first[text] + place // PASSAGE_WORDS
    # characters belong to the passage of the last word that has begun
    opens = np.flatnonzero(np.diff(owner, prepend=-1))
    begun = np.zeros(len(data), np.int64)
    begun[words.starts[opens]] = 1
    passage = owner[opens][np.maximum(np.cumsum(begun) - 1, 0)] if len(opens) else begun
    counts = np.bincount(passage * CLASSES + _CLASS[data], minlength=first[-1] * CLASSES).reshape(-1, CLASSES)
    n_words = np.bincount(owner, minlength=first[-1])
    some = np.maximum(n_words, 1)
    found = words.hashes(fold_case=True)

    def repeats(distance: int) -> np.ndarray:
        same = np.zeros(len(found), bool)
        same[distance:] = (found[distance:] == found[:-distance]) & (text[distance:] == text[:-distance])
        return np.bincount(owner[same], minlength=first[-1]) / some

    length = np.bincount(owner, weights=words.ends - words.starts, minlength=first[-1]) / some
    own = [np.sqrt(repeats(1)), np.sqrt(repeats(2)), np.log1p(length), n_words / PASSAGE_WORDS, n_words == 0]
    shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return np.column_stack([shares, *own]), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageModel:
    """Weights of the encoder, the gated attention and the output, with the scale of the features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @staticmethod
    def fit(features: np.ndarray, first: np.ndarray, target: np.ndarray, steps: int = 200, size: int = 16) -> PassageModel:
        """Learn from documents whose passages are features[first[i]:first[i + 1]]. The same input gives the same model."""
        draw = np.random.default_rng(7)
        shapes = {"encode": (FEATURES, size), "shift": (size,), "tanh": (size, 8), "gate": (size, 8), "attend": (8,), "out": (size,), "bias": (1,)}
        weights = {k: draw.normal(0, 0.3, s) if len(s) > 1 or k in ("attend", "out") else np.zeros(s) for k, s in shapes.items()}
        mean, scale = (features.mean(0), features.std(0) + 0.02) if len(features) else (np.zeros(FEATURES), np.ones(FEATURES))
        model = PassageModel(mean, scale, weights)
        slope, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
        for step in range(1, steps + 1 if len(target) else 1):
            for k, g in model._gradients(features, first, target).items():
                g = g + 1e-4 * weights[k]
                slope[k] = 0.9 * slope[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                weights[k] -= 0.03 * (slope[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return model

    def _forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["shift"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        share = (t * g) @ w["attend"]
        share = np.exp(share - np.maximum.reduceat(share, first[:-1])[owner])
        share /= np.add.reduceat(share, first[:-1])[owner]
        z = np.add.reduceat(share[:, None] * h, first[:-1])
        return {"x": x, "h": h, "t": t, "g": g, "owner": owner, "share": share, "z": z, "p": _sigmoid(z @ w["out"] + w["bias"])}

    def _gradients(self, features: np.ndarray, first: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(features, first)
        error = (f["p"] - target) / len(target)
        dz = (error[:, None] * w["out"])[f["owner"]]
        by_share = (dz * f["h"]).sum(1)
        centre = np.add.reduceat(f["share"] * by_share, first[:-1])[f["owner"]]
        da = f["share"] * (by_share - centre)
        dtg = da[:, None] * w["attend"]
        dt, dg = dtg * f["g"] * (1 - f["t"] ** 2), dtg * f["t"] * f["g"] * (1 - f["g"])
        dh = f["share"][:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T
        dx = dh * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ dx, "shift": dx.sum(0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg,
            "attend": (f["t"] * f["g"]).T @ da, "out": f["z"].T @ error, "bias": error.sum(keepdims=True),
        }

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(features, first)["p"]


def _in_parts(passages: np.ndarray, most: int = TRAINING_PARTS) -> np.ndarray:
    """The features of all passages, where there are more than ``most`` as means over that many runs of neighbours."""
    if len(passages) <= most:
        return passages
    edges = np.arange(most + 1) * len(passages) // most
    return np.add.reduceat(passages, edges[:-1]) / np.diff(edges)[:, None]


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> PassageModel:
    """Learn from at most ``rows`` documents with a label 0 or 1; held-out ids and other labels are left out.

    Only their features come to the session's process, of very long documents as means over neighbouring passages, so
    that memory has a bound. Without labelled rows the model gives 0.5 to every text.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                found, first = encode_passages(data, offsets)
                packed = [_in_parts(found[a:b]).astype("<f4").tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), part.column("target")], ["features", "target"])

    chosen = training_texts(docs, labels, label, rows).mapInArrow(features, "features binary, target double")
    found = chosen.toArrow().sort_by([("features", "ascending"), ("target", "ascending")])
    bags = [np.frombuffer(b, "<f4").reshape(-1, FEATURES) for b in found.column("features").to_pylist()]
    first = np.concatenate(([0], np.cumsum([len(b) for b in bags]))).astype(int)
    stacked = np.concatenate(bags).astype(float) if bags else np.zeros((0, FEATURES))
    model = PassageModel.fit(stacked, first, found.column("target").to_numpy())
    if not bags:
        model.weights["out"][:] = 0
    return model


def score_quality(docs: DataFrame, model: PassageModel, threshold: float = 0.3) -> DataFrame:
    """Score whole texts: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on), one row per input row.

    Null, empty and blank texts count as one empty passage and get the score that the model gives to it. A null
    doc_id is not held out. Only the text decides; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.score(*encode_passages(data, offsets)))], ["doc_id", "score"]
                )

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, model: PassageModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``threshold`` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                yield part.filter(pa.array(model.score(*encode_passages(data, offsets)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
