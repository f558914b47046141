"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages. A small encoder describes each passage, gated
attention learns from document labels alone which passages matter, and the
weighted sum of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.llm.hashing import hashed_words, row_chunks, string_buffers

PASSAGE_BYTES = 1000

# Kinds of bytes: small letters, capitals, digits, spaces, line ends, other
# control characters, non-ASCII characters, then each ASCII mark by itself.
_KINDS = np.full(256, 5, np.int64)
_KINDS[0x61:0x7B], _KINDS[0x41:0x5B], _KINDS[0x30:0x3A] = 0, 1, 2
_KINDS[0x20], _KINDS[0x0A], _KINDS[0x80:] = 3, 4, 6
_MARKS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
_KINDS[_MARKS] = np.arange(7, 7 + len(_MARKS))
N_KINDS, N_COARSE = 7 + len(_MARKS), 8
N_FEATURES = N_KINDS + N_COARSE**2 + 1


def passage_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (features of passages, bounds of rows in them) for runs of rows.

    Features are the square roots of the shares of each kind of byte, of each
    pair of neighbouring kinds, and of words that repeat the word before. An
    empty text has one passage without bytes.
    """
    offsets, data = string_buffers(column)
    for (first, last), (_, words, word_bounds) in zip(row_chunks(offsets), hashed_words(column), strict=True):
        sizes = np.diff(offsets[first : last + 1])
        counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        starts = offsets[first:last] - offsets[first]
        kinds = _KINDS[data[offsets[first] : offsets[last]]]
        passage = np.repeat(bounds[:-1], sizes) + (np.arange(len(kinds)) - np.repeat(starts, sizes)) // PASSAGE_BYTES
        coarse = np.minimum(kinds, N_COARSE - 1)
        pairs = coarse * N_COARSE
        pairs[1:] += coarse[:-1]
        n = int(bounds[-1])
        found = np.hstack([
            np.bincount(passage * N_KINDS + kinds, minlength=n * N_KINDS).reshape(n, -1),
            np.bincount(passage * N_COARSE**2 + pairs, minlength=n * N_COARSE**2).reshape(n, -1)])
        total = np.maximum(1, found[:, :N_KINDS].sum(1, keepdims=True))
        # The words of a row are dealt evenly over its passages.
        n_words = np.diff(word_bounds)
        place = np.arange(len(words)) - np.repeat(word_bounds[:-1], n_words)
        home = np.repeat(bounds[:-1], n_words) + place * np.repeat(counts, n_words) // np.repeat(n_words, n_words)
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        repeated = np.bincount(home[again & (place > 0)], minlength=n) / np.maximum(1, np.bincount(home, minlength=n))
        yield np.sqrt(np.hstack([found / total, repeated[:, None]])).astype(np.float32), bounds


@dataclass
class QualityModel:
    """Gated-attention classifier of bags of passages."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w, first, sizes = self.weights, bounds[:-1], np.diff(bounds)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        logits = (value * gate) @ w["attend"]
        grown = np.exp(logits - np.repeat(np.maximum.reduceat(logits, first), sizes))
        attention = grown / np.repeat(np.add.reduceat(grown, first), sizes)
        bag = np.add.reduceat(h * attention[:, None], first)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["score"] + w["score_bias"], -30, 30)))
        return {"h": h, "value": value, "gate": gate, "attention": attention, "bag": bag, "score": score}

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.spread, -5, 5)

    def score(self, x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each bag."""
        return self._forward(self.scaled(x), bounds)["score"]

    def gradients(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, for scaled features."""
        w, f, sizes = self.weights, self._forward(x, bounds), np.diff(bounds)
        error = (f["score"] - labels) / len(labels)
        by_bag = np.repeat(error, sizes)[:, None] * w["score"]
        by_attention = (f["h"] * by_bag).sum(1)
        mean = np.repeat(np.add.reduceat(f["attention"] * by_attention, bounds[:-1]), sizes)
        by_logit = f["attention"] * (by_attention - mean)
        by_gated = by_logit[:, None] * w["attend"]
        by_value = by_gated * f["gate"] * (1 - f["value"] ** 2)
        by_gate = by_gated * f["value"] * f["gate"] * (1 - f["gate"])
        by_h = f["attention"][:, None] * by_bag + by_value @ w["value"].T + by_gate @ w["gate"].T
        by_input = by_h * (1 - f["h"] ** 2)
        return {
            "encode": x.T @ by_input, "encode_bias": by_input.sum(0), "value": f["h"].T @ by_value,
            "gate": f["h"].T @ by_gate, "attend": (f["value"] * f["gate"]).T @ by_logit,
            "score": f["bag"].T @ error, "score_bias": np.array(error.sum()),
        }


def fit_bags(x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, width: int = 24, steps: int = 400,
             rate: float = 0.01, decay: float = 1e-3) -> QualityModel:
    """Fit by Adam over all bags at once. Without labels the score is 0.5 for all."""
    rng = np.random.default_rng(7)
    shapes = {"encode": (x.shape[1], width), "value": (width, width), "gate": (width, width), "attend": (width,), "score": (width,)}
    weights = {k: rng.normal(0, s[0] ** -0.5, s).astype(np.float32) for k, s in shapes.items()}
    weights |= {"encode_bias": np.zeros(width, np.float32), "score_bias": np.zeros((), np.float32)}
    if not len(labels):
        weights["score"] *= 0
        return QualityModel(np.zeros(x.shape[1]), np.ones(x.shape[1]), weights)
    model = QualityModel(x.mean(0), x.std(0) + 0.01, weights)
    x = model.scaled(x)
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in model.gradients(x, bounds, labels).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
            weights[k] = (weights[k] - rate * (change + decay * weights[k])).astype(np.float32)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def fit_quality_model(docs: DataFrame, labels: DataFrame, most: int = 6000) -> QualityModel:
    """Learn ``labels.quality`` (0 or 1) from the texts of labelled documents.

    Held-out documents are never used. At most ``most`` labelled documents are,
    chosen by a hash of the id; the driver gets their passages' features, not
    their texts. Null labels and labels without a document are ignored.
    """
    chosen = labels.where(F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max("quality").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x, bounds in passage_features(batch.column("text")):
                part = batch.slice(at, len(bounds) - 1)
                at += len(part)
                rows = [x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label").cast(pa.int32()), pa.array(rows, pa.binary())],
                                                 names=["doc_id", "label", "passages"])

    rows = sorted(texts.select("doc_id", "text", "label").mapInArrow(features, "doc_id long, label int, passages binary").collect())
    bags = [np.frombuffer(r.passages, np.float32).reshape(-1, N_FEATURES) for r in rows]
    bounds = np.concatenate([[0], np.cumsum([len(b) for b in bags])]).astype(np.int64)
    return fit_bags(np.concatenate([np.zeros((0, N_FEATURES), np.float32), *bags]), bounds, np.array([r.label for r in rows], np.float32))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every whole text: the probability that it is good.

    Takes ``doc_id, text``; other columns don't matter. Null texts score as
    empty ones. Equal texts have equal scores. Repeated rows each get a row.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(x, bounds) for x, bounds in passage_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *scores]).astype(float))], names=["doc_id", "score"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(score, "doc_id long, score double")
