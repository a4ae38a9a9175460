"""Text quality classifier: a linear support vector machine on Naive Bayes features.

A text is the set of its hashed n-grams: runs of four bytes, and runs of three word shapes
(case, marks, and whether a word or line was just said). Each n-gram is scaled by its class
log-count ratio, the evidence it gives by itself; a hinge-loss model on the scaled and
normalised features is then fitted by dual coordinate descent. Margins are turned into
probabilities by a logistic fit.

The model is fitted on at most ``SAMPLE_ROWS`` labelled texts, chosen by a hash of their id
from all labelled rows. All texts are then scored whole in one pass.

Defined results for odd input: null and empty texts have no features and score what the
model says of no evidence; rows without a label are not used for fitting; with labels of one
class only, or none, every score is that class's share (0.5 for none). Repeated rows get
equal scores. Only the named columns are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
SAMPLE_ROWS = 6_000
EPOCHS = 12
COST = 1.0
PIECE = 1 << 20


def features(text: str | None) -> np.ndarray:
    """The distinct n-gram buckets of a text."""
    data = (text or "").encode()
    if not data:
        return np.empty(0, np.int32)
    seen = np.zeros(BUCKETS, bool)
    padded = np.frombuffer(b"  " + data + b"  ", np.uint8).astype(np.uint32)
    for at in range(0, len(padded) - 3, PIECE):
        part = padded[at : at + PIECE + 3]
        grams = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        seen[(grams * np.uint32(2654435761)) >> np.uint32(15)] = True
    shapes = np.array(_shapes(data), np.uint32)
    if len(shapes) > 2:
        grams = shapes[:-2] * 256 + shapes[1:-1] * 16 + shapes[2:] + 77_777
        seen[(grams * np.uint32(2246822519)) >> np.uint32(15)] = True
    return np.flatnonzero(seen).astype(np.int32)


def _shapes(data: bytes) -> list[int]:
    """A number under 16 per word: upper case, a mark at the end, and repeats of words or lines."""
    out, lines = [], set()
    for line in data.split(b"\n"):
        again = 8 * (line in lines)
        lines.add(line)
        before = b""
        for word in line.split():
            out.append((len(word) > 2 and word.isupper()) + 2 * (not word[-1:].isalnum() and word[-1] < 128) + 4 * (word == before) + again)
            before = word
    return out


@dataclass
class Model:
    weights: np.ndarray
    ratios: np.ndarray
    slope: float
    offset: float

    def score(self, found: np.ndarray) -> float:
        norm = np.sqrt((self.ratios[found] ** 2).sum()) or 1.0
        margin = (self.weights[found] * self.ratios[found]).sum() / norm + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def fit(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """``labels`` are 0 or 1; the last weight is the bias."""
    good = labels == 1
    share = good.mean() if len(labels) else 0.5
    if not len(labels) or good.all() or not good.any():
        odds = 40.0 * (share - 0.5) if len(labels) else 0.0
        return Model(np.zeros(BUCKETS + 1), np.zeros(BUCKETS), 0.0, odds)
    counts = np.ones((2, BUCKETS))
    for found, label in zip(rows, labels, strict=True):
        counts[int(label), found] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    ratios = np.log(counts[1] / counts[0])
    scaled = [ratios[found] / (np.sqrt((ratios[found] ** 2).sum()) or 1.0) for found in rows]
    # Both classes weigh the same in total, however rare one is.
    cap = COST * np.where(good, 0.5 / share, 0.5 / (1 - share))
    signs = np.where(good, 1.0, -1.0)
    weights, alpha = np.zeros(BUCKETS + 1), np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            found, values = rows[i], scaled[i]
            slack = signs[i] * (weights[found] @ values + weights[-1]) - 1
            now = min(max(alpha[i] - slack / (values @ values + 1), 0.0), cap[i])
            if now != alpha[i]:
                step = (now - alpha[i]) * signs[i]
                weights[found] += step * values
                weights[-1] += step
                alpha[i] = now
    margins = np.array([weights[f] @ v + weights[-1] for f, v in zip(rows, scaled, strict=True)])
    return Model(weights, ratios, *_logistic(margins, good))


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(good | margin), by Newton steps with a slight pull to slope 2, offset 0."""
    x, w, prior = np.stack([margins, np.ones_like(margins)]), np.array([2.0, 0.0]), np.array([2.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        gradient = x @ (p - good) + (w - prior)
        w = w - np.linalg.solve((x * (p * (1 - p))) @ x.T + np.eye(2), gradient)
    return max(float(w[0]), 0.1), float(w[1])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> Model:
    """Fit on the labelled documents; ``labels`` holds the rows that may be learned from."""
    chosen = (
        labels.where(F.col(label).isNotNull())
        .select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(SAMPLE_ROWS)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(value.as_py()).tobytes() for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], names=["label", "found"])

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("label", "text").mapInArrow(run, "label int, found binary").toArrow()
    rows = [np.frombuffer(value, np.int32) for value in sample.column("found").to_pylist()]
    return fit(rows, sample.column("label").to_numpy())


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score)``: how likely each text is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(features(value.as_py())) for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
