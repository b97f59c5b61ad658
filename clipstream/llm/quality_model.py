"""Quality scores from random-indexing word vectors and a small network.

Every token has a fixed sparse random vector; a token's meaning is the sum of
its neighbours' random vectors over the training texts.  A document is the
mean and the spread of its tokens' vectors, and of the products of neighbouring
ones, which grow where words repeat.  A two-layer network turns that into a
probability, and a temperature fitted on texts it did not train on calibrates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstream.llm.common import labelled_sample, stored

TRAIN_ROWS = 12_000
BUCKETS = 1 << 14
DIMENSIONS = 24
NEIGHBOURS = 2
HIDDEN = 16
EPOCHS = 60
# The sample is dealt into this many tasks; each returns one table of vectors.
TASKS = 12
# Tokens pooled at once, which bounds the memory a long text takes.
CHUNK = 1 << 16
_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")


class _Buckets(dict):
    """Token to bucket, remembered for a while."""

    def __missing__(self, token: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[token] = bucket = crc32(token) % BUCKETS
        return bucket


_buckets = _Buckets()


def token_buckets(text: str | None) -> np.ndarray:
    """A bucket for each run of letters and digits and each run of other signs."""
    tokens = _TOKEN.findall((text or "").encode())
    return np.fromiter(map(_buckets.__getitem__, tokens), np.int64, len(tokens))


def random_vectors() -> np.ndarray:
    """The sparse random vector of each bucket: a few entries of 1 and -1."""
    rng = np.random.default_rng(7)
    signs = rng.choice([-1, 1], (BUCKETS, DIMENSIONS))
    return (signs * (rng.random((BUCKETS, DIMENSIONS)) < 4 / DIMENSIONS)).astype(np.float32)


def _contexts(sample: DataFrame) -> np.ndarray:
    """The sum of neighbouring random vectors for each bucket over the sample."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, total = random_vectors(), np.zeros((BUCKETS, DIMENSIONS))
        for batch in batches:
            for text in batch.column(0).to_pylist():
                ids = token_buckets(text)
                for at in range(0, len(ids), CHUNK):
                    part = ids[at : at + CHUNK]
                    near = np.zeros((len(part), DIMENSIONS), np.float32)
                    for step in range(1, NEIGHBOURS + 1):
                        near[step:] += base[part[:-step]]
                        near[:-step] += base[part[step:]]
                    np.add.at(total, part, near)
        yield pa.RecordBatch.from_arrays([pa.array([total.astype("<f4").tobytes()])], ["v"])

    vectors = np.zeros((BUCKETS, DIMENSIONS))
    for row in sample.select("text").mapInArrow(add, "v binary").toLocalIterator():
        vectors += np.frombuffer(row["v"], "<f4").reshape(BUCKETS, DIMENSIONS)
    return vectors


def pool(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean, spread and neighbour products of a document's token vectors."""
    width = vectors.shape[1]
    sums = np.zeros((3, width))
    for at in range(0, len(ids), CHUNK):
        part = vectors[ids[at : at + CHUNK + 1]]
        own = part[:CHUNK]
        sums[0] += own.sum(axis=0)
        sums[1] += np.einsum("ij,ij->j", own, own)
        sums[2] += np.einsum("ij,ij->j", part[1:], part[:-1])
    mean, square, product = sums / max(len(ids), 1)
    return np.concatenate([mean, np.sqrt(np.maximum(square - mean**2, 0)), product])


@dataclass
class QualityModel:
    """Word vectors, the scaling of pooled vectors, and the network's weights."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def fit_network(pooled: np.ndarray, label: np.ndarray, vectors: np.ndarray) -> QualityModel:
    """Trains on four fifths of the rows and calibrates on the rest."""
    rng = np.random.default_rng(11)
    order = rng.permutation(len(pooled))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    x, y = pooled[used], label[used].astype(float)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - mean) / scale
    layers = [
        rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
        rng.normal(0, 0.25, HIDDEN), np.zeros(1),
    ]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for epoch in range(EPOCHS):
        rate = 0.01 * (1 - epoch / EPOCHS)
        for batch in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            w1, b1, w2, b2 = layers
            inner = np.tanh(x[batch] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -30, 30))) - y[batch]) / len(batch)
            back = np.outer(error, w2) * (1 - inner**2)
            slopes = [x[batch].T @ back + 1e-4 * w1, back.sum(axis=0), inner.T @ error + 1e-4 * w2, [error.sum()]]
            step += 1
            for i, slope in enumerate(map(np.asarray, slopes)):  # Adam
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                fair = np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8
                layers[i] = layers[i] - rate * first[i] / (1 - 0.9**step) / fair
    model = QualityModel(vectors, mean, scale, layers)
    if len(held):
        logits, y = model.logits(pooled[held]), label[held]
        options = np.geomspace(0.25, 8, 41)
        losses = [np.mean(np.logaddexp(0, np.where(y == 1, -logits, logits) / t)) for t in options]
        model.temperature = float(options[int(np.argmin(losses))])
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> QualityModel | None:
    """Fits the model on whole texts of at most ``rows`` labelled documents.

    ``labels`` has doc_id and ``quality`` (0 or 1).  Only tables and vectors
    of fixed or bounded size reach the driver: one vector for each sampled
    document.  Without labels there is no model.
    """
    sample = stored(labelled_sample(docs, labels, "quality", rows).select("text", "label").repartition(TASKS))
    vectors = _contexts(sample)
    vectors -= vectors[vectors.any(axis=1)].mean(axis=0) if vectors.any() else 0
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
    vectors = vectors.astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("array<float>")
    def pooled(texts: pd.Series) -> pd.Series:
        return pd.Series([pool(token_buckets(t), shared.value) for t in texts])

    rows_ = sample.select(pooled("text").alias("x"), "label").collect()
    if not rows_:
        return None
    return fit_network(np.array([r["x"] for r in rows_]), np.array([r["label"] for r in rows_]), vectors)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``score``: the probability of good quality.

    NULL and empty texts are scored as documents without tokens; without a
    model every score is 0.5.  No row is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for texts in batches:
            if model is None or not len(texts):
                yield pd.Series([0.5] * len(texts), dtype=float)
                continue
            pooled = np.stack([pool(token_buckets(t), model.vectors) for t in texts])
            yield pd.Series(model.score(pooled))

    return docs.withColumn("score", score("text"))
