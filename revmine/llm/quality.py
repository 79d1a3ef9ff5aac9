"""Quality classifier: random-indexing word vectors, pooled, and a small neural network.

Every word place has a fixed random index vector; a word's context vector is the sum of its
neighbours' index vectors over the whole corpus, added up within tasks and then by Spark.
Words and runs of signs are separate tokens, and share ``SLOTS`` vectors by hash, which bounds
the table whatever the vocabulary. A document is pooled into the mean of its tokens' vectors
and the mean product of neighbouring ones, which tells repetition from running text. A
two-layer network judges the pooled vector, and a temperature fitted on texts held back from
training calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.llm.samples import sigmoid, with_scores
from revmine.llm.text import WORDS_AND_SIGNS, Words, mix, slices
from revmine.session import ship_library

SLOTS = 8192
DIMENSIONS = 24
REACH = 2
HIDDEN = 16
_STEPS = 1500
_BATCH = 256


def index_vectors() -> np.ndarray:
    """Sparse random vectors of -1, 0 and 1, one for each slot, and zeros after the last."""
    draw = mix(np.arange((SLOTS + 1) * DIMENSIONS)) % np.uint64(6)
    out = (draw == 0).astype(np.float32) - (draw == 1).astype(np.float32)
    out = out.reshape(SLOTS + 1, DIMENSIONS)
    out[SLOTS] = 0
    return out


def _slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all tokens, and each text's range."""
    words = Words(column, WORDS_AND_SIGNS, lower=False)
    return (words.codes % np.uint64(SLOTS)).astype(np.uint16), words.bounds


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within a task: the summed index vectors of each slot's neighbours."""
    index, total = index_vectors(), np.zeros((SLOTS, DIMENSIONS), np.int64)
    for batch in slices(batches, "text"):
        slots, bounds = _slots(batch.column("text"))
        # Empty places between texts keep their ends from being neighbours.
        gap = REACH * np.arange(1, len(bounds))
        padded = np.full(len(slots) + REACH * len(bounds), SLOTS, np.uint16)
        at = np.arange(len(slots)) + np.repeat(gap, np.diff(bounds))
        padded[at] = slots
        own = index[padded]
        near = np.zeros_like(own)
        for k in range(1, REACH + 1):
            near[k:] += own[:-k]
            near[:-k] += own[k:]
        order = np.argsort(slots, kind="stable")
        found, first = np.unique(slots[order], return_index=True)
        if len(found):
            total[found] += np.add.reduceat(near[at[order]], first, axis=0).astype(np.int64)
    rows = np.flatnonzero(total.any(axis=1))
    yield pa.RecordBatch.from_pydict({"slot": pa.array(rows, pa.int32())} | {f"v{d}": pa.array(total[rows, d]) for d in range(DIMENSIONS)})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit context vectors of all slots, from every row of ``text``; a table of fixed size."""
    ship_library(texts.sparkSession)
    names = [f"v{d}" for d in range(DIMENSIONS)]
    sums = (texts.select("text").mapInArrow(_contexts, "slot int, " + ", ".join(f"{n} long" for n in names))
            .groupBy("slot").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
    out = np.zeros((SLOTS + 1, DIMENSIONS))
    if len(sums):
        out[sums.column("slot").to_numpy()] = np.stack([sums.column(n).to_numpy() for n in names], axis=1)
    index = index_vectors()
    # What all words have around them tells nothing: take off the mean direction, and keep
    # apart words of few occurrences by a share of their own index vector.
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)
    out += 0.5 * index / np.maximum(np.linalg.norm(index, axis=1, keepdims=True), 1) - out[:SLOTS].mean(axis=0)
    out[SLOTS] = 0
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """For each text, the mean token vector and the mean product of neighbours; else zeros."""
    slots, bounds = _slots(column)
    out = np.zeros((len(column), 2 * DIMENSIONS), np.float32)
    size = np.diff(bounds)
    filled = np.flatnonzero(size)
    if len(filled):
        own = vectors[slots]
        next_ = np.zeros_like(own)
        next_[:-1] = own[1:]
        next_[bounds[1:][filled] - 1] = 0
        for half, values in ((slice(0, DIMENSIONS), own), (slice(DIMENSIONS, None), own * next_)):
            out[filled, half] = np.add.reduceat(values, bounds[filled], axis=0, dtype=np.float64) / size[filled, None]
    return out


@dataclass
class Network:
    """Two layers, the scaling of their input, and the calibration of their output."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float
    prior: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.tanh((pooled - self.centre) / self.spread @ first + first_bias) @ second + second_bias

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probabilities of label 1; 0 for texts without words."""
        pooled = pool(column, self.vectors)
        return np.where(pooled.any(axis=1), sigmoid(self.logits(pooled) / self.temperature + self.prior), 0.0)


def train(texts: pa.Array, good: np.ndarray, share: float, vectors: np.ndarray, seed: int = 0) -> Network:
    """Fit the network to texts labelled 0 or 1; ``share`` is that of label 1 in the corpus.

    With one label only, every text with words scores ``share``.
    """
    rng = np.random.default_rng(seed)
    odds = lambda p: float(np.log((p + 1e-9) / (1 - p + 1e-9)))
    width = 2 * DIMENSIONS
    layers = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, HIDDEN), np.zeros(1)]
    if len(np.unique(good)) < 2:
        return Network(vectors, np.zeros(width), np.ones(width), [0 * x for x in layers], 1.0, odds(share))
    x = np.concatenate([pool(b.column("text"), vectors) for b in slices(iter([pa.record_batch({"text": texts})]), "text")])
    net = Network(vectors, x.mean(axis=0), x.std(axis=0) + 1e-6, layers, 1.0, 0.0)
    held = np.arange(len(good)) % 5 == 0
    classes = [np.flatnonzero(~held & (good == y)) for y in (0, 1)]
    if not all(map(len, classes)):
        classes = [np.flatnonzero(good == y) for y in (0, 1)]
    moment = [(np.zeros_like(v), np.zeros_like(v)) for v in layers]
    z = (x - net.centre) / net.spread
    for step in range(1, _STEPS + 1):
        at = np.concatenate([rng.choice(c, _BATCH // 2) for c in classes])
        hidden = np.tanh(z[at] @ layers[0] + layers[1])
        error = (sigmoid(hidden @ layers[2] + layers[3]) - good[at]) / len(at)
        back = error[:, None] * layers[2] * (1 - hidden ** 2)
        slopes = z[at].T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)
        for value, slope, (m, v) in zip(layers, slopes, moment):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            value -= 0.01 * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    # Both labels weigh the same in training; the corpus's share is put in afterwards.
    logit, y = net.logits(x[held]), good[held]
    weight = 1 / np.maximum(1, np.bincount(y, minlength=2))[y]
    loss = lambda t: float(np.sum(weight * np.logaddexp(0, np.where(y == 1, -logit, logit) / t)))
    net.temperature = min(np.geomspace(0.25, 8, 61).tolist(), key=loss) if len(y) else 1.0
    net.prior = odds(share)
    return net


def _score(network):
    return lambda column: network.value.scores(column)


def score_quality(documents: DataFrame, network: Network, threshold: float = 0.7, keep_text: bool = False) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to rows with a ``text``.

    The text itself is returned only with ``keep_text``; columns called like the new ones are
    replaced. A text that is null or has no visible character scores 0.
    """
    return with_scores(documents, _score(documents.sparkSession.sparkContext.broadcast(network)), threshold, keep_text)
