"""Toxicity: subword embeddings averaged into a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a misspelling that
was never seen shares most of its vector with the known word. Vectors of a passage's words
are averaged and a linear softmax judges the mean; embeddings and softmax are trained
together. A document is as toxic as its worst passage, which keeps a few words from being
averaged away in a long text. Only documents are labelled, so training starts with all
passages of toxic documents and goes on with the worst one of each.

For scoring, the softmax is applied to each n-gram's vector once. As everything between is an
average, a passage's score is then the mean of its words' scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revmine.llm.samples import fit_scale, sigmoid, with_scores
from revmine.llm.text import ALPHANUMERIC, Words, mix, ranges, slices

BUCKETS = 1 << 17
DIMENSIONS = 8
PASSAGE = 6
GRAMS = (3, 4, 5, 6)
_ROUNDS = 12
_STEPS = 50
_BATCH = 1024
_WORDS = 5000
_EDGE = 1


def subwords(words: Words | Sample, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of words, and where each word's begin.

    Words are led and ended by a mark; the whole word is an n-gram too.
    """
    size = words.ends[which] - words.starts[which]
    padded = size + 2
    ends = np.cumsum(padded)
    starts = ends - padded
    letters = np.full(int(padded.sum()) + max(GRAMS), _EDGE, np.uint64)
    letters[ranges(starts + 1, size)] = words.data[ranges(words.starts[which], size)]
    word = np.repeat(np.arange(len(which)), padded)
    left = np.repeat(ends, padded) - np.arange(len(word))
    owner, bucket = [np.arange(len(which))], [words.codes[which]]
    code = np.zeros(len(word), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        code = (code + letters[n - 1:n - 1 + len(word)] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
        if n in GRAMS:
            whole = left >= n
            owner.append(word[whole])
            bucket.append(code[whole])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    bucket = (mix(np.concatenate(bucket)) % np.uint64(BUCKETS)).astype(np.int64)[order]
    return bucket, np.searchsorted(owner[order], np.arange(len(which)))


class Sample:
    """The words of the learning texts as numbers of distinct words, which are kept once.

    ``word`` has the number of each occurrence, ``bounds`` each text's range of them. Distinct
    words are ordered by code and have ``data``, ``starts``, ``ends`` and ``codes`` as ``Words`` do.
    """

    def __init__(self, texts: pa.Array):
        spelled: dict[int, bytes] = {}
        codes, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for part in slices(iter([pa.record_batch({"text": texts})]), "text"):
            words = Words(part.column("text"), ALPHANUMERIC)
            own, first = np.unique(words.codes, return_index=True)
            for code, a, b in zip(own.tolist(), words.starts[first].tolist(), words.ends[first].tolist()):
                if code not in spelled:
                    spelled[code] = words.data[a:b].tobytes()
            codes.append(words.codes)
            sizes.append(np.diff(words.bounds))
        self.codes = np.sort(np.fromiter(spelled, np.uint64, len(spelled)))
        self.word = np.concatenate([np.searchsorted(self.codes, c).astype(np.int32) for c in codes])
        self.bounds = np.cumsum(np.concatenate(sizes))
        letters = [spelled[c] for c in self.codes.tolist()]
        self.data = np.frombuffer(b"".join(letters), np.uint8)
        self.ends = np.cumsum(np.fromiter(map(len, letters), np.int64, len(letters)))
        self.starts = np.append(0, self.ends)[:-1]


def passages(bounds: np.ndarray, size: int = PASSAGE) -> tuple[np.ndarray, np.ndarray]:
    """First words of all passages, and each text's range of passages, given its range of words."""
    count = -(-np.diff(bounds) // size)
    starts = np.repeat(bounds[:-1], count) + size * ranges(np.zeros_like(count), count)
    return starts, np.concatenate([[0], np.cumsum(count)])


def _means(values: np.ndarray, starts: np.ndarray, stop: int) -> np.ndarray:
    sizes = np.diff(np.append(starts, stop))
    return np.add.reduceat(values, starts, axis=0) / (sizes[:, None] if values.ndim > 1 else sizes)


def _word_scores(grams: np.ndarray, words: Words | Sample, which: np.ndarray) -> np.ndarray:
    """Each word's mean over its n-grams; some thousand words at a time, which bounds memory."""
    out = np.empty(len(which))
    for a in range(0, len(which), _WORDS):
        bucket, starts = subwords(words, which[a:a + _WORDS])
        out[a:a + _WORDS] = _means(grams[bucket], starts, len(bucket))
    return out


@dataclass
class Model:
    """Log-odds of each n-gram bucket and of a passage, and the document's logistic curve."""

    grams: np.ndarray
    offset: float
    slope: float
    shift: float

    def logits(self, words: Words) -> np.ndarray:
        """The worst passage's log-odds in each text; minus infinity without words."""
        _, which, back = np.unique(words.codes, return_index=True, return_inverse=True)
        return self.worst(_word_scores(self.grams, words, which)[back], words.bounds)

    def worst(self, score: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The same, given the score of each word."""
        out = np.full(len(bounds) - 1, -np.inf)
        if len(score):
            first, bounds = passages(bounds)
            filled = np.flatnonzero(np.diff(bounds))
            # A passage ends where the next begins, in the next text too.
            out[filled] = np.maximum.reduceat(_means(score, first, len(score)), bounds[filled]) + self.offset
        return out

    def scores(self, words: Words) -> np.ndarray:
        """Probabilities that texts are toxic; 0 for texts without words."""
        logits = self.logits(words)
        filled = np.isfinite(logits)
        return np.where(filled, sigmoid(self.slope * np.where(filled, logits, 0) + self.shift), 0.0)


def train(texts: pa.Array, toxic: np.ndarray, share: float, rounds: int = _ROUNDS, seed: int = 0) -> Model:
    """Fit the model to texts labelled 0 or 1; ``share`` is that of label 1 in the corpus.

    With one label only, every text with words scores ``share``.
    """
    rng = np.random.default_rng(seed)
    if len(np.unique(toxic)) < 2:
        return Model(np.zeros(BUCKETS), 0.0, 0.0, float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    words = Sample(texts)
    held = np.arange(len(toxic)) % 5 == 0
    first, bounds = passages(words.bounds)
    last = np.append(first[1:], len(words.word))
    text = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    squares = [np.full(BUCKETS, 1e-8, np.float32), np.full_like(softmax, 1e-8), np.full_like(bias, 1e-8)]
    learn = np.flatnonzero(~held[text])
    for turn in range(rounds):
        for _ in range(_STEPS):
            batch = rng.choice(learn, min(_BATCH, len(learn)), replace=False)
            size = last[batch] - first[batch]
            which, back = np.unique(words.word[ranges(first[batch], size)], return_inverse=True)
            bucket, starts = subwords(words, which)
            grams = np.diff(np.append(starts, len(bucket)))
            begin = np.cumsum(size) - size
            mean = _means(_means(vectors[bucket], starts, len(bucket))[back], begin, len(back))
            odds = mean @ softmax + bias
            p = np.exp(odds - odds.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(batch)), toxic[text[batch]]] -= 1
            # Back through both averages to the n-grams.
            to_word = np.repeat((p @ softmax.T) / size[:, None], size, axis=0)
            per_word = np.stack([np.bincount(back, to_word[:, d], len(which)) for d in range(DIMENSIONS)], axis=1) / grams[:, None]
            spread = np.repeat(per_word, grams, axis=0)
            used, slot = np.unique(bucket, return_inverse=True)
            gradient = np.stack([np.bincount(slot, spread[:, d], len(used)) for d in range(DIMENSIONS)], axis=1)
            squares[0][used] += (gradient ** 2).mean(axis=1)
            vectors[used] -= 0.5 * gradient / np.sqrt(squares[0][used])[:, None]
            for value, own, slope in ((softmax, squares[1], mean.T @ p), (bias, squares[2], p.sum(axis=0))):
                own += slope ** 2
                value -= 0.1 * slope / np.sqrt(own)
        model = Model((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float64), float(bias[1] - bias[0]), 1.0, 0.0)
        if turn < rounds - 1:
            learn = _chosen(model, words, first, text, toxic, ~held, rng)
    logit = model.worst(_word_scores(model.grams, words, np.arange(len(words.codes)))[words.word], words.bounds)
    use = np.isfinite(logit) & (held if len(np.unique(toxic[held & np.isfinite(logit)])) == 2 else True)
    weight = 1 / np.maximum(1, np.bincount(toxic[use], minlength=2))[toxic]
    model.slope, model.shift = fit_scale(logit[use], toxic[use], weight[use])
    return model


def _chosen(model: Model, words: Sample, first: np.ndarray, text: np.ndarray, toxic: np.ndarray, use: np.ndarray,
            rng: np.random.Generator) -> np.ndarray:
    """The worst passage of each text, often, and for clean texts also some others."""
    score = _word_scores(model.grams, words, np.arange(len(words.codes)))[words.word]
    passage = _means(score, first, len(score))
    order = np.lexsort((-passage, text))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order)) - np.searchsorted(text[order], text[order])
    clean = (toxic[text] == 0) & ((place < 2) | (rng.random(len(text)) < 0.15))
    worst = np.flatnonzero((toxic[text] == 1) & (place == 0) & use[text])
    return np.concatenate([np.flatnonzero(clean & use[text]), np.repeat(worst, 4)])


def _score(model):
    return lambda column: model.value.scores(Words(column, ALPHANUMERIC))


def score_toxicity(documents: DataFrame, model: Model, threshold: float = 0.7, keep_text: bool = False) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to rows with a ``text``.

    The text itself is returned only with ``keep_text``; columns called like the new ones are
    replaced. A text that is null or has no word scores 0.
    """
    return with_scores(documents, _score(documents.sparkSession.sparkContext.broadcast(model)), threshold, keep_text)
