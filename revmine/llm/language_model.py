"""Language-model scoring: a gated recurrent network over words, for complete documents.

The network knows all words that occur often enough to learn their weights. Rarer ones are
grouped by their last letters: the network predicts the group, whose words share its
probability in proportion to their counts in the learning texts. Its output is factored: first
a class of words, then a word of the class. Words are classed by frequency, so that the cost of
a word grows with the square root of the vocabulary.

The network learns from all texts once, by backpropagation through windows of ``WINDOW`` words.
Texts are dealt into ``ROUNDS`` parts; in each round every task trains a copy of the network on
its texts of one part, and Spark averages the copies.

For scoring, a task lays its documents one after another into lanes that step together. A
document's state is carried from window to window until its end, so nothing is cut off.
Counts of frequent words are sent to the tasks; words outside that table meet their counts in
a join.
"""

from __future__ import annotations

import copy
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.llm.text import Words, mix, most_common, ranges, slices
from revmine.session import ship_library, work_path

HIDDEN = 32
WINDOW = 16
# A word has some 130 weights of its own, which fewer occurrences can't teach.
LEAST_COUNT = 100
# Words that the network knows at most, which bounds its weights to some 35 MB, and groups of others.
MOST_KNOWN = 1 << 16
GROUPS = 256
# Words whose counts are sent to every task.
WORDS_SENT = 1 << 20
ROUNDS = 3
# Lanes of training: as many as would give so many updates of a task's words so far, between the
# least and the most. An update passes over all weights, so it has to rest on many words.
_LANES = 32
_MOST_LANES = 1024
_UPDATES = 128
_SCORING_LANES = 512
_FLUSH = 1 << 20
# Outputs that are looked at together.
_CELLS = 1 << 16
# Weights that travel in one row.
_BLOCK = 1 << 16
_END = np.uint64(0xE0D)
_LOG10 = np.log(10)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each text's words and its end, and where each text begins.

    The last bits of a code are the word's group, made from its last two bytes.
    """
    words = Words(column)
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0)
    words.codes ^= (words.codes ^ mix(last * np.uint64(256) + before)) & np.uint64(GROUPS - 1)
    texts = len(column)
    bounds = words.bounds + np.arange(texts + 1)
    out = np.full(len(words.codes) + texts, _END)
    out[np.arange(len(words.codes)) + np.repeat(np.arange(texts), np.diff(words.bounds))] = words.codes
    return out, bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def summed() -> pa.RecordBatch:
        codes, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"code": pa.array(codes.view(np.int64)), "count": pa.array(n)})

    for batch in slices(batches, "text"):
        held.append(tokens(batch.column("text"))[0])
        size += len(held[-1])
        if size > 2 * _FLUSH:
            yield summed()
            held, size = [], 0
    if held:
        yield summed()


def _tanh_gate(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _softmax(h: np.ndarray, weights: np.ndarray, bias: np.ndarray, chosen: np.ndarray, gradient: tuple | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probabilities of each row's chosen output; adds the gradients of weights and bias, if asked.

    Some rows at a time, whose table of outputs stays in the processor's cache. Exponentials are
    not divided by their sums: the much smaller states are.
    """
    out, back = np.empty(len(h), h.dtype), None if gradient is None else np.empty_like(h)
    across, ones, height = weights.T, np.ones(len(bias), bias.dtype), max(1, _CELLS // len(bias))
    for a in range(0, len(h), height):
        own, picked = h[a:a + height], chosen[a:a + height]
        rows, p = np.arange(len(own)), own @ across
        p += bias
        logit = p[rows, picked]
        np.exp(p, out=p)
        total = p @ ones
        if not np.isfinite(total).all():
            # Float overflow: logits over 80 count as 80.
            p = np.exp(np.minimum(own @ across + bias, 80))
            logit, total = np.minimum(logit, 80), p @ ones
        out[a:a + height] = logit - np.log(total)
        if gradient is not None:
            p[rows, picked] -= total
            share = 1 / total
            gradient[0][...] += p.T @ (own * share[:, None])
            gradient[1][...] += share @ p
            np.multiply(p @ weights, share[:, None], out=back[a:a + height])
    return out, back


def _update(value: np.ndarray, slope: np.ndarray, mean: np.ndarray, square: np.ndarray, share: float, rate: float, second: float) -> None:
    """One step of the optimiser (Adam), in place; ``slope`` is used up."""
    slope *= share
    mean += 0.1 * (slope - mean)
    np.square(slope, out=slope)
    slope -= square
    slope *= 0.01
    square += slope
    np.multiply(square, second, out=slope)
    np.sqrt(slope, out=slope)
    slope += 1e-6
    np.divide(mean, slope, out=slope)
    slope *= rate
    value -= slope


def _update_rows(value: np.ndarray, slope: np.ndarray, square: np.ndarray, share: float, rate: float, second: float) -> None:
    """The same for a word's weights, which share one step size and have no momentum; ``slope`` is used up."""
    square += 0.01 * (np.einsum("ij,ij->i", slope, slope) * (share * share / slope.shape[1]) - square)
    slope *= (rate * share / (np.sqrt(square * second) + 1e-6)).astype(slope.dtype)[:, None]
    value -= slope


class Network:
    """Gated recurrent units between a word's gate inputs and the factored softmax."""

    def __init__(self, counts: np.ndarray, seed: int = 0):
        """``counts`` of all words, the most frequent first: the network starts from them."""
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        share = counts + 0.5
        # Frequent words are in small classes: this makes the mean size equal the number of classes.
        level = np.cumsum(np.sqrt(share / share.sum())).astype(np.int64)
        first = np.flatnonzero(np.append(True, level[1:] != level[:-1]))
        self.cuts = np.append(first, len(share))
        self.group = np.repeat(np.arange(len(first), dtype=np.uint16), np.diff(self.cuts))
        self.inputs = draw(len(share), 3 * HIDDEN)
        self.state = draw(HIDDEN, 3 * HIDDEN)
        self.to_class, self.class_bias = draw(len(first), HIDDEN), np.log(np.add.reduceat(share, first)).astype(np.float32)
        self.to_word, self.word_bias = draw(len(share), HIDDEN), np.log(share).astype(np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.to_class, self.class_bias, self.to_word, self.word_bias]

    def _shared(self) -> list[np.ndarray]:
        """All parameters but the vectors of single words."""
        return [self.state, self.to_class, self.class_bias, self.word_bias]

    def step(self, word: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after ``word``, and what its gradient needs."""
        x, u = self.inputs[word], h @ self.state
        gates = _tanh_gate(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + reset * u[:, 2 * HIDDEN:])
        return new + keep * (h - new), keep, reset, new, u[:, 2 * HIDDEN:]

    def output(self, h: np.ndarray, word: np.ndarray, gradient: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probabilities of words in the given states; adds their gradient, if asked."""
        group = self.group[word]
        out, back = _softmax(h, self.to_class, self.class_bias, group, gradient and gradient[2:4])
        # Rows of one class stand together, so that each class is a slice.
        order = np.argsort(group, kind="stable")
        cuts, h, word = np.searchsorted(group[order], np.arange(len(self.cuts))), h[order], word[order]
        more, more_back = np.empty_like(out), gradient and np.empty_like(back)
        for c in np.flatnonzero(np.diff(cuts)).tolist():
            own, part = slice(cuts[c], cuts[c + 1]), slice(self.cuts[c], self.cuts[c + 1])
            more[own], found = _softmax(h[own], self.to_word[part], self.word_bias[part], word[own] - self.cuts[c],
                                        gradient and (gradient[4][part], gradient[5][part]))
            if gradient:
                more_back[own] = found
        out[order] += more
        if gradient:
            back[order] += more_back
        return out, back

    def gradient(self, before: np.ndarray, words: np.ndarray, use: np.ndarray, fresh: np.ndarray, h: np.ndarray,
                 slopes: list[np.ndarray] | None = None) -> tuple[list, np.ndarray, float]:
        """Gradient of one window's loss; arrays are steps by lanes. Also the last state and the loss.

        ``slopes`` are zeros to add the gradient to, so that windows can share them.
        """
        slopes = slopes or [np.zeros(p.shape, p.dtype) for p in self.parameters()]
        states, kept = np.empty((*use.shape, HIDDEN), h.dtype), []
        for t in range(len(words)):
            h = np.where(fresh[t][:, None], 0, h) if fresh[t].any() else h
            old = h
            h, *gates = self.step(before[t], h)
            states[t] = h
            kept.append((old, *gates))
        flat = np.flatnonzero(use.reshape(-1))
        back = np.zeros((use.size, HIDDEN), h.dtype)
        loss, back[flat] = self.output(states.reshape(-1, HIDDEN)[flat], words.reshape(-1)[flat], slopes)
        back = back.reshape(*use.shape, HIDDEN)
        carried, into = np.zeros_like(h), np.empty((*use.shape, 3 * HIDDEN), h.dtype)
        for t in range(len(words) - 1, -1, -1):
            old, keep, reset, new, u = kept[t]
            d = carried + back[t]
            d_keep = d * keep
            d_new = (d - d_keep) * (1 - new * new)
            d_gates = into[t]
            d_gates[:, :HIDDEN] = (old - new) * d_keep * (1 - keep)
            d_gates[:, 2 * HIDDEN:] = d_new
            d_new *= reset
            d_gates[:, HIDDEN:2 * HIDDEN] = d_new * u * (1 - reset)
            both, last = d_gates[:, :2 * HIDDEN], slice(2 * HIDDEN, None)
            slopes[1][:, :2 * HIDDEN] += old.T @ both
            slopes[1][:, last] += old.T @ d_new
            carried = d_keep + both @ self.state[:, :2 * HIDDEN].T + d_new @ self.state[:, last].T
            if fresh[t].any():
                carried[fresh[t]] = 0
        order = np.argsort(before.reshape(-1), kind="stable")
        word, first = np.unique(before.reshape(-1)[order], return_index=True)
        slopes[0][word] = np.add.reduceat(into.reshape(-1, 3 * HIDDEN)[order], first)
        return slopes, h, float(loss.sum())

    def train(self, words: np.ndarray, bounds: np.ndarray, rate: float, rng: np.random.Generator, moments: list) -> None:
        """Truncated backpropagation over texts in a new order, as one stream cut into equal lanes.

        A long text may go on in the next lane, so that all lanes are full to the end and an update
        always rests on thousands of words. ``moments`` is empty at first and carries the
        optimiser's state to the next texts.
        """
        if not moments:
            moments += [0, 0, [np.zeros(p.shape, p.dtype) for p in self.parameters()],
                        [np.zeros(len(p), p.dtype) for p in (self.inputs, self.to_word)],
                        [(np.zeros(p.shape, p.dtype), np.zeros(p.shape, p.dtype)) for p in self._shared()]]
        slopes, (square_in, square_out), rest = moments[2:]
        order = rng.permutation(len(bounds) - 1)
        stream = ranges(bounds[:-1][order], np.diff(bounds)[order])
        moments[1] += len(stream)
        lanes = min(max(_LANES, moments[1] // (WINDOW * _UPDATES)), _MOST_LANES, len(stream))
        steps = -(-len(stream) // lanes)
        at = np.full(lanes * steps, -1)
        at[:len(stream)] = stream
        at = np.ascontiguousarray(at.reshape(lanes, steps).T)
        first = np.zeros(len(words) + 1, bool)
        first[bounds[:-1]] = True
        h = np.zeros((lanes, HIDDEN), np.float32)
        for a in range(0, steps, WINDOW):
            here = at[a:a + WINDOW]
            use, fresh = here >= 0, first[here]
            before = np.where(use & ~fresh, words[here - 1], 0)
            _, h, _ = self.gradient(before, np.where(use, words[here], 0), use, fresh, h, slopes)
            moments[0] += 1
            share, second = 1 / use.sum(), 1 / (1 - 0.99 ** moments[0])
            # Of the words' inputs, only those in this window have a gradient.
            met = np.flatnonzero(np.bincount(before.reshape(-1)))
            value, square = self.inputs[met], square_in[met]
            _update_rows(value, slopes[0][met], square, share, rate, second)
            self.inputs[met], square_in[met], slopes[0][met] = value, square, 0
            _update_rows(self.to_word, slopes[4], square_out, share, rate, second)
            for value, slope, (mean, square) in zip(self._shared(), (*slopes[1:4], slopes[5]), rest):
                _update(value, slope, mean, square, share, rate / (1 - 0.9 ** moments[0]), second)
            for slope in slopes[1:]:
                slope.fill(0)

    def score(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The natural log-probability of each complete text."""
        out = np.zeros(len(words))
        grid = Lanes(bounds, min(_SCORING_LANES, len(bounds) - 1))
        h = np.zeros((grid.lanes, HIDDEN), np.float32)
        live = np.arange(grid.lanes)
        for before, now, use, fresh, at in grid.windows(words, 2 * WINDOW):
            # Lanes that have ended stay so.
            on = use[0, live]
            live, h = live[on], h[on]
            before, now, use, fresh, at = (x[:, live] for x in (before, now, use, fresh, at))
            states = np.empty((*use.shape, HIDDEN), np.float32)
            for t in range(len(now)):
                if fresh[t].any():
                    h[fresh[t]] = 0
                h = states[t] = self.step(before[t], h)[0]
            out[at[use]] = self.output(states[use], now[use])[0]
        return np.add.reduceat(out, bounds[:-1]) if len(words) else np.zeros(0)


class Lanes:
    """Texts laid one after another into lanes of nearly equal length, the longest first."""

    def __init__(self, bounds: np.ndarray, lanes: int, order: np.ndarray | None = None):
        self.bounds, self.lanes = bounds, lanes
        size = np.diff(bounds)
        heap = [(0, lane) for lane in range(lanes)]
        self.texts: list[list[int]] = [[] for _ in range(lanes)]
        for text in (np.argsort(-size, kind="stable") if order is None else order).tolist():
            load, lane = heap[0]
            self.texts[lane].append(text)
            heapq.heapreplace(heap, (load + int(size[text]), lane))
        self.steps = max((load for load, _ in heap), default=0)

    def windows(self, words: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
        """For each window: words before, words, where there are any, where texts begin, places."""
        at = np.full((self.lanes, self.steps), -1)
        for lane, texts in enumerate(self.texts):
            own = np.array(texts, np.int64)
            place = ranges(self.bounds[own], self.bounds[own + 1] - self.bounds[own])
            at[lane, :len(place)] = place
        at = np.ascontiguousarray(at.T)
        first = np.zeros(len(words) + 1, bool)
        first[self.bounds[:-1]] = True
        for a in range(0, self.steps, length):
            here = at[a:a + length]
            use, fresh = here >= 0, first[here] & (here >= 0)
            # Word 0 is a text's end, which also stands before its beginning.
            yield np.where(use & ~fresh, words[here - 1], 0), np.where(use, words[here], 0), use, fresh, here


@dataclass
class Model:
    """Counts of the learning texts and the network over their frequent words."""

    counts: DataFrame
    total: int
    distinct: int
    sent: tuple[np.ndarray, np.ndarray]
    known: tuple[np.ndarray, np.ndarray]
    network: Network
    rare_total: np.ndarray


def _ids(codes: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The network's words: 0 for the end, then the groups of rare words, then known words."""
    at = np.minimum(np.searchsorted(known[0], codes), len(known[0]) - 1)
    return np.where(known[0][at] == codes, known[1][at], 1 + (codes & np.uint64(GROUPS - 1)).astype(np.int64))


def _train(model, rate: float, part: int):
    """Train a copy of the network on a task's texts; rows are blocks of its weights."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, network = model.value
        network, moments, seen = copy.deepcopy(network), [], 0
        rng = np.random.default_rng([part, TaskContext.get().partitionId()])
        held, size = [], 0

        def study() -> None:
            bounds = np.cumsum(np.concatenate([[0], *(np.diff(b) for _, b in held)]))
            network.train(np.concatenate([w for w, _ in held]), bounds, rate, rng, moments)

        for batch in slices(batches, "text"):
            token, bounds = tokens(batch.column("text"))
            held.append((_ids(token, known), bounds))
            size += len(token)
            seen += len(token)
            if size > _FLUSH:
                study()
                held, size = [], 0
        if held:
            study()
        if seen:
            weights = np.concatenate([p.reshape(-1) for p in network.parameters()])
            for block, a in enumerate(range(0, len(weights), _BLOCK)):
                yield pa.RecordBatch.from_pydict({"block": pa.array([block]), "seen": pa.array([seen]),
                                                  "weights": pa.array([weights[a:a + _BLOCK].tobytes()], pa.binary())})
    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of each block's copies, by the number of words that they have seen."""
    sums: dict[int, list] = {}
    for batch in batches:
        for block, seen, weights in zip(*(batch.column(c) for c in ("block", "seen", "weights"))):
            total = sums.setdefault(block.as_py(), [0, 0.0])
            total[0] += seen.as_py()
            total[1] = total[1] + seen.as_py() * np.frombuffer(weights.as_buffer(), np.float32).astype(np.float64)
    for block, (seen, total) in sums.items():
        yield pa.RecordBatch.from_pydict({"block": pa.array([block]), "weights": pa.array([(total / seen).astype(np.float32).tobytes()], pa.binary())})


def _round(texts: DataFrame, known: tuple[np.ndarray, np.ndarray], network: Network, rate: float, part: int) -> None:
    """One pass over the given texts, after which the network is the mean of the tasks' copies."""
    context = texts.sparkSession.sparkContext
    model = context.broadcast((known, network))
    # A copy for each core, not for each small partition.
    rows = (texts.select("text").coalesce(context.defaultParallelism)
            .mapInArrow(_train(model, rate, part), "block long, seen long, weights binary").repartition("block")
            .mapInArrow(_average, "block long, weights binary").toArrow().sort_by("block"))
    model.unpersist()
    if len(rows):
        weights, at = np.frombuffer(b"".join(rows.column("weights").to_pylist()), np.float32), 0
        for value in network.parameters():
            value[...] = weights[at:at + value.size].reshape(value.shape)
            at += value.size


def learn(texts: DataFrame, rounds: int = ROUNDS) -> Model:
    """Count all tokens of ``text`` and train the network on all rows, a part of them in each round."""
    spark = texts.sparkSession
    ship_library(spark)
    path = work_path(spark, "word-counts")
    (texts.select("text").mapInArrow(_count, "code long, count long").groupBy("code").agg(F.sum("count").alias("count"))
     .write.parquet(path))
    counts = spark.read.parquet(path)
    group = F.when(F.col("code") == int(_END), -1).otherwise(F.col("code").bitwiseAND(GROUPS - 1)).alias("group")
    sums = counts.groupBy(group).agg(F.sum("count").alias("total"), F.count("*").alias("distinct")).collect()
    # Tokens and distinct words of each group; the last place is for the ends.
    in_group = np.zeros((2, GROUPS + 1), np.int64)
    for row in sums:
        in_group[:, row["group"]] = row["total"], row["distinct"]
    total, distinct = in_group.sum(axis=1).tolist()
    codes, n = sent = most_common(counts, WORDS_SENT)
    words = (codes != _END) & (n >= LEAST_COUNT)
    top = np.lexsort((codes[words], -n[words]))[:MOST_KNOWN]
    own, frequent = codes[words][top], n[words][top]
    of = (own & np.uint64(GROUPS - 1)).astype(np.int64)
    rare = in_group[:, :-1] - [np.bincount(of, frequent, GROUPS).astype(np.int64), np.bincount(of, minlength=GROUPS)]
    order = np.argsort(all_ := np.append(own, _END))
    known = all_[order], np.append(np.arange(1 + GROUPS, 1 + GROUPS + len(top)), 0)[order]
    network = Network(np.concatenate([in_group[0, -1:], rare[0], frequent]))
    part = F.pmod(F.xxhash64("text"), F.lit(rounds))
    for k in range(rounds):
        _round(texts.where(part == k), known, network, 0.01 * (1 - k / rounds), k)
    # Half an occurrence more for each word and for one that the texts don't have.
    return Model(counts, total, distinct, sent, known, network, np.log10(rare[0] + 0.5 * rare[1] + 0.5))


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (codes, counts), known, network, rare_total = model.value
        logs, row = np.log10(counts + 0.5), TaskContext.get().partitionId() << 33
        held, size = [], 0
        for batch in slices(batches, "text"):
            token, bounds = tokens(batch.column("text"))
            own, back = np.unique(token, return_inverse=True)
            at = np.minimum(np.searchsorted(codes, own), max(0, len(codes) - 1))
            sent = codes[at] == own if len(codes) else np.zeros(len(own), bool)
            log = np.where(sent, logs[at], 0)[back] if len(codes) else np.zeros(len(token))
            word, open_ = _ids(own, known)[back], ~sent[back]
            add, rare = lambda x: np.add.reduceat(x, bounds[:-1]), (word > 0) & (word <= GROUPS)
            out = {"row": pa.array(np.arange(row, row + batch.num_rows)), "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                   "n_tokens": pa.array(np.diff(bounds)), "n_sent": pa.array(add(~open_ * 1)), "base": pa.array(add(log)),
                   "rare": pa.array(add(np.where(rare, log - rare_total[np.where(rare, word - 1, 0)], 0))),
                   "open": pa.ListArray.from_arrays(np.append(0, np.cumsum(add(open_ * 1))).astype(np.int32), pa.array(token[open_].view(np.int64)))}
            row += batch.num_rows
            held.append((out, word, bounds))
            size += len(word)
            if size > _FLUSH:
                yield from finished(held, network)
                held, size = [], 0
        if held:
            yield from finished(held, network)

    def finished(held: list, network: Network) -> Iterator[pa.RecordBatch]:
        """Many texts step together, so they are gathered first."""
        shift = np.cumsum([0, *(len(w) for _, w, _ in held)])
        bounds = np.concatenate([*(b[:-1] + s for (_, _, b), s in zip(held, shift)), shift[-1:]])
        score = network.score(np.concatenate([w for _, w, _ in held]), bounds) / _LOG10
        for out, _, own in held:
            n = len(own) - 1
            yield pa.RecordBatch.from_pydict(out | {"model": pa.array(score[:n])})
            score = score[n:]
    return run


def score_texts(documents: DataFrame, model: Model) -> DataFrame:
    """How likely each text is, for rows of ``doc_id, held_out, text``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, the
    scores being log10 probabilities of the whole text and its end: ``base_score`` from counts
    alone (0.5 added to each, and one unseen word), ``score`` from the model. Words lie between
    ASCII white space, A-Z lower-cased. Null and empty texts hold their end only. Repeated
    rows are scored one by one.
    """
    spark = documents.sparkSession
    docs = documents.select("doc_id", "held_out", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    path = work_path(spark, "text-scores")
    sent = spark.sparkContext.broadcast((model.sent, model.known, model.network, model.rare_total))
    docs.mapInArrow(_score(sent), f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_sent long, base double, "
                    "rare double, open array<long>, model double").write.parquet(path)
    rows = spark.read.parquet(path)
    found = (rows.select("row", F.explode("open").alias("code")).join(model.counts, "code", "left")
             .groupBy("row").agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("more"), F.count("count").alias("n_more")))
    more = F.coalesce("more", F.lit(0.0))
    return rows.drop("open").join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_sent") + F.coalesce("n_more", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(model.total + 0.5 * (model.distinct + 1)))).alias("base_score"),
        (F.col("model") + F.col("rare") + more).alias("score"))
