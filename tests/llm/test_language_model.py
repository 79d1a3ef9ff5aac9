"""Language model: exact counts, a gradient check, whole-text state and held-out likelihood."""

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revmine.llm import jobs, language_model
from revmine.llm.language_model import GROUPS, HIDDEN, Network, learn, score_texts


def split(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lower).split(" ") if w] + [None]


def expected(train, docs):
    c = collections.Counter(w for t in train for w in split(t))
    total, distinct = sum(c.values()), len(c)
    base = lambda t: sum(math.log10((c[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in split(t))
    return total, [(len(split(t)), sum(c[w] > 0 for w in split(t)), base(t)) for t in docs]


def test_job_counts_exactly_and_beats_counts_on_held_out_texts(spark, odd):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = sorted(jobs.document_likelihoods(spark, odd).collect())
    assert [r.doc_id for r in rows] == sorted(docs)
    total, want = expected([docs[r.doc_id] for r in rows if not r.held_out], [docs[r.doc_id] for r in rows])
    for r, (n, known, base) in zip(rows, want):
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total) and r.base_score == pytest.approx(base)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.98
    assert np.mean([r.score > r.base_score for r in held]) > 0.8


def test_gradient_and_probabilities():
    rng = np.random.default_rng(1)
    net = Network(rng.integers(0, 50, 1024))
    for name in ("inputs", "state", "to_class", "class_bias", "to_word", "word_bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    every = np.arange(1024)
    assert np.exp(net.output(np.tile(rng.normal(size=HIDDEN), (len(every), 1)), every)[0]).sum() == pytest.approx(1)
    before, words = rng.integers(0, 1024, (2, 5, 3))
    use, fresh = np.ones((5, 3), bool), np.zeros((5, 3), bool)
    use[4, 2], fresh[2, 1] = False, True
    h = rng.normal(size=(3, HIDDEN))
    slopes, _, _ = net.gradient(before, words, use, fresh, h)
    for value, slope in zip(net.parameters(), slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value[at] += 1e-4
        high = net.gradient(before, words, use, fresh, h)[2]
        value[at] -= 2e-4
        low = net.gradient(before, words, use, fresh, h)[2]
        value[at] += 1e-4
        assert slope[at] == pytest.approx((low - high) / 2e-4, rel=1e-3)


def test_state_is_carried_to_the_end_of_each_text():
    rng = np.random.default_rng(2)
    net = Network(rng.integers(0, 50, 1024))
    sizes = [1, 700, 3, 90, 1, 33]
    bounds, words = np.cumsum([0, *sizes]), rng.integers(0, 1024, sum(sizes))
    for i, got in enumerate(net.score(words, bounds)):
        h, total, before = np.zeros((1, HIDDEN), np.float32), 0.0, 0
        for word in words[bounds[i]:bounds[i + 1]]:
            h = net.step(np.array([before]), h)[0]
            total += float(net.output(h, np.array([word]))[0][0])
            before = word
        assert got == pytest.approx(total, rel=1e-4)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "WORDS_SENT", 3)
    texts = [None, "", "a b  A", "a b  A", "\tc", "z " * 60_000, "é É new"]
    docs = spark.createDataFrame([(i % 5, i == 6, t, 0) for i, t in enumerate(texts)], "doc_id long, held_out boolean, text string, row int")
    for train in (texts[:6], []):
        model = learn(docs.where("not held_out" if train else "false"), rounds=1)
        got = sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in score_texts(docs, model).collect())
        total, want = expected(train, texts)
        assert got == sorted((n, known, total, round(base, 3)) for n, known, base in want)
    assert score_texts(docs.where("false"), model).count() == 0


def test_network_learns_from_every_text(spark):
    # Invented texts: 2,000 of one word, and 600 in which "down" always follows "up".
    ids = spark.range(2600).orderBy(F.xxhash64("id"), "id").toArrow().column("id").to_pylist()
    texts = ["red"] * 2000 + ["up down " * 150] * 600
    docs = spark.createDataFrame([(i, False, t) for i, t in zip(ids, texts)], "doc_id long, held_out boolean, text string")
    row = score_texts(docs.where(f"doc_id = {ids[-1]}"), learn(docs)).first()
    assert row.score > row.base_score + 40


def test_vocabulary_grows_with_the_texts(spark):
    often = " ".join(f"word{i}" for i in range(3000))
    docs = spark.createDataFrame([(i, often if i else often + " once") for i in range(100)], "doc_id long, text string")
    model = learn(docs, rounds=1)
    assert len(model.known[0]) == 3001 and len(model.network.group) == 3001 + GROUPS


def test_updates_rest_on_more_words_as_training_goes_on():
    rng = np.random.default_rng(3)
    net, moments, made = Network(rng.integers(1, 50, 300)), [], [0]
    for _ in range(3):
        net.train(rng.integers(0, 300, 200_000), np.arange(0, 200_001, 100), 0.01, rng, moments)
        made.append(moments[0])
    first, second, third = np.diff(made)
    assert first > second > third
