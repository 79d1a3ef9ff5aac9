"""Toxicity and quality classifiers: held-out accuracy, unseen spellings and odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from revmine.llm import jobs, quality, toxicity
from revmine.llm.samples import labelled_texts
from revmine.llm.text import ALPHANUMERIC, Words


@pytest.mark.parametrize(("job", "label", "right"), [(jobs.toxic_documents, "toxic", 0.9), (jobs.document_quality, "quality", 0.95)])
def test_held_out_accuracy(spark, sf001, job, label, right):
    truth = {r.doc_id: r[label] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = job(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held = [r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth]
    assert len(held) > 80 and np.mean(held) > right


def made_up_texts(n, rng):
    """Texts made up for the test: running words, half of them with one invented insult."""
    word = lambda: "".join(rng.choice(["ba", "de", "fi", "go", "hu", "ja", "ke", "li", "mo", "nu"]) for _ in range(3))
    texts, toxic = [], []
    for i in range(n):
        words = [word() for _ in range(rng.randrange(20, 120))]
        toxic.append(i % 2)
        if i % 2:
            words[rng.randrange(len(words))] = rng.choice(["zorkwump", "quizzlork"])
        texts.append(" ".join(words))
    return texts, np.array(toxic)


def test_misspelt_words_are_caught_in_long_texts():
    rng = random.Random(1)
    texts, toxic = made_up_texts(1500, rng)
    model = toxicity.train(pa.array(texts, pa.large_string()), toxic, 0.5)
    clean = made_up_texts(200, rng)[0][::2]
    score = lambda texts: model.scores(Words(pa.array(texts), ALPHANUMERIC))
    assert (score(clean) < 0.7).mean() > 0.9
    assert (score([f"{t} zorkwumps {t}" for t in clean]) >= 0.7).all() and (score([f"{t} Zorkwumpp. {t}" for t in clean]) >= 0.7).mean() > 0.9


def test_pooled_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(quality.SLOTS + 1, quality.DIMENSIONS)).astype(np.float32)
    texts = ["a b!! a", None, "", "b"]
    got = quality.pool(pa.array(texts), vectors)
    a, b, sign = (vectors[quality._slots(pa.array([x]))[0][0]] for x in ("a", "b", "!!"))
    assert np.allclose(got[0], np.concatenate([(2 * a + b + sign) / 4, (a * b + b * sign + sign * a) / 4]), atol=1e-5)
    assert not got[1:3].any() and np.allclose(got[3, :quality.DIMENSIONS], b) and not got[3, quality.DIMENSIONS:].any()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (2, "", 3), (3, "?! \t", 3), (4, "some words here", 3), (4, "some words here", 3),
                                  (5, "word " * 200_000, 3)], "doc_id long, text string, y int")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 1), (3, 0, None), (4, 1, 1), (4, 0, 0), (9, 0, 1)], "doc_id long, toxic int, quality int")
    for label in ("toxic", "quality"):
        for known in (labels, labels.where("toxic = 1 and quality = 1"), labels.where("false")):
            sample = labelled_texts(docs, known, label)
            if label == "toxic":
                got = toxicity.score_toxicity(docs, toxicity.train(*sample, rounds=2))
            else:
                got = quality.score_quality(docs, quality.train(*sample, quality.word_vectors(docs)))
            rows = got.collect()
            assert got.columns == ["doc_id", "y", "score", "predicted"] and len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
            assert got.where("false").count() == 0
    assert quality.word_vectors(docs.where("false")).shape == (quality.SLOTS + 1, quality.DIMENSIONS)
