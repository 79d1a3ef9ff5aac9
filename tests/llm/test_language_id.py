"""Language identification: held-out accuracy, exact profiles and odd texts."""

import numpy as np
import pyarrow as pa

from revmine.llm import jobs
from revmine.llm.language_id import Profiler, identify, learn


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = jobs.document_languages(spark, sf001).collect()
    assert len(rows) == len(truth)
    held = [r for r in rows if r.held_out]
    assert len(held) > 200 and np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97


def test_profile_is_the_sum_of_bound_letters():
    p = Profiler(dimensions=128)
    got, lettered = p.profiles(pa.array(["Ab,  c", None, "12"]))
    a, b, c, space = (p.letter_vectors(np.array([ord(x) if x else 0]))[0] for x in ("a", "b", "c", ""))
    bind = lambda x, y, z: x * np.roll(y, 1) * np.roll(z, 2)
    want = bind(a, b, space) + bind(b, space, c) + bind(space, c, space)
    assert np.array_equal(got[0], want) and lettered.tolist() == [True, False, False]


def test_odd_texts(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "fr"), ("x", None), ("", "en")],
                                  "text string, lang string")
    model = learn(known)
    assert model[0] == ["en", "fr"]
    docs = spark.createDataFrame([(1, None, True), (2, "", None), (3, "123 ...", False), (4, "the dog\0the", False), (4, "the dog\0the", False),
                                  (5, "дом", False), (6, "le chien " * 100_000, False)], "doc_id long, text string, held_out boolean")
    got = sorted((r.doc_id, r.lang_pred) for r in identify(docs, model).collect())
    assert got[:5] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")] and got[5][1] in ("en", "fr") and got[6] == (6, "fr")
    empty = learn(known.where("false"))
    assert {r.lang_pred for r in identify(docs, empty).collect()} == {"und"}
    assert identify(docs.where("false"), model).count() == 0
