"""Encoding by chunks: equal to the plain tokenizer, an exact round trip, and reuse."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from revmine.llm import chunked_encoding
from revmine.llm.byte_bpe import byte_bpe

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def texts():
    """Made-up texts: words, signs, runs of white space, other scripts, special strings, long runs."""
    rng = random.Random(3)
    parts = ["the", " and", " don't", "'re", "'", " ", "  ", "\n", "\n\n", "\t", "é", "ß", " naïve", "日本語", "。", "　", " ", "\u0085",
             "<|endoftext|>", "<|endof", "text|>", "123", " 45", "...", "!'s", "🙂", "\r\n", "ﬁ", "a" * 40]
    out = ["", " ", "x", "a" * 5000, "日本" * 2000, " " * 3000, "\n".join("line" for _ in range(900))]
    passage = "".join(rng.choice(parts) for _ in range(1500))
    for n in (3, 50, 700, 4000):
        out += ["".join(rng.choice(parts) for _ in range(n)) + passage for _ in range(4)]
    return out + out[-2:]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(VOCABULARY)


def test_equal_to_the_plain_tokenizer_and_back(spark, reference):
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    encoded = chunked_encoding.encode_texts(docs, VOCABULARY).cache()
    found = {r.doc_id: r for r in encoded.collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert list(found[i].ids) == ids and found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(reference.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    back = {r.doc_id: r.text for r in chunked_encoding.decode_texts(encoded, VOCABULARY).collect()}
    assert back == {i: t or "" for i, t, _ in rows}


def test_empty_table(spark):
    assert chunked_encoding.encode_texts(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0


def test_shared_passages_are_cut_alike_and_encoded_once():
    rng = random.Random(5)
    words = lambda n: "".join(rng.choice([" mild", " rain", " fell", " on", " stone", "."]) for _ in range(n)).encode()
    passage = words(3000)
    with open(VOCABULARY, encoding="utf-8") as f:
        encoder = chunked_encoding.ChunkEncoder(byte_bpe(f.read()))

    def encode(text):
        list(encoder.encode(np.frombuffer(text, np.uint8), np.array([0, len(text)])))

    encode(words(200) + passage)
    before = len(encoder.known)
    assert before > 10
    encode(words(40) + passage)
    assert len(encoder.known) - before <= 3
