"""Piece counts against greedy matching that builds the pieces."""

import random

from revmine.llm import jobs
from revmine.llm.token_counts import Automaton, count_tokens, read_pieces


def greedy(word, first, inner):
    n, pieces = 0, first
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), None)
        if size is None:
            return 1
        word, n, pieces = word[size:], n + 1, inner
    return n


def test_random_vocabularies_equal_greedy_matching():
    rng = random.Random(2)
    make = lambda n: bytes(rng.choice(b"abc") for _ in range(n))
    for _ in range(60):
        first, inner = ({make(rng.randrange(1, 6)) for _ in range(rng.randrange(12))} for _ in range(2))
        automaton = Automaton(first, inner)
        for _ in range(60):
            word = make(rng.randrange(1, 12))
            assert automaton.count(word) == greedy(word, first, inner), (word, first, inner)


def test_texts(spark):
    pieces = read_pieces(jobs.tokenizer_file())
    docs = [(1, None), (2, ""), (3, " \n "), (4, "The naïve QUICK\tbrown дом"), (4, "The naïve QUICK\tbrown дом"), (5, "abc" * 1000)]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n_words int")
    want = sorted((d, len((t or "").split()), sum(greedy(w.encode(), pieces, pieces) for w in (t or "").lower().split())) for d, t in docs)
    assert sorted(map(tuple, count_tokens(frame, pieces, pieces).collect())) == want
    few = {b"the", b"ab"}
    assert sorted(r.n_tokens for r in count_tokens(frame, few, few | {b"c"}).collect()) == [0, 0, 0, 5, 5, 2000]
    assert {r.n_tokens for r in count_tokens(frame.where("doc_id = 4"), [], []).collect()} == {5}


def test_job_counts_whole_texts(spark, odd):
    pieces = read_pieces(jobs.tokenizer_file())
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: r.n_tokens for r in jobs.document_token_counts(spark, odd).collect()}
    assert len(got) == len(docs)
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    for doc, text in docs[:120]:
        words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lower(text)).split(" ") if w]
        assert got[doc] == sum(greedy(w.encode(), pieces, pieces) for w in words)
