"""Passage search against a brute force over word lists."""

import hashlib
import random
import re

from revmine.llm import jobs
from revmine.llm.decontamination import find_test_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def brute(docs, items, window=10):
    patterns = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            patterns.setdefault(tuple(w[i:i + window]), set()).add(item)
    lengths = {len(p) for p in patterns}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in patterns:
                    hit.update(range(i, i + n))
                    found |= patterns[tuple(w[i:i + n])]
        yield doc, len(w), len(hit), sorted(x for x in found if x is not None)


def check(spark, docs, items, **kw):
    d = spark.createDataFrame([(*x, "other") for x in docs], "doc_id long, text string, items string").repartition(3)
    b = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, find_test_items(d, b, **kw).collect()), key=repr)
    assert got == sorted(brute(docs, items), key=repr)
    return got


def test_random_texts_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "ab", "Éa", "C3", "дом", "x" * 40]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, make(rng.choice([1, 2, 3, 9, 10, 11, 25]) + 3 * (i % 4))) for i in range(30)]
    docs = [(i, make(rng.randrange(0, 200))) for i in range(60)]
    docs += [(100 + i, f"{make(150)}, {text.upper()}! {make(5)}") for i, (_, text) in enumerate(items)]
    got = check(spark, docs, items)
    assert sum(n > 0 for _, _, n, _ in got) > 20
    check(spark, docs, items, block_words=40)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "?!"), (4, "one two"), (4, "one two"), (5, "two one two one"), (6, "w " * 50_000)]
    items = [(1, "one, TWO"), (2, None), (3, "..."), (3, "one two"), (None, "two one")]
    check(spark, docs, items)
    check(spark, docs, [])
    assert check(spark, [], items) == []


def test_job_reads_whole_tables(spark, odd):
    got = {r.doc_id: r for r in jobs.contaminated_documents(spark, odd).collect()}
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()
    assert len(got) == len(docs)
    for doc, n_words, n_hit, found in brute(docs, items):
        r = got[doc]
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n_words, n_hit, len(found), digest, n_hit > 0)
