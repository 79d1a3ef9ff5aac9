"""Near-duplicate groups against comparing every pair."""

import random

import pytest

from revmine.llm import jaccard_join, jobs


def sets(text, width=4):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lower).split(" ") if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute(docs, percent=85):
    s = [(d, sets(t)) for d, t in docs]
    label = list(range(len(s)))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, (_, a) in enumerate(s):
        for j, (_, b) in enumerate(s[:i]):
            if a and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
                label[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(s):
        least[find(i)] = min(d, least.get(find(i), d))
    return sorted((d, len(x), least[find(i)]) for i, (d, x) in enumerate(s))


def near_texts():
    """Texts made up for the test: families of copies with a few words changed, and a shared passage."""
    rng = random.Random(6)
    word = lambda: rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else "".join(rng.choice("abcdefg") for _ in range(4))
    passage, docs = [word() for _ in range(30)], []
    for family in range(12):
        base = [word() for _ in range(rng.choice([6, 9, 12, 40, 150]))]
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            docs.append(" ".join(copy + (passage if family % 3 == 0 else [])))
    docs += ["a b", "A  b", "a b c", "", None, " \n", "Éa b c d", "éa b c d", "x " * 60_000]
    rng.shuffle(docs)
    return [(i * 7 % 1009, t) for i, t in enumerate(docs)]


@pytest.mark.parametrize(("chunk", "percent"), [(4000, 85), (5, 85), (4000, 80)])
def test_families_equal_brute_force(spark, monkeypatch, chunk, percent):
    monkeypatch.setattr(jaccard_join, "GROUP_CHUNK", chunk)
    docs = near_texts()
    want = brute(docs, percent)
    assert len({c for _, _, c in want}) < len(want) - 20
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, own int").repartition(3)
    assert sorted(map(tuple, jaccard_join.near_duplicates(frame, percent=percent).collect())) == want


def test_empty_table_and_job(spark, odd):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.near_duplicates(frame).count() == 0
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, jobs.near_duplicate_documents(spark, odd).collect())) == brute(docs)
