"""Top-k search against scoring every pair."""

import math
import random

from revmine.llm import jobs
from revmine.llm.vector_search import top_matches

usable = lambda v: bool(v) and all(x is not None and math.isfinite(x) for x in v)


def brute(rows, query_ids, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if usable(v)}
    out = []
    for q in query_ids:
        if q in whole:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_job_equals_brute_force(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = sorted(map(tuple, jobs.nearest_vectors(spark, odd).collect()))
    assert got == brute(rows, sorted(i for i, _ in rows if i % 100 == 0), 10) and len(got) >= 40


def test_trees_ties_and_odd_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-1.0, 0.5, 0.25]) * (i % 7), rng.random(), 0.1]) for i in range(900)]
    rows += [(900, None), (901, []), (902, [1.0, None, 1.0]), (903, [math.nan, 1.0, 1.0]), (904, [math.inf, 0.0, 0.0]), (905, [1.0, 2.0]),
             (906, [3e30, 1.0, 2.0]), (907, [2.0, 1.0])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int").repartition(3)
    queries = frame.where("vec_id % 50 = 0 or vec_id > 899").where("vec_id != 906")
    want = [r if abs(r[3]) < 2 ** 63 else (*r[:3], 2 ** 63 - 1 if r[3] > 0 else -2 ** 63)
            for r in brute(rows, [i for i, _ in rows if (i % 50 == 0 or i > 899) and i != 906], 7)]
    for kw in ({}, {"queries_per_block": 5}):
        assert sorted(map(tuple, top_matches(frame, queries, 7, **kw).collect())) == want
    assert sorted(map(tuple, top_matches(frame.union(frame), queries, 7).collect())) == want
    assert top_matches(frame.where("false"), queries).count() == 0 == top_matches(frame, queries.where("false")).count()
