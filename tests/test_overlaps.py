"""Overlaps counted block by block, against all pairs of sets compared one by one."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from revmine.operators import graph, overlaps


def invented_sets(count, seed=0):
    """One member is in nearly all sets, a few are in many, and one set holds nearly everything."""
    rng = np.random.default_rng(seed)
    sets = {f"s{k:03d}": {f"m{m}" for m in rng.zipf(1.3, rng.integers(1, 12)) if m < 400} | {"m1"} for k in range(count)}
    sets["s007"] = {f"m{m}" for m in range(300)}
    sets["é"] = {"m1", "m2", "m3", "alone"}
    return sets


def test_pairs_match_brute_force_for_any_blocks(spark, monkeypatch):
    sets = invented_sets(150)
    rows = spark.createDataFrame([(k, m) for k, s in sets.items() for m in s], "k string, m string")
    for block, row in ((8192, 1 << 18), (20, 7)):
        monkeypatch.setattr(overlaps, "BLOCK_SETS", block)
        monkeypatch.setattr(overlaps, "_ROW", row)
        got = sorted(tuple(r) for r in overlaps.overlapping_pairs(rows, "k", "m", F.ceil(F.col("n") / 2)).collect())
        assert got == [(a, b, len(sets[a]), len(sets[b]), n) for a, b in itertools.combinations(sorted(sets), 2)
                       if 2 * (n := len(sets[a] & sets[b])) >= max(len(sets[a]), len(sets[b]))]
    assert overlaps.overlapping_pairs(rows.where("false"), "k", "m", F.lit(1)).count() == 0


def test_tables_are_cut_without_loss(monkeypatch):
    for name, value in (("_CELLS", 500), ("_STEPS", 40), ("_STRIP", 3), ("_COMMON", 8)):
        monkeypatch.setattr(overlaps, name, value)
    has = np.random.default_rng(1).random((90, 60)) < np.linspace(0.01, 0.9, 60)
    left, right = np.nonzero(has[:50]), np.nonzero(has[50:])
    tables = list(overlaps._overlap_tables(left, right, 50, 40))
    assert len(tables) > 1 and (np.concatenate([t for _, t in tables]) == has[:50] * 1 @ has[50:].T).all()


def test_graph_around_popular_items_makes_few_rows(spark):
    # Invented reviews: 4,000 users share six businesses, and only users 0 and 1 a seventh.
    users = spark.range(4000).select(F.col("id").cast("string").alias("user"))
    rows = (users.crossJoin(spark.range(6).select(F.concat(F.lit("popular"), "id").alias("item")))
            .unionByName(users.select("user", F.concat(F.lit("own"), F.greatest(F.col("user").cast("int"), F.lit(1))).alias("item"))))
    edges = graph.cooccurrence_graph(rows, "user", "item", 7)
    assert [tuple(r) for r in edges.collect()] == [("0", "1", 7)]
    assert "Join" not in edges._jdf.queryExecution().optimizedPlan().toString()
