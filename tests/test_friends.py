"""Triangles and core numbers against plain loops over small graphs."""

import random
from itertools import combinations

from revmine.operators import friends
from revmine.operators.friends import core_numbers, triangles
from revmine.plans import graphs


def neighbours(edges, vertices):
    near = {v: set() for v in vertices}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    return near


def peeled(near):
    """Core numbers by removing the vertex with the fewest neighbours left, one at a time."""
    left, core, k = {v: set(n) for v, n in near.items()}, {}, 0
    while left:
        v = min(left, key=lambda u: len(left[u]))
        k = max(k, len(left[v]))
        core[v] = k
        for u in left.pop(v):
            left[u].discard(v)
    return core


def check(near, triangle_rows, core_rows):
    core = peeled(near)
    assert {r[0]: (r[1], r["core"]) for r in core_rows} == {v: (len(n), core[v]) for v, n in near.items()}
    assert len(triangle_rows) == len(core_rows) == len(near)
    for r in triangle_rows:
        mine = near[r[0]]
        closed = sum(b in near[a] for a, b in combinations(mine, 2))
        assert (r[1], r["triangles"]) == (len(mine), closed)
        assert abs(r["clustering"] - (closed / (len(mine) * (len(mine) - 1) / 2) if len(mine) > 1 else 0)) < 1e-12


def test_hub_clique_and_path(spark):
    rnd = random.Random(3)
    names = [f"v{i:02d}" for i in range(60)]
    edges = {("v00", v) for v in names[1:50]} | set(combinations(names[10:17], 2)) | set(zip(names[49:58], names[50:59]))
    edges |= {tuple(sorted(rnd.sample(names[:40], 2))) for _ in range(80)}
    frame = spark.createDataFrame(sorted(edges), "src string, dst string")
    vertices = spark.createDataFrame([(v,) for v in names], "vertex string")
    check(neighbours(edges, names), triangles(frame, vertices).collect(), core_numbers(frame, vertices).collect())


def test_no_links(spark):
    frame, vertices = spark.createDataFrame([], "src string, dst string"), spark.createDataFrame([("a",)], "vertex string")
    assert [tuple(r) for r in triangles(frame, vertices).collect()] == [("a", 0, 0, 0.0)]
    assert [tuple(r) for r in core_numbers(frame, vertices).collect()] == [("a", 0, 0)]


def test_jobs(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = spark.read.parquet(f"{folder}/reviewer.parquet").select("user_id", "friends").collect()
        ids = {r[0] for r in rows}
        edges = {tuple(sorted((u, f))) for u, friends in rows for f in friends or [] if f in ids and f != u}
        check(neighbours(edges, ids), graphs.friend_triangles(spark, folder).collect(), graphs.friend_core_numbers(spark, folder).collect())


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    rounds, store = [], friends.stored
    monkeypatch.setattr(friends, "stored", lambda *a: rounds.append(a) or store(*a))
    names = [f"v{i:03d}" for i in range(60)]
    frame = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    rows = core_numbers(frame, spark.createDataFrame([(v,) for v in names], "vertex string")).collect()
    assert {r["core"] for r in rows} == {1} and len(rows) == 60
    assert len(rounds) < 8
