"""Communities: rising modularity, known splits, connected parts, and the job's report."""

import itertools
import os
import random

from pyspark.sql import functions as F

from revmine.operators import communities
from revmine.plans import graphs


def edge_table(spark, edges):
    return spark.createDataFrame([(f"{min(e):03d}", f"{max(e):03d}") for e in edges], "src string, dst string")


def quality(edges, community):
    m = len(edges)
    degree = {}
    for e in edges:
        for v in e:
            degree[community[v]] = degree.get(community[v], 0) + 1
    return sum(community[a] == community[b] for a, b in edges) / m - sum((d / 2 / m) ** 2 for d in degree.values())


def planted(groups=6, size=10, seed=2):
    rng = random.Random(seed)
    pairs = itertools.combinations(range(groups * size), 2)
    return [(a, b) for a, b in pairs if rng.random() < (0.7 if a // size == b // size else 0.03)]


def test_two_triangles(spark):
    rows = communities.find_communities(edge_table(spark, [(0, 1), (1, 2), (0, 2), (2, 3), (3, 4), (4, 5), (3, 5)])).collect()
    assert {r.vertex: r.community for r in rows} == {"000": "000", "001": "000", "002": "000", "003": "003", "004": "003", "005": "003"}
    assert all(abs(r.q - 5 / 14) < 1e-12 for r in rows)


def test_planted_groups_and_exact_modularity(spark):
    edges = planted()
    rows = communities.find_communities(edge_table(spark, edges)).collect()
    found = {int(r.vertex): r.community for r in rows}
    assert len(found) == len({v for e in edges for v in e})
    assert abs(rows[0].q - quality(edges, found)) < 1e-9
    assert rows[0].q > quality(edges, {v: v // 10 for v in range(60)}) - 0.02
    for name in set(found.values()):
        members = {v for v in found if found[v] == name}
        reached, new = set(), {min(members)}
        while new:
            reached |= new
            new = {b for e in edges for a, b in (e, e[::-1]) if a in reached and b in members} - reached
        assert reached == members and name == f"{min(members):03d}"


def test_every_kept_round_raises_the_modularity(spark, monkeypatch):
    seen, plain = [], communities._quality
    monkeypatch.setattr(communities, "_quality", lambda *a: seen.append(plain(*a)) or seen[-1])
    last = communities.find_communities(edge_table(spark, planted(3, 8))).first().q
    assert len(seen) < 40 and last >= max(seen) - 1e-9


def test_no_edges(spark):
    assert communities.find_communities(edge_table(spark, [(0, 1)]).where("false")).count() == 0


def test_job_writes_its_report(spark, sf0001, scratch):
    out = os.path.join(scratch, "out")
    found = graphs.reviewer_communities(spark, sf0001, min_common=3, out_dir=out)
    lines = [r.value for r in spark.read.text(f"{out}/report").collect()]
    assert len(lines) == found.agg(F.countDistinct("community")).first()[0] > 0
