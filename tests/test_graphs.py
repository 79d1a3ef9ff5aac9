"""Graph operators: hand-worked graphs, brute-force betweenness, SQL for the rest."""

import hashlib
import pathlib

import pytest
from graph_bruteforce import betweenness, components

from revmine.operators import graph
from revmine.operators.betweenness import link_credit
from revmine.plans import graphs
from revmine.session import checkpoint_base

TRIANGLES = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "d"), ("d", "e"), ("d", "f"), ("e", "f")]
GRID = [("a", "b"), ("b", "c"), ("d", "e"), ("e", "f"), ("a", "d"), ("b", "e"), ("c", "f")]


def edge_frame(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def scores(df):
    return {(r["src"], r["dst"]): round(r["betweenness"], 6) for r in df.collect()}


def test_two_triangles_betweenness(spark):
    got = scores(graph.edge_betweenness(edge_frame(spark, TRIANGLES)))
    assert got[("c", "d")] == 9 and got[("a", "b")] == 1 and got[("a", "c")] == 4


@pytest.mark.parametrize("split", ["equal", "paths"])
def test_several_components_and_root_batches(spark, split):
    edges = GRID + [("g", "h"), ("g", "i"), ("h", "i"), ("x", "y")]
    want = {e: round(v, 6) for e, v in betweenness(edges, split).items()}
    for batches in (1, 3):
        assert scores(graph.edge_betweenness(edge_frame(spark, edges), split, batches)) == want
    assert graph.edge_betweenness(edge_frame(spark, edges).where("false"), split).count() == 0


@pytest.mark.parametrize("split", ["equal", "paths"])
def test_credit_crosses_blocks_of_vertices(spark, split):
    names = "abcdefghi"
    edges = GRID + [("g", "i"), ("h", "i"), ("f", "i")]
    pairs = [(names.index(a), names.index(b)) for a, b in edges]
    links = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "v long, w long")
    got = {}
    for v, w, share in link_credit(links, len(names), split, size=4).collect():
        edge = tuple(sorted((names[v], names[w])))
        got[edge] = got.get(edge, 0) + share / 2
    assert got == pytest.approx(betweenness(edges, split))


@pytest.mark.parametrize("split,be,ad", [("equal", 3.5, 2.75), ("paths", round(11 / 3, 6), round(8 / 3, 6))])
def test_grid_splits(spark, split, be, ad):
    df = graph.edge_betweenness(edge_frame(spark, GRID), split)
    got = scores(df)
    assert got[("b", "e")] == be and got[("a", "d")] == ad and got[("a", "b")] == 4
    assert round(sum(r["betweenness"] for r in df.collect()), 6) == 25


def test_modularity_two_triangles(spark):
    e = edge_frame(spark, TRIANGLES)
    row = graph.modularity(e, graph.connected_components(e)).first()
    assert round(row["q_standard"], 9) == 0 and round(row["q_residual"], 9) == round(34 / 196, 9)


def test_components_with_isolated_vertices(spark):
    e = edge_frame(spark, [("b", "c"), ("c", "d"), ("x", "y")])
    verts = spark.createDataFrame([("a",), ("b",), ("z",)], "vertex string")
    got = {r["vertex"]: r["community"] for r in graph.connected_components(e, verts).collect()}
    assert got == {"a": "a", "b": "b", "c": "b", "d": "b", "x": "x", "y": "x", "z": "z"}


def test_long_path_components(spark):
    path = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(60)]
    got = {r["community"] for r in graph.connected_components(edge_frame(spark, path)).collect()}
    assert got == {"v000"}


@pytest.mark.parametrize("name", ["cooccurrence_graph", "vertex_degrees", "connected_components", "modularity",
                                  "shortest_path_dag"])
def test_job_matches_statement(spark, oracle, sf001, name):
    oracle(getattr(graphs, name)(spark, sf001), name, sf001)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_friend_components(spark, oracle, request, folder):
    d = request.getfixturevalue(folder)
    oracle(graphs.friend_graph_components(spark, d), "friend_graph_components", d)


@pytest.mark.parametrize("split", ["equal", "paths"])
def test_betweenness_on_data_graph(spark, sf001, split):
    edges = [(r["src"], r["dst"]) for r in graphs.cooccurrence_graph(spark, sf001).collect()]
    want = {e: round(v, 6) for e, v in betweenness(edges, split).items()}
    job = graphs.edge_betweenness if split == "equal" else graphs.edge_betweenness_brandes
    df = job(spark, sf001)
    assert scores(df) == want
    ranks = [r["rank"] for r in df.collect()]
    assert sorted(ranks) == list(range(1, len(edges) + 1))


def test_data_graph_components_match_brute_force(spark, sf001):
    edges = [(r["src"], r["dst"]) for r in graphs.cooccurrence_graph(spark, sf001).collect()]
    got = {r["vertex"]: r["community"] for r in graphs.connected_components(spark, sf001).collect()}
    assert got == components(edges)


def test_components_keep_few_bytes_of_long_ids(spark, monkeypatch):
    # Invented ids of 256 letters, all linked with each other: 11 MB if each edge held even one of them.
    ids = sorted(hashlib.sha512(b"a%d" % i).hexdigest() + hashlib.sha512(b"b%d" % i).hexdigest() for i in range(300))
    edges = spark.createDataFrame([(i,) for i in ids], "src string")
    edges = edges.crossJoin(edges.withColumnRenamed("src", "dst")).where("src < dst")
    monkeypatch.setattr(graphs, "cooccurrence_graph", lambda *_: edges)
    kept = lambda: sum(f.stat().st_size for f in pathlib.Path(checkpoint_base(spark).removeprefix("file:")).rglob("*") if f.is_file())
    before = kept()
    assert {r["community"] for r in graphs.connected_components(spark, "").collect()} == {ids[0]}
    assert kept() - before < 5e6


def test_steps_of_influence_move_numbers(spark, monkeypatch):
    links = spark.createDataFrame([("a", "b"), ("c", "b"), ("b", "a")], "src string, dst string")
    kept, frame = [], type(links)
    save = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a, **k: kept.append(self.dtypes) or save(self, *a, **k))
    got = {r["vertex"]: r["influence"] for r in graph.influence(links, spark.createDataFrame([("a",), ("b",), ("c",)], "vertex string")).collect()}
    assert got["b"] > got["a"] > got["c"] and sum(got.values()) == pytest.approx(1)
    # Names are numbered once; no later step holds them.
    assert len(kept) > 2 and not any(kind == "string" for columns in kept[1:] for _, kind in columns)
