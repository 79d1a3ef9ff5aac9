"""Graph jobs on undirected, unweighted edge tables ``src < dst``.

* Co-occurrence graph: users sharing at least ``min_common`` items. One popular item links
  nearly all pairs of users, so pairs are counted block by block (``operators/overlaps.py``)
  and only edges become rows.
* Breadth-first DAG from every root at once, level by level: the frontier joins the
  adjacency list, and a new vertex is one not in the current or the previous level (in an
  undirected graph a neighbour of level d lies in level d-1, d or d+1). Each level is
  checkpointed. ``root_batches`` processes roots in hash batches to bound the
  ``(root, vertex)`` table.
* Edge betweenness keeps, for each root and vertex, only the distance and the number of paths
  or parents, in blocks of both (``operators/betweenness.py``). It walks the levels back from
  the deepest: a vertex's credit (1 plus what its children passed) is split among its
  parents, equally (``split='equal'``) or in proportion to shortest-path counts
  (``split='paths'``, Brandes 2001).
* Connected components by min-label propagation with pointer jumping, checkpointed per
  round, until no label changes; each component is labelled by its smallest vertex.
* Modularity in closed form per community from internal edges and degree sums, with an
  integer numerator so that equal values compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.operators.betweenness import link_credit
from revmine.operators.overlaps import overlapping_pairs
from revmine.operators.ranking import global_rank
from revmine.operators.similarity import distinct_members
from revmine.operators.skew import lookup
from revmine.session import checkpoint_base, stored

# Influence passes on this share of itself over links.
DAMPING = 0.85
# Steps between checkpoints, and the relative change in them at which influences count as settled.
_STEPS, _SETTLED = 5, 1e-4
# Betweenness values are compared after rounding so that ties are decided by edge id.
SCORE_DIGITS = 9


def canonical_edges(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Distinct undirected edges as ``src < dst``, self loops dropped."""
    return (edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
            .select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")).distinct())


def adjacency(edges: DataFrame) -> DataFrame:
    """Both directions of every edge: ``v, w``."""
    return (edges.select(F.col("src").alias("v"), F.col("dst").alias("w"))
            .unionByName(edges.select(F.col("dst").alias("v"), F.col("src").alias("w"))))


def cooccurrence_graph(long: DataFrame, user: str, item: str, min_common: int) -> DataFrame:
    """Edges ``src < dst, n_common`` between users sharing at least ``min_common`` items."""
    pairs = overlapping_pairs(distinct_members(long, user, item), user, item, F.lit(min_common))
    return pairs.select(F.col("id_1").alias("src"), F.col("id_2").alias("dst"), F.col("common").alias("n_common"))


def vertices_of(edges: DataFrame) -> DataFrame:
    return adjacency(edges).select(F.col("v").alias("vertex")).distinct()


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Number of edges touching each vertex."""
    return adjacency(edges).groupBy(F.col("v").alias("vertex")).agg(F.count("*").alias("degree"))


def bfs_levels(edges: DataFrame, roots: DataFrame | None = None) -> list[DataFrame]:
    """Breadth-first levels from every root: ``root, vertex, dist, parents, sigma`` per level.

    ``parents`` are the sorted neighbours one level closer to the root and ``sigma`` the
    number of shortest paths from the root. Every level is checkpointed.
    """
    checkpoint_base(edges.sparkSession)
    adj = adjacency(edges)
    if roots is None:
        roots = vertices_of(edges).withColumnRenamed("vertex", "root")
    level = roots.select("root", F.col("root").alias("vertex"), F.lit(0).alias("dist"),
                         F.array().cast("array<string>").alias("parents"), F.lit(1.0).alias("sigma"))
    level = level.checkpoint(eager=True)
    levels, previous, d = [level], None, 0
    while True:
        reach = (level.select("root", F.col("vertex").alias("parent"), F.col("sigma").alias("ps"))
                 .join(adj.select(F.col("v").alias("parent"), F.col("w").alias("vertex")), "parent"))
        seen = level.select("root", "vertex")
        if previous is not None:
            seen = seen.unionByName(previous.select("root", "vertex"))
        fresh = reach.join(seen, ["root", "vertex"], "left_anti")
        nxt = (fresh.groupBy("root", "vertex")
               .agg(F.array_sort(F.collect_list("parent")).alias("parents"), F.sum("ps").alias("sigma"))
               .select("root", "vertex", F.lit(d + 1).alias("dist"), "parents", "sigma")
               .checkpoint(eager=True))
        if nxt.isEmpty():
            return levels
        levels.append(nxt)
        previous, level, d = level, nxt, d + 1


def shortest_path_dag(edges: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """One row per reachable ``(root, vertex)``: distance and sorted shortest-path parents."""
    levels = bfs_levels(edges, roots)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("root", "vertex", F.col("dist").cast("int"), "parents")


def numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(names, links)``: whole numbers for the vertices, and both directions of every edge."""
    names = global_rank(vertices_of(edges), [F.col("vertex").asc()], name="v").select("vertex", "v")
    names = stored(names)
    coded = (edges.join(names.select(F.col("vertex").alias("src"), F.col("v").alias("a")), "src")
             .join(names.select(F.col("vertex").alias("dst"), F.col("v").alias("b")), "dst").select("a", "b"))
    return names, stored(coded.select(F.col("a").alias("v"), F.col("b").alias("w")).unionByName(
        coded.select(F.col("b").alias("v"), F.col("a").alias("w"))))


def rank_edges(scores: DataFrame) -> DataFrame:
    """Rank by betweenness descending (rounded), then ``src``, then ``dst``, from 1."""
    order = [F.round("betweenness", SCORE_DIGITS).desc(), F.col("src").asc(), F.col("dst").asc()]
    return global_rank(scores, order)


def edge_betweenness(edges: DataFrame, split: str = "equal", root_batches: int = 1) -> DataFrame:
    """``src, dst, betweenness, rank`` for every edge; credits summed over roots and halved.

    ``root_batches`` parts the roots into batches that run one after another, which bounds the
    table of roots and vertices.
    """
    if split not in ("equal", "paths"):
        raise ValueError("split must be 'equal' or 'paths'")
    checkpoint_base(edges.sparkSession)
    edges = edges.select("src", "dst")
    names, links = numbered(edges)
    total = names.count()
    if not total:
        return edges.select("src", "dst", F.lit(0.0).alias("betweenness"), F.lit(0).cast("long").alias("rank"))
    scored = link_credit(links.select((F.col("v") - 1).alias("v"), (F.col("w") - 1).alias("w")), total, split, root_batches)
    scored = scored.select((F.col("v") + 1).alias("v"), (F.col("w") + 1).alias("w"), "share")
    # Numbers follow the vertices' order, so the smaller number is the edge's source.
    scored = scored.groupBy(F.least("v", "w").alias("a"), F.greatest("v", "w").alias("b")).agg((F.sum("share") / 2).alias("betweenness"))
    out = (scored.join(names.select(F.col("v").alias("a"), F.col("vertex").alias("src")), "a")
           .join(names.select(F.col("v").alias("b"), F.col("vertex").alias("dst")), "b").select("src", "dst", "betweenness"))
    return rank_edges(out).select("src", "dst", "betweenness", "rank")


def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``vertex, community``: the smallest vertex id reachable from each vertex.

    ``vertices`` (column ``vertex``) adds vertices without edges, which stay alone.
    """
    spark = edges.sparkSession
    checkpoint_base(spark)
    adj = adjacency(edges.select("src", "dst"))
    verts = vertices_of(edges)
    if vertices is not None:
        verts = verts.unionByName(vertices.select("vertex")).distinct()
    labels = stored(verts.join(adj.groupBy(F.col("v").alias("vertex")).agg(F.min("w").alias("_m")), "vertex", "left")
                    .select("vertex", F.least(F.col("vertex"), F.coalesce("_m", F.col("vertex"))).alias("label")))
    while True:
        via = (adj.join(labels.select(F.col("vertex").alias("w"), F.col("label").alias("_l")), "w")
               .groupBy(F.col("v").alias("vertex")).agg(F.min("_l").alias("_nl")))
        stepped = labels.join(via, "vertex", "left").select(
            "vertex", F.least("label", F.coalesce("_nl", F.col("label"))).alias("_m"))
        # Labels in use that have got a smaller one themselves; a giant component's is on most vertices.
        better = (labels.where("label < vertex").select(F.col("vertex").alias("_m"), F.col("label").alias("_jl"))
                  .join(stepped.select("_m").distinct(), "_m", "left_semi"))
        jumped = (lookup(stepped, better, "_m", "vertex", "left")
                  .select("vertex", F.least("_m", F.coalesce("_jl", F.col("_m"))).alias("label")))
        new = stored(jumped)
        changed = new.join(labels.withColumnRenamed("label", "_old"), "vertex").where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels.select("vertex", F.col("label").alias("community"))


def influence(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """``vertex, named_by, influence`` (PageRank) for directed links ``src, dst``; influences sum to 1.

    Vertices without outgoing links pass theirs on to all vertices alike. That only scales the
    solution, so it is left out of the steps and made up for by dividing by the sum.
    Stops once no influence changes by more than a ten-thousandth of itself in five steps.
    """
    checkpoint_base(links.sparkSession)
    # Whole numbers for the vertices keep small what each step moves.
    names = stored(global_rank(vertices.select("vertex"), ["vertex"], name="v").select("vertex", "v"))
    for end in ("src", "dst"):
        links = links.join(names.select(F.col("vertex").alias(end), F.col("v").alias(f"_{end}")), end).drop(end)
    links = stored(links.select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))
    out = links.groupBy("src").agg((DAMPING / F.count("*")).alias("share"))
    links = links.join(out, "src").checkpoint()
    base = names.select(F.col("v").alias("vertex"), F.lit(1.0).alias("value"))
    now = base
    while True:
        before = now
        for _ in range(_STEPS):
            passed = now.join(links, now["vertex"] == links["src"]).select(F.col("dst").alias("vertex"), (F.col("value") * F.col("share")).alias("value"))
            now = base.unionByName(passed).groupBy("vertex").agg(F.sum("value").alias("value"))
        now = now.checkpoint()
        change = now.join(before.withColumnRenamed("value", "old"), "vertex").agg(F.max(F.abs(F.col("value") - F.col("old")) / F.col("value"))).first()[0]
        if change is None or change < _SETTLED:
            break
    total = now.agg(F.sum("value")).first()[0]
    named = links.groupBy(F.col("dst").alias("vertex")).agg(F.count("*").alias("named_by"))
    found = now.join(named, "vertex", "left").withColumnRenamed("vertex", "v").join(names, "v")
    return found.select("vertex", F.coalesce("named_by", F.lit(0)).alias("named_by"), (F.col("value") / F.lit(total)).alias("influence"))


def modularity_terms(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Per community: internal edges ``e``, degree sum ``d`` and sum of squared degrees ``k2``."""
    deg = vertex_degrees(edges)
    per_vertex = membership.join(deg, "vertex", "left").select(
        "vertex", "community", F.coalesce("degree", F.lit(0)).alias("k"))
    sums = per_vertex.groupBy("community").agg(F.sum("k").alias("d"), F.sum(F.col("k") * F.col("k")).alias("k2"))
    m1 = membership.select(F.col("vertex").alias("src"), F.col("community").alias("c1"))
    m2 = membership.select(F.col("vertex").alias("dst"), F.col("community").alias("c2"))
    internal = (edges.join(m1, "src").join(m2, "dst").where(F.col("c1") == F.col("c2"))
                .groupBy(F.col("c1").alias("community")).agg(F.count("*").alias("e")))
    return sums.join(internal, "community", "left").select(
        "community", F.coalesce("e", F.lit(0)).cast("long").alias("e"), F.col("d").cast("long"),
        F.col("k2").cast("long"))


def modularity(edges: DataFrame, membership: DataFrame, m: int | None = None) -> DataFrame:
    """One row ``q_residual, q_standard`` for a partition; ``m`` defaults to the edge count.

    Standard: (1/2m) sum over ordered same-community pairs, i = j included, of
    A_ij - k_i k_j / 2m, which is sum_c (2 e_c 2m - d_c^2) / 4m^2. Residual leaves the
    i = j terms out: sum_c (2 e_c 2m - d_c^2 + k2_c) / 4m^2.
    """
    terms = modularity_terms(edges, membership)
    if m is None:
        m = edges.count()
    if m == 0:
        return edges.sparkSession.createDataFrame([(0.0, 0.0)], "q_residual double, q_standard double")
    # 38 digits hold these products for any number of edges below 10^18.
    whole = lambda column: F.col(column).cast("decimal(19,0)")
    agg = terms.agg(F.sum("e").alias("_e"), F.sum(whole("d") * whole("d")).cast("decimal(38,0)").alias("_dd"), F.sum("k2").alias("_k2"))
    four_m2 = float(4 * m * m)
    numerator = (F.lit(4 * m).cast("decimal(19,0)") * whole("_e")).cast("decimal(38,0)") - F.col("_dd")
    std = numerator.cast("double") / F.lit(four_m2)
    res = (numerator + whole("_k2")).cast("double") / F.lit(four_m2)
    return agg.select(res.alias("q_residual"), std.alias("q_standard"))
