"""Communities of an undirected graph with high modularity, for graphs of any size.

Vertices move between communities in rounds, each to the neighbouring one that raises the
modularity most. Vertices that move at once can undo each other's gain, so only half of them may
move in a round, and half as many again after each round that gains nothing; such a round isn't
kept. Once few may move and gain little, each community becomes one vertex of a smaller graph, whose links carry the sums of the
links between them, and the moves start again there. In the end single vertices of the whole
graph may move once more, and communities that aren't connected are split, which only raises
the modularity.

Every round is a few joins and sums over links; only the modularity reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.operators.graph import connected_components, modularity, numbered
from revmine.session import stored

# A round that gains less hardly counts. At the end, one vertex in 2 to this power may move.
LEAST_GAIN = 1e-3
_FEWEST = 5


def moved(links: DataFrame, parts: DataFrame, double_m: float, turn: int, halvings: int = 1) -> DataFrame:
    """``v, part, k`` after some vertices, halved so often, have moved to the best part next to them.

    ``links`` holds ``v, w, weight`` in both directions, ``parts`` each vertex's part and degree
    ``k``, ``double_m`` the sum of all degrees.
    """
    sizes = parts.groupBy("part").agg(F.sum("k").alias("size"))
    near = links.join(parts.select(F.col("v").alias("w"), "part"), "w").groupBy("v", "part").agg(F.sum("weight").alias("weight"))
    own = parts.select("v", F.col("part").alias("own"), "k")
    # A vertex may stay, even if no link holds it.
    options = (near.unionByName(parts.select("v", "part", F.lit(0.0).alias("weight"))).groupBy("v", "part").agg(F.sum("weight").alias("weight"))
               .join(own, "v").join(sizes, "part"))
    stays = F.col("part") == F.col("own")
    gain = F.col("weight") - F.col("k") * (F.col("size") - F.when(stays, F.col("k")).otherwise(0.0)) / double_m
    free = F.pmod(F.xxhash64("v", F.lit(turn)), F.lit(1 << halvings)) == 0
    return (options.where(free | stays).groupBy("v").agg(F.max(F.struct(F.round(gain, 9), stays, -F.col("part"))).alias("best"), F.first("k").alias("k"))
            .select("v", (-F.col("best.col3")).alias("part"), "k"))


def _quality(links: DataFrame, parts: DataFrame, double_m: float, inner: float) -> float:
    """Modularity of the parts; ``inner`` is the weight of links within vertices."""
    ends = [parts.select(F.col("v").alias(side), F.col("part").alias(f"{side}_part")) for side in "vw"]
    within = links.join(ends[0], "v").join(ends[1], "w").where("v_part = w_part").agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("x"))
    squares = parts.groupBy("part").agg(F.sum("k").alias("d")).agg(F.sum((F.col("d") / double_m) ** 2).alias("y"))
    x, y = within.crossJoin(squares).first()
    return (inner + x) / double_m - y


def _settle(links: DataFrame, parts: DataFrame, double_m: float, inner: float) -> tuple[DataFrame, float]:
    """Rounds of moves until they gain little; the last parts and their modularity."""
    best, halvings, turn = _quality(links, parts, double_m, inner), 1, 0
    while halvings <= _FEWEST:
        new = stored(moved(links, parts, double_m, turn, halvings))
        quality = _quality(links, new, double_m, inner)
        if quality < best + LEAST_GAIN:
            halvings += 1
        if quality > best:
            parts, best = new, quality
        turn += 1
    return parts, best


def find_communities(edges: DataFrame) -> DataFrame:
    """``vertex, community, q`` for distinct edges ``src < dst``: the community's smallest vertex, the split's modularity.

    Every community is connected. Which of several good splits is found is the same in every run
    on the same edges. A graph without edges gives no rows.
    """
    edges = stored(edges.select("src", "dst"))
    names, base = numbered(edges)
    base = base.withColumn("weight", F.lit(1.0))
    double_m = float(base.count())
    if not double_m:
        return edges.select(F.col("src").alias("vertex"), F.col("dst").alias("community"), F.lit(0.0).alias("q"))
    single = stored(base.groupBy("v").agg(F.sum("weight").alias("k")))
    links, inner, quality = base, 0.0, -1.0
    # Each vertex of the whole graph with its vertex in the present one.
    within = single.select(F.col("v").alias("vertex"), "v")
    parts = single.select("v", F.col("v").alias("part"), "k")
    while True:
        parts, new = _settle(links, parts, double_m, inner)
        within = stored(within.join(parts.select("v", "part"), "v").select("vertex", F.col("part").alias("v")))
        if new < quality + LEAST_GAIN:
            break
        quality = new
        ends = [parts.select(F.col("v").alias(side), F.col("part").alias(f"{side}_part")) for side in "vw"]
        merged = stored(links.join(ends[0], "v").join(ends[1], "w").groupBy(F.col("v_part").alias("v"), F.col("w_part").alias("w"))
                        .agg(F.sum("weight").alias("weight")))
        inner += merged.where("v = w").agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
        links = merged.where("v != w")
        parts = stored(parts.groupBy(F.col("part").alias("v")).agg(F.sum("k").alias("k")).select("v", F.col("v").alias("part"), "k"))
    parts = stored(single.join(within.select(F.col("vertex").alias("v"), F.col("v").alias("part")), "v").select("v", "part", "k"))
    parts, _ = _settle(base, parts, double_m, 0.0)
    of = names.join(parts, "v").select("vertex", "part")
    kept = stored(edges.join(of.select(F.col("vertex").alias("src"), F.col("part").alias("a")), "src")
                  .join(of.select(F.col("vertex").alias("dst"), F.col("part").alias("b")), "dst").where("a = b").select("src", "dst"))
    found = connected_components(kept, names.select("vertex"))
    return found.crossJoin(F.broadcast(modularity(edges, found).select(F.col("q_standard").alias("q")))).select("vertex", "community", "q")
