"""How tightly the vertices of an undirected graph (``src < dst``, distinct) are knit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.operators.graph import numbered, vertex_degrees
from revmine.operators.skew import lookup
from revmine.session import ship_library, stored

# Vertices in a block; two bytes number them.
_BLOCK = 1 << 14
# Rows of a block that no other block sends: its links, and its own values.
_LINKS, _OWN = -1, -2


def triangles(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``vertex, degree, triangles, clustering`` of each of the ``vertices``; clustering is 0 below two neighbours.

    Each link is directed to its end with more neighbours (ties by id). No vertex then has more than
    the square root of twice the number of links going out, however many neighbours it has, so
    the pairs of links that leave one vertex stay few. Each triangle is found once, from its lowest vertex.
    """
    degrees = vertex_degrees(edges)
    ranked = lookup(lookup(edges, degrees.select(F.col("vertex").alias("src"), F.col("degree").alias("ds")), "src", "dst"),
                    degrees.select(F.col("vertex").alias("dst"), F.col("degree").alias("dd")), "dst", "src")
    up = F.struct("ds", "src") < F.struct("dd", "dst")
    links = stored(ranked.select(F.when(up, F.col("src")).otherwise(F.col("dst")).alias("low"),
                                 F.when(up, F.col("dst")).otherwise(F.col("src")).alias("high"), "src", "dst"), "directed-links")
    pairs = (links.select("low", F.col("high").alias("a")).join(links.select("low", F.col("high").alias("b")), "low").where("a < b"))
    closed = pairs.join(links.select(F.col("src").alias("a"), F.col("dst").alias("b")), ["a", "b"])
    corners = closed.select(F.explode(F.array("low", "a", "b")).alias("vertex")).groupBy("vertex").agg(F.count("*").alias("triangles"))
    counted = (vertices.select("vertex").join(degrees, "vertex", "left").join(corners, "vertex", "left")
               .select("vertex", F.coalesce("degree", F.lit(0)).alias("degree"), F.coalesce("triangles", F.lit(0)).alias("triangles")))
    possible = F.col("degree") * (F.col("degree") - 1) / 2
    return counted.withColumn("clustering", F.when(F.col("degree") > 1, F.col("triangles") / possible).otherwise(0.0))


def _pack(rows: pa.Table) -> pa.Table:
    """One row with the links of a block's vertices: eight bytes for each."""
    v, w = (rows.column(c).to_numpy() for c in "vw")
    data = (v % _BLOCK).astype(np.uint16).tobytes() + (w % _BLOCK).astype(np.uint16).tobytes() + (w // _BLOCK).astype(np.uint32).tobytes()
    return rows.select(["block"])[:1].append_column("source", pa.array([_LINKS])).append_column("data", pa.array([data], pa.binary()))


def _settle(core: np.ndarray, i: np.ndarray, values: np.ndarray, j: np.ndarray, inside: np.ndarray, own: np.ndarray) -> None:
    """Lower ``core`` in place until each vertex ``i`` has so many neighbours ``j`` of at least its value.

    ``inside`` are the neighbours that belong to the block themselves, as its vertices ``own``.
    """
    while True:
        values[inside] = core[own]
        short = np.bincount(i[values[j] >= core[i]], minlength=len(core)) < core
        if not short.any():
            return
        links = np.flatnonzero(short[i])
        vertex, value = i[links], values[j[links]]
        order = np.lexsort((-value, vertex))
        vertex, value = vertex[order], value[order]
        place = np.arange(1, len(vertex) + 1) - np.searchsorted(vertex, vertex)
        core[short] = np.bincount(vertex[value >= place], minlength=len(core))[short]


def _exchange(rows: pa.Table) -> pa.Table:
    """Lower the values of a block's vertices by those received, and send them to their neighbours' blocks.

    Both sides of a message know which vertices it is about and in which order: those with a link
    between the two blocks.
    """
    block = rows.column("block")[0].as_py()
    data = dict(zip(rows.column("source").to_pylist(), rows.column("data").to_pylist()))
    links, kept = data.pop(_LINKS), data.pop(_OWN, None)
    n = len(links) // 8
    v, low = np.frombuffer(links, np.uint16, 2 * n).reshape(2, -1)
    high = np.frombuffer(links, np.uint32, n, 4 * n).astype(np.int64)
    ids, i = np.unique(v, return_inverse=True)
    degree = np.bincount(i)
    if kept is None:
        core, fell = degree.copy(), True
    else:
        before = np.frombuffer(kept, np.int64).reshape(3, -1)[2]
        core = before.copy()
        others, j = np.unique(high * _BLOCK + low, return_inverse=True)
        values = np.concatenate([np.frombuffer(data[s], np.int32) for s in sorted(data)]).astype(np.int64)
        inside = np.flatnonzero(others // _BLOCK == block)
        _settle(core, i, values, j, inside, np.searchsorted(ids, others[inside] % _BLOCK))
        fell = bool((core < before).any())
    to, own = np.divmod(np.unique(high * len(ids) + i), len(ids))
    targets, first = np.unique(to, return_index=True)
    sent = [core[part].astype(np.int32).tobytes() for part in np.split(own, first[1:])]
    return pa.table({"block": pa.array([block, *targets.tolist()], pa.int64()), "source": pa.array([_OWN] + [block] * len(targets), pa.int64()),
                     "data": pa.array([np.stack([ids.astype(np.int64), degree, core]).tobytes(), *sent], pa.binary()),
                     "fell": pa.array([fell] + [False] * len(targets))})


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, data in zip(batch.column("block").to_pylist(), batch.column("data").to_pylist()):
            ids, degree, core = np.frombuffer(data, np.int64).reshape(3, -1)
            yield pa.RecordBatch.from_pydict({"v": pa.array(ids + block * _BLOCK), "degree": pa.array(degree), "core": pa.array(core.astype(np.int32))})


def core_numbers(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``vertex, degree, core`` of each of the ``vertices``: the greatest k such that it belongs to a
    set in which everyone has k neighbours.

    Starts from the number of neighbours and lowers each value to the greatest h for which h
    neighbours have h or more, until none changes. Vertices are dealt into blocks. A block lowers its own
    values as far as it can before it tells other blocks, and its links are packed, so that there
    are few rounds and little is moved in each.
    """
    ship_library(edges.sparkSession)
    names, links = numbered(edges)
    packed = stored(links.withColumn("block", F.floor(F.col("v") / _BLOCK)).groupBy("block")
                    .applyInArrow(_pack, "block long, source long, data binary"), "packed-links")
    met = packed
    while True:
        now = stored(met.groupBy("block").applyInArrow(_exchange, "block long, source long, data binary, fell boolean"), "cores")
        if now.where("fell").isEmpty():
            break
        met = packed.union(now.drop("fell"))
    found = now.where(F.col("source") == _OWN).select("block", "data").mapInArrow(_unpack, "v long, degree long, core int").join(names, "v")
    return vertices.select("vertex").join(found, "vertex", "left").select(
        "vertex", F.coalesce("degree", F.lit(0)).alias("degree"), F.coalesce("core", F.lit(0)).alias("core"))
