"""Edge betweenness of undirected graphs, counted by blocks of vertices and roots.

Every root has a distance to nearly every vertex of a connected graph, and every link is met once
for each root. Neither becomes rows here: the paths from a block of roots to a block of vertices
are one matrix, links between two blocks of vertices are packed together, and a step to the next
distance multiplies the two. Tasks hold one block of each at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmine.session import ship_library, stored

# Vertices in a block (two bytes number them), and roots in one.
VERTICES, ROOTS = 1 << 13, 1 << 7
# Vertices whose links share a row.
_PART = 1 << 9
# Links are multiplied as a full matrix if at least one of so many places in it is a link.
_SPARSE = 64
# Links looked at together otherwise.
_STEPS = 1 << 12
_STATE = "roots long, b long, dist binary, weight binary, received binary, message binary"


def _pack(size: int) -> Callable:
    """One row with the numbers that the links' ends have in their blocks."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("v", "ascending"), ("w", "ascending")])
        pairs = np.stack([rows.column(c).to_numpy() % size for c in "vw"]).astype(np.uint16)
        return rows.select(["b", "a", "part"])[:1].append_column("links", pa.array([pairs.tobytes()], pa.binary()))
    return run


class _Links:
    """Packed links from some vertices of a block to those of another."""

    def __init__(self, data: bytes):
        self.v, self.w = np.frombuffer(data, np.uint16).reshape(2, -1)
        self.rows, self.i = np.unique(self.v, return_inverse=True)
        self.columns, self.j = np.unique(self.w, return_inverse=True)
        self.dense = len(self.v) * _SPARSE >= len(self.rows) * len(self.columns)

    def add(self, values: np.ndarray, sums: np.ndarray) -> None:
        """Add to each vertex the values of its neighbours."""
        if self.dense:
            matrix = np.zeros((len(self.rows), len(self.columns)))
            matrix[self.i, self.j] = 1
            sums[self.rows] += matrix @ values[self.columns]
            return
        for at in range(0, len(self.v), _STEPS):
            own = self.v[at:at + _STEPS]
            first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            sums[own[first]] += np.add.reduceat(values[self.w[at:at + _STEPS]], first)

    def products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each link the products of its ends' values, summed over the roots."""
        if self.dense:
            return (left[self.rows] @ right[self.columns].T)[self.i, self.j]
        return np.concatenate([np.einsum("ij,ij->i", left[self.v[at:at + _STEPS]], right[self.w[at:at + _STEPS]])
                               for at in range(0, len(self.v), _STEPS)])


def _matrix(data: pa.Scalar, kind: type = np.float64) -> np.ndarray:
    """A block of values, one row for each vertex."""
    return np.frombuffer(data.as_buffer(), kind).reshape(-1, ROOTS)


def _row(roots: int, b: int, dist: np.ndarray, weight: np.ndarray, received: np.ndarray, message: np.ndarray) -> pa.RecordBatch:
    values = {"dist": dist, "weight": weight, "received": received, "message": message if message.any() else None}
    return pa.RecordBatch.from_pydict({"roots": pa.array([roots]), "b": pa.array([b]),
                                       **{k: pa.array([None if x is None else x.tobytes()], pa.binary()) for k, x in values.items()}})


def _start(total: int, size: int) -> Callable:
    """Each root reaches itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in batch.column("id").to_pylist():
                roots, b = divmod(at, -(-total // size))
                vertex = np.arange(b * size, min(total, (b + 1) * size))
                own = vertex[:, None] == np.arange(roots * ROOTS, (roots + 1) * ROOTS)
                yield _row(roots, b, np.where(own, 0, -1).astype(np.int32), own * 1.0, np.zeros(own.shape), own * 1.0)
    return run


def _part_of(dist: np.ndarray, weight: np.ndarray, received: np.ndarray, level: int | None = None) -> np.ndarray:
    """What a vertex passes along each of its paths, or to each parent; at one distance or all."""
    at = dist > 0 if level is None else (dist == level) & (dist > 0)
    return np.divide(1 + received, weight, out=np.zeros(dist.shape), where=at)


def _last(level: int) -> Callable:
    """The farthest vertices begin to pass their credit back."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for roots, b, dist, weight, received in zip(*(batch.column(c) for c in ("roots", "b", "dist", "weight", "received"))):
                state = _matrix(dist, np.int32), _matrix(weight), _matrix(received)
                yield _row(roots.as_py(), b.as_py(), *state, _part_of(*state, level))
    return run


def _step(level: int, back: bool, split: str) -> Callable:
    """Sum what neighbours at distance ``level`` send, and note it at the next distance or the one before."""
    def finish(roots: int, b: int, dist: np.ndarray, weight: np.ndarray, received: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        if back:
            forward = weight if split == "paths" else 1.0
            received = np.where(dist == level - 1, forward * sums, received)
            return _row(roots, b, dist, weight, received, _part_of(dist, weight, received, level - 1))
        new = (dist < 0) & (sums > 0)
        weight = np.where(new, sums, weight)
        return _row(roots, b, np.where(new, np.int32(level + 1), dist), weight, received, np.where(new, weight if split == "paths" else 1.0, 0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sums, sent = None, None, (None, None)
        for batch in batches:
            for roots, b, a, kind, dist, weight, received, data in zip(*batch.columns):
                if kind.as_py() == 0:
                    if own:
                        yield finish(*own, sums)
                    own = roots.as_py(), b.as_py(), _matrix(dist, np.int32), _matrix(weight), _matrix(received)
                    sums = np.zeros(own[2].shape)
                elif kind.as_py() == 1:
                    sent = (own[:2], a.as_py()), _matrix(data)
                elif sent[0] == (own[:2], a.as_py()):
                    _Links(data.as_py()).add(sent[1], sums)
        if own:
            yield finish(*own, sums)
    return run


def _credit(levels: int, split: str) -> Callable:
    """For each row of links what the vertices pass along them, over a block of roots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for roots, b, a, kind, dist, weight, received, data, part in zip(*batch.columns):
                if kind.as_py() == 0:
                    near = _matrix(dist, np.int32)
                    passed = _part_of(near, _matrix(weight), _matrix(received))
                elif kind.as_py() == 1:
                    far = _matrix(dist, np.int32)
                    forward = _matrix(weight) if split == "paths" else np.ones(far.shape)
                else:
                    links = _Links(data.as_py())
                    total = sum(links.products(np.where(near == d, passed, 0), np.where(far == d - 1, forward, 0)) for d in range(1, levels + 1))
                    yield pa.RecordBatch.from_pydict({"b": pa.array([b.as_py()]), "a": pa.array([a.as_py()]), "part": pa.array([part.as_py()]),
                                                      "links": pa.array([None], pa.binary()), "credit": pa.array([total.tobytes()], pa.binary())})
    return run


def _unpack(size: int) -> Callable:
    """Links as rows, with their credit summed over all blocks of roots."""
    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, pairs = 0.0, None
        for batch in batches:
            for links, credit in zip(batch.column("links"), batch.column("credit")):
                if links.is_valid:
                    pairs = np.frombuffer(links.as_py(), np.uint16).reshape(2, -1).astype(np.int64)
                else:
                    total = total + np.frombuffer(credit.as_buffer(), np.float64)
        yield pa.RecordBatch.from_pydict({"v": pa.array(pairs[0] + key[0].as_py() * size), "w": pa.array(pairs[1] + key[1].as_py() * size),
                                          "share": pa.array(np.broadcast_to(total, pairs[0].shape))})
    return run


def link_credit(links: DataFrame, total: int, split: str, batches: int = 1, size: int = VERTICES) -> DataFrame:
    """``v, w, share``: the credit that vertex ``v`` passes to its neighbour ``w``, summed over all roots.

    ``links`` has both directions of every edge between vertices numbered from 0 to ``total - 1``.
    Blocks of roots are worked on in so many ``batches``, one after another; blocks of vertices have ``size``.
    """
    spark = links.sparkSession
    ship_library(spark)
    block = lambda c: F.floor(F.col(c) / size)
    packed = stored(links.select(block("v").alias("b"), block("w").alias("a"), F.floor(F.col("v") / _PART).alias("part"), "v", "w")
                    .groupBy("b", "a", "part").applyInArrow(_pack(size), "b long, a long, part long, links binary"), "packed-links")
    blocks, root_blocks = -(-total // size), -(-total // ROOTS)
    targets = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    none = F.lit(None).cast("binary")

    def met(states: DataFrame, own: list[int], message: list[Column]) -> DataFrame:
        """Each block of states, followed by what every other block sends to it and the links between them."""
        kept = states.select("roots", "b", F.lit(-1).alias("a"), F.lit(0).alias("kind"), "dist", "weight", "received", none.alias("data"), F.lit(0).alias("part"))
        sent = (states.select("roots", F.col("b").alias("a"), targets.alias("b"), *message).where("coalesce(m0, m2) IS NOT NULL")
                .select("roots", "b", "a", F.lit(1), "m0", "m1", none, "m2", F.lit(0)))
        roots = F.explode(F.array(*[F.lit(r) for r in own]))
        between = packed.withColumn("roots", roots).select("roots", "b", "a", F.lit(2), none, none, none, "links", "part")
        return kept.union(sent).union(between).repartition(len(own) * blocks, "roots", "b").sortWithinPartitions("roots", "b", "a", "kind")

    values = [none.alias("m0"), none.alias("m1"), F.col("message").alias("m2")]
    found = packed.select("b", "a", "part", "links", none.alias("credit"))
    for batch in range(batches):
        own = list(range(batch, root_blocks, batches))
        if not own:
            continue
        ids = spark.createDataFrame([(r * blocks + b,) for r in own for b in range(blocks)], "id long")
        states, level = stored(ids.repartition(len(own) * blocks).mapInArrow(_start(total, size), _STATE)), 0
        while not states.where("message IS NOT NULL").isEmpty():
            states = stored(met(states, own, values).drop("part").mapInArrow(_step(level, False, split), _STATE))
            level += 1
        # The last step found nothing new.
        levels = level - 1
        states = stored(states.mapInArrow(_last(levels), _STATE))
        for level in range(levels, 1, -1):
            states = stored(met(states, own, values).drop("part").mapInArrow(_step(level, True, split), _STATE))
        whole = [F.col("dist").alias("m0"), F.col("weight").alias("m1"), none.alias("m2")]
        found = found.union(stored(met(states, own, whole).mapInArrow(_credit(levels, split), found.schema)))
    return found.groupBy("b", "a", "part").applyInArrow(_unpack(size), "v long, w long, share double")
