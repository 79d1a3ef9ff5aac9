"""Exact top-k search by inner product over vectors in k-d trees.

Each task holds its vectors in trees of bounded size: median splits along the widest side,
every node with the tight box of its vectors. A box's corner gives the highest score that a
vector inside could reach. Boxes are opened best first, and a search ends once the best
unopened box can't reach the k-th score so far. That score is carried from tree to tree, and
starts from the query's k-th score among the first rows, so later trees open few boxes.

Queries are a stated set. They are sent to the tasks in blocks of bounded size; each block is
one pass over the vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmine.session import ship_library

SCALE = 1024.0
QUERIES_PER_BLOCK = 16_384
# Components in one tree: 65,536 vectors of 64.
TREE_VALUES = 1 << 22
_LEAF = 128
_SEEDS = 2048
_EXACT = 2.0 ** 53


def _vectors(column: pa.Array, scale: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(rows, matrix)`` of scaled whole numbers for each vector length; unusable rows left out."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    out = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
        matrix = flat.to_numpy(zero_copy_only=False).reshape(len(rows), length)
        with np.errstate(over="ignore", invalid="ignore"):
            matrix = np.floor(matrix * scale)
        good = np.isfinite(matrix).all(axis=1)
        out.append((rows[good], matrix[good]))
    return out


def _dot(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits become the nearest long."""
    if not matrix.size or np.abs(matrix).max() * np.abs(vector).max() * len(vector) < _EXACT:
        return (matrix @ vector).astype(np.int64)
    whole = [[int(x) for x in row] for row in matrix.tolist()]
    query = [int(x) for x in vector.tolist()]
    return np.array([min(max(sum(a * b for a, b in zip(row, query)), -2 ** 63), 2 ** 63 - 1) for row in whole], np.int64)


class Tree:
    """A k-d tree over the rows of a matrix."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        order = np.arange(len(ids))
        self.spans, self.children, low, high = [], [], [], []
        waiting = [(0, len(ids), _NO_PARENT)]
        while waiting:
            a, b, parent = waiting.pop()
            own = matrix[order[a:b]]
            node = len(self.spans)
            if parent >= 0:
                self.children[parent].append(node)
            self.spans.append((a, b))
            self.children.append([])
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            if b - a > _LEAF and (high[-1] > low[-1]).any():
                middle = (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(own[:, (high[-1] - low[-1]).argmax()], middle)]
                waiting += [(a, a + middle, node), (a + middle, b, node)]
        self.ids, self.matrix = ids[order], matrix[order]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that each box allows for each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """``best`` (rows of score, id; best first) joined with what this tree adds to it."""
        slack = np.abs(bounds[0]) * 1e-12  # float sums of very large whole numbers are rounded
        boxes = [(-bounds[0], 0)]
        while boxes and not (len(best) == k and -boxes[0][0] + slack < best[-1, 0]):
            _, node = heapq.heappop(boxes)
            for child in self.children[node]:
                heapq.heappush(boxes, (-bounds[child], child))
            if not self.children[node]:
                a, b = self.spans[node]
                score = _dot(self.matrix[a:b], query)
                use = self.ids[a:b] != query_id
                if len(best) == k:
                    use &= score >= best[-1, 0]
                if use.any():
                    best = _top(np.concatenate([best, np.stack([score[use], self.ids[a:b][use]], axis=1)]), k)
        return best


_NO_PARENT = -1


def _top(rows: np.ndarray, k: int) -> np.ndarray:
    """The best ``k`` distinct rows of score and id: high scores, then small ids."""
    rows = rows[np.lexsort((rows[:, 1], -rows[:, 0]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    return rows[new][:k]


def _seeded(rows: list[tuple[int, list]], scale: float, k: int) -> dict[int, tuple]:
    """By length: a block's query ids and vectors, and their best rows among its first ones."""
    ids = np.array([i for i, _ in rows], np.int64)
    out = {}
    for at, matrix in _vectors(pa.array([v for _, v in rows], pa.list_(pa.float64())), scale):
        own, best = ids[at], []
        for i, query in zip(own.tolist(), matrix):
            near = own[:_SEEDS] != i
            best.append(_top(np.stack([_dot(matrix[:_SEEDS], query)[near], own[:_SEEDS][near]], axis=1), k))
        out[matrix.shape[1]] = own, matrix, best
    return out


def _search(block, scale: float, k: int):
    def flush(ids: list[np.ndarray], parts: list[np.ndarray], state: dict[int, tuple]) -> None:
        length = parts[0].shape[1]
        own, queries, best = state[length]
        tree = Tree(np.concatenate(ids), np.concatenate(parts))
        for a in range(0, len(own), 512):
            bounds = tree.bounds(queries[a:a + 512])
            for i in range(a, min(a + 512, len(own))):
                best[i] = tree.search(int(own[i]), queries[i], bounds[i - a], best[i], k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = {length: (own, queries, list(best)) for length, (own, queries, best) in block.value.items()}
        held: dict[int, tuple[list, list]] = {}
        for batch in batches:
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            for rows, matrix in _vectors(batch.column("vector"), scale) if len(ids) else []:
                if matrix.shape[1] in state and len(rows):
                    own, parts = held.setdefault(matrix.shape[1], ([], []))
                    own.append(ids[rows])
                    parts.append(matrix)
                    if sum(p.size for p in parts) >= TREE_VALUES:
                        flush(own, parts, state)
                        del held[matrix.shape[1]]
        for own, parts in held.values():
            flush(own, parts, state)
        for own, _, best in state.values():
            count = [len(b) for b in best]
            rows = np.concatenate([*best, np.zeros((0, 2), np.int64)])
            yield pa.RecordBatch.from_pydict({"query_id": pa.array(np.repeat(own, count)), "vec_id": pa.array(rows[:, 1]),
                                              "score": pa.array(rows[:, 0])})
    return run


def _blocks(queries: DataFrame, size: int) -> Iterator[list[tuple[int, list]]]:
    rows: list[tuple[int, list]] = []
    for row in queries.toLocalIterator():
        rows.append((row[0], row[1]))
        if len(rows) == size:
            yield rows
            rows = []
    if rows:
        yield rows


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
                scale: float = SCALE, queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """The ``k`` best matches of each query among ``vectors``: ``query_id, rank, vec_id, score``.

    ``queries`` are rows of ``vectors``. Components become ``floor(scale * x)``, and the score is the inner product
    of these whole numbers; ties go to the smaller id. A query doesn't match its own id.
    Vectors that are null, empty or hold a null, NaN or infinite component take no part, nor
    do vectors of other lengths than the query's. Repeated rows count once. Without usable
    queries the result is empty.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    columns = [F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector")]
    table, schema = vectors.select(*columns), "query_id long, vec_id long, score long"
    found = spark.createDataFrame([], schema)
    for rows in _blocks(queries.select(*columns), queries_per_block):
        block = spark.sparkContext.broadcast(_seeded(rows, scale, k))
        found = found.unionByName(table.mapInArrow(_search(block, scale, k), schema))
    best_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
