"""Pearson correlations between raters, or between rated things, counted block by block.

A request names an entity and one of its keys, such as a user and a business, and needs the
entity's correlation with every other one that has the key. Popular keys make these pairs, and
the ratings that they have in common, far more numerous than the ratings themselves. Here the
entities are dealt into blocks, each block with requests meets each block of all entities in
one group, and the group sums the common ratings of needed pairs in place. What is shuffled is
each entity's ratings once per block. Every pair is weighed in one group only, so a job takes
from there just the rows that it returns: pairs, sums of deviations, or best neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.operators.ranking import global_rank
from revmine.session import ship_library, stored

# Entities and ratings in a block, on average: those with requests, and all.
ASKING, ALL, BLOCK_RATINGS = 4096, 1 << 15, 1 << 22
# Blocks at least, so that all cores have work.
LEAST_ASKING, LEAST_ALL = 4, 2
# Keys in one row, so that an entity with very many ratings spans many rows.
_ROW = 1 << 18
# Pairs in the table and common ratings that are looked at together.
_CELLS, _STEPS = 1 << 18, 1 << 20
# Weights are compared after rounding, so that ties are decided by id, not by float noise.
WEIGHT_DIGITS = 9


@dataclass
class Weighed:
    """Needed pairs of entities with their statistics, and the requests that need them.

    ``request`` and ``pair`` say which request needs which pair; ``rating`` is the second entity's rating of
    the requested key.
    """

    left: np.ndarray
    right: np.ndarray
    n: np.ndarray
    mean_1: np.ndarray
    mean_2: np.ndarray
    weight: np.ndarray
    request: np.ndarray
    pair: np.ndarray
    rating: np.ndarray


def _varied(pair: np.ndarray, value: np.ndarray, pairs: int) -> np.ndarray:
    """Whether a pair has different values. Sums of squares can't tell, as fractions round."""
    one, out = np.empty(pairs), np.zeros(pairs, bool)
    one[pair] = value
    out[pair[value != one[pair]]] = True
    return out


def _weigh(own: tuple, asked: tuple, others: tuple, itself: np.ndarray, n_right: int) -> Iterator[Weighed]:
    """Statistics of all pairs that requests need, some left entities at a time.

    ``own`` and ``others`` are entity numbers, keys and ratings, ``asked`` entity numbers and keys, all in the order
    of entities. ``itself`` is each left entity's number on the right, or -1.
    """
    order = np.argsort(others[1], kind="stable")
    holder, value = others[0][order], others[2][order]
    keys, first, held = np.unique(others[1][order], return_index=True, return_counts=True)

    def met(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, key), max(0, len(keys) - 1))
        found = np.flatnonzero(keys[at] == key) if len(keys) else np.zeros(0, np.int64)
        return found, at[found] if len(keys) else found

    def expand(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key its places in ``holder``, and which key each place is for."""
        n = held[at]
        back = np.repeat(np.arange(len(at)), n)
        return np.arange(len(back)) + (first[at] - (np.cumsum(n) - n))[back], back

    has, has_key = met(own[1])
    left, rated = own[0][has], own[2][has]
    asks, ask_key = met(asked[1])
    asking = asked[0][asks]
    n_left = len(itself)
    ends = np.cumsum(np.bincount(left, held[has_key], n_left) + np.bincount(asking, held[ask_key], n_left))
    height = max(1, _CELLS // max(1, n_right))
    table = np.full(height * n_right, -1, np.int32)
    a = b = 0
    while b < n_left:
        a = b
        b = int(np.searchsorted(ends, (ends[a - 1] if a else 0) + _STEPS, "right"))
        b = min(max(b, a + 1), a + height, n_left)
        here = slice(*np.searchsorted(asking, (a, b)))
        place, back = expand(ask_key[here])
        who = asking[here][back]
        other = holder[place] != itself[who]
        place, back, who = place[other], back[other], who[other]
        if not len(place):
            continue
        cell = (who - a) * n_right + holder[place]
        table[cell] = 0
        needed = np.flatnonzero(table >= 0)
        table[needed] = np.arange(len(needed))
        request, pair, rating = asks[here][back], table[cell], value[place]
        here = slice(*np.searchsorted(left, (a, b)))
        place, back = expand(has_key[here])
        common = table[((left[here] - a) * n_right)[back] + holder[place]]
        table[needed] = -1
        kept = common >= 0
        common, x, y = common[kept], rated[here][back[kept]], value[place[kept]]
        total = lambda v: np.bincount(common, v, len(needed))
        n = np.bincount(common, minlength=len(needed))
        sx, sy = total(x), total(y)
        vx, vy = n * total(x * x) - sx * sx, n * total(y * y) - sy * sy
        sound = _varied(common, x, len(needed)) & _varied(common, y, len(needed)) & (vx > 0) & (vy > 0)
        weight = np.where(sound, (n * total(x * y) - sx * sy) / np.sqrt(np.where(sound, vx * vy, 1)), 0)
        some = np.maximum(n, 1)
        yield Weighed(needed // n_right + a, needed % n_right, n, sx / some, sy / some, weight, request, pair, rating)


def _entities(rows: pa.Table) -> tuple[pa.Array, np.ndarray, pa.Table]:
    """Names of the entities in order, and each row's entity, with the rows in that order."""
    rows = rows.sort_by("id").combine_chunks()
    names = rows.column("id").combine_chunks() if rows.num_rows else pa.array([], pa.string())
    if isinstance(names, pa.ChunkedArray):
        names = pa.concat_arrays(names.chunks)
    text = names.to_numpy(zero_copy_only=False)
    new = np.append(True, text[1:] != text[:-1])[:len(text)]
    return names.filter(pa.array(new, pa.bool_())), np.cumsum(new) - 1, rows


def _spread(rows: pa.Table, number: np.ndarray, *columns: str) -> tuple:
    """Entity numbers and the values of list columns, one by one."""
    lists = [rows.column(c) for c in columns]
    size = pa.compute.list_value_length(lists[0]).to_numpy().astype(np.int64)
    return np.repeat(number, size), *(pa.compute.list_flatten(x) for x in lists)


def _group(take: Callable[[Weighed, pa.Array, pa.Array, pa.Array, np.ndarray], dict]):
    """Weighs a block with requests against a block of all entities; ``take`` makes the columns to return."""
    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        names_1, number, left = _entities(rows.filter(pa.compute.field("asking")))
        names_2, number_2, right = _entities(rows.filter(~pa.compute.field("asking")))
        if not len(names_1) or not len(names_2):
            return
        own = [np.asarray(c) for c in _spread(left, number, "keys", "ratings")]
        who, asked, name = _spread(left, number, "asked", "names")
        others = [np.asarray(c) for c in _spread(right, number_2, "keys", "ratings")]
        itself = pa.compute.index_in(names_1, names_2).fill_null(-1).to_numpy(zero_copy_only=False)
        name = name.combine_chunks() if isinstance(name, pa.ChunkedArray) else name
        for found in _weigh(own, (who, np.asarray(asked)), others, itself, len(names_2)):
            yield pa.RecordBatch.from_pydict(take(found, names_1, names_2, name, who))
    return run


def _weighed(train: DataFrame, requests: DataFrame, entity: str, key: str, take: Callable, schema: str) -> DataFrame:
    """What ``take`` returns of every group, for distinct ``requests`` and distinct pairs in ``train``."""
    ship_library(train.sparkSession)
    part = F.floor(F.col("_k") / _ROW).alias("part")
    numbers = global_rank(train.select(key).where(F.col(key).isNotNull()).distinct(), [key], name="_k")
    rated = train.where(F.col(entity).isNotNull()).join(numbers, key).groupBy(F.col(entity).alias("id"), part).agg(
        F.collect_list(F.struct("_k", "rating")).alias("own"))
    everyone = stored(rated.select("id", F.col("own._k").alias("keys"), F.col("own.rating").alias("ratings")), "ratings")
    asked = requests.join(numbers, key).groupBy(F.col(entity).alias("id"), part).agg(
        F.collect_list(F.struct("_k", F.col(key).alias("name"))).alias("asked"))
    asked = stored(asked.select("id", F.col("asked._k").alias("asked"), F.col("asked.name").alias("names")), "requests")
    nothing = lambda kind, *names: [F.array().cast(f"array<{kind}>").alias(n) for n in names]
    own = everyone.join(asked.select("id").distinct(), "id", "left_semi").select(
        "id", "keys", "ratings", *nothing("long", "asked"), *nothing("string", "names"))
    asking = own.unionByName(asked.select("id", *nothing("long", "keys"), *nothing("double", "ratings"), "asked", "names"))
    size = lambda rows: rows.agg(F.count_distinct("id"), F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()
    blocks = []
    for rows, entities, least in ((asking, ASKING, LEAST_ASKING), (everyone, ALL, LEAST_ALL)):
        total, held = size(rows)
        blocks.append(max(least, -(-total // entities), -(-held // BLOCK_RATINGS)))

    def dealt(rows: DataFrame, own: int, asks: bool) -> DataFrame:
        """Each row beside its own block and every block of the other side."""
        places = [F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))]
        return rows.select(places[own].alias("a"), places[1 - own].alias("b"), F.lit(asks).alias("asking"), "*")

    met = dealt(asking, 0, True).unionByName(
        dealt(everyone.select("*", *nothing("long", "asked"), *nothing("string", "names")), 1, False))
    # As many partitions as groups: a group takes long for its few bytes.
    return met.repartition(blocks[0] * blocks[1], "a", "b").groupBy("a", "b").applyInArrow(_group(take), schema)


def correlations(train: DataFrame, requests: DataFrame, entity: str, key: str) -> DataFrame:
    """``id_1, id_2, n, mean_1, mean_2, weight``: each requesting entity with all others that have a requested key.

    ``n`` keys are rated by both, with these means; without any, the means are null and the weight is 0.
    """
    def take(found: Weighed, names_1: pa.Array, names_2: pa.Array, name: pa.Array, who: np.ndarray) -> dict:
        none = found.n == 0
        return {"id_1": names_1.take(pa.array(found.left)), "id_2": names_2.take(pa.array(found.right)), "n": pa.array(found.n),
                "mean_1": pa.array(found.mean_1, mask=none), "mean_2": pa.array(found.mean_2, mask=none), "weight": pa.array(found.weight)}
    return _weighed(train, requests, entity, key, take, "id_1 string, id_2 string, n long, mean_1 double, mean_2 double, weight double")


def deviations(train: DataFrame, requests: DataFrame, entity: str, key: str) -> DataFrame:
    """For each request, over the others that rated its key: ``num``, the sum of weight times the rating's distance
    from the other's mean over the common keys, and ``den``, the sum of absolute weights."""
    def take(found: Weighed, names_1: pa.Array, names_2: pa.Array, name: pa.Array, who: np.ndarray) -> dict:
        request, at = np.unique(found.request, return_inverse=True)
        weight = found.weight[found.pair]
        return {entity: names_1.take(pa.array(who[request])), key: name.take(pa.array(request)),
                "num": pa.array(np.bincount(at, weight * (found.rating - found.mean_2[found.pair]))), "den": pa.array(np.bincount(at, np.abs(weight)))}
    sums = _weighed(train, requests, entity, key, take, f"{entity} string, {key} string, num double, den double")
    return sums.groupBy(entity, key).agg(F.sum("num").alias("num"), F.sum("den").alias("den"))


def best_neighbours(train: DataFrame, requests: DataFrame, entity: str, key: str, n: int) -> DataFrame:
    """For each request, the others that rated its key with a weight of 0 or more: at least the ``n`` best of all,
    as ``neighbour, weight, rating``; equal weights go by id."""
    def take(found: Weighed, names_1: pa.Array, names_2: pa.Array, name: pa.Array, who: np.ndarray) -> dict:
        good = np.flatnonzero(found.weight[found.pair] >= 0)
        request, pair = found.request[good], found.pair[good]
        order = np.lexsort((found.right[pair], -np.round(found.weight[pair], WEIGHT_DIGITS), request))
        request, pair, rating = request[order], pair[order], found.rating[good][order]
        first = np.searchsorted(request, request)
        top = np.arange(len(request)) - first < n
        request, pair = request[top], pair[top]
        return {entity: names_1.take(pa.array(who[request])), key: name.take(pa.array(request)), "neighbour": names_2.take(pa.array(found.right[pair])),
                "weight": pa.array(found.weight[pair]), "rating": pa.array(rating[top])}
    return _weighed(train, requests, entity, key, take, f"{entity} string, {key} string, neighbour string, weight double, rating double")
