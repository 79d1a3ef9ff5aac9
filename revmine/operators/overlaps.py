"""Pairs of sets with many common members, for collections in which most sets share some member.

Where a few members belong to a large share of all sets, a join on members makes a row for
nearly every pair of sets. Here the sets are dealt into blocks, each pair of blocks meets in
one group, and the group counts all its overlaps in small tables of numbers. Only pairs with
enough in common become rows. What is shuffled is each set once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmine.operators.ranking import global_rank
from revmine.session import ship_library, stored

# Sets and members in a block, on average, and blocks at least, so that all cores have work.
BLOCK_SETS, BLOCK_MEMBERS, LEAST_BLOCKS = 8192, 1 << 22, 6
# Members in one row, so that a very large set spans many rows.
_ROW = 1 << 18
# Overlaps counted at a time: cells of the table, and single steps in it.
_CELLS, _STEPS = 1 << 23, 1 << 22
# Members of more than one in so many sets are counted by a matrix product, _STRIP at a time.
_COMMON, _STRIP = 64, 512


def _overlap_tables(left: tuple, right: tuple, n_left: int, n_right: int) -> Iterator[tuple[int, np.ndarray]]:
    """Tables of overlaps between some left sets and all right ones, with the first left set of each.

    ``left`` and ``right`` are set numbers, in order, and the member beside each.
    """
    members, code, held_by = np.unique(right[1], return_inverse=True, return_counts=True)
    order = np.argsort(code, kind="stable")
    holders, first = right[0][order], np.cumsum(held_by) - held_by
    at = np.minimum(np.searchsorted(members, left[1]), max(0, len(members) - 1))
    met = members[at] == left[1] if len(members) else np.zeros(len(at), bool)
    sets, at = left[0][met], at[met]
    popular = held_by > n_right / _COMMON
    height = max(1, _CELLS // max(1, n_right))
    for a in range(0, n_left, height):
        here = slice(*np.searchsorted(sets, (a, a + height)))
        own, member = sets[here] - a, at[here]
        table = np.zeros((min(height, n_left - a), n_right), np.int32)
        dense = popular[member]
        strips = np.unique(member[dense])
        for s in range(0, len(strips), _STRIP):
            strip = strips[s:s + _STRIP]
            x, y = np.zeros((len(table), len(strip)), np.float32), np.zeros((len(strip), n_right), np.float32)
            inside = dense & (member >= strip[0]) & (member <= strip[-1])
            x[own[inside], np.searchsorted(strip, member[inside])] = 1
            for k, m in enumerate(strip):
                y[k, holders[first[m]:first[m] + held_by[m]]] = 1
            table += (x @ y).astype(np.int32)
        own, member = own[~dense], member[~dense]
        ends = np.cumsum(held_by[member])
        cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, _STEPS))
        for b, e in zip(cuts, np.append(cuts[1:], len(member))):
            n = held_by[member[b:e]]
            steps = np.arange(n.sum()) + np.repeat(first[member[b:e]] - (np.cumsum(n) - n), n)
            np.add.at(table.reshape(-1), np.repeat(own[b:e] * n_right, n) + holders[steps], 1)
        yield a, table


def _block_pairs(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs with enough in common between the sets of two blocks, or within one."""
    blocks = [k.as_py() for k in key]
    rows = pa.Table.from_batches(batches).sort_by("id")
    sides = []
    for block in blocks:
        own = rows.filter(pa.compute.equal(rows.column("block"), block)).combine_chunks()
        names = own.column("id").to_numpy()
        new = np.append(True, names[1:] != names[:-1])[:len(names)]
        lists = own.column("members")
        number = np.repeat(np.cumsum(new) - 1, pa.compute.list_value_length(lists).to_numpy())
        heads = own.filter(pa.array(new))
        sides.append(((number, pa.compute.list_flatten(lists).to_numpy()), heads.column("id"),
                      heads.column("n").to_numpy(), heads.column("least").to_numpy()))
    (left, id_1, n1, least_1), (right, id_2, n2, least_2) = sides
    for a, table in _overlap_tables(left, right, len(n1), len(n2)):
        x, y = np.nonzero((table >= least_1[a:a + len(table), None]) & (table >= least_2))
        if blocks[0] == blocks[1]:
            x, y = x[x + a < y], y[x + a < y]
        for b in range(0, len(x), _STEPS // 4):
            i, j = x[b:b + _STEPS // 4], y[b:b + _STEPS // 4]
            one, two, common = id_1.take(pa.array(i + a)), id_2.take(pa.array(j)), table[i, j].astype(np.int64)
            turned = pa.compute.greater(one, two)
            m1, m2, turn = n1[i + a], n2[j], turned.to_numpy()
            yield pa.RecordBatch.from_pydict({
                name: column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column for name, column in {
                    "id_1": pa.compute.if_else(turned, two, one), "id_2": pa.compute.if_else(turned, one, two),
                    "n1": pa.array(np.where(turn, m2, m1)), "n2": pa.array(np.where(turn, m1, m2)), "common": pa.array(common)}.items()})


def overlapping_pairs(long: DataFrame, key: str, member: str, least: Column) -> DataFrame:
    """``id_1 < id_2, n1, n2, common`` for all pairs of sets that share as many members as both ask for.

    ``long`` has distinct rows of ``key, member``, both strings. ``least``, an expression over a set's size
    ``n``, is what a set asks for, 1 at least; sets that ask for more than they have are left out.
    """
    spark = long.sparkSession
    ship_library(spark)
    sizes = long.groupBy(key).agg(F.count("*").alias("n")).withColumn("least", F.greatest(least, F.lit(1)).cast("long")).where("least <= n")
    rows = long.join(sizes, key)
    shared = rows.groupBy(member).agg(F.count("*").alias("_f")).where("_f > 1").select(member)
    numbers = global_rank(shared, [member], name="_m")
    part = F.floor(F.col("_m") / _ROW)
    sets = stored(rows.join(numbers, member).groupBy(F.col(key).alias("id"), "n", "least", part.alias("part"))
                  .agg(F.collect_list("_m").alias("members")).drop("part"), "sets")
    total, held = sets.agg(F.count_distinct("id"), F.sum(F.size("members"))).first()
    blocks = max(LEAST_BLOCKS, -(-total // BLOCK_SETS), -(-(held or 0) // BLOCK_MEMBERS))
    met = (sets.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
           .withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
           .select(F.least("block", "_other").alias("a"), F.greatest("block", "_other").alias("b"), "block", "id", "n", "least", "members"))
    # As many partitions as groups: a group takes long for its few bytes.
    return (met.repartition(blocks * (blocks + 1) // 2, "a", "b").groupBy("a", "b")
            .applyInArrow(_block_pairs, "id_1 string, id_2 string, n1 long, n2 long, common long"))
