"""Closed itemsets: the sets that no larger set shares all baskets with.

They say everything that all frequent itemsets say, in far fewer rows. Each closed set is
reached once, by closure-preserving extension (Uno and others, 2004): a known closed set is
extended by one item, closed by all items that every basket with it holds, and kept only if
closing added no item before the new one. Rows grow with the closed sets, not with the
frequent ones.

Items are numbered by how many baskets hold them. A closed set travels with the numbers of its
baskets in blocks of ``BLOCK`` baskets, a row for each block and a bit for each basket, so a set
that many baskets share spreads over tasks, and supports are sums over blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.operators.ranking import global_rank
from revmine.session import stored

# Baskets whose membership is one number.
BLOCK = 63


def _closures(sets: DataFrame, held: DataFrame, support: int) -> DataFrame:
    """The closure and support of each set extended by item ``i``, where closing added none before ``i``.

    ``sets`` has ``items, i, block, bits``, with the baskets that hold all of them. ``more`` are the
    items that may extend the closure.
    """
    shared = (sets.join(held.select("block", F.col("i").alias("j"), F.col("bits").alias("own")), "block")
              .groupBy("items", "i", "j").agg(F.sum(F.bit_count(F.col("bits").bitwiseAND(F.col("own")))).alias("n")).where(F.col("n") >= support))
    # Item 0 is in every basket, so its number is the support of the set.
    found = shared.groupBy("items", "i").agg(F.max("n").alias("support"), F.collect_list(F.struct("j", "n")).alias("all"))
    chosen = lambda keep: F.array_sort(F.transform(F.filter("all", keep), lambda x: x["j"]))
    found = found.select("items", "i", "support", chosen(lambda x: (x["n"] == F.col("support")) & (x["j"] > 0)).alias("closure"),
                         chosen(lambda x: (x["n"] < F.col("support")) & (x["j"] > F.col("i"))).alias("more"))
    before = lambda column: F.filter(column, lambda x: x < F.col("i"))
    return found.where(before("closure") == before("items"))


def closed_itemsets(long: DataFrame, support: int) -> DataFrame:
    """``items, size, support`` of every closed set that at least ``support`` baskets hold.

    ``long`` has distinct ``basket, item`` pairs; items of a set are sorted. ``support`` counts as 1
    at least. Sets without items are left out.
    """
    support = max(1, support)
    long = stored(long.select("basket", "item"))
    counts = long.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= support)
    items = stored(global_rank(counts, [F.col("n"), F.col("item")], "i").select("item", "i"))
    if items.isEmpty():
        return long.select(F.array("item").alias("items"), F.lit(1).alias("size"), F.lit(0).cast("long").alias("support")).where("false")
    baskets = stored(global_rank(long.select("basket").distinct(), [F.col("basket")], "b").select(
        "basket", F.floor((F.col("b") - 1) / BLOCK).alias("block"), F.expr(f"shiftleft(1L, cast((b - 1) % {BLOCK} as int))").alias("bit")))
    blocks = baskets.groupBy("block").agg(F.bit_or("bit").alias("bits"))
    held = stored(long.join(items, "item").join(baskets, "basket").groupBy("block", "i").agg(F.bit_or("bit").alias("bits"))
                  .unionByName(blocks.withColumn("i", F.lit(0).cast("long"))))
    sets = blocks.select(F.array().cast("array<bigint>").alias("items"), F.lit(0).cast("long").alias("i"), "block", "bits")
    out = None
    while True:
        found = stored(_closures(sets, held, support))
        closed = found.select(F.col("closure").alias("numbers"), "support")
        out = closed if out is None else out.unionByName(closed)
        if found.where(F.size("more") > 0).isEmpty():
            break
        steps = found.select("items", "i", "closure", F.explode("more").alias("j")).join(sets, ["items", "i"])
        both = steps.join(held.select("block", F.col("i").alias("j"), F.col("bits").alias("own")), ["block", "j"])
        sets = stored(both.select(F.col("closure").alias("items"), F.col("j").alias("i"), "block", F.col("bits").bitwiseAND(F.col("own")).alias("bits"))
                      .where("bits != 0"))
    named = (out.where(F.size("numbers") > 0).select("numbers", "support", F.explode("numbers").alias("i")).join(items, "i")
             .groupBy("numbers", "support").agg(F.array_sort(F.collect_list("item")).alias("items")))
    return named.select("items", F.size("items").alias("size"), "support")
