"""Frequent itemsets: level-wise A-Priori in the SON two-pass scheme, as DataFrame joins.

Representation. Baskets are a long table ``(chunk, basket, item)`` with distinct items.
A level-k *occurrence* row ``(chunk, basket, prefix, last)`` says that the sorted itemset
``prefix + [last]`` is contained in ``basket``. Counting an itemset's support is a group
count of its occurrences, and the occurrences of a (k+1)-itemset are found by joining two
occurrences of frequent k-itemsets of the same basket that share the prefix
(``a.last < b.last``). Candidates are pruned A-Priori style (every k-subset frequent)
before they are counted.

Every level is a handful of shuffles keyed by ``(chunk, basket, prefix)`` or by the
itemset; nothing is collected. Lineage is cut with a checkpoint after each level.

SON (Savasere, Omiecinski and Navathe, 1995): pass 1 mines each chunk of baskets at the
scaled threshold ``support / chunks``; every globally frequent itemset is frequent in
some chunk, so the union of the chunk results is a complete candidate set. Pass 2 counts
exactly those candidates over all baskets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.operators.ranking import global_rank
from revmine.session import checkpoint_base


def distinct_baskets(rows: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct ``(basket, item)`` pairs, null keys dropped."""
    return (rows.where(F.col(basket).isNotNull() & F.col(item).isNotNull())
            .select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct())


def basket_sets(long: DataFrame) -> DataFrame:
    """``basket, items (sorted), n`` from the long table."""
    return long.groupBy("basket").agg(F.array_sort(F.collect_list("item")).alias("items")).withColumn(
        "n", F.size("items"))


def keep_large_baskets(long: DataFrame, size_gt: int) -> DataFrame:
    """Keep baskets with strictly more than ``size_gt`` distinct items."""
    sizes = long.groupBy("basket").agg(F.count("*").alias("_n")).where(F.col("_n") > size_gt)
    return long.join(sizes.select("basket"), "basket", "left_semi")


def support_threshold(kept: DataFrame, fraction: float = 0.01, least: int = 0) -> tuple[int, int]:
    """``(number of kept baskets, ceil(fraction * that number))``, the latter ``least`` at least."""
    n = kept.select("basket").distinct().count()
    return n, max(least, int(math.ceil(n * fraction - 1e-9)))


def assign_chunks(long: DataFrame, chunks: int) -> DataFrame:
    """Chunk = basket number mod ``chunks``, baskets numbered from 0 in basket-id order."""
    if chunks == 1:
        return long.withColumn("chunk", F.lit(0))
    ids = global_rank(long.select("basket").distinct(), [F.col("basket").asc()], name="_no")
    chunk = ((F.col("_no") - 1) % chunks).cast("int").alias("chunk")
    return long.join(ids.select("basket", chunk), "basket")


def _itemset(prefix: str = "prefix", last: str = "last"):
    return F.concat(F.col(prefix), F.array(F.col(last)))


def apriori_extend(frequent: DataFrame, keys: list[str]) -> DataFrame:
    """Size k+1 candidates from frequent k-itemsets ``keys + [prefix, last]``.

    Two frequent itemsets sharing their first k-1 items extend each other; a candidate is
    kept only when all of its k-subsets are frequent. Output: ``keys, prefix, last`` of
    the candidates, where ``prefix`` holds their first k items.
    """
    a = frequent.select(*keys, "prefix", F.col("last").alias("a"))
    b = frequent.select(*keys, "prefix", F.col("last").alias("b"))
    cand = (a.join(b, [*keys, "prefix"]).where(F.col("a") < F.col("b"))
            .select(*keys, F.concat("prefix", F.array("a")).alias("prefix"), F.col("b").alias("last")))
    full = cand.withColumn("_items", _itemset())
    k1 = F.size("_items")
    subsets = full.select(*keys, "_items", F.explode(F.sequence(F.lit(0), k1 - 1)).alias("_drop"))
    sub = F.filter("_items", lambda x, i: i != F.col("_drop"))
    subsets = subsets.select(*keys, "_items", sub.alias("_sub"))
    known = frequent.select(*keys, _itemset().alias("_sub"), F.lit(1).alias("_ok"))
    ok = (subsets.join(known, [*keys, "_sub"])
          .groupBy(*keys, "_items").agg(F.count("*").alias("_c"))
          .where(F.col("_c") == F.size("_items")).select(*keys, "_items"))
    return (full.join(ok, [*keys, "_items"], "left_semi").drop("_items"))


def _levels(long: DataFrame, keep, keys: list[str], max_size: int | None = None):
    """Yield ``(k, itemsets)`` level by level; ``keep(counts, k)`` filters counted itemsets.

    ``long`` has ``keys + [basket, item]``; itemsets carry ``keys, prefix, last, count``.
    """
    spark = long.sparkSession
    checkpoint_base(spark)
    occ = long.select(*keys, "basket", F.array().cast("array<string>").alias("prefix"), F.col("item").alias("last"))
    k = 1
    while True:
        counts = occ.groupBy(*keys, "prefix", "last").agg(F.count("*").alias("count"))
        frequent = keep(counts, k).checkpoint(eager=True)
        if frequent.isEmpty():
            return
        yield k, frequent
        if max_size is not None and k >= max_size:
            return
        occ = occ.join(frequent.select(*keys, "prefix", "last"), [*keys, "prefix", "last"], "left_semi")
        candidates = apriori_extend(frequent.select(*keys, "prefix", "last"), keys)
        a = occ.select(*keys, "basket", "prefix", F.col("last").alias("a"))
        b = occ.select(*keys, "basket", "prefix", F.col("last").alias("b"))
        nxt = (a.join(b, [*keys, "basket", "prefix"]).where(F.col("a") < F.col("b"))
               .select(*keys, "basket", F.concat("prefix", F.array("a")).alias("prefix"), F.col("b").alias("last")))
        occ = nxt.join(candidates, [*keys, "prefix", "last"], "left_semi").checkpoint(eager=True)
        k += 1


def _as_output(levels, keys: list[str]) -> DataFrame | None:
    out = None
    for k, frame in levels:
        part = frame.select(*keys, _itemset().alias("items"), F.lit(k).alias("size"), F.col("count"))
        out = part if out is None else out.unionByName(part)
    return out


def _empty(spark, with_support: bool) -> DataFrame:
    schema = "items array<string>, size int" + (", support bigint" if with_support else "")
    return spark.createDataFrame([], schema)


def son_candidates(long: DataFrame, support: int, chunks: int = 2) -> DataFrame:
    """SON pass 1: itemsets whose count in some chunk reaches ``support / chunks``.

    ``long`` has ``chunk, basket, item``.
    """
    def keep(counts, k):
        return counts.where(F.col("count") * chunks >= support)

    out = _as_output(_levels(long, keep, ["chunk"]), ["chunk"])
    if out is None:
        return _empty(long.sparkSession, False)
    return out.select("items", F.col("size").cast("int")).distinct()


def itemset_support(long: DataFrame, candidates: DataFrame) -> DataFrame:
    """SON pass 2: exact support over all baskets of every candidate itemset.

    Candidates are downward closed (every subset of a chunk-frequent itemset is
    chunk-frequent), so counting level by level restricted to candidates reaches all.
    """
    cands = candidates.select(F.slice("items", 1, F.size("items") - 1).alias("prefix"),
                              F.element_at("items", -1).alias("last"), F.size("items").alias("_k"))

    def keep(counts, k):
        return counts.join(cands.where(F.col("_k") == k).drop("_k"), ["prefix", "last"], "left_semi")

    out = _as_output(_levels(long.select("basket", "item"), keep, []), [])
    found = (out.select("items", F.col("count").alias("support")) if out is not None
             else _empty(long.sparkSession, True).select("items", "support"))
    # A candidate absent from every basket keeps support 0.
    return (candidates.select("items", F.col("size").cast("int")).join(found, "items", "left")
            .select("items", "size", F.coalesce("support", F.lit(0)).cast("long").alias("support")))


def frequent_itemsets(long: DataFrame, support: int) -> DataFrame:
    """Every itemset contained in at least ``support`` baskets (one pass, no chunks)."""
    def keep(counts, k):
        return counts.where(F.col("count") >= support)

    out = _as_output(_levels(long.select("basket", "item"), keep, []), [])
    if out is None:
        return _empty(long.sparkSession, True)
    return out.select("items", F.col("size").cast("int"), F.col("count").cast("long").alias("support"))
