"""Frequent itemsets: hand-worked baskets, a brute-force count, SON against one pass."""

import itertools
import os
import random

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from revmine.functions.columns import clean_category_set
from revmine.operators import itemsets
from revmine.plans import mining
from revmine.sources.tables import Tables


def brute_force(baskets: dict, support: int) -> dict:
    counts = {}
    for items in baskets.values():
        items = sorted(set(items))
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] = counts.get(combo, 0) + 1
    return {c: n for c, n in counts.items() if n >= support}


def long_frame(spark, baskets: dict):
    rows = [(b, i) for b, items in baskets.items() for i in items]
    return itemsets.distinct_baskets(spark.createDataFrame(rows, "u string, i string"), "u", "i")


def as_dict(df):
    return {tuple(r["items"]): r["support"] for r in df.collect()}


def test_hand_worked_baskets(spark):
    baskets = {"u1": "abc", "u2": "abcc", "u3": "ab", "u4": "dd"}
    kept = itemsets.keep_large_baskets(long_frame(spark, baskets), 1)
    got = as_dict(itemsets.frequent_itemsets(kept, 2))
    assert got == {("a",): 3, ("b",): 3, ("c",): 2, ("a", "b"): 3, ("a", "c"): 2, ("b", "c"): 2,
                   ("a", "b", "c"): 2}
    assert itemsets.frequent_itemsets(kept, 4).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_son_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    alphabet = "abcdefgh"
    baskets = {f"b{j:02d}": rnd.sample(alphabet, rnd.randint(1, 6)) for j in range(40)}
    baskets["dup"] = ["a", "a", "b"]  # a repeated item counts once
    support = 6
    long = long_frame(spark, baskets)
    want = brute_force(baskets, support)
    assert as_dict(itemsets.frequent_itemsets(long, support)) == want
    for chunks in (1, 2, 3):
        cands = itemsets.son_candidates(itemsets.assign_chunks(long, chunks), support, chunks)
        counted = as_dict(itemsets.itemset_support(long, cands))
        assert {c: n for c, n in counted.items() if n >= support} == want
        assert set(want) <= set(counted)


def test_apriori_extend_prunes_infrequent_subsets(spark):
    frequent = spark.createDataFrame(
        [([], "a"), ([], "b"), ([], "c")], "prefix array<string>, last string")
    got = {tuple(r["prefix"]) + (r["last"],) for r in itemsets.apriori_extend(frequent, []).collect()}
    assert got == {("a", "b"), ("a", "c"), ("b", "c")}
    pairs = spark.createDataFrame([(["a"], "b"), (["a"], "c")], "prefix array<string>, last string")
    assert itemsets.apriori_extend(pairs, []).count() == 0  # bc is not frequent


def test_shared_business_sets(spark, sf0001):
    """The job's answer, for two supports, against counting every subset of every basket."""
    rows = Tables(spark, sf0001).review.select("user_id", "business_id").where("user_id is not null").collect()
    baskets = {}
    for user, business in rows:
        baskets.setdefault(user, set()).add(business)
    baskets = {u: b for u, b in baskets.items() if len(b) > 3}
    for share in (0.1, 0.5):
        support = max(2, -(-len(baskets) * int(share * 10) // 10))
        common = {i for b in baskets.values() for i in b if sum(i in x for x in baskets.values()) >= support}
        want = brute_force({u: b & common for u, b in baskets.items()}, support)
        assert as_dict(mining.shared_business_sets(spark, sf0001, support_fraction=share)) == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_category_itemsets(spark, oracle, request, folder):
    d = request.getfixturevalue(folder)
    oracle(mining.frequent_category_itemsets(spark, d), "frequent_category_itemsets", d)


def test_reviewer_baskets(spark, oracle, sf001):
    oracle(mining.reviewer_baskets(spark, sf001), "reviewer_baskets", sf001)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_level_wise_mining_equals_fp_growth(spark, folder):
    """The level-wise miner agrees with Spark's parallel FP-growth on the category baskets."""
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    b = Tables(spark, data).business.where(F.col("categories").isNotNull())
    long = b.select(F.col("business_id").alias("basket"), F.explode(clean_category_set("categories")).alias("item"))
    kept = itemsets.keep_large_baskets(long, 1)
    n, support = itemsets.support_threshold(kept, 0.01)
    ours = {tuple(r["items"]): r["support"] for r in itemsets.frequent_itemsets(kept, support).collect()}
    # FP-growth keeps itemsets with count >= ceil(minSupport * n), which is `support` here.
    model = FPGrowth(itemsCol="items", minSupport=(support - 0.5) / n).fit(itemsets.basket_sets(kept))
    theirs = {tuple(sorted(r["items"])): r["freq"] for r in model.freqItemsets.collect()}
    assert len(ours) > 0 and ours == theirs
