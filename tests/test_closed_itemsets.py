"""Closed itemsets: equal to closing every set of baskets by brute force."""

import itertools
import random

from revmine.operators import closed_itemsets as closed


def expected(baskets, support):
    out = {}
    items = sorted({i for b in baskets for i in b})
    for size in range(1, len(items) + 1):
        for chosen in itertools.combinations(items, size):
            holding = [b for b in baskets if set(chosen) <= b]
            if len(holding) >= support and set.intersection(*holding) == set(chosen):
                out[chosen] = len(holding)
    return out


def test_equal_to_brute_force(spark, monkeypatch):
    monkeypatch.setattr(closed, "BLOCK", 5)
    rng = random.Random(6)
    cases = [([set("abcd"), set("abcd"), set("abce")], 2), ([set("ab")], 2),
             ([{i for i in "abcdefgh" if rng.random() < 0.6} | {"z"} for _ in range(24)], 5)]
    for baskets, support in cases:
        long = spark.createDataFrame([(n, i) for n, b in enumerate(baskets) for i in sorted(b)], "basket long, item string")
        rows = closed.closed_itemsets(long, support).collect()
        want = expected(baskets, support)
        assert len(rows) == len(want) and {tuple(r["items"]): r["support"] for r in rows} == want
        assert all(r["size"] == len(r["items"]) for r in rows)
