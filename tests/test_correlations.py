"""Correlations counted block by block, against all pairs compared one by one."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from revmine.operators import correlations, recommend

SCHEMA = "user_id string, business_id string, rating double"


def invented_ratings(users=70, seed=0):
    """One business is rated by nearly all users, a few by many; some users always give the same fraction."""
    rng = np.random.default_rng(seed)
    out = {}
    for u in range(users):
        for b in {1, *rng.zipf(1.3, rng.integers(1, 14)).tolist()}:
            if b < 60:
                out[f"u{u:02d}", f"é{b}"] = 4.7 if u % 9 == 0 else float(rng.integers(1, 6))
    return out


def weighed(rated, first, second):
    """Common keys, both means and the correlation."""
    common = sorted(rated[first].keys() & rated[second].keys())
    if not common:
        return 0, None, None, 0.0
    x, y = (np.array([rated[e][k] for k in common]) for e in (first, second))
    weight = np.corrcoef(x, y)[0, 1] if len(set(x)) > 1 and len(set(y)) > 1 else 0.0
    return len(common), x.mean(), y.mean(), weight


def by(ratings, side):
    out = {}
    for pair, rating in ratings.items():
        out.setdefault(pair[side], {})[pair[1 - side]] = rating
    return out


@pytest.mark.parametrize("asking, all_, row", [(4096, 1 << 15, 1 << 18), (9, 11, 7)])
def test_weights_and_predictions_match_brute_force_for_any_blocks(spark, monkeypatch, asking, all_, row):
    for name, value in (("ASKING", asking), ("ALL", all_), ("_ROW", row)):
        monkeypatch.setattr(correlations, name, value)
    ratings = invented_ratings()
    users, items = by(ratings, 0), by(ratings, 1)
    pairs = [(u, b) for k, u in enumerate(sorted(users)) for j, b in enumerate(sorted(items)) if (k + j) % 5 == 0 and k % 3]
    train = spark.createDataFrame([(*p, r) for p, r in ratings.items()] + [(None, "é1", 2.0), ("u01", None, 1.0)], SCHEMA)
    asked = spark.createDataFrame([*pairs, ("new", "é1"), ("u01", "new"), (None, "é1")], "user_id string, business_id string")

    rows = recommend.user_pearson(train, asked).collect()
    got = {(r[0], r[1]): tuple(r)[2:] for r in rows}
    want = {(u, v): weighed(users, u, v) for u, b in pairs for v in items[b] if v != u}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(got[p] == pytest.approx(want[p]) for p in want)

    cf = {(r.user_id, r.business_id): r.prediction for r in recommend.user_cf_predictions(train, asked).collect() if r.branch == "cf"}
    for u, b in pairs:
        terms = [(want[u, v][3], r - want[u, v][2]) for v, r in items[b].items() if v != u and want[u, v][3]]
        if terms:
            mean = np.mean([*users[u].values(), *([1.0] if u == "u01" else [])])
            assert cf.pop((u, b)) == pytest.approx(mean + sum(w * d for w, d in terms) / sum(abs(w) for w, _ in terms))
    assert not cf

    best = {}
    for r in recommend.select_neighbours(train, asked, n=3).collect():
        best.setdefault((r.user_id, r.business_id), {})[r.rank] = r.neighbour, r.rating
    for u, b in pairs:
        order = sorted((-round(w, 9), j) for j in users[u] if j != b and (w := weighed(items, b, j)[3]) >= 0)[:3]
        assert best.pop((u, b), {}) == {k + 1: (j, users[u][j]) for k, (_, j) in enumerate(order)}
    assert not best


def test_tables_are_cut_without_loss(monkeypatch):
    rng = np.random.default_rng(1)
    has = rng.random((40, 30)) < np.linspace(0.05, 0.9, 30)
    entity, key = np.nonzero(has)
    rating = rng.integers(1, 6, len(entity)).astype(float)
    asked = np.nonzero(rng.random((40, 30)) < 0.1)
    found = {}
    for cells, steps in ((1 << 18, 1 << 20), (100, 50)):
        monkeypatch.setattr(correlations, "_CELLS", cells)
        monkeypatch.setattr(correlations, "_STEPS", steps)
        parts = list(correlations._weigh((entity, key, rating), asked, (entity, key, rating), np.arange(40), 40))
        found[cells] = [np.concatenate([getattr(p, c) for p in parts]) for c in ("left", "right", "n", "weight", "request", "rating")]
        assert (len(parts) > 1) == (cells == 100)
    assert all((a == b).all() for a, b in zip(*found.values()))
    assert (found[100][2] == (has * 1 @ has.T)[found[100][0], found[100][1]]).all()


def test_popular_business_makes_few_rows(spark):
    # Invented ratings: 3,000 users rated the same five businesses, and all ask for one of them.
    users = spark.range(3000).select(F.concat(F.lit("u"), "id").alias("user_id"), "id")
    train = users.crossJoin(spark.range(5).select(F.col("id").alias("b"))).select(
        "user_id", F.concat(F.lit("b"), "b").alias("business_id"), (1.0 + F.pmod(F.col("id") * (F.col("b") + 1), F.lit(5))).alias("rating"))
    sums = correlations.deviations(train, train.where("business_id = 'b0'"), "user_id", "business_id")
    assert sums.count() == 3000
    assert "Join Inner" not in recommend.user_pearson(train, train.where("business_id = 'b0'"))._jdf.queryExecution().optimizedPlan().toString()
