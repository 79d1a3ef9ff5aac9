"""Approximate counts: error bounds against exact answers."""

import duckdb
import pytest

from revmine.plans import reviews


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_bound(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = reviews.approx_profile_counts(spark, d).first()
    exact = duckdb.sql(f"SELECT count(DISTINCT user_id), count(DISTINCT business_id) "
                       f"FROM '{d}/review.parquet'").fetchall()[0]
    assert abs(got["n_user_approx"] - exact[0]) <= 0.05 * exact[0]
    assert abs(got["n_business_approx"] - exact[1]) <= 0.05 * exact[1]
    assert reviews.approx_profile_counts(spark, d).first() == got


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_hitters_bounds(spark, request, folder):
    d = request.getfixturevalue(folder)
    phi = 0.001
    got = {r["user_id"]: r["n_estimate"] for r in reviews.heavy_hitter_users(spark, d, phi).collect()}
    counts = dict(duckdb.sql(f"""
        SELECT user_id, count(*) FROM (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) rn
                         FROM '{d}/review.parquet') WHERE rn = 1)
        WHERE user_id IS NOT NULL GROUP BY user_id""").fetchall())
    total = sum(counts.values())
    heavy = {u for u, n in counts.items() if n > phi * total}
    assert heavy and heavy <= set(got)
    for u, est in got.items():
        assert counts[u] >= phi * total / 2
        assert abs(est - counts[u]) <= 0.0005 * total


def test_distinct_reviewers_by_period(spark, sf001):
    active = {}
    for user, date in spark.read.parquet(f"{sf001}/review.parquet").select("user_id", "date").collect():
        if user is not None:
            active.setdefault(date.year * 12 + date.month - 1, set()).add(user)
    got = {(r["month"].year * 12 + r["month"].month - 1, r["months"]): r["n_reviewers"]
           for r in reviews.distinct_reviewers_by_period(spark, sf001).collect()}
    assert set(got) == {(m, s) for m in active for s in (1, 3, 12)}
    for (month, span), n in got.items():
        exact = len(set().union(*[active.get(month - i, set()) for i in range(span)]))
        assert abs(n - exact) <= 0.05 * exact
