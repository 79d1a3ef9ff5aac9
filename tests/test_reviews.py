"""Review loading, validation and ranked aggregates against their DuckDB statements."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from revmine.operators import aggregates
from revmine.operators.versions import distinct_versions
from revmine.plans import reviews

JOBS = ["state_star_average", "load_reviews", "review_rejects", "load_business", "load_reviewers",
        "review_profile", "top5_states", "business_star_average", "category_star_average",
        "top_businesses_per_state", "top_rated_businesses", "review_history", "business_star_trend",
        "review_context", "reviewer_retention", "review_search"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_statement(spark, oracle, sf001, name):
    oracle(getattr(reviews, name)(spark, sf001), name, sf001)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_odd_rows(spark, oracle, odd, name):
    oracle(getattr(reviews, name)(spark, odd), name, odd)


def test_load_delay_by_month(spark):
    t0 = dt.datetime(2020, 3, 1, 12, 0)
    h = dt.timedelta(hours=1)
    rows = [
        ("r1", t0, t0 + 2 * h),
        ("r1", t0, t0 + 2 * h),                                  # exact repeat: one version
        ("r1", t0 + 5 * h, t0 + 9 * h),                          # an edit: a second version
        ("r2", t0 - dt.timedelta(days=40), t0 + 1 * h),          # late by more than 30 days
        ("r3", t0, t0 + dt.timedelta(days=31, hours=1)),         # loaded in April
        ("r4", None, t0 + 3 * h),                                # no write time: not measured
        ("r5", t0 + 20 * h, t0 + 20 * h),                        # zero delay
    ]
    df = spark.createDataFrame(rows, "review_id string, date timestamp, loaded_at timestamp")
    got = {r["load_month"]: r for r in aggregates.load_delay_by_month(distinct_versions(df)).collect()}
    march = [2.0, 4.0, 40 * 24 + 1.0, 0.0]
    april = [31 * 24 + 1.0]
    for month, delays in ((dt.date(2020, 3, 1), march), (dt.date(2020, 4, 1), april)):
        r = got[month]
        assert r["versions"] == len(delays)
        assert r["late_versions"] == sum(d >= 30 * 24 for d in delays)
        assert r["max_delay_hours"] == pytest.approx(max(delays))
        ordered = sorted(delays)
        for p in (0.5, 0.9, 0.99):
            nearest_rank = ordered[math.ceil(p * len(ordered)) - 1]
            assert r[f"p{round(p * 100)}_delay_hours"] == pytest.approx(nearest_rank)
    assert set(got) == {dt.date(2020, 3, 1), dt.date(2020, 4, 1)}


def test_review_load_delay_counts_every_version(spark, sf001):
    raw = pq.read_table(f"{sf001}/review.parquet", columns=["review_id", "loaded_at", "date"]).to_pandas()
    versions = raw.drop_duplicates(["review_id", "loaded_at"])
    got = reviews.review_load_delay(spark, sf001)
    assert got.agg({"versions": "sum"}).first()[0] == len(versions)
    late = ((versions["loaded_at"] - versions["date"]).dt.total_seconds() >= 30 * 86400).sum()
    assert got.agg({"late_versions": "sum"}).first()[0] == late


def test_state_average_weights_reviews_not_businesses(spark):
    business = spark.createDataFrame([("b1", "AA"), ("b2", "AA"), ("b3", "BB"), ("b4", "CC"), ("b5", "DD")],
                                     "business_id string, state string")
    valid = spark.createDataFrame([("b1", 5.0), ("b1", 5.0), ("b2", 2.0), ("b3", 4.0), ("b4", 1.0), ("b9", 5.0)],
                                  "business_id string, stars double")
    got = [(r["state"], r["stars"], r["n"], r["rank"]) for r in
           aggregates.state_star_average(valid, business).orderBy("rank").collect()]
    # AA averages its three reviews (not its two business means, 3.5); ties go by state;
    # DD has no reviews and b9 no directory entry.
    assert got == [("AA", 4.0, 3, 1), ("BB", 4.0, 1, 2), ("CC", 1.0, 1, 3)]
