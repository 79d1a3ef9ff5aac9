"""The factor model: every requested pair predicted, fit quality, saved factors."""

import math

from revmine.operators import factors
from revmine.plans import ratings


def test_als_predictions_cover_requested_pairs(spark, sf001):
    pred = {(r["user_id"], r["business_id"]): (r["prediction"], r["scored"])
            for r in ratings.als_predictions(spark, sf001).collect()}
    requested = {(r["user_id"], r["business_id"]) for r in ratings.load_ratings(spark, sf001)
                 .where("split = 'valid'").collect()}
    assert set(pred) == requested
    missing = {(r["user_id"], r["business_id"]) for r in ratings.missing_predictions(spark, sf001).collect()}
    for pair, (value, scored) in pred.items():
        assert math.isfinite(value)
        assert scored == (pair not in missing)
        if not scored:
            assert value == 3.0


def test_als_fits_training_ratings(spark, sf001):
    train = ratings._train(spark, sf001)
    assert factors.training_rmse(train) <= 1.0


def test_factor_table(spark, sf001):
    table = ratings.als_factors(spark, sf001)
    rows = table.collect()
    assert {r["kind"] for r in rows} == {"user", "business"}
    assert all(len(r["features"]) == factors.RANK for r in rows)
