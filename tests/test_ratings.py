"""Rating cleaning, id codes and neighbourhood predictors against their DuckDB statements."""

import pytest

from revmine.operators import recommend
from revmine.plans import ratings

JOBS = ["load_ratings", "rating_split_summary", "user_mean_rating", "item_mean_rating",
        "classify_cold_start", "missing_predictions", "encode_ids", "cold_start_predictions",
        "user_pearson", "item_pearson", "select_neighbours", "user_cf_predictions",
        "item_cf_predictions", "prediction_rmse", "error_histogram"]


# A three-user example worked by hand: u1 and u2 move together (weight 1), u1 and u3 in
# opposite directions (weight -1); against i4, i1 correlates 1, i2 has no variance (0)
# and i3 correlates -1. u9 and i9 have no training ratings.
TRAIN = [("u1", "i1", 5.0), ("u1", "i2", 4.0), ("u1", "i3", 3.0),
         ("u2", "i1", 3.0), ("u2", "i2", 2.0), ("u2", "i3", 1.0), ("u2", "i4", 3.0),
         ("u3", "i1", 1.0), ("u3", "i2", 2.0), ("u3", "i3", 3.0), ("u3", "i4", 2.0)]
VALID = [("u1", "i4", 5.0), ("u1", "i9", 3.0), ("u9", "i4", 5.0), ("u9", "i9", 3.0)]
SCHEMA = "user_id string, business_id string, rating double"


@pytest.fixture()
def worked(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(VALID, SCHEMA)


def by_pair(df, value):
    return {(r["user_id"], r["business_id"]): r[value] for r in df.collect()}


def test_hand_worked_weights(worked):
    train, valid = worked
    users = {(r["user_1"], r["user_2"]): r["weight"] for r in recommend.user_pearson(train, valid).collect()}
    assert users == pytest.approx({("u1", "u2"): 1.0, ("u1", "u3"): -1.0})
    items = {(r["item_1"], r["item_2"]): r["weight"] for r in recommend.item_pearson(train, valid).collect()}
    assert items == pytest.approx({("i4", "i1"): 1.0, ("i4", "i2"): 0.0, ("i4", "i3"): -1.0})


def test_hand_worked_predictions(worked):
    train, valid = worked
    # User-based: u1's mean 4 plus (1 * (3 - 2) + (-1) * (2 - 2)) / 2; item-based: u1's own
    # rating of i1, the best non-negative neighbour of i4. Unknown sides fall back to means, then 3.
    user = by_pair(recommend.user_cf_predictions(train, valid), "prediction")
    assert user == pytest.approx({("u1", "i4"): 4.5, ("u1", "i9"): 4.0, ("u9", "i4"): 2.5, ("u9", "i9"): 3.0})
    item = by_pair(recommend.item_cf_predictions(train, valid), "prediction")
    assert item == pytest.approx({("u1", "i4"): 5.0, ("u1", "i9"): 4.0, ("u9", "i4"): 2.5, ("u9", "i9"): 3.0})
    branches = by_pair(recommend.user_cf_predictions(train, valid), "branch")
    assert branches == {("u1", "i4"): "cf", ("u1", "i9"): "user_mean", ("u9", "i4"): "item_mean",
                        ("u9", "i9"): "default"}


def test_hand_worked_errors(worked):
    train, valid = worked
    for method, predict, want in (("user_cf", recommend.user_cf_predictions, 1.369306),
                                  ("item_cf", recommend.item_cf_predictions, 1.346291)):
        pred = predict(train, valid)
        row = recommend.rmse(pred, valid, method).first()
        assert row["method"] == method and row["n"] == 4 and row["rmse"] == pytest.approx(want, abs=1e-6)
        buckets = {r["bucket"]: r["n"] for r in recommend.error_buckets(pred, valid, method).collect()}
        assert buckets == {0: 2, 1: 1, 2: 1, 3: 0, 4: 0}


def test_constant_fractional_ratings_have_no_correlation(spark):
    """Sums of 4.7 and 3.3 round, but ratings that never vary must still weigh 0."""
    users = [(u, f"b{i}", r) for u, r in (("u", 4.7), ("v", 3.3)) for i in range(6)] + [("v", "x", 1.0)]
    pairs = spark.createDataFrame([("u", "x")], "user_id string, business_id string")
    train = spark.createDataFrame(users, "user_id string, business_id string, rating double")
    assert [r.weight for r in recommend.user_pearson(train, pairs).collect()] == [0.0]
    row = recommend.user_cf_predictions(train, pairs).first()
    assert row.branch == "user_mean" and round(row.prediction, 9) == 4.7
    items = spark.createDataFrame([(b, u, r) for u, b, r in users], "user_id string, business_id string, rating double")
    swapped = spark.createDataFrame([("x", "u")], "user_id string, business_id string")
    assert [r.weight for r in recommend.item_pearson(items, swapped).collect()] == [0.0]
    assert recommend.item_cf_predictions(items, swapped).first().prediction is not None
