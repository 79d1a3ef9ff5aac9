"""Rating jobs over the two exports: cleaning, summaries, id codes and predictions.

The training set is the cleaned ``rating_train``; the requested pairs are the distinct
pairs of the cleaned ``rating_valid``, whose ratings are the held-out truth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.operators import factors, ratings, recommend
from revmine.sources import sinks
from revmine.sources.tables import Tables


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.clean_ratings(Tables(spark, data_dir).rating_train)


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.clean_ratings(Tables(spark, data_dir).rating_valid)


def load_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ratings of both exports, one per pair and split; stored with a folder per split."""
    t = Tables(spark, data_dir)
    both = (ratings.clean_ratings(t.rating_train, "train")
            .unionByName(ratings.clean_ratings(t.rating_valid, "valid")))
    return sinks.save_table(both, "ratings", out_dir, partition_by="split")


def rating_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, header lines, unparsable ratings, repeats and distinct ids per export."""
    t = Tables(spark, data_dir)
    return (ratings.split_summary(t.rating_train, "train")
            .unionByName(ratings.split_summary(t.rating_valid, "valid")))


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.mean_rating(_train(spark, data_dir), "user_id").select("user_id", "n", "mean")


def item_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.mean_rating(_train(spark, data_dir), "business_id").select("business_id", "n", "mean")


def classify_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each requested pair's user and business have training ratings."""
    return ratings.classify_cold_start(_valid(spark, data_dir), _train(spark, data_dir))


def missing_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested pairs a factor model cannot score, and why."""
    return ratings.missing_predictions(_valid(spark, data_dir), _train(spark, data_dir))


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense, reversible codes for user and business ids, training ids first."""
    train, valid = _train(spark, data_dir), _valid(spark, data_dir)
    return (ratings.encode_ids(train, valid, "user_id", "user")
            .unionByName(ratings.encode_ids(train, valid, "business_id", "business")))


def cold_start_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.cold_start_predictions(_valid(spark, data_dir), _train(spark, data_dir))


def user_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.user_pearson(_train(spark, data_dir), _valid(spark, data_dir))


def item_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.item_pearson(_train(spark, data_dir), _valid(spark, data_dir))


def select_neighbours(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    return recommend.select_neighbours(_train(spark, data_dir), _valid(spark, data_dir), n=n)


def _predictions_report(predictions: DataFrame, path: str) -> None:
    """CSV ``user_id, business_id, prediction`` ordered by ids."""
    sinks.write_csv(predictions.select("user_id", "business_id", "prediction"), path,
                    order_by=["user_id", "business_id"])


def user_cf_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions from similar users, with means where there are none; also as ordered CSV."""
    predictions = recommend.user_cf_predictions(_train(spark, data_dir), _valid(spark, data_dir))
    return sinks.save_with_report(predictions, "user-cf-predictions", _predictions_report, out_dir)


def item_cf_predictions(spark: SparkSession, data_dir: str, n: int = 1, out_dir: str | None = None) -> DataFrame:
    """Predictions from the user's ratings of similar businesses; also as ordered CSV."""
    predictions = recommend.item_cf_predictions(_train(spark, data_dir), _valid(spark, data_dir), n=n)
    return sinks.save_with_report(predictions, "item-cf-predictions", _predictions_report, out_dir)


def _deterministic(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    train, valid = _train(spark, data_dir), _valid(spark, data_dir)
    return [("user_cf", recommend.user_cf_predictions(train, valid)),
            ("item_cf", recommend.item_cf_predictions(train, valid)),
            ("cold_start", ratings.cold_start_predictions(valid, train))]


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of each deterministic predictor on the held-out ratings."""
    truth = _valid(spark, data_dir)
    parts = [recommend.rmse(pred, truth, method) for method, pred in _deterministic(spark, data_dir)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute errors in one-star buckets per predictor, empty buckets included."""
    truth = _valid(spark, data_dir)
    parts = [recommend.error_buckets(pred, truth, method) for method, pred in _deterministic(spark, data_dir)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _als_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return factors.als_predictions(_train(spark, data_dir), _valid(spark, data_dir))


def als_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Factor-model predictions for every requested pair, unscored pairs getting 3.0; also as ordered CSV."""
    return sinks.save_with_report(_als_predictions(spark, data_dir), "als-predictions", _predictions_report, out_dir)


def als_validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the factor model's predictions (fallbacks included) on the held-out ratings."""
    return recommend.rmse(_als_predictions(spark, data_dir), _valid(spark, data_dir), "als")


def als_factors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learned user and business factor vectors, keyed by the original ids and stored for later scoring."""
    table = factors.factor_table(*factors.fit_als(_train(spark, data_dir)))
    return sinks.save_table(table, "als-factors", out_dir, partition_by="kind")


def recommend_businesses(spark: SparkSession, data_dir: str, k: int = 10, factors_dir: str | None = None) -> DataFrame:
    """For every reviewer the ``k`` businesses that the factor model scores highest and they haven't rated.

    The factors behind the scores are stored in ``factors_dir``, or in a fresh work folder.
    """
    train = _train(spark, data_dir)
    fitted = factors.fit_als(train)
    sinks.save_table(factors.factor_table(*fitted), "recommendation-factors", factors_dir, partition_by="kind")
    return factors.recommend(*fitted, train, k)
