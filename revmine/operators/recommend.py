"""Rating prediction: Pearson weights, user- and item-based neighbourhoods, a factor model,
and error metrics.

Weights are computed only for the entity pairs that some requested prediction needs, never
for all pairs, and by blocks of entities (``operators/correlations.py``), so that neither
these pairs nor their common ratings become rows where a job returns fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmine.operators import correlations
from revmine.operators.ratings import PAIR, known_flags, mean_rating

DEFAULT_RATING = 3.0
METHODS = ("user_cf", "item_cf", "cold_start")


def both_known(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Requested pairs whose user and business both have training ratings."""
    flagged = known_flags(pairs.select(*PAIR), train)
    return flagged.where(F.col("user_known") & F.col("business_known")).select(*PAIR)


def user_pearson(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Weights between each requesting user and every other rater of the requested business."""
    return (correlations.correlations(train, both_known(pairs, train), "user_id", "business_id")
            .withColumnsRenamed({"id_1": "user_1", "id_2": "user_2"}))


def item_pearson(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Weights between each requested business and the other businesses the user rated."""
    return (correlations.correlations(train, both_known(pairs, train), "business_id", "user_id")
            .select(F.col("id_1").alias("item_1"), F.col("id_2").alias("item_2"), "n", "weight"))


def select_neighbours(train: DataFrame, pairs: DataFrame, n: int = 1) -> DataFrame:
    """For each requested pair, the user's ``n`` rated businesses best correlated (weight >= 0)."""
    best = correlations.best_neighbours(train, both_known(pairs, train), "business_id", "user_id", n)
    w = Window.partitionBy(*PAIR).orderBy(F.round("weight", correlations.WEIGHT_DIGITS).desc(), F.col("neighbour").asc())
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(*PAIR, F.col("rank").cast("int"), "neighbour", "weight", "rating")


def _fallback(pairs: DataFrame, train: DataFrame, default: float) -> DataFrame:
    """Means and known flags for every requested pair."""
    users = mean_rating(train, "user_id").select("user_id", F.col("mean").alias("_um"))
    items = mean_rating(train, "business_id").select("business_id", F.col("mean").alias("_im"))
    return (pairs.select(*PAIR).join(users, "user_id", "left").join(items, "business_id", "left")
            .withColumn("_default", F.lit(default)))


def _choose(base: DataFrame, cf_value: str) -> DataFrame:
    """Prediction and branch: neighbourhood value, else user mean, item mean, default."""
    prediction = F.coalesce(F.col(cf_value), F.col("_um"), F.col("_im"), F.col("_default"))
    branch = (F.when(F.col(cf_value).isNotNull(), F.lit("cf"))
              .when(F.col("_um").isNotNull(), F.lit("user_mean"))
              .when(F.col("_im").isNotNull(), F.lit("item_mean")).otherwise(F.lit("default")))
    return base.select(*PAIR, prediction.alias("prediction"), branch.alias("branch"))


def user_cf_predictions(train: DataFrame, pairs: DataFrame, default: float = DEFAULT_RATING) -> DataFrame:
    """mean(u) + sum w * (r(v,i) - m_v) / sum |w| over the other raters v of i."""
    sums = correlations.deviations(train, both_known(pairs, train), "user_id", "business_id")
    base = _fallback(pairs, train, default).join(sums, PAIR, "left")
    cf = F.when(F.col("den") > 0, F.col("_um") + F.coalesce(F.col("num"), F.lit(0.0)) / F.col("den"))
    return _choose(base.withColumn("_cf", cf), "_cf")


def item_cf_predictions(train: DataFrame, pairs: DataFrame, n: int = 1, default: float = DEFAULT_RATING) -> DataFrame:
    """sum w * r(u,j) / sum |w| over the user's n best-correlated rated businesses j."""
    neighbours = select_neighbours(train, pairs, n=n)
    sums = neighbours.groupBy(*PAIR).agg(
        F.sum(F.col("weight") * F.col("rating")).alias("num"), F.sum(F.abs("weight")).alias("den"))
    base = _fallback(pairs, train, default).join(sums, PAIR, "left")
    return _choose(base.withColumn("_cf", F.when(F.col("den") > 0, F.col("num") / F.col("den"))), "_cf")


def with_truth(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Align predictions with held-out ratings on ``(user_id, business_id)``."""
    return predictions.join(truth.select(*PAIR, "rating"), PAIR)


def rmse(predictions: DataFrame, truth: DataFrame, method: str) -> DataFrame:
    """Root mean squared error and pair count of one predictor."""
    err = with_truth(predictions, truth).select((F.col("prediction") - F.col("rating")).alias("e"))
    return err.agg(F.lit(method).alias("method"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
                   F.count("*").alias("n"))


def error_buckets(predictions: DataFrame, truth: DataFrame, method: str, top: int = 4) -> DataFrame:
    """Counts of |error| in [b, b+1) for b < top and >= top; every bucket present."""
    err = F.abs(F.col("prediction") - F.col("rating"))
    bucket = F.least(F.floor(err), F.lit(top)).cast("int")
    counts = with_truth(predictions, truth).groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"))
    spark = predictions.sparkSession
    grid = spark.createDataFrame([(method, b) for b in range(top + 1)], "method string, bucket int")
    return (grid.join(counts, "bucket", "left")
            .select("method", "bucket", F.coalesce("n", F.lit(0)).cast("long").alias("n")))
