"""Explicit-feedback matrix factorisation with ``pyspark.ml`` ALS.

ALS needs integer ids, so user and business ids get dense codes (training ids only;
the model cannot score ids it has not seen). Requested pairs with an unseen side get
the default rating and ``scored = false``.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmine.operators.ranking import global_rank
from revmine.operators.ratings import PAIR

RANK, ITERATIONS, REG, SEED = 10, 10, 0.1, 200000
DEFAULT_RATING = 3.0
# Ratings in one block of users or businesses; a block is trained by one task.
BLOCK_RATINGS = 1_000_000


def _codes(train: DataFrame, column: str) -> DataFrame:
    ids = train.select(F.col(column).alias("id")).distinct()
    return global_rank(ids, [F.col("id").asc()], name="idx").select("id", (F.col("idx") - 1).cast("int").alias("idx"))


def fit_als(train: DataFrame, rank: int = RANK, iterations: int = ITERATIONS, reg: float = REG,
            seed: int = SEED) -> tuple[ALSModel, DataFrame, DataFrame]:
    """Train on cleaned ratings; returns the model and the user and business code tables."""
    users, items = _codes(train, "user_id"), _codes(train, "business_id")
    coded = (train.join(users.withColumnRenamed("id", "user_id").withColumnRenamed("idx", "u"), "user_id")
             .join(items.withColumnRenamed("id", "business_id").withColumnRenamed("idx", "i"), "business_id"))
    blocks = max(10, -(-train.count() // BLOCK_RATINGS))
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, userCol="u", itemCol="i",
              ratingCol="rating", numUserBlocks=blocks, numItemBlocks=blocks, coldStartStrategy="nan", nonnegative=False, implicitPrefs=False)
    return als.fit(coded.select("u", "i", "rating")), users, items


def score(model: ALSModel, users: DataFrame, items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Model scores for pairs whose user and business were both trained on."""
    coded = (pairs.select(*PAIR)
             .join(users.withColumnRenamed("id", "user_id").withColumnRenamed("idx", "u"), "user_id")
             .join(items.withColumnRenamed("id", "business_id").withColumnRenamed("idx", "i"), "business_id"))
    return model.transform(coded).select(*PAIR, F.col("prediction").cast("double").alias("prediction"))


def als_predictions(train: DataFrame, pairs: DataFrame, default: float = DEFAULT_RATING, **params) -> DataFrame:
    """A prediction for every requested pair; unscored pairs get ``default``."""
    model, users, items = fit_als(train, **params)
    scored = score(model, users, items, pairs).where(~F.isnan("prediction"))
    out = pairs.select(*PAIR).join(scored, PAIR, "left")
    return out.select(*PAIR, F.coalesce("prediction", F.lit(default)).alias("prediction"),
                      F.col("prediction").isNotNull().alias("scored"))


def training_rmse(train: DataFrame, **params) -> float:
    """RMSE of the model on the ratings it was fitted on (a fit check)."""
    model, users, items = fit_als(train, **params)
    pred = score(model, users, items, train).join(train, PAIR)
    return pred.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)))).first()[0]


def factor_table(model: ALSModel, users: DataFrame, items: DataFrame) -> DataFrame:
    """Learned vectors with the original ids: ``kind, id, features``."""
    u = model.userFactors.join(users, model.userFactors["id"] == users["idx"]).select(
        F.lit("user").alias("kind"), users["id"], "features")
    i = model.itemFactors.join(items, model.itemFactors["id"] == items["idx"]).select(
        F.lit("business").alias("kind"), items["id"], "features")
    return u.unionByName(i)


def recommend(model: ALSModel, users: DataFrame, items: DataFrame, train: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, business_id, score``: each user's ``k`` highest-scored businesses without a rating of theirs.

    A user with ``n`` ratings finds them among the ``k + n`` best of all. Users are taken in
    classes of similar ``n``, so that one heavy rater doesn't lengthen everyone's list.
    """
    rated = (train.join(users.select(F.col("id").alias("user_id"), F.col("idx").alias("u")), "user_id")
             .join(items.select(F.col("id").alias("business_id"), F.col("idx").alias("i")), "business_id").select("u", "i").checkpoint())
    size = F.ceil(F.log2(F.count("*")) / 2).cast("int")
    counts = rated.groupBy("u").agg(size.alias("size")).checkpoint()
    found = None
    for row in counts.select("size").distinct().orderBy("size").collect():
        best = model.recommendForUserSubset(counts.where(F.col("size") == row["size"]).select("u"), k + 4 ** row["size"])
        best = best.select("u", F.inline("recommendations")).select("u", "i", F.col("rating").cast("double").alias("score"))
        found = best if found is None else found.unionByName(best)
    if found is None:
        return train.sparkSession.createDataFrame([], "user_id string, rank int, business_id string, score double")
    named = (found.join(rated, ["u", "i"], "left_anti").join(items.select(F.col("id").alias("business_id"), F.col("idx").alias("i")), "i")
             .join(users.select(F.col("id").alias("user_id"), F.col("idx").alias("u")), "u"))
    best_first = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "business_id")
    return (named.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("user_id", "rank", "business_id", "score"))
