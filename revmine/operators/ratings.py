"""Rating exports: parsing, cleaning, id dictionaries, means and cold-start tagging.

The exports arrive as CSV text. Every header line is dropped (concatenated files repeat
it), ratings are parsed from trimmed text, and a pair rated more than once keeps its
highest rating. Everything here is a filter, a projection or a keyed aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.functions.columns import is_header_row, parse_rating
from revmine.operators.ranking import global_rank

PAIR = ["user_id", "business_id"]


def drop_header_rows(export: DataFrame) -> DataFrame:
    """Remove every row that repeats the header line."""
    return export.where(~is_header_row())


def parse_ratings(export: DataFrame) -> DataFrame:
    """Header rows dropped, ``rating`` parsed; rows without a number are dropped."""
    return (drop_header_rows(export)
            .select("user_id", "business_id", parse_rating("stars").alias("rating"))
            .where(F.col("rating").isNotNull()))


def clean_ratings(export: DataFrame, split: str | None = None) -> DataFrame:
    """One rating per ``(user_id, business_id)``, the highest when given more than once."""
    out = parse_ratings(export).groupBy(*PAIR).agg(F.max("rating").alias("rating"))
    if split is not None:
        out = out.select(F.lit(split).alias("split"), *PAIR, "rating")
    return out


def split_summary(export: DataFrame, split: str) -> DataFrame:
    """Rows read, header rows, unparsable ratings, repeated pairs and distinct ids of one export."""
    tagged = export.select(
        "user_id", "business_id",
        is_header_row().alias("_header"),
        parse_rating("stars").isNull().alias("_bad"))
    counts = tagged.agg(
        F.count("*").alias("n_rows"),
        F.count_if("_header").alias("n_header"),
        F.count_if(~F.col("_header") & F.col("_bad")).alias("n_bad_stars"))
    kept = tagged.where(~F.col("_header") & ~F.col("_bad"))
    pairs = kept.groupBy(*PAIR).agg(F.count("*").alias("c"))
    pair_stats = pairs.agg(F.count("*").alias("n_pairs"), F.sum("c").alias("_kept"))
    n_users = pairs.select("user_id").distinct().agg(F.count("*").alias("n_users"))
    n_businesses = pairs.select("business_id").distinct().agg(F.count("*").alias("n_businesses"))
    from revmine.operators.aggregates import join_single_rows
    out = join_single_rows([counts, pair_stats, n_users, n_businesses])
    return out.select(F.lit(split).alias("split"), "n_rows", "n_header", "n_bad_stars", "n_pairs",
                      (F.coalesce(F.col("_kept"), F.lit(0)) - F.col("n_pairs")).cast("long").alias("n_repeated"),
                      "n_users", "n_businesses")


def mean_rating(train: DataFrame, key: str) -> DataFrame:
    """Per ``key``: number of ratings and their mean."""
    return train.groupBy(key).agg(F.count("*").alias("n"), F.avg("rating").alias("mean"))


def known_flags(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``user_known`` and ``business_known``: whether each id has a training rating.

    Both are left joins to the distinct training keys, which are at most as large as the
    training table; adaptive execution broadcasts them when they are small.
    """
    users = train.select("user_id").distinct().withColumn("user_known", F.lit(True))
    items = train.select("business_id").distinct().withColumn("business_known", F.lit(True))
    return (pairs.join(users, "user_id", "left").join(items, "business_id", "left")
            .withColumn("user_known", F.coalesce("user_known", F.lit(False)))
            .withColumn("business_known", F.coalesce("business_known", F.lit(False))))


def classify_cold_start(pairs: DataFrame, train: DataFrame) -> DataFrame:
    return known_flags(pairs.select(*PAIR), train).select(*PAIR, "user_known", "business_known")


def missing_predictions(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Requested pairs a factor model cannot score, with which side is unknown."""
    flagged = known_flags(pairs.select(*PAIR), train)
    reason = (F.when(~F.col("user_known") & ~F.col("business_known"), F.lit("both"))
              .when(~F.col("user_known"), F.lit("user"))
              .when(~F.col("business_known"), F.lit("business")))
    return flagged.where(reason.isNotNull()).select(*PAIR, reason.alias("reason"))


def encode_ids(train: DataFrame, valid: DataFrame, column: str, kind: str) -> DataFrame:
    """Dense codes: training ids 0..n-1 in id order, then validation-only ids after them."""
    train_ids = train.select(F.col(column).alias("id")).distinct()
    valid_only = valid.select(F.col(column).alias("id")).distinct().join(train_ids, "id", "left_anti")
    tagged = (train_ids.withColumn("in_train", F.lit(True))
              .unionByName(valid_only.withColumn("in_train", F.lit(False))))
    ranked = global_rank(tagged, [F.col("in_train").desc(), F.col("id").asc()], name="idx")
    return ranked.select(F.lit(kind).alias("kind"), "id", (F.col("idx") - 1).cast("int").alias("idx"), "in_train")


def cold_start_predictions(pairs: DataFrame, train: DataFrame, default: float = 3.0) -> DataFrame:
    """User mean, else business mean, else ``default``, with the branch taken."""
    users = mean_rating(train, "user_id").select("user_id", F.col("mean").alias("_um"))
    items = mean_rating(train, "business_id").select("business_id", F.col("mean").alias("_im"))
    j = pairs.select(*PAIR).join(users, "user_id", "left").join(items, "business_id", "left")
    branch = (F.when(F.col("_um").isNotNull(), F.lit("user_mean"))
              .when(F.col("_im").isNotNull(), F.lit("item_mean")).otherwise(F.lit("default")))
    pred = F.coalesce(F.col("_um"), F.col("_im"), F.lit(default))
    return j.select(*PAIR, pred.alias("prediction"), branch.alias("branch"))
