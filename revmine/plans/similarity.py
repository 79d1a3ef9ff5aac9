"""Similar businesses by their sets of training raters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.operators import similarity
from revmine.operators.ratings import drop_header_rows
from revmine.sources import sinks
from revmine.sources.tables import Tables

THRESHOLD = 0.5


def _raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (business, rater) pairs of the training export; the rating text is ignored."""
    rows = drop_header_rows(Tables(spark, data_dir).rating_train)
    return rows.select("business_id", "user_id").distinct()


def business_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's sorted set of distinct training raters."""
    sets = similarity.member_sets(_raters(spark, data_dir), "business_id", "user_id")
    return sets.select("business_id", F.col("members").alias("users"), F.col("n").cast("int"))


def _named(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("id_1").alias("business_id_1"), F.col("id_2").alias("business_id_2"), "similarity")


def _pairs_report(pairs: DataFrame, path: str) -> None:
    """CSV ordered by ``business_id_1, business_id_2``."""
    sinks.write_csv(pairs, path, order_by=["business_id_1", "business_id_2"])


def similar_businesses_exact(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """All business pairs with rater-set Jaccard >= ``threshold``; also as ordered CSV."""
    pairs = similarity.similar_pairs_exact(_raters(spark, data_dir), "business_id", "user_id", threshold)
    return sinks.save_with_report(_named(pairs), "similar-businesses-exact", _pairs_report, out_dir)


def similar_businesses_lsh(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """Business pairs with Jaccard >= ``threshold`` found by MinHash banding (165 hashes, bands of 3); also as ordered CSV."""
    pairs = similarity.similar_pairs_lsh(_raters(spark, data_dir), "business_id", "user_id", threshold)
    return sinks.save_with_report(_named(pairs), "similar-businesses-lsh", _pairs_report, out_dir)


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signature of 165 min-hashes per business's rater set."""
    return similarity.minhash_signatures(_raters(spark, data_dir), "business_id", "user_id")


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business pairs agreeing on all three rows of at least one of the 55 bands."""
    cands = similarity.lsh_candidates(minhash_signatures(spark, data_dir), "business_id")
    return cands.select(F.col("id_1").alias("business_id_1"), F.col("id_2").alias("business_id_2"))
