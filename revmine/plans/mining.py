"""Basket mining jobs: reviewer baskets, frequent business sets, category sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.functions.columns import clean_category_set
from revmine.operators import itemsets
from revmine.operators.closed_itemsets import closed_itemsets
from revmine.sources import sinks
from revmine.sources.tables import Tables

SIZE_GT = 3
CHUNKS = 2
SUPPORT_FRACTION = 0.01
BUSINESS_SUPPORT = 0.1
CLOSED_SUPPORT = 0.05


def _review_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (reviewer, business) pairs over every row of the feed with a reviewer."""
    return itemsets.distinct_baskets(Tables(spark, data_dir).review, "user_id", "business_id")


def reviewer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's sorted set of reviewed businesses."""
    sets = itemsets.basket_sets(_review_long(spark, data_dir))
    return sets.select(F.col("basket").alias("user_id"), F.col("items").alias("businesses"),
                       F.col("n").cast("int"))


def _kept(spark: SparkSession, data_dir: str, size_gt: int, support_fraction: float) -> tuple[DataFrame, int]:
    """Baskets of more than ``size_gt`` businesses, and the support that itemsets need.

    A support of 1 would make every subset of a basket frequent, so it is 2 at least.
    """
    kept = itemsets.keep_large_baskets(_review_long(spark, data_dir), size_gt)
    _, support = itemsets.support_threshold(kept, support_fraction, least=2)
    return kept, support


def shared_business_sets(spark: SparkSession, data_dir: str, size_gt: int = SIZE_GT,
                         support_fraction: float = BUSINESS_SUPPORT) -> DataFrame:
    """Every set of businesses that a tenth of the kept reviewers, or another share, all reviewed.

    Complete for any share; the number of sets, and the time, grow steeply as it falls.
    """
    return itemsets.frequent_itemsets(*_kept(spark, data_dir, size_gt, support_fraction))


def closed_business_itemsets(spark: SparkSession, data_dir: str, size_gt: int = SIZE_GT, support_fraction: float = CLOSED_SUPPORT,
                             support: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Closed sets of businesses that enough reviewers share, with their support; also as text, a line per size.

    The support of any frequent set is the highest one among the closed sets that hold it.
    ``support`` is a number of reviewers; without it, ``support_fraction`` of the kept ones counts.
    """
    kept = itemsets.keep_large_baskets(_review_long(spark, data_dir), size_gt)
    least = support if support is not None else itemsets.support_threshold(kept, support_fraction)[1]
    return sinks.save_with_report(closed_itemsets(kept, least), "closed-business-sets",
                                  lambda sets, path: sinks.write_itemset_report(sets.where("false"), sets, path), out_dir)


def write_itemset_report(spark: SparkSession, data_dir: str, path: str, size_gt: int = SIZE_GT, chunks: int = CHUNKS,
                         support_fraction: float = BUSINESS_SUPPORT) -> None:
    """Text report of two-pass mining: sets frequent in some chunk, then those frequent overall."""
    kept, support = _kept(spark, data_dir, size_gt, support_fraction)
    counted = itemsets.itemset_support(kept, itemsets.son_candidates(itemsets.assign_chunks(kept, chunks), support, chunks))
    sinks.write_itemset_report(counted.select("items", "size"),
                               counted.where(F.col("support") >= support).select("items", "size"), path)


def frequent_category_itemsets(spark: SparkSession, data_dir: str, size_gt: int = 1) -> DataFrame:
    """Sets of categories that occur together on at least 1 % of multi-category businesses."""
    b = Tables(spark, data_dir).business.where(F.col("categories").isNotNull())
    long = b.select(F.col("business_id").alias("basket"),
                    F.explode(clean_category_set("categories")).alias("item"))
    kept = itemsets.keep_large_baskets(long, size_gt)
    _, support = itemsets.support_threshold(kept, SUPPORT_FRACTION)
    return itemsets.frequent_itemsets(kept, support)
