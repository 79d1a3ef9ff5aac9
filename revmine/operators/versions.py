"""Current versions of the review change feed and their validation.

The feed holds edits (same ``review_id``, later ``loaded_at``) and exact repeated rows.
The current version of a review is its row with the latest ``loaded_at``. Rows equal in
``(review_id, loaded_at)`` are copies, so that pair identifies a version.

``current_versions`` shuffles rows by ``review_id`` and then aggregates them. A review has a
handful of versions, so no group is large however skewed businesses or users are, and
aggregating before the shuffle too would only sort all review text a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmine.functions.columns import valid_stars

VERSION_KEY = "loaded_at"


def current_versions(reviews: DataFrame, key: str = "review_id", order: str = VERSION_KEY,
                     columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the values of its row with the greatest ``order``.

    ``columns`` limits the carried columns (the key and order column are always kept), so
    jobs that need two fields do not shuffle review text.
    """
    wanted = set(columns if columns is not None else reviews.columns) | {key, order}
    carried = [c for c in reviews.columns if c in wanted and c not in (key, order)]
    aggs = [F.max(order).alias(order)]
    if carried:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(order)).alias("_v"))
    out = reviews.select(key, order, *carried).repartition(key).groupBy(key).agg(*aggs)
    return out.select(*[F.col(c) if c in (key, order) else F.col(f"_v.{c}").alias(c)
                        for c in reviews.columns if c in wanted])


def distinct_versions(reviews: DataFrame) -> DataFrame:
    """Each row version once: exact repeats collapse, edits stay as separate rows."""
    return reviews.dropDuplicates(["review_id", VERSION_KEY])


def version_spans(reviews: DataFrame) -> DataFrame:
    """Each row version with its number and the span ``valid_from`` to ``valid_to`` in which it was current."""
    by_load = Window.partitionBy("review_id").orderBy(VERSION_KEY)
    kept = [c for c in reviews.columns if c not in ("review_id", VERSION_KEY)]
    return (distinct_versions(reviews.repartition("review_id"))
            .select("review_id", F.row_number().over(by_load).alias("version"), *kept, F.col(VERSION_KEY).alias("valid_from"),
                    F.lead(VERSION_KEY).over(by_load).alias("valid_to"))
            .withColumn("is_current", F.col("valid_to").isNull()))


def unknown_businesses(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Ids that reviews name and the directory lacks (exact match)."""
    return reviews.select("business_id").distinct().join(business.select("business_id"), "business_id", "left_anti")


def classify_reviews(current: DataFrame, unknown: DataFrame) -> DataFrame:
    """Add ``reason``: null for a valid review, else the first failing rule.

    Rules in order: ``null_user``, ``bad_stars`` (not a whole 1-5 rating),
    ``unknown_business`` (one of the ``unknown`` ids). Few ids are unknown, so that Spark can
    usually send them to the reviews instead of shuffling review text by business.
    """
    marked = unknown.select(F.col("business_id").alias("_bid"))
    joined = current.join(marked, current["business_id"] == marked["_bid"], "left")
    reason = (F.when(F.col("user_id").isNull(), F.lit("null_user"))
              .when(~valid_stars("stars"), F.lit("bad_stars"))
              .when(F.col("_bid").isNotNull() | F.col("business_id").isNull(), F.lit("unknown_business")))
    return joined.withColumn("reason", reason).drop("_bid")


def valid_current_reviews(reviews: DataFrame, columns: list[str]) -> DataFrame:
    """Current versions whose stars are a whole 1-5 rating, limited to ``columns``."""
    need = sorted(set(columns) | {"stars"})
    cur = current_versions(reviews, columns=["review_id", "loaded_at", *need])
    return cur.where(valid_stars("stars")).select(*columns)
