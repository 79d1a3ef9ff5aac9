"""Review-table jobs: loading and validation, profiles and ranked star averages.

Every function takes a session and the folder holding the raw tables and returns a DataFrame.
Jobs with an ``out_dir`` also store their result there, or in a fresh folder of the shared work
folder, and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.functions.columns import category_list
from revmine.operators import aggregates, sketches, text_search
from revmine.operators.running import totals_before
from revmine.operators.versions import (classify_reviews, current_versions, distinct_versions, unknown_businesses,
                                        valid_current_reviews, version_spans)
from revmine.session import work_path
from revmine.sources import sinks
from revmine.sources.tables import Tables

CLEAN_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
                 "text", "date", "loaded_at"]
REJECT_COLUMNS = ["review_id", "reason", "user_id", "business_id", "stars", "loaded_at"]


def classified_reviews(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current version of every review with its first failed rule (null when valid).

    ``columns`` limits the review columns carried through the shuffle that picks current
    versions (all of them by default).
    """
    t = Tables(spark, data_dir)
    return classify_reviews(current_versions(t.review, columns=columns), unknown_businesses(t.review, t.business))


def _rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    carried = [c for c in REJECT_COLUMNS if c != "reason"]
    return classified_reviews(spark, data_dir, carried).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def valid_reviews(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Current versions that pass every validation rule."""
    needed = sorted({*columns, "user_id", "business_id", "stars"})
    return classified_reviews(spark, data_dir, needed).where(F.col("reason").isNull()).select(*columns)


def load_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean review table: current versions that pass every validation rule.

    Stores it under ``clean`` and the quarantine of the others under ``rejected``. The
    quarantine is picked on its own, from the few columns that it has, so that review text
    is shuffled and written once.
    """
    out_dir = (out_dir or work_path(spark, "reviews")).rstrip("/")
    sinks.save_table(_rejected(spark, data_dir), "rejected", f"{out_dir}/rejected")
    return sinks.save_table(valid_reviews(spark, data_dir, CLEAN_COLUMNS), "clean", f"{out_dir}/clean")


def review_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine: current versions that fail a rule, with the first failed rule."""
    return sinks.save_table(_rejected(spark, data_dir), "review-rejects", out_dir)


def review_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each review with the time span in which it was the current one."""
    return sinks.save_table(version_spans(Tables(spark, data_dir).review), "review-history", out_dir)


def load_business(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The business directory as read, with its categories split into a list."""
    b = Tables(spark, data_dir).business
    return sinks.save_table(b.select("business_id", "name", "city", "state", "stars", "review_count", "is_open",
                                     category_list("categories").alias("categories_list")), "business", out_dir)


def load_reviewers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The reviewer directory with the number of distinct friends and elite years."""
    r = Tables(spark, data_dir).reviewer
    friends = F.array_distinct(F.filter("friends", lambda x: x.isNotNull()))
    return sinks.save_table(r.select("user_id", "name", "member_since", "review_count", "average_stars",
                                     F.size(friends).cast("long").alias("n_friends"),
                                     F.size("elite").cast("int").alias("n_elite_years")), "reviewers", out_dir)


def _valid(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return valid_current_reviews(Tables(spark, data_dir).review, columns)


def review_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts, longest text and the twenty most active users and businesses; also as one JSON object."""
    r = Tables(spark, data_dir).review
    # Text lengths are taken before the current versions are picked: only numbers are shuffled.
    lengths = r.select("review_id", "loaded_at", "user_id", "business_id", "stars", "useful",
                       F.length("text").alias("text_len"))
    return sinks.save_with_report(aggregates.review_profile(current_versions(lengths)), "review-profile",
                                  sinks.write_json_report, out_dir)


def approx_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct reviewers and businesses over the whole feed."""
    return sketches.approx_distinct_counts(Tables(spark, data_dir).review)


def heavy_hitter_users(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Users who may hold more than ``phi`` of the current reviews, with their counts."""
    cur = current_versions(Tables(spark, data_dir).review, columns=["review_id", "user_id"])
    return sketches.heavy_hitters(cur.where(F.col("user_id").isNotNull()), "user_id", phi)


def review_load_delay(spark: SparkSession, data_dir: str, late_after_days: int = 30) -> DataFrame:
    """Per load month: row versions received, how many came late, and delay quantiles in hours.

    Watches the feed for late-arriving reviews. Every distinct row version counts once
    (exact repeats collapse; an edit is a new arrival), whatever its stars or business.
    """
    versions = distinct_versions(Tables(spark, data_dir).review.select("review_id", "loaded_at", "date"))
    return aggregates.load_delay_by_month(versions, late_after_days)


def _ranked_states(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return aggregates.state_star_average(_valid(spark, data_dir, ["business_id", "stars"]), t.business)


def state_star_average(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean review stars per state, ranked from best; also as CSV ``state,stars`` with a header."""
    def report(ranked: DataFrame, path: str) -> None:
        sinks.write_csv(ranked.select("state", "stars", "rank"), path, order_by=["rank"], drop=["rank"])
    return sinks.save_with_report(_ranked_states(spark, data_dir), "state-star-average", report, out_dir)


def top5_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best states by mean review stars."""
    return _ranked_states(spark, data_dir).where(F.col("rank") <= 5).select("state", "stars", "rank")


def business_star_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean stars of each business by month, and over all months so far."""
    return aggregates.monthly_star_trend(valid_reviews(spark, data_dir, ["business_id", "stars", "date"]))


def business_star_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: valid current reviews, their mean stars and the directory rating."""
    t = Tables(spark, data_dir)
    return aggregates.business_star_average(_valid(spark, data_dir, ["business_id", "stars"]), t.business)


def category_star_average(spark: SparkSession, data_dir: str, min_reviews: int = 50) -> DataFrame:
    """Mean review stars per business category with at least ``min_reviews`` reviews."""
    t = Tables(spark, data_dir)
    return aggregates.category_star_average(_valid(spark, data_dir, ["business_id", "stars"]), t.business,
                                            min_reviews)


def top_businesses_per_state(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most-reviewed businesses of each state."""
    t = Tables(spark, data_dir)
    return aggregates.top_businesses_per_state(_valid(spark, data_dir, ["business_id", "stars"]), t.business, k)


def top_rated_businesses(spark: SparkSession, data_dir: str, min_reviews: int = 20, k: int = 20) -> DataFrame:
    """The k best-rated businesses among those with enough reviews."""
    t = Tables(spark, data_dir)
    return aggregates.top_rated_businesses(_valid(spark, data_dir, ["business_id", "stars"]), t.business,
                                           min_reviews, k)


def review_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with the number and mean stars of its business's and its author's earlier reviews."""
    reviews = valid_reviews(spark, data_dir, ["review_id", "user_id", "business_id", "stars", "date"])
    by_business = totals_before(reviews, "business_id", "date", "stars", "business_n", "business_mean")
    return totals_before(by_business, "user_id", "date", "stars", "user_n", "user_mean")


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the reviewers who started in a month, how many write in each later month."""
    return aggregates.cohort_retention(valid_reviews(spark, data_dir, ["user_id", "date"]))


def distinct_reviewers_by_period(spark: SparkSession, data_dir: str, spans: tuple[int, ...] = (1, 3, 12), out_dir: str | None = None) -> DataFrame:
    """Estimated active reviewers in the months up to each month, from monthly summaries stored in ``out_dir``."""
    monthly = sketches.monthly_summaries(Tables(spark, data_dir).review, "user_id", "date")
    return sketches.distinct_in_spans(sinks.save_table(monthly, "monthly-reviewers", out_dir), spans, "n_reviewers")


def review_search(spark: SparkSession, data_dir: str, phrases: list[str] | None = None, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``k`` reviews that match each phrase best, from a word index stored in ``out_dir``.

    Without ``phrases``, searches for the names of the top-rated businesses.
    """
    if phrases is None:
        phrases = [r["name"] for r in top_rated_businesses(spark, data_dir).where("name IS NOT NULL").collect()]
    path = (out_dir or work_path(spark, "review-index")).rstrip("/")
    text_search.write_index(valid_reviews(spark, data_dir, ["review_id", "text"]), "review_id", "text", path)
    return text_search.search(spark, path, "review_id", phrases, k)
