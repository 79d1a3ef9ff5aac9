"""Profiles and ranked aggregates of reviews.

Skew rule used throughout: one business can hold a large share of all reviews, so reviews
are aggregated per business (map-side partial sums, one row per business per task) before
they meet the business directory. The join then sees one row per business on each side,
and the per-state or per-category aggregate works on those partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmine.functions.columns import clean_category_set
from revmine.operators.ranking import rank_bounded

TOP_K = 20


def stars_per_business(valid_reviews: DataFrame) -> DataFrame:
    """Partial sums per business: ``business_id, n, sum_stars``."""
    return valid_reviews.groupBy("business_id").agg(
        F.count("*").alias("n"), F.sum("stars").alias("sum_stars"))


def top_counts(counts: DataFrame, key: str, k: int = TOP_K) -> DataFrame:
    """One row with an array of the k most frequent keys as ``struct(key, n)``.

    Ordered by n descending, then key ascending; the limit runs as a per-task top-k
    followed by a merge, so no task sees more than k rows per input partition.
    """
    top = counts.orderBy(F.col("n").desc(), F.col(key).asc()).limit(k)
    entries = F.collect_list(F.struct(F.col(key), F.col("n")))
    ordered = F.array_sort(entries, lambda a, b: F.when(a["n"] > b["n"], -1).when(a["n"] < b["n"], 1)
                           .when(a[key] < b[key], -1).when(a[key] > b[key], 1).otherwise(0))
    return top.agg(ordered.alias(f"top{k}_{key.split('_')[0]}"))


def join_single_rows(frames: list[DataFrame]) -> DataFrame:
    """Put one-row aggregates side by side with an equi-join on a constant key."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(1)), "_one")
    return out.drop("_one")


def review_profile(current: DataFrame, k: int = TOP_K) -> DataFrame:
    """One-row profile of current reviews.

    ``current`` carries ``text_len``, the length of each review's text, rather than the
    text itself, so the text never has to travel through the shuffle that picks current
    versions. Scalars come from one aggregate; distinct users and businesses come from the
    per-key counts that also feed the top-k lists, so each key is shuffled once.
    """
    scalars = current.agg(
        F.count_if(F.col("useful") > 0).alias("n_review_useful"),
        F.count_if(F.col("stars") == 5.0).alias("n_review_5_star"),
        F.max("text_len").cast("int").alias("n_characters"))
    users = current.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").alias("n"))
    businesses = current.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(F.count("*").alias("n"))
    n_user = users.agg(F.count("*").alias("n_user"))
    n_business = businesses.agg(F.count("*").alias("n_business"))
    out = join_single_rows([scalars, n_user, top_counts(users, "user_id", k), n_business,
                            top_counts(businesses, "business_id", k)])
    return out.select("n_review_useful", "n_review_5_star", "n_characters", "n_user",
                      f"top{k}_user", "n_business", f"top{k}_business")


def state_star_average(valid_reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Mean stars per state over reviews (not over business means), ranked from best."""
    per_business = stars_per_business(valid_reviews)
    states = business.where(F.col("state").isNotNull()).select("business_id", "state")
    by_state = (per_business.join(states, "business_id")
                .groupBy("state").agg(F.sum("sum_stars").alias("s"), F.sum("n").alias("n")))
    out = by_state.select("state", (F.col("s") / F.col("n")).alias("stars"), "n")
    # One row per state: a bounded result, ranked in one small task.
    return rank_bounded(out, [F.col("stars").desc(), F.col("state").asc()]).withColumn(
        "rank", F.col("rank").cast("int"))


def business_star_average(valid_reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Per business with reviews: n, mean of review stars, and the directory rating."""
    per_business = stars_per_business(valid_reviews)
    directory = business.select("business_id", F.col("stars").alias("directory_stars"))
    return (per_business.join(directory, "business_id")
            .select("business_id", "n", (F.col("sum_stars") / F.col("n")).alias("mean_stars"),
                    "directory_stars"))


def category_star_average(valid_reviews: DataFrame, business: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Mean review stars per category; a review counts once for each of its business's categories."""
    per_business = stars_per_business(valid_reviews)
    cats = (business.where(F.col("categories").isNotNull())
            .select("business_id", F.explode(clean_category_set("categories")).alias("category")))
    by_cat = (per_business.join(cats, "business_id")
              .groupBy("category").agg(F.sum("sum_stars").alias("s"), F.sum("n").alias("n"))
              .where(F.col("n") >= min_reviews))
    out = by_cat.select("category", (F.col("s") / F.col("n")).alias("stars"), "n")
    # Categories are a vocabulary of labels, bounded independently of the review volume.
    return rank_bounded(out, [F.col("stars").desc(), F.col("category").asc()]).withColumn(
        "rank", F.col("rank").cast("int"))


def top_businesses_per_state(valid_reviews: DataFrame, business: DataFrame, k: int = 3) -> DataFrame:
    """The k most-reviewed businesses of each state.

    The rank filter becomes a per-task group limit before the shuffle by state, so a state
    with many businesses ships at most k rows per task.
    """
    counts = valid_reviews.groupBy("business_id").agg(F.count("*").alias("n"))
    states = business.where(F.col("state").isNotNull()).select("business_id", "state")
    w = Window.partitionBy("state").orderBy(F.col("n").desc(), F.col("business_id").asc())
    ranked = counts.join(states, "business_id").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("state", F.col("rank").cast("int"), "business_id", "n")


DELAY_QUANTILES = (0.5, 0.9, 0.99)
# Rank error of percentile_approx is about 1 / accuracy of the month's rows.
DELAY_ACCURACY = 10_000


def load_delay_by_month(versions: DataFrame, late_after_days: int = 30,
                        accuracy: int = DELAY_ACCURACY) -> DataFrame:
    """Arrival delay (``loaded_at - date``) of row versions, per calendar month of ``loaded_at``.

    ``versions`` holds one row per arrived row version. Quantiles use the bounded
    Greenwald-Khanna summary of ``percentile_approx``: each task keeps a sketch of at most
    a few thousand entries per month and the sketches merge after the shuffle, so a month
    with billions of rows never gathers its values in one task. Counts are exact.
    """
    delay_hours = ((F.unix_micros("loaded_at") - F.unix_micros("date")) / F.lit(3_600_000_000.0)).alias("delay")
    rows = versions.where(F.col("loaded_at").isNotNull() & F.col("date").isNotNull()).select(
        F.trunc("loaded_at", "month").alias("load_month"), delay_hours)
    q = F.percentile_approx("delay", list(DELAY_QUANTILES), accuracy)
    by_month = rows.groupBy("load_month").agg(
        F.count("*").alias("versions"),
        F.count_if(F.col("delay") >= late_after_days * 24).alias("late_versions"),
        q.alias("_q"), F.max("delay").alias("max_delay_hours"))
    return by_month.select(
        "load_month", "versions", "late_versions",
        *[F.col("_q")[i].alias(f"p{round(p * 100)}_delay_hours") for i, p in enumerate(DELAY_QUANTILES)],
        "max_delay_hours")


def top_rated_businesses(valid_reviews: DataFrame, business: DataFrame, min_reviews: int = 20,
                         k: int = 20) -> DataFrame:
    """The k businesses with the best mean stars among those with at least ``min_reviews``."""
    per_business = stars_per_business(valid_reviews).where(F.col("n") >= min_reviews)
    named = per_business.join(business.select("business_id", "name", "state"), "business_id")
    scored = named.select("business_id", "name", "state", "n",
                          (F.col("sum_stars") / F.col("n")).alias("mean_stars"))
    order = [F.col("mean_stars").desc(), F.col("n").desc(), F.col("business_id").asc()]
    top = scored.orderBy(*order).limit(k)
    ranked = rank_bounded(top, order).withColumn("rank", F.col("rank").cast("int"))
    return ranked.select("rank", "business_id", "name", "state", "n", "mean_stars")


def monthly_star_trend(reviews: DataFrame) -> DataFrame:
    """Per business and month: reviews and mean stars, in the month and up to its end.

    The running sums are over months, of which a business has few, not over its reviews.
    """
    months = (reviews.groupBy("business_id", F.trunc("date", "month").alias("month"))
              .agg(F.count("*").alias("n"), F.sum("stars").alias("_s")))
    to_date = Window.partitionBy("business_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_to_date = F.sum("n").over(to_date)
    return months.select("business_id", "month", "n", (F.col("_s") / F.col("n")).alias("mean_stars"),
                         n_to_date.alias("n_to_date"), (F.sum("_s").over(to_date) / n_to_date).alias("mean_to_date"))


def cohort_retention(reviews: DataFrame) -> DataFrame:
    """Per month of reviewers' first reviews and later month: how many of them still write.

    Works on distinct reviewers by month, of which each reviewer has few.
    """
    active = reviews.select("user_id", F.trunc("date", "month").alias("_month")).distinct()
    since = active.withColumn("cohort", F.min("_month").over(Window.partitionBy("user_id")))
    after = F.months_between("_month", "cohort").cast("int")
    counts = since.groupBy("cohort", after.alias("months_after")).agg(F.count("*").alias("active"))
    sizes = counts.where("months_after = 0").select("cohort", F.col("active").alias("cohort_size"))
    return counts.join(sizes, "cohort").select("cohort", "months_after", "cohort_size", "active",
                                               (F.col("active") / F.col("cohort_size")).alias("share"))


# A burst has at least this many reviews, and this many times the weekly mean of the weeks before.
BURST_REVIEWS, BURST_TIMES, USUAL_WEEKS = 3, 3, 8


def weekly_bursts(reviews: DataFrame) -> DataFrame:
    """Weeks, from Monday on, in which a business got far more reviews than usual.

    ``usual`` is the weekly mean over the ``USUAL_WEEKS`` weeks before, weeks without reviews included.
    """
    weeks = reviews.groupBy("business_id", F.trunc("date", "week").alias("week")).agg(F.count("*").alias("n"))
    number = F.floor(F.datediff("week", F.lit("1970-01-05").cast("date")) / 7)
    before = Window.partitionBy("business_id").orderBy(number).rangeBetween(-USUAL_WEEKS, -1)
    return (weeks.withColumn("usual", F.coalesce(F.sum("n").over(before), F.lit(0)) / USUAL_WEEKS)
            .where((F.col("n") >= BURST_REVIEWS) & (F.col("n") >= BURST_TIMES * F.col("usual"))))
