"""Merge and streaming jobs over the review feed, run to completion over what is available.

Each run keeps its stored tables and progress in a fresh folder under the session's
shared checkpoint folder, reads the feed from ``review.parquet`` in the data folder,
and returns the final stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.operators.merge import upsert_latest
from revmine.session import work_path
from revmine.sources.snapshots import SnapshotStore
from revmine.sources.tables import Tables
from revmine.streaming import feeds

UPSERT_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "text", "date", "loaded_at"]


def _feed(data_dir: str) -> str:
    return feeds.single_file_pattern(f"{data_dir.rstrip('/')}/review.parquet")


def loaded_at_batches(reviews: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the feed into ``n_batches`` consecutive ``loaded_at`` ranges (approximate quantiles).

    The ranges compare the column itself, so that a batch reads only the files' parts it needs.
    """
    probs = [i / n_batches for i in range(1, n_batches)]
    cuts = reviews.select(F.unix_micros("loaded_at").alias("t")).approxQuantile("t", probs, 0.001) if probs else []
    bounds = [None, *sorted(set(int(c) for c in cuts)), None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") >= F.timestamp_micros(F.lit(lo)))
        if hi is not None:
            cond = cond & (F.col("loaded_at") < F.timestamp_micros(F.lit(hi)))
        out.append(reviews.where(cond))
    return out


def merge_batches(spark: SparkSession, store_root: str, batches: list[DataFrame]) -> SnapshotStore:
    """Upsert each batch into the stored current-review table, one committed version each."""
    store = SnapshotStore(spark, store_root)
    for batch in batches:
        version = store.latest_version() + 1
        store.write("current", upsert_latest(store.read("current"), batch, "review_id", "loaded_at"), version)
        store.commit(version)
    return store


def upsert_reviews(spark: SparkSession, data_dir: str, n_batches: int = 4) -> DataFrame:
    """Merge the feed, in ``loaded_at`` order, into a stored table keyed by ``review_id``."""
    reviews = Tables(spark, data_dir).review.select(*UPSERT_COLUMNS)
    store = merge_batches(spark, work_path(spark, "upsert-reviews"), loaded_at_batches(reviews, n_batches))
    return store.read("current").select(*UPSERT_COLUMNS)


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct row version of the feed, appended once."""
    root = work_path(spark, "review-ingest")
    feeds.ingest_distinct_versions(spark, _feed(data_dir), f"{root}/table", f"{root}/progress")
    return feeds.ingested_versions(spark, f"{root}/table")


def stream_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every review, maintained from the stream."""
    root = work_path(spark, "current-reviews")
    job = feeds.CurrentReviews(spark, f"{root}/store")
    job.run(_feed(data_dir), f"{root}/progress")
    return job.result().select(*feeds.CurrentReviews.columns)


def stream_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review profile maintained from the stream."""
    root = work_path(spark, "review-profile")
    job = feeds.ProfileState(spark, f"{root}/store")
    job.run(_feed(data_dir), f"{root}/progress")
    return job.result()


def stream_state_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars per state maintained from the stream."""
    root = work_path(spark, "state-average")
    job = feeds.StateAverageState(spark, f"{root}/store", Tables(spark, data_dir).business)
    job.run(_feed(data_dir), f"{root}/progress")
    return job.result()


def stream_review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a business got far more reviews than usual, from the stream."""
    root = work_path(spark, "review-bursts")
    feeds.follow_first_dates(spark, _feed(data_dir), f"{root}/table", f"{root}/progress")
    return feeds.review_bursts(spark, f"{root}/table")
