"""Merge and streaming jobs: final tables equal the batch answers, whatever the batching,
arrival order and restarts."""

import os
import random

import pytest

from revmine.plans import reviews, streams
from revmine.sources.snapshots import SnapshotStore
from revmine.sources.tables import Tables
from revmine.streaming import feeds


@pytest.mark.parametrize("name,same_as", [("upsert_reviews", "upsert_reviews"),
                                          ("stream_review_ingest", "stream_review_ingest"),
                                          ("stream_current_reviews", "stream_current_reviews"),
                                          ("stream_review_profile", "review_profile"),
                                          ("stream_state_average", "state_star_average"),
                                          ("stream_review_bursts", "stream_review_bursts")])
def test_job_matches_statement(spark, oracle, sf001, name, same_as):
    oracle(getattr(streams, name)(spark, sf001), same_as, sf001)


def split_feed(spark, data_dir, folder, parts, seed):
    """Write the feed as ``parts`` files whose rows arrive in shuffled loaded_at order."""
    rows = Tables(spark, data_dir).review
    tagged = rows.withColumn("_part", (rows["loaded_at"].cast("long") % parts).cast("int"))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    for rank, p in enumerate(order):
        tagged.where(f"_part = {p}").drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"tmp{rank}"))
    return [os.path.join(folder, f"tmp{r}") for r in range(parts)]


def publish(spark, part_dirs, feed_dir, upto):
    """Move written part folders into the watched folder as new files (the feed grows)."""
    for i, d in enumerate(part_dirs[:upto]):
        for f in sorted(os.listdir(d)):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(feed_dir, f"p{i}-{f}")):
                os.link(os.path.join(d, f), os.path.join(feed_dir, f"p{i}-{f}"))


@pytest.mark.parametrize("job", ["current", "profile", "state"])
def test_out_of_order_batches_and_restart(spark, oracle, sf001, scratch, job):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    parts = split_feed(spark, sf001, os.path.join(scratch, "parts"), 5, seed=7)
    store, progress = os.path.join(scratch, "store"), os.path.join(scratch, "progress")

    def make():
        if job == "current":
            return feeds.CurrentReviews(spark, store)
        if job == "profile":
            return feeds.ProfileState(spark, store)
        return feeds.StateAverageState(spark, store, Tables(spark, sf001).business)

    publish(spark, parts, feed, 2)
    make().run(feed, progress, max_files_per_trigger=1)
    publish(spark, parts, feed, 5)
    runner = make()  # a restart: new handler, same progress and store
    runner.run(feed, progress, max_files_per_trigger=1)
    assert SnapshotStore(spark, store).latest_version() == 5
    if job == "current":
        oracle(runner.result(), "stream_current_reviews", sf001)
    elif job == "profile":
        oracle(runner.result(), "review_profile", sf001)
    else:
        oracle(runner.result(), "state_star_average", sf001)


def test_replayed_batch_changes_nothing(spark, sf001, scratch):
    reviews_df = Tables(spark, sf001).review.select(*streams.UPSERT_COLUMNS)
    batches = streams.loaded_at_batches(reviews_df, 3)
    store = streams.merge_batches(spark, scratch, batches)
    before = sorted(map(tuple, store.read("current").collect()), key=repr)
    streams.merge_batches(spark, scratch, [batches[1], reviews_df])
    after = sorted(map(tuple, store.read("current").collect()), key=repr)
    assert before == after


def test_profile_handler_replay_is_idempotent(spark, sf0001, scratch):
    job = feeds.ProfileState(spark, scratch)
    batch = Tables(spark, sf0001).review
    job(batch, 0)
    first = job.result().collect()
    job(batch, 0)
    assert job.result().collect() == first
    assert first == reviews.review_profile(spark, sf0001).collect()


def test_ingest_drops_repeats_across_batches_and_restarts(spark, sf0001, scratch):
    feed, out, progress = (os.path.join(scratch, x) for x in ("feed", "table", "progress"))
    os.makedirs(feed)
    parts = split_feed(spark, sf0001, os.path.join(scratch, "parts"), 2, seed=3)
    publish(spark, parts, feed, 1)
    feeds.ingest_distinct_versions(spark, feed, out, progress)
    # The rest of the feed arrives together with the first part again, as new files.
    publish(spark, [*parts, parts[0]], feed, 3)
    feeds.ingest_distinct_versions(spark, feed, out, progress, max_files_per_trigger=1)
    want = Tables(spark, sf0001).review.distinct()
    got = feeds.ingested_versions(spark, out)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    # A batch replayed without the progress of its first run adds nothing.
    feeds.ingest_distinct_versions(spark, feed, out, os.path.join(scratch, "lost-progress"))
    assert feeds.ingested_versions(spark, out).count() == want.count()


def test_batches_filter_the_scan(spark, sf0001, capsys):
    reviews_df = Tables(spark, sf0001).review
    streams.loaded_at_batches(reviews_df, 2)[1].explain("formatted")
    assert "GreaterThanOrEqual(loaded_at" in capsys.readouterr().out


def test_superseded_versions_are_removed(spark, scratch):
    store = SnapshotStore(spark, scratch)
    for version in (1, 2, 3):
        store.write("numbers", spark.range(version), version)
        store.commit(version)
    assert store.read("numbers").count() == 3 and store.read("numbers", 2).count() == 2
    assert len(os.listdir(os.path.join(scratch, "numbers"))) == 2
    # Another object leaves alone what it didn't write.
    other = SnapshotStore(spark, scratch)
    for version in (4, 5):
        other.write("numbers", spark.range(version), version)
        other.commit(version)
    assert len(os.listdir(os.path.join(scratch, "numbers"))) == 4


def test_bursts_with_late_rows_and_restart(spark, oracle, sf001, scratch):
    feed, table, progress = (os.path.join(scratch, name) for name in ("feed", "table", "progress"))
    os.makedirs(feed)
    parts = split_feed(spark, sf001, os.path.join(scratch, "parts"), 3, seed=4)
    for upto in (1, 3):
        publish(spark, parts, feed, upto)
        feeds.follow_first_dates(spark, feed, table, progress, max_files_per_trigger=1)
    # A batch that is repeated after a failure appends its rows again.
    spark.read.parquet(table).limit(500).write.mode("append").parquet(table)
    oracle(feeds.review_bursts(spark, table), "stream_review_bursts", sf001)
