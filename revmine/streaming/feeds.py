"""Structured Streaming jobs over the review feed.

* ``ingest_distinct_versions`` appends row versions to a table stored by load month. A batch is
  compared with the stored months that it touches, which drops repeats across batches, and
  also the rows that a stopped attempt at the same batch has left. No keys are kept in memory.
* ``follow_first_dates`` keeps each review's earliest date in Spark's streaming state and appends
  what a batch touches to a table. Readers take the earliest date again, so that rows that a
  repeated batch appends twice change nothing.
* ``CurrentReviews``, ``ProfileState`` and ``StateAverageState`` run in ``foreachBatch``
  against a ``SnapshotStore``. Each batch computes what it changes in the current-review
  table (rows retracted, rows added, latest ``loaded_at`` wins whatever the arrival
  order) and turns those changes into signed deltas of keyed sums (reviews per user, per
  business, per text length, per state...). All tables of a step are committed as one
  version. Because the deltas are derived from the stored current versions, replaying a
  batch after a failure finds nothing new and changes nothing.

State therefore lives in tables whose size follows the number of keys, and a batch's
work follows the batch plus lookups of the keys it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from revmine.functions.columns import valid_stars
from revmine.operators import aggregates
from revmine.operators.merge import merge_sums, upsert_latest, version_changes
from revmine.operators.ranking import rank_bounded
from revmine.operators.versions import distinct_versions
from revmine.sources.schemas import REVIEW
from revmine.sources.snapshots import SnapshotStore

KEY, ORDER = "review_id", "loaded_at"


def single_file_pattern(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source watches folders; a table stored as one file is named by a
    pattern instead, so that the same reader serves folders that receive new files.
    """
    return path if any(ch in path for ch in "*?[") else f"{path[:-1]}[{path[-1]}]"


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The review feed as a stream with the declared schema (no inference)."""
    reader = spark.readStream.schema(REVIEW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_available(stream_writer) -> None:
    """Process everything available now, then stop (the checkpoint keeps the progress)."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _stored_versions(spark: SparkSession, out: str) -> DataFrame | None:
    try:
        return spark.read.schema(T.StructType([*REVIEW, T.StructField("load_month", T.IntegerType())])).parquet(out)
    except AnalysisException:
        return None


def ingested_versions(spark: SparkSession, out: str) -> DataFrame:
    """The row versions that ``ingest_distinct_versions`` has stored in ``out``."""
    stored = _stored_versions(spark, out)
    return (spark.createDataFrame([], REVIEW) if stored is None else stored).select(*REVIEW.fieldNames())


def ingest_distinct_versions(spark: SparkSession, source: str, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Append each distinct ``(review_id, loaded_at)`` row version once to ``out``."""
    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("load_month", F.year(ORDER) * 100 + F.month(ORDER))
        first, last = rows.agg(F.min("load_month"), F.max("load_month")).first()
        if first is None:
            return
        new, stored = distinct_versions(rows), _stored_versions(batch.sparkSession, out)
        if stored is not None:
            new = new.join(stored.where(F.col("load_month").between(first, last)).select(KEY, ORDER), [KEY, ORDER], "left_anti")
        new.hint("rebalance", "load_month").write.mode("append").partitionBy("load_month").parquet(out)

    stream = review_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint))


def follow_first_dates(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Append ``business_id, review_id, date`` to ``out`` for each review seen, with its earliest date so far.

    The state has one row for each business and review; large feeds should keep it in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    firsts = review_stream(spark, source, max_files_per_trigger).groupBy("business_id", "review_id").agg(F.min("date").alias("date"))
    run_available(firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(out)))


def review_bursts(spark: SparkSession, out: str) -> DataFrame:
    """Bursts of reviews among all that ``follow_first_dates`` has stored in ``out``."""
    seen = spark.read.schema("business_id string, review_id string, date timestamp").parquet(out)
    return aggregates.weekly_bursts(seen.groupBy("business_id", "review_id").agg(F.min("date").alias("date")))


class _StoreJob:
    """A ``foreachBatch`` handler that advances a snapshot store by one version per batch."""

    columns: list[str] = []

    def __init__(self, spark: SparkSession, store_root: str):
        self.store = SnapshotStore(spark, store_root)

    def apply(self, batch: DataFrame, version: int) -> None:
        raise NotImplementedError

    def project(self, batch: DataFrame) -> DataFrame:
        """The columns this job keeps from a batch of raw review rows."""
        return batch.select(*self.columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = self.store.latest_version() + 1
        rows = self.project(batch).persist()
        try:
            self.apply(rows, version)
            self.store.commit(version)
        finally:
            rows.unpersist()

    def run(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        stream = review_stream(self.store.spark, source, max_files_per_trigger)
        run_available(stream.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint))

    def _changes(self, batch: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
        current = self.store.read("current")
        retracted, added = version_changes(current, batch, KEY, ORDER)
        self.store.write("current", upsert_latest(current, batch, KEY, ORDER), version)
        return retracted, added

    def _signed(self, retracted: DataFrame, added: DataFrame) -> DataFrame:
        return (retracted.withColumn("_sign", F.lit(-1))
                .unionByName(added.withColumn("_sign", F.lit(1))))


class CurrentReviews(_StoreJob):
    """The current version of every review."""

    columns = ["review_id", "user_id", "business_id", "stars", "text", "date", "loaded_at"]

    def apply(self, batch: DataFrame, version: int) -> None:
        self.store.write("current", upsert_latest(self.store.read("current"), batch, KEY, ORDER), version)

    def result(self) -> DataFrame:
        return self.store.read("current")


class ProfileState(_StoreJob):
    """Keyed sums that give the review profile of the current versions.

    Only the length of each text is kept (``text_len``), so neither the stored current
    versions nor the shuffles that update them carry review text.
    """

    columns = ["review_id", "user_id", "business_id", "stars", "useful", "text_len", "loaded_at"]

    def project(self, batch: DataFrame) -> DataFrame:
        return batch.withColumn("text_len", F.length("text")).select(*self.columns)

    def apply(self, batch: DataFrame, version: int) -> None:
        signed = self._signed(*self._changes(batch, version)).checkpoint(eager=True)
        s = F.col("_sign")
        tables = {
            "users": (signed.where(F.col("user_id").isNotNull()).select("user_id", s.alias("n")), ["user_id"], ["n"]),
            "businesses": (signed.select("business_id", s.alias("n")), ["business_id"], ["n"]),
            "lengths": (signed.where(F.col("text_len").isNotNull())
                        .select(F.col("text_len").alias("len"), s.alias("n")), ["len"], ["n"]),
            "scalars": (signed.select(F.lit(1).alias("_all"), s.alias("n"),
                                      (s * (F.col("useful") > 0).cast("int")).alias("n_useful"),
                                      (s * (F.col("stars") == 5.0).cast("int")).alias("n_five")),
                        ["_all"], ["n", "n_useful", "n_five"]),
        }
        for name, (deltas, keys, values) in tables.items():
            self.store.write(name, merge_sums(self.store.read(name), deltas, keys, values), version)

    def result(self) -> DataFrame:
        users, businesses = self.store.read("users"), self.store.read("businesses")
        scalars = self.store.read("scalars").agg(
            F.coalesce(F.sum("n_useful"), F.lit(0)).cast("long").alias("n_review_useful"),
            F.coalesce(F.sum("n_five"), F.lit(0)).cast("long").alias("n_review_5_star"))
        longest = self.store.read("lengths").agg(F.max("len").cast("int").alias("n_characters"))
        out = aggregates.join_single_rows([
            scalars, longest, users.agg(F.count("*").alias("n_user")),
            aggregates.top_counts(users, "user_id"), businesses.agg(F.count("*").alias("n_business")),
            aggregates.top_counts(businesses, "business_id")])
        return out.select("n_review_useful", "n_review_5_star", "n_characters", "n_user", "top20_user",
                          "n_business", "top20_business")


class StateAverageState(_StoreJob):
    """Per-state sums of valid current review stars; the business directory is static."""

    columns = ["review_id", "business_id", "stars", "loaded_at"]

    def __init__(self, spark: SparkSession, store_root: str, business: DataFrame):
        super().__init__(spark, store_root)
        self.states = business.where(F.col("state").isNotNull()).select("business_id", "state")

    def apply(self, batch: DataFrame, version: int) -> None:
        signed = self._signed(*self._changes(batch, version)).where(valid_stars("stars"))
        deltas = signed.join(self.states, "business_id").select(
            "state", F.col("_sign").alias("n"), (F.col("_sign") * F.col("stars")).alias("s"))
        self.store.write("states", merge_sums(self.store.read("states"), deltas, ["state"], ["n", "s"]), version)

    def result(self) -> DataFrame:
        sums = self.store.read("states")
        out = sums.select("state", (F.col("s") / F.col("n")).alias("stars"), F.col("n").cast("long"))
        return rank_bounded(out, [F.col("stars").desc(), F.col("state").asc()]).withColumn(
            "rank", F.col("rank").cast("int"))
