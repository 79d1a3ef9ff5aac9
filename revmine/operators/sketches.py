"""Approximate counting with bounded memory per task.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task keeps a fixed
  register array and the merge is a register-wise maximum, so no key is shuffled.
* Heavy hitters use the frequent-items summary of Karp, Schenker and Papadimitriou
  (``DataFrame.freqItems``): with ``1/phi`` counters per task every key holding more than
  ``phi`` of the rows survives the merge. The surviving candidates (at most ``1/phi``,
  so the broadcast has a size bound) are then counted exactly in a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_RELATIVE_SD = 0.01
# A month's summary has 2 to this power registers, for a standard error below 1 %.
SUMMARY_BITS = 14


def approx_distinct_counts(reviews: DataFrame, rsd: float = HLL_RELATIVE_SD) -> DataFrame:
    """Estimated distinct non-null ``user_id`` and ``business_id`` (deterministic for an input)."""
    return reviews.agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("n_user_approx"),
        F.approx_count_distinct("business_id", rsd).cast("long").alias("n_business_approx"))


def heavy_hitters(rows: DataFrame, key: str, phi: float = 0.001) -> DataFrame:
    """Keys with more than ``phi`` of ``rows``, and their counts.

    Candidates come from the frequent-items summary; their counts are exact, so every
    reported count is within any error bound, and every key above ``phi`` is reported.
    """
    keys = rows.select(key)
    candidates = (keys.freqItems([key], support=phi)
                  .select(F.explode(f"{key}_freqItems").alias(key)).where(F.col(key).isNotNull()))
    total = keys.agg(F.count("*").alias("_total"))
    counts = (keys.join(F.broadcast(candidates), key)
              .groupBy(key).agg(F.count("*").alias("n_estimate")))
    # The total is a single row, attached by an equi-join on a constant key.
    return (counts.withColumn("_one", F.lit(1))
            .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
            .where(F.col("n_estimate") > F.lit(phi) * F.col("_total"))
            .select(key, "n_estimate"))


def monthly_summaries(rows: DataFrame, key: str, time: str) -> DataFrame:
    """``month, summary``: a sketch of the distinct non-null ``key`` of each calendar month."""
    return (rows.where(F.col(key).isNotNull()).groupBy(F.trunc(time, "month").alias("month"))
            .agg(F.hll_sketch_agg(key, SUMMARY_BITS).alias("summary")))


def distinct_in_spans(summaries: DataFrame, spans: tuple[int, ...], name: str) -> DataFrame:
    """Distinct keys in the last 1, 3... ``months`` up to each month that has a summary, as ``month, months, name``.

    Merges monthly summaries, so a key active in several months counts once. Months without a
    summary add nothing, but count towards the span.
    """
    reach = F.explode(F.sequence(F.lit(0), F.col("months") - 1))
    sent = (summaries.withColumn("months", F.explode(F.array(*[F.lit(s) for s in spans]))).withColumn("_later", reach)
            .select(F.add_months("month", F.col("_later")).alias("month"), "months", "summary"))
    return (sent.join(summaries.select("month"), "month", "left_semi").groupBy("month", "months")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("summary")).alias(name)))
