"""Ranking without funnelling a large result through one task.

``row_number()`` over a window with no ``partitionBy`` moves every row to a single
partition. That is fine for a result bounded by construction (states, a top-k list) and
wrong for results that grow with the data (edges, itemsets, ids). ``global_rank``
range-partitions and sorts the rows, numbers each partition locally with
``monotonically_increasing_id`` (partition index in the upper bits, row index in the lower
33), and adds the partition offsets. Only one number per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def _as_orders(order: list) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def rank_bounded(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Dense ordinal rank 1..n for a result whose size is bounded by construction."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_as_orders(order))))


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Ordinal rank 1..n (no ties) of every row under ``order``, for results of any size.

    ``order`` must be a total order (ties fully broken), so that the ranks do not depend on
    the arrival order of tied rows. The numbered rows are checkpointed to the shared
    checkpoint folder so that both passes see the same partitions. No partition count is
    given, so that adaptive execution sizes the partitions by the data.
    """
    orders = _as_orders(order)
    spark = df.sparkSession
    numbered = (df.repartitionByRange(*orders).sortWithinPartitions(*orders)
                .withColumn("_mid", F.monotonically_increasing_id()))
    from revmine.session import checkpoint_base
    checkpoint_base(spark)
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = numbered.groupBy(part.alias("p")).agg(F.max(F.col("_mid").bitwiseAND(_LOW_BITS)).alias("m")).collect()
    sizes = {int(r["p"]): int(r["m"]) + 1 for r in counts}
    offsets, total = [], 0
    for p in range(max(sizes) + 1 if sizes else 0):
        offsets.append(total)
        total += sizes.get(p, 0)
    if not offsets:
        return numbered.drop("_mid").withColumn(name, F.lit(None).cast("long"))
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), (part + 1).cast("int"))
    rank = offset + F.col("_mid").bitwiseAND(_LOW_BITS) + 1
    return numbered.withColumn(name, rank.cast("long")).drop("_mid")
