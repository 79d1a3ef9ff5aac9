"""Sums over all earlier rows of a key, where one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmine.session import stored


def totals_before(rows: DataFrame, key: str, time: str, value: str, count: str, mean: str) -> DataFrame:
    """``rows`` with the ``count`` and ``mean`` of ``value`` over rows of the same key at an earlier ``time``.

    Rows of the same time don't count for each other; without earlier rows the mean is null. Rows
    are put in order of key and time and cut into blocks of about equal size. Sums run within each
    block, and a block starts from the totals of the key's blocks before it, so a key of any
    size spreads over many tasks. Rows of equal key and time always share a block.
    """
    blocks = stored(rows.repartitionByRange(key, time).withColumn("_block", F.spark_partition_id()), "blocks")
    inside = (Window.partitionBy(key, "_block").orderBy(F.unix_micros(time)).rangeBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocks.groupBy(key, "_block").agg(F.count("*").alias("_n"), F.sum(value).alias("_s"))
               .select(key, "_block", F.sum("_n").over(earlier).alias("_n0"), F.sum("_s").over(earlier).alias("_s0")))
    zero = F.lit(0)
    summed = (blocks.withColumn("_n", F.count("*").over(inside)).withColumn("_s", F.sum(value).over(inside))
              .join(offsets, [key, "_block"])
              .withColumn(count, F.col("_n") + F.coalesce("_n0", zero))
              .withColumn(mean, F.when(F.col(count) > 0, (F.coalesce("_s", zero) + F.coalesce("_s0", zero)) / F.col(count))))
    return summed.select(*rows.columns, count, mean)
