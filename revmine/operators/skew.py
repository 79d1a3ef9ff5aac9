"""Joins of many rows with one row per key, where one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that the rows of one key are spread over.
SPREAD = 32


def lookup(rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner", spread: int = SPREAD) -> DataFrame:
    """``rows`` with the columns of their ``key`` in ``table``, which has few rows, one for each key.

    The table is repeated ``spread`` times, and a row looks into the copy that its column
    ``spread_by`` selects, so that no key's rows meet in one task.
    """
    copies = table.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return (rows.withColumn("_copy", F.pmod(F.xxhash64(spread_by), F.lit(spread)).cast("int"))
            .join(copies, [key, "_copy"], how).drop("_copy"))
