"""Keyed upserts and incremental keyed sums over stored snapshot tables.

``upsert_latest`` merges a batch of row versions into a current-version table: per key
the row with the greatest order value wins, so applying a batch twice, or a batch of
older versions, changes nothing. ``version_changes`` lists what a batch changes: the
stored rows it retracts and the rows it adds. ``merge_sums`` applies signed per-key
deltas to a table of keyed sums, which keeps aggregates such as counts per user current
under edits without rescanning the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.operators.versions import current_versions


def upsert_latest(current: DataFrame | None, batch: DataFrame, key: str, order: str) -> DataFrame:
    """Current table after merging ``batch``: per key, the row with the greatest ``order``."""
    batch_latest = current_versions(batch, key=key, order=order)
    if current is None:
        return batch_latest
    return current_versions(current.unionByName(batch_latest), key=key, order=order)


def version_changes(current: DataFrame | None, batch: DataFrame, key: str, order: str) -> tuple[DataFrame, DataFrame]:
    """``(retracted, added)``: stored rows replaced by the batch, and the batch rows that win."""
    added = current_versions(batch, key=key, order=order)
    if current is None:
        return added.limit(0), added
    stored = current.select(key, F.col(order).alias("_stored"))
    incoming = added.select(key, F.col(order).alias("_incoming"))
    wins = added.join(stored, key, "left").where(
        F.col("_stored").isNull() | (F.col(order) > F.col("_stored"))).drop("_stored")
    retracted = current.join(incoming, key).where(F.col("_incoming") > F.col(order)).drop("_incoming")
    return retracted, wins


def merge_sums(table: DataFrame | None, deltas: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Add ``deltas`` to the keyed sums in ``table``; keys whose count ``values[0]`` reaches 0 go."""
    d = deltas.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
    if table is not None:
        d = table.select(*keys, *values).unionByName(d).groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
    return d.where(F.col(values[0]) != 0)
