"""Set-similarity joins: exact Jaccard by blocks of sets, and MinHash with LSH banding.

Sets are kept as a long table of distinct ``(set, member)`` rows and are never gathered
into one array per set, because one set (a business with a tenth of all raters) may be
too large for a single row or task.

Exact join. Two sets with Jaccard >= t share at least ``ceil(t * max(|x|, |y|))`` members.
Overlaps are counted between blocks of sets (``operators/overlaps.py``), and only pairs that
share so many become rows, however many sets a member is in.

Candidates of MinHash are verified by counting the common members of each pair exactly: the
smaller set's rows are expanded and probed against the other set with an equi-join on
``(set, member)``, so the work per pair is the size of its smaller set.

MinHash (Broder 1997). Member ids are hashed once into [0, p) with ``xxhash64``; hash
function i is ``(a_i * x + b_i) mod p`` with p = 2^31 - 1 and fixed coefficients, so the
products fit in a long. A signature is one ``min`` aggregate per hash function over the
set's rows, combined map-side like any other aggregate. Banding puts ``rows`` consecutive
positions in a band; sets agreeing on a whole band are candidates, verified exactly.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.operators.overlaps import overlapping_pairs
from revmine.operators.ranking import global_rank

PRIME = (1 << 31) - 1
NUM_HASHES, BAND_ROWS, SEED = 165, 3, 10000


def distinct_members(rows: DataFrame, key: str, member: str) -> DataFrame:
    """Distinct non-null ``(key, member)`` rows: the long form of the sets."""
    return rows.where(F.col(key).isNotNull() & F.col(member).isNotNull()).select(key, member).distinct()


def member_sets(rows: DataFrame, key: str, member: str) -> DataFrame:
    """``key, members (sorted distinct), n`` per key, for reports that list whole sets."""
    distinct = distinct_members(rows, key, member)
    return distinct.groupBy(key).agg(F.array_sort(F.collect_list(member)).alias("members")).withColumn(
        "n", F.size("members"))


def set_sizes(long: DataFrame, key: str) -> DataFrame:
    """``key, n``: the number of distinct members of each set."""
    return long.groupBy(key).agg(F.count("*").alias("n"))


def positions_in_sets(long: DataFrame, key: str, member: str) -> DataFrame:
    """``key, member, n, pos``: each member's 1-based position in its set, rarest member first.

    Ties in frequency are broken by member id. Positions come from one global ranking of
    all rows, so no set has to fit in one task.
    """
    freq = long.groupBy(member).agg(F.count("*").alias("_f"))
    ranked = global_rank(long.join(freq, member), [F.col(key), F.col("_f"), F.col(member)], name="_g")
    first = ranked.groupBy(key).agg(F.min("_g").alias("_g0"), F.count("*").alias("n"))
    return ranked.join(first, key).select(key, member, "n", (F.col("_g") - F.col("_g0") + 1).alias("pos"))


def overlap_counts(pairs: DataFrame, long: DataFrame, key: str, member: str,
                   sizes: DataFrame | None = None) -> DataFrame:
    """``id_1, id_2, n1, n2, common`` for each pair: set sizes and exact number of shared members."""
    sizes = sizes if sizes is not None else set_sizes(long, key)
    p = (pairs.select("id_1", "id_2")
         .join(sizes.select(F.col(key).alias("id_1"), F.col("n").alias("n1")), "id_1")
         .join(sizes.select(F.col(key).alias("id_2"), F.col("n").alias("n2")), "id_2"))
    first_smaller = F.col("n1") <= F.col("n2")
    p = p.select("id_1", "id_2", "n1", "n2",
                 F.when(first_smaller, F.col("id_1")).otherwise(F.col("id_2")).alias("_probe"),
                 F.when(first_smaller, F.col("id_2")).otherwise(F.col("id_1")).alias("_other"))
    expand = long.select(F.col(key).alias("_probe"), F.col(member).alias("_m"))
    lookup = long.select(F.col(key).alias("_other"), F.col(member).alias("_m"))
    common = (p.join(expand, "_probe").join(lookup, ["_other", "_m"])
              .groupBy("id_1", "id_2").agg(F.count("*").alias("common")))
    return (p.join(common, ["id_1", "id_2"], "left")
            .select("id_1", "id_2", "n1", "n2", F.coalesce("common", F.lit(0)).cast("long").alias("common")))


def _jaccard(counted: DataFrame, threshold: float) -> DataFrame:
    jaccard = F.col("common") / (F.col("n1") + F.col("n2") - F.col("common"))
    return counted.select("id_1", "id_2", jaccard.alias("similarity")).where(F.col("similarity") >= threshold)


def jaccard_verify(pairs: DataFrame, long: DataFrame, key: str, member: str, threshold: float,
                   sizes: DataFrame | None = None) -> DataFrame:
    """Exact Jaccard of candidate ``(id_1, id_2)`` pairs; keeps those >= ``threshold``."""
    return _jaccard(overlap_counts(pairs, long, key, member, sizes), threshold)


def similar_pairs_exact(rows: DataFrame, key: str, member: str, threshold: float = 0.5) -> DataFrame:
    """Every pair of keys whose member sets have Jaccard >= ``threshold``."""
    # The epsilon keeps t n exact when it is an integer.
    least = F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-9))
    return _jaccard(overlapping_pairs(distinct_members(rows, key, member), key, member, least), threshold)


def hash_coefficients(num_hashes: int = NUM_HASHES, seed: int = SEED) -> tuple[list[int], list[int]]:
    """Fixed ``a_i`` in [1, p) and ``b_i`` in [0, p) for the hash family."""
    rng = np.random.default_rng(seed)
    a = rng.integers(1, PRIME, size=num_hashes, dtype=np.int64)
    b = rng.integers(0, PRIME, size=num_hashes, dtype=np.int64)
    return [int(x) for x in a], [int(x) for x in b]


def minhash_signatures(rows: DataFrame, key: str, member: str, num_hashes: int = NUM_HASHES,
                       seed: int = SEED) -> DataFrame:
    """``key, signature``: per hash function, the minimum hash over the set's members."""
    a, b = hash_coefficients(num_hashes, seed)
    hashed = distinct_members(rows, key, member).select(key, F.pmod(F.xxhash64(member), F.lit(PRIME)).alias("_x"))
    mins = [F.min(F.pmod(F.lit(ai).cast("long") * F.col("_x") + F.lit(bi).cast("long"), F.lit(PRIME))).alias(f"_h{i}")
            for i, (ai, bi) in enumerate(zip(a, b))]
    return hashed.groupBy(key).agg(*mins).select(key, F.array(*[f"_h{i}" for i in range(num_hashes)]).alias("signature"))


def lsh_candidates(signatures: DataFrame, key: str, rows: int = BAND_ROWS) -> DataFrame:
    """Distinct pairs ``id_1 < id_2`` agreeing on every position of at least one band."""
    n_bands = F.floor(F.size("signature") / rows).cast("int")
    bands = F.transform(F.sequence(F.lit(0), n_bands - 1), lambda i: F.slice("signature", i * rows + 1, rows))
    banded = signatures.select(key, F.posexplode(bands).alias("band", "bucket"))
    a = banded.select(F.col(key).alias("id_1"), "band", "bucket")
    b = banded.select(F.col(key).alias("id_2"), "band", "bucket")
    return a.join(b, ["band", "bucket"]).where(F.col("id_1") < F.col("id_2")).select("id_1", "id_2").distinct()


def similar_pairs_lsh(rows: DataFrame, key: str, member: str, threshold: float = 0.5,
                      num_hashes: int = NUM_HASHES, rows_per_band: int = BAND_ROWS, seed: int = SEED) -> DataFrame:
    """Candidates from MinHash banding, verified by exact Jaccard (no false positives)."""
    long = distinct_members(rows, key, member)
    cands = lsh_candidates(minhash_signatures(long, key, member, num_hashes, seed), key, rows_per_band)
    return jaccard_verify(cands, long, key, member, threshold)


def detection_probability(s: float, bands: int = NUM_HASHES // BAND_ROWS, rows: int = BAND_ROWS) -> float:
    """Chance that a pair of similarity ``s`` shares at least one band."""
    return 1.0 - math.pow(1.0 - math.pow(s, rows), bands)
