"""Similarity joins: hand-worked sets, the exact join against SQL, LSH against the exact join."""

import random

import pytest

from revmine.operators import similarity
from revmine.plans import similarity as jobs


def pairs_of(df):
    return {(r[0], r[1]): round(r[2], 6) for r in df.collect()}


@pytest.fixture()
def small_sets(spark):
    sets = {"A": [1, 2, 3], "B": [2, 3, 4], "C": [1, 2, 3], "D": [4, 5], "E": [9]}
    rows = [(k, str(m)) for k, ms in sets.items() for m in ms] + [("A", "1")]  # a repeated row
    return spark.createDataFrame(rows, "k string, m string")


def test_hand_worked_exact(small_sets):
    got = pairs_of(similarity.similar_pairs_exact(small_sets, "k", "m", 0.5))
    assert got == {("A", "B"): 0.5, ("A", "C"): 1.0, ("B", "C"): 0.5}


def test_hand_worked_lsh(small_sets):
    got = pairs_of(similarity.similar_pairs_lsh(small_sets, "k", "m", 0.5))
    assert ("A", "C") in got and set(got) <= {("A", "B"), ("A", "C"), ("B", "C")}


def test_equal_sets_have_equal_signatures(small_sets):
    sig = {r["k"]: list(r["signature"]) for r in similarity.minhash_signatures(small_sets, "k", "m").collect()}
    assert sig["A"] == sig["C"] and len(sig["A"]) == 165
    assert all(0 <= v < (1 << 31) - 1 for v in sig["B"])


@pytest.mark.parametrize("name", ["business_user_sets", "similar_businesses_exact"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_statement(spark, oracle, request, name, folder):
    d = request.getfixturevalue(folder)
    oracle(getattr(jobs, name)(spark, d), name, d)


def test_lsh_recall_against_exact(spark, sf001):
    exact = pairs_of(jobs.similar_businesses_exact(spark, sf001))
    lsh = pairs_of(jobs.similar_businesses_lsh(spark, sf001))
    assert exact and set(lsh) <= set(exact)
    assert all(lsh[p] == exact[p] for p in lsh)
    assert len(lsh) >= 0.99 * len(exact)
    assert {p for p, s in exact.items() if s == 1.0} <= set(lsh)
    cands = {(r[0], r[1]) for r in jobs.lsh_candidate_pairs(spark, sf001).collect()}
    assert set(lsh) <= cands


def test_signature_agreement_tracks_jaccard(spark, sf001):
    exact = pairs_of(jobs.similar_businesses_exact(spark, sf001))
    sig = {r["business_id"]: list(r["signature"]) for r in jobs.minhash_signatures(spark, sf001).collect()}
    close = 0
    for (a, b), s in exact.items():
        agree = sum(x == y for x, y in zip(sig[a], sig[b])) / len(sig[a])
        close += abs(agree - s) <= 0.15
    assert close >= 0.95 * len(exact)


def test_positions_and_overlaps_with_a_hot_set(spark):
    """Positions and overlap counts equal a brute force when one set holds a third of all rows."""
    rng = random.Random(7)
    members = [f"m{i:03d}" for i in range(300)]
    sets = {f"s{j:02d}": set(rng.sample(members, rng.randint(1, 12))) for j in range(40)}
    sets["hot"] = set(rng.sample(members, 250))  # about a third of the rows, spread over range partitions
    rows = [(k, m) for k, ms in sets.items() for m in sorted(ms)] + [("s00", sorted(sets["s00"])[0])]  # a repeat
    long = similarity.distinct_members(spark.createDataFrame(rows, "k string, m string"), "k", "m")
    freq = {m: sum(m in ms for ms in sets.values()) for m in members}
    got = {(r["k"], r["m"]): (r["pos"], r["n"]) for r in similarity.positions_in_sets(long, "k", "m").collect()}
    want = {}
    for k, ms in sets.items():
        for p, m in enumerate(sorted(ms, key=lambda x: (freq[x], x)), start=1):
            want[(k, m)] = (p, len(ms))
    assert got == want
    pairs = spark.createDataFrame([("hot", k) for k in sets if k != "hot"] + [("s01", "s02"), ("s03", "s03")],
                                  "id_1 string, id_2 string")
    counted = {(r["id_1"], r["id_2"]): r["common"] for r in similarity.overlap_counts(pairs, long, "k", "m").collect()}
    assert counted == {(a, b): len(sets[a] & sets[b]) for a, b in [("hot", k) for k in sets if k != "hot"]
                       + [("s01", "s02"), ("s03", "s03")]}


def test_exact_join_around_a_busy_rater_makes_few_rows(spark):
    """2,000 sets share a member, and two at a time share three more: only these pairs become rows."""
    sets = spark.range(2000).selectExpr("concat('s', id) k", "id", "id div 2 half")
    long = sets.selectExpr("k", "explode(array('busy', concat('own', id), concat('a', half), concat('b', half), concat('c', half))) m")
    pairs = similarity.similar_pairs_exact(long, "k", "m", 0.5)
    assert {round(r.similarity, 6) for r in pairs.collect()} == {round(4 / 6, 6)} and pairs.count() == 1000
    assert "Join" not in pairs._jdf.queryExecution().optimizedPlan().toString()
