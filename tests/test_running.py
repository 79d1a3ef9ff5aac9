"""Sums over earlier rows, with one key in most rows and many equal times."""

import datetime as dt
import random

from revmine.operators.running import totals_before


def test_hot_key_in_many_blocks(spark):
    rnd = random.Random(2)
    start = dt.datetime(2020, 1, 1)
    rows = [(i, rnd.choice("aaaaaaab"), start + dt.timedelta(microseconds=rnd.randrange(300)), float(rnd.randint(1, 5))) for i in range(2000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small rows would share one block
    try:
        got = totals_before(spark.createDataFrame(rows, "id int, k string, t timestamp, v double"), "k", "t", "v", "n", "mean").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(got) == len(rows)
    for r in got:
        before = [v for _, k, t, v in rows if k == r["k"] and t < r["t"]]
        assert r["n"] == len(before)
        assert r["mean"] is None if not before else abs(r["mean"] - sum(before) / len(before)) < 1e-9
