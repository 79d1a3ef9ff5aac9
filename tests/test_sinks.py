"""Readers and writers: exact report text, ordered CSV, the JSON report, and round trips."""

import glob
import json
import os

import pytest

from revmine.operators import ratings
from revmine.sources import schemas, sinks
from revmine.sources.tables import Tables, read_interactions_csv, read_json_lines


def written_text(path: str, suffix: str = "") -> str:
    """Concatenated part files of a Spark output folder, in part order."""
    parts = sorted(glob.glob(os.path.join(path, f"part-*{suffix}")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_itemset_report_text(spark, scratch):
    cands = spark.createDataFrame([(["a"], 1), (["c"], 1), (["b"], 1), (["a", "c"], 2), (["a", "b"], 2)],
                                  "items array<string>, size int")
    freq = spark.createDataFrame([(["b"], 1), (["a"], 1), (["a", "b"], 2)], "items array<string>, size int")
    out = os.path.join(scratch, "itemsets")
    sinks.write_itemset_report(cands, freq, out)
    assert written_text(out, ".txt") == (
        "Candidates:\n('a'),('b'),('c')\n\n('a', 'b'),('a', 'c')\n\n"
        "Frequent Itemsets:\n('a'),('b')\n\n('a', 'b')\n\n")


def test_betweenness_report_lines_follow_rank(spark, scratch):
    scores = spark.createDataFrame([("b", "c", 1.5, 2), ("a", "b", 4.0, 1), ("c", "d", 1.5, 3)],
                                   "src string, dst string, betweenness double, rank long")
    out = os.path.join(scratch, "betweenness")
    sinks.write_betweenness_report(scores, out)
    assert written_text(out, ".txt") == "('a', 'b'), 4.0\n('b', 'c'), 1.5\n('c', 'd'), 1.5\n"


def test_community_report_order(spark, scratch):
    members = spark.createDataFrame([("e", "c1"), ("a", "c2"), ("d", "c1"), ("c", "c3"), ("b", "c2"), ("f", "c1")],
                                    "vertex string, community string")
    out = os.path.join(scratch, "communities")
    sinks.write_community_report(members, out)
    # Members ascending; communities by size, then by first member.
    assert written_text(out, ".txt") == "'c'\n'a', 'b'\n'd', 'e', 'f'\n"


def test_ordered_csv_with_header(spark, scratch):
    df = spark.createDataFrame([("x", 3.5, 2), ("y", 4.25, 1), ("z", 1.0, 3)], "state string, stars double, rank int")
    out = os.path.join(scratch, "csv")
    sinks.write_csv(df, out, order_by=["rank"], drop=["rank"], single_file=True)
    assert written_text(out, ".csv") == "state,stars\ny,4.25\nx,3.5\nz,1.0\n"


def test_json_report_is_one_object(spark, scratch):
    df = spark.createDataFrame([(7, [("u1", 3), ("u2", 1)])], "n_user long, top array<struct<user_id:string,n:long>>")
    out = os.path.join(scratch, "json")
    sinks.write_json_report(df, out)
    lines = written_text(out, ".json").splitlines()
    assert len(lines) == 1
    assert json.loads(lines[0]) == {"n_user": 7, "top": [{"user_id": "u1", "n": 3}, {"user_id": "u2", "n": 1}]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_json_lines_round_trip(spark, scratch, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    reviews = Tables(spark, data).review
    out = os.path.join(scratch, "review-json")
    # Microsecond timestamps, as in the feed (the writer's default keeps milliseconds).
    reviews.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out)
    back = read_json_lines(spark, out, schemas.REVIEW)
    assert back.exceptAll(reviews).count() == 0 and reviews.exceptAll(back).count() == 0


def test_rating_csv_with_repeated_headers(spark, scratch):
    # Made-up ids; the file imitates two concatenated exports, each with its header line.
    text = ("user_id,business_id,stars\n"
            "u1,b1,4.0\n"
            "u1,b2, 5\n"
            "u2,b1,\n"
            "user_id,business_id,stars\n"
            "u1,b1,2\n"
            "u3,b3,x\n"
            "u3,b1,1.0\n")
    path = os.path.join(scratch, "ratings.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    raw = read_interactions_csv(spark, path)
    assert raw.count() == 8 and raw.where("stars = ''").count() == 1
    got = {(r["user_id"], r["business_id"]): r["rating"] for r in ratings.clean_ratings(raw).collect()}
    # Headers and unparsable ratings are dropped; a repeated pair keeps its highest rating.
    assert got == {("u1", "b1"): 4.0, ("u1", "b2"): 5.0, ("u3", "b1"): 1.0}


def test_rating_export_round_trip_through_csv(spark, scratch):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    export = Tables(spark, data).rating_train
    out = os.path.join(scratch, "rating-csv")
    # Quoted fields keep empty ratings and surrounding spaces exactly as received.
    export.write.option("quoteAll", "true").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(out)
    back = read_interactions_csv(spark, out)
    assert back.exceptAll(export).count() == 0 and export.exceptAll(back).count() == 0
    assert ratings.clean_ratings(back).exceptAll(ratings.clean_ratings(export)).count() == 0
