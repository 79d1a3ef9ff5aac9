"""Jobs over five small tables made up here, with results worked out by hand."""

import datetime as dt
import os

import pytest

from revmine.plans import graphs, mining, ratings, reviews, similarity
from revmine.plans.interactions import import_interactions
from revmine.sources import schemas

JAN, FEB = dt.datetime(2020, 1, 5, 10), dt.datetime(2020, 2, 7, 10)
DAY = dt.timedelta(days=1)


def review(review_id, user_id, business_id, stars, date=JAN, loaded_at=None, useful=0, text="fine"):
    return review_id, user_id, business_id, stars, useful, 0, 0, text, date, loaded_at or date


REVIEWS = [
    review("r1", "u1", "b1", 2.0, useful=3),
    review("r1", "u1", "b1", 2.0, useful=3),                   # an exact repeat
    review("r1", "u1", "b1", 5.0, JAN + DAY, text="better"),   # an edit
    review("r2", "u2", "b1", 3.0, FEB, useful=1),
    review("r3", "u1", "b2", 4.0, text="longest text"),
    review("r4", None, "b1", 9.0),                             # two faults: the first is told
    review("r5", "u2", "b2", 3.5),
    review("r6", "u2", "b9", 1.0),                             # not in the directory
    review("r7", "u3", "b2", 5.0),
    review("r7", "u3", "b2", None, FEB),                       # the invalid edit counts
]


def business(business_id, state, stars, categories, name="A place"):
    return business_id, name, None, "Town", state, None, None, None, stars, 1, 1, categories, (2, "free", None)


BUSINESSES = [business("b1", "AA", 4.5, "Pizza, Bars"), business("b2", "aa ", None, None), business("b3", None, 3.0, "Pizza")]


def reviewer(user_id, friends, elite):
    return user_id, "Ann", JAN, 1, 0, 0, 0, 0, 3.5, elite, friends


REVIEWERS = [reviewer("u1", ["u2", "u2", "u1", "gone"], [2018, 2019]), reviewer("u2", [], []), reviewer("u3", ["u2"], []),
             reviewer("u4", [], [])]
HEADER = ("user_id", "business_id", "stars")
TRAIN = [HEADER, ("u1", "b1", "4.0"), ("u1", "b1", "5"), ("u1", "b2", " 2"), ("u2", "b1", "3.0"), HEADER, ("u2", "b3", "")]
VALID = [HEADER, ("u1", "b3", "4.0"), ("u9", "b1", "1.0"), ("u9", "b9", "2.0")]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in (("review", REVIEWS), ("business", BUSINESSES), ("reviewer", REVIEWERS), ("rating_train", TRAIN), ("rating_valid", VALID)):
        spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_reviews_and_quarantine_are_stored(spark, data, tmp_path):
    out = str(tmp_path / "out")
    clean = reviews.load_reviews(spark, data, out)
    assert rows(clean, "review_id", "stars", "text") == [("r1", 5.0, "better"), ("r2", 3.0, "fine"), ("r3", 4.0, "longest text")]
    stored = spark.read.parquet(f"{out}/clean")
    assert stored.columns == reviews.CLEAN_COLUMNS and rows(stored) == rows(clean)
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.columns == reviews.REJECT_COLUMNS
    assert rows(rejected, "review_id", "reason") == [
        ("r4", "null_user"), ("r5", "bad_stars"), ("r6", "unknown_business"), ("r7", "bad_stars")]
    assert rows(reviews.review_rejects(spark, data)) == rows(rejected)


def test_an_output_folder_is_not_replaced(spark, data, tmp_path):
    out = str(tmp_path / "business")
    reviews.load_business(spark, data, out)
    with pytest.raises(Exception, match="already exists"):
        reviews.load_business(spark, data, out)


def test_history_spans(spark, data):
    got = rows(reviews.review_history(spark, data).where("review_id in ('r1', 'r2')"),
               "review_id", "version", "stars", "valid_from", "valid_to", "is_current")
    assert got == [("r1", 1, 2.0, JAN, JAN + DAY, False), ("r1", 2, 5.0, JAN + DAY, None, True), ("r2", 1, 3.0, FEB, None, True)]


def test_directories(spark, data, tmp_path):
    got = reviews.load_business(spark, data, str(tmp_path / "b"))
    assert rows(got, "business_id", "state", "categories_list") == [
        ("b1", "AA", ["Pizza", "Bars"]), ("b2", "aa ", None), ("b3", None, ["Pizza"])]
    assert rows(spark.read.parquet(str(tmp_path / "b"))) == rows(got)
    assert rows(reviews.load_reviewers(spark, data), "user_id", "n_friends", "n_elite_years") == [
        ("u1", 3, 2), ("u2", 0, 0), ("u3", 1, 0), ("u4", 0, 0)]


def test_profile_and_its_report(spark, data, tmp_path):
    got = reviews.review_profile(spark, data, str(tmp_path / "p")).first()
    # The edit of r1 has no useful vote, and r7's current stars are null.
    assert (got["n_review_useful"], got["n_review_5_star"], got["n_characters"], got["n_user"], got["n_business"]) == (1, 1, 12, 3, 3)
    assert [tuple(x) for x in got["top20_user"]] == [("u2", 3), ("u1", 2), ("u3", 1)]
    assert spark.read.json(str(tmp_path / "p/report")).first()["n_user"] == 3


def test_state_averages_and_their_csv(spark, data, tmp_path):
    got = reviews.state_star_average(spark, data, str(tmp_path / "s"))
    assert rows(got, "rank", "state", "stars", "n") == [(1, "AA", 4.0, 2), (2, "aa ", 4.0, 1)]
    text = "".join(open(tmp_path / "s/report" / f).read() for f in sorted(os.listdir(tmp_path / "s/report")) if f.startswith("part-"))
    assert text.startswith("state,stars\nAA,4.0\n")


def test_business_rankings(spark, data):
    assert rows(reviews.business_star_average(spark, data).where("business_id = 'b1'"), "n", "mean_stars") == [(2, 4.0)]
    assert rows(reviews.category_star_average(spark, data, min_reviews=1), "category", "n") == [("Bars", 2), ("Pizza", 2)]
    assert rows(reviews.top_businesses_per_state(spark, data, k=1), "state", "business_id") == [("AA", "b1"), ("aa ", "b2")]
    assert rows(reviews.top_rated_businesses(spark, data, min_reviews=2), "business_id") == [("b1",)]


def test_monthly_trend(spark, data):
    assert rows(reviews.business_star_trend(spark, data)) == [
        ("b1", dt.date(2020, 1, 1), 1, 5.0, 1, 5.0), ("b1", dt.date(2020, 2, 1), 1, 3.0, 2, 4.0), ("b2", dt.date(2020, 1, 1), 1, 4.0, 1, 4.0)]


def test_ratings_and_cold_start(spark, data, tmp_path):
    got = ratings.load_ratings(spark, data, str(tmp_path / "r"))
    train = [("u1", "b1", 5.0), ("u1", "b2", 2.0), ("u2", "b1", 3.0)]  # a repeated pair keeps its highest rating
    assert rows(got.where("split = 'train'"), "user_id", "business_id", "rating") == train
    assert sorted(x for x in os.listdir(tmp_path / "r") if x.startswith("split")) == ["split=train", "split=valid"]
    assert rows(ratings.cold_start_predictions(spark, data), "user_id", "business_id", "prediction") == [
        ("u1", "b3", 3.5), ("u9", "b1", 4.0), ("u9", "b9", 3.0)]
    codes = {(r["kind"], r["id"]): r["idx"] for r in ratings.encode_ids(spark, data).collect()}
    assert codes == {("user", "u1"): 0, ("user", "u2"): 1, ("user", "u9"): 2, ("business", "b1"): 0, ("business", "b2"): 1,
                     ("business", "b3"): 2, ("business", "b9"): 3}


def test_sets_and_graphs(spark, data):
    assert rows(mining.reviewer_baskets(spark, data)) == [("u1", ["b1", "b2"], 2), ("u2", ["b1", "b2", "b9"], 3), ("u3", ["b2"], 1)]
    assert rows(similarity.business_user_sets(spark, data)) == [("b1", ["u1", "u2"], 2), ("b2", ["u1"], 1), ("b3", ["u2"], 1)]
    assert rows(graphs.vertex_degrees(spark, data, min_common=1)) == [("u1", 2), ("u2", 2), ("u3", 2)]
    assert rows(graphs.shortest_path_dag(spark, data, min_common=2)) == [
        ("u1", "u1", 0, []), ("u1", "u2", 1, ["u1"]), ("u2", "u1", 1, ["u2"]), ("u2", "u2", 0, [])]
    assert rows(graphs.friend_graph_components(spark, data)) == [("u1", "u1", 3), ("u2", "u1", 3), ("u3", "u1", 3), ("u4", "u4", 1)]


def test_influence_follows_links(spark, data):
    got = {r["user_id"]: (r["named_by"], r["influence"]) for r in graphs.influential_reviewers(spark, data).collect()}
    # u1 and u3 link to u2 alone: it weighs 1 + 0.85 + 0.85 where the others weigh 1.
    assert {k: v[0] for k, v in got.items()} == {"u1": 0, "u2": 2, "u3": 0, "u4": 0}
    assert got["u2"][1] == pytest.approx(2.7 / 5.7) and got["u4"][1] == pytest.approx(1 / 5.7)


def test_recommendations_leave_out_rated_businesses(spark, data, tmp_path):
    got = ratings.recommend_businesses(spark, data, factors_dir=str(tmp_path / "f"))
    assert rows(got, "user_id", "rank", "business_id") == [("u2", 1, "b2")]
    vectors = {(r["kind"], r["id"]): r["features"] for r in spark.read.parquet(str(tmp_path / "f")).collect()}
    score = sum(a * b for a, b in zip(vectors["user", "u2"], vectors["business", "b2"]))
    assert got.first()["score"] == pytest.approx(score, rel=1e-5)


def test_interactions_from_files(spark, tmp_path):
    # Made-up lines: one JSON record lacks its end, one rating is empty, one missing, one no number, headers are repeated.
    (tmp_path / "review.json").write_text(
        '{"review_id":"r1","user_id":"u1","business_id":"b1","stars":4.0,"text":"two\\nlines \\"here\\""}\n'
        '{"review_id":"r2","user_id":"u2","business_id":"b1","stars":2.0\n'
        '{"review_id":"r3","user_id":"u3","text":"no stars"}\n')
    (tmp_path / "ratings.csv").write_text("user_id,business_id,stars\nu1,b1, 5\nuser_id,business_id,stars\nu2,b2,\nu2,b3,2.5\nu2,b3,2.5\n\nu4,b4\n\"u5\", b5 ,good\n")
    got = import_interactions(spark, str(tmp_path / "review.json"), {"shop": str(tmp_path / "ratings.csv")}, str(tmp_path / "out"))
    assert rows(got) == [("review", "u1", "b1", 4.0, 'two\nlines "here"'), ("review", "u3", None, None, "no stars"),
                         ("shop", "u1", "b1", 5.0, None), ("shop", "u2", "b3", 2.5, None), ("shop", "u2", "b3", 2.5, None)]
    aside = spark.read.parquet(str(tmp_path / "out/status=set_aside"))
    assert [(s, line.strip()[:14]) for s, line in rows(aside, "source", "line")] == [("review", '{"review_id":"'), ("shop", '"u5", b5 ,good'), ("shop", "u2,b2,"), ("shop", "u4,b4")]
