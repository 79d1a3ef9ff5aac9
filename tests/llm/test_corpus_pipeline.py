"""The corpus pipeline: every stage keeps what it should, on odd rows too."""

import pytest

import corpus_pipeline
from revmine.llm import jobs


def test_stages_on_a_whole_folder(spark, odd):
    docs = jobs.table(spark, odd, "documents")
    labels = {r.doc_id: r for r in jobs.table(spark, odd, "labels").collect()}
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns
        left = {r.doc_id for r in out.select("doc_id").collect()}
        gone = kept - left
        assert left <= kept and gone, name
        for label, bad in (("toxic", 1), ("quality", 0)):
            if name.startswith(label[:5]):
                right = [labels[d][label] == bad for d in gone if d in labels and labels[d][label] is not None]
                assert sum(right) > 0.8 * len(right) > 0
        docs, kept = out.checkpoint(), left


def test_run_packs_what_is_left(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    left = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    assert "sequence_id" in out.columns and 0 < len(left) < jobs.table(spark, sf0001, "documents").count()


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_and_clashing_columns(spark, sf0001, empty):
    rows = [(1, None, 0.5, 1, "a b"), (2, "", None, 2, None), (3, "one two three four five", 1.0, 3, "x"), (3, "one two three four five", 1.0, 3, "x"),
            (4, "one two three four five", 1.0, 4, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, row int, `odd name` string").where("doc_id < 0" if empty else "true")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns and out.count() <= docs.count()
    kept = sorted(r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, sf0001).collect())
    assert kept == ([] if empty else [1, 2, 3])
    assert corpus_pipeline.pack(spark, docs, sf0001).count() == (0 if empty else 5)


def test_copies_with_two_changed_words_go(spark, sf0001):
    # Invented texts: 100 words, of which the copy changes two that are far apart. They share
    # 86 of 106 passages of five words (81 %), and 89 of 105 of four words (under 85 %).
    words = [f"word{i}" for i in range(100)]
    copy = [f"other{i}" if i in (30, 60) else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(copy)), (3, " ".join(f"more{i}" for i in range(100)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, sf0001).collect()) == [1, 3]


def test_copies_among_missing_and_repeated_ids(spark, sf0001):
    # Invented texts: two without an id, and an id with two texts, one of which is a copy.
    text = lambda word: " ".join(f"{word}{i}" for i in range(20))
    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (2, text("c")), (2, text("d")), (None, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {(r.doc_id, r.text[0]) for r in corpus_pipeline.drop_copies(spark, docs, sf0001).collect()}
    assert kept == {(None, "a"), (None, "b"), (1, "c"), (2, "d")}


def test_without_labels_no_document_is_poor(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id long, text string")
    assert corpus_pipeline.drop_poor(spark, docs, scratch).count() == 2
