"""From raw documents to training sequences.

Five stages, each working on all that the stage before it kept: toxic documents go, poor ones
go, of near-equal documents one stays, documents that quote the benchmark go, and the rest is
tokenized and packed. Classifiers learn from the labels in the data folder, as far as they
name documents of the stage's own input. Stages pass documents on with all their columns.

    from corpus_pipeline import run
    run(spark, "/data/crawl").write.parquet("/out/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm import decontamination, jaccard_join, jobs, packing, quality, toxicity
from revmine.llm.samples import labelled_texts
from revmine.session import work_path

# Documents are copies if they share this percentage of their passages of so many words.
COPY_WORDS = 5
COPY_PERCENT = 80


def _rows(docs: DataFrame) -> DataFrame:
    """``row`` (all columns but the text, whatever they are called) and ``text``."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text")


def _documents(rows: DataFrame, like: DataFrame, row: str = "row") -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col(f"{row}.`{c}`") for c in like.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = jobs.toxicity_model(docs, jobs.table(spark, data_dir, "labels"))
    return _documents(toxicity.score_toxicity(_rows(docs), model, keep_text=True).where("predicted = 0"), docs)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all, if no label tells good from poor."""
    texts, good, share = labelled_texts(docs, jobs.table(spark, data_dir, "labels"), "quality")
    if not len(good):
        return docs
    network = quality.train(texts, good, share, quality.word_vectors(docs))
    return _documents(quality.score_quality(_rows(docs), network, keep_text=True).where("predicted = 1"), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-equal documents the one with the smallest id; missing ids come last.

    Rows are told apart by id and text, as ids may be missing or repeated. Equal rows count once.
    """
    code = lambda c: F.coalesce(F.md5(F.col(c).cast("string").cast("binary")), F.lit("-"))
    key = F.concat(code("doc_id"), code("text"))
    groups = jaccard_join.near_duplicates(docs.select(key.alias("key"), "text"), "key", width=COPY_WORDS, percent=COPY_PERCENT)
    rows = docs.select(key.alias("key"), F.col("doc_id").alias("id")).distinct()
    first = (groups.select(F.col("doc_id").alias("key"), "component_id").distinct().join(rows, "key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first")).select("first.key"))
    kept = docs.select(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return kept.join(first, "key", "left_semi").dropDuplicates(["key"]).select(*(F.col(f"row.`{c}`") for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontamination.find_test_items(_rows(docs), jobs.table(spark, data_dir, "benchmark"), doc_id="row", keep_text=True)
    return _documents(found.where("n_hit = 0"), docs, "doc_id")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces in training sequences."""
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near duplicates", drop_copies),
          ("decontamination", drop_contaminated), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Each stage's result is written to the shared work folder and read from there by the next,
    so a lost executor costs no more than tasks of one stage.
    """
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
