"""Jobs that apply the text operators to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one row for each document, page, piece or
match of the whole table. Models learn only from rows outside a held-out fold, which is
chosen by the CRC-32 of the row's id, so that every answer can be judged on unseen rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm import (alignment, chunked_encoding, decontamination, jaccard_join, language_id, language_model, packing, quality,
                         token_counts, toxicity, url_filter, vector_search)
from revmine.llm.samples import labelled_texts
from revmine.llm.text import fold

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, with the columns it has."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A toxicity model learned from all given documents that are labelled."""
    return toxicity.train(*labelled_texts(documents, labels, "toxic"))


def quality_network(documents: DataFrame, labels: DataFrame, corpus: DataFrame) -> quality.Network:
    """A quality classifier learned from labelled documents, with word vectors of the corpus."""
    return quality.train(*labelled_texts(documents, labels, "quality"), quality.word_vectors(corpus))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the documents outside fold 1 of 3."""
    docs = table(spark, data_dir, "documents").select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "text")
    return toxicity.score_toxicity(docs, toxicity_model(docs.where(~F.col("held_out")), table(spark, data_dir, "labels")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, learned from the documents outside fold 2 of 4."""
    docs = table(spark, data_dir, "documents").select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "text")
    return quality.score_quality(docs, quality_network(docs.where(~F.col("held_out")), table(spark, data_dir, "labels"), docs))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page of the crawl may be kept, going by its URL."""
    return url_filter.filter_urls(table(spark, data_dir, "pages"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the text of every document is, learned from those outside fold 1 of 5."""
    docs = table(spark, data_dir, "documents").select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "text")
    return language_model.score_texts(docs, language_model.learn(docs.where(~F.col("held_out"))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside fold 1 of 3."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    model = language_id.learn(docs.where(~F.col("held_out")).select("text", "lang"))
    return language_id.identify(docs, model)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    found = decontamination.find_test_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces laid into training sequences."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file())


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    pieces = token_counts.read_pieces(tokenizer_file())
    return token_counts.count_tokens(table(spark, data_dir, "documents"), pieces, pieces)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.top_matches(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return jaccard_join.near_duplicates(table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return chunked_encoding.encode_texts(table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER), with_ids=False)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ids of a byte-level and of a piece vocabulary match in every document."""
    return alignment.align_documents(table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
