"""A stored word index of texts, and search by BM25 that reads only the index.

The index has a row for each word and text that holds it. Each of its files covers some of the texts,
in order of words, so that a search skips the parts that hold none of the asked words. Texts are
indexed where they are: nothing is shuffled, and a word that most texts hold spreads over all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# How soon repeated words stop adding to a score, and how much a text's length counts.
K1, B = 1.2, 0.75
SCORE_DIGITS = 6


def words_of(text: str) -> Column:
    """Longest runs of letters and digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def write_index(texts: DataFrame, key: str, text: str, path: str) -> None:
    """Store the index of ``texts`` in the new folder ``path``. Texts that are null or without a word are left out.

    ``postings`` holds ``word``, ``key``, how often the text has the word (``times``), the text's
    number of words (``length``) and whether it begins with this one (``leads``), which one row
    of every text does. ``totals`` holds the number of texts and their mean length.
    """
    # Sorted, equal words stand together: a word's occurrences reach from its place to the next word's.
    words = (texts.select(key, words_of(text).alias("_words")).where(F.size("_words") > 0)
             .select(key, F.col("_words")[0].alias("_first"), F.array_sort("_words").alias("_words"))
             .select("*", F.size("_words").cast("long").alias("length")))
    starts = words.withColumn("_starts", F.expr("filter(sequence(0, size(_words) - 1), i -> i = 0 OR _words[i] != _words[i - 1])"))
    postings = starts.select(key, "length", F.expr("""inline(transform(_starts, (s, j) -> named_struct(
        'word', _words[s], 'times', coalesce(get(_starts, j + 1), length) - s, 'leads', _words[s] = _first)))"""))
    postings.select("word", key, "length", "times", "leads").sortWithinPartitions("word", key).write.parquet(f"{path}/postings")
    stored = texts.sparkSession.read.parquet(f"{path}/postings")
    (stored.agg(F.count_if("leads").alias("texts"), (F.sum("times") / F.count_if("leads")).alias("mean_length"))
     .write.parquet(f"{path}/totals"))


def search(spark: SparkSession, path: str, key: str, phrases: list[str], k: int = 10) -> DataFrame:
    """The ``k`` texts that match each phrase best: ``phrase, rank, key, score``; ties by ``key``.

    Only texts with at least one of a phrase's words match. Order and repetition of its words
    don't matter. Scores are ranked as rounded to ``SCORE_DIGITS`` decimals.
    """
    asked = (spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
             .select("phrase", F.explode(F.array_distinct(words_of("phrase"))).alias("word")))
    texts, mean_length = spark.read.parquet(f"{path}/totals").first()
    wanted = sorted({r["word"] for r in asked.collect()})
    found = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(wanted))
    held = found.groupBy("word").agg(F.count("*").alias("held"))
    rarity = asked.join(held, "word").select("phrase", "word", F.log(1 + (texts - F.col("held") + 0.5) / (F.col("held") + 0.5)).alias("rarity"))
    length = 1 - B + B * F.col("length") / F.lit(mean_length)
    part = F.col("rarity") * (K1 + 1) * F.col("times") / (F.col("times") + K1 * length)
    scored = found.join(rarity, "word").groupBy("phrase", key).agg(F.sum(part).alias("score"))
    best = Window.partitionBy("phrase").orderBy(F.round("score", SCORE_DIGITS).desc(), key)
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("phrase", "rank", key, "score")
