"""The word index is built where the texts are, and searches read all of its files."""

from pyspark.sql import functions as F

from revmine.operators import text_search


def test_each_text_is_indexed_in_one_file(spark, tmp_path):
    texts = [(f"t{i:02d}", f"Word{i % 7} and and other{i}, Word{i % 7}") for i in range(40)] + [("none", None), ("bare", " ... ")]
    frame = spark.createDataFrame(texts, "id string, text string").repartition(3, "id")
    text_search.write_index(frame, "id", "text", f"{tmp_path}/index")
    postings = spark.read.parquet(f"{tmp_path}/index/postings")
    files = postings.select("id", F.input_file_name().alias("file")).distinct().groupBy("id").agg(F.count("*").alias("files")).collect()
    assert len(files) == 40 and {r["files"] for r in files} == {1}
    rows = {tuple(r) for r in postings.where("id = 't08'").select("word", "length", "times", "leads").collect()}
    assert rows == {("word1", 5, 2, True), ("and", 5, 2, False), ("other8", 5, 1, False)}
    found = text_search.search(spark, f"{tmp_path}/index", "id", ["WORD3"], k=3).orderBy("rank").collect()
    assert [r["id"] for r in found] == ["t03", "t10", "t17"]
