"""One table of user-business interactions from raw export files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmine.functions.columns import parse_rating
from revmine.operators.ratings import drop_header_rows
from revmine.sources import schemas, sinks
from revmine.sources.tables import read_csv_lines, read_json_lines

COLUMNS = ["source", "user_id", "business_id", "stars", "text"]
_BROKEN = "_corrupt_record"


def _lines(rows: DataFrame, source: str, stars: Column, text: Column, bad_line: Column) -> DataFrame:
    status = F.when(bad_line.isNull(), "read").otherwise("set_aside")
    return rows.select(F.lit(source).alias("source"), "user_id", "business_id", stars.alias("stars"), text.alias("text"),
                       bad_line.alias("line"), status.alias("status"))


def import_interactions(spark: SparkSession, review_json: str, rating_csv: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Reviews (JSON lines) and ratings (CSV files by source name) as one table of interactions.

    Repeated header lines of the CSV files are dropped. Broken JSON lines, CSV lines with too few or
    too many fields, and ratings that are empty or not a number are set aside. Files are parsed once: both kinds of line are stored
    in ``out_dir``, or a fresh work folder, under ``status=read`` and ``status=set_aside``, the
    latter with the ``line`` as received. Returns the interactions that were read.
    """
    reviews = read_json_lines(spark, review_json, T.StructType([*schemas.REVIEW, T.StructField(_BROKEN, T.StringType())]), "PERMISSIVE")
    lines = _lines(reviews, "review", F.col("stars"), F.col("text"), F.col(_BROKEN))
    for source, path in rating_csv.items():
        rows = drop_header_rows(read_csv_lines(spark, path))
        bad = F.when(parse_rating().isNull() | ~F.col("complete"), F.col("line"))
        lines = lines.unionByName(_lines(rows, source, parse_rating(), F.lit(None).cast("string"), bad))
    return sinks.save_table(lines, "interactions", out_dir, partition_by="status").where("status = 'read'").select(*COLUMNS)
