"""Readers for the raw tables, each with its declared schema.

A data folder holds one Parquet dataset per table (``review.parquet``, ``business.parquet``,
...). Reading with the declared schema means no inference pass, and Catalyst can still
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmine.sources import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_json_lines(spark: SparkSession, path: str, schema, mode: str = "FAILFAST") -> DataFrame:
    """One JSON record per line, parsed against ``schema`` (no inference)."""
    return spark.read.schema(schema).option("mode", mode).json(path)


def read_interactions_csv(spark: SparkSession, path: str, schema=schemas.RATING_EXPORT,
                          header: bool = False, mode: str = "FAILFAST") -> DataFrame:
    """CSV read by position into ``schema``; every value stays text until it is parsed.

    With ``header=False`` (the default) a header line is kept as a data row, so that files
    concatenated with repeated headers can be cleaned with ``drop_header_rows``. An empty
    text field is read as empty text, as received, not as a missing value.
    """
    df = spark.read.schema(schema).option("header", str(header).lower()).option("mode", mode).csv(path)
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in schema.fields])


def read_csv_lines(spark: SparkSession, path: str, schema=schemas.RATING_EXPORT) -> DataFrame:
    """Each CSV line by position into a ``schema`` of text columns, with the ``line`` as received.

    ``complete`` is false for a line with too few or too many fields. An empty field is read as
    empty text, a missing one too. Empty lines are skipped.
    """
    fields = ", ".join(f"{f.name} string" for f in schema.fields)
    parsed = F.from_csv("value", F.lit(f"{fields}, _broken string"), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"})
    return (spark.read.text(path).where("trim(value) != ''").select("value", parsed.alias("_r"))
            .select(*[F.coalesce(f"_r.{f.name}", F.lit("")).alias(f.name) for f in schema.fields],
                    F.col("value").alias("line"), F.col("_r._broken").isNull().alias("complete")))


class Tables:
    """The raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLE_SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
