"""Jobs on the business directory's locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmine.operators.places import nearest_places
from revmine.sources.tables import Tables


def nearby_businesses(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` businesses nearest to each business, with their distances in kilometres."""
    return nearest_places(Tables(spark, data_dir).business, "business_id", k)
