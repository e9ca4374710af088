"""The city gazetteer: nested records flattened to a lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.sources.tables import CITIES, read_table


def flatten_gazetteer(cities: DataFrame) -> DataFrame:
    """``(ord, name, country_code)`` per record; nothing dropped, names kept verbatim."""
    return cities.select(
        F.col("file_ord").alias("ord"),
        F.col("fields.name").alias("name"),
        F.col("fields.country_code").alias("country_code"),
    )


def load_gazetteer(spark: SparkSession, base: str) -> DataFrame:
    """Read the stored gazetteer records with their fixed nested schema."""
    return flatten_gazetteer(read_table(spark, base, "cities"))


def read_gazetteer_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a gazetteer delivered as one JSON array of records.

    A single multi-line JSON file is read as one partition, so the position
    of each record in the file is its row number in that partition.
    """
    raw = spark.read.schema(CITIES).option("multiLine", True).json(path)
    with_ord = raw.withColumn("file_ord", F.coalesce(F.col("file_ord"), F.monotonically_increasing_id() + 1))
    return flatten_gazetteer(with_ord)
