"""Fixed schemas and readers for the feed, its manifests and its lookups.

Every table is read with an explicit schema, so a file never decides the
types: the feed stays all-string (product keys such as ``7058.0`` are text
and are never cast) and a drifting file fails loudly instead of silently
changing a column's type. Parquet column pruning and filter pushdown apply
as usual because the readers only declare the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampType()

FEED_LINES = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("make_text", S),
        T.StructField("type_name", S),
        T.StructField("type_name_full", S),
        T.StructField("model_text", S),
        T.StructField("model_type_text", S),
        T.StructField("attribute_name", S),
        T.StructField("attribute_value", S),
        T.StructField("entity_id", S),
        T.StructField("supplier_id", L),
        T.StructField("delivery_id", L),
        T.StructField("line_no", L),
        T.StructField("sent_at", TS),
        T.StructField("received_at", TS),
    ]
)

FEED_JSON = T.StructType(
    [
        T.StructField("delivery_id", L),
        T.StructField("line_no", L),
        T.StructField("line", S),
    ]
)

DELIVERIES = T.StructType(
    [
        T.StructField("delivery_id", L),
        T.StructField("supplier_id", L),
        T.StructField("file_name", S),
        T.StructField("created_at", TS),
        T.StructField("received_at", TS),
        T.StructField("declared_lines", L),
        T.StructField("landing", S),
    ]
)

SUPPLIERS = T.StructType(
    [
        T.StructField("supplier_id", L),
        T.StructField("supplier_name", S),
        T.StructField("country_code", S),
        T.StructField("feed_language", S),
        T.StructField("onboarded_at", TS),
        T.StructField("active", T.BooleanType()),
    ]
)

CITY_FIELDS = T.StructType(
    [
        T.StructField("name", S),
        T.StructField("ascii_name", S),
        T.StructField("alternate_names", T.ArrayType(S)),
        T.StructField("country_code", S),
        T.StructField("population", L),
        T.StructField("timezone", S),
    ]
)

CITIES = T.StructType(
    [
        T.StructField("geoname_id", L),
        T.StructField("recordid", S),
        T.StructField("fields", CITY_FIELDS),
        T.StructField("record_timestamp", TS),
        T.StructField("file_ord", L),
    ]
)

COLOUR_TERMS = T.StructType([T.StructField("source", S), T.StructField("target", S)])

CATALOGUE = T.StructType(
    [
        T.StructField("product_key", S),
        T.StructField("supplier_id", L),
        T.StructField("make", S),
        T.StructField("model", S),
        T.StructField("model_variant", S),
        T.StructField("city", S),
        T.StructField("country", S),
        T.StructField("color", S),
        T.StructField("condition", S),
        T.StructField("manufacture_year", S),
        T.StructField("manufacture_month", S),
        T.StructField("mileage", S),
        T.StructField("price_on_request", S),
        T.StructField("fuel_consumption_unit", S),
        T.StructField("updated_at", TS),
        T.StructField("is_active", T.BooleanType()),
    ]
)

SCHEMAS = {
    "feed_lines": FEED_LINES,
    "feed_json": FEED_JSON,
    "deliveries": DELIVERIES,
    "suppliers": SUPPLIERS,
    "cities": CITIES,
    "colour_terms": COLOUR_TERMS,
    "catalogue": CATALOGUE,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the known tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy handles on the tables of one feed folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
