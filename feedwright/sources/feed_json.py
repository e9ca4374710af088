"""Raw JSON deliveries: parse with a fixed all-string schema, then validate.

Spark's JSON reader parses each line against the fixed nine-field schema.
It re-renders JSON numbers through ``double`` (``600000004.0`` would become
``6.00000004E8``), while a product key must keep the exact text it was sent
with. So numbers are put in quotes before a line is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.profile import VEHICLE_ATTRIBUTES

# JSON keys of one raw feed line, in schema order, and the column each becomes.
JSON_KEYS = (
    ("ID", "ID"),
    ("MakeText", "MakeText"),
    ("TypeName", "TypeName"),
    ("TypeNameFull", "TypeNameFull"),
    ("ModelText", "ModelText"),
    ("ModelTypeText", "ModelTypeText"),
    ("Attribute Names", "attribute_names"),
    ("Attribute Values", "attribute_values"),
    ("entity_id", "entity_id"),
)

LINE_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k, _ in JSON_KEYS])
_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A JSON string (its content is group 1) or a number (group 2) that is no key. What is
# not a whole JSON number leaves something outside the quotes, and the line stays invalid.
_STRING_OR_NUMBER = r'"((?s:[^"\\]*+(?:\\.[^"\\]*+)*+))"|(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*+:)'
_BLANK = r"^\s*$"


def parse_feed_json(raw: DataFrame, line: str = "line", keep: tuple[str, ...] = ("delivery_id", "line_no")) -> DataFrame:
    """One row per non-blank line: ``keep`` columns, the nine fields and ``is_object``.

    Strings are decoded, numbers keep their exact text, absent keys and
    JSON nulls give NULL; a line that is not one JSON object gives NULL in
    every field and ``is_object`` false.
    """
    src = raw.where(~F.col(line).rlike(_BLANK))
    quoted = F.regexp_replace(line, _STRING_OR_NUMBER, '"$1$2"')
    # The line is the first of two elements of an array. The second holds a hash of the
    # line, which the line itself can't contain: so nothing follows its one object.
    key, mark = JSON_KEYS[0][0], F.xxhash64(line).cast("string")
    both = F.concat(F.lit("["), quoted, F.lit(f', {{"{key}": "'), mark, F.lit('"}]'))
    parsed = src.select(*keep, mark.alias("mark"), F.from_json(both, T.ArrayType(LINE_SCHEMA), _OPTIONS).alias("j"))
    first, last = F.get("j", F.lit(0)), F.get("j", F.lit(1))
    is_object = F.coalesce((F.size("j") == 2) & first.isNotNull() & (last.getField(key) == F.col("mark")), F.lit(False))
    return parsed.select(*keep, *[F.when(is_object, first.getField(k)).alias(c) for k, c in JSON_KEYS], is_object.alias("is_object"))


def quarantine_reason(parsed: DataFrame, attributes=VEHICLE_ATTRIBUTES) -> DataFrame:
    """Add ``reason`` (first failing rule, NULL if valid) and ``status``."""
    regular = F.array(*[F.lit(a) for a in attributes])
    folded = F.array(*[F.lit(a.lower()) for a in attributes])
    name = F.col("attribute_names")
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(F.col("ID").isNull(), F.lit("no_id"))
        .when(name.isNull(), F.lit("no_attribute_name"))
        .when(~F.array_contains(regular, name) & F.array_contains(folded, F.lower(name)), F.lit("name_case_collision"))
    )
    return parsed.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    )


def as_feed_lines(valid: DataFrame) -> DataFrame:
    """Parsed JSON lines renamed to the feed-line columns used by the stages."""
    return valid.select(
        F.col("ID").alias("id"),
        F.col("MakeText").alias("make_text"),
        F.col("TypeName").alias("type_name"),
        F.col("TypeNameFull").alias("type_name_full"),
        F.col("ModelText").alias("model_text"),
        F.col("ModelTypeText").alias("model_type_text"),
        F.col("attribute_names").alias("attribute_name"),
        F.col("attribute_values").alias("attribute_value"),
        F.col("entity_id"),
        *[c for c in valid.columns if c in ("delivery_id", "line_no")],
    )


def scan_feed(spark, path: str) -> DataFrame:
    """Read JSON-lines feed files (one object per line) with the fixed schema.

    Files are read as text and parsed like stored raw lines, so numbers keep
    their exact text and malformed lines stay visible (``is_object`` false)
    instead of vanishing. ``source_file`` names each line's file.
    """
    raw = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file"))
    return parse_feed_json(raw, keep=("source_file",))
