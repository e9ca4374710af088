"""Dictionary and gazetteer lookups as joins.

Lookups are resolved once per distinct value and joined back, so the
expensive part (a dictionary probe, a fuzzy match) scales with the number of
distinct texts, not with the number of rows that carry them. Join strategy
is left to Catalyst and adaptive execution, which broadcast a side only when
its measured size is under the broadcast threshold and otherwise shuffle
(with skew splitting for hot keys).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import capitalize_words, strip_marker
from feedwright.operators.reshape import q


def translate_column(df: DataFrame, column: str, dictionary: DataFrame, output: str, marker: str | None = None, source: str = "source", target: str = "target") -> DataFrame:
    """Translate ``column`` through ``dictionary`` into ``output`` and drop ``column``.

    The marker is stripped first; a text with no dictionary entry is kept;
    each space-separated word is then capitalised. NULL stays NULL. The
    dictionary must be unique on ``source``.
    """
    stripped = strip_marker(q(column), marker) if marker else q(column)
    tmp = "__stripped"
    d = dictionary.select(F.col(source).alias("__src"), F.col(target).alias("__tgt"))
    joined = df.withColumn(tmp, stripped).join(d, F.col(tmp) == F.col("__src"), "left")
    out = joined.withColumn(output, capitalize_words(F.coalesce(F.col("__tgt"), F.col(tmp)), " "))
    return out.drop(tmp, "__src", "__tgt", column)


def last_per_key(records: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """One row per non-NULL ``key``: ``value`` of the record with the greatest
    ``order``, that greatest order and the number of records."""
    return (
        records.where(q(key).isNotNull())
        .groupBy(q(key).alias(key))
        .agg(
            F.max(F.struct(q(order).alias("o"), q(value).alias("v"))).alias("__last"),
            F.count(F.lit(1)).alias("records"),
        )
        .select(q(key), F.col("__last.v").alias(value), F.col("__last.o").alias(order), "records")
    )


def gazetteer_last_per_name(gazetteer: DataFrame) -> DataFrame:
    """``(name, country_code, ord, records)``: the last record of each exact name wins."""
    return last_per_key(gazetteer, "name", "country_code", "ord")


def lookup_exact(texts: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Add ``matched`` and ``country`` for an exact (verbatim) name hit."""
    n = names.select(F.col("name").alias("__name"), F.col("country_code").alias("__cc"))
    joined = texts.join(n, q(column) == F.col("__name"), "left")
    return joined.select(
        *[q(c) for c in texts.columns],
        F.col("__name").isNotNull().alias("matched"),
        F.col("__cc").alias("country"),
    )


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal to NULL."""
    return ~a.eqNullSafe(b)
