"""Long (one line per product attribute) to wide (one row per product) and back.

The pivot is a single aggregation grouped by the product key: one shuffle,
with map-side partial aggregation, so a product that is re-sent thousands of
times (a hot key) reaches the final aggregate as one partial row per input
partition rather than as all of its lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """Column by exact name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def check_names(names: Sequence[str], reserved: Sequence[str] = ()) -> None:
    """Reject output names that collide ignoring case (Spark resolves names
    case-insensitively by default)."""
    seen: dict[str, str] = {}
    for n in list(reserved) + list(names):
        if n is None:
            raise ValueError("column names must not be NULL")
        folded = n.lower()
        if folded in seen:
            raise ValueError(f"column names collide: {seen[folded]!r} and {n!r}")
        seen[folded] = n


def attribute_slice(feed: DataFrame, attribute: str, key: str = "id", name: str = "attribute_name", value: str = "attribute_value") -> DataFrame:
    """Lines of one attribute as ``(key, <attribute>)``; repeats and NULL keys kept."""
    return feed.where(q(name) == F.lit(attribute)).select(q(key), q(value).alias(attribute))


def discover_attributes(feed: DataFrame, name: str = "attribute_name") -> DataFrame:
    """Distinct non-NULL attribute names (exact text)."""
    return feed.select(q(name).alias("attribute_name")).where(F.col("attribute_name").isNotNull()).distinct()


def attribute_coverage(feed: DataFrame, key: str = "id", name: str = "attribute_name") -> DataFrame:
    """Per attribute: lines, products carrying it, the product total, missing
    products, completeness and repeated lines."""
    keyed = feed.where(q(key).isNotNull())
    total = keyed.agg(F.count_distinct(q(key)).alias("product_total"))
    per = (
        keyed.where(q(name).isNotNull())
        .groupBy(q(name).alias("attribute_name"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(q(key)).alias("products"))
    )
    # ``total`` is a single row: attaching it is a broadcast of one value.
    out = per.crossJoin(F.broadcast(total))
    return out.select(
        "attribute_name",
        "lines",
        "products",
        "product_total",
        (F.col("product_total") - F.col("products")).alias("missing"),
        (F.col("product_total") == F.col("products")).alias("complete"),
        (F.col("lines") - F.col("products")).alias("repeated"),
    )


def missing_attributes(feed: DataFrame, key: str = "id", name: str = "attribute_name") -> DataFrame:
    """Every (product, attribute) pair absent from the feed.

    Each product's present names are gathered once (bounded by the number of
    distinct attribute names) and compared with the feed-wide name set, a
    single row attached by broadcast.
    """
    keyed = feed.where(q(key).isNotNull()).select(q(key).alias("id"), q(name).alias("attribute_name"))
    present = keyed.groupBy("id").agg(F.collect_set("attribute_name").alias("present"))
    # Names count wherever they occur, also on lines without a product id.
    names = feed.agg(F.collect_set(q(name)).alias("all_names"))
    return (
        present.crossJoin(F.broadcast(names))
        .select("id", F.explode(F.array_except("all_names", "present")).alias("attribute_name"))
    )


def fill_missing(feed: DataFrame, fill: str | None = "Null", key: str = "id", name: str = "attribute_name", value: str = "attribute_value") -> DataFrame:
    """The long feed plus one ``fill`` row for every missing (product, attribute)."""
    lines = feed.where(q(key).isNotNull() & q(name).isNotNull()).select(
        q(key).alias("id"), q(name).alias("attribute_name"), q(value).alias("attribute_value")
    )
    filler = missing_attributes(feed, key, name).withColumn("attribute_value", F.lit(fill).cast("string"))
    return lines.unionByName(filler)


def column_names(names: Sequence[str], reserved: Sequence[str] = ()) -> dict[str, str]:
    """A column name for each attribute name, unique ignoring case.

    A name keeps its text if it can. One that is blank, or differs only in
    case from an earlier or reserved name, gets a number.
    """
    used = {r.lower() for r in reserved}
    columns = {}
    for name in sorted(names):
        stem = name if name.strip() else "attribute"
        column, number = stem, 1
        while column.lower() in used:
            number += 1
            column = f"{stem}_{number}"
        used.add(column.lower())
        columns[name] = column
    return columns


def pivot_attributes(
    feed: DataFrame,
    attributes: Sequence[str] | Mapping[str, str],
    key: str = "id",
    name: str = "attribute_name",
    value: str = "attribute_value",
    header: Sequence[str] = (),
    fill: str | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per non-NULL key with one column per listed attribute.

    ``attributes`` may map each name to the column it fills. ``extra`` holds
    further named aggregates over a product's lines, kept as last columns.
    Header columns come from the product's greatest header tuple (NULL
    lowest). An attribute column holds the greatest non-NULL value of the
    product's lines with that exact name, NULL if all of them are NULL, and
    ``fill`` when the product has no such line at all.
    """
    outputs = list(attributes.values() if isinstance(attributes, Mapping) else attributes)
    check_names(outputs, [key, *header])
    columns = dict(zip(attributes, outputs))
    aggs = list(extra)
    if header:
        aggs.append(F.max(F.struct(*[q(h) for h in header])).alias("__header"))
    for a, column in columns.items():
        hit = q(name) == F.lit(a)
        v = F.max(F.when(hit, q(value)))
        if fill is not None:
            v = F.when(F.max(hit), v).otherwise(F.lit(fill))
        aggs.append(v.alias(column))
    wide = feed.where(q(key).isNotNull()).groupBy(q(key).alias(key)).agg(*aggs)
    kept = wide.columns[1 : 1 + len(extra)]
    cols = [q(key)] + [F.col("__header")[h].alias(h) for h in header] + [q(c) for c in (*outputs, *kept)]
    return wide.select(*cols)


def attach_attributes(feed: DataFrame, wide: DataFrame, attributes: Sequence[str], key: str = "id", name: str = "attribute_name", value: str = "attribute_value") -> DataFrame:
    """Every line (non-NULL key and name) with its product's attribute columns."""
    lines = feed.where(q(key).isNotNull() & q(name).isNotNull()).select(
        q(key).alias(key), q(name).alias("attribute_name"), q(value).alias("attribute_value")
    )
    # Stored first, the wide table comes to the join with a shuffle of its own, and adaptive execution can split a hot key.
    cols = wide.select(q(key), *[q(a) for a in attributes]).checkpoint(eager=True)
    return lines.join(cols, on=key, how="inner")


def dedup_rows(df: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """Drop the listed columns, then exact duplicate rows (NULL equals NULL)."""
    return df.drop(*drop).distinct()
