"""Feed quality checks: repeats, conflicts, drift, profiles and reconciliation.

All checks are aggregations with map-side partial aggregation; none gathers a
group's rows in one place. Distinct counts are computed as a distinct on the
(group, value) pair followed by a count, which Spark plans as two partial
aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.operators.reshape import q

def duplicate_lines(feed: DataFrame) -> DataFrame:
    """Per delivery with repeats: rows minus distinct rows."""
    per_row = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("delivery_id")
        .agg(F.sum(F.col("n") - 1).alias("repeated"))
        .where(F.col("repeated") > 0)
    )


def header_conflicts(feed: DataFrame, header: Sequence[str], key: str = "id") -> DataFrame:
    """Products whose lines carry more than one distinct header tuple."""
    keyed = feed.where(q(key).isNotNull())
    per_header = keyed.groupBy(q(key).alias(key), *[q(h) for h in header]).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_header.groupBy(key)
        .agg(F.count(F.lit(1)).alias("headers"), F.sum("n").alias("lines"))
        .where(F.col("headers") > 1)
    )


def value_conflicts(feed: DataFrame, key: str = "id", name: str = "attribute_name", value: str = "attribute_value") -> DataFrame:
    """(product, attribute) pairs with several distinct non-NULL values, and the greatest."""
    lines = feed.where(q(key).isNotNull() & q(name).isNotNull() & q(value).isNotNull())
    distinct = lines.select(q(key).alias("id"), q(name).alias("attribute_name"), q(value).alias("v")).distinct()
    return (
        distinct.groupBy("id", "attribute_name")
        .agg(F.count(F.lit(1)).alias("values"), F.max("v").alias("kept"))
        .where(F.col("values") > 1)
    )


def attribute_name_collisions(feed: DataFrame, name: str = "attribute_name") -> DataFrame:
    """Names that differ only in case or surrounding white space."""
    per_name = feed.where(q(name).isNotNull()).groupBy(q(name).alias("raw")).agg(F.count(F.lit(1)).alias("lines"))
    folded = per_name.withColumn("folded", F.lower(F.regexp_replace("raw", r"^\s+|\s+$", "")))
    return (
        folded.groupBy("folded")
        .agg(F.sort_array(F.collect_list("raw")).alias("variants"), F.sum("lines").alias("lines"))
        .where(F.size("variants") > 1)
    )


def feed_profile(feed: DataFrame, name: str = "attribute_name", value: str = "attribute_value") -> DataFrame:
    """Per attribute: lines, NULL, filler and empty values, distinct values, longest text."""
    v = q(value)
    named = feed.where(q(name).isNotNull()).select(q(name).alias("attribute_name"), v.alias("v"))
    counts = named.groupBy("attribute_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("v").isNull()).alias("null_values"),
        F.count_if(F.col("v").isin("Null", "null")).alias("filler_values"),
        F.count_if(F.col("v") == "").alias("empty_values"),
        F.max(F.length("v")).alias("max_length"),
    )
    distinct = (
        named.where(F.col("v").isNotNull()).distinct().groupBy("attribute_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    out = counts.join(distinct, "attribute_name", "left")
    return out.select(
        "attribute_name",
        "lines",
        "null_values",
        "filler_values",
        "empty_values",
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def delivery_reconciliation(deliveries: DataFrame, feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Declared against landed line counts per delivery."""
    parsed = feed.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("parsed_lines"))
    raw_counts = raw.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("raw_lines"))
    d = deliveries.join(parsed, "delivery_id", "left").join(raw_counts, "delivery_id", "left")
    actual = (
        F.when(F.col("landing") == "parsed", F.coalesce("parsed_lines", F.lit(0)))
        .when(F.col("landing") == "raw", F.coalesce("raw_lines", F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
    )
    d = d.withColumn("actual_lines", actual)
    status = (
        F.when(F.col("declared_lines").isNull(), F.lit("undeclared"))
        .when(F.col("declared_lines") == F.col("actual_lines"), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return d.select("delivery_id", "supplier_id", "declared_lines", "actual_lines", status.alias("status"))


def lag_hours(later: str, earlier: str):
    """Difference of two timestamps in hours, as a double (microsecond exact)."""
    micros = F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))
    return micros / F.lit(3_600_000_000.0)


def late_deliveries(deliveries: DataFrame, hours: float = 24.0) -> DataFrame:
    """Deliveries received more than ``hours`` after they were created."""
    lag = lag_hours("received_at", "created_at")
    return deliveries.select("delivery_id", "supplier_id", lag.alias("lag_hours")).where(F.col("lag_hours") > hours)


def late_lines(feed: DataFrame, hours: float = 24.0) -> DataFrame:
    """Lines received more than ``hours`` after the supplier wrote them."""
    lag = lag_hours("received_at", "sent_at")
    return feed.select("delivery_id", "line_no", "id", "supplier_id", lag.alias("lag_hours")).where(F.col("lag_hours") > hours)


def json_unknown_keys(parsed_objects: DataFrame, known: Sequence[str]) -> DataFrame:
    """Top-level keys outside ``known`` with line and delivery counts.

    ``parsed_objects`` holds ``delivery_id`` and ``keys`` (array of the
    top-level keys of each valid JSON object line).
    """
    known_arr = F.array(*[F.lit(k) for k in known])
    per_line = parsed_objects.select("delivery_id", F.explode_outer(F.array_distinct(F.array_except("keys", known_arr))).alias("json_key"))
    per_line = per_line.where(F.col("json_key").isNotNull())
    return per_line.groupBy("json_key").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("delivery_id").alias("deliveries"))


def supplier_onboarding(suppliers: DataFrame, deliveries: DataFrame, feed: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Per supplier: deliveries, lines, products and products with every regular attribute."""
    dcount = deliveries.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("deliveries"))
    lines = feed.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("lines"))
    regular = F.array(*[F.lit(a) for a in attributes])
    per_product = (
        feed.where(F.col("id").isNotNull())
        .groupBy("supplier_id", "id")
        .agg(F.count_distinct(F.when(F.array_contains(regular, F.col("attribute_name")), F.col("attribute_name"))).alias("names"))
    )
    products = per_product.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("products"), F.count_if(F.col("names") == len(attributes)).alias("complete_products")
    )
    out = suppliers.select("supplier_id", "supplier_name").join(dcount, "supplier_id", "left").join(lines, "supplier_id", "left").join(products, "supplier_id", "left")
    return out.select(
        "supplier_id",
        "supplier_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("deliveries", "lines", "products", "complete_products")],
    )


def supplier_attribute_coverage(feed: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Per supplier and regular attribute: share of the supplier's products carrying it."""
    keyed = feed.where(F.col("id").isNotNull())
    products = keyed.groupBy("supplier_id").agg(F.count_distinct("id").alias("products"))
    names = F.array(*[F.lit(a) for a in attributes])
    grid = products.select("supplier_id", "products", F.explode(names).alias("attribute_name"))
    carrying = (
        keyed.where(F.col("attribute_name").isin(*attributes))
        .groupBy("supplier_id", "attribute_name")
        .agg(F.count_distinct("id").alias("with_attribute"))
    )
    out = grid.join(carrying, ["supplier_id", "attribute_name"], "left")
    w = F.coalesce("with_attribute", F.lit(0)).cast("bigint")
    return out.select("supplier_id", "attribute_name", "products", w.alias("with_attribute"), (w / F.col("products")).alias("share"))


def supplier_feed_freshness(suppliers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per supplier: delivery count, first and last arrival, gaps between
    consecutive arrivals (median and longest, in hours) and hours since the
    last arrival, measured against the newest arrival of any supplier.

    The gaps come from a window over each supplier's deliveries (manifest
    rows, one per file), never over feed lines.
    """
    w = Window.partitionBy("supplier_id").orderBy("received_at", "delivery_id")
    gaps = deliveries.select(
        "supplier_id",
        "received_at",
        ((F.unix_micros("received_at") - F.unix_micros(F.lag("received_at").over(w))) / F.lit(3_600_000_000.0)).alias("gap_hours"),
    )
    per = gaps.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.median("gap_hours").alias("median_gap_hours"),
        F.max("gap_hours").alias("max_gap_hours"),
    )
    newest = deliveries.agg(F.max("received_at").alias("newest"))
    out = suppliers.select("supplier_id", "supplier_name", "active").join(per, "supplier_id", "left").crossJoin(F.broadcast(newest))
    since = (F.unix_micros("newest") - F.unix_micros("last_received_at")) / F.lit(3_600_000_000.0)
    return out.select(
        "supplier_id",
        "supplier_name",
        "active",
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        "first_received_at",
        "last_received_at",
        "median_gap_hours",
        "max_gap_hours",
        since.alias("hours_since_last"),
    )


def first_time_values(feed: DataFrame) -> DataFrame:
    """Attribute values that a supplier sends for the first time after its first delivery.

    One row per (supplier, attribute, value) with the earliest delivery that
    has it and the number of its lines there. Names and values count as exact text.
    """
    delivery = ["supplier_id", "delivery_id"]
    arrivals = feed.groupBy(*delivery).agg(F.min("received_at").alias("received_at"))
    first = arrivals.groupBy("supplier_id").agg(F.min(F.struct("received_at", "delivery_id")).alias("first"))
    # One row per delivery, stored so that the join below can split a very large delivery.
    arrivals = arrivals.join(first, "supplier_id").checkpoint(eager=True)
    values = feed.where(F.col("attribute_name").isNotNull() & F.col("attribute_value").isNotNull())
    counts = values.groupBy(*delivery, "attribute_name", "attribute_value").agg(F.count(F.lit(1)).alias("lines"))
    value = ["supplier_id", "attribute_name", "attribute_value"]
    debut = counts.join(arrivals, delivery).groupBy(*value).agg(F.min(F.struct("received_at", "delivery_id", "lines", "first")).alias("d"))
    later = debut.where(F.col("d.delivery_id") != F.col("d.first.delivery_id"))
    return later.select(*value, "d.delivery_id", "d.received_at", "d.lines")
