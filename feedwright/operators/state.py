"""Current product state, catalogue merges and history.

"Latest" is a maximum over the arrival order ``(received_at, delivery_id,
line_no)``, so it is an associative, commutative reduction: it runs as one
partially aggregated ``groupBy`` and gives the same answer whether the feed
is processed at once, per delivery or as a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.text import flag_threshold, map_values, tag_contains, title_case_make
from feedwright.operators.fuzzy import lookup_country
from feedwright.operators.lookup import null_safe_differs, translate_column
from feedwright.operators.reshape import q
from feedwright.profile import VEHICLE, Profile

ORDER = ("received_at", "delivery_id", "line_no")

CATALOGUE_COLUMNS = (
    "product_key",
    "supplier_id",
    "make",
    "model",
    "model_variant",
    "city",
    "country",
    "color",
    "condition",
    "manufacture_year",
    "manufacture_month",
    "mileage",
    "price_on_request",
    "fuel_consumption_unit",
    "updated_at",
    "is_active",
)

COMPARED = (
    "make",
    "model",
    "model_variant",
    "city",
    "country",
    "color",
    "condition",
    "manufacture_year",
    "manufacture_month",
    "mileage",
    "price_on_request",
    "fuel_consumption_unit",
)


def _position(*extra: Column) -> Column:
    return F.struct(*[F.col(c) for c in ORDER], *extra)


def latest_attribute_values(feed: DataFrame) -> DataFrame:
    """Per (product, attribute): value, delivery and arrival time of the last line."""
    lines = feed.where(F.col("id").isNotNull() & F.col("attribute_name").isNotNull())
    last = lines.groupBy("id", "attribute_name").agg(F.max(_position(F.col("attribute_value").alias("v"))).alias("p"))
    return last.select("id", "attribute_name", F.col("p.v").alias("attribute_value"), F.col("p.delivery_id").alias("delivery_id"), F.col("p.received_at").alias("received_at"))


def latest_aggregates(attributes: Sequence[str]) -> list[Column]:
    """Per attribute, the position and value of a product's last line, as mergeable maxima."""
    return [F.max(F.when(F.col("attribute_name") == a, _position(F.col("attribute_value").alias("v")))).alias(f"__a_{a}") for a in attributes]


def state_aggregates(profile: Profile = VEHICLE) -> list[Column]:
    """Partial state of a product as mergeable maxima (one struct per column)."""
    header = F.struct(*[q(h) for h in profile.header])
    aggs = [
        F.max(_position(header.alias("h"), F.col("supplier_id").alias("s"))).alias("__head"),
        F.max("received_at").alias("last_received_at"),
    ]
    return aggs + latest_aggregates(profile.attributes)


def merge_aggregates(profile: Profile = VEHICLE) -> list[Column]:
    """Aggregates that merge partial states produced by :func:`state_aggregates`."""
    return [F.max("__head").alias("__head"), F.max("last_received_at").alias("last_received_at")] + [
        F.max(f"__a_{a}").alias(f"__a_{a}") for a in profile.attributes
    ]


def finish_state(partial: DataFrame, profile: Profile = VEHICLE) -> DataFrame:
    """Wide product state from merged partial state."""
    cols = [F.col("id")] + [F.col("__head.h").getField(h).alias(h) for h in profile.header]
    for a in profile.attributes:
        s = F.col(f"__a_{a}")
        cols.append(F.when(s.isNull(), F.lit(profile.fill)).otherwise(s.getField("v")).alias(a))
    cols += [F.col("__head.s").alias("supplier_id"), F.col("last_received_at")]
    return partial.select(*cols)


def partial_state(feed: DataFrame, profile: Profile = VEHICLE) -> DataFrame:
    return feed.where(F.col("id").isNotNull()).groupBy("id").agg(*state_aggregates(profile))


def latest_product_state(feed: DataFrame, profile: Profile = VEHICLE) -> DataFrame:
    """Current wide state of every product: latest header, supplier and attribute values."""
    return finish_state(partial_state(feed, profile), profile)


def catalogue_rows(
    state: DataFrame, colour_terms: DataFrame, names: DataFrame, profile: Profile = VEHICLE, countries: DataFrame | None = None
) -> DataFrame:
    """Target catalogue rows for product states (one per ``id``).

    ``countries`` (``city``, ``country``) may carry a city lookup computed
    beforehand; otherwise the product states' cities are looked up in
    ``names``.
    """
    p = profile
    if countries is None:
        countries = lookup_country(state.select(q(p.city_column).alias("city")), names, p.match_threshold, fill=p.fill)
    # Stored first, the lookup has a shuffle of its own, and adaptive execution can split a city text that very many products share.
    countries = countries.select(F.col("city").alias("__city"), F.col("country")).checkpoint(eager=True)
    df = state.join(countries, q(p.city_column) == F.col("__city"), "left")
    df = translate_column(df, p.colour_column, colour_terms, "color", marker=p.colour_marker)
    return df.select(
        F.col("id").alias("product_key"),
        F.col("supplier_id"),
        title_case_make(q(p.make_column)).alias("make"),
        F.col("model_text").alias("model"),
        F.col("type_name").alias("model_variant"),
        q(p.city_column).alias("city"),
        F.col("country"),
        F.col("color"),
        map_values(q(p.condition_column), p.conditions).alias("condition"),
        F.col("FirstRegYear").alias("manufacture_year"),
        F.col("FirstRegMonth").alias("manufacture_month"),
        F.col("Km").alias("mileage"),
        flag_threshold(q(p.flag_source), p.flag_limit).alias("price_on_request"),
        tag_contains(q(p.consumption_column), p.consumption_needle, p.consumption_tag, p.consumption_default).alias("fuel_consumption_unit"),
        F.col("last_received_at").alias("updated_at"),
        F.lit(True).alias("is_active"),
    )


def upsert(catalogue: DataFrame, rows: DataFrame, key: str = "product_key") -> DataFrame:
    """Insert or replace ``rows`` in ``catalogue`` by ``key``; others kept unchanged."""
    kept = catalogue.join(rows.select(key), key, "left_anti")
    return kept.select(*CATALOGUE_COLUMNS).unionByName(rows.select(*CATALOGUE_COLUMNS))


def lines_without(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``feed`` without the lines of ``deliveries`` (one column ``delivery_id``)."""
    return feed.join(deliveries, "delivery_id", "left_anti").select(*feed.columns)


def products_of(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``product_key`` of every product with a line in ``deliveries``."""
    lines = feed.where(F.col("id").isNotNull()).join(deliveries, "delivery_id", "left_semi")
    return lines.select(F.col("id").alias("product_key")).distinct()


def withdraw(published: DataFrame, before: DataFrame, affected: DataFrame, rows: DataFrame, key: str = "product_key") -> DataFrame:
    """``published`` with the ``affected`` products as if some deliveries had never come.

    They follow ``rows``, made from their other deliveries. A product without any
    returns to its row in ``before``, the table from before all deliveries, or disappears.
    """
    untouched = published.join(affected, key, "left_anti")
    restored = upsert(before.join(affected, key, "left_semi"), rows, key)
    return untouched.select(*CATALOGUE_COLUMNS).unionByName(restored)


def catalogue_changes(catalogue: DataFrame, rows: DataFrame, key: str = "product_key") -> DataFrame:
    """Classify each product as new, gone, changed or same, with the changed columns."""
    c = catalogue.select(key, *[F.col(x).alias(f"c_{x}") for x in COMPARED], F.lit(True).alias("in_cat"))
    r = rows.select(key, *[F.col(x).alias(f"r_{x}") for x in COMPARED], F.lit(True).alias("in_feed"))
    j = c.join(r, key, "full_outer")
    diffs = F.filter(
        F.array(*[F.when(null_safe_differs(F.col(f"c_{x}"), F.col(f"r_{x}")), F.lit(x)) for x in COMPARED]),
        lambda x: x.isNotNull(),
    )
    both = F.col("in_cat").isNotNull() & F.col("in_feed").isNotNull()
    change = (
        F.when(F.col("in_cat").isNull(), F.lit("new"))
        .when(F.col("in_feed").isNull(), F.lit("gone"))
        .when(F.size(diffs) > 0, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    empty = F.array().cast("array<string>")
    return j.select(key, change.alias("change"), F.when(both, F.sort_array(diffs)).otherwise(empty).alias("changed_columns"))


def stale_products(catalogue: DataFrame, feed: DataFrame) -> DataFrame:
    """Active catalogue products whose key no feed line carries."""
    ids = feed.where(F.col("id").isNotNull()).select(F.col("id").alias("product_key")).distinct()
    return catalogue.where(F.col("is_active")).join(ids, "product_key", "left_anti").select("product_key", "supplier_id", "updated_at")


def neighbour(df: DataFrame, order: Sequence[str], value: Column, name: str, after: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the product's row before (or after) each row, NULL at the end.

    ``order`` starts with a timestamp without NULLs. Rows are compared month
    by month, and months through their outermost rows, so no task has to
    sort everything that was ever sent for one hot product.
    """
    rows = df.withColumns({"__month": F.date_trunc("month", F.col(order[0])), "__value": F.struct(value.alias("v"))})
    directed = [F.desc(c) if after else F.asc(c) for c in ("__month", *order)]
    outermost = (F.min_by if after else F.max_by)("__value", F.struct(*order))
    months = rows.groupBy("id", "__month").agg(outermost.alias("__edge"))
    months = months.select("id", "__month", F.lag("__edge").over(Window.partitionBy("id").orderBy(directed[0])).alias("__far"))
    near = rows.withColumn("__near", F.lag("__value").over(Window.partitionBy("id", "__month").orderBy(*directed[1:])))
    found = near.join(months, ["id", "__month"]).withColumn(name, F.coalesce("__near", "__far")["v"])
    return found.select(*df.columns, name)


def flag_flips(feed: DataFrame, attribute: str, limit: int = 0) -> DataFrame:
    """Deliveries in which a product's threshold flag differs from its previous one.

    A delivery counts with its last line of ``attribute``, and only if that
    text gives a flag (see :func:`flag_threshold`).
    """
    lines = feed.where(F.col("id").isNotNull() & (F.col("attribute_name") == attribute))
    last = lines.groupBy("id", "delivery_id").agg(F.max(F.struct("received_at", "line_no", "attribute_value")).alias("line"))
    sent = last.select("id", "delivery_id", "line.received_at", F.col("line.attribute_value").alias("value"))
    flagged = sent.withColumn("flag", flag_threshold(F.col("value"), limit)).where(F.col("flag").isNotNull())
    both = neighbour(flagged, ("received_at", "delivery_id"), F.struct("delivery_id", "value", "flag"), "before")
    return both.where(F.col("flag") != F.col("before.flag")).select(
        "id",
        "delivery_id",
        "received_at",
        "flag",
        "value",
        F.col("before.delivery_id").alias("previous_delivery_id"),
        F.col("before.value").alias("previous_value"),
    )


def product_history(feed: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """SCD type 2 versions of each product's attribute map, one per change.

    A snapshot is the product's attributes in one delivery; consecutive equal
    snapshots collapse into one version. Snapshots are compared within a
    month and across the edges of months (see :func:`neighbour`).
    """
    lines = feed.where(F.col("id").isNotNull())
    aggs = [F.max("received_at").alias("received_at")]
    for a in attributes:
        hit = F.col("attribute_name") == a
        aggs += [F.max(hit).alias(f"p_{a}"), F.max(F.when(hit, F.col("attribute_value"))).alias(f"v_{a}")]
    snap = lines.groupBy("id", "delivery_id").agg(*aggs)
    entries = F.filter(
        F.array(*[F.when(F.col(f"p_{a}"), F.struct(F.lit(a).alias("k"), F.col(f"v_{a}").alias("v"))) for a in attributes]),
        lambda e: e.isNotNull(),
    )
    snap = snap.select("id", "delivery_id", "received_at", entries.alias("entries"))
    order = ("received_at", "delivery_id")
    compared = neighbour(snap, order, F.col("entries"), "prev")
    changed = compared.where(F.col("prev").isNull() | (F.col("prev") != F.col("entries"))).drop("prev").checkpoint(eager=True)
    versions = neighbour(changed, order, F.col("received_at"), "valid_to", after=True)
    return versions.select(
        "id",
        "delivery_id",
        F.col("received_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.map_from_entries("entries").alias("attributes"),
    )
