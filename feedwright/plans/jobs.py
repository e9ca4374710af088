"""Packaged jobs: each reads the tables of one feed folder and returns its result.

Every job takes ``(spark, base)`` where ``base`` is the folder that holds the
tables (``feed_lines.parquet``, ``cities.parquet`` and so on). Jobs that must
write (snapshots, catalogue merges, stream sinks) write below a fresh folder
in the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import dataclasses
import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import (
    flag_threshold,
    map_values,
    parse_strict_int,
    quoted_items,
    split_value_unit,
    strip_marker,
    tag_contains,
    title_case_make,
)
from feedwright.operators import quality as _quality
from feedwright.operators import reshape
from feedwright.operators import state as _state
from feedwright.operators.fuzzy import best_matches, city_probes, lookup_country, review_fuzzy_matches, similarity_join
from feedwright.operators.lookup import gazetteer_last_per_name, lookup_exact, translate_column
from feedwright.operators.suggest import source_values, suggest_columns, suggest_terms
from feedwright.plans.stages import (
    city_countries,
    resolve_stage,
    run_stages,
    stage_extract,
    stage_integrate,
    stage_normalise,
    stage_preprocess,
    unknown_terms,
    write_snapshots,
)
from feedwright.profile import VEHICLE
from feedwright.sources.csv import read_csv, write_csv
from feedwright.sources.feed_json import JSON_KEYS, as_feed_lines, quarantine_reason
from feedwright.sources.feed_json import parse_feed_json as _parse_feed_json
from feedwright.sources.gazetteer import load_gazetteer as _load_gazetteer
from feedwright.sources.tables import Tables
from feedwright.sources.workspace import fresh_folder

P = VEHICLE


def _attribute_values(t: Tables, attribute: str) -> DataFrame:
    """Distinct values (NULL included) of the lines of one attribute."""
    return t.feed_lines.where(F.col("attribute_name") == attribute).select("attribute_value").distinct()


# ---------------------------------------------------------------- stages


def _stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write a stage's table to a new folder and return it, read back."""
    path = fresh_folder(spark, name)
    table.write.parquet(path)
    return spark.read.parquet(path)


def preprocess_feed(spark: SparkSession, base: str) -> DataFrame:
    """Stage one: one row per product, one column per regular attribute. Writes its table."""
    return _stored(spark, stage_preprocess(Tables(spark, base).feed_lines, P), "preprocessing")


def normalise_feed(spark: SparkSession, base: str) -> DataFrame:
    """Stage two on top of stage one. Writes its table."""
    t = Tables(spark, base)
    return _stored(spark, run_stages(t.feed_lines, t.colour_terms, None, "normalisation", P).last, "normalisation")


def extract_feed(spark: SparkSession, base: str) -> DataFrame:
    """Stage three on top of stage two. Writes its table."""
    t = Tables(spark, base)
    return _stored(spark, run_stages(t.feed_lines, t.colour_terms, None, "extraction", P).last, "extraction")


def integrate_feed(spark: SparkSession, base: str) -> DataFrame:
    """All four stages: feed lines to target catalogue rows.

    Writes every stage's table as a CSV snapshot under one run folder, and the
    final table.
    """
    return run_until_stage(spark, base, "integration", fresh_folder(spark, "run"))


def run_until_stage(spark: SparkSession, base: str, stage: str = "Integration", snapshots: str | None = None) -> DataFrame:
    """Run the stages up to ``stage`` (validated before any read) and return its table.

    With ``snapshots``, every stage that runs is also written as CSV below that folder.
    """
    last = resolve_stage(stage)
    t = Tables(spark, base)
    run = run_stages(t.feed_lines, t.colour_terms, _load_gazetteer(spark, base), stage, P, reuse_pivot=snapshots is not None)
    if snapshots is None:
        return run.last
    run.tables[last] = _stored(spark, run.last, last)
    write_snapshots(run, snapshots, "snapshots")
    return run.last


def integrate_feed_strict(spark: SparkSession, base: str, on_missing: str = "report", out: str | None = None) -> DataFrame:
    """Integrate the feed, but write the result only if every condition and city is known.

    Returns the unknown texts with their product counts. With ``on_missing``
    ``"error"``, any such text ends the run before the target is touched.
    """
    if on_missing not in ("report", "error"):
        raise ValueError(f"on_missing must be 'report' or 'error', not {on_missing!r}")
    t = Tables(spark, base)
    gazetteer = _load_gazetteer(spark, base)
    wide = _stored(spark, stage_preprocess(t.feed_lines, P), "preprocessing")
    unknown = _stored(spark, unknown_terms(wide, gazetteer, P), "unknown_terms")
    most_used = unknown.orderBy(F.desc("products"), "source_column", "term").limit(5).collect()
    if not most_used:
        extracted = stage_extract(stage_normalise(wide, t.colour_terms, P), P)
        stage_integrate(extracted, gazetteer, P).write.parquet(out or fresh_folder(spark, "integration"))
    elif on_missing == "error":
        raise ValueError("unknown terms, most used first: " + ", ".join(f"{r.source_column} {r.term!r}" for r in most_used))
    return unknown


# ---------------------------------------------------------------- reshape


def attribute_slice(spark: SparkSession, base: str, attribute: str = "FuelTypeText") -> DataFrame:
    return reshape.attribute_slice(Tables(spark, base).feed_lines, attribute)


def discover_attributes(spark: SparkSession, base: str) -> DataFrame:
    return reshape.discover_attributes(Tables(spark, base).feed_lines)


def attribute_coverage(spark: SparkSession, base: str) -> DataFrame:
    return reshape.attribute_coverage(Tables(spark, base).feed_lines)


def missing_attributes(spark: SparkSession, base: str) -> DataFrame:
    return reshape.missing_attributes(Tables(spark, base).feed_lines)


def fill_missing(spark: SparkSession, base: str, fill: str = "Null") -> DataFrame:
    return reshape.fill_missing(Tables(spark, base).feed_lines, fill)


def attach_attributes(spark: SparkSession, base: str) -> DataFrame:
    feed = Tables(spark, base).feed_lines
    wide = stage_preprocess(feed, P)
    return reshape.attach_attributes(feed, wide, P.attributes)


def pivot_discovered_attributes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One row per product with a column for every attribute the feed has, regular or not.

    Writes the wide table and a table that names each attribute's column.
    Returns the products with their attributes as a map, read from there.
    """
    out = out or fresh_folder(spark, "discovered")
    feed = Tables(spark, base).feed_lines
    # A plan must know its columns: their names, one per column of the table, come to the driver.
    names = [r.attribute_name for r in reshape.discover_attributes(feed).collect()]
    columns = reshape.column_names(names, [P.key, *P.header])
    reshape.pivot_attributes(feed, columns, header=P.header, fill=P.fill).write.parquet(f"{out}/products")
    spark.createDataFrame(list(columns.items()), "attribute_name string, column_name string").write.parquet(f"{out}/columns")
    wide = spark.read.parquet(f"{out}/products")
    keys = F.array(*[F.lit(a) for a in columns]).cast("array<string>")
    values = F.array(*[reshape.q(c) for c in columns.values()]).cast("array<string>")
    return wide.select(P.key, *P.header, F.map_from_arrays(keys, values).alias("attributes"))


# ---------------------------------------------------------------- value rules


def make_title_case(spark: SparkSession, base: str) -> DataFrame:
    makes = Tables(spark, base).feed_lines.select("make_text").distinct()
    return makes.select("make_text", title_case_make(F.col("make_text")).alias("make"))


def strip_colour_marker(spark: SparkSession, base: str) -> DataFrame:
    v = _attribute_values(Tables(spark, base), P.colour_column)
    return v.select("attribute_value", strip_marker(F.col("attribute_value"), P.colour_marker).alias("stripped"))


def translate_colours(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    v = _attribute_values(t, P.colour_column).withColumn("__colour", F.col("attribute_value"))
    out = translate_column(v, "__colour", t.colour_terms, "color", marker=P.colour_marker)
    return out.select("attribute_value", "color")


def fuel_unit_tag(spark: SparkSession, base: str) -> DataFrame:
    v = _attribute_values(Tables(spark, base), P.consumption_column)
    tag = tag_contains(F.col("attribute_value"), P.consumption_needle, P.consumption_tag, P.consumption_default)
    return v.select("attribute_value", tag.alias("fuel_consumption_unit"))


def price_on_request_flag(spark: SparkSession, base: str) -> DataFrame:
    v = _attribute_values(Tables(spark, base), P.flag_source)
    return v.select("attribute_value", flag_threshold(F.col("attribute_value"), P.flag_limit).alias("price_on_request"))


def split_value_unit_job(spark: SparkSession, base: str) -> DataFrame:
    v = _attribute_values(Tables(spark, base), P.consumption_column)
    value, unit = split_value_unit(F.col("attribute_value"))
    return v.select("attribute_value", value.alias("value"), unit.alias("unit"))


def map_conditions(spark: SparkSession, base: str) -> DataFrame:
    v = _attribute_values(Tables(spark, base), P.condition_column)
    return v.select("attribute_value", map_values(F.col("attribute_value"), P.conditions).alias("condition"))


# ---------------------------------------------------------------- gazetteer and cities


def load_gazetteer(spark: SparkSession, base: str) -> DataFrame:
    return _load_gazetteer(spark, base)


def gazetteer_last_per_name_job(spark: SparkSession, base: str) -> DataFrame:
    return gazetteer_last_per_name(_load_gazetteer(spark, base)).select("name", "country_code", "ord", "records")


def _city_texts(t: Tables) -> DataFrame:
    return t.feed_lines.where(F.col("attribute_name") == P.city_column).select(F.col("attribute_value").alias("city"))


def _products_per_city(t: Tables) -> DataFrame:
    """``(city, products)``: how many products have a line with exactly that city text."""
    lines = t.feed_lines.where((F.col("attribute_name") == P.city_column) & F.col("id").isNotNull())
    pairs = lines.select(F.col("attribute_value").alias("city"), "id").distinct()
    return pairs.groupBy("city").agg(F.count(F.lit(1)).alias("products"))


def city_country_exact(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    cities = _city_texts(t).where(F.col("city").isNotNull()).distinct()
    names = gazetteer_last_per_name(_load_gazetteer(spark, base))
    return lookup_exact(cities, "city", names).select("city", "matched", "country")


def city_name_similarity(spark: SparkSession, base: str, threshold: int = 80) -> DataFrame:
    t = Tables(spark, base)
    names = gazetteer_last_per_name(_load_gazetteer(spark, base))
    return similarity_join(city_probes(t.feed_lines, P.city_column, P.fill), names, threshold)


def best_city_match(spark: SparkSession, base: str, threshold: int = 80) -> DataFrame:
    t = Tables(spark, base)
    names = gazetteer_last_per_name(_load_gazetteer(spark, base))
    return best_matches(city_probes(t.feed_lines, P.city_column, P.fill), names, threshold).drop("countries")


def city_country_fuzzy(spark: SparkSession, base: str, threshold: int = 80) -> DataFrame:
    t = Tables(spark, base)
    names = gazetteer_last_per_name(_load_gazetteer(spark, base))
    return lookup_country(_city_texts(t), names, threshold, fill=P.fill)


def fuzzy_city_match_review(spark: SparkSession, base: str, threshold: int = 80) -> DataFrame:
    """City texts with a fuzzy match, their product counts and what makes the match doubtful."""
    t = Tables(spark, base)
    names = gazetteer_last_per_name(_load_gazetteer(spark, base))
    review = review_fuzzy_matches(city_probes(t.feed_lines, P.city_column, P.fill), t.cities, names, threshold)
    out = review.join(_products_per_city(t), "city", "left").withColumn("products", F.coalesce("products", F.lit(0)).cast("bigint"))
    return out.select("city", "matched_name", "country", "score", "products", "best_countries", "alternate_name", "alternate_country", "doubtful")


# ---------------------------------------------------------------- sinks


def csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write the integrated table as CSV and return what reads back."""
    path = fresh_folder(spark, "csv_round_trip")
    write_csv(run_until_stage(spark, base), path)
    return read_csv(spark, path)


def write_stage_snapshots(spark: SparkSession, base: str, out: str | None = None, run_id: str | None = None) -> DataFrame:
    """Write all four stage tables as CSV under ``<out>/<run_id>/`` and report them."""
    out = out or fresh_folder(spark, "snapshots")
    run_id = run_id or datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d-%H%M%S")
    t = Tables(spark, base)
    run = run_stages(t.feed_lines, t.colour_terms, _load_gazetteer(spark, base), "integration", P, reuse_pivot=True)
    written = write_snapshots(run, out, run_id)
    reports = []
    for stage, path in written:
        back = read_csv(spark, path)
        reports.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(stage).alias("stage"), "row_count", F.lit(len(back.columns)).alias("column_count")))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


# ---------------------------------------------------------------- feed quality


def dedup_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """The feed without exact repeats of a line."""
    return reshape.dedup_rows(Tables(spark, base).feed_lines)


def duplicate_lines(spark: SparkSession, base: str) -> DataFrame:
    return _quality.duplicate_lines(Tables(spark, base).feed_lines)


def header_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return _quality.header_conflicts(Tables(spark, base).feed_lines, P.header)


def value_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return _quality.value_conflicts(Tables(spark, base).feed_lines)


def attribute_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    return _quality.attribute_name_collisions(Tables(spark, base).feed_lines)


def feed_profile(spark: SparkSession, base: str) -> DataFrame:
    return _quality.feed_profile(Tables(spark, base).feed_lines)


def delivery_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return _quality.delivery_reconciliation(t.deliveries, t.feed_lines, t.feed_json)


def late_deliveries(spark: SparkSession, base: str, hours: float = 24.0) -> DataFrame:
    return _quality.late_deliveries(Tables(spark, base).deliveries, hours)


def supplier_onboarding_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return _quality.supplier_onboarding(t.suppliers, t.deliveries, t.feed_lines, P.attributes)


def supplier_feed_freshness(spark: SparkSession, base: str) -> DataFrame:
    """How regularly each supplier delivers and how long ago it last did."""
    t = Tables(spark, base)
    return _quality.supplier_feed_freshness(t.suppliers, t.deliveries)


def supplier_attribute_coverage(spark: SparkSession, base: str) -> DataFrame:
    return _quality.supplier_attribute_coverage(Tables(spark, base).feed_lines, P.attributes)


def attribute_value_drift(spark: SparkSession, base: str) -> DataFrame:
    """Values that a supplier's delivery brings for the first time."""
    return _quality.first_time_values(Tables(spark, base).feed_lines)


# ---------------------------------------------------------------- raw JSON


def parse_feed_json(spark: SparkSession, base: str) -> DataFrame:
    return _parse_feed_json(Tables(spark, base).feed_json).drop("is_object")


def _judged_lines(t: Tables, out: str) -> DataFrame:
    """Raw lines parsed and judged; the quarantined ones are written below ``out``."""
    judged = quarantine_reason(_parse_feed_json(t.feed_json, keep=("delivery_id", "line_no", "line"))).checkpoint(eager=True)
    judged.where(F.col("status") == "quarantined").select("delivery_id", "line_no", "reason", "line").write.parquet(f"{out}/quarantined")
    return judged


def quarantine_feed_json(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate raw lines; write quarantined lines (reason, text) and valid parsed lines."""
    out = out or fresh_folder(spark, "quarantine")
    judged = _judged_lines(Tables(spark, base), out)
    judged.where(F.col("status") == "valid").drop("line", "is_object", "status", "reason").write.parquet(f"{out}/valid")
    return judged.select("delivery_id", "line_no", "status", "reason")


def json_unknown_keys(spark: SparkSession, base: str) -> DataFrame:
    parsed = _parse_feed_json(Tables(spark, base).feed_json, keep=("delivery_id", "line"))
    objects = parsed.where(F.col("is_object")).select("delivery_id", F.json_object_keys("line").alias("keys"))
    return _quality.json_unknown_keys(objects, [k for k, _ in JSON_KEYS])


def integrate_feed_json(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Parse raw deliveries, quarantine bad lines, run all four stages and write the result."""
    out = out or fresh_folder(spark, "integrate_json")
    t = Tables(spark, base)
    lines = as_feed_lines(_judged_lines(t, out).where(F.col("status") == "valid"))
    result = run_stages(lines, t.colour_terms, _load_gazetteer(spark, base), "integration", P).last
    result.write.parquet(f"{out}/integration")
    return spark.read.parquet(f"{out}/integration")


# ---------------------------------------------------------------- state and catalogue


def latest_attribute_values(spark: SparkSession, base: str) -> DataFrame:
    return _state.latest_attribute_values(Tables(spark, base).feed_lines)


def latest_product_state(spark: SparkSession, base: str) -> DataFrame:
    return _state.latest_product_state(Tables(spark, base).feed_lines, P)


def _candidate_rows(spark: SparkSession, base: str, feed: DataFrame | None = None) -> DataFrame:
    """Catalogue rows for the latest state of the products in ``feed`` (the parsed lines by default).

    Stored once: a merge reads their keys as well as the rows.
    """
    t = Tables(spark, base)
    names = gazetteer_last_per_name(_load_gazetteer(spark, base))
    state = _stored(spark, _state.latest_product_state(t.feed_lines if feed is None else feed, P), "product_state")
    return _stored(spark, _state.catalogue_rows(state, t.colour_terms, names, P), "catalogue_rows")


def upsert_catalogue(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the latest feed state into the catalogue and write the merged table."""
    out = out or fresh_folder(spark, "catalogue")
    merged = _state.upsert(Tables(spark, base).catalogue, _candidate_rows(spark, base))
    merged.write.parquet(out)
    return spark.read.parquet(out)


def load_all_deliveries(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge every delivery into the catalogue, whether it landed parsed or as raw JSON.

    Raw lines take supplier and arrival time from their delivery. Writes the
    quarantined raw lines and the merged catalogue.
    """
    out = out or fresh_folder(spark, "all_deliveries")
    t = Tables(spark, base)
    raw = as_feed_lines(_judged_lines(t, out).where(F.col("status") == "valid"))
    raw = raw.join(t.deliveries.select("delivery_id", "supplier_id", "received_at"), "delivery_id")
    feed = t.feed_lines.unionByName(raw, allowMissingColumns=True)
    _state.upsert(t.catalogue, _candidate_rows(spark, base, feed)).write.parquet(f"{out}/catalogue")
    return spark.read.parquet(f"{out}/catalogue")


def withdraw_deliveries(
    spark: SparkSession, base: str, deliveries: Sequence[int] | None = None, published: str | None = None, out: str | None = None
) -> DataFrame:
    """Take deliveries back out of the published catalogue and write the corrected table.

    ``deliveries`` are the ids to withdraw; by default, parsed deliveries whose line count
    differs from the declared one. ``published`` is the output folder of an earlier
    withdrawal to go on from: its deliveries stay withdrawn. Without it, the published
    table is :func:`upsert_catalogue`. Only products with a line in a withdrawn delivery
    are computed again.
    """
    out = out or fresh_folder(spark, "withdrawn")
    t = Tables(spark, base)
    if deliveries is None:
        parsed = t.deliveries.where(F.col("landing") == "parsed")
        chosen = _quality.delivery_reconciliation(parsed, t.feed_lines, t.feed_json).where(F.col("status") == "mismatch").select("delivery_id")
    else:
        chosen = spark.createDataFrame([(d,) for d in deliveries], "delivery_id bigint")
    if published is not None:
        chosen = chosen.unionByName(spark.read.parquet(f"{published}/deliveries"))
    chosen.distinct().write.parquet(f"{out}/deliveries")
    gone = spark.read.parquet(f"{out}/deliveries")
    current = upsert_catalogue(spark, base) if published is None else spark.read.parquet(f"{published}/catalogue")
    affected = _stored(spark, _state.products_of(t.feed_lines, gone), "affected_products")
    others = _state.lines_without(t.feed_lines, gone).join(affected, F.col("id") == F.col("product_key"), "left_semi")
    _state.withdraw(current, t.catalogue, affected, _candidate_rows(spark, base, others)).write.parquet(f"{out}/catalogue")
    return spark.read.parquet(f"{out}/catalogue")


def extract_equipment(spark: SparkSession, base: str) -> DataFrame:
    """Every item of each product's quoted equipment list, to filter the catalogue by."""
    state = _state.latest_product_state(Tables(spark, base).feed_lines, P)
    return state.select("id", F.explode(quoted_items(F.col(P.equipment_column))).alias("item"))


def suggest_column_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Draft which feed column fills which target column, from products already published."""
    t = Tables(spark, base)
    return suggest_columns(source_values(t.feed_lines, P.header, P.fill), t.catalogue)


def suggest_term_translations(spark: SparkSession, base: str) -> DataFrame:
    """Target terms for unknown colours and conditions, from products already published."""
    t = Tables(spark, base)
    return suggest_terms(_state.latest_product_state(t.feed_lines, P), t.catalogue, t.colour_terms, P)


def catalogue_price_request_changes(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries that flip a product's price-on-request flag, with the horsepower texts behind each flip."""
    flips = _state.flag_flips(Tables(spark, base).feed_lines, P.flag_source, P.flag_limit)
    return flips.select(
        "id", "delivery_id", "received_at", F.col("flag").alias(P.flag_output), F.col("value").alias("hp"), "previous_delivery_id", F.col("previous_value").alias("previous_hp")
    )


def catalogue_changes(spark: SparkSession, base: str) -> DataFrame:
    return _state.catalogue_changes(Tables(spark, base).catalogue, _candidate_rows(spark, base))


def stale_catalogue_products(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return _state.stale_products(t.catalogue, t.feed_lines)


def product_history_scd2(spark: SparkSession, base: str) -> DataFrame:
    return _state.product_history(Tables(spark, base).feed_lines, P.attributes)


def make_model_inventory(spark: SparkSession, base: str) -> DataFrame:
    s = _state.latest_product_state(Tables(spark, base).feed_lines, P)
    return s.groupBy(title_case_make(F.col("make_text")).alias("make"), F.col("model_text").alias("model")).agg(
        F.count(F.lit(1)).alias("products"), F.count_distinct("supplier_id").alias("suppliers")
    )


def integrate_feed_by_supplier(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """All suppliers at once; the result is written as one folder per supplier."""
    out = out or fresh_folder(spark, "by_supplier")
    t = Tables(spark, base)
    wide = stage_preprocess(t.feed_lines, P, extra=(F.max("supplier_id").alias("supplier_id"),))
    extracted = stage_extract(stage_normalise(wide, t.colour_terms, P), P)
    keep_owner = dataclasses.replace(P, output=P.output + ("supplier_id",))
    result = stage_integrate(extracted, _load_gazetteer(spark, base), keep_owner)
    # Suppliers are skewed: adaptive execution gives each as many writers as its rows need.
    result.hint("rebalance", "supplier_id").write.partitionBy("supplier_id").parquet(out)
    return spark.read.parquet(out).select(*P.output, F.col("supplier_id").cast("bigint"))


# ---------------------------------------------------------------- lookups over the products


def gazetteer_ambiguous_names(spark: SparkSession, base: str) -> DataFrame:
    g = _load_gazetteer(spark, base).where(F.col("name").isNotNull())
    return (
        g.groupBy("name")
        .agg(
            F.sort_array(F.collect_set("country_code")).alias("countries"),
            F.max(F.struct("ord", "country_code")).getField("country_code").alias("chosen"),
            F.count(F.lit(1)).alias("records"),
        )
        .where(F.size("countries") > 1)
    )


def unmatched_cities_review(spark: SparkSession, base: str, threshold: int = 80, floor: int = 50) -> DataFrame:
    """City texts with no country: product counts and the nearest name scoring at least ``floor``."""
    t = Tables(spark, base)
    names = gazetteer_last_per_name(_load_gazetteer(spark, base))
    probes = city_probes(t.feed_lines, P.city_column, P.fill)
    looked = lookup_country(probes, names, threshold, fill=P.fill)
    unmatched = looked.where(F.col("method").isNull()).select("city").checkpoint(eager=True)
    near = best_matches(unmatched, names, floor, below=threshold).select("city", F.col("name").alias("best_name"), F.col("score").alias("best_score"))
    out = unmatched.join(_products_per_city(t), "city", "left").join(near, "city", "left")
    return out.select("city", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"), "best_name", "best_score")


def catalogue_country_check(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    names = gazetteer_last_per_name(_load_gazetteer(spark, base))
    cat = t.catalogue.where(F.col("city").isNotNull())
    looked = lookup_country(cat.select("city"), names, P.match_threshold, fill=P.fill).select(F.col("city").alias("__c"), F.col("country").alias("lookup_country"))
    j = cat.join(looked, F.col("city") == F.col("__c"), "left")
    return j.where(~F.col("country").eqNullSafe(F.col("lookup_country"))).select("product_key", "city", "country", "lookup_country")


def country_product_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    per_city = stage_preprocess(t.feed_lines, P).groupBy(P.city_column).agg(F.count(F.lit(1)).alias("products")).checkpoint(eager=True)
    countries = city_countries(per_city, _load_gazetteer(spark, base), P).select(F.col("city").alias("__c"), "country")
    j = per_city.join(countries, F.col(P.city_column) == F.col("__c"), "left")
    return j.groupBy("country").agg(F.sum("products").alias("products"))


def colour_vocabulary_gaps(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    lines = t.feed_lines.where((F.col("attribute_name") == P.colour_column) & F.col("attribute_value").isNotNull())
    stripped = lines.select(strip_marker(F.col("attribute_value"), P.colour_marker).alias("stripped"), "id")
    gaps = stripped.join(t.colour_terms.select(F.col("source").alias("stripped")), "stripped", "left_anti")
    return gaps.groupBy("stripped").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("products"))


def condition_vocabulary_gaps(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    lines = t.feed_lines.where(
        (F.col("attribute_name") == P.condition_column) & F.col("attribute_value").isNotNull() & ~F.col("attribute_value").isin(*P.conditions)
    )
    return lines.groupBy("attribute_value").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("products"))


def numeric_attribute_parse(spark: SparkSession, base: str) -> DataFrame:
    wide = stage_preprocess(Tables(spark, base).feed_lines, P)
    pairs = [("km", "Km"), ("ccm", "Ccm"), ("hp", "Hp"), ("first_reg_year", "FirstRegYear"), ("first_reg_month", "FirstRegMonth"), ("seats", "Seats"), ("doors", "Doors")]
    return wide.select("id", *[parse_strict_int(F.col(src)).alias(dst) for dst, src in pairs])
