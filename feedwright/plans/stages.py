"""The four stages that turn a long supplier feed into target catalogue rows.

preprocessing  pivot to one row per product                    (25 columns)
normalisation  title-case make, translate colour, two flags     (26 columns)
extraction     split consumption text into value and unit       (27 columns)
integration    rename, city -> country, prune, map condition    (18 columns)

Each stage is a ``DataFrame -> DataFrame`` transformation; a run builds
one plan over as many stages as requested. Only the pivot shuffles the
feed; the colour and country lookups join small per-distinct-value tables,
of which the last stage stores the countries when it is planned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import flag_threshold, map_values, split_value_unit, tag_contains, title_case_make
from feedwright.operators.conform import drop_columns, rename_columns
from feedwright.operators.fuzzy import lookup_country
from feedwright.operators.lookup import gazetteer_last_per_name, translate_column
from feedwright.operators.reshape import pivot_attributes, q
from feedwright.profile import VEHICLE, Profile
from feedwright.sources.csv import write_csv

STAGES = ("preprocessing", "normalisation", "extraction", "integration")


def stage_preprocess(feed: DataFrame, profile: Profile = VEHICLE, extra: tuple[Column, ...] = ()) -> DataFrame:
    """One row per product key with its header and one column per regular attribute.

    ``extra`` aggregates of a product's lines follow as columns of their own.
    """
    return pivot_attributes(
        feed,
        profile.attributes,
        key=profile.key,
        name=profile.name,
        value=profile.value,
        header=profile.header,
        fill=profile.fill,
        extra=extra,
    )


def stage_normalise(wide: DataFrame, colour_terms: DataFrame, profile: Profile = VEHICLE) -> DataFrame:
    """Bring values into the target vocabulary."""
    p = profile
    out = wide.withColumn(p.make_column, title_case_make(q(p.make_column)))
    out = translate_column(out, p.colour_column, colour_terms, p.colour_output, marker=p.colour_marker)
    out = out.withColumn(
        p.consumption_output, tag_contains(q(p.consumption_column), p.consumption_needle, p.consumption_tag, p.consumption_default)
    )
    out = out.withColumn(p.flag_output, flag_threshold(q(p.flag_source), p.flag_limit)).drop(p.flag_source)
    return out


def stage_extract(df: DataFrame, profile: Profile = VEHICLE) -> DataFrame:
    """Split the consumption text into value and unit columns (source dropped)."""
    c = profile.consumption_column
    value, unit = split_value_unit(q(c))
    return df.withColumn(profile.value_prefix + c, value).withColumn(profile.unit_prefix + c, unit).drop(c)


def city_countries(wide: DataFrame, gazetteer: DataFrame, profile: Profile = VEHICLE) -> DataFrame:
    """``(city, country)`` for each distinct city text of the products."""
    names = gazetteer_last_per_name(gazetteer)
    looked = lookup_country(wide.select(q(profile.city_column).alias("city")), names, profile.match_threshold, fill=profile.fill)
    return looked.select("city", "country")


def unknown_terms(wide: DataFrame, gazetteer: DataFrame, profile: Profile = VEHICLE) -> DataFrame:
    """Condition and city texts of the products that the target vocabulary does not know.

    Returns ``(source_column, term, products)``. NULL and the filler are
    unknown too; a city that is found but has no country code is known.
    """
    p = profile

    def products_per_term(column: str) -> DataFrame:
        counts = wide.groupBy(q(column).alias("term")).agg(F.count(F.lit(1)).alias("products"))
        return counts.select(F.lit(column).alias("source_column"), "term", "products")

    conditions = products_per_term(p.condition_column).where(map_values(F.col("term"), p.conditions).isNull())
    cities = products_per_term(p.city_column)
    looked = lookup_country(cities, gazetteer_last_per_name(gazetteer), p.match_threshold, column="term", fill=p.fill)
    found = looked.where(F.col("method").isNotNull()).select(F.col("city").alias("term"))
    return conditions.unionByName(cities.join(found, "term", "left_anti"))


def stage_integrate(df: DataFrame, gazetteer: DataFrame, profile: Profile = VEHICLE) -> DataFrame:
    """Conform to the target schema: rename, add country, prune, recode condition."""
    p = profile
    # Stored first, the lookup comes to the join with a shuffle of its own, and adaptive execution can split a
    # city text that very many products share (the filler above all).
    countries = city_countries(df, gazetteer, p).checkpoint(eager=True)
    countries = countries.select(F.col("city").alias("__city"), F.col("country").alias(p.country_output))
    out = df.join(countries, q(p.city_column) == F.col("__city"), "left").drop("__city")
    out = out.withColumn(p.condition_output, map_values(q(p.condition_column), p.conditions)).drop(p.condition_column)
    out = rename_columns(out, p.renames)
    out = drop_columns(out, p.drops)
    return out.select(*[q(c) for c in p.output])


@dataclass
class StageRun:
    """Tables of one run, in stage order, for the stages that were run."""

    tables: dict[str, DataFrame]

    @property
    def last(self) -> DataFrame:
        return list(self.tables.values())[-1]


def resolve_stage(stage: str) -> str:
    """Canonical stage name (case-insensitive); unknown names raise ``ValueError``."""
    s = stage.lower() if isinstance(stage, str) else ""
    if s not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {', '.join(STAGES)}")
    return s


def run_stages(
    feed: DataFrame,
    colour_terms: DataFrame,
    gazetteer: DataFrame,
    until: str = "integration",
    profile: Profile = VEHICLE,
    reuse_pivot: bool = False,
) -> StageRun:
    """Run the stages up to and including ``until``.

    With ``reuse_pivot`` the pivot is checkpointed once, so that several
    consumers (stage snapshots) read it instead of re-running the feed
    shuffle each.
    """
    last = resolve_stage(until)
    tables: dict[str, DataFrame] = {}
    df = stage_preprocess(feed, profile)
    if reuse_pivot:
        df = df.checkpoint(eager=True)
    tables["preprocessing"] = df
    if last != "preprocessing":
        df = stage_normalise(df, colour_terms, profile)
        tables["normalisation"] = df
    if last not in ("preprocessing", "normalisation"):
        df = stage_extract(df, profile)
        tables["extraction"] = df
    if last == "integration":
        df = stage_integrate(df, gazetteer, profile)
        tables["integration"] = df
    return StageRun(tables)


def write_snapshots(run: StageRun, base: str, run_id: str) -> list[tuple[str, str]]:
    """Write each stage's table as CSV to ``<base>/<run_id>/<stage>/``.

    Returns ``(stage, path)`` per written folder.
    """
    root = f"{base.rstrip('/')}/{run_id}"
    written = []
    for stage, table in run.tables.items():
        path = f"{root}/{stage}"
        write_csv(table, path)
        written.append((stage, path))
    return written
