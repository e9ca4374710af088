"""Proposals for the mapping of a new feed, learned from products already published.

A product that stands in both the feed and the catalogue shows how its texts
were mapped. Counting such examples drafts the column mapping and finds
target terms for texts that the vocabularies lack.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.text import capitalize_words, map_values, strip_marker
from feedwright.operators.reshape import q
from feedwright.operators.state import COMPARED
from feedwright.profile import VEHICLE, Profile


def source_values(feed: DataFrame, header: Sequence[str], fill: str) -> DataFrame:
    """``id``, ``header``, ``source_column`` and ``value`` of every filled column of every product.

    Values are those of the pivot: the fields of the greatest header, and
    each attribute's greatest value. NULL and ``fill`` are left out.
    """
    keyed = feed.where(F.col("id").isNotNull())
    heads = keyed.groupBy("id").agg(F.max(F.struct(*map(q, header))).alias("h"))
    fields = F.explode(F.array(*[F.struct(F.lit(name).alias("source_column"), F.col("h")[name].alias("value")) for name in header])).alias("f")
    fields = heads.select("id", fields).select("id", F.lit(True).alias("header"), "f.source_column", "f.value")
    sent = keyed.where(F.col("attribute_name").isNotNull()).groupBy("id", "attribute_name").agg(F.max("attribute_value").alias("value"))
    attributes = sent.select("id", F.lit(False).alias("header"), F.col("attribute_name").alias("source_column"), "value")
    return fields.unionByName(attributes).where(F.col("value") != fill)


def suggest_columns(values: DataFrame, catalogue: DataFrame, targets: Sequence[str] = COMPARED) -> DataFrame:
    """How often each source column agrees with each target column, and which pairs to map.

    ``values`` comes from :func:`source_values`. ``compared`` counts products with both
    values, ``agreed`` those where they are equal but for case and outer spaces. A pair is
    ``suggested`` if none with its source or its target ranks higher: by more agreed,
    fewer compared, then by name. Pairs that never agree are left out.
    """
    plain = lambda c: F.lower(F.trim(c))
    examples = values.join(catalogue.select(F.col("product_key").alias("id"), *targets), "id")
    # One row per source column leaves the shuffle, whatever the number of products.
    counts = [F.struct(F.lit(t).alias("target_column"), F.count(q(t)).alias("compared"), F.count_if(plain(q(t)) == plain(F.col("value"))).alias("agreed")) for t in targets]
    pairs = examples.groupBy("header", "source_column").agg(F.array(*counts).alias("pairs")).select("header", "source_column", F.inline("pairs")).where("agreed > 0")
    order = [F.desc("agreed"), F.asc("compared"), F.asc("source_column"), F.asc("target_column"), F.desc("header")]
    leads = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    return pairs.withColumn("suggested", leads("header", "source_column") & leads("target_column"))


def suggest_terms(state: DataFrame, catalogue: DataFrame, colour_terms: DataFrame, profile: Profile = VEHICLE) -> DataFrame:
    """Target terms for the colour and condition texts that the vocabularies lack.

    ``state`` has one row per product. Each product votes with the term it was
    published with; a colour that is only the text itself, capitalised, is no vote.
    ``suggestion`` has the most ``votes`` of ``all_votes`` and is the least of equals.
    """
    p = profile
    colour = strip_marker(q(p.colour_column), p.colour_marker)
    condition = q(p.condition_column)

    def texts(column: str, term: Column, target: str, untranslated: Column) -> Column:
        return F.struct(F.lit(column).alias("source_column"), term.alias("term"), F.lit(target).alias("target"), untranslated.alias("untranslated"))

    used = F.explode(F.array(
        texts(p.colour_column, colour, "color", capitalize_words(colour)),
        texts(p.condition_column, F.when(map_values(condition, p.conditions).isNull(), condition), "condition", F.lit(None).cast("string")),
    ))
    terms = state.select("id", used.alias("t")).select("id", "t.*").where(F.col("term") != p.fill)
    known = colour_terms.select(F.lit(p.colour_column).alias("source_column"), F.col("source").alias("term"))
    published = catalogue.select(F.col("product_key").alias("id"), "color", "condition")
    vote = F.when(F.col("target") == "color", F.nullif("color", "untranslated")).otherwise(F.col("condition"))
    voted = terms.join(known, ["source_column", "term"], "left_anti").join(published, "id", "left").withColumn("vote", vote)
    # Votes are added up by value first, so a term that very many products share stays small.
    values = voted.groupBy("source_column", "term", "vote").agg(F.count(F.lit(1)).alias("n"))
    given = F.col("vote").isNotNull()
    best = F.min(F.when(given, F.struct((-F.col("n")).alias("n"), "vote")))
    sums = values.groupBy("source_column", "term").agg(F.sum("n").alias("products"), best.alias("best"), F.sum(F.when(given, F.col("n")).otherwise(0)).alias("all_votes"))
    return sums.select("source_column", "term", "products", F.col("best.vote").alias("suggestion"), F.coalesce(-F.col("best.n"), F.lit(0)).cast("bigint").alias("votes"), "all_votes")
