"""Physical plans have the shape the design relies on."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedwright.operators.fuzzy import city_probes, lookup_country, similar_key_pairs, with_key
from feedwright.operators.lookup import gazetteer_last_per_name
from feedwright.plans import jobs
from feedwright.plans.stages import stage_preprocess
from feedwright.sources.gazetteer import load_gazetteer
from feedwright.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pivot_has_one_exchange_and_prunes_columns(spark, sample):
    text = plan(jobs.run_until_stage(spark, sample, "preprocessing"))
    assert text.count("Exchange hashpartitioning") == 1
    assert "supplier_id" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_similarity_join_is_an_equi_join(spark, sample):
    t = Tables(spark, sample)
    probes = with_key(city_probes(t.feed_lines), "city").select("key")
    names = with_key(gazetteer_last_per_name(load_gazetteer(spark, sample)), "name").select("key")
    text = plan(similar_key_pairs(probes, names, 80))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_no_python_in_the_stages(spark, sample):
    text = plan(jobs.run_until_stage(spark, sample))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text
    assert "NestedLoopJoin" not in text


def test_filters_reach_the_scan(spark, sample):
    text = plan(jobs.attribute_slice(spark, sample))
    assert "PushedFilters: [IsNotNull(attribute_name), EqualTo(attribute_name,FuelTypeText)]" in text


def test_city_texts_of_a_pivot_are_made_once(spark, sample):
    t = Tables(spark, sample)
    texts = stage_preprocess(t.feed_lines).select("City")
    looked = lookup_country(texts, gazetteer_last_per_name(load_gazetteer(spark, sample)), column="City")
    assert "feed_lines.parquet" not in plan(looked)
    assert "feed_lines.parquet" not in plan(jobs.country_product_counts(spark, sample))


def test_grams_are_shuffled_once_and_never_broadcast(spark):
    # The keys are few enough to broadcast, the grams that they fan out to need not be.
    keys = spark.range(300).select(F.concat(F.lit("name "), F.col("id")).alias("key"))
    text = plan(similar_key_pairs(keys, keys, 60))
    assert "SortMergeJoin [gram" in text and "BroadcastHashJoin [gram" not in text
    assert text.count("RoundRobinPartitioning") == 1  # of the pairs to compare
