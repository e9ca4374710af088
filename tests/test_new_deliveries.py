"""Jobs that judge or load new deliveries, on small made-up feeds and against plain Python."""

from __future__ import annotations

import datetime
import json
from pathlib import Path

import pytest
from conftest import spark_rows
from pyspark.sql import functions as F

from feedwright.operators.reshape import column_names, dedup_rows
from feedwright.operators.state import flag_flips, neighbour
from feedwright.plans import jobs
from feedwright.sources.tables import SCHEMAS, Tables
from feedwright.sources.workspace import fresh_folder

START = datetime.datetime(2026, 1, 1)


def feed_folder(spark, **tables):
    """A folder with every feed table; those not given are empty. Rows are dicts."""
    base = fresh_folder(spark, "made-up")
    for name, schema in SCHEMAS.items():
        rows = [tuple(r.get(f) for f in schema.names) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return base


def line(id, attribute, value, delivery=1, no=1, day=0, supplier=1):
    at = START + datetime.timedelta(days=day)
    return dict(id=id, make_text="AUDI", attribute_name=attribute, attribute_value=value, supplier_id=supplier, delivery_id=delivery, line_no=no, received_at=at)


def city(ord, name, country, others=()):
    return dict(geoname_id=ord, file_ord=ord, fields=(name, name, list(others), country, 1, None))


def test_flips_skip_texts_without_a_flag(spark):
    sent = ["235", None, "0", "-1", "90"]
    rows = [line("p", "Hp", v, delivery=9 - i, day=25 * i) for i, v in enumerate(sent)]  # months apart, ids falling
    base = feed_folder(spark, feed_lines=rows + rows[:2])
    got = jobs.catalogue_price_request_changes(spark, base).select("price_on_request", "previous_hp", "hp")
    assert spark_rows(got) == [("false", "235", "0"), ("true", "-1", "90")]
    assert flag_flips(Tables(spark, base).feed_lines, "Km").count() == 0


def test_neighbours_equal_a_plain_window(spark, sample):
    rows = Tables(spark, sample).feed_lines.where("id IS NOT NULL").groupBy("id", "delivery_id").agg(F.max("received_at").alias("at"))
    both = neighbour(neighbour(rows, ("at", "delivery_id"), F.col("delivery_id"), "before"), ("at", "delivery_id"), F.col("delivery_id"), "after", after=True)
    rows.createOrReplaceTempView("sent")
    window = "OVER (PARTITION BY id ORDER BY at, delivery_id)"
    assert spark_rows(both) == spark_rows(spark.sql(f"SELECT *, lag(delivery_id) {window}, lead(delivery_id) {window} FROM sent"))


def test_strict_run_publishes_only_known_terms(spark):
    cities = [city(1, "Bern", "CH"), city(2, "Nirgend", None)]
    good = [line("a", "ConditionTypeText", "Neu"), line("a", "City", "Bern"), line("b", "ConditionTypeText", "Occasion"), line("b", "City", "Nirgend")]
    out = fresh_folder(spark, "strict")
    base = feed_folder(spark, feed_lines=good, cities=cities)
    assert jobs.integrate_feed_strict(spark, base, "error", f"{out}/good").count() == 0
    assert spark_rows(spark.read.parquet(f"{out}/good")) == spark_rows(jobs.run_until_stage(spark, base))
    bad = good + [line("c", "ConditionTypeText", None), line("d", "City", "Xyz"), line("d", "ConditionTypeText", "neu")]
    base = feed_folder(spark, feed_lines=bad, cities=cities)
    want = [("City", "Null", 1), ("City", "Xyz", 1), ("ConditionTypeText", "neu", 1), ("ConditionTypeText", None, 1)]
    assert spark_rows(jobs.integrate_feed_strict(spark, base, out=f"{out}/bad")) == sorted(want, key=repr)
    with pytest.raises(ValueError, match="Xyz"):
        jobs.integrate_feed_strict(spark, base, "error", f"{out}/bad")
    with pytest.raises(ValueError, match="on_missing"):
        jobs.integrate_feed_strict(spark, base, "warn")
    assert not Path(f"{out}/bad").exists()


def test_all_deliveries_take_each_value_from_its_latest_line(spark):
    raw = lambda id, name, value: json.dumps({"ID": id, "MakeText": "BMW", "Attribute Names": name, "Attribute Values": value})
    base = feed_folder(
        spark,
        feed_lines=[line("a", "Km", "10", day=1), line("a", "Hp", "90", day=3, delivery=3)],
        feed_json=[
            dict(delivery_id=2, line_no=1, line=raw("a", "Km", "20")),
            dict(delivery_id=2, line_no=2, line=raw("b", "Km", "30")),
            dict(delivery_id=2, line_no=3, line="{broken"),  # corrupted on purpose, made up for the test
            dict(delivery_id=7, line_no=1, line=raw("lost", "Km", "1")),  # its delivery is not on record
        ],
        deliveries=[dict(delivery_id=2, supplier_id=5, received_at=START + datetime.timedelta(days=2), landing="raw")],
        catalogue=[dict(product_key="old", supplier_id=4, mileage="7"), dict(product_key="b", mileage="8")],
    )
    out = fresh_folder(spark, "load")
    merged = jobs.load_all_deliveries(spark, base, out)
    got = spark_rows(merged.select("product_key", "supplier_id", "make", "mileage", "price_on_request"))
    assert got == [("a", 1, "Audi", "20", "true"), ("b", 5, "Bmw", "30", None), ("old", 4, None, "7", None)]
    assert spark_rows(spark.read.parquet(f"{out}/quarantined").select("reason", "line")) == [("malformed", "{broken")]


def test_all_deliveries_equal_a_merge_of_the_joint_feed(spark, odd):
    merged = spark_rows(jobs.load_all_deliveries(spark, odd))
    keys = [r[0] for r in merged]
    assert len(keys) == len(set(keys))
    parsed = {r[0]: r for r in spark_rows(jobs.upsert_catalogue(spark, odd))}
    only_raw = jobs.parse_feed_json(spark, odd).select("ID").distinct()
    touched = {r[0] for r in spark_rows(only_raw)}
    assert [r for r in merged if r[0] not in touched] == sorted((r for k, r in parsed.items() if k not in touched), key=repr)


def test_fuzzy_review_names_rival_countries(spark):
    cities = [
        city(1, "Neustadt A", "DE"),
        city(2, "Neustadt B", "AT"),
        city(3, "Lindenberg", "DE"),
        city(4, "Tilia Monte", "IT", ["Lindenburg"]),
        city(5, "Altkirchen", "DE"),
    ]
    texts = ["Neustadt C", "Lindenburg", "Altkirchn", "Altkirchen", "Null", "Qqqq"]
    base = feed_folder(spark, cities=cities, feed_lines=[line(f"p{i}", "City", t) for i, t in enumerate(texts + texts[:1])] + [line(None, "City", "Altkirchn")])
    got = {r.city: r for r in jobs.fuzzy_city_match_review(spark, base).collect()}
    assert set(got) == {"Neustadt C", "Lindenburg", "Altkirchn"}
    first, second, third = got["Neustadt C"], got["Lindenburg"], got["Altkirchn"]
    assert (first.matched_name, first.products, first.best_countries, first.doubtful) == ("Neustadt B", 2, ["AT", "DE"], True)
    assert (second.country, second.alternate_name, second.alternate_country, second.doubtful) == ("DE", "Tilia Monte", "IT", True)
    assert (third.country, third.products, third.alternate_name, third.doubtful) == ("DE", 1, None, False)


def test_fuzzy_review_agrees_with_the_lookup(spark, sample):
    looked = jobs.city_country_fuzzy(spark, sample).where("method = 'fuzzy'").select("city", "matched_name", "country", "score")
    assert spark_rows(jobs.fuzzy_city_match_review(spark, sample).select(*looked.columns)) == spark_rows(looked)


def test_discovered_columns_survive_odd_names(spark):
    names = ["Km", "km", "Km ", "a.b", "c`d", "id", "", "x, y;{z}=(1)\n"]
    base = feed_folder(spark, feed_lines=[line("p", n, f"v{i}") for i, n in enumerate(names)] + [line("q", None, "x"), line(None, "late", "x")])
    got = {r.id: r.attributes for r in jobs.pivot_discovered_attributes(spark, base).collect()}
    assert got["p"] == {n: f"v{i}" for i, n in enumerate(names)} | {"late": "Null"}
    assert got["q"] == dict.fromkeys([*names, "late"], "Null")
    assert jobs.pivot_discovered_attributes(spark, feed_folder(spark)).count() == 0
    assert column_names(["A", "a", "A_2"], ["id"]) == {"A": "A", "A_2": "A_2", "a": "a_3"}


def test_dedup_rows_ignores_dropped_columns(spark):
    rows = spark.createDataFrame([(1, None, "x"), (1, None, "y"), (2, "b", "x")], "a int, b string, c string")
    assert spark_rows(dedup_rows(rows, ["c"])) == [(1, None), (2, "b")]
