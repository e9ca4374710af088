"""Withdrawn deliveries, equipment lists and learned mappings, on small made-up feeds and the sample tables."""

from __future__ import annotations

import pytest
from conftest import spark_rows
from pyspark.sql import functions as F
from test_new_deliveries import city, feed_folder, line

from feedwright.operators import state
from feedwright.plans import jobs
from feedwright.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_withdrawal_equals_a_load_without_the_lines(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = Tables(spark, base)
    ids = [r[0] for r in t.feed_lines.select("delivery_id").distinct().orderBy("delivery_id").limit(6).collect()]
    left = t.feed_lines.where(~F.col("delivery_id").isin(ids))
    want = spark_rows(state.upsert(t.catalogue, jobs._candidate_rows(spark, base, left)))
    assert spark_rows(jobs.withdraw_deliveries(spark, base, ids)) == want


def test_withdrawals_add_up(spark, tmp_path):
    lines = [line("both", "Km", "1", 1), line("both", "Km", "2", 2, day=1), line("both", "Km", "3", 3, day=2), line("old", "Km", "9", 3), line("new", "Km", "9", 3), line("stays", "Km", "5", 1)]
    before = [dict(product_key=k, mileage="0", is_active=False) for k in ("old", "unsent")]
    base = feed_folder(spark, feed_lines=lines, catalogue=before, cities=[city(1, "Bern", "CH")])
    rows = lambda df: {r.product_key: r.mileage for r in df.collect()}
    everything = {"both": "3", "old": "9", "new": "9", "stays": "5", "unsent": "0"}
    assert rows(jobs.withdraw_deliveries(spark, base, [], out=str(tmp_path / "none"))) == everything
    assert rows(jobs.withdraw_deliveries(spark, base, [3], out=str(tmp_path / "one"))) == {"both": "2", "old": "0", "stays": "5", "unsent": "0"}
    together = {"both": "1", "old": "0", "stays": "5", "unsent": "0"}
    assert rows(jobs.withdraw_deliveries(spark, base, [3, 2])) == together
    assert rows(jobs.withdraw_deliveries(spark, base, [2, 2], published=str(tmp_path / "one"))) == together


def test_equipment_items_are_the_quoted_texts(spark):
    lists = {"a": '"Xenon", "ABS, ESP","Xenon" ,"", " x', "b": "Xenon", "c": None, "d": '"' + '", "'.join(map(str, range(3000))) + '"', "e": '"two\nlines"'}
    base = feed_folder(spark, feed_lines=[line(k, "Properties", v) for k, v in lists.items()] + [line("f", "Km", "1")])
    want = {("a", "Xenon"), ("a", "ABS, ESP"), ("e", "two\nlines"), *(("d", str(i)) for i in range(3000))}
    got = jobs.extract_equipment(spark, base).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_columns_and_terms_are_learned_from_published_products(spark):
    lines = [line(i, "Farbe", c) for i, c in zip("abcd", [" ROT ", "blau", "Null", None])] + [line(i, "farbe", "rot") for i in "ab"]
    lines += [line(i, "BodyColorText", "perle mét.") for i in "abcd"] + [line("a", "ConditionTypeText", "neu")]
    colours = dict(zip("abcd", ["rot", "Blau", "Perle", "rot"]))
    base = feed_folder(spark, feed_lines=lines, catalogue=[dict(product_key=k, color=c, make="audi") for k, c in colours.items()])
    assert spark_rows(jobs.suggest_column_mapping(spark, base)) == sorted([
        (False, "Farbe", "color", 2, 2, True), (False, "farbe", "color", 2, 1, False), (True, "make_text", "make", 4, 4, True),
    ], key=repr)
    # One product carries the untranslated text, which is no vote.
    assert spark_rows(jobs.suggest_term_translations(spark, base)) == [("BodyColorText", "perle", 4, "rot", 2, 3), ("ConditionTypeText", "neu", 1, None, 0, 0)]
