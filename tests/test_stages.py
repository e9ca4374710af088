"""Value rules and stages on small inputs built here, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedwright.functions.text import flag_threshold, parse_strict_int, split_value_unit, strip_marker, tag_contains, title_case_make
from feedwright.operators.conform import rename_columns
from feedwright.operators.reshape import pivot_attributes
from feedwright.plans import jobs
from feedwright.plans.stages import STAGES, resolve_stage, run_stages


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case(spark):
    values = ["MERCEDES-BENZ", "BMW", "AB+CD/EF", "CITROËN", "FORD (USA)", "BRAND#2", "", None, "ZEPHYR #9", "a  b\tc"]
    want = ["Mercedes-Benz", "Bmw", "Ab+Cd/Ef", "Citroën", "Ford (Usa)", "Brand#2", "", None, "Zephyr #9", "A  B\tC"]
    assert one_col(spark, values, title_case_make) == want


def test_strip_and_tag(spark):
    assert one_col(spark, ["schwarz mét.", "schwarz metallic", None, "a mét. b mét."], lambda c: strip_marker(c, " mét.")) == ["schwarz", "schwarz metallic", None, "a b"]
    tag = lambda c: tag_contains(c, "l/100km", "l_km_consumption", "null")
    assert one_col(spark, ["11.5 l/100km", "11.5 L/100KM", "Null", None, "7,4 l/100km"], tag) == ["l_km_consumption", "null", "null", "null", "l_km_consumption"]


def test_price_flag_and_integers(spark):
    values = ["235", " 235", "0", "-1", "Null", "1.5", None, "235.0", "235 PS", "", "+7", "99999999999999999999"]
    assert one_col(spark, values, flag_threshold) == ["true", "true", "false", "false", None, None, None, None, None, None, "true", None]
    assert one_col(spark, ["01", " -3 ", "x"], parse_strict_int) == [1, -3, None]


def test_split_value_unit(spark):
    df = spark.createDataFrame([(v,) for v in ["11.5 l/100km", "null", "1 a b", None, "", " 7"]], "v string")
    v, u = split_value_unit(F.col("v"))
    got = [tuple(r) for r in df.select(v, u).collect()]
    assert got == [("11.5", "l/100km"), ("null", None), ("1", "a"), (None, None), ("", None), ("", "7")]


def test_rename_columns(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]
    assert rename_columns(df, {"zz": "q"}).columns == ["a", "b"]
    with pytest.raises(ValueError):
        rename_columns(df, {"a": "b"})


def test_pivot_fill_conflicts_and_names(spark):
    rows = [
        ("1", "H", "x", "a"), ("1", "H", "x", "b"), ("1", "H", "y", None), ("1", "Z", None, None),
        ("2", None, "x", "c"), (None, "H", "x", "q"), ("3", "H", None, "v"), ("4", "H", "a.b", "dot"),
    ]
    feed = spark.createDataFrame(rows, "id string, h string, attribute_name string, attribute_value string")
    got = {r.id: r.asDict() for r in pivot_attributes(feed, ["x", "y", "a.b"], header=["h"], fill="Null").collect()}
    assert set(got) == {"1", "2", "3", "4"}
    assert got["1"] == {"id": "1", "h": "Z", "x": "b", "y": None, "a.b": "Null"}
    assert got["2"]["h"] is None and got["2"]["y"] == "Null"
    assert got["4"]["a.b"] == "dot"
    with pytest.raises(ValueError):
        pivot_attributes(feed, ["Km", "km"])


def test_stage_names(spark):
    assert resolve_stage("NORMALISATION") == "normalisation"
    for bad in ("intergration", "", None, "integration "):
        with pytest.raises(ValueError):
            resolve_stage(bad)
    assert STAGES[-1] == "integration"


def test_stage_column_counts(spark, sample):
    counts = {"preprocessing": 25, "normalisation": 26, "extraction": 27, "integration": 18}
    for stage, n in counts.items():
        from feedwright.sources.gazetteer import load_gazetteer
        from feedwright.sources.tables import Tables

        t = Tables(spark, sample)
        run = run_stages(t.feed_lines, t.colour_terms, load_gazetteer(spark, sample), stage)
        assert len(run.last.columns) == n
        assert list(run.tables) == list(counts)[: list(counts).index(stage) + 1]


def test_run_until_stage_rejects_before_reading(spark):
    with pytest.raises(ValueError):
        jobs.run_until_stage(spark, "/nonexistent/folder", "intergration")


def test_integrate_keeps_one_row_per_product(spark, odd):
    wide = jobs.preprocess_feed(spark, odd)
    assert wide.count() == wide.select("id").distinct().count()
    assert jobs.integrate_feed(spark, odd).count() == wide.count()


def test_by_supplier_matches_integration_and_folders(spark, odd):
    import os

    from conftest import spark_rows

    from feedwright.sources.workspace import fresh_folder

    out = fresh_folder(spark, "by-supplier-test")
    got = jobs.integrate_feed_by_supplier(spark, odd, out)
    assert spark_rows(got.drop("supplier_id")) == spark_rows(jobs.integrate_feed(spark, odd))
    owners = {r[0] for r in spark.sql(f"SELECT max(supplier_id) FROM parquet.`{odd}/feed_lines.parquet` WHERE id IS NOT NULL GROUP BY id").collect()}
    folders = {int(d.split("=")[1]) for d in os.listdir(out) if d.startswith("supplier_id=")}
    assert folders == owners
    for s in list(folders)[:3]:
        assert spark.read.parquet(f"{out}/supplier_id={s}").count() == got.where(f"supplier_id = {s}").count()
