"""Raw JSON parsing, validation and CSV snapshots, against plain Python."""

from __future__ import annotations

import json

import duckdb
from conftest import spark_rows

from feedwright.plans import jobs
from feedwright.sources.csv import read_csv, write_csv
from feedwright.sources.feed_json import JSON_KEYS, parse_feed_json, quarantine_reason
from feedwright.sources.workspace import fresh_folder


def py_parse(line: str):
    try:
        obj = json.loads(line, parse_float=str, parse_int=str)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return [None] * len(JSON_KEYS), False
    return [obj.get(k) if not isinstance(obj.get(k), (dict, list, bool)) else "x" for k, _ in JSON_KEYS], True


# Made-up raw lines for the test: numbers, escapes, nesting, junk and blanks.
LINES = [
    '{"ID": 600000004.0, "MakeText": "A\\u00e9", "Attribute Names": "Hp", "Attribute Values": 235}',
    '{"ID": "1.0", "Attribute Names": "km", "Attribute Values": null, "Dealer": {"ID": 5}}',
    '{"ID": "2.0", "Attribute Names": "Km", "Attribute Values": "12 000"}',
    '{"ID": "3.0", "Attribute Names": null}',
    '{"MakeText": "X", "Attribute Names": "Hp"}',
    '{"ID": "4.0", "Attribute',
    "[1, 2]",
    "",
    "   ",
    '{"ID": "-0.0", "Attribute Names": "Seats", "entity_id": "e:1", "ModelText": " padded "}',
]


def raw(spark):
    return spark.createDataFrame([(1, i, line) for i, line in enumerate(LINES)], "delivery_id bigint, line_no bigint, line string")


def test_parse_matches_python_json(spark):
    got = {r.line_no: r for r in parse_feed_json(raw(spark)).collect()}
    assert set(got) == {i for i, line in enumerate(LINES) if line.strip()}
    for i, r in got.items():
        fields, ok = py_parse(LINES[i])
        assert r.is_object == ok
        for (k, col), want in zip(JSON_KEYS, fields):
            if want != "x":
                assert r[col] == want, (i, col)
    assert got[0].ID == "600000004.0" and got[0].attribute_values == "235" and got[0].MakeText == "Aé"
    assert got[9].ModelText == " padded "


def test_quarantine_reasons(spark):
    got = {r.line_no: (r.status, r.reason) for r in quarantine_reason(parse_feed_json(raw(spark))).collect()}
    assert got[0] == ("valid", None)
    assert got[1] == ("quarantined", "name_case_collision")
    assert got[2] == ("valid", None)
    assert got[3] == ("quarantined", "no_attribute_name")
    assert got[4] == ("quarantined", "no_id")
    assert got[5] == ("quarantined", "malformed")
    assert got[6] == ("quarantined", "malformed")


def test_parse_feed_json_table(spark, odd):
    got = jobs.parse_feed_json(spark, odd)
    lines = duckdb.sql(f"SELECT line_no, delivery_id, line FROM '{odd}/feed_json.parquet'").fetchall()
    nonblank = [r for r in lines if r[2].strip()]
    assert got.count() == len(nonblank)
    by_key = {(r.delivery_id, r.line_no): r for r in got.collect()}
    for line_no, delivery_id, line in nonblank:
        fields, ok = py_parse(line)
        r = by_key[(delivery_id, line_no)]
        for (k, col), want in zip(JSON_KEYS, fields):
            if want != "x":
                assert r[col] == want


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up values covering quotes, commas, padding, line breaks, accents, empties and NULLs.
    rows = [('a,"b"', "  padded  ", "schwarz mét.", None, ""), ("line\nbreak", '"', "ü", "", None), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "a string, B string, c string, d string, e string")
    path = fresh_folder(spark, "csv-test")
    write_csv(df, path)
    back = read_csv(spark, path)
    assert back.columns == df.columns
    assert spark_rows(back) == spark_rows(df)


def test_integrated_csv_round_trip(spark, odd):
    assert spark_rows(jobs.csv_round_trip(spark, odd)) == spark_rows(jobs.integrate_feed(spark, odd))


def test_stage_snapshots(spark, sample):
    out = fresh_folder(spark, "snap-test")
    report = {r.stage: (r.row_count, r.column_count) for r in jobs.write_stage_snapshots(spark, sample, out, "run1").collect()}
    n = jobs.preprocess_feed(spark, sample).count()
    assert report == {"preprocessing": (n, 25), "normalisation": (n, 26), "extraction": (n, 27), "integration": (n, 18)}
    assert spark_rows(read_csv(spark, f"{out}/run1/extraction")) == spark_rows(jobs.extract_feed(spark, sample))


def test_scan_feed_files(spark):
    from feedwright.sources.feed_json import scan_feed

    folder = fresh_folder(spark, "jsonl")
    spark.createDataFrame([(line,) for line in LINES], "value string").coalesce(1).write.text(folder)
    got = scan_feed(spark, folder)
    assert got.count() == len([x for x in LINES if x.strip()])
    assert got.where("ID = '600000004.0' AND attribute_values = '235'").count() == 1
    assert got.where("NOT is_object").count() == 2


def test_read_gazetteer_json_keeps_file_order(spark):
    from feedwright.sources.gazetteer import read_gazetteer_json

    folder = fresh_folder(spark, "gazetteer")
    # A made-up gazetteer file: one JSON array, the first Bern a decoy.
    text = '[{"fields": {"name": "Bern", "country_code": "US"}}, {"fields": {"name": "Zürich", "country_code": "CH"}}, {"fields": {"name": "Bern", "country_code": "CH"}}]'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(folder)
    rows = [tuple(r) for r in read_gazetteer_json(spark, folder).orderBy("ord").collect()]
    assert rows == [(1, "Bern", "US"), (2, "Zürich", "CH"), (3, "Bern", "CH")]


def test_only_one_strict_json_object_is_valid(spark):
    # Made up: each line breaks JSON in another way, with and without a number.
    bad = ['{"ID": "1"} trailing', '{"ID": "1"}{"ID": "2"}', "{'ID': '1'}", '{"ID": NaN}', '{"ID": "1"}, {"ID": "2"}', '{"ID": "1"}]', '[{"ID": "1"}]', '"ID"', "null", '{"ID": "1"', '{"ID": "1"}] x']
    lines = [*bad, *(b.replace("{", '{"n": 5, ', 1) for b in bad if "{" in b and "NaN" not in b), '{"ID": "ok"}', ' {"ID": "ok", "x": [{"a": "b"}]} ']
    raw = spark.createDataFrame([(0, i, line) for i, line in enumerate(lines)], "delivery_id long, line_no long, line string")
    got = {r.line_no: (r.is_object, r.ID) for r in parse_feed_json(raw).collect()}
    assert [got[i] for i in range(len(lines))] == [(False, None)] * (len(lines) - 2) + [(True, "ok")] * 2


def test_numbers_stay_as_sent_without_python(spark):
    # Made up: numbers where they may stand, where they may not, and texts that look like them.
    fine = {'{"ID": -12.50e+3}': "-12.50e+3", '{"ID":0}': "0", '{"ID": "a\\\\", "n": [1, {"b": 2}]}': "a\\", '{"ID": ": 5, \\"6\\": 7"}': ': 5, "6": 7', '{"ID": 123456789012345678901234567890}': "123456789012345678901234567890"}
    bad = ['{"ID": 01}', '{"ID": 1.}', '{"ID": .5}', '{"ID": -}', '{"ID": 1e}', '{1: "x"}', '{"a": "x", 12 : 3}', '{"ID": 1 2}', '{"ID": "x"5}', '{"ID": +1}', '{"ID": 5}, {"ID": 6', '5', '{"ID": 1-2}']
    lines = spark.createDataFrame([(0, i, line) for i, line in enumerate([*fine, *bad])], "delivery_id long, line_no long, line string")
    parsed = parse_feed_json(lines)
    got = {r.line_no: (r.is_object, r.ID) for r in parsed.collect()}
    assert [got[i] for i in range(len(got))] == [*((True, v) for v in fine.values()), *[(False, None)] * len(bad)]
    long = spark.createDataFrame([(0, 0, '{"ID": 7, "Attribute Values": "' + 'x\\"y 1' * 50_000 + '"}')], "delivery_id long, line_no long, line string")
    assert [(r.ID, len(r.attribute_values)) for r in parse_feed_json(long).collect()] == [("7", 250_000)]
    assert "Python" not in parsed._jdf.queryExecution().executedPlan().toString()
