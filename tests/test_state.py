"""Catalogue state, merges, history, streams and clusters against batch or brute force."""

from __future__ import annotations

import duckdb
import pandas as pd
from conftest import duck_rows, spark_rows
from pyspark.sql import functions as F

from feedwright import oracle
from feedwright.plans import catalogue_load, jobs, stream_jobs
from feedwright.profile import VEHICLE_ATTRIBUTES
from feedwright.sources.buckets import BucketedTables
from feedwright.sources.tables import Tables
from feedwright.sources.workspace import fresh_folder


def test_upsert_is_idempotent_and_complete(spark, odd):
    first = spark_rows(jobs.upsert_catalogue(spark, odd))
    assert first == spark_rows(jobs.upsert_catalogue(spark, odd))
    keys = [r[0] for r in first]
    assert len(keys) == len(set(keys))
    feed_ids = {r[0] for r in duckdb.sql(f"SELECT DISTINCT id FROM '{odd}/feed_lines.parquet' WHERE id IS NOT NULL").fetchall()}
    cat_ids = {r[0] for r in duckdb.sql(f"SELECT product_key FROM '{odd}/catalogue.parquet'").fetchall()}
    assert set(keys) == feed_ids | cat_ids


def test_resume_with_stops_equals_upsert(spark, odd):
    want = spark_rows(jobs.upsert_catalogue(spark, odd))
    root = fresh_folder(spark, "resume-test")
    t = Tables(spark, odd)
    catalogue_load.load_deliveries(spark, t, root, batch_size=3, stop_after=1)
    catalogue_load.load_deliveries(spark, t, root, batch_size=2, stop_after=2)
    got = catalogue_load.load_deliveries(spark, t, root, batch_size=4)
    assert spark_rows(got) == want
    # A finished load skips every recorded delivery.
    applied = spark.read.parquet(f"{root}/commits").where("item IS NOT NULL")
    assert applied.count() == applied.select("item").distinct().count() == t.deliveries.where("landing = 'parsed'").count()
    assert spark_rows(catalogue_load.load_deliveries(spark, t, root)) == want


def test_load_goes_on_when_new_deliveries_land(spark, odd):
    want = spark_rows(jobs.upsert_catalogue(spark, odd))
    root, early = fresh_folder(spark, "grow-test"), fresh_folder(spark, "early")
    t = Tables(spark, odd)
    t.deliveries.where("delivery_id % 2 = 0").write.parquet(f"{early}/deliveries.parquet")
    t.feed_lines.where("delivery_id % 2 = 0").write.parquet(f"{early}/feed_lines.parquet")
    for name in ("catalogue", "cities", "colour_terms"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{early}/{name}.parquet")
    catalogue_load.load_deliveries(spark, Tables(spark, early), root)
    spark.range(1).write.parquet(f"{root}/city_lookup/stopped")  # left by a start that stopped while writing
    assert spark_rows(catalogue_load.load_deliveries(spark, t, root)) == want


def test_a_load_writes_only_buckets_of_its_products(spark, odd):
    t, root = Tables(spark, odd), fresh_folder(spark, "bucket-test")
    catalogue_load.load_deliveries(spark, t, root, batch_size=1, stop_after=2, buckets=500)
    records = spark.read.parquet(f"{root}/commits")
    first = t.deliveries.where("landing = 'parsed'").orderBy("received_at", "delivery_id").first().delivery_id
    products = t.feed_lines.where((F.col("delivery_id") == first) & F.col("id").isNotNull()).select("id").distinct().count()
    written = {(r.version, r.table): r["count"] for r in records.where("table IS NOT NULL").groupBy("version", "table").count().collect()}
    assert 0 < written[2, "catalogue"] == written[2, "state"] <= products < written[1, "catalogue"]


def test_batches_of_a_load_double(spark):
    pending = spark.range(100).select(F.col("id").alias("delivery_id"), F.col("id").alias("received_at"))
    for applied, sizes in ((0, [3, 3, 6, 12, 24, 48, 4]), (5, [1, 6, 12, 24, 48, 9])):
        batches, count = catalogue_load._delivery_batches(pending, 3, applied)
        rows = batches.orderBy("delivery_id").collect()
        assert [r.batch for r in rows] == [b for b, size in enumerate(sizes) for _ in range(size)] and count == len(sizes)


def test_a_load_sorts_small_splits_and_leaves_the_session_as_it_was(spark, odd, monkeypatch):
    option, write, seen = "spark.sql.files.maxPartitionBytes", BucketedTables.write, []

    def noted(store, table, rows, key):
        seen.append((table, spark.conf.get(option)))
        return write(store, table, rows, key)

    monkeypatch.setattr(BucketedTables, "write", noted)
    before = spark.conf.get(option)
    catalogue_load.load_deliveries(spark, Tables(spark, odd), fresh_folder(spark, "load-test"), stop_after=1)
    assert {value for table, value in seen if table == "state"} == {str(catalogue_load.SPLIT_BYTES)}
    assert spark.conf.get(option) == before
    spark.conf.set(option, "1m")
    try:
        with catalogue_load._small_splits(spark):
            assert spark.conf.get(option) == "1m"
        assert spark.conf.get(option) == "1m"
    finally:
        spark.conf.unset(option)


def test_an_update_without_its_record_is_never_read(spark):
    store = BucketedTables(spark, fresh_folder(spark, "tables-test"), 8)
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k string, v long")
    schema = rows().schema
    assert store.read("t", schema).count() == 0 and store.version() == 0
    store.commit(1, [store.write("t", rows(*((str(i), i) for i in range(50))), "k")])
    store.write("t", rows(("1", 100)), "k")  # stops before its record
    assert sorted(r.v for r in store.read("t", schema).collect()) == list(range(50))
    touched = store.touched(rows(("1", 0)), "k")
    changed = store.read("t", schema, touched).withColumn("v", F.col("v") + 1000)
    store.commit(2, [store.write("t", changed, "k")])
    assert len(touched) == 1 and store.read("t", schema).count() == 50
    assert store.read("t", schema).where("v >= 1000").count() == changed.count() > 0


def test_streamed_state_equals_batch_state(spark, odd):
    assert spark_rows(stream_jobs.stream_latest_product_state(spark, odd)) == spark_rows(jobs.latest_product_state(spark, odd))


def test_stream_jobs_equal_batch(spark, odd, tmp_path):
    assert spark_rows(stream_jobs.stream_dedup_lines(spark, odd)) == duck_rows(odd, oracle.sql("dedup_feed_lines"))
    assert spark_rows(stream_jobs.stream_late_lines(spark, odd)) == duck_rows(odd, oracle.sql("stream_late_lines"))
    assert spark_rows(stream_jobs.stream_quarantine_json(spark, odd)) == spark_rows(jobs.quarantine_feed_json(spark, odd))
    cities = stream_jobs.stream_city_enrichment(spark, odd)
    lookup = jobs.city_country_fuzzy(spark, odd).select("city", "country")
    feed = Tables(spark, odd).feed_lines.where((F.col("attribute_name") == "City") & F.col("id").isNotNull())
    batch = feed.select("id", "delivery_id", "line_no", F.col("attribute_value").alias("city")).join(lookup, "city", "left")
    assert spark_rows(cities) == spark_rows(batch.select("id", "delivery_id", "line_no", "city", "country"))


def test_hourly_lines(spark, odd):
    want = duck_rows(odd, """
        SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS ws, time_bucket(INTERVAL 1 HOUR, sent_at) + INTERVAL 1 HOUR AS we,
               supplier_id, count(*) AS lines, count(DISTINCT id) AS products
        FROM feed_lines WHERE sent_at IS NOT NULL GROUP BY 1, 2, 3""")
    assert spark_rows(stream_jobs.stream_hourly_lines(spark, odd)) == want


def test_history_matches_pandas(spark, sample):
    got = {(r.id, r.delivery_id): r for r in jobs.product_history_scd2(spark, sample).collect()}
    df = duckdb.sql(f"SELECT * FROM '{sample}/feed_lines.parquet' WHERE id IS NOT NULL").df()
    expected = {}
    for pid, g in df.groupby("id"):
        snaps = []
        for did, d in g.groupby("delivery_id"):
            m = {}
            for a in VEHICLE_ATTRIBUTES:
                vals = d.loc[d.attribute_name == a, "attribute_value"]
                if len(vals):
                    nn = vals.dropna()
                    m[a] = max(nn) if len(nn) else None
            snaps.append((d.received_at.max(), did, m))
        snaps.sort(key=lambda s: (s[0], s[1]))
        kept = [s for i, s in enumerate(snaps) if i == 0 or s[2] != snaps[i - 1][2]]
        for i, (ts, did, m) in enumerate(kept):
            expected[(pid, did)] = (pd.Timestamp(kept[i + 1][0]) if i + 1 < len(kept) else None, m)
    assert set(got) == set(expected)
    for k, (valid_to, m) in expected.items():
        r = got[k]
        assert dict(r.attributes) == m
        assert r.is_current == (valid_to is None)
