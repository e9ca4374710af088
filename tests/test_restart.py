"""Streams restarted on a growing landing folder give the batch result once."""

from __future__ import annotations

from conftest import spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedwright.operators.state import latest_product_state
from feedwright.plans import stream_jobs
from feedwright.sources.tables import FEED_LINES, Tables
from feedwright.sources.workspace import fresh_folder
from feedwright.streaming import feeds


def test_state_stream_survives_restart(spark, odd):
    feed = Tables(spark, odd).feed_lines
    landing = fresh_folder(spark, "landing")
    root = fresh_folder(spark, "restart")
    halves = feed.withColumn("half", (F.col("delivery_id") % 2).cast("int"))
    halves.where("half = 0").drop("half").write.parquet(f"{landing}/part=0")
    stream = lambda: spark.readStream.schema(FEED_LINES).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    feeds.stream_latest_state(stream(), f"{root}/table", f"{root}/checkpoint")
    first = feeds.current_state(spark, f"{root}/table").count()
    assert first == latest_product_state(halves.where("half = 0").drop("half")).count()
    halves.where("half = 1").drop("half").write.parquet(f"{landing}/part=1")
    feeds.stream_latest_state(stream(), f"{root}/table", f"{root}/checkpoint")
    assert spark_rows(feeds.current_state(spark, f"{root}/table")) == spark_rows(latest_product_state(feed))


def test_dedup_stream_across_restarts(spark, odd):
    feed = Tables(spark, odd).feed_lines
    landing = fresh_folder(spark, "landing")
    root = fresh_folder(spark, "dedup-restart")
    # Repeats split across the two runs must still be emitted once.
    feed.write.parquet(f"{landing}/part=0")
    stream = lambda: spark.readStream.schema(FEED_LINES).parquet(f"{landing}/*")
    feeds.stream_dedup(stream(), f"{root}/table", f"{root}/checkpoint")
    feed.write.parquet(f"{landing}/part=1")
    feeds.stream_dedup(stream(), f"{root}/table", f"{root}/checkpoint")
    assert spark_rows(feeds.read_sink(spark, f"{root}/table")) == spark_rows(feed.distinct())


def test_hourly_counts_need_no_arrival_order(spark, odd):
    feed = Tables(spark, odd).feed_lines
    landing, root = fresh_folder(spark, "landing"), fresh_folder(spark, "hourly-restart")
    quarter = F.ntile(4).over(Window.orderBy(F.desc("received_at")))
    parts = feed.withColumn("part", quarter).persist()
    stream = lambda: spark.readStream.schema(FEED_LINES).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    for part in (1, 2, 3, 4):  # the newest lines land first, and the stream restarts each time
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{landing}/part={part}")
        feeds.stream_hourly_lines(stream(), f"{root}/table", f"{root}/checkpoint")
    counted = feeds.hourly_counts(spark, f"{root}/table").agg(F.sum("lines")).first()[0]
    assert counted == feed.where("sent_at IS NOT NULL").count()


def test_small_files_share_a_batch(spark, odd):
    feed, base = Tables(spark, odd).feed_lines, fresh_folder(spark, "small-files")
    feed.repartition(5).write.parquet(f"{base}/feed_lines.parquet")
    for size, batches in ((stream_jobs.BATCH_BYTES, 1), (1, 5)):
        root = fresh_folder(spark, "batches")
        feeds.stream_late_lines(stream_jobs.read_stream(spark, base, "feed_lines", size), f"{root}/table", f"{root}/checkpoint")
        assert spark.read.parquet(f"{root}/table/commits").count() == batches


def test_replayed_batch_is_written_once(spark):
    sink, rows = fresh_folder(spark, "sink"), spark.range(10)
    rows.write.parquet(f"{sink}/data/0-stopped")  # what an attempt leaves that stopped before its commit
    feeds.write_batch_once(rows, sink, 0)
    feeds.write_batch_once(rows, sink, 0)
    assert feeds.read_sink(spark, sink).count() == 10
