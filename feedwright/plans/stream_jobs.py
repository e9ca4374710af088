"""Packaged streaming jobs over a feed folder.

Each job streams its table from ``base`` (all files present are processed,
then the query stops), keeps its checkpoint and sink below a fresh folder of
the session's checkpoint folder, and returns the sink's final table. Run the
functions in :mod:`feedwright.streaming.feeds` directly to keep a stream
running against a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.profile import VEHICLE
from feedwright.sources.gazetteer import load_gazetteer
from feedwright.sources.tables import SCHEMAS, table_path
from feedwright.sources.workspace import fresh_folder
from feedwright.streaming import feeds

P = VEHICLE

#: Bytes of files that a batch takes. Each batch has a fixed cost, so their number should follow the data, not its files.
BATCH_BYTES = 256 << 20


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, base: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table of the feed folder as a file stream with its fixed schema.

    A table stored as a folder streams its part files; a table stored as a
    single file streams from the feed folder, filtered to that file name.
    A batch takes files up to ``batch_bytes``, at least one.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(base)


def stream_latest_product_state(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_folder(spark, "stream_state")
    feeds.stream_latest_state(read_stream(spark, base, "feed_lines"), f"{root}/table", f"{root}/checkpoint", P)
    return feeds.current_state(spark, f"{root}/table", P)


def stream_hourly_lines(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_folder(spark, "stream_hourly")
    feeds.stream_hourly_lines(read_stream(spark, base, "feed_lines"), f"{root}/table", f"{root}/checkpoint")
    return feeds.hourly_counts(spark, f"{root}/table").select("window_start", "window_end", "supplier_id", "lines", "products")


def stream_city_enrichment(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_folder(spark, "stream_cities")
    feeds.stream_city_enrichment(read_stream(spark, base, "feed_lines"), load_gazetteer(spark, base), f"{root}/table", f"{root}/checkpoint", P)
    return feeds.read_sink(spark, f"{root}/table").select("id", "delivery_id", "line_no", "city", "country")


def stream_quarantine_json(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_folder(spark, "stream_quarantine")
    feeds.stream_quarantine(read_stream(spark, base, "feed_json"), f"{root}/out", f"{root}/checkpoint")
    return feeds.read_sink(spark, f"{root}/out/status").select("delivery_id", "line_no", "status", "reason")


def stream_dedup_lines(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_folder(spark, "stream_dedup")
    feeds.stream_dedup(read_stream(spark, base, "feed_lines"), f"{root}/table", f"{root}/checkpoint")
    return feeds.read_sink(spark, f"{root}/table").select(*SCHEMAS["feed_lines"].fieldNames())


def stream_late_lines(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_folder(spark, "stream_late")
    feeds.stream_late_lines(read_stream(spark, base, "feed_lines"), f"{root}/table", f"{root}/checkpoint")
    return feeds.read_sink(spark, f"{root}/table").select("delivery_id", "line_no", "id", "supplier_id", "lag_hours")
