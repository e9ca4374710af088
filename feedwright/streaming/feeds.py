"""Structured Streaming versions of the feed jobs.

Every micro-batch is written once, whatever fails in between: each attempt
writes to a folder of its own and then, last, a commit record that names it.
A batch replayed after a failure finds its record and does nothing; files of
an attempt without a record are never read. :func:`read_sink` gives the rows
of all committed batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.fuzzy import lookup_country
from feedwright.operators.lookup import gazetteer_last_per_name
from feedwright.operators.quality import late_lines
from feedwright.operators.state import finish_state, merge_aggregates, state_aggregates
from feedwright.profile import VEHICLE, Profile
from feedwright.sources.buckets import BucketedTables
from feedwright.sources.feed_json import parse_feed_json, quarantine_reason
from feedwright.sources.tables import FEED_LINES


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    """Commit records ``(batch_id, folder)`` of a sink, or None before the first."""
    try:
        return spark.read.schema("batch_id bigint, folder string").parquet(f"{path}/commits")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's output to the sink at ``path`` unless it is committed already."""
    spark = df.sparkSession
    done = _commits(spark, path)
    if done is not None and done.where(F.col("batch_id") == batch_id).limit(1).count():
        return
    folder = f"{path}/data/{batch_id}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    record = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(folder).alias("folder"))
    record.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all committed batches."""
    done = _commits(spark, path)
    # One short row per batch.
    folders = [r.folder for r in done.select("folder").distinct().collect()] if done is not None else []
    if not folders:
        raise ValueError(f"no batch has been committed at {path}")
    return spark.read.parquet(*folders)


def _batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(transform(batch) if transform else batch, path, batch_id)

    return write


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``sink`` and stop."""
    q = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


# ---------------------------------------------------------------- latest product state


def stream_latest_state(lines: DataFrame, out: str, checkpoint: str, profile: Profile = VEHICLE, buckets: int = 64) -> None:
    """Keep the wide state of every product as lines arrive.

    Each batch is reduced to one partial state per product (maxima over
    arrival order) and merged with the stored state. That lies in buckets by
    product, and a batch reads and writes only those of its own products. The
    table has one row per product. Nothing is kept in a state store.
    ``buckets`` must stay the same for one ``out``.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        store = BucketedTables(batch.sparkSession, out, buckets)
        if store.records().where(F.col("item") == batch_id).limit(1).count():
            return
        delta = batch.where(F.col("id").isNotNull()).groupBy("id").agg(*state_aggregates(profile)).persist()
        merged = store.read("state", delta.schema, store.touched(delta, "id")).unionByName(delta).groupBy("id").agg(*merge_aggregates(profile))
        store.commit(batch_id, [store.write("state", merged, "id")], batch.sparkSession.range(batch_id, batch_id + 1))
        delta.unpersist()

    run_to_end(lines, merge, checkpoint)


def current_state(spark: SparkSession, out: str, profile: Profile = VEHICLE) -> DataFrame:
    """The state of every product after the last committed batch."""
    empty = spark.createDataFrame([], FEED_LINES).groupBy("id").agg(*state_aggregates(profile))
    return finish_state(BucketedTables(spark, out).read("state", empty.schema), profile)


# ---------------------------------------------------------------- hourly counts


def stream_hourly_lines(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Lines per supplier, product and hour of ``sent_at``, counted batch by batch.

    Counts add up over batches, so no state is kept and no line is too late,
    in whatever order the files arrive.
    """

    def count(batch: DataFrame) -> DataFrame:
        window = F.window("sent_at", "1 hour")
        keyed = batch.where(F.col("sent_at").isNotNull()).groupBy(window.alias("w"), "supplier_id", "id").agg(F.count(F.lit(1)).alias("lines"))
        return keyed.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "supplier_id", "id", "lines")

    run_to_end(lines, _batch_writer(out, count), checkpoint)


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Hourly counts over all batches; distinct products per window."""
    per_product = read_sink(spark, out).groupBy("window_start", "window_end", "supplier_id", "id").agg(F.sum("lines").alias("lines"))
    return per_product.groupBy("window_start", "window_end", "supplier_id").agg(F.sum("lines").alias("lines"), F.count("id").alias("products"))


# ---------------------------------------------------------------- city enrichment


def stream_city_enrichment(lines: DataFrame, gazetteer: DataFrame, out: str, checkpoint: str, profile: Profile = VEHICLE) -> None:
    """Attach a country to each arriving City line.

    Each batch resolves only its own distinct city texts against the static
    gazetteer (exact first, then fuzzy) and joins them back.
    """
    # The gazetteer is static: reduce it to one row per name once per run,
    # not once per micro-batch.
    names = gazetteer_last_per_name(gazetteer).checkpoint(eager=True)
    city = lines.where(F.col("id").isNotNull() & (F.col("attribute_name") == profile.city_column)).select(
        "id", "delivery_id", "line_no", F.col("attribute_value").alias("city")
    )

    def enrich(batch: DataFrame) -> DataFrame:
        countries = lookup_country(batch.select("city"), names, profile.match_threshold, fill=profile.fill).select(
            F.col("city").alias("__c"), "country"
        )
        return batch.join(countries, F.col("city") == F.col("__c"), "left").drop("__c")

    run_to_end(city, _batch_writer(out, enrich), checkpoint)


# ---------------------------------------------------------------- JSON validation


def stream_quarantine(raw: DataFrame, out: str, checkpoint: str) -> None:
    """Validate arriving JSON lines; quarantined lines keep reason and text."""
    parsed = quarantine_reason(parse_feed_json(raw, keep=("delivery_id", "line_no", "line")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch_once(batch.where(F.col("status") == "quarantined").select("delivery_id", "line_no", "reason", "line"), f"{out}/quarantined", batch_id)
        write_batch_once(batch.where(F.col("status") == "valid").drop("line", "is_object", "status", "reason"), f"{out}/valid", batch_id)
        write_batch_once(batch.select("delivery_id", "line_no", "status", "reason"), f"{out}/status", batch_id)
        batch.unpersist()

    run_to_end(parsed, write, checkpoint)


# ---------------------------------------------------------------- dedup and late lines

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep their state in RocksDB, so it may outgrow the memory of the executors."""
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before) if before else spark.conf.unset(_STATE_STORE)


def stream_dedup(lines: DataFrame, out: str, checkpoint: str, watermark: str | None = None) -> None:
    """Emit each exact line content the first time it is seen.

    The state holds a SHA-256 hash per distinct line, not the line itself, and lies on disk.
    Without ``watermark`` it is kept for good (exact under
    any arrival order). With one (on ``received_at``) state older than the
    delay is dropped; a repeat always shares its original's ``received_at``.
    """
    src = lines.withWatermark("received_at", watermark) if watermark else lines
    content = F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in lines.columns)))
    first = src.withColumn("line_hash", F.unhex(F.sha2(content, 256))).dropDuplicates(["line_hash", *(["received_at"] if watermark else [])])
    with state_on_disk(lines.sparkSession):
        run_to_end(first.drop("line_hash"), _batch_writer(out), checkpoint)


def stream_late_lines(lines: DataFrame, out: str, checkpoint: str, hours: float = 24.0) -> None:
    """Alert rows for lines received more than ``hours`` after being written."""
    run_to_end(late_lines(lines, hours), _batch_writer(out), checkpoint)
