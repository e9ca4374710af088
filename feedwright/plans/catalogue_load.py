"""Resumable, delivery-by-delivery catalogue load.

Parsed deliveries are applied in arrival order ``(received_at, delivery_id)``
in batches, each about as large as all before it. Applying a batch merges its lines into the stored product state
(maxima over arrival order, so merging is associative and the batching
never changes the result) and upserts the affected products into the
catalogue. State and catalogue lie in buckets by product, and a batch reads and
writes only the buckets of its own products. Its commit record names its
deliveries as well; a restarted load skips every recorded delivery.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.operators.fuzzy import lookup_country
from feedwright.operators.lookup import gazetteer_last_per_name
from feedwright.operators.state import CATALOGUE_COLUMNS, catalogue_rows, finish_state, merge_aggregates, state_aggregates, upsert
from feedwright.profile import VEHICLE, Profile
from feedwright.sources.buckets import BucketedTables
from feedwright.sources.gazetteer import load_gazetteer
from feedwright.sources.tables import Tables
from feedwright.sources.workspace import fresh_folder


#: Bytes of files that a task reads at most. It sorts their rows by product, which takes over ten times as much memory.
SPLIT_BYTES = 16 << 20
_SPLIT = "spark.sql.files.maxPartitionBytes"


@contextmanager
def _small_splits(spark: SparkSession) -> Iterator[None]:
    """Tables read inside go to more tasks, each with few enough rows to be sorted in memory."""
    before = spark.conf.get(_SPLIT, None)
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > SPLIT_BYTES:
        spark.conf.set(_SPLIT, SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT, before) if before else spark.conf.unset(_SPLIT)


def _city_lookup(spark: SparkSession, tables: Tables, names: DataFrame, root: str, profile: Profile) -> DataFrame:
    """Country of every city text of the feed; each text is matched once per load folder.

    A start matches only texts that no earlier one has stored. They go to a
    new folder, which counts once a record names it, so a stop in between
    leaves nothing that a later start could trip over.
    """
    known = _stored_lookup(spark, root)
    texts = tables.feed_lines.where(F.col("attribute_name") == profile.city_column).select(F.col("attribute_value").alias("city")).distinct()
    new = (texts.join(known, texts["city"].eqNullSafe(known["city"]), "left_anti") if known is not None else texts).checkpoint(eager=True)
    if known is None or new.limit(1).count():
        folder = f"{root}/city_lookup/{uuid.uuid4().hex[:12]}"
        lookup_country(new, names, profile.match_threshold, fill=profile.fill).select("city", "country").write.parquet(folder)
        spark.range(1).select(F.lit(folder).alias("folder")).write.mode("append").parquet(f"{root}/lookups")
    return _stored_lookup(spark, root)


def _stored_lookup(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        records = spark.read.schema("folder string").parquet(f"{root}/lookups").collect()  # one per start with new texts
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return spark.read.schema("city string, country string").parquet(*(r.folder for r in records))


def _delivery_batches(pending: DataFrame, batch_size: int, applied: int = 0) -> tuple[DataFrame, int]:
    """``(delivery_id, batch)`` in arrival order, and the number of batches.

    The first batch ends at ``batch_size`` deliveries in all, the ``applied`` ones
    included, and each later one at twice as many. A batch writes most of what is
    stored again, so batches of one size would cost the square of the deliveries.

    The rank is computed without a single-partition sort: deliveries are
    range-partitioned by arrival, numbered within their partition, and
    offset by the sizes of the earlier partitions (one small row per
    partition). The numbering is checkpointed so that it stays fixed.
    """
    parts = max(1, pending.sparkSession.sparkContext.defaultParallelism)
    keys = ["received_at", "delivery_id"]
    ordered = pending.select(*keys).repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    tagged = ordered.select("delivery_id", F.spark_partition_id().alias("pid"), F.monotonically_increasing_id().alias("mid")).checkpoint(eager=True)
    sizes = tagged.groupBy("pid").agg(F.count(F.lit(1)).alias("n"), F.min("mid").alias("first"))
    before = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    position = F.lit(applied) + F.col("offset") + F.col("mid") - F.col("first")
    ranked = tagged.join(F.broadcast(offsets), "pid").select("delivery_id", _doublings(position, batch_size).alias("batch")).checkpoint(eager=True)
    ends = ranked.agg(F.min("batch").alias("first"), F.max("batch").alias("last")).first()
    if ends["first"] is None:
        return ranked, 0
    return ranked.withColumn("batch", F.col("batch") - ends["first"]), ends["last"] - ends["first"] + 1


def _doublings(position: Column, size: int) -> Column:
    """How often ``size`` must double to exceed ``position``."""
    times = F.floor(position / size).cast("bigint")
    return F.when(times > 0, F.length(F.bin(times))).otherwise(0)


def load_deliveries(
    spark: SparkSession,
    tables: Tables,
    root: str,
    batch_size: int = 32,
    stop_after: int | None = None,
    profile: Profile = VEHICLE,
    buckets: int = 64,
) -> DataFrame:
    """Apply pending parsed deliveries to the catalogue stored under ``root``.

    A stop before a batch's commit record leaves the last committed version in
    force, and nothing written earlier is ever replaced. ``stop_after`` applies
    at most that many batches and returns (as a stop would); calling again
    resumes. Batches start at ``batch_size`` deliveries and grow with what is applied. ``buckets`` must stay the same for one ``root``. Returns the current catalogue.
    """
    store = BucketedTables(spark, root, buckets)
    done = store.records().where(F.col("item").isNotNull()).select(F.col("item").alias("delivery_id"))
    pending = tables.deliveries.where(F.col("landing") == "parsed").join(done, "delivery_id", "left_anti")
    batches, count = _delivery_batches(pending, batch_size, done.count())
    catalogue_schema = tables.catalogue.select(*CATALOGUE_COLUMNS).schema
    version = store.version()
    if not version:
        version = 1
        store.commit(version, [store.write("catalogue", tables.catalogue.select(*CATALOGUE_COLUMNS), "product_key")])
    if count:
        names = gazetteer_last_per_name(load_gazetteer(spark, tables.base))
        countries = _city_lookup(spark, tables, names, root, profile)
        # One pass over the feed splits the pending lines by batch and reduces each to its products' state.
        split = f"{root}/pending/{uuid.uuid4().hex[:12]}"
        lines = tables.feed_lines.where(F.col("id").isNotNull()).join(batches, "delivery_id")
        with _small_splits(spark):
            lines.groupBy("batch", "id").agg(*state_aggregates(profile)).write.partitionBy("batch").parquet(split)
        changes = spark.read.parquet(split)
    for batch in range(count if stop_after is None else min(count, stop_after)):
        delta = changes.where(F.col("batch") == batch).drop("batch")
        touched = store.touched(delta, "id")
        merged = store.read("state", delta.schema, touched).unionByName(delta).groupBy("id").agg(*merge_aggregates(profile))
        with _small_splits(spark):
            states = store.write("state", merged, "id")
        new = spark.read.schema(delta.schema).parquet(states.first()["folder"]) if touched else delta
        rows = catalogue_rows(finish_state(new.join(delta.select("id"), "id", "left_semi"), profile), tables.colour_terms, names, profile, countries)
        catalogue = store.write("catalogue", upsert(store.read("catalogue", catalogue_schema, touched), rows), "product_key")
        version += 1
        store.commit(version, [states, catalogue], batches.where(F.col("batch") == batch).select("delivery_id"))
    return store.read("catalogue", catalogue_schema)


def resume_delivery_load(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load every parsed delivery into the catalogue, resuming from ``root`` if given."""
    root = root or fresh_folder(spark, "delivery_load")
    return load_deliveries(spark, Tables(spark, base), root)
