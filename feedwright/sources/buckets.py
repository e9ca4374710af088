"""Tables kept in buckets by key, of which an update writes only those it touches.

Rows lie in the bucket that the hash of their key names. An update reads the
buckets of its keys, writes their new content to a folder of its own and then,
last, one commit record that names the folder of each bucket it wrote. A
bucket's current content is where the latest record says. So untouched buckets
stay where they are, nothing is overwritten, and what an update leaves that
stopped before its record is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: ``item`` is free for what the update stands for, such as a delivery; its rows name no table.
RECORD = "version bigint, table string, bucket int, folder string, item bigint"


class BucketedTables:
    """The tables below ``root``. All share their updates, each of which counts as a whole or not at all."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 256) -> None:
        self.spark, self.root, self.buckets = spark, root, buckets

    def records(self) -> DataFrame:
        """The commit records; empty before the first update."""
        try:
            return self.spark.read.schema(RECORD).parquet(f"{self.root}/commits")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], RECORD)

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, key: str) -> list[int]:
        """Numbers of the buckets that hold the keys of ``rows``: as many as there are buckets at most."""
        return sorted(r[0] for r in rows.select(self.bucket(key)).distinct().collect())

    def read(self, table: str, schema: T.StructType, buckets: list[int] | None = None) -> DataFrame:
        """Current rows of ``table``, or of some of its buckets."""
        rows = self.records().where(F.col("table") == table)
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(buckets))
        latest = rows.groupBy("bucket").agg(F.max_by("folder", "version").alias("folder")).collect()  # one row per bucket
        if not latest:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{r['folder']}/bucket={r['bucket']}" for r in latest))

    def write(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        """Store the whole new content of the buckets in ``rows``; return their records, to be committed."""
        folder = f"{self.root}/{table}/{uuid.uuid4().hex[:12]}"
        rows.withColumn("bucket", self.bucket(key)).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        written = self.spark.read.parquet(folder).select(F.col("bucket").cast("int").alias("bucket")).distinct()
        return written.select(F.lit(table).alias("table"), "bucket", F.lit(folder).alias("folder"), F.lit(None).cast("bigint").alias("item"))

    def commit(self, version: int, records: list[DataFrame], items: DataFrame | None = None) -> None:
        """Make the written buckets current. ``items`` has one column of whole numbers to record with them."""
        rows = records[0]
        for more in records[1:]:
            rows = rows.unionByName(more)
        if items is not None:
            rows = rows.unionByName(items.select(F.lit(None).cast("string").alias("table"), F.lit(None).cast("int").alias("bucket"), F.lit(None).cast("string").alias("folder"), F.col(items.columns[0]).cast("bigint").alias("item")))
        # One file, so that the record appears at once.
        rows.select(F.lit(version).cast("bigint").alias("version"), "table", "bucket", "folder", "item").coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def version(self) -> int:
        """Number of the last update; 0 before the first."""
        return self.records().agg(F.max("version")).first()[0] or 0
