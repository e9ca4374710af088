"""From raw documents to a training mix in five stages.

Every stage takes ``(spark, docs, base)`` and returns a table that is written
as Parquet before the next stage reads it, so a lost executor never costs more
than the running stage. ``base`` is the folder of the tables. All stages but the last return
the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.llm.mixing import Mix
from feedwright.llm.phrase_index import remove_leaks
from feedwright.llm.quality_outliers import keep_good
from feedwright.llm.queries import MIX_WEIGHTS
from feedwright.llm.secret_links import mask_secrets
from feedwright.llm.simhash_tiles import keep_one_of_each
from feedwright.sources.workspace import fresh_folder


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers in their group."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return keep_one_of_each(docs, shingle=3, radius=3)


def decontamination(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut the benchmark's phrases out of the texts."""
    return remove_leaks(docs, spark.read.parquet(f"{base}/benchmark.parquet"), 10)


def secret_masking(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Put placeholders where credentials stood."""
    return mask_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Blocks of text in which the sources have their target weights."""
    return Mix(docs, MIX_WEIGHTS).texts()


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scans", secret_masking),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table in ``base``."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
