"""SimHash near-duplicates by exact, tiled comparison of fingerprints.

A text's fingerprint has a bit set where more than half of the hashes of its
shingles have it set. Equal fingerprints are merged first, so copies cost
nothing further. Two fingerprints within three bits of each other agree wholly
in at least two of five groups of bits; so each fingerprint goes to ten
buckets, one for each pair of groups, and every close pair meets in one of
them. This is exact, not a sample of candidates.

Within a bucket, fingerprints are sorted by population count and cut into
tiles. Two tiles are compared with exclusive-or and bit counts, unless their
population counts differ by more than the radius. A bucket too large for one
task is dealt out as pairs of parts. Tiles report only links that join
fingerprints not yet joined in that task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.rolling import LOWER, slices
from feedwright.operators.graph import connected_components
from feedwright.sources.workspace import fresh_folder

SEED = 42
TILE = 512
#: Fingerprints of one bucket that a task takes at a time.
PART = 20_000
_LOWER = LOWER.tobytes()


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of the lower-cased text's word shingles."""
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of each document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t or "", shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(hashed, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, fp bigint")


def _masks(radius: int) -> list[int]:
    """Bits of each choice of two among ``radius + 2`` groups: two numbers that
    differ in at most ``radius`` bits agree in all bits of at least one choice."""
    edges = np.linspace(0, 64, radius + 3).astype(int)
    groups = [sum(1 << b for b in range(a, z)) for a, z in zip(edges[:-1], edges[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(groups, 2)]


class _Joined:
    """Which fingerprints of a task are already joined."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


def tile_links(fps: np.ndarray, buckets: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Index pairs that join all fingerprints within ``radius`` bits in the same bucket.

    Rows are sorted by bucket, then by population count. Tiles run over bucket
    borders, so that thousands of small buckets share one comparison.
    """
    counts = np.bitwise_count(fps)
    joined, links = _Joined(len(fps)), []
    for a in range(0, len(fps), TILE):
        rows = slice(a, a + TILE)
        for b in range(a, len(fps), TILE):
            columns = slice(b, b + TILE)
            last = min(a + TILE, len(fps)) - 1
            if b > a and (buckets[b] != buckets[last] or counts[b] > counts[last] + radius):
                break
            near = np.bitwise_count(fps[rows, None] ^ fps[None, columns]) <= radius
            near &= buckets[rows, None] == buckets[None, columns]
            for i, j in zip(*(x.tolist() for x in np.nonzero(np.triu(near, 1) if a == b else near))):
                if joined.join(a + i, b + j):
                    links.append((a + i, b + j))
    return links


def near_links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``u``, ``v`` that join all fingerprints ``fp`` within ``radius``
    bits of each other; ``distinct`` has each fingerprint once."""
    spark = distinct.sparkSession
    folder = fresh_folder(spark, "buckets")
    choices = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_masks(radius))))
    bucketed = distinct.select("fp", F.explode(choices).alias("b")).select("fp", F.xxhash64("b.choice", "b.bits").alias("bucket"))
    shared = bucketed.groupBy("bucket").count().where("count > 1")
    shared.write.parquet(f"{folder}/shared")
    parts = F.ceil(F.col("count") / PART).cast("int")
    dealt = (
        bucketed.join(spark.read.parquet(f"{folder}/shared"), "bucket")
        .withColumn("part", F.pmod(F.xxhash64("fp"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("fp", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("tile"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            links = np.array(tile_links(rows[:, 0].view(np.uint64), rows[:, 1], radius), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(rows[links[:, i], 0]) for i in (0, 1)], ["u", "v"])

        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)], axis=1)
            # The last bucket of a batch may go on in the next.
            cut = int(np.searchsorted(rows[:, 1], rows[-1, 1])) if len(rows) else 0
            if cut:
                yield linked(np.ascontiguousarray(np.concatenate([*held, rows[:cut]])))
                held = []
            held.append(rows[cut:])
        if held:
            yield linked(np.ascontiguousarray(np.concatenate(held)))

    return dealt.repartition("tile").sortWithinPartitions("tile", F.bit_count("fp"), "fp").select("fp", "tile").mapInArrow(compare, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``: the
    smallest ``doc_id`` reachable over links of at most ``radius`` differing bits.

    ``doc_id`` is a whole number. Texts shorter than a shingle are hashed whole.
    NULL and empty texts share the fingerprint zero and link like any other.
    Rows without a ``doc_id`` come back without a component of their own.
    Repeated rows each come back.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "simhash")
    fingerprints(docs, shingle).write.parquet(f"{folder}/documents")
    hashed = spark.read.parquet(f"{folder}/documents")
    best = _best_of_groups(hashed, F.col("doc_id"), radius, folder)
    return hashed.join(best, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("best").alias("component_id"))


def _best_of_groups(hashed: DataFrame, value: Column, radius: int, folder: str) -> DataFrame:
    """``fp`` and ``best``, the least ``value`` among all rows whose fingerprints are joined with it."""
    spark = hashed.sparkSession
    hashed.groupBy("fp").agg(F.min(value).alias("least")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    components = connected_components(distinct.select(F.col("fp").alias("node")), near_links(distinct.select("fp"), radius))
    labelled = distinct.join(components.withColumnRenamed("node", "fp"), "fp")
    least = labelled.groupBy("component").agg(F.min("least").alias("best"))
    labelled.join(least, "component").select("fp", "best").write.parquet(f"{folder}/components")
    return spark.read.parquet(f"{folder}/components")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group.

    One row of each group stays, also where rows repeat or share a ``doc_id``. Rows
    without one come last.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "first")
    # Rows get their keys as they are stored, so that all who read them see the same ones.
    docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"), F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    fingerprints(rows.select(F.col("row").alias("doc_id"), "document.text"), shingle).write.parquet(f"{folder}/prints")
    ids = rows.select("row", F.col("document.doc_id").alias("id"))
    hashed = spark.read.parquet(f"{folder}/prints").withColumnRenamed("doc_id", "row").join(ids, "row")
    best = _best_of_groups(hashed, F.struct(F.col("id").isNull().alias("last"), "id", "row"), radius, folder)
    return rows.join(best.select("best.row").distinct(), "row", "left_semi").select("document.*")
