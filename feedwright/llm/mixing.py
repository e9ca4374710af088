"""Mixing sources to target weights with blocks of fixed length.

The documents of a source are laid end to end and cut into blocks of so many
words. A source's target fixes how many blocks the mix takes from it. One
multinomial draw deals them to the output shards. Slot ``k`` of a source takes
the block that a pseudorandom permutation of its indexes gives for ``k``, so no
block comes a second time before all have come once. Documents and slots
meet in a join by block index.

Each task that stores documents also adds up the words before each one. With
the sums of the tasks before it, that gives every document its place, so texts
are sent over the network once, as blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.repeats import id_type
from feedwright.llm.rolling import slices
from feedwright.sources.workspace import fresh_folder

_SLOTS_AT_ONCE = 1 << 16


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``text`` and ``size``, the number of words between
    white space, of every row; ``part``, the task that has it, and ``before``, the
    words of its source that come before it there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sums = TaskContext.get().partitionId(), {}
        for batch in slices(batches):
            sizes, before = [], []
            for source, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                sizes.append(len((text or "").encode("utf-8", "surrogatepass").split()))
                before.append(sums.get(source, 0))
                sums[source] = before[-1] + sizes[-1]
            columns = [pa.array(sizes, pa.int64()), pa.array([part] * len(sizes), pa.int32()), pa.array(before, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["doc_id", "source", "text", "size", "part", "before"])

    chosen = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(count, f"doc_id {id_type(docs)}, source string, text string, size bigint, part int, before bigint")


def source_targets(sizes: DataFrame, weights: list[float], share: float, repeats: float) -> DataFrame:
    """One row per source: ``number``, ``source``, ``source_size`` and ``target``.

    The sources in order of their names, NULL last, weigh ``weights``, over
    and over. Together they get ``share`` times all sizes. None gets more than
    ``repeats`` times its own size; what it can't use goes to the others by
    weight. So each target is the lesser of that limit and a common level
    times the weight, and the level follows from running sums over the sources
    in the order in which they reach their limits.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("number", number).withColumn("weight", F.array(*map(F.lit, map(float, weights)))[F.col("number") % len(weights)])
    weighed = weighed.withColumn("limit", repeats * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (share * F.sum("source_size").over(everything) - before) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighed.withColumn("level", level)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    levelled = levelled.withColumn("level", F.first(reached, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return levelled.select("number", "source", "source_size", target.alias("target"))


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of ``range(size)``, at the given indexes.

    Feistel rounds permute the next larger power of four; results beyond
    ``size`` go through again until they fall inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), np.asarray(index, np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((seed + turn * 0x9E3779B97F4A7C15) % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xA0761D6478BD642F)
            left, right = right, left ^ (mixed >> np.uint64(40) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _seed(number: int, seed: int) -> int:
    return xxhash.xxh64_intdigest(f"{seed}:{number}")


def draw_slots(targets: DataFrame, block: int, shards: int, seed: int) -> DataFrame:
    """``number``, ``block``, ``shard`` and ``slot`` of each block that the mix takes."""
    blocks = F.ceil(F.col("source_size") / block)
    wanted = F.least(F.round(F.col("target") * blocks / F.col("source_size")).cast("bigint"), 2 * blocks)
    sized = targets.where("source_size > 0").select("number", blocks.cast("bigint").alias("blocks"), wanted.alias("wanted"))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, blocks, wanted in batch.itertuples(index=False):
                counts = np.random.default_rng(_seed(number, seed)).multinomial(wanted, np.full(shards, 1 / shards))
                firsts = np.cumsum(counts) - counts
                yield pd.DataFrame({"number": number, "blocks": blocks, "shard": np.arange(shards), "first": firsts, "taken": counts})

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, blocks, shard, first, taken in batch.itertuples(index=False):
                for at in range(0, taken, _SLOTS_AT_ONCE):
                    slot = np.arange(at, min(taken, at + _SLOTS_AT_ONCE))
                    yield pd.DataFrame({"number": number, "block": permuted((first + slot) % blocks, blocks, _seed(number, seed)), "shard": shard, "slot": slot})

    dealt = sized.mapInPandas(deal, "number int, blocks bigint, shard int, first bigint, taken bigint").where("taken > 0")
    return dealt.repartition("number", "shard").mapInPandas(fill, "number int, block bigint, shard int, slot bigint")


class Mix:
    """A mix of ``docs``, with its tables kept in the shared folder.

    ``docs`` has ``doc_id``, ``source`` and ``text``. Each row is a document of
    its own, whatever its ``doc_id``. Documents without words take no part. NULL sources form one source. An empty table gives an empty
    mix. The same rows in the same order give the same mix for a seed.
    """

    def __init__(self, docs: DataFrame, weights: list[float], share: float = 1.5, repeats: float = 2.0, block: int = 256, shards: int = 64, seed: int = 0) -> None:
        spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "mix")

        def kept(table: DataFrame, name: str) -> DataFrame:
            table.write.parquet(f"{folder}/{name}")
            return spark.read.parquet(f"{folder}/{name}")

        self.block = block
        docs = kept(sized_documents(docs), "documents")
        self.targets = kept(source_targets(docs.select("source", "size"), weights, share, repeats), "targets")
        sums = docs.groupBy("source", "part").agg(F.sum("size").alias("all"))
        earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        offsets = sums.select(F.col("source").alias("of"), F.col("part").alias("in"), F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("offset"))
        # A row for each source of each task that stored documents.
        offsets = kept(offsets.join(self.targets, F.col("of").eqNullSafe(F.col("source"))).drop("source"), "offsets")
        placed = docs.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
        #: Each document with its size and the position of its first word in its source.
        self.placed = placed.withColumn("start", F.col("offset") + F.col("before")).drop("of", "in", "part", "before", "offset")
        #: Which block of which source fills each slot of each output shard.
        self.slots = kept(draw_slots(self.targets, block, shards, seed), "slots")

    def taken(self) -> DataFrame:
        """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``,
        the words that the mix takes from the document, repeats counted."""
        last = F.col("start") + F.col("size")
        parts = self.placed.where("size > 0").select(
            "number", "start", "size", F.explode(F.sequence(F.floor(F.col("start") / self.block), F.floor((last - 1) / self.block))).alias("block")
        )
        words = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * self.block) - F.greatest("start", F.col("block") * self.block)
        times = self.slots.groupBy("number", "block").agg(F.count(F.lit(1)).alias("times"))
        taken = parts.withColumn("words", words).join(times, ["number", "block"]).groupBy("number", "start").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
        # Documents without words share the start of the next one, but take nothing.
        own = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0)
        return self.placed.join(taken, ["number", "start"], "left").select("doc_id", "source", "size", "source_size", "target", own.cast("bigint").alias("taken"))

    def texts(self) -> DataFrame:
        """The mix itself: ``shard``, ``slot``, ``source``, ``doc_ids`` and ``text``
        of each block; texts of several documents stand a blank line apart."""
        size = self.block

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                rows = []
                for doc, text, number, start in zip(*(c.to_pylist() for c in batch.columns)):
                    raw = text.encode("utf-8", "surrogatepass")
                    words, at = raw.split(), 0
                    done = 0
                    while done < len(words):
                        block = (start + done) // size
                        part = words[done : (block + 1) * size - start]
                        low = high = raw.index(part[0], at)
                        for word in part:
                            high = raw.index(word, high) + len(word)
                        rows.append((number, block, start + done, doc, raw[low:high].decode("utf-8", "replace")))
                        at, done = high, done + len(part)
                columns = list(zip(*rows)) or [()] * 5
                types = [pa.int32(), pa.int64(), pa.int64(), batch.column(0).type, pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["number", "block", "at", "doc_id", "part"])

        placed = self.placed.where("size > 0").select("doc_id", "text", "number", "start")
        parts = placed.mapInArrow(cut, f"number int, block bigint, at bigint, doc_id {id_type(placed)}, part string")
        blocks = parts.groupBy("number", "block").agg(F.sort_array(F.collect_list(F.struct("at", "doc_id", "part"))).alias("parts"))
        sources = self.targets.select("number", "source")
        return (
            blocks.join(self.slots, ["number", "block"]).join(sources, "number")
            .select("shard", "slot", "source", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.part", "\n\n").alias("text"))
        )
