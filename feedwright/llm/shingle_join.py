"""Documents whose word shingles nearly agree, found by prefixes in several orders.

Sort the shingles of two similar sets in any order that all sets share: their
first few shingles have one in common. So similar sets must meet in the prefixes
of every order, and only pairs that do are compared in full. Each order begins
with rare shingles, which few documents share, and puts those that stand in many
documents last. Sets are brought together by the first order. Where a shingle stands in
both prefixes limits how much of the sets can agree, and so do the numbers of
their shingles in 64 classes. The other orders are then applied to the pairs left.

Equal sets are merged first. In a large group of near copies nearly all pairs
would meet, though few links suffice to join them. So each set is first compared
only with the foremost one that shares a shingle. After that, sets that are already
joined need no comparing, and those of the largest component that shares a shingle
are compared only with sets outside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.frequent import least_count
from feedwright.llm.repeats import id_type
from feedwright.llm.rolling import LOWER, U64, blocks, mix, running_hash, span_hash, symbols, word_spans
from feedwright.operators.graph import connected_components
from feedwright.sources.workspace import fresh_folder

ORDERS = 3
#: Common shingles that a task holds. Which ones it knows decides only how many pairs meet.
COMMON = 1 << 18
#: A shingle in fewer texts of a batch isn't counted as common there.
_LEAST = 4
#: Classes by which the shingles of a set are counted, in a byte each.
_CLASSES = 64
#: Bits of the map that tells a scan which texts are wanted.
_MAP_BITS = 1 << 26
_TURNS = [U64(0x9E3779B97F4A7C15), U64(0xC2B2AE3D27D4EB4F), U64(0x165667B19E3779F9)]


def shingle_sets(data: np.ndarray, bounds: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of the texts in a block, sorted, and the edges of each text in them."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, bounds)
    running = running_hash(span_hash(running_hash(symbols(data)), starts, ends))
    words = np.diff(first)
    number = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    text = np.repeat(np.arange(len(number)), number)
    at = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number) + first[text]
    hashes = span_hash(running, at, np.minimum(at + shingle, first[text + 1]))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(number) + 1))


def _common_shingles(docs: DataFrame, shingle: int, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that stand in many texts, sorted, and the size of their counts in bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_sets(data, bounds, shingle)[0] for _, data, bounds in blocks(batch.column(0))]
            if found:
                values, times = np.unique(np.concatenate(found), return_counts=True)
                often = times >= _LEAST
                yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(times[often].astype(np.int64))], ["token", "n"])

    docs.select("text").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/common")
    common = docs.sparkSession.read.parquet(f"{folder}/common")
    table = common.where(F.col("n") >= least_count(common, _LEAST, COMMON)).toPandas()  # COMMON rows at most
    tokens, counts = table["token"].to_numpy(np.int64).view(U64), table["n"].to_numpy(np.int64)
    order = np.argsort(tokens)
    return tokens[order], np.ceil(np.log2(counts[order] + 1)).astype(U64)


def _measured(docs: DataFrame, shingle: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Size, content hashes and the prefixes of every set, for each row of ``docs``."""
    tokens, bits = common

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in blocks(batch.column(2)):
                hashes, edges = shingle_sets(data, bounds, shingle)
                size = np.diff(edges)
                text = np.repeat(np.arange(len(size)), size)
                sums = [np.concatenate([[U64(0)], np.cumsum(mix(hashes ^ turn), dtype=U64)])[edges] for turn in _TURNS[:2]]
                rank = np.zeros(len(hashes), U64)
                if len(tokens):
                    at = np.minimum(np.searchsorted(tokens, hashes), len(tokens) - 1)
                    rank = np.where(tokens[at] == hashes, bits[at], U64(0)) << U64(57)
                prefix = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
                inside = np.arange(len(hashes)) - edges[text] < prefix[text]
                ends = pa.array(np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32))
                # Half a hash will do: a chance agreement only adds a pair to compare.
                orders = [hashes[np.lexsort((rank | mix(hashes * turn) >> U64(7), text))][inside].astype(np.uint32).view(np.int32) for turn in _TURNS]
                classes = np.bincount(text * _CLASSES + (hashes >> U64(58)).astype(np.int64), minlength=_CLASSES * len(size))
                counts = np.minimum(classes, 255).astype(np.uint8).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(row, len(size)) for i in (0, 1)), pa.array(size), *(pa.array(np.diff(s).view(np.int64)) for s in sums),
                     pa.array([counts[i : i + _CLASSES] for i in range(0, len(counts), _CLASSES)], pa.binary()),
                     *(pa.ListArray.from_arrays(ends, pa.array(o)) for o in orders)],
                    ["doc_id", "print", "n", "a", "b", "classes", *(f"order{k}" for k in range(ORDERS))],
                )

    return docs.mapInArrow(measure, f"doc_id {id_type(docs)}, print bigint, n bigint, a bigint, b bigint, classes binary, " + ", ".join(f"order{k} array<int>" for k in range(ORDERS)))


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``row`` and ``shingles`` of the sets in ``wanted``, made again from their texts.

    A map of fixed size shows nearly all other texts to be unwanted as they are read.
    """
    place = F.pmod("print", F.lit(_MAP_BITS))
    words = wanted.groupBy((place / 64).cast("int").alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))).alias("bits"))
    filled = words.toPandas()  # _MAP_BITS / 64 rows at most
    marks = np.zeros(_MAP_BITS // 64, np.int64)
    marks[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(1).to_numpy() % _MAP_BITS
            chosen = batch.filter(pa.array((marks[at // 64] >> (at % 64)) & 1 == 1))
            for row, data, bounds in blocks(chosen.column(2)):
                hashes, edges = shingle_sets(data, bounds, shingle)
                own = (chosen.column(i).slice(row, len(bounds) - 1) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([*own, pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(hashes.view(np.int64)))], ["id", "of", "shingles"])

    found = docs.mapInArrow(build, f"id {id_type(docs)}, of bigint, shingles array<bigint>")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("of"))
    return found.join(wanted, same).select("row", "shingles").dropDuplicates(["row"])


def _may_agree(percent: int):
    """Keeps pairs whose counts by class leave room for enough common shingles."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            u, v = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, _CLASSES) for i in (2, 3))
            least = np.minimum(u, v)
            both, size = least.sum(1, dtype=np.int64), batch.column(4).to_numpy()
            # A byte holds no more than 255: where both are full, nothing is known.
            yield batch.select([0, 1]).filter(pa.array(((100 + percent) * both >= percent * size) | (least == 255).any(1)))

    return check


def similar_sets(docs: DataFrame, sets: DataFrame, shingle: int, percent: int, folder: str) -> DataFrame:
    """``node`` and ``component`` of the distinct ``sets`` that any other is similar to."""
    spark = docs.sparkSession

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def close(n: Column, at: Column, m: Column, there: Column) -> Column:
        return (100 + percent) * F.least(n - at, m - there) >= percent * (n + m)

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        """Those of ``pairs`` (``u``, ``v``) that are similar."""
        pairs = kept(pairs, f"{name}-met")
        side = lambda x, *columns: sets.select(F.col("row").alias(x), *(F.col(c).alias(f"{x}_{c}") for c in columns))
        counted = pairs.join(side("u", "n", "classes"), "u").join(side("v", "n", "classes"), "v")
        near = counted.select("u", "v", "u_classes", "v_classes", F.col("u_n") + F.col("v_n")).mapInArrow(_may_agree(percent), "u bigint, v bigint")
        near = kept(near, f"{name}-near")
        orders = [f"order{k}" for k in range(1, ORDERS)]
        for order in orders:
            near = near.join(side("u", order), "u").join(side("v", order), "v").where(F.arrays_overlap(f"u_{order}", f"v_{order}")).select("u", "v")
        near = kept(near, f"{name}-all")
        wanted = near.select(F.explode(F.array("u", "v")).alias("row")).distinct()
        full = kept(_full_sets(docs, kept(sets.select("row", "doc_id", "print").join(wanted, "row"), f"{name}-wanted"), shingle), f"{name}-sets")
        whole = lambda x: full.select(F.col("row").alias(x), F.col("shingles").alias(f"{x}_set"))
        both = F.size(F.array_intersect("u_set", "v_set"))
        return kept(near.join(whole("u"), "u").join(whole("v"), "v").where(100 * both >= percent * (F.size("u_set") + F.size("v_set") - both)).select("u", "v"), name)

    index = sets.select("row", "n", F.posexplode("order0").alias("at", "token"))
    # The set that has a shingle nearest to the front is its head: it has the fewest shingles of its own.
    shared = Window.partitionBy("token").orderBy("at", "row")
    index = index.withColumn("head", F.first(F.struct("row", "n", "at")).over(shared)).withColumn("next", F.lead("row").over(shared))
    index = kept(index.where((F.col("row") != F.col("head.row")) | F.col("next").isNotNull()).drop("next"), "index")
    stars = index.where((F.col("row") != F.col("head.row")) & close(F.col("n"), F.col("at"), F.col("head.n"), F.col("head.at")))
    links = similar(stars.select(F.greatest("row", "head.row").alias("u"), F.least("row", "head.row").alias("v")).distinct(), "stars")
    nodes = links.select(F.explode(F.array("u", "v")).alias("node"))
    joined = kept(connected_components(nodes, links), "joined")

    placed = index.drop("head").join(joined.withColumnRenamed("node", "row"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    members = placed.groupBy("token", "component").agg(F.count(F.lit(1)).alias("members"))
    mixed = members.groupBy("token").agg(F.max(F.struct("members", "component")).alias("largest"), F.count(F.lit(1)).alias("components")).where("components > 1")
    placed = kept(placed.join(mixed.select("token", F.col("largest.component").alias("largest")), "token"), "mixed")
    side = lambda x: placed.select("token", "largest", *(F.col(c).alias(f"{x}_{c}") for c in ("row", "n", "at", "component")))
    # Of two sets outside the largest component, the greater row number is u.
    pairs = (
        side("u").where("u_component != largest").join(side("v").drop("largest"), "token")
        .where((F.col("u_component") != F.col("v_component")) & ((F.col("v_component") == F.col("largest")) | (F.col("u_row") > F.col("v_row"))))
        .where(close(F.col("u_n"), F.col("u_at"), F.col("v_n"), F.col("v_at")))
    )
    met = pairs.select(F.greatest("u_row", "v_row").alias("u"), F.least("u_row", "v_row").alias("v")).distinct()
    # What the first comparison has ruled out stays so.
    more = similar(met.join(spark.read.parquet(f"{folder}/stars-met"), ["u", "v"], "left_anti"), "links")
    return connected_components(nodes.unionByName(more.select(F.explode(F.array("u", "v")).alias("node"))), links.unionByName(more))


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents are linked if their sets of lower-cased word shingles have at least
    ``percent`` percent of all their shingles in common. ``component_id`` is the
    smallest ``doc_id`` reachable over links. A text with fewer words than a
    shingle has its whole word sequence as the only one. NULL, empty and blank texts
    have none and are linked with nothing. Rows without a ``doc_id`` link others,
    but never name a component. Repeated rows each come back.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "shingles")
    text = F.col("text").cast("string")
    docs = docs.select("doc_id", F.xxhash64(text).alias("print"), text.alias("text"))
    rows = _measured(docs, shingle, percent, _common_shingles(docs, shingle, folder)).withColumn("row", F.monotonically_increasing_id())
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    filled = rows.where("n > 0")
    filled.groupBy("n", "a", "b").agg(F.min("row").alias("node")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    sets = rows.join(distinct.select(F.col("node").alias("row")), "row", "left_semi")
    components = similar_sets(docs, sets, shingle, percent, folder)
    labelled = distinct.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled.select("n", "a", "b", "component").write.parquet(f"{folder}/components")
    placed = filled.select("doc_id", "n", "a", "b").join(spark.read.parquet(f"{folder}/components"), ["n", "a", "b"])
    placed.groupBy("component").agg(F.min("doc_id").alias("component_id")).write.parquet(f"{folder}/least")
    found = placed.join(spark.read.parquet(f"{folder}/least"), "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return found.unionByName(rows.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))
