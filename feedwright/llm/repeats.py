"""Passages that occur more than once in a corpus, by one shuffle of hashes.

Every window of a text belongs to one passage, cut at anchors that the content
itself sets (see ``rolling.passages``). Equal windows therefore sit in passages
with equal anchors, and only passages that share an anchor need comparing.
Most repeated passages are equal as a whole and settled by their hashes. Only
those that share an anchor but differ are left for a closer look: usually the
rims of copied text.

A line that stands in every third document would fill one shuffle partition.
So each Arrow batch first merges its own copies of a passage: one goes on by its
key, and the others, already known to be repeated, are dealt out at random.

A line with other text around it each time leaves as many different rims. If more
share an anchor than one task should compare, each of their windows is settled
by a hash of its own, so that no group grows with the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.rolling import blocks, mix, passages, running_hash, span_hash

#: Symbols of a block of texts, and the bounds of each text in them.
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
_COUNTS = ("start", "windows", "anchor", "here")
_HASHES = ("key", "content")
_FOUND = "document bigint, start int, windows int, anchor int, here int, key bigint, content bigint"


def id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def stored_texts(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``text`` and ``document``, the key by which findings return to their text.

    Rows that agree in ``doc_id`` and text are one document. Others never are,
    and each row without a ``doc_id`` is a document of its own. The table is
    written once, so that all who read it see the same keys. It lies in buckets by
    ``document``, one for each shuffle partition, so that joins with findings
    don't send the texts over the network again.
    """
    spark = docs.sparkSession
    buckets = min(int(spark.conf.get(name)) for name in ("spark.sql.shuffle.partitions", "spark.sql.sources.bucketing.maxBuckets"))
    text = F.col("text").cast("string")
    hashed = F.xxhash64("doc_id", text).bitwiseOR(F.lit(-(1 << 63)))  # negative, unlike row numbers
    key = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(hashed)
    keyed = docs.select("doc_id", text.alias("text"), key.alias("document")).repartition(buckets, "document")
    name = f"texts_{uuid.uuid4().hex}"
    keyed.write.bucketBy(buckets, "document").option("path", f"{folder}/texts").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files lie at a path of their own
    return stored


def _merge_copies(found: dict[str, np.ndarray], place: np.ndarray) -> None:
    """Count each passage's copies in ``here``, at the first of them by document
    and start; the others get 0 and a key of their own."""
    by = np.lexsort((found["start"], place, found["content"], found["key"]))
    key, content, start, place = found["key"][by], found["content"][by], found["start"][by], place[by]
    new = np.ones(len(by), bool)
    new[1:] = (key[1:] != key[:-1]) | (content[1:] != content[:-1])
    opens = np.flatnonzero(new)
    first = np.repeat(opens, np.diff(np.append(opens, len(by))))
    # Rows of one document that stand twice in the table are one and the same place.
    same = (place == place[first]) & (start == start[first])
    here = same.astype(np.int64)
    here[opens] += np.add.reduceat(~same, opens) if len(opens) else 0
    found["here"] = np.empty(len(by), np.int64)
    found["here"][by] = here
    found["key"] = np.where(found["here"] > 0, found["key"], mix(found["key"] + found["start"].astype(np.uint64) * np.uint64(2) + np.arange(len(by), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


def _found_rows(batch: pa.RecordBatch, found: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Passages as rows with the ids and keys of their documents, copies merged."""
    ids, documents = batch.column("doc_id"), batch.column("document")
    rank, own = pc.rank(ids, "ascending", null_placement="at_start", tiebreaker="dense").to_numpy(), documents.to_numpy()
    by, place = np.lexsort((own, rank)), np.zeros(len(ids), np.int64)
    place[by[1:]] = np.cumsum((np.diff(own[by]) != 0) | (rank[by[1:]] != rank[by[:-1]]))
    _merge_copies(found, place[found["text"]])
    columns = [pa.array(found[name].astype(np.int32)) for name in _COUNTS] + [pa.array(found[name].view(np.int64)) for name in _HASHES]
    text = pa.array(found["text"])
    return pa.RecordBatch.from_arrays([ids.take(text), documents.take(text), *columns], ["doc_id", "document", *_COUNTS, *_HASHES])


def _with_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with ``copies`` and ``first``, as ``shared_passages`` explains them."""
    equal = Window.partitionBy("key", "content").orderBy("doc_id", "document", "start").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.struct("document", "start")
    merged = F.col("here") == 0
    return rows.withColumn("copies", F.when(merged, 2).otherwise(F.sum("here").over(equal))).withColumn("first", ~merged & F.first(place).over(equal).eqNullSafe(place))


def shared_passages(docs: DataFrame, symbols: Symbols, window: int, gram: int) -> DataFrame:
    """Passages of ``stored_texts`` whose anchor occurs in another passage as well.

    ``doc_id``, ``document``, ``start``, ``windows`` (number of windows), ``anchor`` (its
    offset), ``key`` and ``content`` (hashes), and three findings: ``copies``
    (passages with this content), ``first`` (this is the first of them by
    ``doc_id``, ``document`` and start) and ``differs`` (others share the anchor only).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row, data, bounds in blocks(batch.column(1)):
                parts.append(passages(*symbols(data, bounds), window, gram))
                parts[-1]["text"] = parts[-1]["text"] + row
            if parts:
                yield _found_rows(batch, {name: np.concatenate([p[name] for p in parts]) for name in parts[0]})

    rows = docs.mapInArrow(cut, f"doc_id {id_type(docs)}, {_FOUND}")
    anchored = Window.partitionBy("key").orderBy("content").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    differs = (F.col("here") > 0) & (F.first("content").over(anchored) != F.last("content").over(anchored))
    return _with_copies(rows.withColumn("differs", differs)).where("differs or copies > 1")


def split_rims(rims: DataFrame, most: int, folder: str) -> tuple[DataFrame, DataFrame | None]:
    """``rims`` whose anchor at most ``most`` of them share, and the others, if any."""
    rims.groupBy("key").count().where(F.col("count") > most).select("key").write.parquet(f"{folder}/crowded")
    crowded = rims.sparkSession.read.parquet(f"{folder}/crowded")
    if crowded.isEmpty():
        return rims, None
    return rims.join(crowded, "key", "left_anti"), rims.join(crowded, "key", "left_semi")


def compare_windows(docs: DataFrame, rims: DataFrame, symbols: Symbols, window: int) -> DataFrame:
    """``document``, ``start``, ``copies`` and ``first`` of every window in ``rims``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in blocks(batch.column(1)):
                values, edges = symbols(data, bounds)
                lists = batch.column(2).slice(row, len(bounds) - 1)
                start, windows, key = (pc.struct_field(lists.flatten(), i).to_numpy().astype(np.int64) for i in range(3))
                text = np.repeat(np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()), windows)
                start = np.repeat(start - np.cumsum(windows) + windows, windows) + np.arange(len(text))
                key, at = np.repeat(key, windows), edges[text] + start
                found = {"text": text + row, "start": start, "windows": np.ones_like(at), "anchor": np.zeros_like(at)}
                yield _found_rows(batch, found | {"key": key.view(np.uint64), "content": span_hash(running_hash(values), at, at + window)})

    return _with_copies(with_lists(docs, rims, ["start", "windows", "key"], "inner").mapInArrow(cut, f"doc_id {id_type(docs)}, {_FOUND}"))


def with_lists(docs: DataFrame, rows: DataFrame, columns: list[str], how: str) -> DataFrame:
    """``doc_id``, ``text``, ``found`` (the document's ``rows`` as an array) and ``document``."""
    lists = rows.groupBy("document").agg(F.collect_list(F.struct(*columns)).alias("found"))
    return docs.join(lists, "document", how).select("doc_id", "text", "found", "document")


def covered(length: int, spans: list[dict[str, int]] | None) -> np.ndarray:
    """Which of ``length`` symbols lie in one of the spans ``low`` to ``high``."""
    change = np.zeros(length + 1, np.int64)
    for span in spans or ():
        change[min(span["low"], length)] += 1
        change[min(span["high"], length)] -= 1
    return np.cumsum(change[:-1]) > 0


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]
