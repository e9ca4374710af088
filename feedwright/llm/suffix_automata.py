"""Removal of word passages that occur earlier in the corpus, by suffix automata.

A word goes if a window of ``window`` words around it also starts earlier, so
the first occurrence of each passage stays. Passages equal as a whole are
settled by their hashes (see ``repeats``). The first of each kind form the
reference: it is cut into shards by anchor, and each shard has a suffix
automaton of its passages in corpus order. As a passage streams in, the
automaton tells for each word how long a match ends there that began earlier.
Where these matching statistics reach the window's length, a span is removed.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.repeats import compare_windows, covered, id_type, shared_passages, split_rims, stored_texts, with_lists
from feedwright.llm.rolling import running_hash, span_hash, symbols, word_spans
from feedwright.sources.workspace import fresh_folder

GRAM = 6
#: Passages in a shard's automaton, and the most with one anchor that it gets.
SHARD = 5_000


class SuffixAutomaton:
    """Suffix automaton of a growing sequence of words."""

    def __init__(self) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link, self.length, self.last = [-1], [0], 0

    def _state(self, moves: dict[Hashable, int], length: int) -> int:
        self.moves.append(moves)
        self.length.append(length)
        self.link.append(0)
        return len(self.length) - 1

    def add(self, word: Hashable) -> int:
        """Append ``word``; return the length of the longest match that ends
        with it and also ends earlier in the sequence."""
        moves, link, length = self.moves, self.link, self.length
        at, new = self.last, self._state({}, length[self.last] + 1)
        while at >= 0 and word not in moves[at]:
            moves[at][word] = new
            at = link[at]
        if at >= 0:
            to = moves[at][word]
            if length[to] != length[at] + 1:
                copy = self._state(dict(moves[to]), length[at] + 1)
                link[copy], link[to] = link[to], copy
                while at >= 0 and moves[at].get(word) == to:
                    moves[at][word] = copy
                    at = link[at]
                to = copy
            link[new] = to
        self.last = new
        return length[link[new]]


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(data, bounds)
    return span_hash(running_hash(symbols(data)), starts, ends), first


def _stream(window: int):
    def stream(passages: pd.DataFrame) -> pd.DataFrame:
        automaton, found = SuffixAutomaton(), []
        passages = passages.drop_duplicates(["document", "start"]).sort_values(["doc_id", "document", "start"], na_position="first")
        for number, (document, start, text) in enumerate(zip(passages["document"], passages["start"], passages["passage"])):
            for i, word in enumerate(text.split(b" ")):
                if automaton.add(word) >= window:
                    low = start + i + 1 - window
                    if found and found[-1][0] == document and found[-1][1] <= low <= found[-1][2]:
                        found[-1][2] = low + window
                    else:
                        found.append([document, low, low + window])
            automaton.add(number)  # a separator that no text has
        return pd.DataFrame(found, columns=["document", "low", "high"])

    return stream


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by spaces).

    A word goes if ``window`` consecutive words around it also start earlier:
    in a document with a smaller ``doc_id``, or further up in the same one.
    Windows are judged on the input and never cross documents. Words are
    separated by white space. One row per input row; NULL and empty texts have
    no words. Rows that agree in ``doc_id`` and text count as one document. Other
    rows with one ``doc_id`` are documents of their own in a fixed order, and so
    are rows without a ``doc_id``, which come first.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "automata")
    docs = stored_texts(docs, folder)
    shared_passages(docs, _words, window, GRAM).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    whole = shared.where("not first").select("document", F.col("start").alias("low"), (F.col("start") + F.col("windows") - 1 + window).alias("high"))
    rims, crowded = split_rims(shared.where("first and differs"), SHARD, folder)
    shards = 1 + rims.count() // SHARD

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found, document in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                rows += [(p["shard"], doc, document, p["start"], b" ".join(words[p["start"] : p["start"] + p["windows"] - 1 + window])) for p in found]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), batch.column(0).type, pa.int64(), pa.int32(), pa.binary()))],
                ["shard", "doc_id", "document", "start", "passage"],
            )

    columns = [F.pmod("key", F.lit(shards)).cast("int").alias("shard"), "start", "windows"]
    reference = with_lists(docs, rims, columns, "inner").mapInArrow(cut, f"shard int, doc_id {id_type(docs)}, document bigint, start int, passage binary")
    reference.groupBy("shard").applyInPandas(_stream(window), "document bigint, low int, high int").write.parquet(f"{folder}/matched")
    spans = whole.unionByName(spark.read.parquet(f"{folder}/matched"))
    if crowded is not None:
        repeated = compare_windows(docs, crowded, _words, window).where("not first")
        spans = spans.unionByName(repeated.select("document", F.col("start").alias("low"), (F.col("start") + window).alias("high")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                kept = [w for w, gone in zip(words, covered(len(words), found).tolist()) if not gone] if found else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept"])

    return with_lists(docs, spans, ["low", "high"], "left").mapInArrow(remove, f"doc_id {id_type(docs)}, n_words bigint, n_removed bigint, kept string")
