"""Substring de-duplication by a distributed merge sort of suffixes.

Every byte that lies in a string of ``length`` bytes with a second occurrence
is removed. Passages that hashes don't settle (see ``repeats``) are compared
exactly. Each gives the text after its anchor as a suffix and the text before
it, reversed. Map tasks sort these and exchange them as front-coded runs: for
each string, the length of the prefix shared with the one before, and the rest.
Reducers merge the runs with a loser tree that keeps common prefix lengths and
compares only characters beyond them. The shared prefixes of neighbours then
say for each offset which passages have the same window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.repeats import compare_windows, covered, id_type, runs_of, shared_passages, split_rims, stored_texts, with_lists
from feedwright.llm.rolling import symbols
from feedwright.sources.workspace import fresh_folder

GRAM = 48
#: Passages that a reducer merges at a time, and the most with one anchor that it gets.
SHARD = 20_000


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix; the first ``known`` bytes are known to agree."""
    high = min(len(a), len(b))
    if a[known:high] == b[known:high]:
        return high
    while high - known > 1:
        middle = (known + high) // 2
        if a[known:middle] == b[known:middle]:
            known = middle
        else:
            high = middle
    return known


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix lengths and remainders of sorted strings."""
    shared = [common_prefix(a, b) for a, b in zip([b"", *strings], strings)]
    return shared, [s[n:] for n, s in zip(shared, strings)]


class LoserTree:
    """Merges front-coded sorted runs.

    A contender is ``[shared, string, row, run]``; ``shared`` is its common
    prefix with the last string put out. Of two contenders the one sharing
    more comes first; only equals are compared, beyond what they share.
    """

    def __init__(self, runs: list[Iterator[tuple[int, bytes, int]]]) -> None:
        self.runs = runs
        self.size = 1 << max(0, (len(runs) - 1).bit_length())
        self.losers: list[list] = [[]] * self.size

    def _next(self, run: int, last: bytes) -> list:
        shared, rest, row = next(self.runs[run], (0, None, -1)) if run < len(self.runs) else (0, None, -1)
        return [shared, None if rest is None else last[:shared] + rest, row, run]

    @staticmethod
    def _play(a: list, b: list) -> tuple[list, list]:
        if a[1] is None or b[1] is None:
            return (b, a) if a[1] is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        shared = common_prefix(a[1], b[1], a[0])
        winner, loser = (a, b) if a[1][shared : shared + 1] <= b[1][shared : shared + 1] else (b, a)
        loser[0] = shared
        return winner, loser

    def _build(self, node: int) -> list:
        if node >= self.size:
            return self._next(node - self.size, b"")
        winner, self.losers[node] = self._play(self._build(2 * node), self._build(2 * node + 1))
        return winner

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """``(shared, row)`` in the order of the strings."""
        winner = self._build(1)
        while winner[1] is not None:
            yield winner[0], winner[2]
            node, winner = (winner[3] + self.size) // 2, self._next(winner[3], winner[1])
            while node:
                winner, self.losers[node] = self._play(winner, self.losers[node])
                node //= 2


def merged(shared: pd.Series, rest: pd.Series, rows: list[range]) -> tuple[np.ndarray, np.ndarray]:
    """Order of all rows, and each one's common prefix with the one before."""
    out = np.array(list(LoserTree([zip(*run) for run in zip(shared, rest, rows)])), np.int64).reshape(-1, 2)
    return out[:, 1], out[:, 0]


_KEY = 8
_RUN = ("document", "start", "windows", "anchor", "copies")


def _cut_runs(texts: DataFrame, length: int, shards: int) -> DataFrame:
    """Front-coded runs of the suffixes and reversed prefixes at anchors."""
    ints, strings = pa.list_(pa.int32()), pa.list_(pa.binary())
    types = {"shard": pa.int32(), "document": pa.list_(pa.int64())} | dict.fromkeys((*_RUN[1:], "after"), ints)
    types |= {"after_rest": strings, "order": ints, "before": ints, "before_rest": strings}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_shard: dict[int, list[tuple]] = {}
            for text, found, document in zip(*(batch.column(i).to_pylist() for i in range(1, 4))):
                raw = (text or "").encode("utf-8", "surrogatepass")
                for p in found:
                    at, key = p["start"] + p["anchor"], (p["key"] + (1 << 63)).to_bytes(_KEY, "big")
                    after = key + raw[at : p["start"] + p["windows"] - 1 + length]
                    before = key + raw[p["start"] : at][::-1]
                    by_shard.setdefault(p["key"] % shards, []).append((after, before, document, p["start"], p["windows"], p["anchor"], p["copies"]))
            rows = []
            for shard, held in by_shard.items():
                held.sort(key=lambda x: x[0])
                after, after_rest = front_code([x[0] for x in held])
                order = sorted(range(len(held)), key=lambda i: held[i][1])
                before, before_rest = front_code([held[i][1] for i in order])
                columns = dict(zip(_RUN, map(list, zip(*(x[2:] for x in held)))))
                rows.append({"shard": shard, **columns, "after": after, "after_rest": after_rest, "order": order, "before": before, "before_rest": before_rest})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(types))

    names = {"shard": "int", "document": "array<bigint>", "after_rest": "array<binary>", "before_rest": "array<binary>"}
    return texts.mapInArrow(cut, ", ".join(f"`{name}` {names.get(name, 'array<int>')}" for name in types))


def repeated_windows(after: tuple[np.ndarray, np.ndarray], before: tuple[np.ndarray, np.ndarray], windows: np.ndarray, anchor: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(passage, window)`` of each window that another passage has as well.

    A window that starts ``back`` bytes before its anchor equals another's if
    both the next ``length - back`` and the last ``back`` bytes agree. Passages
    that agree so far are neighbours in the sorted order of either side.
    """
    n = len(windows)
    right, left = np.zeros(n, np.int64), np.zeros(n, np.int64)
    found = []
    for back in range(int(anchor.max()) + 1):
        rows = np.flatnonzero((anchor >= back) & (anchor - back < windows))
        if len(rows) < 2:
            continue
        right[after[0]] = np.cumsum(after[1] < _KEY + length - back)
        left[before[0]] = np.cumsum(before[1] < _KEY + back)
        _, same, count = np.unique(right[rows] * (n + 1) + left[rows], return_inverse=True, return_counts=True)
        twice = rows[count[same] > 1]
        found.append((twice, anchor[twice] - back))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _compare(length: int):
    def compare(runs: pd.DataFrame) -> pd.DataFrame:
        sizes = runs["start"].map(len).to_numpy()
        offsets = np.cumsum(sizes) - sizes
        column = {name: np.concatenate(runs[name].to_list()) for name in _RUN}
        after = merged(runs["after"], runs["after_rest"], [range(a, a + n) for a, n in zip(offsets, sizes)])
        before = merged(runs["before"], runs["before_rest"], [o + a for o, a in zip(runs["order"], offsets)])
        passage, window = repeated_windows(after, before, column["windows"], column["anchor"], length)
        new = column["copies"][passage] == 1  # others are removed as a whole anyway
        at = np.unique(passage[new].astype(np.int64) << 32 | window[new].astype(np.int64))
        first = np.ones(len(at), bool)
        first[1:] = np.diff(at) > 1
        last = np.append(first[1:], True) if len(at) else first
        owner, low, high = at[first] >> 32, at[first] & 0xFFFFFFFF, at[last] & 0xFFFFFFFF
        start = column["start"][owner]
        return pd.DataFrame({"document": column["document"][owner], "low": start + low, "high": start + high + length})

    return compare


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left).

    A byte goes if some string of ``length`` UTF-8 bytes around it starts
    anywhere else too, in the same document or another; strings are judged on
    the input and never cross documents. One row per input row, whatever its
    ``doc_id``. NULL and empty texts have no bytes. Repeated rows are copies of
    each other.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "suffixes")
    as_symbols = lambda data, bounds: (symbols(data), bounds)
    docs = stored_texts(docs, folder)
    shared_passages(docs, as_symbols, length, GRAM).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    whole = shared.where("copies > 1").select("document", F.col("start").alias("low"), (F.col("start") + F.col("windows") - 1 + length).alias("high"))
    rims, crowded = split_rims(shared.where("first and differs"), SHARD, folder)
    shards = 1 + rims.count() // SHARD
    columns = ["start", "windows", "anchor", "key", F.least("copies", F.lit(2)).cast("int").alias("copies")]
    runs = _cut_runs(with_lists(docs, rims, columns, "inner"), length, shards)
    compared = runs.groupBy("shard").applyInPandas(_compare(length), "document bigint, low int, high int")
    compared.write.parquet(f"{folder}/compared")
    spans = whole.unionByName(spark.read.parquet(f"{folder}/compared"))
    if crowded is not None:
        repeated = compare_windows(docs, crowded, as_symbols, length).where("copies > 1")
        spans = spans.unionByName(repeated.select("document", F.col("start").alias("low"), (F.col("start") + length).alias("high")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw = (text or "").encode("utf-8", "surrogatepass")
                low, high = runs_of(covered(len(raw), found)) if found else ((), ())
                kept = b"".join(raw[a:b] for a, b in zip([0, *high], [*low, len(raw)]))
                rows.append((len(raw), len(raw) - len(kept), len(low), kept))
            counts = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array([r[3] for r in rows], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_lists(docs, spans, ["low", "high"], "left").mapInArrow(remove, f"doc_id {id_type(docs)}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
