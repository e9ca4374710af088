"""Benchmark decontamination with an FM-index for each shard of training text.

The task that reads documents lays them end to end in shards of a few
megabytes and codes their words by the benchmark's vocabulary; other words
can't be part of a match and only separate runs. Over these codes it builds a
suffix array, the Burrows-Wheeler transform and a wavelet matrix. All test
phrases are then searched at once, backwards, word by word. Their occurrences
are located from sampled suffix positions and merged into spans.

The index never leaves its task, so documents aren't shuffled. The benchmark
is broadcast in blocks of limited size, each searched in turn, so it may
grow as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.rolling import ALPHANUMERIC, LOWER, blocks, running_hash, span_hash, symbols, word_spans
from feedwright.llm.secret_links import replace_texts

SHARD_BYTES = 2 << 20
PHRASE_BLOCK_BYTES = 4 << 20
SAMPLED = 8


def words_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words in a block, and each text's first word."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, bounds, ALPHANUMERIC)
    return span_hash(running_hash(symbols(data)), starts, ends), starts, ends, first


@dataclass
class Phrases:
    """Windows of benchmark items in codes of their own vocabulary.

    ``codes`` has a row for each distinct window, right-aligned, with zeros in
    front of short ones. ``items[owners[i]:owners[i + 1]]`` are the items with window ``i``.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    owners: np.ndarray
    items: list[str]


def make_phrases(rows: list[tuple[str, str]], window: int) -> Phrases:
    """All windows of ``(item, text)`` rows; an item shorter than a window is one phrase."""
    column = pa.array([text for _, text in rows], pa.large_string())
    windows: dict[tuple[int, ...], set[str]] = {}
    for first, data, bounds in blocks(column):
        hashes, _, _, starts = words_of(data, bounds)
        for i in range(len(bounds) - 1):
            words = hashes[starts[i] : starts[i + 1]].tolist()
            for at in range(max(1, len(words) - window + 1) if words else 0):
                windows.setdefault(tuple(words[at : at + window]), set()).add(rows[first + i][0])
    vocabulary = np.unique(np.array([w for phrase in windows for w in phrase], np.uint64))
    codes = np.zeros((len(windows), window), np.int64)
    for i, phrase in enumerate(windows):
        codes[i, window - len(phrase) :] = np.searchsorted(vocabulary, np.array(phrase, np.uint64)) + 1
    return Phrases(vocabulary, codes, np.cumsum([0, *map(len, windows.values())]), [x for items in windows.values() for x in sorted(items)])


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; each round sorts only suffixes that still tie."""
    n, reach = len(codes), 1
    place = np.zeros(2 * n + 1, np.int64)  # 0 stands for the end of the text
    key = codes.astype(np.int64)
    order = np.argsort(key, kind="stable")
    slots = np.arange(n)
    tied_on = key[order]
    while True:
        opens = np.ones(len(slots), bool)
        opens[1:] = tied_on[1:] != tied_on[:-1]
        group = slots[np.maximum.accumulate(np.where(opens, np.arange(len(slots)), 0))]
        place[order[slots]] = group + 1
        alone = opens & np.append(opens[1:], True)
        slots = slots[~alone]
        if not len(slots):
            return order
        suffixes = order[slots]
        key = place[suffixes] * (n + 1) + place[suffixes + reach]
        by = np.argsort(key)
        order[slots], tied_on = suffixes[by], key[by]
        reach *= 2


class PhraseIndex:
    """FM-index of a sequence of codes, the last of which is a separator (0)."""

    def __init__(self, codes: np.ndarray) -> None:
        order = suffix_order(codes)
        self.transform = codes[order - 1]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        self.depth = max(1, int(codes.max()).bit_length())
        self.zeros = []
        level = self.transform
        for bit in range(self.depth - 1, -1, -1):
            high = (level >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~high, dtype=np.int32)]))
            level = np.concatenate([level[~high], level[high]])
        self.origin = self._descend(np.arange(len(self.below) - 1), np.zeros(len(self.below) - 1, np.int64))
        # Starts of runs are sampled too, so that no step leads through a separator.
        sampled = (order % SAMPLED == 0) | (self.transform == 0)
        self.sampled, self.rank, self.positions = sampled, np.cumsum(sampled) - 1, order[sampled]

    def _descend(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros in zip(range(self.depth - 1, -1, -1), self.zeros):
            low = zeros[at]
            at = np.where(code >> bit & 1, zeros[-1] + at - low, low)
        return at

    def step(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Row of the suffix that begins with ``code`` and goes on as row ``at``."""
        return self.below[code] + self._descend(code, at) - self.origin[code]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-last row of the suffixes that begin with each phrase."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.transform))
        for column in range(phrases.shape[1] - 1, -1, -1):
            code = phrases[:, column]
            live = np.flatnonzero((code > 0) & (high > low))
            known = code[live] < len(self.below) - 1
            high[live[~known]] = low[live[~known]]
            live = live[known]
            low[live], high[live] = self.step(code[live], low[live]), self.step(code[live], high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row, by stepping back to a sampled one."""
        found, steps, left = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(left):
            hit = self.sampled[rows]
            found[left[hit]] = self.positions[self.rank[rows[hit]]] + steps
            left, rows = left[~hit], rows[~hit]
            rows = self.step(self.transform[rows], rows)
            steps += 1
        return found


def find_phrases(hashes: np.ndarray, first: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(phrase, first word, past-last word)`` of all occurrences in a shard."""
    nothing = np.zeros(0, np.int64)
    if not len(hashes) or not len(phrases.codes):
        return nothing, nothing, nothing
    codes = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    codes = np.where(phrases.vocabulary[codes] == hashes, codes + 1, 0)
    lengths = np.count_nonzero(phrases.codes, axis=1)
    # Runs of known words within a text; those shorter than every phrase are left out.
    opens = codes > 0
    after = np.concatenate([[True], codes[:-1] == 0])
    after[first[first < len(codes)]] = True
    starts = np.flatnonzero(opens & after)
    if not len(starts):
        return nothing, nothing, nothing
    before = np.append(after[1:], True) | np.append(codes[1:] == 0, True)
    ends = np.flatnonzero(opens & before) + 1
    long = ends - starts >= lengths.min()
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return nothing, nothing, nothing
    sizes = ends - starts + 1  # with a separator behind each run
    shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    word = np.arange(len(shift)) + shift
    sequence = codes[np.minimum(word, len(codes) - 1)]
    sequence[np.cumsum(sizes) - 1] = 0
    index = PhraseIndex(sequence)
    low, high = index.search(phrases.codes)
    counts = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
    at = word[index.locate(rows)]
    return phrase, at, at + lengths[phrase]


@dataclass
class Shard:
    """What a run of documents shares with the benchmark."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hit: np.ndarray
    items: list[set[str]]


def scan_shards(texts: pa.Array, shared: list[Broadcast]) -> Iterator[Shard]:
    """Search all phrases in the texts, shard by shard."""
    for row, data, bounds in blocks(texts, SHARD_BYTES):
        hashes, starts, ends, first = words_of(data, bounds)
        change, items = np.zeros(len(hashes) + 1, np.int64), [set() for _ in bounds[1:]]
        for block in shared:
            phrases: Phrases = block.value
            phrase, begin, end = find_phrases(hashes, first, phrases)
            np.add.at(change, begin, 1)
            np.add.at(change, end, -1)
            text = np.searchsorted(first, begin, "right") - 1
            for pair in np.unique(text * len(phrases.codes) + phrase).tolist():
                t, p = divmod(pair, len(phrases.codes))
                items[t].update(phrases.items[phrases.owners[p] : phrases.owners[p + 1]])
        yield Shard(row, data, bounds, starts, ends, first, np.cumsum(change[:-1]) > 0, items)


def share_phrases(benchmark: DataFrame, window: int) -> list[Broadcast]:
    """Broadcast the benchmark's phrases in blocks of at most ``PHRASE_BLOCK_BYTES`` of text."""
    context, out, held, size = benchmark.sparkSession.sparkContext, [], [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit("")))
    for item, text in rows.toLocalIterator():
        if held and size + len(text) > PHRASE_BLOCK_BYTES:
            out.append(context.broadcast(make_phrases(held, window)))
            held, size = [], 0
        held.append((item, text))
        size += len(text)
    return [*out, context.broadcast(make_phrases(held, window))] if held else out


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` (words inside a benchmark phrase) and
    ``items`` (sorted ids of the items found) of each document.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of digits,
    letters and characters beyond ASCII, lower-cased in A-Z. NULL and empty
    texts have no words. One row per input row; an empty benchmark hits nothing.
    """
    shared = share_phrases(benchmark, window)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in scan_shards(batch.column(1), shared):
                covered = np.concatenate([[0], np.cumsum(s.hit)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(s.first_row, len(s.items)), pa.array(np.diff(s.first)), pa.array(np.diff(covered[s.first])),
                        pa.array([sorted(x) for x in s.items], pa.list_(pa.string())),
                    ],
                    ["doc_id", "n_words", "n_hit", "items"],
                )

    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(scan, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_hit bigint, items array<string>")


def _without(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hit: np.ndarray, low: int, high: int) -> str:
    keep, at = [], low
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    for a, b in zip(edges[::2], edges[1::2]):
        keep.append(data[at : starts[a]].tobytes())
        at = ends[b - 1]
    return b"".join([*keep, data[at:high].tobytes()]).decode("utf-8", "replace")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without the words that ``find_leaks`` hits.

    A run of hit words goes as one span, from its first to its last character.
    Documents with no hit stay as they are, and so do all other columns;
    ``n_chars`` follows the new text where the table has it.
    """
    shared = share_phrases(benchmark, window)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for s in scan_shards(batch.column("text"), shared):
                for i in np.flatnonzero([bool(x) for x in s.items]).tolist():
                    own = slice(s.first[i], s.first[i + 1])
                    texts[s.first_row + i] = _without(s.data, s.starts[own], s.ends[own], s.hit[own], s.bounds[i], s.bounds[i + 1])
            yield replace_texts(batch, texts)

    return docs.mapInArrow(clean, docs.schema)
