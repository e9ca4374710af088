"""Features of whole word pairs, in a table that grows with the corpus.

Within a class, the word before shifts the shares of the words. A class is cut
into slots by word hash, and every pair of previous word and slot that the
training texts hold at least twice is a feature. No two of these features meet
in a context and class, so the weight at which observed and expected counts agree follows
from the counts alone: the gradient of each is zero after one step. Observed
counts are discounted first, by as much as their own frequencies suggest.

Features lie in slices by their hash. Tasks send packed runs of sorted
features to the slices: first their counts, then, for scores, the texts that
hold them. A slice needs memory for its distinct features and one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.rolling import U64, mix, slices

#: Slots of a class; number 0 stands for all slots without a feature.
SLOT_BITS = 10
SLOTS = 1 << SLOT_BITS
CONTEXT_BITS = 22
CLASS_AT = SLOT_BITS + CONTEXT_BITS
SLICE_AT = CLASS_AT + 6
#: Training tokens for each slice, and the most slices there are.
SLICE_TOKENS, MOST_SLICES = 1 << 20, 1 << 16
RUN_TOKENS = 1 << 21


def slots_of(ids: np.ndarray) -> np.ndarray:
    """Slot of each word id within its class."""
    return (mix(ids.astype(U64) + U64(1)) % U64(SLOTS - 1)).astype(np.int64) + 1


def pack(values: np.ndarray, width: int) -> bytes:
    """The ``width`` lower bytes of each value, byte by byte, as high bytes compress well together."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


def pair_keys(ids: np.ndarray, first: np.ndarray, classes: np.ndarray, single: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of tokens whose class (by id in ``classes``) has more than one word, and their positions.

    ``first`` has the first token of each text; classes below ``single`` hold one word each.
    """
    before = np.zeros(len(ids), U64)
    before[1:] = ids[:-1]
    before[first] = 0
    own = classes[ids]
    at = np.flatnonzero(own >= single)
    own = own[at].astype(U64)
    context = mix((before[at] + U64(1)) << U64(6) | own)
    part = (context >> U64(40)) % U64(parts)
    key = part << U64(SLICE_AT) | own << U64(CLASS_AT) | (context & U64((1 << CONTEXT_BITS) - 1)) << U64(SLOT_BITS)
    return key | slots_of(ids[at]).astype(U64), at


def _runs(keys: np.ndarray) -> Iterator[tuple[int, slice, bytes]]:
    """Slice, place and packed features of each slice's part of sorted keys."""
    part = (keys >> U64(SLICE_AT)).astype(np.int64)
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
    for a, b in zip(edges[:-1], edges[1:]):
        inside = keys[a:b] & U64((1 << SLICE_AT) - 1)
        yield int(part[a]), slice(a, b), pack(np.diff(inside, prepend=U64(0)), 5)


def _read(part: int, packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, 5), dtype=U64) | U64(part << SLICE_AT)


def add_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(inverse, np.concatenate(counts), len(distinct)).astype(np.int64)


def fit_features(keys: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features in order, and by how much (log10) they change a word's share of its class.

    ``keys`` are sorted and whole contexts; ``shares`` has the share of each
    slot in each class. For every context with a feature, slot 0 has the
    change for its other slots.
    """
    if not len(keys):
        return keys, np.zeros(0)
    context = keys >> U64(SLOT_BITS)
    opens = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
    group = np.repeat(np.arange(len(opens)), np.diff(np.append(opens, len(keys))))
    totals = np.add.reduceat(counts, opens)
    times = np.maximum(np.bincount(np.minimum(counts, 5), minlength=6), 1).astype(float)
    once = times[1] / (times[1] + 2 * times[2])
    twice, more = np.clip([2 - 3 * once * times[3] / times[2], 3 - 4 * once * times[4] / times[3]], 0.5, [1.8, 2.5])
    observed = np.where(counts > 2, counts - more, np.where(counts == 2, 2 - twice, 0.0))
    left = 1 - np.add.reduceat(observed, opens) / totals
    featured, known = np.flatnonzero(observed), np.flatnonzero(left < 1)
    own = (keys[featured] >> U64(CLASS_AT) & U64(63)).astype(np.int64), (keys[featured] & U64(SLOTS - 1)).astype(np.int64)
    change = observed[featured] / totals[group[featured]] / shares[own] + left[group[featured]]
    keys = np.concatenate([keys[featured], context[opens[known]] << U64(SLOT_BITS)])
    order = np.argsort(keys)
    return keys[order], np.log10(np.concatenate([change, left[known]]))[order]


def look_up(keys: np.ndarray, features: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Gain of each key: its own, that of its context's other slots, or none."""
    if not len(features):
        return np.zeros(len(keys))

    def found(wanted: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(features, wanted), len(features) - 1)
        return np.where(features[at] == wanted, gains[at], otherwise)

    return found(keys, found(keys & ~U64(SLOTS - 1), np.zeros(len(keys))))


def token_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of lists, and the first token of each text (one more entry closes the last)."""
    return column.flatten().to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]).astype(np.int64)


def fit_pairs(coded: DataFrame, lexicon: Broadcast, single: int, parts: int) -> DataFrame:
    """``part``, ``features`` and ``gains`` (both packed) learnt from texts in ``coded.ids``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def summed() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            rows = [(part, packed, pack(counts[own], 4)) for part, own, packed in _runs(keys)]
            columns = zip(*rows) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], ["part", "features", "counts"])

        for batch in slices(batches):
            ids, first = token_lists(batch.column(0))
            held.append(pair_keys(ids, first[:-1], lexicon.value.classes_by_id, single, parts)[0])
            if sum(map(len, held)) > RUN_TOKENS:
                yield summed()
        if held:
            yield summed()

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [np.zeros(0, U64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for part, packed, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                keys.append(_read(part, packed))
                counts.append(unpack(numbers, 4).astype(np.int64))
                if sum(map(len, keys[1:])) > max(RUN_TOKENS, len(keys[0])):
                    keys, counts = ([x] for x in add_counts(keys, counts))
        features, gains = fit_features(*add_counts(keys, counts), lexicon.value.shares)
        for part, own, packed in _runs(features):
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "features": [packed], "gains": [gains[own].astype(np.float32).tobytes()]})

    counted = coded.select("ids").mapInArrow(count, "part int, features binary, counts binary")
    return counted.repartition(parts, "part").mapInArrow(fit, "part int, features binary, gains binary")


def pair_gains(coded: DataFrame, model: DataFrame, lexicon: Broadcast, single: int, parts: int) -> DataFrame:
    """``of`` and ``gain``: what the features of ``model`` add to the score of text ``coded.row``, in parts to be summed."""
    names, types = ["part", "features", "gains", "rows", "owners"], [pa.int32(), *[pa.binary()] * 4]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def runs() -> Iterator[pa.RecordBatch]:
            keys, rows = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.argsort(keys)
            keys, rows = keys[order], rows[order]
            for part, own, packed in _runs(keys):
                distinct, owners = np.unique(rows[own], return_inverse=True)
                row = [part, packed, None, pack(np.diff(distinct, prepend=0), 8), pack(owners, 3)]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

        for batch in slices(batches):
            ids, first = token_lists(batch.column(1))
            keys, at = pair_keys(ids, first[:-1], lexicon.value.classes_by_id, single, parts)
            held.append((keys, np.repeat(batch.column(0).to_numpy(), np.diff(first))[at]))
            if sum(len(k) for k, _ in held) > RUN_TOKENS:
                yield from runs()
        if held:
            yield from runs()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, features, gains = -1, np.zeros(0, U64), np.zeros(0)
        for batch in slices(batches, 16):
            for part, packed, weights, rows, owners in zip(*(c.to_pylist() for c in batch.columns)):
                if weights is not None:
                    known, features, gains = part, _read(part, packed), np.frombuffer(weights, np.float32).astype(float)
                elif part == known:
                    of = np.cumsum(unpack(rows, 8).astype(np.int64))
                    sums = np.bincount(unpack(owners, 3).astype(np.int64), look_up(_read(part, packed), features, gains), len(of))
                    yield pa.RecordBatch.from_arrays([pa.array(of), pa.array(sums)], ["of", "gain"])

    asked = coded.select("row", "ids").mapInArrow(ask, "part int, features binary, gains binary, rows binary, owners binary")
    # A slice's features come before the runs that ask for them.
    both = model.unionByName(asked, allowMissingColumns=True).repartition(parts, "part").sortWithinPartitions("part", F.col("gains").isNull())
    return both.mapInArrow(answer, "of bigint, gain double")
