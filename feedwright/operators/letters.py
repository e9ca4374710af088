"""Letters that similar keys share, and the score of two keys, for whole batches of keys at once."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Letters by frequency in place names, rare ones first. Any order gives the same pairs; this one brings few others together.
LETTERS = "qxjywpkzfvchmdb gsoutilnrea"
#: Common letters by which keys meet, and the most unmatched letters that may stand before the last of them.
MEETING_LETTERS, MOST_SKIPPED = 5, 9
#: Cells of the largest array that a batch makes.
CELLS = 1 << 20

_RANK = np.zeros(128, np.int64)
_RANK[[ord(c) for c in LETTERS]] = np.arange(1, len(LETTERS) + 1)


def min_lcs(m: int, n: int, threshold: int) -> int:
    """Fewest matched letters of keys with m and n letters that score ``threshold``."""
    return math.ceil((threshold - 0.5) * (m + n) / 200)


def _matched(n: int, threshold: int) -> range:
    """Numbers of matched letters at least needed by a key of n letters, over all its partners."""
    fits = lambda m: 400 * min(m, n) >= (2 * threshold - 1) * (m + n)
    shortest = next(m for m in range(1, n + 1) if fits(m))
    longest = next(m for m in itertools.count(n) if not fits(m + 1))
    return range(min_lcs(shortest, n, threshold), min_lcs(longest, n, threshold) + 1)


def longest_meeting(threshold: int) -> int:
    """Longest key that leaves at most ``MOST_SKIPPED`` letters unmatched at ``threshold``, or 62."""
    return max(n for n in range(1, 63) if n - _matched(n, threshold)[0] <= MOST_SKIPPED)


def _codes(keys: list[str], width: int, fill: int) -> np.ndarray:
    """One row of code points per key, filled up to ``width``."""
    return np.frombuffer("".join(k.ljust(width, chr(fill)) for k in keys).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(keys), width)


def subsequences(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """``(key, skipped, sub)``: hashed subsequences in which a similar key meets each ``key``.

    Take the matched letters of two keys in an order of all letters, the rare ones first. The
    first few of them stand in both keys behind at most as many letters as stay unmatched
    there. So each key offers every choice of :data:`MEETING_LETTERS` letters (of all, where fewer
    must match) that skips no more than that. Matched letters keep their order within the keys,
    so a choice is hashed in that order. Choices that read alike, as letters repeat, are offered once, with
    the fewest skipped. 32 bits of hash keep the rows small, and keys that meet by chance are compared anyway.
    """
    for batch in batches:
        by_length: dict[int, list[str]] = {}
        for key in batch["key"].to_pylist():
            by_length.setdefault(len(key), []).append(key)
        for n, keys in by_length.items():
            matched = _matched(n, threshold)
            for k in sorted({min(x, MEETING_LETTERS) for x in matched}):
                places = np.array(list(itertools.combinations(range(min(n, n - matched[0] + k)), k)))
                places = places[np.argsort(places[:, -1], kind="stable")]
                step = max(1, CELLS // places.size)
                for at in range(0, len(keys), step):
                    some = keys[at : at + step]
                    codes = _codes(some, n, 0)
                    order = np.argsort((np.where(codes < 128, _RANK[codes & 127], 0) << 21) | codes, axis=1, kind="stable")
                    chosen = np.sort(order[:, places], axis=2).reshape(len(some), -1)
                    letters = np.take_along_axis(codes, chosen, axis=1).reshape(len(some), len(places), k).astype(np.uint64)
                    sub = np.full(letters.shape[:2], k, np.uint64)
                    for i in range(k):
                        sub = (sub ^ letters[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
                        sub ^= sub >> np.uint64(29)
                    sub = (sub >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    by_sub = np.argsort(sub, axis=1, kind="stable")
                    sub = np.take_along_axis(sub, by_sub, axis=1)
                    row, col = np.nonzero(np.diff(sub, axis=1, prepend=~sub[:, :1]))
                    skipped = (places[:, -1] + 1 - k).astype(np.int32)[by_sub[row, col]]
                    yield pa.RecordBatch.from_arrays([pa.array(some, pa.string()).take(pa.array(row)), pa.array(skipped), pa.array(sub[row, col])], ["key", "skipped", "sub"])


def _lcs_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of each row of ``a`` with the same row of ``b``.

    Where a row of ``b`` fits a 64-bit word, a letter of ``a`` takes a few word operations (Hyyro, 2004).
    """
    if b.shape[1] > 64:
        row = np.zeros((len(b), b.shape[1] + 1), np.int32)
        for i in range(a.shape[1]):
            row[:, 1:] = np.maximum.accumulate(np.maximum(row[:, 1:], row[:, :-1] + (a[:, i : i + 1] == b)), axis=1)
        return row[:, -1]
    places = np.zeros((len(b), 8), np.uint8)
    free = np.full(len(b), ~np.uint64(0))
    for i in range(a.shape[1]):
        bits = np.packbits(a[:, i : i + 1] == b, axis=1, bitorder="little")
        places[:, : bits.shape[1]] = bits
        hit = free & places.view("<u8")[:, 0]
        free = (free + hit) | (free - hit)
    return np.bitwise_count(~free).astype(np.int32)


def scores(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """``(lkey, rkey, score)`` of the pairs that score at least ``threshold``."""
    for batch in batches:
        pairs = sorted(zip(batch["lkey"].to_pylist(), batch["rkey"].to_pylist()), key=lambda p: (len(p[1]), len(p[0])))
        at = 0
        while at < len(pairs):
            some = pairs[at : at + max(1, CELLS // (8 * len(pairs[min(at + 1000, len(pairs) - 1)][1])))]
            at += len(some)
            left, right = map(list, zip(*some))
            m, n = (np.array([len(x) for x in side]) for side in (left, right))
            a, b = _codes(left, m.max(), 0x10FFFE), _codes(right, n.max(), 0x10FFFF)
            score = np.rint(200.0 * _lcs_lengths(a, b) / (m + n)).astype(np.int32)
            kept = np.flatnonzero(score >= threshold)
            yield pa.RecordBatch.from_arrays([pa.array([left[i] for i in kept], pa.string()), pa.array([right[i] for i in kept], pa.string()), pa.array(score[kept])], ["lkey", "rkey", "score"])
