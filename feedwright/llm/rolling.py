"""Texts of an Arrow batch as numpy arrays: symbols, words and rolling hashes.

Texts are handled in blocks of about a megabyte, laid end to end, so that one
numpy call serves many short texts and memory stays bounded by the block or
by the longest single text. Hashes are polynomials over 64-bit integers: one
running sum gives the hash of any span, equal for equal content wherever it
stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_HIGH = U64(0xFFFFFFFF00000000)
_LOW = U64(0x00000000FFFFFFFF)
_SYMBOLS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = (np.ones(1, U64), np.ones(1, U64))

#: True for bytes of words that white space (space, tab to carriage return) separates.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: True for bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    ALPHANUMERIC[_low:_high] = True
#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts at a time turn into Python objects."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, bounds)`` for runs of rows; row ``first + i`` has
    the bytes ``bounds[i]`` to ``bounds[i + 1]``. NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; distinct values stay distinct."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(29))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        steps = [np.full(size, b, U64) for b in (_BASE, _INVERSE)]
        for s in steps:
            s[0] = 1
        _powers = tuple(np.cumprod(s, dtype=U64) for s in steps)
    return _powers


def running_hash(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` reads the hash of any span."""
    out = np.zeros(len(values) + 1, U64)
    np.cumsum(values * _power_tables(len(values) + 1)[0][: len(values)], out=out[1:])
    return out


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the symbols from ``starts`` up to ``ends``."""
    return mix((running[ends] - running[starts]) * _power_tables(len(running))[1][starts])


def symbols(data: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit value for each byte."""
    return _SYMBOLS[data]


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of all texts in a block, and for each text
    the number of its first word (one more entry closes the last text)."""
    flags = inside[data]
    first, last = flags.copy(), flags.copy()
    first[1:] &= ~flags[:-1]
    last[:-1] &= ~flags[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = flags[edges]
    last[edges - 1] = flags[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def sliding_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbouring keys."""
    n, size, out = len(keys) - width + 1, 1, keys
    while size * 2 <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    return np.minimum(out[:n], out[width - size : width - size + n])


def passages(values: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Cut the windows of each text into passages by their anchors.

    The anchor of a window is its ``gram`` of least hash, the leftmost of
    equals, so equal windows have equal anchors at equal offsets wherever they
    stand. Neighbouring windows with the same anchor form a passage. Each
    window lies in exactly one passage. ``key`` hashes the anchor and
    ``content`` the passage's symbols.
    """
    if len(values) < window:
        nothing = np.zeros(0, np.int64)
        return {k: nothing for k in ("text", "start", "windows", "anchor")} | {k: nothing.astype(U64) for k in ("key", "content")}
    running = running_hash(values)
    grams = mix((running[gram:] - running[:-gram]) * _power_tables(len(running))[1][: len(values) - gram + 1])
    least = sliding_minimum((grams & _HIGH) | np.arange(len(grams), dtype=U64), window - gram + 1)
    at = (least & _LOW).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(text[: len(at)] == text[window - 1 :])
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) > 1) | (at[starts[1:]] != at[starts[:-1]]) | (text[starts[1:]] != text[starts[:-1]])
    opens = np.flatnonzero(new)
    first, last = starts[opens], starts[np.append(opens[1:], len(starts))[: len(opens)] - 1]
    owner = text[first]
    return {
        "text": owner, "start": first - bounds[owner], "windows": last - first + 1, "anchor": at[first] - first,
        "key": grams[at[first]], "content": span_hash(running, first, last + window),
    }
