"""Collocations: phrases whose words stand together more often than apart.

Words get ids in order of their frequency, and texts are stored as ids. A
phrase is counted as a pair: its words but the last, and the last one. Pairs of
frequent parts fall into a square tile of direct addresses, counted with a
dense ``bincount``. All others are counted as sorted coordinates. Tasks exchange
their counts as compressed runs of coordinates, dealt to tiles by hash, and each tile
adds up its own. Pairs that reach the limit are ranked again and form the left parts of
the next longer phrases, so each round counts only phrases whose two shorter parts are frequent.

Tables sent to the tasks have a fixed size. Where a corpus has more frequent
words than the table holds, phrases with a word outside it are counted by their
text. Where it has more frequent pairs, none is left out for not being in the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.frequent import least_count
from feedwright.llm.rolling import mix
from feedwright.sources.workspace import fresh_folder

LONGEST = 4
#: Word ids and ranked phrases that a task holds; ids take 20 bits of a phrase's code.
TABLE = 1 << 18
_BITS = 20
#: Ranks along each side of the dense tile.
SIDE = 1024
#: Words that a task looks at, and pairs outside the tile that it holds before it counts them.
_AT_ONCE, _HELD = 1 << 18, 1 << 20
#: Words of the corpus for each tile of exchanged counts; a tile never holds more pairs than that.
_PER_TILE = 1 << 21
#: Marks the end of a piece; no UTF-8 text has this byte.
_END = b"\xff"
_BYTES = bytes(ord(_END) if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _words(text: str | None) -> list[bytes]:
    """Lower-cased words, with ``_END`` between pieces."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_BYTES).replace(_END, b" \xff ").split()


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n`` of every word; ``docs`` has ``lang`` and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                found.setdefault(lang, Counter()).update(_words(text))
            for lang, words in found.items():
                words.pop(_END, None)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())], ["lang", "word", "n"])

    return docs.mapInArrow(count, "lang string, word binary, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _encode(docs: DataFrame, ids: dict[tuple[str, bytes], int]) -> DataFrame:
    """``ids``, the word ids of each text; -1 stands for other words and ends of pieces."""
    by_lang: dict[str, dict[bytes, int]] = {}
    for (lang, word), number in ids.items():
        by_lang.setdefault(lang, {})[word] = number

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for lang, text in zip(*(c.slice(at, 256).to_pylist() for c in batch.columns)):
                    known = by_lang.get(lang, {})
                    rows.append(np.array([*(known.get(w, -1) for w in _words(text)), -1], np.int32))
                ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))], ["ids"])

    return docs.mapInArrow(encode, "ids array<int>")


def _ranks(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Rank of each code; ``table`` holds codes in ascending order and their ranks. -1: not in it."""
    if not table.shape[1]:
        return np.full(len(codes), -1, np.int64)
    at = np.minimum(np.searchsorted(table[0], codes), table.shape[1] - 1)
    return np.where(table[0][at] == codes, table[1][at], -1)


def count_pairs(left: np.ndarray, right: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ``left`` and ``right`` in sorted order, and how often each occurs.

    ``n`` tells how often each given pair counts; once by default.
    """
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    new = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])])[: len(left)])
    sums = np.diff(np.append(new, len(left))) if n is None else np.add.reduceat(n[order], new) if len(new) else n
    return left[new], right[new], sums


def pack(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> bytes:
    """Counted pairs in sorted order, compressed: equal places of all numbers lie side by side."""
    numbers = np.stack([np.diff(left, prepend=0), right, n]).astype("<i8")
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1)), codec="zstd", asbytes=True)


def unpack(pairs: int, packed: bytes) -> np.ndarray:
    """The rows ``left``, ``right`` and ``n`` that ``pack`` was given."""
    places = np.frombuffer(pa.decompress(packed, decompressed_size=24 * pairs, codec="zstd", asbytes=True), np.uint8)
    numbers = np.ascontiguousarray(places.reshape(3, 8, pairs).transpose(0, 2, 1)).view("<i8").reshape(3, pairs)
    return np.stack([np.cumsum(numbers[0]), numbers[1], numbers[2]])


def _count_phrases(encoded: DataFrame, size: int, table: np.ndarray, whole: bool, least: int, tiles: int) -> DataFrame:
    """``left`` (code of the first words), ``right`` (id of the last) and ``n`` of the phrases
    of ``size`` words that occur ``least`` times or more.

    ``table`` has the frequent phrases one word shorter; ``whole`` says that it has all of them.
    """
    by_rank = table[0][np.argsort(table[1])]

    def made(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        tile = (mix(mix(left.astype(np.uint64)) + right.astype(np.uint64)) % np.uint64(tiles)).astype(np.int32)
        order = np.argsort(tile, kind="stable")
        names, starts = np.unique(tile[order], return_index=True)
        parts = np.split(order, starts[1:])
        packed = pa.array([pack(left[p], right[p], n[p]) for p in parts if len(p)], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([len(p) for p in parts if len(p)], pa.int32()), packed], ["tile", "pairs", "packed"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            ids = batch.column(0).flatten().to_numpy()
            for at in range(0, len(ids), _AT_ONCE):
                yield ids[at : at + _AT_ONCE + size - 1].astype(np.int64)  # with the rest of the last phrase

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense_tile, others = np.zeros(SIDE * SIDE, np.int64), []
        for words in parts(batches):
            windows = max(0, len(words) - size + 1)
            known = words[:windows] >= 0
            for i in range(1, size):
                known &= words[i : i + windows] >= 0
            at = np.flatnonzero(known)
            code, right = words[at], words[at + size - 1]
            for i in range(1, size - 1):
                code = code << _BITS | words[at + i]
            rank = _ranks(table, code)
            if whole:  # both shorter parts must be frequent
                frequent = (rank >= 0) & (_ranks(table, (code << _BITS & ((1 << _BITS * (size - 1)) - 1)) | right) >= 0)
                code, right, rank = code[frequent], right[frequent], rank[frequent]
            dense = (rank >= 0) & (rank < SIDE) & (right < SIDE)
            dense_tile += np.bincount(rank[dense] * SIDE + right[dense], minlength=SIDE * SIDE)
            others.append((code[~dense], right[~dense]))
            if sum(len(o[0]) for o in others) > _HELD:
                yield from made(*count_pairs(*map(np.concatenate, zip(*others))))
                others = []
        if others:
            yield from made(*count_pairs(*map(np.concatenate, zip(*others))))
        full = np.flatnonzero(dense_tile)
        yield from made(*count_pairs(by_rank[full // SIDE], full % SIDE, dense_tile[full]))

    def add_up(tile: pd.DataFrame) -> pd.DataFrame:
        left, right, n = count_pairs(*np.concatenate([unpack(*row) for row in zip(tile["pairs"], tile["packed"])], axis=1))
        enough = n >= least
        return pd.DataFrame({"left": left[enough], "right": right[enough], "n": n[enough]})

    exchanged = encoded.mapInArrow(count, "tile int, pairs int, packed binary")
    return exchanged.groupBy("tile").applyInPandas(add_up, "left bigint, right bigint, n bigint")


def _spelled_out(docs: DataFrame, ids: dict[tuple[str, bytes], int]) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of phrases with a word that has no id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = _words(text)
                ends = np.array([w == _END for w in words], np.int64).cumsum()
                odd = np.array([(lang, w) not in ids for w in words], np.int64).cumsum()
                for size in range(2, LONGEST + 1):
                    for i in range(len(words) - size + 1):
                        last = i + size - 1
                        if words[i] != _END and ends[last] == ends[i] and odd[last] > (odd[i - 1] if i else 0):
                            found[lang, b" ".join(words[i : last + 1]), size] += 1
            langs, phrases, sizes = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.binary()), pa.array(sizes, pa.int32()), pa.array(found.values(), pa.int64())], ["lang", "phrase", "size", "n"])

    return docs.mapInArrow(count, "lang string, phrase binary, size int, n bigint").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to four words that occur ``least`` times or more, as ``lang``,
    ``phrase`` (UTF-8), ``size`` and ``n``; and the number of all words of each ``lang``."""
    spark = docs.sparkSession

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = kept(count_words(docs), "words")
    limit = least_count(words, least, TABLE)
    # At most TABLE words.
    top = words.where(F.col("n") >= limit).orderBy(F.desc("n"), "lang", "word").toPandas()
    ids = {key: i for i, key in enumerate(zip(top["lang"], map(bytes, top["word"])))}
    spelling = pa.array([word for _, word in ids], pa.binary())
    langs = pa.array([lang for lang, _ in ids], pa.string())
    found = [words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")]
    encoded = kept(_encode(docs, ids), "ids")
    table, whole = np.array([np.arange(len(ids)), np.arange(len(ids))], np.int64), True
    tiles = 1 + (words.agg(F.sum("n")).first()[0] or 0) // _PER_TILE

    def spell(size: int):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                left, right = (batch.column(i).to_numpy().astype(np.int64) for i in (0, 1))
                each = [left >> _BITS * i & ((1 << _BITS) - 1) for i in range(size - 2, -1, -1)] + [right]
                phrase = pc.binary_join_element_wise(*(spelling.take(pa.array(e)) for e in each), pa.scalar(b" ", pa.binary()))
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(right)), phrase, pa.array(np.full(len(right), size, np.int32)), batch.column(2)], ["lang", "phrase", "size", "n"])

        return rows

    for size in range(2, LONGEST + 1):
        counted = kept(_count_phrases(encoded, size, table, whole, least, tiles), f"phrases{size}")
        found.append(counted.mapInArrow(spell(size), "lang string, phrase binary, size int, n bigint"))
        if size < LONGEST:
            limit_here = least_count(counted, least, TABLE)
            code = F.shiftleft("left", _BITS).bitwiseOR(F.col("right")).alias("code")
            # At most TABLE phrases, ranked by frequency.
            ranked = counted.where(F.col("n") >= limit_here).select(code, "n").toPandas().sort_values(["n", "code"], ascending=[False, True])
            codes = ranked["code"].to_numpy(np.int64)
            order = np.argsort(codes)
            table, whole = np.array([codes[order], order]), limit_here == least
    if limit > least:
        found.append(_spelled_out(docs, ids).where(F.col("n") >= least))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return kept(phrases, "frequent"), words.groupBy("lang").agg(F.sum("n").alias("all"))


def _big(column: Column) -> Column:
    return column.cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, inside: int = 80) -> DataFrame:
    """The ``top`` collocations of each language, best first.

    ``docs`` has ``lang`` (NULL: ``und``) and ``text``. Phrases have two to four words
    and stay within a piece of text between punctuation or line ends. A
    phrase that occurs ``a`` times is cut where its parts, which occur ``l`` and ``r``
    times, bind least: where ``2000000 * a / (l + r)``, rounded down, is smallest. This is
    its ``score``. Phrases that occur fewer than ``least`` times are left out, and
    so are those that lie within a longer one with at least ``inside`` percent of
    their occurrences. ``n`` counts all words of the language. NULL and empty
    texts have no words; an empty table gives no rows; repeated rows count each time.
    """
    folder = fresh_folder(docs.sparkSession, "phrases")
    chosen = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    phrases, totals = frequent_phrases(chosen, least, folder)
    words = F.split(F.col("phrase").cast("string"), " ")
    longer = phrases.where("size > 1").select("lang", F.col("phrase").cast("string").alias("phrase"), "size", F.col("n").alias("a"), words.alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = longer.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    count_of = lambda name, value: phrases.select("lang", F.col("phrase").cast("string").alias(name), F.col("n").alias(value))
    parts = cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"])
    score = F.call_function("div", _big(F.col("a")) * F.lit(2000000).cast("decimal(7,0)"), _big(F.col("l")) + _big(F.col("r")))
    weakest = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    spans = [F.struct(part(F.lit(i), F.lit(n)).alias("phrase"), F.lit(n + i - 1).alias("last")) for n in range(2, LONGEST) for i in range(1, LONGEST - n + 2)]
    within = longer.where("size > 2").select("lang", F.col("size"), F.col("a").alias("whole"), F.explode(F.array(*spans)).alias("s"), F.col("phrase").alias("longer"))
    within = within.where((F.col("s.last") <= F.col("size")) & (F.col("s.phrase") != F.col("longer"))).groupBy("lang", F.col("s.phrase").alias("phrase")).agg(F.max("whole").alias("whole"))
    free = weakest.join(within, ["lang", "phrase"], "left").where(F.col("whole").isNull() | (_big(F.col("whole")) * 100 < _big(F.col("a")) * inside))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("all").alias("n"), "cut.score"
    )
