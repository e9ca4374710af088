"""Language-model scores from a hashed maximum-entropy model.

The probability of a word is that of its class after the words before it,
times its share of the class. The class comes from a softmax over hashed
features of the context: the previous word (an n-gram feature), the one before
that (a skip feature), and both together. Shares within a class come from
smoothed word counts and from features of whole word pairs (``word_pairs``),
whose number grows with the corpus.

For the classes, contexts are coded by the commonest words and by word endings,
so the counts of all training contexts fit a table of fixed size. Each round of
training reads that table in parallel, adds up gradients of all parts and
updates the weights; every training word weighs in, however large the corpus.
Scoring looks up whole batches of coded texts at once.

Word counts are exact. Common words, up to a fixed number, are broadcast with
their counts. The others are joined, and as none of them is common, no join
key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.repeats import id_type
from feedwright.llm.rolling import LOWER, blocks, mix, running_hash, slices, span_hash, symbols, word_spans
from feedwright.llm.word_pairs import MOST_SLICES, SLICE_TOKENS, SLOTS, fit_pairs, pair_gains, slots_of, token_lists
from feedwright.sources.workspace import fresh_folder

#: Words with counts that every task gets, at most.
COMMON = 1 << 19
#: Codes 0 (the end of a text) to ``OWN - 1`` are single words, the rest are word endings.
CODES, OWN = 256, 128
ENDINGS = CODES - OWN
#: The first classes are single words, too.
CLASSES, OWN_CLASSES = 64, 32
CONTEXTS = CODES * CODES
PAIR_FEATURES = 2048
#: Tasks of a training round; the table of contexts has the same limit for any corpus.
TRAINING_PARTS = 4
END = np.uint64(0x5F0D_E0FD_0C0A_11E5)


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, the endings' codes, and each text's first token."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, bounds)
    words = span_hash(running_hash(symbols(data)), starts, ends)
    last, before = data[ends - 1].astype(np.uint64), data[np.maximum(ends - 2, starts)].astype(np.uint64)
    endings = (mix(last << np.uint64(8) | before) % np.uint64(ENDINGS)).astype(np.int64)
    return np.insert(words, first[1:], END), np.insert(endings, first[1:], 0), first + np.arange(len(first))


def count_words(docs: DataFrame, learn: Column) -> DataFrame:
    """``word`` (hash), ``ending`` and ``count`` over the documents to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def summed() -> pa.RecordBatch:
            words, endings, counts = (np.concatenate(x) for x in zip(*held))
            held.clear()
            distinct, at, inverse = np.unique(words, return_index=True, return_inverse=True)
            columns = [pa.array(distinct.view(np.int64)), pa.array(endings[at].astype(np.int32)), pa.array(np.bincount(inverse, counts).astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, ["word", "ending", "count"])

        for batch in batches:
            for _, data, bounds in blocks(batch.column(0)):
                words, endings, _ = tokens(data, bounds)
                words, at, counts = np.unique(words, return_index=True, return_counts=True)
                held.append((words, endings[at], counts))
                if sum(len(x[0]) for x in held) > 2_000_000:
                    yield summed()
        if held:
            yield summed()

    partial = docs.where(learn).select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word bigint, ending int, count bigint")
    return partial.groupBy("word", "ending").agg(F.sum("count").alias("count"))


@dataclass
class Lexicon:
    """The common words in order of their hashes, and what is known of word ids.

    Ids number the common words by falling counts, from 0 for the end of a
    text. Any other word has the id of its ending, after those of the common words.
    """

    words: np.ndarray
    logs: np.ndarray
    ids: np.ndarray
    codes: np.ndarray  # of each id
    classes: np.ndarray  # of each code
    priors: np.ndarray  # log10 of 1 / (all counts of a class, smoothed)
    shares: np.ndarray  # of each class's slots

    def __post_init__(self) -> None:
        self.classes_by_id = self.classes[self.codes]

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words


def _ending_class(ending: np.ndarray) -> np.ndarray:
    return OWN_CLASSES + ending % (CLASSES - OWN_CLASSES)


def make_lexicon(counts: DataFrame, least: int) -> Lexicon:
    """Lexicon of all words that occur ``least`` times; at most ``COMMON`` of them."""
    common = counts.where(F.col("count") >= least).toArrow()
    words = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, endings, numbers = words[order], common["ending"].to_numpy()[order].astype(np.int64), common["count"].to_numpy()[order]
    if not len(words):
        words, endings, numbers = np.array([END]), np.zeros(1, np.int64), np.zeros(1, np.int64)
    rank = np.lexsort((words, -numbers, words != END))  # the end of a text has id 0
    ids = np.empty(len(rank), np.int64)
    ids[rank] = np.arange(len(rank))
    codes = OWN + np.concatenate([endings[rank], np.arange(ENDINGS)])
    own = min(OWN, len(rank))
    codes[:own] = np.arange(own)
    classes = np.concatenate([np.arange(OWN), _ending_class(np.arange(ENDINGS))])
    classes[OWN_CLASSES:OWN] = OWN_CLASSES
    classes[OWN_CLASSES:own] = _ending_class(endings[rank[OWN_CLASSES:own]])
    others = np.ones(ENDINGS)  # each ending can also have a word never seen
    for ending, total in counts.groupBy("ending").agg(F.sum(F.col("count") + 1)).collect():  # a row for each of the endings
        others[ending] += total
    np.subtract.at(others, endings, np.where(numbers > 0, numbers + 1, 0))
    mass = np.zeros((CLASSES, SLOTS))
    np.add.at(mass, (classes[codes], slots_of(np.arange(len(codes)))), np.concatenate([numbers[rank] + 1, others]))
    totals = np.maximum(mass.sum(axis=1), 1)
    return Lexicon(words, np.log10(numbers + 1.0), ids, codes, classes, -np.log10(totals), mass / totals[:, None])


def contexts_of(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The two codes before each token as one number; texts begin after ends."""
    one, two = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
    one[1:], two[2:] = codes[:-1], codes[:-2]
    second = first[:-1] + 1
    two[second[second < len(codes)]] = 0
    one[first[:-1]] = two[first[:-1]] = 0
    return one * CODES + two


class Softmax:
    """Weights of the class softmax: a bias and three hashed features of each context."""

    def __init__(self) -> None:
        self.bias = np.zeros(CLASSES)
        self.weights = [np.zeros((size, CLASSES)) for size in (CODES, CODES, PAIR_FEATURES)]

    @staticmethod
    def features(context: np.ndarray) -> tuple[np.ndarray, ...]:
        pair = mix(context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(PAIR_FEATURES)
        return context // CODES, context % CODES, pair.astype(np.int64)

    def log_probabilities(self, context: np.ndarray) -> np.ndarray:
        """Natural logarithms, a row for each context."""
        logits = self.bias + sum(w[f] for w, f in zip(self.weights, self.features(context)))
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def gradient(self, context: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """The two terms of each weight's gradient: observed and expected counts."""
        expected = counts.sum(axis=1, keepdims=True) * np.exp(self.log_probabilities(context))
        out = []
        for w, f in zip(self.weights, self.features(context)):
            for part in (counts, expected):
                summed = np.zeros_like(w)
                np.add.at(summed, f, part)
                out.append(summed)
        return out

    def update(self, gradient: list[np.ndarray], prior: float) -> None:
        """Step along the gradient, scaled so that the likelihood never falls
        (generalised iterative scaling); ``prior`` holds back rare features."""
        for w, observed, expected in zip(self.weights, gradient[::2], gradient[1::2]):
            w += np.log((observed + prior) / (expected + prior)) / len(self.weights)


def count_contexts(coded: DataFrame, lexicon: Broadcast) -> DataFrame:
    """``context`` and ``counts`` (of each class after it) over texts in ``coded.ids``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CONTEXTS * CLASSES, np.int64)
        for batch in slices(batches):
            ids, first = token_lists(batch.column(0))
            np.add.at(cells, contexts_of(lexicon.value.codes[ids], first) * CLASSES + lexicon.value.classes_by_id[ids], 1)
        yield rows(cells.reshape(CONTEXTS, CLASSES))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((CONTEXTS, CLASSES), np.int64)
        for batch in batches:
            np.add.at(cells, batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, CLASSES))
        yield rows(cells)

    def rows(cells: np.ndarray) -> pa.RecordBatch:
        used = np.flatnonzero(cells.any(axis=1))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1, dtype=np.int32) * CLASSES), pa.array(cells[used].ravel()))
        return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), lists], ["context", "counts"])

    schema = "context int, counts array<bigint>"
    return coded.select("ids").mapInArrow(count, schema).repartition("context").mapInArrow(add, schema)


def train(contexts: DataFrame, rounds: int, prior: float = 4.0) -> Softmax:
    """Fit the class softmax; each round adds up the gradients of all parts."""
    context = contexts.sparkSession.sparkContext
    model = Softmax()
    totals = contexts.select(F.array(*(F.sum(F.col("counts")[i]) for i in range(CLASSES)))).first()[0]
    model.bias = np.log(np.array([t or 0 for t in totals], float) + 1)
    sizes = [w.shape for w in model.weights for _ in range(2)]
    contexts = contexts.coalesce(TRAINING_PARTS)
    for _ in range(rounds):
        shared = context.broadcast(model)

        def slopes(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = [np.zeros(size) for size in sizes]
            for batch in batches:
                counts = batch.column(1).flatten().to_numpy().reshape(-1, CLASSES)
                for summed, part in zip(total, shared.value.gradient(batch.column(0).to_numpy().astype(np.int64), counts)):
                    summed += part
            yield pa.RecordBatch.from_arrays([pa.array([t.astype(np.float32).tobytes()], pa.binary()) for t in total], [f"g{i}" for i in range(len(total))])

        parts = contexts.mapInArrow(slopes, ", ".join(f"g{i} binary" for i in range(len(sizes)))).toLocalIterator()
        gradient = [np.zeros(size) for size in sizes]
        for row in parts:
            for summed, part, size in zip(gradient, row, sizes):
                summed += np.frombuffer(part, np.float32).reshape(size)
        model.update(gradient, prior)
    return model


def score_texts(docs: DataFrame, learn: Column, rounds: int = 16) -> DataFrame:
    """Scores of every document under a model of those where ``learn`` is true.

    Returns ``doc_id``, ``learnt`` (the document was learnt from), ``n_tokens``
    (words and one end), ``n_known`` (tokens that occur in the training texts),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    counts) and ``score`` (log10 probability under the model).

    Words are lower-cased in A-Z and separated by white space. NULL and empty
    texts are a single end. One row per input row. With nothing to learn from,
    every token is unknown.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "maxent")
    context = spark.sparkContext

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    learn = F.coalesce(learn, F.lit(False))
    counts = kept(count_words(docs, learn), "counts")
    step = F.floor(8 * F.log2("count"))  # steps of about nine percent
    levels = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words"), F.sum("count").alias("tokens"), F.min("count").alias("least")).orderBy(F.desc("step")).collect()
    distinct, train_tokens = sum(r.words for r in levels), sum(r.tokens for r in levels)
    within = np.cumsum([r.words for r in levels]) <= COMMON
    least = min((r.least for r, w in zip(levels, within) if w), default=1)
    lexicon = make_lexicon(counts, least)
    shared = context.broadcast(lexicon)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in blocks(batch.column(2)):
                known = shared.value
                words, endings, first = tokens(data, bounds)
                at, common = known.look_up(words)
                ids = np.where(common, known.ids[at], len(known.words) + endings).astype(np.int32)
                logs = np.concatenate([[0], np.cumsum(np.where(common, known.logs[at], 0.0))])
                seen = np.concatenate([[0], np.cumsum(common & (known.logs[at] > 0))])
                rare = np.flatnonzero(~common)
                offsets = pa.array(np.searchsorted(rare, first).astype(np.int32))
                columns = [batch.column(i).slice(row, len(first) - 1) for i in (0, 1)]
                columns += [pa.array(np.diff(first)), pa.array(np.diff(seen[first])), pa.array(np.diff(logs[first])), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.ListArray.from_arrays(offsets, pa.array(words[rare].view(np.int64)))], ["doc_id", "learnt", "n_tokens", "seen", "logs", "ids", "rare"]
                )

    chosen = docs.select("doc_id", learn.alias("learnt"), F.col("text").cast("string").alias("text"))
    coded = chosen.mapInArrow(encode, f"doc_id {id_type(docs)}, learnt boolean, n_tokens bigint, seen bigint, logs double, ids array<int>, rare array<bigint>")
    coded = kept(coded.withColumn("row", F.monotonically_increasing_id()), "coded")
    learnt, parts = coded.where("learnt"), min(MOST_SLICES, train_tokens // SLICE_TOKENS + 1)
    model = context.broadcast(train(kept(count_contexts(learnt, shared), "contexts"), rounds))
    pairs = kept(fit_pairs(learnt, shared, OWN_CLASSES, parts), "pairs")

    def gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = shared.value, None
        for batch in slices(batches):
            if table is None:
                pieces = [model.value.log_probabilities(np.arange(a, a + CODES)) for a in range(0, CONTEXTS, CODES)]
                table = (np.concatenate(pieces) / np.log(10) + known.priors).astype(np.float32)
            ids, first = token_lists(batch.column(1))
            terms = table[contexts_of(known.codes[ids], first), known.classes_by_id[ids]]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.add.reduceat(terms, first[:-1], dtype=np.float64))], ["of", "gain"])

    rare = coded.select("row", F.explode("rare").alias("word"))
    looked_up = rare.join(counts.where(F.col("count") < least).select("word", "count"), "word", "left")
    rest = looked_up.groupBy(F.col("row").alias("rest_of")).agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("rest"), F.count("count").alias("rest_seen"))
    gains = coded.select("row", "ids").mapInArrow(gain, "of bigint, gain double").union(pair_gains(coded, pairs, shared, OWN_CLASSES, parts))
    gains = gains.groupBy("of").agg(F.sum("gain").alias("gain"))
    logs = F.col("logs") + F.coalesce("rest", F.lit(0.0))
    return (
        coded.drop("ids", "rare").join(gains, F.col("row") == F.col("of")).join(rest, F.col("row") == F.col("rest_of"), "left")
        .select(
            "doc_id", "learnt", "n_tokens", (F.col("seen") + F.coalesce("rest_seen", F.lit(0))).alias("n_known"), F.lit(train_tokens).cast("bigint").alias("train_tokens"),
            (logs - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"), (logs + F.col("gain")).alias("score"),
        )
    )
