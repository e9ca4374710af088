"""Token counts of a unigram tokenizer, without making the tokens.

A unigram tokenizer splits a text into the vocabulary pieces whose scores add
up highest. For a count only the best score and its number of pieces matter,
so the dynamic program carries these two and keeps no path. Pieces never span
the place where a space follows another character, so each word, with the
spaces before it, is solved alone and remembered within the task.

An Aho-Corasick automaton of the vocabulary enumerates all matches in the
words not met before. The rules for ties and gaps are the tokenizer's own: of
equal scores the longer last piece wins, and a character that no piece covers
costs ten below the worst score and gives one token for each of its bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_REMEMBERED = 1_000_000


def read_vocabulary(model: bytes) -> dict[str, float]:
    """Pieces and scores of a serialized model, without its control, unknown and byte entries."""
    m = sentencepiece.SentencePieceProcessor(model_proto=model)
    usable = (i for i in range(m.vocab_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i)))
    return {m.id_to_piece(i): m.get_score(i) for i in usable}


def zipf_scores(vocabulary: dict[str, float]) -> dict[str, float]:
    """Log probabilities by Zipf's law, for a vocabulary whose scores only say
    which piece is more common (merge ranks, for instance)."""
    order = sorted(vocabulary, key=lambda piece: (-vocabulary[piece], piece))
    total = math.log(sum(1 / rank for rank in range(1, len(order) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(order, 1)}


class PieceCounter:
    """Counts the pieces of texts under one vocabulary."""

    def __init__(self, vocabulary: dict[str, float]) -> None:
        if any(SPACE in piece.lstrip(SPACE) for piece in vocabulary):
            raise ValueError("a piece of the vocabulary goes on past the end of a word")
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(vocabulary.values()) - _UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def solve(self, word: str) -> int:
        """Pieces in the best split of ``word``."""
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, match in self.matches.iter(word):
            ending[end].append(match)
        best, pieces = [0.0] * (n + 1), [0] * (n + 1)
        for end, found in enumerate(ending):
            top, count, single = float("-inf"), 0, False
            for length, score in found:  # the longest first
                at = end + 1 - length
                score += best[at]
                if score > top:
                    top, count = score, pieces[at] + 1
                single = single or length == 1
            if not single and best[end] + self.unknown > top:
                top, count = best[end] + self.unknown, pieces[end] + len(word[end].encode("utf-8", "surrogatepass"))
            best[end + 1], pieces[end + 1] = top, count
        return pieces[n]

    def count(self, text: str) -> int:
        """Tokens of a text, to which the tokenizer puts a space in front."""
        if not text:
            return 0
        known, total = self.known, 0
        words = text.split(" ")
        gap = 1
        for word in words[:-1] if not words[-1] else words:
            if not word:
                gap += 1
                continue
            key = word if gap == 1 else SPACE * (gap - 1) + word
            count = known.get(key)
            if count is None:
                if len(known) >= _REMEMBERED:
                    known.clear()
                count = known[key] = self.solve((SPACE + key).replace(" ", SPACE))
            total += count
            gap = 1
        trailing = len(text) - len(text.rstrip(" "))
        return total + (self.solve(SPACE * (trailing + (trailing == len(text)))) if trailing else 0)


def count_tokens(docs: DataFrame, vocabulary: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``n_tokens`` of each whole text.

    ``vocabulary`` maps pieces to scores; its size doesn't depend on the texts. NULL and empty texts have no tokens.
    One row per input row. Texts are taken as they are, unnormalised.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counts = [pa.array([f(t) for t in texts], pa.int64()) for f in (len, counter.count)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts], ["doc_id", "n_chars", "n_tokens"])

    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(count, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, n_chars bigint, n_tokens bigint")
