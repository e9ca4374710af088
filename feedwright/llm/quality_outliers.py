"""Quality rules: robust multivariate outliers within each language and source.

Each text is measured once: words, symbols, repeated lines, repeated word
triples, capitals and digits. The shares are transformed to even out their
spread, and every (language, source) group gets a minimum-covariance-
determinant estimate of centre and scatter: starting from medians, concentration
steps re-estimate both from the three quarters of rows that lie nearest, until
the steps are done. A text far from its group's centre by Mahalanobis distance
is rejected, as is one that fails the fixed base rules.

A concentration step is two aggregations over the compact table of measures,
with partial sums before each shuffle, so a group may hold any share of the
rows. No row of a group is ever gathered in one place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from feedwright.llm.rolling import slices
from feedwright.sources.workspace import fresh_folder

_SPACE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))
_PROSE = _LETTERS + _SPACE + b",.;:'\"-()?" + bytes(range(128, 256))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters", "n_odd")
#: Spread that a measure has at least, so that a group in which nearly all rows
#: agree (no symbols at all, say) doesn't reject every small departure.
_LEAST_SPREAD = (0.12, 0.06, 0.10, 0.10, 0.08, 0.06)
_MEASURES = len(_LEAST_SPREAD)


def count_text(text: str) -> tuple[int, ...]:
    """The counts named in ``_COUNTS`` of one whole text."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        seen, covered = Counter(triples), 0
        for i, triple in enumerate(triples):
            if seen[triple] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    without = lambda drop: len(raw) - len(raw.translate(None, drop))
    return (
        len(words), len(text) - without(_SPACE), without(_SYMBOLS), len(lines) - len(set(lines)), repeated,
        len(lines), without(_CAPITALS), without(_LETTERS), len(raw.translate(None, _PROSE)),
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the counts; the text is a column or, in whole documents, a field of ``document``."""
    for batch in slices(batches):
        names = batch.schema.names
        whole = "document" in names
        texts = pc.struct_field(batch.column("document"), "text").cast(pa.string()) if whole else batch.column("text")
        counts = np.array([count_text(t or "") for t in texts.to_pylist()], np.int64).reshape(-1, len(_COUNTS))
        own = [name for name in names if name != "text"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, own), *(pa.array(counts[:, i]) for i in range(len(_COUNTS)))], [*own, *_COUNTS])


def measure_texts(docs: DataFrame, whole: bool = False) -> DataFrame:
    """One row of counts per document; with ``whole``, its row of ``docs`` comes along as ``document``."""
    text = F.struct(*(docs[c] for c in docs.columns)).alias("document") if whole else F.col("text").cast("string").alias("text")
    chosen = docs.select("doc_id", "lang", "source", text)
    schema = chosen.drop("text").schema
    for name in _COUNTS:
        schema = schema.add(name, "long")
    return chosen.mapInArrow(_count_batches, schema)


def _measures() -> list:
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        share("n_symbols", "word_chars"), share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"),
        share("n_capitals", "n_letters"), share("n_odd", "word_chars"),
    ]


def _distance(x: str, centre: str, whiten: str):
    """Squared Mahalanobis distance; ``whiten`` holds the rows of the inverse
    Cholesky factor, one after the other."""
    total = F.lit(0.0)
    for i in range(_MEASURES):
        row = reduce(lambda a, b: a + b, (F.col(whiten)[i * (i + 1) // 2 + j] * (F.col(x)[j] - F.col(centre)[j]) for j in range(i + 1)))
        total = total + row * row
    return total


@F.pandas_udf(ArrayType(DoubleType()))
def _whitening(scatter: pd.Series) -> pd.Series:
    lower = np.tril_indices(_MEASURES)

    def one(values) -> np.ndarray:
        cov = np.zeros((_MEASURES, _MEASURES))
        cov[lower] = np.nan_to_num(np.array(values, float))
        cov = cov + cov.T - np.diag(np.diag(cov)) + np.diag(np.square(_LEAST_SPREAD))
        return np.linalg.inv(np.linalg.cholesky(cov))[lower]

    return scatter.map(one)


def chi_square_quantile(z: float, freedom: int) -> float:
    """Chi-square quantile at the normal deviate ``z`` (Wilson and Hilferty)."""
    return freedom * (1 - 2 / (9 * freedom) + z * math.sqrt(2 / (9 * freedom))) ** 3


def judge_quality(docs: DataFrame, deviate: float = 6.0, steps: int = 4, near: float = 0.75, min_words: int = 50) -> DataFrame:
    """Measures and verdict of each document.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``. Returns one row
    per input row: ``doc_id``, the counts, ``base_failed`` (fewer than
    ``min_words`` words, or more than half of them in repeated triples),
    ``distance`` (squared, scaled so that a group's median is the chi-square
    median) and ``kept``. A document is kept unless it fails the base rules or
    lies beyond the chi-square quantile at ``deviate`` normal deviations.

    NULL and empty texts have no words and fail the base rules. NULL languages
    and sources form groups of their own. Repeated rows are judged alike. An
    empty table gives an empty result.
    """
    return _judged(docs, False, deviate, steps, near, min_words).select("doc_id", *_COUNTS, "base_failed", "distance", "kept")


def _judged(docs: DataFrame, whole: bool, deviate: float = 6.0, steps: int = 4, near: float = 0.75, min_words: int = 50) -> DataFrame:
    spark = docs.sparkSession
    folder = fresh_folder(spark, "quality")
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    grouped = F.to_json(F.struct("lang", "source"))
    measure_texts(docs, whole).select("*", base.alias("base_failed"), grouped.alias("part"), F.array(*_measures()).alias("x")).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")

    def kept(groups: DataFrame, name: str) -> DataFrame:
        # A stored table has a known size, so Spark can broadcast it instead of dealing all rows out by group.
        groups.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    fit_on = measured.where(~F.col("base_failed")).select("part", "x")

    medians = [F.percentile_approx(F.col("x")[i], 0.5).alias(f"m{i}") for i in range(_MEASURES)]
    spreads = [F.percentile_approx(F.abs(F.col("x")[i] - F.col("centre")[i]), 0.5).alias(f"s{i}") for i in range(_MEASURES)]
    centres = kept(fit_on.groupBy("part").agg(*medians).select("part", F.array(*(f"m{i}" for i in range(_MEASURES))).alias("centre")), "medians")
    deviations = fit_on.join(centres, "part").groupBy("part", "centre").agg(*spreads)
    diagonal = [F.pow(1.4826 * F.col(f"s{i}"), 2) if i == j else F.lit(0.0) for i in range(_MEASURES) for j in range(i + 1)]
    model = deviations.select("part", "centre", _whitening(F.array(*diagonal)).alias("whiten"))
    for step in range(steps):
        model = kept(model, f"model-{step}")
        placed = fit_on.join(model, "part").select("part", "x", _distance("x", "centre", "whiten").alias("d"))
        reach = kept(placed.groupBy("part").agg(F.percentile_approx("d", near).alias("reach")), f"reach-{step}")
        means = [F.avg(F.col("x")[i]) for i in range(_MEASURES)]
        scatter = [F.covar_pop(F.col("x")[i], F.col("x")[j]) for i in range(_MEASURES) for j in range(i + 1)]
        nearest = placed.join(reach, "part").where(F.col("d") <= F.col("reach"))
        sums = nearest.groupBy("part").agg(F.array(*means).alias("centre"), F.array(*scatter).alias("scatter"))
        model = sums.select("part", "centre", _whitening("scatter").alias("whiten"))
    model = kept(model, "model")
    placed = fit_on.join(model, "part").select("part", _distance("x", "centre", "whiten").alias("d"))
    # Never shrink the scale: where rows agree, the least spread already sets it.
    expected = chi_square_quantile(0, _MEASURES)
    scale = F.greatest(F.percentile_approx("d", 0.5), F.lit(expected)) / expected
    scaled = kept(model.join(placed.groupBy("part").agg(scale.alias("scale")), "part"), "scaled")
    distance = _distance("x", "centre", "whiten") / F.col("scale")
    inside = F.coalesce(distance, F.lit(0.0)) <= chi_square_quantile(deviate, _MEASURES)
    return measured.join(scaled, "part", "left").withColumns({"distance": distance, "kept": ~F.col("base_failed") & inside})


def keep_good(docs: DataFrame, **settings) -> DataFrame:
    """The documents that ``judge_quality`` keeps, all columns unchanged.

    Each row is judged by its own text, whatever its ``doc_id``. Texts are stored with
    their counts, so they aren't sent over the network.
    """
    return _judged(docs, True, **settings).where("kept").select("document.*")
