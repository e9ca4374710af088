"""Counts, scores, targets and the whole pipeline against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedwright.llm import maxent_model, mixing, quality_outliers, secret_links

WORD = r"[^\x20\x09-\x0D]+"


def odd_texts(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice(["the", "of", "Über", "#1", "$x|", "a.", "\x1c"]) + r.choice(["  ", " ", "\n", "\n\n", "\t", "\r\n", " "]) for _ in range(r.randrange(70))) for _ in range(n)]


def test_counts_equal_plain_counts():
    for text in [*odd_texts(1, 200), "", " \n ", "x"]:
        words = re.findall(WORD, text)
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(triples)
        repeated = {i + j for i, t in enumerate(triples) if often[t] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert quality_outliers.count_text(text)[:5] == want


def test_base_scores_equal_word_counts(spark):
    texts = [None, "", *odd_texts(2, 60)]
    rows = {r.doc_id: r for r in maxent_model.score_texts(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), F.col("doc_id") % 3 != 0).collect()}
    tokens = [[*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    known = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    total = sum(known.values())
    for i, own in enumerate(tokens):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(known[w] > 0 for w in own), total)
        assert rows[i].base_score == pytest.approx(sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in own))


@pytest.mark.parametrize("sizes", [[900, 10, 10], [5, 400, 400, 30, 1], [7]])
def test_targets_reshare_what_small_sources_cannot_use(spark, sizes):
    names = [*"abcdefg"[: len(sizes) - 1], None] if len(sizes) > 1 else ["a"]
    weights, left, open_ = [5.0, 2.0, 1.0], 1.5 * sum(sizes), set(range(len(sizes)))
    target = dict.fromkeys(open_, 0.0)
    while open_:
        share = {i: left * weights[i % 3] / sum(weights[j % 3] for j in open_) for i in open_}
        full = {i for i in open_ if share[i] > 2 * sizes[i]}
        target |= {i: 2.0 * sizes[i] for i in full} if full else share
        left -= sum(2.0 * sizes[i] for i in full)
        open_ = open_ - full if full else set()
    table = spark.createDataFrame([*zip(names, sizes)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(table, weights, 1.5, 2.0).collect()}
    assert got == {n: pytest.approx(target[i]) for i, n in enumerate(names)}


def test_base_secrets_equal_plain_search():
    r = random.Random(3)
    # Made-up credentials and texts that nearly look like some.
    parts = ["password", "API_KEY", "apikey", ":", " = ", '"', "'", "abcd1234", "Zz/+9=.-_", "AKIA", "ABCDEFGH", "0123456789", "deadbeef", " ", "é", "token"]
    for _ in range(400):
        text = "".join(r.choice(parts) for _ in range(25))
        want = [(m.start(), m.end(), "assign") for m in re.finditer(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
        want += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert sorted(secret_links.base_spans(text)) == sorted(want)


def test_pipeline_keeps_clean_texts_and_drops_the_rest(spark, tmp_path):
    r = random.Random(4)
    word = lambda: r.choice(["river", "stone", "walks", "under", "light"]) + r.choice("abcdefgh") + r.choice("abcdefgh")
    texts = [" ".join(word() for _ in range(120)) for _ in range(40)]
    leak = " ".join(f"question{i}" for i in range(12))
    # A made-up credential.
    rows = [*texts, texts[0], texts[1] + " " + leak, texts[2].upper(), "too short", None, " ".join(texts[3].split()[::-1]) + " token = abcdefgh12"]
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    blocks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    words = Counter(w for b in blocks for w in b.text.split())
    taken = {d for b in blocks for d in b.doc_ids}
    assert not any(w.startswith("question") or w == "abcdefgh12" for w in words) and "[assign]" in words
    assert {*range(40), 45} <= taken and not {40, 43, 44} & taken
