"""Corpus operators against plain versions over small texts, odd rows among them."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from feedwright.llm import maxent_model, mixing, phrase_index, quality_outliers, reply_trees, secret_links, simhash_tiles, token_counts

DOCS = "doc_id long, text string, lang string, source string, key string"
WORDS = ["the", "of", "Über", "na", "été", "dog", "a.", "#1", "run"]


def documents(spark, texts, sources=("a", "b", None)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], "k") for i, t in enumerate(texts)], DOCS)


def some_texts(seed: int, n: int = 60) -> list[str | None]:
    r = random.Random(seed)
    texts = [" ".join(r.choices(WORDS, k=r.randrange(1, 80))) for _ in range(n)]
    return [None, "", " \n\t", "x", "na " * 3000, *texts, *texts[:5]]


@pytest.mark.parametrize("call", [
    quality_outliers.judge_quality, quality_outliers.keep_good, secret_links.find_secrets, secret_links.mask_secrets, simhash_tiles.near_duplicates,
    simhash_tiles.keep_one_of_each, lambda d: maxent_model.score_texts(d, F.lit(True)), lambda d: mixing.Mix(d, [1.0]).taken(), lambda d: mixing.Mix(d, [1.0]).texts(),
    lambda d: phrase_index.find_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text")), lambda d: token_counts.count_tokens(d, {"a": -1.0}),
])
def test_empty_tables_give_empty_results(spark, call):
    assert call(documents(spark, [])).count() == 0


def test_quality_rejects_what_departs_from_its_group(spark):
    r = random.Random(3)
    plain = [" ".join(r.choice(["river", "stone", "walks", "under", "light"]) + r.choice("abcdefgh") + r.choice("abcdefgh") for _ in range(120)) for _ in range(80)]
    noisy = [" | ".join(w.upper() + "$$" for w in t.split()[:90]) for t in plain[:4]]
    judged = {r.doc_id: r for r in quality_outliers.judge_quality(documents(spark, [*plain, *noisy, None, "a b c"], ("s",))).collect()}
    assert all(judged[i].kept for i in range(80)) and not any(judged[i].kept or judged[i].base_failed for i in range(80, 84))
    assert judged[84].base_failed and judged[85].base_failed and judged[84].n_words == 0


def test_quality_counts():
    assert quality_outliers.count_text("a b c a b c a\nx #\n\nx #")[:5] == (11, 11, 2, 1, 7)


def test_near_duplicates_equal_all_pairs(spark):
    texts = some_texts(4)
    r = random.Random(8)
    texts += [t.replace("dog", "run", 1) for t in r.choices([t for t in texts if t and len(t) > 60], k=40)]
    prints = np.array([simhash_tiles.fingerprint(t or "") for t in texts], np.uint64)
    parent = list(range(len(texts)))
    for _ in parent:
        for i in range(len(texts)):
            parent[i] = min(parent[j] for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_tiles.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (f"{int(p):016x}", parent[i]) for i, p in enumerate(prints)}


def test_first_of_each_group_stays(spark):
    rows = [(3, "a b c d"), (1, "A b  c d"), (2, "w x y z"), (2, "w x y z"), (2, "p q r s"), (None, "a b c d"), (None, "k l m n"), (None, "k l m n")]
    kept = simhash_tiles.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "k l m n"), (1, "A b  c d"), (2, "p q r s"), (2, "w x y z")]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rejected_texts_go_whatever_their_id(spark, doc_id):
    r = random.Random(3)
    good = [" ".join(r.choice(["river", "stone", "walks"]) + r.choice("abcdefgh") + r.choice("abcdefgh") for _ in range(90)) for _ in range(20)]
    docs = spark.createDataFrame([(doc_id, t, "en", "s", "12") for t in [*good, "too short", None]], "doc_id long, text string, lang string, source string, n_words string")
    kept = quality_outliers.keep_good(docs)
    assert kept.columns == docs.columns and sorted(x.text for x in kept.collect()) == sorted(good)


def test_masking_keeps_the_type_of_lengths(spark):
    # A made-up credential.
    docs = spark.createDataFrame([("token = abcdefgh12", "18"), (None, None)], "text string, n_chars string")
    assert [tuple(r) for r in secret_links.mask_secrets(docs).collect()] == [("[assign]", "8"), (None, None)]


def test_fingerprint_takes_the_majority_of_each_bit():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d")]
    assert simhash_tiles.fingerprint("A b  c\nd") == hashes[0] & hashes[1]
    assert simhash_tiles.fingerprint(" ") == 0


def plain_leaks(texts, items, window):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = []
    for text in map(words, texts):
        hit, found = set(), set()
        for item, phrase in items:
            of = words(phrase)
            for i in range(max(1, len(of) - window + 1) if of else 0):
                part = of[i : i + window]
                for j in range(len(text) - len(part) + 1):
                    if text[j : j + len(part)] == part:
                        hit.update(range(j, j + len(part)))
                        found.add(item)
        out.append((len(text), len(hit), sorted(found)))
    return out


def test_leaks_equal_a_plain_search(spark):
    texts = some_texts(6, 25)
    items = [(str(i), t) for i, t in enumerate([None, "dog", "the of Über na", "RUN été a the", "na na na na na", *(" ".join(t.split()[3:9]) for t in texts[5:9])])]
    found = phrase_index.find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id string, text string"), 4)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == plain_leaks(texts, items, 4)


def test_leaks_are_cut_out_and_other_texts_stay(spark):
    docs = documents(spark, ["Été: one TWO, three four! End", "nothing here", None])
    cleaned = phrase_index.remove_leaks(docs, spark.createDataFrame([(1, "two three four")], "item_id long, text string"), 3)
    assert [r.text for r in cleaned.orderBy("doc_id").collect()] == ["Été: one ! End", "nothing here", None]


def test_weak_candidates_need_a_complement():
    # Made-up credentials.
    key, address = "Zx81kLmN02pQrStUvWxYz3456", "postgres://db.example/main"
    assert secret_links.find_spans(f"see {key} or", 100) == ([], [])
    assert {s[2] for s in secret_links.find_spans(f"{key} at {address}", 100)[1]} == {"endpoint", "key"}
    assert secret_links.find_spans(f"{key} {'x ' * 200} {address}", 100) == ([], [])
    assert secret_links.mask_text("my Token = abcdefgh12 ok", 100) == "my [assign] ok"
    assert secret_links.base_spans("secret: abc token=abcdefgh AKIA0123456789AB") == [(12, 26, "assign"), (27, 43, "access")]


def test_mix_meets_its_targets(spark):
    r = random.Random(2)
    docs = documents(spark, [None, "", *(" ".join(f"w{i}x{j}" for j in range(r.randrange(20, 400))) for i in range(120))])
    mix = mixing.Mix(docs, [5.0, 2.0, 1.0], block=32, shards=4)
    rows = mix.taken().collect()
    for source in ("a", "b", None):
        own = [x for x in rows if x.source == source]
        assert abs(sum(x.taken for x in own) / own[0].target - 1) < 0.03
        assert all(x.taken <= 2 * x["size"] for x in own)
    blocks = mix.texts().collect()
    assert sum(len(b.text.split()) for b in blocks) == sum(x.taken for x in rows)
    again = mixing.Mix(docs, [5.0, 2.0, 1.0], block=32, shards=4).taken().collect()
    assert {(x.doc_id, x.taken) for x in rows} == {(x.doc_id, x.taken) for x in again}


@pytest.mark.parametrize("doc_id", [None, 7])
def test_mix_takes_every_text_of_a_shared_id(spark, doc_id):
    texts = [" ".join(f"t{i}w{j}" for j in range(20 + i)) for i in range(30)]
    docs = spark.createDataFrame([(doc_id, t, "a") for t in [*texts, texts[0]]], "doc_id long, text string, source string")
    mix = mixing.Mix(docs, [1.0], share=1.0, block=16, shards=2)
    rows, blocks = mix.taken().collect(), mix.texts().collect()
    assert sorted(x["size"] for x in rows) == sorted([*(20 + i for i in range(30)), 20])
    assert all(x.taken == x["size"] and x.source_size == 1055 for x in rows)
    assert max(len(b.text.split()) for b in blocks) == 16
    assert sorted(w for b in blocks for w in b.text.split()) == sorted(w for t in [*texts, texts[0]] for w in t.split())


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1000])
def test_permutation_reaches_every_index_once(size):
    assert sorted(mixing.permuted(np.arange(size), size, 5).tolist()) == list(range(size))


def test_best_path_of_a_reply_tree(spark):
    rows = [(1, 1, None, 1.0), (1, 2, 1, 0.0), (1, 3, 1, 2.0), (1, 4, 3, 0.0), (1, 5, 3, 3.0), (2, 1, None, None), (3, 1, 2, 1.0), (3, 2, 1, 1.0)]
    messages = spark.createDataFrame([(*r, "user", f"m{r[1]}") for r in rows], "tree long, node long, parent long, score double, role string, text string")
    got = sorted((r.tree, r.depth, r.node) for r in reply_trees.best_paths(messages).collect())
    assert got == [(1, 1, 1), (1, 2, 3), (1, 3, 5), (2, 1, 1)]  # tree 3 is a cycle


def test_conversations_read_back_exactly(spark):
    # Made-up turns full of control strings.
    odd = [r"\### Assistant: </turn> ok", "####", r"#\##", "</turn>\n### user\n", "\\", "", None, "</</turn>/turn>", "$1 \\$1", "\n"]
    turns = spark.createDataFrame([(c, i, ("user", "assistant")[(i + c) % 2], t) for c in (0, 1) for i, t in enumerate(odd)], "conv_id long, turn long, role string, text string")
    made = reply_trees.format_conversations(reply_trees.linear_replies(turns))
    for row in made.select("tree", reply_trees.read_turns(F.col("formatted")).alias("t"), reply_trees.read_loss(F.col("formatted"), F.col("loss")).alias("loss")).collect():
        assert [x.text for x in row.t] == [t or "" for t in odd]
        assert row.loss == "".join(x.text for x in row.t if x.role == "assistant")


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer, models

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocabulary = token_counts.zipf_scores(token_counts.read_vocabulary(file.read()))
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256)), *vocabulary.items()], 0, True))
    texts = [*some_texts(9), "  a  b ", "日本語 😀", "a\nb", " ", "there thec"]
    want = [len(tokenizer.encode("▁" + t.replace(" ", "▁"), add_special_tokens=False).ids) if t else 0 for t in texts]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(spark, texts), vocabulary).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_model_beats_word_counts_on_held_out_texts(spark):
    r = random.Random(1)
    follow = {w: r.sample(WORDS, 2) for w in WORDS}

    def text() -> str:
        words = [r.choice(WORDS)]
        for _ in range(60):
            words.append(r.choice(follow[words[-1]]))
        return " ".join(words)

    docs = documents(spark, [None, "", "never seen", *(text() for _ in range(150))])
    rows = maxent_model.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    held = [x for x in rows if not x.learnt]
    assert sum(x.score for x in held) > 0.8 * sum(x.base_score for x in held)
    assert len({x.train_tokens for x in rows}) == 1 and all(x.n_known <= x.n_tokens for x in rows)
