"""Substring de-duplication against plain searches over small texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from feedwright.llm import suffix_automata, suffix_runs
from feedwright.llm.suffix_automata import remove_repeated_passages
from feedwright.llm.suffix_runs import LoserTree, front_code, remove_repeats

SCHEMA = "doc_id long, text string, start int, key string"


def texts(seed: int, sep: str, size: int) -> list[str | None]:
    """Texts that share passages, with odd ones among them."""
    r = random.Random(seed)
    some = lambda n: sep.join(r.choice(["a", "b", "é", "dd"]) + str(r.randrange(9)) for _ in range(n))
    parts = [some(size) for _ in range(4)]
    out: list[str | None] = [None, "", " ", "x", "ab" * size, "ab" * size + "c", "q r " * size]
    for _ in range(30):
        out.append(sep.join(r.choice([r.choice(parts), r.choice(parts)[: r.randrange(1, 3 * size)], some(r.randrange(1, size))]) for _ in range(r.randint(1, 4))))
    return out + out[8:11]


def by_strings(rows: list[str | None], length: int) -> list[tuple[int, bytes]]:
    raw = [(t or "").encode() for t in rows]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        out.append((len(t), len(gone), spans, bytes(c for i, c in enumerate(t) if i not in gone)))
    return out


def by_windows(rows: list[str | None], window: int) -> list[tuple[int, int, str]]:
    seen, out = set(), []
    for t in rows:
        words, gone = (t or "").encode().split(), set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


@pytest.mark.parametrize(("seed", "shard"), [(1, 20_000), (2, 20_000), (1, 3)])
def test_repeated_strings_go_wherever_they_occur(spark, monkeypatch, seed, shard):
    monkeypatch.setattr(suffix_runs, "SHARD", shard)  # at 3, most anchors are crowded
    rows = texts(seed, "", 60)
    docs = spark.createDataFrame([(i, t, 7, "k") for i, t in enumerate(rows)], SCHEMA)
    got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeats(docs, 90).collect()}
    assert [got[i] for i in range(len(rows))] == by_strings(rows, 90)


@pytest.mark.parametrize(("seed", "shard"), [(1, 5_000), (2, 5_000), (1, 3)])
def test_first_occurrence_of_a_passage_stays(spark, monkeypatch, seed, shard):
    monkeypatch.setattr(suffix_automata, "SHARD", shard)  # at 3, most anchors are crowded
    rows = texts(seed, " ", 30)
    docs = spark.createDataFrame([(i, t, 7, "k") for i, t in enumerate(rows)], SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_passages(docs, 12).collect()}
    assert [got[i] for i in range(len(rows))] == by_windows(rows, 12)


def test_repeated_rows_count_as_one_document_for_passages(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "x")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs, 12).collect()) == [(0, 0), (1, 0), (1, 0), (2, 30)]


@pytest.mark.parametrize("shard", [5_000, 1])
@pytest.mark.parametrize("doc_id", [None, 7])
def test_texts_that_share_an_id_lose_only_their_own_repeats(spark, monkeypatch, doc_id, shard):
    monkeypatch.setattr(suffix_automata, "SHARD", shard)
    monkeypatch.setattr(suffix_runs, "SHARD", shard)
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared, clean = words("s", 40), words("c", 90)
    rows = [shared + " " + words("x", 30), clean, words("y", 30) + " " + shared]
    docs = spark.createDataFrame([(doc_id, t) for t in rows], "doc_id long, text string")
    assert sorted((r.n_words, r.n_removed) for r in remove_repeated_passages(docs, 12).collect()) == [(70, 0), (70, 40), (90, 0)]
    kept = {bytes(r.kept).decode().strip() for r in remove_repeats(docs, 60).collect()}
    assert kept == {words("x", 30), clean, words("y", 30)}


def test_copies_without_an_id_are_documents_of_their_own(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(docs, 12).collect()) == [0, 30, 30]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(docs).count() == 0
    assert remove_repeated_passages(docs).count() == 0


def test_loser_tree_merges_front_coded_runs():
    r = random.Random(5)
    for _ in range(200):
        strings = [bytes(r.choice(b"ab") for _ in range(r.randrange(6))) for _ in range(r.randrange(12))]
        parts = [sorted(strings[i :: r.randint(1, 4) or 1][:3]) for i in range(4)]
        rows, runs, flat = 0, [], []
        for part in parts:
            shared, rest = front_code(part)
            runs.append(iter(list(zip(shared, rest, range(rows, rows + len(part))))))
            flat += part
            rows += len(part)
        merged = list(LoserTree(runs))
        assert [flat[row] for _, row in merged] == sorted(flat)
        for (_, a), (shared, b) in zip(merged, merged[1:]):
            common = next((i for i, (x, y) in enumerate(zip(flat[a], flat[b])) if x != y), min(len(flat[a]), len(flat[b])))
            assert shared == common
