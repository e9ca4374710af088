"""Conversation repair, collocations and similar documents against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedwright.llm import phrase_tiles, shingle_join, turn_repair

NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})


def all_edits(code: str, state: int = 0):
    """Every list of edits with at most two insertions between turns."""
    for inserts in range(3):
        at = state
        for _ in range(inserts):
            at = NEXT[at].get("u") or NEXT[at]["a"]
        if not code and at in (0, 3):
            yield 2 * inserts, "I" * inserts
        if code:
            initial, fault = code[:2]
            options = [(3, "D", at)]
            if fault not in "bd":
                more = int(fault == "t")
                options += [(more, "K", NEXT[at][initial])] if initial in NEXT[at] else []
                options += [(2 + more, "R", NEXT[at][r]) for r in "ua" if r in NEXT[at]]
            for cost, letter, to in options:
                for rest, letters in all_edits(code[2:], to):
                    yield 2 * inserts + cost + rest, "I" * inserts + letter + letters


def plain_repair(turns):
    """Counts, cost, audit and repaired turns of one conversation, by trying all edits."""
    turns = sorted(turns, key=lambda t: tuple((x is not None, x) for x in t))
    code, seen = "", set()
    for _, role, text in turns:
        end = (text or "").rstrip(" \t\n\v\f\r")
        fault = "b" if not end else "d" if (role, text) in seen else "." if end[-1] in ".!?" else "t"
        seen.add((role, text))
        code += (role[0] if role and role[0] in "sua" else "?") + fault
    cost, audit = min(all_edits(code))
    numbers = {t[0] for t in turns if t[0] is not None}
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(code[::2], code[2::2]))
    left, out, kept = iter(turns), [], len(audit) - audit.count("D")
    for letter in audit:
        _, role, text = (None, None, "") if letter == "I" else next(left)
        if letter != "D":
            out.append((role if letter == "K" else ("user", "assistant")[(len(out) + kept) % 2], text))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(code[1::2].count(f) for f in "bdt"), illegal, cost, audit), out


def made_up_conversations(seed: int, n: int = 120):
    # Made-up turns, many of them broken.
    r = random.Random(seed)
    texts = ["Hi.", "Why?", "cut off", "", " \n", None, "Yes! ", "ok.\n"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    return {c: [(r.choice([None, *range(7)]), r.choice(roles), r.choice(texts)) for _ in range(r.randrange(1, 6))] for c in range(n)}


@pytest.mark.parametrize("bits", [1, 11])
def test_repairs_equal_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "PIECE_BITS", bits)
    made = made_up_conversations(5)
    rows = spark.createDataFrame([(c, *t, "x") for c, turns in made.items() for t in turns], "conv_id long, turn long, role string, text string, audit string")
    reports, repaired = turn_repair.repair_conversations(rows)
    hashes = {r.conv_id: r.sha256 for r in turn_repair.conversation_hashes(repaired).collect()}
    got = {r[0]: tuple(r[1:]) for r in reports.collect()}
    texts: dict = {}
    for r in repaired.orderBy("conv_id", "at").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv, turns in made.items():
        want, out = plain_repair(turns)
        assert got[conv] == want
        assert texts.get(conv, []) == out
        assert hashes.get(conv) == (hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest() if out else None)


def test_long_conversation_is_cut_into_pieces():
    r = random.Random(1)
    code = "".join(r.choice("suua?a") + r.choice("...tbd") for _ in range(400))
    parts = [turn_repair.best_edits(code[i : i + 50]) for i in range(0, len(code), 50)]
    whole = turn_repair.best_edits(code)
    assert turn_repair._joined(parts) == whole
    assert whole[0, 3][1].count("I") + 400 == len(whole[0, 3][1])


def test_repair_of_nothing(spark):
    reports, repaired = turn_repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert reports.count() == 0 and turn_repair.conversation_hashes(repaired).count() == 0


def plain_collocations(docs, least, top, inside):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    dropped = {(p[0], *p[i : i + k]) for p, a in candidates.items() for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1) if 100 * a >= inside * f[(p[0], *p[i : i + k])]}
    out: dict = {}
    for p, a in candidates.items():
        if p not in dropped:
            score, k = min((2000000 * a // (f[p[: k + 1]] + f[(p[0], *p[k + 1 :])]), k) for k in range(1, len(p) - 1))
            out.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), f[p[: k + 1]], f[(p[0], *p[k + 1 :])]))
    return sorted((lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for lang, found in out.items() for i, (s, a, p, left, right) in enumerate(sorted(found)[:top]))


@pytest.mark.parametrize("table, side", [(1 << 18, 2048), (1 << 18, 2), (4, 2), (40, 4)])
def test_collocations_equal_plain_counts(spark, monkeypatch, table, side):
    monkeypatch.setattr(phrase_tiles, "TABLE", table)
    monkeypatch.setattr(phrase_tiles, "SIDE", side)
    monkeypatch.setattr(phrase_tiles, "_PER_TILE", 500)
    r = random.Random(3)
    words = ["The", "of", "Über", "na", "été", "dog", "#1", "run", "new york city hall", "x\x00y"]
    docs = [(r.choice(["en", "de", None]), "".join(r.choice(words) + r.choice("     \t.\n") for _ in range(r.randrange(60)))) for _ in range(150)]
    docs += [("en", None), ("en", ""), ("fr", " , "), *docs[:5]]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n long")
    got = sorted(tuple(x) for x in phrase_tiles.collocations(rows, 6, 25, 80).collect())
    assert got == plain_collocations(docs, 6, 25, 80)


def test_packed_counts_read_back():
    r = np.random.default_rng(5)
    left, right = r.integers(0, 1 << 60, 500), r.integers(0, 9, 500)
    counted = phrase_tiles.count_pairs(np.append(left, left[:200]), np.append(right, right[:200]))
    assert counted[2].sum() == 700 and counted[2].max() >= 2
    assert np.array_equal(phrase_tiles.unpack(len(counted[0]), phrase_tiles.pack(*counted)), np.stack(counted))
    twice = phrase_tiles.count_pairs(*(np.append(c, c) for c in counted))
    assert all(np.array_equal(a, b) for a, b in zip(twice, (*counted[:2], 2 * counted[2])))
    empty = np.zeros(0, np.int64)
    assert [len(c) for c in phrase_tiles.count_pairs(empty, empty, empty)] == [0, 0, 0]


def plain_components(texts, shingle, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    least = list(range(len(sets)))
    linked = [[j for j, b in enumerate(sets) if a and 100 * len(a & b) >= percent * len(a | b)] for a in sets]
    while True:
        new = [min([least[i], *(least[j] for j in near)]) for i, near in enumerate(linked)]
        if new == least:
            return {i: (len(s), least[i]) for i, s in enumerate(sets)}
        least = new


@pytest.mark.parametrize("shingle, percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_documents_equal_all_pairs(spark, shingle, percent):
    r = random.Random(percent)
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e f g h i j k", "a b c d e f g h i j k l"]
    for size in (8, 20, 60, 120):
        base = [f"w{r.randrange(400)}" for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(r.randrange(1 + size // 12)):
                copy[r.randrange(size)] = f"x{r.randrange(9)}"
            texts.append(" ".join(copy + ["end"] * r.randrange(2)))
    texts += [" ".join(f"w{r.randrange(400)}" for _ in range(50)) for _ in range(40)] + texts[:30]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in shingle_join.similar_documents(rows, shingle, percent).collect()}
    assert got == plain_components(texts, shingle, percent)


def test_similar_documents_without_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(None, text), (5, text + " more"), (4, text), (4, "other words here"), (None, None)], "doc_id long, text string")
    got = sorted((x.doc_id or 0, x.n_shingles, x.component_id) for x in shingle_join.similar_documents(rows).where("n_shingles > 0").collect())
    assert got == [(0, 36, 4), (4, 1, 4), (4, 36, 4), (5, 37, 4)]
    assert shingle_join.similar_documents(rows.limit(0)).count() == 0
