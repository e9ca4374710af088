"""Pair features: probabilities of a context add up to one, and runs read back exactly."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from feedwright.llm import word_pairs
from feedwright.llm.rolling import U64

CLASS = 40


def some_pairs(seed: int, n: int) -> np.ndarray:
    """Sorted keys of 30 contexts of one class, with some slots much more frequent than others."""
    r = np.random.default_rng(seed)
    context, slot = r.integers(0, 30, n), np.minimum(r.geometric(0.02, n), word_pairs.SLOTS - 1)
    return U64(CLASS << word_pairs.CLASS_AT) | context.astype(U64) << U64(word_pairs.SLOT_BITS) | slot.astype(U64)


@pytest.mark.parametrize("n", [1, 40, 5000])
def test_shares_of_a_context_add_up_to_one(n):
    keys, counts = np.unique(some_pairs(n, n), return_counts=True)
    shares = np.zeros((64, word_pairs.SLOTS))
    shares[CLASS, 1:] = np.random.default_rng(0).dirichlet(np.ones(word_pairs.SLOTS - 1))
    features, gains = word_pairs.fit_features(keys, counts, shares)
    slots = np.arange(1, word_pairs.SLOTS).astype(U64)
    for context in np.unique(keys >> U64(word_pairs.SLOT_BITS)):
        changed = shares[CLASS, 1:] * 10 ** word_pairs.look_up(context << U64(word_pairs.SLOT_BITS) | slots, features, gains)
        assert changed.sum() == pytest.approx(1)
    often = {int(k) for k, c in zip(keys, counts) if c > 1}
    assert often == {int(f) for f in features if int(f) % word_pairs.SLOTS}


def test_counts_add_up_over_runs():
    parts = [some_pairs(seed, 300) for seed in range(4)]
    keys, counts = word_pairs.add_counts(*map(list, zip(*(np.unique(p, return_counts=True) for p in parts))))
    assert dict(zip(keys.tolist(), counts.tolist())) == Counter(np.concatenate(parts).tolist())


@pytest.mark.parametrize("values,width", [([], 5), ([0], 3), ([1, 255, 256, (1 << 38) - 1], 5), ([1 << 62, 7], 8)])
def test_packed_values_read_back(values, width):
    assert word_pairs.unpack(word_pairs.pack(np.array(values, np.int64), width), width).tolist() == values


def test_pairs_do_not_cross_texts():
    classes = np.full(10, CLASS)
    together, _ = word_pairs.pair_keys(np.array([3, 4, 5, 3, 4]), np.array([0, 3]), classes, 32, 7)
    alone, _ = word_pairs.pair_keys(np.array([3, 4]), np.array([0]), classes, 32, 7)
    assert together[3:].tolist() == together[:2].tolist() == alone.tolist()


def test_gains_from_many_slices_equal_a_direct_look_up(spark, monkeypatch):
    monkeypatch.setattr(word_pairs, "RUN_TOKENS", 50)
    r = np.random.default_rng(3)
    texts = [(row << 33, [*np.minimum(r.geometric(0.2, size), 19).tolist(), 0]) for row, size in enumerate([0, 1, 400, *r.integers(0, 40, 60).tolist()])]
    classes, shares = np.where(np.arange(20) < 3, 5, CLASS + np.arange(20) % 2), np.full((64, word_pairs.SLOTS), 1 / (word_pairs.SLOTS - 1))
    shared = spark.sparkContext.broadcast(SimpleNamespace(classes_by_id=classes, shares=shares))
    coded = spark.createDataFrame(texts, "row long, ids array<int>").repartition(3)
    model = word_pairs.fit_pairs(coded, shared, 32, 5).cache()
    got = Counter()
    for found in word_pairs.pair_gains(coded, model, shared, 32, 5).collect():
        got[found.of] += found.gain
    learnt = model.orderBy("part").collect()
    assert len(learnt) > 1
    features = np.concatenate([word_pairs._read(m.part, m.features) for m in learnt])
    gains = np.concatenate([np.frombuffer(m.gains, np.float32) for m in learnt])
    for row, ids in texts:
        keys, _ = word_pairs.pair_keys(np.array(ids), np.array([0]), classes, 32, 5)
        assert got[row] == pytest.approx(word_pairs.look_up(keys, features, gains).sum(), abs=1e-6)
    assert any(abs(g) > 0.01 for g in got.values())
