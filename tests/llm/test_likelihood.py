"""Likelihood of texts: plain recounts of the single-word columns, repeated passages, and learning within a text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from authtally.llm import likelihood

COLUMNS = "doc_id long, text string, training boolean"


@pytest.fixture(scope="module")
def texts():
    # Random sentences over a made-up vocabulary with a few frequent and many rare words.
    rng = random.Random(4)
    known = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    return [" ".join(known[min(2999, int(rng.paretovariate(0.6)) - 1)] for _ in range(120)) for _ in range(400)]


def test_single_word_columns_equal_a_recount(spark):
    rows = [
        (1, "The cat\tsat the", True), (2, None, True), (3, "", False), (4, "a new Ünit cat", False), (5, "cat cat " * 300, True),
        (5, "cat cat " * 300, True), (6, "\x1f\x85  odd", True), (None, "the end", None), (7, " \n ", True), (8, "z" * 200_000, False),
    ]
    split = {i: [*re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t, _ in rows}
    counts = Counter(w for i, _, training in rows if training for w in split[i])
    total, distinct = counts.total(), len(counts)
    got = likelihood.score_texts(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(r["doc_id"] or 0 for r in got) == sorted(i or 0 for i, _, _ in rows)
    for r in got:
        own = split[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own))
        assert math.isfinite(r["score"]) and r["score"] < 0
    # A run of one letter is learned while it is read.
    assert next(r for r in got if r["doc_id"] == 8)["bits_per_byte"] < 0.1
    assert likelihood.score_texts(spark.createDataFrame([], COLUMNS)).count() == 0


def test_texts_that_occur_twice_stand_out(spark, texts):
    # Every 20th text has a copy; some of the pairs are split between training and new texts.
    rows = [(i, t, i % 5 != 1) for i, t in enumerate(texts)] + [(1000 + i, texts[i], i % 40 == 0) for i in range(0, 400, 20)]
    out = likelihood.score_texts(spark.createDataFrame(rows, COLUMNS)).toPandas().set_index("doc_id")
    copied = (out.index % 40 == 0) | ((out.index >= 1000) & ~out.training)
    assert copied.sum() == 30 and out[copied].bits_per_byte.max() < 0.6 * out[(out.index < 1000) & (out.index % 20 != 0)].bits_per_byte.min()


def test_equal_passages_are_cut_alike():
    rng = np.random.default_rng(2)
    shared = rng.integers(0, 2**63, 200).astype(np.uint64)
    found = []
    for before in (3, 50):
        words = np.concatenate([rng.integers(0, 2**63, before).astype(np.uint64), shared])
        first, hashed = likelihood.passages(words, np.arange(len(words)) == 0)
        found.append(set(hashed.tolist()))
        assert first[0] == 0 and (np.diff(first) > 0).all()
    assert len(found[0] & found[1]) >= min(map(len, found)) - 6 and len(found[0] & found[1]) > 3


def test_every_bit_teaches_the_mixing_weights():
    rng = np.random.default_rng(3)
    slots = [rng.integers(0, 1 << likelihood.SLOT_BITS, 1001).astype(np.uint32) for _ in range(likelihood.CONTEXTS)]
    counts, lessons = np.zeros((likelihood.CONTEXTS, 1 << likelihood.SLOT_BITS, 2), np.uint32), likelihood.Lessons()
    lessons.learn(counts, slots, np.ones(1001, np.int8))
    assert lessons.used.sum() == 1001
    assert all(counts[k, :, 1].sum() == 1001 and not counts[k, :, 0].any() for k in range(likelihood.CONTEXTS))
    assert (likelihood.from_planes(likelihood.planes(counts[0].reshape(-1))) == counts[0].reshape(-1)).all()


def test_bits_get_the_odds_that_all_contexts_add_up_to():
    rng = np.random.default_rng(5)
    counts = rng.integers(0, 300, (likelihood.CONTEXTS, 1 << likelihood.SLOT_BITS, 2)).astype(np.float32)
    lessons = np.vstack([rng.random((likelihood.CONTEXTS, likelihood.GATES)), np.ones(likelihood.GATES)])
    slots = [rng.integers(0, 1 << likelihood.SLOT_BITS, 9000).astype(np.uint32) for _ in range(likelihood.CONTEXTS)]
    bits = rng.integers(0, 2, 9000).astype(np.int8)
    expected = []
    for *at, bit in zip(*slots, bits):
        seen = [counts[k, s] for k, s in enumerate(at)]
        depth = [min(7, math.floor(math.log2(n.sum() + 1))) for n in seen]
        odds = sum(lessons[k, 8 * depth[1] + depth[2]] * math.log((n[1] + 0.2) / (n[0] + 0.2)) for k, n in enumerate(seen))
        expected.append(-math.log1p(math.exp(-odds if bit else odds)))
    assert likelihood.Mixer(counts, lessons).log_likelihood(slots, bits) == pytest.approx(expected, rel=1e-4, abs=1e-5)
