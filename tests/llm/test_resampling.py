"""Weights and draws against sums over single words and a sort of all documents."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from authtally.llm import resampling


def bucket_list(text):
    return [zlib.crc32(w) % 10_000 for w in re.findall(rb"[a-z0-9\x80-\xff]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))]


def plain_version(rows, target):
    """{doc_id: (n_features, weight, score, rank)}, word by word."""
    s, t = (Counter(b for text in texts for b in bucket_list(text)) for texts in ([t for _, t in rows], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1.0) * (s.total() + 1e4) / ((s[b] + 1.0) * (t.total() + 1e4))))
    out = {}
    for i, text in rows:
        found = bucket_list(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-r[2], i) for i, r in out.items() if r[0] >= 20)
    for rank, (_, i) in enumerate(able[: 10 * len(able) // 100], 1):
        out[i][3] = rank
    return {i: tuple(r) for i, r in out.items()}


def test_weights_and_ranks_equal_the_plain_version(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ähre", "中文", "Tree"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(80)))) for i in range(600)]
    rows += [(700, None), (701, ""), (702, "?! --"), (703, "again " * 70_000), (704, "again " * 70_000), (705, "x" * 100_000)]
    target = [" ".join(rng.choices(vocabulary[:40], k=60)) for _ in range(20)] + [None]
    documents = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, score int")
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    made = resampling.resample(documents, benchmark).collect()
    assert {r[0]: tuple(r)[1:] for r in made} == plain_version(rows, target)
    assert sum(r["rank"] is not None for r in made) > 40


def test_equal_scores_rank_by_id(spark):
    weighed = spark.range(1, 2001).selectExpr("id as doc_id", "20L as n_features", "0L as weight")
    rows = resampling.draw(weighed, percent=50).filter("rank is not null").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 1001))
    order = [(-r["score"], r["doc_id"]) for r in rows]
    assert order == sorted(order) and len({s for s, _ in order}) < 1000


def test_repeated_rows_are_drawn_one_by_one(spark):
    documents = spark.createDataFrame([(1, "good " * 30)] * 40 + [(None, "good " * 30)] * 10, "doc_id long, text string")
    made = resampling.resample(documents, documents).collect()
    assert len(made) == 50 and sorted(r["rank"] for r in made if r["rank"]) == [1, 2, 3, 4, 5]


def test_no_documents_and_no_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    assert [tuple(r)[:3] for r in resampling.resample(some, none).collect()] == [(1, 30, math.floor(1000 * math.log(10_030 / 310_000)))]


def test_sums_of_large_counts_are_exact():
    rng = np.random.default_rng(2)
    gains, counts = rng.integers(-30_000, 30_000, 10_000), rng.integers(0, 10**6, (3, 10_000))
    assert resampling.Gains(gains).total(counts) == (counts @ gains).tolist()
