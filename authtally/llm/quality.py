"""Text quality from positive and unlabelled documents.

Good documents are easy to list, bad ones are not. The classifier therefore learns from trusted
positives and from unlabelled text, with the non-negative unbiased risk of positive-unlabelled
learning and an estimate of the share of good documents in the unlabelled text.

Shares and counts don't tell whether words are in a sensible order. Shuffled copies of the trusted
texts show what disorder looks like, and a text that is as disordered is never good.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.llm.texts import fold, labelled_sample, map_texts, table, utf8

THRESHOLD = 0.3
#: Bounds on the rows that the classifier is fitted on.
MAX_POSITIVES = 15_000
MAX_UNLABELLED = 25_000
BINS = 16
#: Differences of up to so many standard errors are put down to chance.
CHANCE = 3.5
#: The least share of good texts that may pass for all of them.
NEARLY_ALL = 0.95

#: Byte groups whose shares of a text are features.
BYTE_GROUPS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:'\"-", b"!?", b"|<>[]{}()", b"#$%&*@^~_=+/\\")
FEATURES = len(BYTE_GROUPS) + 6
BLOCK = 1 << 20
#: Trusted texts that may be taken for shuffled ones, and the share of shuffled ones that must be told apart for this to count.
MISTAKEN, TOLD_APART = 0.002, 0.5
SPACE = re.compile(rb"([ \t\n\v\f\r]+)")
#: Small letters, sentence ends and white space, each as one sign; anything else as another.
SENTENCE_SIGNS = bytes(97 if 97 <= b <= 122 else 46 if b in b".!?" else 32 if b in b" \t\n\v\f\r" else 65 for b in range(256))


def disorder(texts: list[bytes]) -> np.ndarray:
    """How often sentences begin with a small letter, from 0 to 1; texts of one sentence are close to 0."""
    signs = [t.translate(SENTENCE_SIGNS) for t in texts]
    return np.array([s.count(b". a") / (s.count(b". ") + 1) for s in signs])


def shuffled(text: bytes) -> bytes:
    """The words of a text in random order, the same one each time, with its white space in place."""
    parts = SPACE.split(text)
    words = parts[::2]
    random.Random(len(text)).shuffle(words)
    parts[::2] = words
    return b"".join(parts)


def text_features(texts: list[bytes]) -> np.ndarray:
    """Shares of byte groups, repetition and word shape of whole texts; an empty text has zeros."""
    out = np.zeros((len(texts), FEATURES))
    groups = np.zeros((256, len(BYTE_GROUPS)))
    for i, group in enumerate(BYTE_GROUPS):
        groups[list(group), i] = 1
    for row, text in zip(out, texts):
        words = text.split()
        if not words:
            continue
        counts = sum(np.bincount(np.frombuffer(text, np.uint8, min(BLOCK, len(text) - at), at), minlength=256) for at in range(0, len(text), BLOCK))
        lines = text.split(b"\n")
        row[: len(BYTE_GROUPS)] = counts @ groups / len(text)
        row[len(BYTE_GROUPS) :] = (
            len(set(words)) / len(words) ** 0.9,
            sum(map(eq, words, words[1:])) / len(words),
            len(text) / len(words),
            np.log(len(words)),
            1 - len(set(lines)) / len(lines),
            max(map(len, words)) ** 0.5,
        )
    return out


@dataclass
class QualityModel:
    """An additive model: each feature adds the weight of the bin its value falls into.

    Texts of more than `most_disorder` score below THRESHOLD, and the less the more disordered they are.
    """

    edges: np.ndarray
    weights: np.ndarray
    intercept: float
    prior: float
    most_disorder: float = 1.0

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, f, side="right") + i * BINS for i, (e, f) in enumerate(zip(self.edges, features.T))], axis=1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        scores = sigmoid(self.weights[self.bins(text_features(texts))].sum(axis=1) + self.intercept)
        found = disorder(texts)
        return np.where(found > self.most_disorder, np.minimum(scores, THRESHOLD * (1 - found)), scores)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def descend(weights: np.ndarray, gradient, steps: int, rate: float = 0.05) -> np.ndarray:
    """Adam with a fixed number of full-batch steps."""
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        g = gradient(weights)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, size: int, prior: float, steps: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the intercept) that minimise the non-negative unbiased risk

        prior * E_p[l(+)] + max(0, E_u[l(-)] - prior * E_p[l(-)])

    with the logistic loss l. Where the estimate of the negative part falls below zero, which only
    overfitting can do, the step goes back up that part instead.
    """

    def gradient(w: np.ndarray) -> np.ndarray:
        p, u = sigmoid(w[positive].sum(axis=1) + w[-1]), sigmoid(w[unlabelled].sum(axis=1) + w[-1])
        negative_risk = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
        spread = lambda rows, by: np.append(np.bincount(rows.ravel(), np.repeat(by, rows.shape[1]), size), by.sum())
        up = spread(positive, prior * (p - 1) / len(p))
        down = spread(unlabelled, u / len(u)) - spread(positive, prior * p / len(p))
        return (up + down if negative_risk >= 0 else -down) + decay * w

    return descend(np.zeros(size + 1), gradient, steps)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled, from scores of both (higher: more like a positive).

    Above any threshold, unlabelled text holds at least its positives. The smallest ratio of the two
    tail shares, with a margin for chance, thus bounds the share from above. A share close to 1 is
    taken as 1 where at no threshold more unlabelled texts than positives lie below it, but for chance.
    A lower one never is: with few texts, much junk can look like chance.
    """
    grid = np.quantile(positive, np.linspace(0.05, 0.95, 91))
    p = 1 - np.searchsorted(np.sort(positive), grid) / len(positive)
    u = 1 - np.searchsorted(np.sort(unlabelled), grid) / len(unlabelled)
    margin = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(positive)) + 1 / np.sqrt(len(unlabelled)))
    best = np.argmin((u + margin) / np.maximum(p, 1e-9))
    share = float(np.clip(u[best] / max(p[best], 1e-9), 0.02, 1))
    low = np.unique(np.quantile(positive, np.concatenate([[0, 0.002, 0.005, 0.01, 0.02], np.linspace(0.05, 0.95, 91)])))
    below_p, below_u = (np.searchsorted(np.sort(x), low) for x in (positive, unlabelled))
    pooled = (below_p + below_u + 1) / (len(positive) + len(unlabelled) + 2)
    error = np.sqrt(pooled * (1 - pooled) * (1 / len(positive) + 1 / len(unlabelled)))
    by_chance = (below_u / len(unlabelled) - below_p / len(positive) <= CHANCE * error).all()
    return 1.0 if share >= NEARLY_ALL and by_chance else share


def fit(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit on features of trusted positives and of unlabelled texts.

    Without any positive nothing can be told apart: every text then scores 1 (nothing is rejected).
    """
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros((FEATURES, BINS - 1)), np.zeros(FEATURES * BINS), 40.0, 1.0)
    # Bins hold equal shares of unlabelled and positive text, with finer ones at both ends, where junk lies.
    tails = np.concatenate([[0.005, 0.01, 0.02, 0.05], np.linspace(0.1, 0.9, BINS - 9), [0.95, 0.98, 0.99, 0.995]])
    model = QualityModel(np.quantile(unlabelled, tails, axis=0).T, np.zeros(FEATURES * BINS), 0.0, 0.5)
    p, u = model.bins(positive), model.bins(unlabelled)
    first = fit_non_negative(p[::2], u[::2], FEATURES * BINS, 0.5, steps=150)
    model.prior = estimate_prior(first[p[1::2]].sum(axis=1), first[u[1::2]].sum(axis=1)) if min(len(p), len(u)) > 1 else 0.5
    weights = fit_non_negative(p, u, FEATURES * BINS, model.prior)
    # Of the unlabelled texts, the estimated share of good ones shall lie above the threshold.
    # Many can have one score, so the cut lies between two.
    scores = np.unique(weights[u].sum(axis=1))
    at = np.searchsorted(scores, np.quantile(weights[u].sum(axis=1), 1 - model.prior, method="lower"))
    # Where all are good, no text at all may fall below it, so it is the least sum that any bins can have.
    cut = scores[at : at + 2].mean() if model.prior < 1 else weights[:-1].reshape(FEATURES, BINS).min(axis=1).sum() - 1e-6
    model.weights, model.intercept = weights[:-1], float(np.log(THRESHOLD / (1 - THRESHOLD)) - cut)
    return model


def disorder_limit(trusted: np.ndarray, mixed: np.ndarray) -> float:
    """Half-way between what hardly any trusted text exceeds and most shuffled ones do; 1 (no limit) where these overlap."""
    if not len(trusted):
        return 1.0
    low, high = np.quantile(trusted, 1 - MISTAKEN, method="higher"), np.quantile(mixed, 1 - TOLD_APART)
    return float(low + high) / 2 if low < high else 1.0


def numbers_of(rows: DataFrame, make: Callable[[list[bytes]], np.ndarray], size: int) -> np.ndarray:
    """The `size` numbers that `make` gives each text of a bounded sample, computed by the tasks that read them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(make(utf8(batch))), pa.list_(pa.float64()))], names=["f"])

    found = rows.select("text").mapInArrow(run, "f array<double>").toArrow()["f"].combine_chunks()
    return np.asarray(found.flatten()).reshape(-1, size)


def features_of(rows: DataFrame) -> np.ndarray:
    """Features of a bounded sample of texts."""
    made = numbers_of(rows, text_features, FEATURES)
    # An order that does not depend on that of tasks, and in which every other row is a fair half.
    return made[np.lexsort(made.T)][np.random.default_rng(0).permutation(len(made))]


def train(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most MAX_POSITIVES documents labelled good and MAX_UNLABELLED documents of any kind.

    `documents` (doc_id, text) gives the texts, `labels` (doc_id, quality) the trusted positives.
    """
    positive = labelled_sample(documents, labels.filter("quality = 1"), "quality", MAX_POSITIVES)
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_UNLABELLED).distinct()
    unlabelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    model = fit(features_of(positive), features_of(unlabelled))
    if model.prior < 1:  # otherwise all texts are good
        model.most_disorder = disorder_limit(*numbers_of(positive, lambda texts: np.stack([disorder(texts), disorder(list(map(shuffled, texts)))], axis=1), 2).T)
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): one row per row of `documents`; null and empty texts score as texts without words."""
    return map_texts(documents, {"score": "double"}, lambda texts: {"score": model.score(texts)})


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `documents` whose text scores at least `threshold`, unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(utf8(batch)) >= threshold))

    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four folds in five."""
    documents = table(spark, base, "documents")
    model = train(documents, table(spark, base, "labels").filter(fold("doc_id", 5) != 0))
    return score_quality(documents, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
