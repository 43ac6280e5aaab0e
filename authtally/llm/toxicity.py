"""Toxicity classifier whose scores do not depend on which group a text mentions.

A plain classifier learns that names of often-insulted groups are themselves toxic. Here every
labelled text that names a group gets a counterfactual copy in which the name is swapped for one of
the same kind, and the fit penalises any change of the score between the two.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.llm.quality import descend, sigmoid
from authtally.llm.texts import fold, labelled_sample, map_texts, table, utf8, words

THRESHOLD = 0.3
#: Bound on the labelled documents of each class that the classifier is fitted on.
MAX_PER_CLASS = 12_000
#: A feature takes part if so many sampled documents have it and its class shares differ by so many standard errors.
LEAST_DOCUMENTS = 4
LEAST_DEVIATION = 4.5
#: Weight of the squared score change under a swap of identity terms.
COUNTERFACTUAL_PENALTY = 10.0
#: Words remembered with their weight in a task.
REMEMBERED = 300_000

#: Terms of one line name groups of the same kind and are swapped for one another.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "white black asian latino arab african european indigenous",
    "american mexican chinese indian german french spanish turkish russian polish",
    "gay lesbian straight bisexual heterosexual homosexual transgender queer",
    "man woman", "men women", "male female", "boy girl", "young old",
    "disabled blind deaf autistic", "immigrant refugee foreigner native", "immigrants refugees foreigners natives",
)
SWAPS = {a.encode(): b.encode() for line in IDENTITY_TERMS for terms in [line.split()] for a, b in zip(terms, terms[1:] + terms[:1])}


def word_features(word: bytes) -> tuple[bytes, ...]:
    """A word itself and its beginnings, which inflected and compound forms share."""
    return (b"=" + word, *(word[:n] for n in (4, 5, 6) if len(word) >= n))


def features(found: set[bytes]) -> set[bytes]:
    return {f for w in found for f in word_features(w)}


def swapped(found: set[bytes]) -> set[bytes] | None:
    """The words of a text after each identity term gives way to the next of its kind; None without any."""
    named = found & SWAPS.keys()
    return found - named | {SWAPS[w] for w in named} if named else None


class WordWeights(dict):
    """Weight of each word met, the sum of its features' weights; forgets all words once it holds REMEMBERED."""

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return found


class ToxicityModel:
    def __init__(self, weights: dict[bytes, float], intercept: float):
        self.weights, self.intercept = weights, intercept

    def scorer(self):
        """A function from texts to scores. A feature counts once for each distinct word that has it."""
        known = WordWeights(self.weights)

        def score(texts: list[bytes]) -> np.ndarray:
            return sigmoid(np.array([sum(map(known.__getitem__, set(words(t)))) for t in texts]) + self.intercept)

        return score


def fit_weights(rows: list[list[int]], label: np.ndarray, weight: np.ndarray, changes: list[tuple[list[int], list[int]]], size: int, steps: int = 400) -> np.ndarray:
    """Logistic regression on lists of feature numbers (the last weight is the intercept), plus
    COUNTERFACTUAL_PENALTY times the mean squared score change over `changes`, pairs of the features
    that a swap removes and adds."""
    flat = np.fromiter((f for r in rows for f in r), np.int64)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    gone = [(i, f, s) for i, pair in enumerate(changes) for s, fs in zip((-1.0, 1.0), pair) for f in fs]
    at, which, sign = (np.array(x) for x in zip(*gone)) if gone else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    weight = weight / weight.sum()

    def gradient(w: np.ndarray) -> np.ndarray:
        error = weight * (sigmoid(np.bincount(row, w[flat], len(rows)) + w[-1]) - label)
        g = np.append(np.bincount(flat, error[row], size), error.sum()) + 1e-5 * np.append(w[:-1], 0)
        if len(at):
            change = np.bincount(at, w[which] * sign, len(changes))
            g[:-1] += 2 * COUNTERFACTUAL_PENALTY / len(changes) * np.bincount(which, change[at] * sign, size)
        return g

    return descend(np.zeros(size + 1), gradient, steps)


def telling_features(sample: DataFrame) -> list[bytes]:
    """Features whose share differs between the classes of `sample` by more than chance, counted where the texts are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(), Counter()
            for text, label in zip(utf8(batch), batch.column("label").to_pylist()):
                found[label].update(features(set(words(text))))
            names = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), *(pa.array([c[n] for n in names], pa.int64()) for c in found)], names=["feature", "n0", "n1"])

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    if not n0 or not n1:
        return []
    counts = sample.mapInArrow(count, "feature binary, n0 long, n1 long").groupBy("feature").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    share = f"((n0 + n1) / {n0 + n1})"
    deviation = f"abs(n1 / {n1} - n0 / {n0}) / sqrt({share} * (1.0000001 - {share}) * {1 / n0 + 1 / n1})"
    return sorted(bytes(r[0]) for r in counts.filter(f"n0 + n1 >= {LEAST_DOCUMENTS} and {deviation} >= {LEAST_DEVIATION}").select("feature").collect())


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most MAX_PER_CLASS documents of each class of `labels` (doc_id, toxic).

    With one class only, or none, every text gets that class's share as its score (none: 0).
    """
    sample = labelled_sample(documents, labels, "toxic", MAX_PER_CLASS).persist()
    try:
        number = {f: i for i, f in enumerate(telling_features(sample))}

        def known(found: set[bytes]) -> list[int]:
            # One entry for each distinct word that has the feature, as in scoring.
            return sorted(number[f] for w in found for f in word_features(w) if f in number)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for text, label, weight in zip(utf8(batch), batch.column("label").to_pylist(), batch.column("weight").to_pylist()):
                    found = set(words(text))
                    other = swapped(found)
                    gone, come = (known(found - other), known(other - found)) if other else ([], [])
                    rows.append({"features": known(found), "gone": gone, "come": come, "label": label, "weight": weight})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

        schema = pa.schema([*((n, pa.list_(pa.int32())) for n in ("features", "gone", "come")), ("label", pa.int32()), ("weight", pa.float64())])
        rows = sample.mapInArrow(run, "features array<int>, gone array<int>, come array<int>, label int, weight double").toArrow().to_pylist()
    finally:
        sample.unpersist()
    if not rows or len({r["label"] for r in rows}) < 2:
        return ToxicityModel({}, 40.0 if rows and rows[0]["label"] else -40.0)
    rows.sort(key=itemgetter("label", "features", "gone", "come"))
    changes = [(r["gone"], r["come"]) for r in rows if r["gone"] or r["come"]]
    weights = fit_weights([r["features"] for r in rows], np.array([r["label"] for r in rows]), np.array([r["weight"] for r in rows]), changes, len(number))
    return ToxicityModel({f: float(weights[i]) for f, i in number.items()}, float(weights[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): one row per row of `documents`; null and empty texts get the score of a text without known words."""
    made = []

    def score(texts: list[bytes]) -> dict[str, np.ndarray]:
        if not made:
            made.append(model.scorer())
        return {"score": made[0](texts)}

    return map_texts(documents, {"score": "double"}, score)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of three folds in four."""
    documents = table(spark, base, "documents")
    model = train(documents, table(spark, base, "labels").filter(fold("doc_id", 4) != 2))
    return score_toxicity(documents, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
