"""Choosing documents that resemble a target text collection.

Every word falls into one of a fixed number of buckets. A bucket's gain tells how much more often the
target has its words than all documents do. A document's weight is the mean gain of its words, and
documents are drawn without replacement, likelier the higher their weight.

The weights are exact integer sums made from bits: the counts of a document's buckets are cut into
planes, one bit of every bucket each, and so are the gains. Where a count plane and a gain plane
overlap, the number of common bits times their two powers of two is their share of the sum.
"""

from __future__ import annotations

import math
from binascii import crc32
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.llm.storage import written
from authtally.llm.texts import in_parts, table, utf8, words

BUCKETS = 10_000
#: Documents of fewer words are never drawn.
LEAST_WORDS = 20
#: Documents drawn of every 100 that are long enough.
PERCENT = 10
SEED = 2024
#: Words whose bucket a task remembers.
REMEMBERED = 500_000
#: Documents whose bucket counts are held at once.
AT_ONCE = 50


class WordBuckets(dict):
    """The bucket of each word met; forgets all words once it holds REMEMBERED."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = bucket = crc32(word) % self.buckets
        return bucket

    def of(self, text: bytes) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words(text)), np.int64)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all `texts` fall into each bucket. Tasks add up their own texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = WordBuckets(buckets), np.zeros(buckets, np.int64)
        for part in in_parts(batches):
            for text in utf8(part):
                counts += np.bincount(known.of(text), minlength=buckets)
        (met,) = counts.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], names=["bucket", "words"])

    sums = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket long, words long").groupBy("bucket").agg(F.sum("words").alias("words"))
    counts = np.zeros(buckets, np.int64)
    for row in sums.collect():  # one row for each bucket at most
        counts[row["bucket"]] = row["words"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over its share in the source, both smoothed by one word a bucket."""
    all_source, all_target = (float(c.sum() + len(c)) for c in (source, target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Planes of rows of numbers of at least 0: element [i, r] holds bit i of every number in row r, 64 to a word."""
    rows, size = numbers.shape
    padded = np.zeros((rows, -(-size // 64) * 64), numbers.dtype)
    padded[:, :size] = numbers
    planes = [np.packbits(padded >> i & 1 != 0, axis=1).view(np.uint64) for i in range(max(1, int(numbers.max(initial=0)).bit_length()))]
    return np.stack(planes)


class Gains:
    """The gains as bit planes of their amounts, those above and those below zero apart."""

    def __init__(self, gains: np.ndarray):
        self.planes = bit_planes(np.stack([np.maximum(gains, 0), np.maximum(-gains, 0)]))

    def total(self, counts: np.ndarray) -> list[int]:
        """The sum of gains times counts for each row of bucket counts."""
        sums = [0] * len(counts)
        for i, plane in enumerate(bit_planes(counts)):
            for j, (above, below) in enumerate(self.planes):
                common = np.bitwise_count(plane & above).sum(axis=1, dtype=np.int64) - np.bitwise_count(plane & below).sum(axis=1, dtype=np.int64)
                sums = [s + (c << i + j) for s, c in zip(sums, common.tolist())]
        return sums


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_features, weight): the words of each document and the floored mean of their gains, 0 without words."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    buckets = len(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, planes = WordBuckets(buckets), Gains(gains)
        for part in in_parts(batches, texts=AT_ONCE):
            found = [known.of(text) for text in utf8(part)]
            counts = np.stack([np.bincount(f, minlength=buckets) for f in found]) if found else np.zeros((0, buckets), np.int64)
            weights = [total // max(1, len(f)) for total, f in zip(planes.total(counts), found)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(f) for f in found], pa.int64()), pa.array(weights, pa.int64())], names=["doc_id", "n_features", "weight"])

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, n_features long, weight long")


def draw(weighed: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """`weighed` with `score` and `rank`: 1 for the first document drawn, null for those not drawn.

    A score is the weight plus random noise that depends on `seed` and doc_id, such that the highest
    scores are a draw without replacement in proportion to exp(weight / 1000). Equal scores rank by
    doc_id. Ranks need no sort of all rows: scores are whole numbers, so the number of documents at
    each score tells where its documents begin, and only documents of one score are put in order.
    """
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((h + F.lit(0.5).cast("double")) / F.lit(4294967296.0))))
    scored = written(weighed.withColumn("score", F.col("weight") + noise))
    able = F.col("n_features") >= least_words
    # Gains and noise both lie within 100,000 of zero whatever the corpus holds, so this table is small.
    sizes = scored.filter(able).groupBy("score").count()
    before = written(sizes.selectExpr("score", "sum(count) over (order by score desc) - count as before", "sum(count) over () as documents"))
    before = before.withColumn("drawn", F.expr(f"documents * {percent} div 100")).filter("before < drawn").select(F.col("score").alias("level"), "before", "drawn")
    placed = scored.join(F.broadcast(before), able & (F.col("score") == F.col("level")), "left")
    candidates = placed.filter("level is not null").selectExpr(*scored.columns, "before + row_number() over (partition by level order by doc_id) as rank", "drawn")
    ranked = candidates.selectExpr(*scored.columns, "if(rank <= drawn, rank, null) as rank")
    return ranked.unionByName(placed.filter("level is null").selectExpr(*scored.columns, "cast(null as long) as rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_features, weight, score, rank): every row of `documents`, ranked where it is drawn.

    Null and empty texts have no words and weight 0. Repeated rows are drawn one by one, and equal
    rows get following ranks in any order. Without `target` texts, rare words count for more.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    return draw(weigh(documents, gains), percent, least_words, seed)


def documents_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The tenth of all documents whose words are most like those of `benchmark`, drawn by weight."""
    return resample(table(spark, base, "documents"), table(spark, base, "benchmark"))
