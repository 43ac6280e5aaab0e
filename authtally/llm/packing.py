"""Packing documents into training sequences of fixed length with as little padding as possible.

Only the number of pieces of each length decides how well they pack, and there are at most as many
lengths as a sequence has tokens. The plan is therefore made from that histogram: it says for the
n-th piece of a length which sequence and offset it gets, and tasks look their pieces up in it.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from authtally.llm.storage import written
from authtally.llm.texts import table

CAPACITY = 2048
END_OF_DOCUMENT = 0
RANKS_FILE, TOKENIZER_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


class Vocabulary(NamedTuple):
    """The contents of two files with the same byte-level BPE: ranks for tiktoken, JSON for tokenizers."""

    ranks: bytes
    tokenizer: bytes


@lru_cache(maxsize=1)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file: base64 token and rank on each line.

    An encoding takes tens of megabytes, so a worker makes one and keeps it for its later tasks.
    """
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def load_tokenizer(content: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(content)


def token_ids(text: str, vocabulary: Vocabulary) -> np.ndarray:
    """The ids of a text. tiktoken is the faster library, but gives up on about a million white-space characters in a row."""
    try:
        return load_encoding(vocabulary.ranks).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(load_tokenizer(vocabulary.tokenizer).encode(text, add_special_tokens=False).ids, np.uint32)


def cut(tokens: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full ones, and what is left over first."""
    first = tokens % capacity
    return [(0, first)] * (first > 0) + [(at, capacity) for at in range(first, tokens, capacity)]


def token_pieces(documents: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, block, nth): the tokenised pieces of every text.

    `nth` numbers the pieces of equal length within `block`, the task that cut them.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, block = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            rows, made = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(token_ids(text or "", vocabulary), END_OF_DOCUMENT).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    rows.append(row)
                    made.append((piece, start, length, zlib.crc32(ids[start : start + length]), block, seen[length]))
                    seen[length] += 1
            columns = zip(*made) if made else [[]] * 6
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "block", "nth"],
            )

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, block int, nth long")


class Plan:
    """Where pieces go, from the number of pieces of each length.

    `slots` holds (length, first, per, sequence, offset): of the pieces of that length, those from
    the `first` on fill the sequences from `sequence` on, `per` in each, the first at `offset`.
    """

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.capacity, self.sequences, self.slots = capacity, 0, []
        self.placed: dict[int, int] = defaultdict(int)
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, number of sequences)
        self.gaps: list[int] = []
        left = {length: n for length, n in counts.items() if n}
        self.match_large(left)
        for length in sorted(left, reverse=True):
            self.fit_small(length, left[length])

    def put(self, length: int, per: int, sequence: int, offset: int, pieces: int) -> None:
        self.slots.append((length, self.placed[length], per, sequence, offset))
        self.placed[length] += pieces

    def leave(self, gap: int, sequence: int, many: int) -> None:
        if gap and many:
            if not self.open[gap]:
                insort(self.gaps, gap)
            self.open[gap].append((sequence, many))

    def match_large(self, left: dict[int, int]) -> None:
        """Pieces above a third of the capacity: at most two share a sequence. The longest takes the longest that fits beside it."""
        large = sorted(length for length in left if 3 * length > self.capacity)
        while large:
            length = large[-1]
            n = left[length]
            at = bisect_left(large, self.capacity - length + 1) - 1
            partner = large[at] if at >= 0 else 0
            if partner == length:
                many, used = max(1, n // 2), min(n, 2)
                self.put(length, used, self.sequences, 0, many * used)
                left[length] -= many * used
                filled = length * used
            else:
                many = min(n, left[partner]) if partner else n
                self.put(length, 1, self.sequences, 0, many)
                left[length] -= many
                if partner:
                    self.put(partner, 1, self.sequences, length, many)
                    left[partner] -= many
                filled = length + partner
            self.leave(self.capacity - filled, self.sequences, many)
            self.sequences += many
            for done in {length, partner} - {0}:
                if not left[done]:
                    large.remove(done)
                    del left[done]

    def fit_small(self, length: int, n: int) -> None:
        """Each piece goes where it leaves the smallest gap; where none is wide enough, a new sequence begins."""
        while n:
            at = bisect_left(self.gaps, length)
            if at < len(self.gaps):
                gap = self.gaps[at]
                sequence, many = self.open[gap].pop()
                if not self.open[gap]:
                    self.gaps.pop(at)
            else:
                gap, sequence, many = self.capacity, self.sequences, -(-n // (self.capacity // length))
                self.sequences += many
            per = gap // length
            full = min(many, n // per)
            rest = n - full * per if full < many else 0
            if full:
                self.put(length, per, sequence, self.capacity - gap, full * per)
                self.leave(gap - per * length, sequence, full)
            if rest:
                self.put(length, rest, sequence + full, self.capacity - gap, rest)
                self.leave(gap - rest * length, sequence + full, 1)
            self.leave(gap, sequence + full + (rest > 0), many - full - (rest > 0))
            n -= full * per + rest


def place(length: np.ndarray, rank: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the `rank`-th piece of each length; `slots` in order of length and first."""
    at = np.searchsorted((slots[:, 0] << 48) + slots[:, 1], (length << 48) + rank, side="right") - 1
    _, first, per, sequence, offset = slots[at].T
    return sequence + (rank - first) // per, offset + (rank - first) % per * length


def pack(documents: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is a piece of one token, the end of the document. Repeated rows are packed
    as often as they occur. Pieces are kept in a table in shared storage, so each is tokenised once.
    """
    pieces = written(token_pieces(documents, vocabulary, capacity))
    sizes = pieces.groupBy("block", "length").agg(F.count("*").alias("n"))
    plan = Plan({r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    slots = np.array(sorted(plan.slots), np.int64).reshape(-1, 5)
    # How many pieces of a length earlier tasks cut: one row for each task and length.
    before = sizes.selectExpr("block", "length", "sum(n) over (partition by length order by block) - n as before")
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = place(batch.column("length").to_numpy(), batch.column("rank").to_numpy(), slots)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = pieces.join(before, ["block", "length"]).selectExpr("doc_id", "piece", "start", "length", "ids_crc32", "nth + before as rank")
    return ranked.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def read_ranks(folder: str | None = None) -> Vocabulary:
    """The vocabulary files in `folder`, by default the one that TOKENIZER_DIR names. Tasks get their contents, not their paths."""
    contents = []
    for name in (RANKS_FILE, TOKENIZER_FILE):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            contents.append(f.read())
    return Vocabulary(*contents)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents, packed into sequences of CAPACITY tokens."""
    return pack(table(spark, base, "documents"), read_ranks())
