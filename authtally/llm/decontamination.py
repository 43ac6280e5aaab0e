"""Benchmark passages in training text, found with an FM-index of each shard.

A shard is a batch of documents. Its words, as numbers, are indexed once; every benchmark phrase is
then searched backwards in it, all phrases at a time, and the places found are merged into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from authtally.llm.storage import discard, written
from authtally.llm.texts import in_parts, table, utf8, words

WINDOW = 13
#: A document with this share of its words in benchmark phrases is contaminated.
CONTAMINATED_SHARE = 1 / 20
#: Benchmark words searched for in one pass over the shards; a larger benchmark takes more passes.
PHRASE_WORDS = 2_000_000
#: Bytes of text in a shard.
SHARD = 16_000_000
#: Every so many words, the index keeps the position of a suffix.
SAMPLING = 8
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class Phrases:
    """The distinct windows of benchmark items as rows of word numbers, and the items each one occurs in."""

    def __init__(self, items: list[tuple[str, list[bytes]]]):
        number: dict[bytes, int] = {}
        found: dict[tuple[int, ...], dict[str, None]] = {}
        for name, item in items:
            ids = [number.setdefault(w, len(number) + 1) for w in item]
            for at in range(max(1, len(ids) - WINDOW + 1)):
                found.setdefault(tuple(ids[at : at + WINDOW]), {})[name] = None
        self.number = number
        self.length = np.array([len(w) for w in found], np.int64)
        self.rows = np.zeros((len(found), WINDOW), np.int64)
        for row, window in zip(self.rows, found):
            row[: len(window)] = window
        self.items = [list(names) for names in found.values()]


class WordIndex:
    """FM-index of a sequence of word numbers above 0, in which each 0 ends a run.

    The transformed text is kept as a wavelet matrix, one bit of all symbols per level, so the rank
    of a symbol takes one look-up per level.
    """

    def __init__(self, text: np.ndarray):
        n, ends = len(text), text == 0
        # Each end sorts before all words and differs from the others, so no comparison runs past it.
        rank = np.where(ends, np.cumsum(ends) - 1, text + np.count_nonzero(ends))
        order, step = np.argsort(rank, kind="stable"), 0
        while True:
            key = rank * (rank.max() + 2) if step else rank
            if step:
                key[: max(0, n - step)] += rank[step:] + 1
                order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            if n < 2 or rank[order[-1]] == n - 1:
                break
            step = max(1, 2 * step)
        before = np.roll(text, 1)[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=int(text.max()) + 2))])
        # The positions of a sample of suffixes, and of all that begin a run: no walk leaves its run.
        self.sampled = (order % SAMPLING == 0) | (before == 0)
        self.positions = order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.before, self.levels = before, []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = np.concatenate([[0], np.cumsum(before >> bit & 1)])
            self.levels.append((bit, ones, n - ones[-1]))
            before = np.concatenate([before[before >> bit & 1 == 0], before[before >> bit & 1 == 1]])
        # Where each symbol begins on the last level.
        self.first = np.searchsorted(self.order_key(before), self.order_key(np.arange(len(self.starts))))

    def order_key(self, symbols: np.ndarray) -> np.ndarray:
        """Symbols in the order of the last level: by their bits from the lowest to the highest."""
        key = np.zeros(len(symbols), np.int64)
        for bit, _, _ in self.levels:
            key |= (symbols >> bit & 1) << (len(self.levels) - 1 - bit)
        return key

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the given end of the transformed text."""
        for bit, ones, zeros in self.levels:
            up = ones[end]
            end = np.where(symbol >> bit & 1, zeros + up, end - up)
        return end - self.first[symbol]

    def search(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase, found from its last word to its first."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before), np.int64)
        for at in reversed(range(phrases.shape[1])):
            rows = np.flatnonzero((length > at) & (low < high))
            symbol = phrases[rows, at]
            known = symbol < len(self.starts) - 1
            symbol = np.where(known, symbol, 0)
            low[rows] = self.starts[symbol] + self.rank(symbol, low[rows])
            high[rows] = np.where(known, self.starts[symbol] + self.rank(symbol, high[rows]), low[rows])
        return low, high

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: from each, step to the one a word earlier until a sampled one is met."""
        steps, suffix = np.zeros(len(suffix), np.int64), suffix.copy()
        while len(rows := np.flatnonzero(~self.sampled[suffix])):
            symbol = self.before[suffix[rows]]
            suffix[rows] = self.starts[symbol] + self.rank(symbol, suffix[rows])
            steps[rows] += 1
        return self.positions[self.sample_rank[suffix]] + steps


def ranges(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (many[0] numbers), then the same from first[1] on, and so on."""
    return np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())


def find_phrases(documents: list[list[bytes]], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, first word, phrase) of every occurrence of a phrase."""
    size = np.array([len(d) for d in documents], np.int64)
    text = np.fromiter(map(phrases.number.get, chain.from_iterable(chain(d, (b"",)) for d in documents), repeat(0)), np.int64, int(size.sum()) + len(size))
    begin = np.cumsum(size + 1) - size - 1
    # Words of no phrase end a run, and no phrase fits into a run shorter than the shortest one.
    edges = np.flatnonzero(np.diff(np.concatenate([[0], text != 0, [0]])))
    first, many = edges[::2], edges[1::2] - edges[::2]
    fits = many >= (phrases.length.min() if len(phrases.length) else np.inf)
    if not fits.any():
        return (np.zeros(0, np.int64),) * 3
    origin = ranges(first[fits], many[fits] + 1)  # with the word after each run, which ends it
    index = WordIndex(text[origin])
    low, high = index.search(phrases.rows, phrases.length)
    phrase = np.repeat(np.arange(len(low)), high - low)
    at = origin[index.locate(ranges(low, high - low))]
    document = np.searchsorted(begin, at, side="right") - 1
    return document, at - begin[document], phrase


def merged(first: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Spans of words that overlap or touch, as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(set(zip(first.tolist(), end.tolist()))):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], b)
        else:
            out.append((a, b))
    return out


def in_characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of words as spans of characters."""
    at = [m.span() for m in WORD.finditer(text)]
    out, seen, characters = [], 0, 0
    for a, b in spans:
        pair = []
        for byte in (at[a][0], at[b - 1][1]):
            characters += len(text[seen:byte].decode())
            seen = byte
            pair.append(characters)
        out.append((pair[0], pair[1]))
    return out


def phrase_blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """The benchmark (item_id, text) in blocks of about PHRASE_WORDS words. Items without id, text or words have no phrases."""
    items, size = [], 0
    for row in benchmark.filter("item_id is not null and text is not null").selectExpr("cast(item_id as string) as name", "text").toLocalIterator():
        if found := words(row["text"].encode()):
            items.append((row["name"], found))
            size += len(found)
        if size >= PHRASE_WORDS:
            yield Phrases(items)
            items, size = [], 0
    yield Phrases(items)


FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, stop: long>>"


def find_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items, spans): the benchmark items met in each document, sorted, and
    the merged spans of characters that their phrases take up.

    Null and empty texts have no words. An item of fewer than WINDOW words is one phrase.

    A benchmark of over PHRASE_WORDS words is searched for in several passes. Each pass ends in a table in
    shared storage before the next one starts, so tasks never hold more than one block of phrases.
    """
    key = StructField("doc_id", documents.schema["doc_id"].dataType)
    context = documents.sparkSession.sparkContext
    found = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    blocks = phrase_blocks(benchmark)
    block = next(blocks)
    while (following := next(blocks, None)) is not None:
        phrases, earlier = context.broadcast(block), found
        found = written(found.mapInArrow(search_shards(phrases, False), StructType([key, *StructType.fromDDL("text string, items array<string>, hits array<long>")])))
        phrases.destroy()
        discard(earlier)
        block = following
    return found.mapInArrow(search_shards(context.broadcast(block), True), StructType([key, *StructType.fromDDL(FOUND)]))


def search_shards(phrases, last: bool):
    """Adds the finds of a block of phrases to those of earlier blocks; the last block sums them up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, texts=10_000, size=SHARD):
            texts = utf8(batch)
            shard = [words(t) for t in texts]
            earlier = batch.schema.get_field_index("items") >= 0
            items = [set(x) for x in batch.column("items").to_pylist()] if earlier else [set() for _ in texts]
            hits = batch.column("hits").to_pylist() if earlier else [[] for _ in texts]
            document, first, phrase = find_phrases(shard, phrases.value)
            order = np.argsort(document, kind="stable")
            cuts = np.flatnonzero(np.diff(document[order])) + 1
            for rows in np.split(order, cuts) if len(order) else []:
                d = document[rows[0]]
                items[d].update(chain.from_iterable(phrases.value.items[p] for p in set(phrase[rows].tolist())))
                spans = merged(first[rows], first[rows] + phrases.value.length[phrase[rows]])
                hits[d] = [*hits[d], *chain.from_iterable(spans)]
            if not last:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(map(list, items), pa.list_(pa.string())), pa.array(hits, pa.list_(pa.int64()))], names=["doc_id", "text", "items", "hits"])
                continue
            spans = [merged(np.array(h[::2]), np.array(h[1::2])) if h else [] for h in hits]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(d) for d in shard], pa.int64()),
                    pa.array([sum(b - a for a, b in s) for s in spans], pa.int64()),
                    pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                    pa.array([[{"start": a, "stop": b} for a, b in in_characters(t, s)] if s else [] for t, s in zip(texts, spans)], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                ],
                names=["doc_id", "n_words", "n_hit", "items", "spans"],
            )

    return run


CONTAMINATED = f"n_hit > 0 and n_hit * {round(1 / CONTAMINATED_SHARE)} >= n_words"


#: What is left of a text around the spans found in it.
REMAINDER = """array_join(transform(sequence(0, size(spans)), i -> substring(text,
    if(i = 0, 0, spans[i - 1].stop) + 1,
    cast(if(i = size(spans), length(text), spans[i].start) - if(i = 0, 0, spans[i - 1].stop) as int))), '')"""


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`documents` without contaminated rows; from other texts the benchmark passages are cut out. All columns stay."""
    rows = find_benchmark(documents.select(F.struct("*").alias("doc_id"), "text"), benchmark).filter(f"not ({CONTAMINATED})")
    text = F.col("doc_id.text")
    cleaned = F.when(F.size("spans") == 0, text).otherwise(F.expr(REMAINDER.replace("(text", "(doc_id.text")))
    return rows.select(*(cleaned.alias("text") if c == "text" else F.col("doc_id").getField(c).alias(c) for c in documents.columns))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = find_benchmark(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.selectExpr("doc_id", "n_words", "n_hit", "cast(size(items) as long) as n_items", "sha2(concat_ws(',', items), 256) as items_sha256", f"{CONTAMINATED} as contaminated", "spans")
