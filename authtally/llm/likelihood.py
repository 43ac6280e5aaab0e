"""Likelihood of texts under a language model that mixes bit predictions of several contexts.

A frequent word is a path of yes/no decisions through a Huffman tree; a rarer one takes the path of
an escape symbol and is then spelled, bit by bit. For each bit, counters found by hashing longer and
longer contexts give one prediction each. A logistic mixer adds these up with weights that a gate
chooses by how much each context has been seen, and learns the weights online, from bit to bit, while
the training texts are counted. The text so far refines the result: what it repeats becomes likelier.

The longest contexts are whole passages. All passages of the training texts are counted in a table that
grows with them, and a passage that other texts hold as well is predicted as one symbol.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable, Iterator
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.llm.storage import written
from authtally.llm.texts import LOWER_ASCII, fold, in_parts, table, utf8

#: At most so many words have a code of their own, and only those seen so often: new words are like
#: the rarest ones, so these must teach how likely an escape is. Counts of all other words stay in a
#: table and are joined.
FREQUENT, LEAST_SEEN = 200_000, 4
#: Counters of each context; contexts share them by hash, so the tables have this size whatever the corpus holds.
SLOT_BITS = 20
CONTEXTS = 3
#: The counters travel in so many parts.
PARTS = 64
#: Tokens handled at a time.
CHUNK = 60_000
#: The weights that learning begins with, and the number of sets that the gate chooses from.
FIRST_WEIGHTS, GATES = (0.8, 0.2, 0.1), 64
#: Passages have 2 ** PASSAGE_BITS words on average.
PASSAGE_BITS = 4
END, ESCAPE = 0, 1
LN10 = float(np.log(10))


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space."""
    return text.translate(LOWER_ASCII).split()


def huffman(weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, node, bit): the decisions of symbol s are those from first[s] up to first[s + 1]."""
    order = np.argsort(weight, kind="stable")
    leaves, inner = deque(zip(weight[order].tolist(), order.tolist())), deque()
    parent, side = np.zeros(2 * len(weight), np.int64), np.zeros(2 * len(weight), np.int64)
    for node in range(len(weight), 2 * len(weight) - 1):
        both = [(inner if inner and (not leaves or inner[0][0] < leaves[0][0]) else leaves).popleft() for _ in range(2)]
        for bit, (_, child) in enumerate(both):
            parent[child], side[child] = node, bit
        inner.append((both[0][0] + both[1][0], node))
    at, symbol, found = np.arange(len(weight)), np.arange(len(weight)), []
    while len(at):
        going = parent[at] > 0
        at, symbol = at[going], symbol[going]
        found.append((symbol, parent[at] - len(weight), side[at]))
        at = parent[at]
    symbol, node, bit = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(symbol, kind="stable")
    return np.searchsorted(symbol[order], np.arange(len(weight) + 1)), node[order].astype(np.uint32), bit[order].astype(np.int8)


def plain_bytes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for bytes: eight decisions, each at the node that the earlier ones lead to."""
    byte = np.repeat(np.arange(256), 8)
    level = np.tile(np.arange(8), 256)
    return np.arange(0, 2049, 8), ((1 << level) | (byte >> (8 - level))).astype(np.uint32), (byte >> (7 - level) & 1).astype(np.int8)


def decisions(symbols: np.ndarray, contexts: list[np.ndarray | None], code: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """(position, counter slot in each context, bit) of every decision that `symbols` take. Where there is no context, nodes have slots of their own."""
    first, node, bit = code
    many = first[symbols + 1] - first[symbols]
    position = np.repeat(np.arange(len(symbols)), many)
    at = np.arange(len(position)) + np.repeat(first[symbols] - np.cumsum(many) + many, many)
    plain = node[at]
    node = plain * np.uint32(0x85EBCA6B)
    return position, [plain if c is None else ((c[position] ^ node) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - SLOT_BITS) for c in contexts], bit[at]


def word_contexts(ids: np.ndarray, start: np.ndarray) -> list[np.ndarray | None]:
    """For each token no context, the word before, and the two words before, as hashes. Texts begin after an end."""
    before = np.where(start, END, np.roll(ids, 1)).astype(np.uint32)
    earlier = np.where(start, END, np.roll(before, 1)).astype(np.uint32)
    one = (before + np.uint32(1)) * np.uint32(0x9E3779B1)
    return [None, one, (one ^ (earlier + np.uint32(7))) * np.uint32(0x27D4EB2F)]


def letter_contexts(letters: np.ndarray, start: np.ndarray) -> list[np.ndarray]:
    """For each byte of a spelled word the one, two and four bytes before it, as hashes."""
    before, window = [], letters.astype(np.uint32)
    for _ in range(4):
        window = np.where(start, 0, np.roll(window, 1)).astype(np.uint32)
        before.append(window)
    pair = (before[0] + np.uint32(256) * before[1] + np.uint32(99)) * np.uint32(0x9E3779B1)
    return [(before[0] + np.uint32(5)) * np.uint32(0x165667B1), pair, (pair ^ (before[2] + np.uint32(256) * before[3])) * np.uint32(0x27D4EB2F)]


def steps(n: np.ndarray) -> np.ndarray:
    """How much a counter has seen, in eight steps."""
    # A float's exponent is its whole logarithm.
    exponent = (np.add(n, 1, dtype=np.float32).view(np.uint32) >> np.uint32(23)) - np.uint32(127)
    return np.minimum(exponent, np.uint32(7)).astype(np.uint8)


def planes(counts: np.ndarray) -> bytes:
    """Counts with their lowest bytes first, then the next ones and so on: the high bytes are nearly all zero and compress well."""
    return counts.view(np.uint8).reshape(-1, counts.itemsize).T.tobytes()


def from_planes(packed: memoryview | pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


class Lessons:
    """Mixing weights learned online, each bit being predicted from the counts of those before it."""

    def __init__(self):
        self.weights, self.used = np.repeat(np.array(FIRST_WEIGHTS)[:, None], GATES, axis=1), np.zeros(GATES)

    def learn(self, counts: np.ndarray, slots: list[np.ndarray], bit: np.ndarray, rate: float = 1 / 1280, batch: int = 4096) -> None:
        """Every bit teaches, and is then added to `counts` (context, slot and bit)."""
        pairs, single = counts.view(np.uint64)[:, :, 0], counts.reshape(CONTEXTS, -1)
        for at in range(0, len(bit), batch):
            side = bit[at : at + batch]
            here, found = np.empty((CONTEXTS, len(side)), np.intp), np.empty((CONTEXTS, len(side)), np.uint64)
            for k in range(CONTEXTS):
                here[k] = slots[k][at : at + batch]
                pairs[k].take(here[k], out=found[k], mode="clip")
            seen = found.view(np.uint32).astype(np.float32)
            depth = steps(seen[1:, ::2] + seen[1:, 1::2])
            gate = (depth[0] * np.uint8(8) + depth[1]).astype(np.intp)
            seen += np.float32(0.2)
            np.log(seen, out=seen)
            odds = seen[:, 1::2] - seen[:, ::2]
            weights = self.weights.astype(np.float32)
            error = side - 1 / (1 + np.exp(-sum(weights[k].take(gate) * odds[k] for k in range(CONTEXTS))))
            self.used += np.bincount(gate, minlength=GATES)
            odds *= error
            here *= 2
            here += side
            for k in range(CONTEXTS):
                self.weights[k] += rate * np.bincount(gate, odds[k], GATES)
                np.add.at(single[k], here[k], np.uint32(1))

    def packed(self) -> np.ndarray:
        """Can be added up over tasks: each set of weights counts by how often it was used."""
        return np.vstack([self.weights * self.used, self.used])


class Mixer:
    """Predictions of all contexts and the weights that mix them."""

    def __init__(self, counts: np.ndarray, lessons: np.ndarray):
        """`counts` by context, slot and bit; `lessons` is the sum of all tasks' packed ones."""
        used = lessons[-1]
        self.weights = np.where(used > 0, lessons[:-1] / np.maximum(used, 1), np.array(FIRST_WEIGHTS)[:, None]).astype(np.float32)
        odds = np.log((counts[..., 1] + 0.2) / (counts[..., 0] + 0.2)).astype(np.float32)
        # A slot's odds and how much it has seen lie side by side, so that one access finds both.
        self.slots = np.stack([odds.view(np.uint32), steps(counts.sum(axis=2)).astype(np.uint32)], axis=-1).view(np.uint64)[..., 0]

    def log_likelihood(self, slots: list[np.ndarray], bit: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability given to each bit."""
        found = np.empty(len(bit), np.float32)
        # In pieces that stay in the processor's cache.
        for at in range(0, len(bit), 8192):
            here = [self.slots[k].take(s[at : at + 8192].astype(np.intp), mode="clip").view(np.uint32) for k, s in enumerate(slots)]
            gate = ((here[1][1::2] << np.uint32(3)) | here[2][1::2]).astype(np.intp)
            odds = sum(self.weights[k].take(gate) * h.view(np.float32)[::2] for k, h in enumerate(here))
            wrong = np.where(bit[at : at + 8192], -odds, odds)
            found[at : at + 8192] = -np.maximum(wrong, 0) - np.log(1 + np.exp(-np.abs(wrong)))
        return found


class Vocabulary:
    """The frequent words with their numbers, training counts and codes."""

    def __init__(self, words: list[bytes], counts: np.ndarray):
        """`counts` begins with those of the end and the escape symbol."""
        self.number = {w: i for i, w in enumerate(words, 2)}
        self.counts, self.code = counts, huffman(np.maximum(counts, 1))
        self.hashes = hashes([b"", b"", *words])

    def numbers(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all tokens, each text followed by an end, and which of them begin a text."""
        size = np.array([len(t) + 1 for t in texts], np.int64)
        start = np.zeros(int(size.sum()), bool)
        start[np.cumsum(size) - size] = True
        ids = np.fromiter(map(self.number.get, chain.from_iterable(chain(t, (b"",)) for t in texts), repeat(ESCAPE)), np.int64, len(start))
        ids[np.cumsum(size) - 1] = END
        return ids, start

    def decisions(self, texts: list[list[bytes]]):
        ids, start = self.numbers(texts)
        return ids, decisions(ids, word_contexts(ids, start), self.code)


def spell(words: list[bytes]):
    """The letters of each word and a space after it, the word each letter belongs to, and the decisions that spell them."""
    letters = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.int64)
    size = np.array([len(w) + 1 for w in words], np.int64)
    start = np.zeros(len(letters), bool)
    start[np.cumsum(size) - size] = True
    return letters, np.repeat(np.arange(len(words)), size), decisions(letters, letter_contexts(letters, start), plain_bytes())


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def passages(words: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first token and the hash of every passage, from hashes of all tokens.

    Two neighbouring words decide whether a passage ends after them, so equal stretches of different
    texts are cut alike. `start` tells which tokens begin a text.
    """
    pair = (words ^ (np.roll(words, 1) * np.uint64(3))) * np.uint64(0x9E3779B97F4A7C15)
    first = np.flatnonzero(start | np.roll(pair >> np.uint64(64 - PASSAGE_BITS) == 0, 1))
    place = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
    mixed = (words + place.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return first, np.add.reduceat(mixed, first).view(np.int64)


def with_repeats(text: np.ndarray, word: np.ndarray, escaped: np.ndarray, likelihood: np.ndarray) -> np.ndarray:
    """Likelihood of each token once the text itself is a further context.

    The share of a word among the tokens before it is mixed in. Its weight in a text follows how often
    that has been the better prediction there so far. A rare word said again is predicted by it alone.
    """
    order = np.argsort((text << 32) + word, kind="stable")
    fresh = np.concatenate([[True], (text[order][1:] != text[order][:-1]) | (word[order][1:] != word[order][:-1])])
    first, at = np.flatnonzero(fresh), np.arange(len(text))
    said = np.empty(len(text))
    said[order] = at - np.repeat(first, np.diff(np.append(first, len(text))))
    runs = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    begin = np.repeat(runs, np.diff(np.append(runs, len(text))))
    repeated = said / np.maximum(at - begin, 1)
    known = np.where(escaped & (said > 0), 0.0, np.exp(likelihood))
    better = np.concatenate([[0], np.cumsum(repeated > known)])
    weight = (better[at] - better[begin] + 0.1) / (at - begin + 4)
    return np.log((1 - weight) * known + weight * repeated)


def lists(offsets: np.ndarray, **fields) -> pa.Array:
    """Arrow lists of structs, cut at `offsets`."""
    columns = [pa.array(f) for f in fields.values()]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, names=list(fields)))


def in_chunks(texts: list[list[bytes]]) -> Iterator[slice]:
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t) + 1
        if size >= CHUNK or i == len(texts) - 1:
            yield slice(start, i + 1)
            start, size = i + 1, 0


def learned(rows: DataFrame, column: str, decide: Callable) -> Mixer:
    """Counts of both bits in every slot and context over all `rows`, added up by task and then by part, with the weights learned on the way."""
    size = CONTEXTS * 2 << SLOT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, lessons = np.zeros((CONTEXTS, 1 << SLOT_BITS, 2), np.uint32), Lessons()
        for batch in in_parts(batches, column, texts=5000):
            for slots, bit in decide(utf8(batch, column)):
                lessons.learn(total, slots, bit)
        parts = total.reshape(PARTS, -1)
        for i in np.flatnonzero(parts.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([planes(parts[i])], pa.binary())], names=["part", "counts"])
        yield pa.RecordBatch.from_arrays([pa.array([PARTS], pa.int32()), pa.array([lessons.packed().tobytes()], pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                found = from_planes(counts.as_buffer()) if i < PARTS else np.frombuffer(counts.as_buffer(), np.float64)
                total[i] = total[i] + found if i in total else found.astype(np.float64)
        for i, counts in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([counts.astype(np.float32).tobytes()], pa.binary())], names=["part", "counts"])

    parts = rows.select(column).mapInArrow(count, "part int, counts binary").repartition(PARTS, "part").mapInArrow(add, "part int, counts binary")
    out, lessons = np.zeros((PARTS, size // PARTS), np.float32), np.zeros((CONTEXTS + 1, GATES))
    for row in parts.collect():
        found = np.frombuffer(row["counts"], np.float32)
        if row["part"] < PARTS:
            out[row["part"]] = found
        else:
            lessons = found.reshape(lessons.shape)
    return Mixer(out.reshape(CONTEXTS, 1 << SLOT_BITS, 2), lessons)


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in `documents` (text, training) where `training` holds; 0 for words of other texts only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            others: set[bytes] = set()
            for text, training in zip(utf8(batch), batch.column("training").to_pylist()):
                (found if training else others).update(tokens(text))
            new = others - found.keys()
            yield pa.RecordBatch.from_arrays([pa.array([*found, *new], pa.binary()), pa.array([*found.values(), *repeat(0, len(new))], pa.int64())], names=["word", "n"])

    return documents.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(documents: DataFrame) -> DataFrame:
    """One row per row of `documents` (doc_id, text, training): n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    A null text is empty and has only its end. `base_score` is the log10 probability under smoothed
    counts of single words, `score` that of the mixing model. Texts with `training` false teach neither.
    """
    spark = documents.sparkSession
    documents = documents.selectExpr("doc_id", "text", "coalesce(training, false) as training")
    counts = written(word_counts(documents.select("text", "training")))
    ends = documents.filter("training").count()
    totals = counts.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    trained, distinct = (totals["n"] or 0) + ends, totals["distinct"] + (ends > 0)
    top = counts.filter(f"n >= {LEAST_SEEN}").orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = [w for w in top["word"].to_pylist()]
    known = np.array(top["n"], np.int64)
    vocabulary = spark.sparkContext.broadcast(Vocabulary(frequent, np.concatenate([[ends, trained - ends - known.sum()], known])))
    training = documents.filter("training")

    def decide(texts: list[bytes]):
        split = [tokens(t) for t in texts]
        for part in in_chunks(split):
            yield vocabulary.value.decisions(split[part])[1][1:]

    def decide_letters(words: list[bytes]):
        for at in range(0, len(words), 5000):
            yield spell(words[at : at + 5000])[2][1:]

    mixer = spark.sparkContext.broadcast(learned(training, "text", decide))

    least = int(known[-1]) if len(known) == FREQUENT else 0
    last = frequent[-1] if frequent else b""
    rare = counts.filter((F.col("n") < least) | ((F.col("n") == least) & (F.col("word") > F.lit(last)))) if least else counts.filter(f"n < {LEAST_SEEN}")
    rare_known = rare.filter("n > 0")
    speller = spark.sparkContext.broadcast(learned(rare_known, "word", decide_letters))

    # An escaped word is one of the rarer training words, at a discount, or a new one; the discount pays for the latter.
    t = rare_known.agg(F.sum("n").alias("tokens"), F.count("*").alias("words"), F.count_if(F.expr("n = 1")).alias("once"), F.count_if(F.expr("n = 2")).alias("twice")).first()
    discount = t["once"] / max(1, t["once"] + 2 * t["twice"]) * 0.98 + 0.01
    new = discount * t["words"] / t["tokens"] if t["tokens"] else 1.0
    escaped = f"ln(greatest(n - {discount!r}D, 0D) / {max(1, t['tokens'] or 0)} + {new!r}D * exp(spelled))"

    def spelling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("word").to_pylist()
            scores = [np.zeros(0)]
            for at in range(0, len(found), 5000):
                some = found[at : at + 5000]
                letters, word, (position, slots, bit) = spell(some)
                likelihood = np.bincount(position, speller.value.log_likelihood(slots, bit), len(letters))
                scores.append(np.bincount(word, with_repeats(word, letters, np.zeros(len(letters), bool), likelihood), len(some)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], names=["word", "n", "spelled"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, task, row = vocabulary.value, TaskContext.get().partitionId(), 0
        logs = np.log10(v.counts + 0.5)
        logs[ESCAPE] = 0  # joined later, word by word
        for batch in in_parts(batches):
            texts = utf8(batch)
            split = [tokens(t) for t in texts]
            made, repeatable, rest = [np.zeros((3, 0))], [], []
            for part in in_chunks(split):
                ids, (position, slots, bit) = v.decisions(split[part])
                size = np.array([len(t) + 1 for t in split[part]])
                text, begin = np.repeat(np.arange(len(size)), size), np.cumsum(size) - size
                escaped, local = ids == ESCAPE, {}
                rare_words = list(compress(chain.from_iterable(chain(t, (b"",)) for t in split[part]), escaped))
                word, hashed = ids.copy(), v.hashes[ids]
                number = np.fromiter((local.setdefault(w, len(local)) for w in rare_words), np.int64, len(rare_words))
                word[escaped], hashed[escaped] = len(v.counts) + number, hashes(list(local))[number]
                likelihood = with_repeats(text, word, escaped, np.bincount(position, mixer.value.log_likelihood(slots, bit), len(ids)))
                known = (v.counts[ids] > 0) & ~escaped
                made.append(np.stack([np.bincount(text, x) for x in (known, logs[ids], likelihood)]))
                start = np.zeros(len(ids), bool)
                start[begin] = True
                first, passage = passages(hashed, start)
                repeatable.append(lists(np.searchsorted(first, np.append(begin, len(ids))), hash=passage, model=np.add.reduceat(likelihood, first)))
                # Each rare word of a text once, with the passage that holds it first: later ones are predicted by the text.
                _, at, times = np.unique((text[escaped] << 32) + number, return_index=True, return_counts=True)
                place = np.flatnonzero(escaped)[at]
                within = np.searchsorted(first, place, side="right") - 1 - np.searchsorted(first, begin)[text[place]]
                rest.append(lists(np.searchsorted(text[place], np.arange(len(size) + 1)), passage=within.astype(np.int32), word=pa.array([rare_words[i] for i in at], pa.binary()), times=times))
            if not texts:
                continue
            known, base, model = np.concatenate(made, axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array((task << 33) + np.arange(row, row + len(texts))), batch.column("doc_id"), batch.column("training"), pa.array([len(t) + 1 for t in split], pa.int64()),
                 pa.array([len(t) for t in texts], pa.int64()), pa.array(known.astype(np.int64)), pa.array(base), pa.array(model), pa.concat_arrays(repeatable), pa.concat_arrays(rest)],
                names=["row", "doc_id", "training", "n_tokens", "n_bytes", "known", "base", "model", "passages", "rest"],
            )
            row += len(texts)

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = written(documents.select("doc_id", "text", "training").mapInArrow(
        score, f"row long, doc_id {kind}, training boolean, n_tokens long, n_bytes long, known long, base double, model double, "
        "passages array<struct<hash: long, model: double>>, rest array<struct<passage: int, word: binary, times: long>>"))

    # Counted by text, so that a text can leave itself out.
    holders = written(scored.filter("training").selectExpr("explode(array_distinct(passages.hash)) as hash").groupBy("hash").agg(F.count("*").alias("texts")))
    held = holders.agg(F.sum("texts").alias("all"), F.expr("sum(if(texts > 1, texts, 0))").alias("shared")).first()
    share = min(0.5, max(1e-6, (held["shared"] or 0) / max(1, held["all"] or 0)))
    elsewhere = (
        scored.selectExpr("row", "training", "posexplode(passages) as (passage, p)").selectExpr("row", "passage", "p.hash", "p.model", "cast(training as int) as own")
        .join(holders, "hash").filter("texts > own")
        .selectExpr("row", "passage", "0L as more", "0D as b", "0D as m", f"ln({share / (1 - share)!r}D * (texts - own) / {max(1, held['all'] or 0)}) - model as ahead")
    )
    spelled = rare.select("word", "n").mapInArrow(spelling, "word binary, n long, spelled double").selectExpr("word", "n", f"greatest({escaped}, ln({new!r}D) + spelled) as spelled")
    by_passage = (
        scored.selectExpr("row", "inline(rest)").join(spelled, "word")
        .selectExpr("row", "passage", "if(n > 0, times, 0L) as more", "times * log10(n + 0.5D) as b", "spelled as m", "cast(null as double) as ahead")
        .unionByName(elsewhere).repartition("row").groupBy("row", "passage").agg(*(F.sum(c).alias(c) for c in ("more", "b", "m", "ahead")))
    )
    # What a passage gains where it is predicted as a whole, besides word by word.
    gain = "if(ahead - m > 30, ahead - m, log1p(exp(ahead - m)))"
    rest = by_passage.selectExpr("row", "more", "b", f"m + coalesce({gain}, 0D) as m").groupBy("row").agg(*(F.sum(c).alias(c) for c in ("more", "b", "m")))
    model = f"(model + size(passages) * {float(np.log1p(-share))!r}D + coalesce(m, 0D))"
    norm = float(np.log10(trained + 0.5 * (distinct + 1)))
    return scored.drop("rest").join(rest, "row", "left").selectExpr(
        "doc_id", "training", "n_tokens", "known + coalesce(more, 0) as n_known", f"{trained}L as train_tokens",
        f"base + coalesce(b, 0D) - n_tokens * {norm!r}D as base_score", f"{model} / {LN10!r}D as score",
        f"-{model} / ln(2) / greatest(n_bytes, 1) as bits_per_byte",
    )


def text_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document under a model of four folds in five."""
    documents = table(spark, base, "documents").withColumn("training", fold("doc_id", 5) != 1)
    return score_texts(documents).selectExpr("doc_id", "not training as held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
