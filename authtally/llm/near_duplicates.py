"""Near-duplicate texts by weighted Jaccard similarity of their word shingles.

Each distinct text gets a BagMinHash signature: a shingle that occurs w times owns Poisson processes
over the discretised weights 0 to w, and each register keeps the earliest point that any shingle
throws into it. Two registers agree with exactly the probability of the weighted similarity. Texts
that agree in a band of registers are compared exactly, and links between them form the groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.llm.storage import written
from authtally.llm.texts import in_parts, table, utf8, words

SHINGLE = 5
SIMILARITY = 0.8
#: 24 bands of 5 registers miss a pair at the least similarity once in 14,000 times.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: Up to so many texts of a bucket are all compared with one another.
SMALL = 12
#: Words and texts handled at a time.
CHUNK, TEXTS = 400_000, 1000
#: Bits of a shingle's hash that make room for the number of its text.
SPARE_BITS = TEXTS.bit_length()
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unit(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / 2**53


def shingles(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of SHINGLE words; fewer words, if any, are one shingle."""
    size = np.array([len(t) for t in texts], np.int64)
    word = np.fromiter(map(zlib.crc32, chain.from_iterable(texts)), np.uint64, int(size.sum()))
    word = np.append(mix(word + GOLDEN), np.zeros(SHINGLE, np.uint64))
    begin, many = np.cumsum(size) - size, np.where(size, np.maximum(size - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), many)
    at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + begin[text]
    found = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE):
        found = mix(found + np.where(size[text] > i, word[at + i], np.uint64(i)) + GOLDEN)
    return text, found


def weights(text: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, weight) of distinct shingles, and for every occurrence which one of its kind it is, in order of text.

    Text number and shingle share 64 bits, so that one plain sort groups them.
    """
    bits = np.uint64(64 - max(1, int(text.max(initial=0)).bit_length()))
    both = np.sort((text.astype(np.uint64) << bits) | (shingle >> (np.uint64(64) - bits)))
    first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.zeros(0, np.int64)
    weight = np.diff(np.append(first, len(both)))
    distinct = both[first]
    kept = (distinct << (np.uint64(64) - bits)) >> np.uint64(SPARE_BITS) << np.uint64(SPARE_BITS)
    return (distinct >> bits).astype(np.int64), kept, weight, np.arange(len(both)) - np.repeat(first, weight)


def signatures(many: int, text: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """REGISTERS hashes for each of `many` texts; a text without shingles has zeros.

    The weights are split into [0,1), [1,2), [2,4), [4,8) and so on. Each part has a Poisson process
    of its own, so a heavy shingle needs one for each doubling of its weight, and the part in which
    the weight ends counts only points below it. Points later than the last register filled change
    nothing, so they are made up to a time that all registers are likely to be filled by; texts for
    which that fails go on to a later one.
    """
    out = np.zeros((many, REGISTERS), np.uint64)
    total = np.bincount(text, weight, many)
    parts = 1 + np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64)
    row = np.repeat(np.arange(len(text)), parts)
    part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    low = np.where(part, 2.0 ** (part - 1), 0.0)
    width = np.maximum(low, 1.0)
    key = mix(shingle[row] + GOLDEN * part.astype(np.uint64))
    reach, waiting = 9.0, total > 0
    while waiting.any():
        own = np.flatnonzero(waiting[text[row]])
        time, made, step, many_steps = np.zeros(len(own)), [], 0, 4
        while len(own):
            # The next points of each process at once, more of them each time round.
            draw = mix(key[own][:, None] + GOLDEN * np.arange(step + 1, step + many_steps + 1, dtype=np.uint64))
            times = time[:, None] + np.cumsum(-np.log(unit(draw)), axis=1) / (width[own] * REGISTERS)[:, None]
            near = times <= (reach / total[text[row[own]]])[:, None]
            process, draw = np.repeat(own, near.sum(axis=1)), draw[near]
            place = mix(draw + GOLDEN)
            counts = low[process] + unit(place) * width[process] <= weight[row[process]]
            made.append((text[row[process]][counts] * REGISTERS + (mix(place[counts]) % np.uint64(REGISTERS)).astype(np.int64), times[near][counts], draw[counts]))
            own, time = own[near[:, -1]], times[near[:, -1], -1]
            step, many_steps = step + many_steps, min(2 * many_steps, 64)
        register, time, draw = (np.concatenate(x) for x in zip(*made))
        order = np.argsort(-time)
        out.reshape(-1)[register[order]] = draw[order] | np.uint64(1)  # the earliest point is written last
        waiting &= (out == 0).any(axis=1)
        reach *= 2
    return out


def chunks(texts: list[list[bytes]]) -> Iterator[slice]:
    """Neighbouring texts of about CHUNK words together."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= CHUNK:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    yield slice(start, len(texts))


def band_hashes(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The hash of each band of registers, for every text; none for a text without words."""
    out = []
    for part in chunks(texts):
        some = texts[part]
        signature = signatures(len(some), *weights(*shingles(some))[:3])
        bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * GOLDEN, (len(some), BANDS))
        for i in range(ROWS):
            bands = mix(bands + signature[:, i::ROWS])
        out += [b if t else b[:0] for b, t in zip(bands.view(np.int64), some)]
    return out


def occurrences(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Every shingle occurrence as a hash of the shingle and its number among its like: sets of these overlap as the multisets do."""
    out = []
    for part in chunks(texts):
        some = texts[part]
        text, shingle, weight, number = weights(*shingles(some))
        every = mix(np.repeat(shingle, weight) + GOLDEN * number.astype(np.uint64)).view(np.int64)
        out += np.split(every, np.cumsum(np.bincount(text, weight, len(some)).astype(np.int64))[:-1])
    return out


def hashed(rows: DataFrame, keys: dict[str, str], name: str, make) -> DataFrame:
    """`rows` with an array<long> that `make` returns for the words of each text, in place of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, texts=TEXTS):
            made = make([words(t) for t in utf8(batch)])
            ends = np.concatenate([[0], np.cumsum([len(x) for x in made])]).astype(np.int32)
            values = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(made) if made else [], pa.int64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), values], names=[*keys, name])

    return rows.select(*keys, "text").mapInArrow(run, ", ".join([*(f"{k} {t}" for k, t in keys.items()), f"{name} array<bigint>"]))


def verified(pairs: DataFrame, shingled: DataFrame) -> DataFrame:
    """`pairs` (a, b) with `both`, the number of shingles that they share, and `similarity`, the exact overlap of their shingle multisets."""
    sides = pairs.join(shingled.selectExpr("text_id as a", "found as fa"), "a").join(shingled.selectExpr("text_id as b", "found as fb"), "b")
    return sides.selectExpr("a", "b", "size(array_intersect(fa, fb)) as both", "size(fa) + size(fb) as every").selectExpr("a", "b", "both", "both / (every - both) as similarity")


def components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(text_id, component): the least id that links (a, b) lead to, going on from `known` components of some of them.

    Each pass also looks up the component's own component.
    """
    edges = written(links.select("a", "b").unionByName(links.selectExpr("b as a", "a as b")).distinct())
    state = edges.groupBy("a").agg(F.min("b").alias("b")).selectExpr("a as text_id", "least(a, b) as component")
    state = written(state if known is None else state.unionByName(known).groupBy("text_id").agg(F.min("component").alias("component")))
    while True:
        around = edges.join(state.selectExpr("text_id as b", "component"), "b").selectExpr("a as text_id", "component")
        least = around.unionByName(state).groupBy("text_id").agg(F.min("component").alias("component"))
        jumped = least.join(state.selectExpr("text_id as component", "component as further"), "component").selectExpr("text_id", "least(component, further) as component")
        following = written(jumped)
        if following.join(state, ["text_id", "component"], "left_anti").isEmpty():
            return following
        state = following


def text_groups(documents: DataFrame) -> DataFrame:
    """(text_id, component) of the texts that have near-duplicates among the other texts of `documents` (text_id, text).

    In a small bucket every text is compared with every other. In a large one, all are compared with
    its centre: the text that meets most others over all its buckets, as the origin of many copies
    does. This puts most of them into one group, and `left_over` finds what else could be alike.
    """
    banded = written(hashed(documents, {"text_id": "binary"}, "bands", band_hashes).groupBy("text_id").agg(F.first("bands").alias("bands")))
    members = banded.selectExpr("text_id", "explode(bands) as bucket")
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    # A text has at most BANDS buckets.
    met = written(members.join(shared, "bucket").groupBy("text_id").agg(F.sum("n").alias("meets"), F.collect_list(F.struct("bucket", "n")).alias("buckets")))
    buckets = met.selectExpr("text_id", "meets", "inline(buckets)")
    # Copies of a wanted text meet in the task that reads them, before their shingles are sent on.
    shingled = written(hashed(documents.join(met, "text_id", "left_semi"), {"text_id": "binary"}, "found", occurrences).groupBy("text_id").agg(F.first("found").alias("found")))
    small = buckets.filter(f"n <= {SMALL}").select("bucket", "text_id")
    large = buckets.filter(f"n > {SMALL}")
    within = small.withColumnRenamed("text_id", "a").join(small.withColumnRenamed("text_id", "b"), "bucket").filter("a < b").select("a", "b")
    centres = written(large.groupBy("bucket").agg(F.max_by("text_id", F.struct("meets", "text_id")).alias("centre")))
    centred = written(large.join(centres, "bucket").selectExpr("bucket", "text_id", "least(text_id, centre) as a", "greatest(text_id, centre) as b"))
    compared = written(verified(within.unionByName(centred.filter("a < b").select("a", "b")).distinct(), shingled))
    links = compared.filter(f"similarity >= {SIMILARITY}")
    groups = components(links)

    placed = centred.join(compared, ["a", "b"], "left").join(groups, "text_id", "left")
    placed = written(placed.selectExpr("bucket", "text_id", "both as in_centre", "coalesce(component, text_id) as component"))
    pairs = left_over(placed, shingled)
    if pairs.isEmpty():
        return groups
    found = written(verified(pairs, shingled).filter(f"similarity >= {SIMILARITY}"))
    return groups if found.isEmpty() else components(links.unionByName(found), groups)


def left_over(placed: DataFrame, shingled: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts that share a bucket but no group yet and that may still be similar enough.

    Texts outside the bucket's largest group are set against all others of the bucket. A bound that
    no similar pair exceeds keeps these few: two texts share at most the shingles that the one with
    fewer of them shares with the bucket's centre, and outside the centre at most those that the one
    with fewer of them shares with any text at all. `in_centre` is null for the centre itself, which
    has been compared with all.
    """
    kinds = placed.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket")
    mixed = written(kinds.agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("kinds")).filter("kinds > 1"))
    placed = placed.join(mixed, "bucket")
    sets = shingled.join(placed.select("text_id").distinct(), "text_id")
    single = sets.selectExpr("text_id", "explode(found) as shingle").groupBy("shingle").agg(F.count("*").alias("n"), F.first("text_id").alias("text_id")).filter("n = 1")
    own = single.groupBy("text_id").agg(F.count("*").alias("own"))
    sizes = sets.selectExpr("text_id", "size(found) as size").join(own, "text_id", "left").selectExpr("text_id", "size", "size - coalesce(own, 0) as common")
    # A text's partner has at least SIMILARITY of its shingles.
    open_ = written(placed.filter("in_centre is not null").join(sizes.filter(f"common >= {SIMILARITY} * size - 1e-6"), "text_id"))
    one = open_.filter("component != main").selectExpr("bucket", "text_id as a", "component as ca", "size as na", "in_centre as ia", "common - in_centre as oa")
    other = open_.selectExpr("bucket", "text_id as b", "component as cb", "size as nb", "in_centre as ib", "common - in_centre as ob", "main")
    near = f"{1 + SIMILARITY} * (least(ia, ib) + least(oa, ob)) >= {SIMILARITY} * (na + nb) - 1e-6"
    pairs = one.join(other, "bucket").filter(f"ca != cb and (cb = main or a < b) and {near}")
    return written(pairs.selectExpr("least(a, b) as a", "greatest(a, b) as b").distinct())


TEXT_ID = "unhex(md5(coalesce(text, '')))"


def near_duplicates(documents: DataFrame, row_id: str = "monotonically_increasing_id()") -> DataFrame:
    """(row_id, doc_id, class_id, n_copies): each row's group, named by the least doc_id in it.

    Equal texts, null and empty ones among them, are copies; texts without words have no other
    near-duplicates. `row_id` tells repeated rows apart and `keep` marks one row of each group. Rows
    are numbered anew in each scan, so a caller who looks them up gives a stored column as `row_id`.
    """
    rows = documents.selectExpr("doc_id", f"{TEXT_ID} as text_id", f"{row_id} as row_id")
    groups = text_groups(documents.selectExpr(f"{TEXT_ID} as text_id", "text"))
    placed = written(rows.join(groups, "text_id", "left").selectExpr("doc_id", "row_id", "coalesce(component, text_id) as component"))
    # A table of its own, as the centres are: a join with it can split the rows of a very large group.
    classes = written(placed.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n_copies"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("first")))
    return placed.join(classes, "component").selectExpr("row_id", "doc_id", "class_id", "n_copies", "row_id = first.row_id as keep")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, the one with the least doc_id, with all its columns.

    The rows are stored with their numbers: another scan may split the files differently and number
    other rows the same.
    """
    numbered = written(documents.withColumn("kept row", F.monotonically_increasing_id()))
    kept = near_duplicates(numbered, "`kept row`").filter("keep").selectExpr("row_id as `kept row`")
    return numbered.join(kept, "kept row", "left_semi").drop("kept row")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the group's size."""
    return near_duplicates(table(spark, base, "documents")).selectExpr("doc_id", "class_id", "n_copies", "keep")
