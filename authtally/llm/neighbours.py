"""Nearest vectors by cosine, found in a forest of random-projection trees.

Each tree halves the vectors again and again by random hyperplanes, until its leaves hold a few
hundred. A query is first compared with its own leaf in every tree. How near the best of these are
tells how far behind a hyperplane nearer ones can still lie; the query then visits the leaves of all
trees within that reach, through one shared queue. Whatever lies in a leaf is compared exactly.

How far to reach for a given distance is learned from sampled vectors and their true neighbours. So
clustered vectors need few comparisons, and vectors without structure many.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.llm.storage import written
from authtally.llm.texts import table

TREES = 10
#: Trees are as deep as it takes to leave about so many vectors in a leaf, up to MAX_DEPTH.
LEAF, MAX_DEPTH = 200, 12
#: Vectors that the hyperplanes are fitted on, and how many of them the reach is learned from; all vectors are indexed.
SAMPLE, PROBES = 20_000, 500
#: Share of the sampled neighbours that lie within the learned reach.
REACHED = 0.95
NEAREST = 5
#: Neighbouring leaves are searched together: those below one node of this level. Larger groups are split in parts of about PART vectors.
GROUP_LEVEL, PART = 3, 20_000


def usable(vectors: list[list[float] | None]) -> np.ndarray:
    """Rows whose vector has finite components only and a length above zero."""
    return np.array([bool(v) and None not in v and bool(np.isfinite(v).all()) and any(v) for v in vectors], bool)


def normalised(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class Forest:
    """Complete trees: node i has the children 2i + 1 and 2i + 2, and leaves follow the last level."""

    def __init__(self, sample: np.ndarray, size: int, seed: int = 7):
        """Trees for `size` vectors, with hyperplanes between pairs of `sample`."""
        rng = np.random.default_rng(seed)
        self.depth = min(MAX_DEPTH, max(0, int(np.ceil(np.log2(max(1, size) / LEAF)))))
        self.inner = 2**self.depth - 1
        self.normal = np.zeros((TREES, self.inner, sample.shape[1]))
        self.cut = np.zeros((TREES, self.inner))
        for tree in range(TREES):
            rows = {0: np.arange(len(sample))}
            for node in range(self.inner):
                mine = rows.pop(node)
                a, b = sample[rng.choice(mine, 2)] if len(mine) else np.zeros((2, sample.shape[1]))
                normal = a - b
                if not normal.any():  # one vector many times over
                    normal = rng.normal(size=sample.shape[1])
                normal /= np.linalg.norm(normal)
                side = sample[mine] @ normal
                cut = np.median(side) if len(mine) else 0.0
                self.normal[tree, node], self.cut[tree, node] = normal, cut
                rows[2 * node + 1], rows[2 * node + 2] = mine[side <= cut], mine[side > cut]
        self.reach = self.learn_reach(sample[:PROBES], sample)

    def at_once(self) -> int:
        """Vectors whose distances from all hyperplanes are held at a time."""
        return max(10, 5_000_000 // (TREES * (self.inner + 1)))

    def group(self, leaf: int) -> int:
        """The group of a leaf; groups are numbered through all trees."""
        return leaf >> max(0, self.depth - GROUP_LEVEL)

    def sides(self, vectors: np.ndarray) -> np.ndarray:
        """(vector, tree, node) signed distances from the hyperplanes."""
        return np.einsum("vd,tnd->vtn", vectors, self.normal, optimize=True) - self.cut

    def paths(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """The node of each vector in each tree, level by level down to its leaf."""
        above, node = self.sides(vectors) > 0, np.zeros((len(vectors), TREES), np.int64)
        yield node
        for _ in range(self.depth):
            node = 2 * node + 1 + np.take_along_axis(above, node[:, :, None], 2)[:, :, 0]
            yield node

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree; leaves are numbered through all trees."""
        *_, node = self.paths(vectors)
        return node - self.inner + np.arange(TREES) * 2**self.depth

    def learn_reach(self, probes: np.ndarray, sample: np.ndarray) -> float:
        """How far behind hyperplanes neighbours lie, as a share of the distance of the farthest of them."""
        if not self.depth or len(sample) <= NEAREST:
            return 0.0
        needed = []
        for i, probe in enumerate(probes):
            near = sample @ probe
            near[i] = -2
            found = np.argpartition(near, -NEAREST)[-NEAREST:]
            sides, far = self.sides(probe[None])[0], np.zeros((NEAREST, TREES))
            nodes = list(self.paths(sample[found]))
            for node, child in zip(nodes, nodes[1:]):
                side = np.take_along_axis(sides, node.T, 1).T
                far = np.where((side > 0) != (child == 2 * node + 2), np.maximum(far, abs(side)), far)
            needed.append(far.min(axis=1) / max(distance(near[found].min()), 1e-9))
        return float(np.quantile(needed, REACHED))

    def within(self, vectors: np.ndarray, nearest: np.ndarray) -> list[list[int]]:
        """For each vector the leaves in reach besides its own, nearest first, given the lowest cosine among the neighbours it has."""
        out = []
        for own, sides, cosine in zip(self.leaves(vectors).tolist(), self.sides(vectors).tolist(), nearest.tolist()):
            limit, queue, found = self.reach * distance(cosine), [(0.0, tree, 0) for tree in range(TREES)], []
            while queue:
                far, tree, node = heappop(queue)
                while node < self.inner:
                    side = sides[tree][node]
                    near = 2 * node + 1 + (side > 0)
                    if abs(side) <= limit:
                        heappush(queue, (max(far, abs(side)), tree, 4 * node + 3 - near))
                    node = near
                leaf = node - self.inner + tree * 2**self.depth
                if leaf != own[tree]:
                    found.append(leaf)
            out.append(found)
        return out


def distance(cosine: float) -> float:
    """Between two vectors of length 1."""
    return max(0.0, 2 - 2 * cosine) ** 0.5


def best(queries: pa.Table, members: pa.Table, nearest: int) -> tuple[list[int], list[int], list[float]]:
    """(query, member, cosine) of the nearest members of each query in the leaves it reaches, ties to the smaller id."""
    of = lambda t: (t["vec_id"].to_numpy(), normalised(np.array(t["vector"].combine_chunks().flatten(), np.float64).reshape(len(t), -1)))
    members = members.sort_by("leaf")
    (asked, q), (ids, m) = of(queries), of(members)
    filled, starts = np.unique(members["leaf"].to_numpy(), return_index=True)
    places = dict(zip(filled.tolist(), map(slice, starts.tolist(), [*starts[1:].tolist(), len(ids)])))
    out: tuple[list[int], list[int], list[float]] = [], [], []
    for i, row, leaves in zip(asked.tolist(), q, queries["leaves"].to_pylist()):
        rough = np.full(len(ids), -2.0)
        for leaf in leaves:
            if leaf in places:
                rough[places[leaf]] = m[places[leaf]] @ row
        rough[ids == i] = -2
        # Equal vectors must get equal scores, so those that can be among the nearest are summed alike.
        close = np.flatnonzero((rough >= np.partition(rough, -nearest)[-nearest] - 1e-9 if len(rough) > nearest else True) & (rough > -2))
        exact = (m[close] * row).sum(axis=1)
        order = np.lexsort((ids[close], -exact))[:nearest]
        out[0].extend([i] * len(order))
        out[1].extend(ids[close][order].tolist())
        out[2].extend(exact[order].tolist())
    return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest `vectors` (vec_id, vector) of each of `queries` (the same columns).

    A vector with the id of the query is not its neighbour. Rows without id, and vectors that are null,
    zero or not finite throughout, take no part. Repeated rows of one id count as one neighbour. All
    vectors need the same number of components.
    """

    def clean(rows: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(usable(batch.column("vector").to_pylist()), pa.bool_()))

        return rows.filter("vec_id is not null").selectExpr("cast(vec_id as long) as vec_id", "cast(vector as array<double>) as vector").mapInArrow(run, "vec_id long, vector array<double>")

    vectors, queries = written(clean(vectors)), clean(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if not len(sample):
        return queries.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0D as score").filter("false")
    size = vectors.count()
    forest = vectors.sparkSession.sparkContext.broadcast(Forest(normalised(np.array(sample["vector"].to_pylist())), size))

    def to_groups(rows: DataFrame, find) -> DataFrame:
        """(vec_id, vector, group, leaves): each row of `rows` once for each group with leaves that `find` gives for its vector and column `nearest`."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees = forest.value
            for batch in batches:
                for at in range(0, batch.num_rows, trees.at_once()):
                    piece = batch.slice(at, trees.at_once())
                    reached = find(trees, normalised(np.array(piece.column("vector").to_pylist())), piece.column("nearest").to_numpy())
                    grouped = [[(group, list(leaves)) for group, leaves in groupby(sorted(r), trees.group)] for r in reached]
                    row = pa.array([i for i, groups in enumerate(grouped) for _ in groups], pa.int64())
                    columns = zip(*(g for groups in grouped for g in groups)) if len(row) else ([], [])
                    yield pa.RecordBatch.from_arrays([*(c.take(row) for c in piece.columns[:2]), *map(pa.array, columns, (pa.int64(), pa.list_(pa.int64())))], names=["vec_id", "vector", "group", "leaves"])

        return rows.select("vec_id", "vector", "nearest").mapInArrow(run, "vec_id long, vector array<double>, group long, leaves array<long>")

    own = lambda trees, x, _: trees.leaves(x).tolist()
    # A vector has one leaf in each tree.
    indexed = written(to_groups(vectors.withColumn("nearest", F.lit(0.0)), own)).selectExpr("vec_id", "vector", "group", "leaves[0] as leaf")
    held = indexed.groupBy("group").count().collect()  # at most one row for each group
    parts = vectors.sparkSession.createDataFrame([(r["group"], 1 + r["count"] // PART) for r in held], "group long, parts long")
    members = indexed.join(F.broadcast(parts), "group").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = best(left, right, nearest) if len(left) and len(right) else ([], [], [])
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())], names=["query_id", "vec_id", "score"])

    def compared(reached: DataFrame) -> DataFrame:
        asked = reached.join(F.broadcast(parts), "group").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
        return asked.groupBy("group", "part").cogroup(members.groupBy("group", "part")).applyInArrow(compare, "query_id long, vec_id long, score double")

    def ranked(found: DataFrame) -> DataFrame:
        pairs = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return pairs.selectExpr("query_id", "row_number() over (partition by query_id order by score desc, vec_id) as rank", "vec_id", "score").filter(f"rank <= {nearest}")

    queries = written(queries)
    first = written(ranked(compared(to_groups(queries.withColumn("nearest", F.lit(0.0)), own))))
    # With fewer neighbours than asked for, everything is in reach.
    known = first.groupBy("query_id").agg(F.min("score").alias("lowest"), F.count("*").alias("found"))
    reach = F.when(F.col("found") >= nearest, F.col("lowest")).otherwise(F.lit(float("-inf")))
    further = queries.join(known, queries["vec_id"] == known["query_id"], "left").select("vec_id", "vector", reach.alias("nearest"))
    return ranked(first.drop("rank").unionByName(compared(to_groups(further, lambda trees, x, lowest: trees.within(x, lowest)))))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The nearest embeddings of every fiftieth one."""
    vectors = table(spark, base, "embeddings").selectExpr("vec_id", "embedding as vector")
    return nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))
