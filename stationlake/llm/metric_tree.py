"""The vectors with the largest inner products, exactly, through M-trees.

An inner product is no distance, but one more component makes it one: with M the largest length, every
vector x gets sqrt(M^2 - |x|^2) and every query 0. Then |q - x|^2 = |q|^2 + M^2 - 2 q.x, so the nearest
vectors are those with the largest inner products.

Vectors are grouped by the nearest of a bounded number of pivots, and each group is cut into trees of
bounded size. A tree's nodes are pages of entries; an entry knows its distance from the page's routing
vector and, above the leaves, the radius that covers all below it. Queries search a tree in blocks:
the node that may hold the nearest vector is opened first, and only for the queries that its bound
does not rule out; the triangle inequality over the stored distances rules out entries before their
distance is computed. Each query first searches the tree that its own vector is in. What it finds
there is its limit for the other trees, and it only visits those whose group reaches within the limit.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.session import checkpoint_root

TREE_ROWS = 4_096
LEAF_ENTRIES = 512
BRANCHES = 12
QUERY_ROWS = 512
#: Groups at most; their pivots are sent to every task.
PIVOTS = 256
#: Tasks that search at most; each takes its trees one after the other.
TASKS = 20_000
#: Sums of products are exact in doubles below this.
EXACT = 2.0**53


@dataclass
class Node:
    """``points`` are the entries' vectors, ``apart`` their distances from this node's routing vector."""

    points: np.ndarray
    apart: np.ndarray
    ids: np.ndarray | None = None  # of a leaf's vectors
    radii: np.ndarray | None = None  # of the nodes below
    below: list[Node] | None = None


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((points**2).sum(1)[:, None] + (others**2).sum(1) - 2 * points @ others.T, 0))


def build(ids: np.ndarray, points: np.ndarray, routing: np.ndarray, rng: np.random.Generator) -> Node:
    """A tree over vectors that have their extra component."""
    apart = np.linalg.norm(points - routing, axis=1)
    if len(ids) <= LEAF_ENTRIES or apart.min() == apart.max():
        return Node(points, apart, ids=ids)
    pivots = points[np.append(rng.choice(len(ids), BRANCHES, replace=False), [apart.argmin(), apart.argmax()])]
    own = distances(points, pivots).argmin(1)
    used = np.unique(own)
    if len(used) == 1:
        return Node(points, apart, ids=ids)
    below = [build(ids[own == i], points[own == i], pivots[i], rng) for i in used]
    radii = np.array([np.linalg.norm(points[own == i] - pivots[i], axis=1).max() for i in used])
    return Node(pivots[used], np.linalg.norm(pivots[used] - routing, axis=1), radii=radii, below=below)


class Search:
    """The best ``k`` of one tree for a block of queries that have their extra component.

    Only products of at least ``least`` count. ``own_ids`` are left out of their own query's results.
    Found are ``owners`` (rows of the block), ``ids`` and ``scores``, by owner, best first, ties by smaller id.
    """

    def __init__(self, root: Node, own_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        self.own_ids, self.queries, self.least, self.k = own_ids, queries, least.copy(), k
        self.owners, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.lengths = (queries**2).sum(1)
        self.longest = float(root.points[0] @ root.points[0])  # the same for every vector
        everyone = np.arange(len(queries))
        queue: list[tuple] = [(0.0, 0, root, everyone, np.zeros(len(queries)), None)]
        opened = 0
        while queue:
            _, _, node, asking, bounds, apart = heapq.heappop(queue)
            limits = self.limits(asking)
            open_to = bounds <= limits
            if not open_to.any():
                continue
            asking, limits = asking[open_to], limits[open_to]
            possible = np.ones((len(asking), len(node.points)), bool)
            if apart is not None:
                reach = 0 if node.radii is None else node.radii
                possible = np.abs(apart[open_to][:, None] - node.apart) - reach <= limits[:, None]
            near = np.flatnonzero(possible.any(0))
            products = queries[asking] @ node.points[near].T
            if node.below is None:
                self.take(asking, node.ids[near], products, possible[:, near])
                continue
            apart = np.sqrt(np.maximum(self.lengths[asking][:, None] + self.longest - 2 * products, 0))
            for at, entry in enumerate(near):
                bounds = np.maximum(apart[:, at] - node.radii[entry], 0)
                some = possible[:, entry] & (bounds <= limits)
                if some.any():
                    opened += 1
                    heapq.heappush(queue, (bounds[some].min(), opened, node.below[entry], asking[some], bounds[some], apart[some, at]))

    def limits(self, asking: np.ndarray) -> np.ndarray:
        """Distances beyond which nothing can enter, with room for rounding."""
        room = 1e-6 * (1 + np.sqrt(self.lengths[asking]) + np.sqrt(self.longest))
        return np.sqrt(np.maximum(self.lengths[asking] + self.longest - 2 * self.least[asking], 0)) + room

    def take(self, asking: np.ndarray, ids: np.ndarray, products: np.ndarray, possible: np.ndarray) -> None:
        enters = possible & (products >= self.least[asking][:, None]) & (ids != self.own_ids[asking][:, None])
        if len(ids) > self.k and np.count_nonzero(enters) > self.k * len(asking):
            enters &= products >= np.partition(np.where(enters, products, -np.inf), -self.k, axis=1)[:, [-self.k]]
        rows, columns = np.nonzero(enters)
        if not len(rows):
            return
        owners = np.append(self.owners, asking[rows])
        ids, scores = np.append(self.ids, ids[columns]), np.append(self.scores, products[rows, columns])
        order = np.lexsort((ids, -scores, owners))
        owners, ids, scores = owners[order], ids[order], scores[order]
        rank = np.arange(len(owners)) - np.searchsorted(owners, owners)
        best = rank < self.k
        self.owners, self.ids, self.scores = owners[best], ids[best], scores[best]
        last = rank == self.k - 1
        self.least[owners[last]] = scores[last]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` other vectors with the largest inner products for each query: ``query_id, rank, vec_id, score``.

    Vectors are arrays of whole numbers; shorter ones count as ending in zeros. Rows without an id, and
    vectors that are null or hold a null, take no part. Every row but the query's own is a candidate, so
    with fewer rows than ``k`` all are returned. Ties go to the smaller id. A row that occurs several
    times counts once. Different vectors with the same id are all candidates for others; where they
    ask, their matches are ranked together. Sums of squares of 2^53 and more are refused.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())).distinct().checkpoint()
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest, width, n = rows.agg(F.max(square), F.max(F.size("vector")), F.count("*")).first()
    if (longest or 0) >= EXACT:
        raise ValueError("the vectors are too long for exact inner products")
    width = (width or 0) + 1

    def matrix(column: pa.Array, extra: bool = True) -> np.ndarray:
        """The vectors with their extra component, which is 0 in queries."""
        out = np.zeros((len(column), width))
        out[np.arange(width) < np.diff(column.offsets.to_numpy())[:, None]] = column.flatten().to_numpy()
        if extra:
            out[:, -1] = np.sqrt(np.maximum(longest - (out**2).sum(1), 0))
        return out

    sample = rows.select("vector").orderBy(F.xxhash64("id", "vector")).limit(min(PIVOTS, 1 + n // TREE_ROWS)).toArrow()
    pivots = matrix(sample.column(0).combine_chunks()) if n else np.zeros((1, width))

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = distances(matrix(batch.column(1)), pivots)
            nearest = apart.argmin(1)
            group, reach = pa.array(nearest.astype(np.int32)), pa.array(apart[np.arange(len(apart)), nearest])
            yield pa.RecordBatch.from_arrays([*batch.columns, group, reach], names=[*batch.schema.names, "group", "reach"])

    placed = rows.mapInArrow(grouped, "id long, vector array<double>, asks boolean, group int, reach double")
    sizes = placed.groupBy("group").agg(F.count("*").alias("n"), F.max("reach").alias("radius")).orderBy("group").collect()
    groups = np.array([r["group"] for r in sizes], np.int64)
    radii = np.array([r["radius"] for r in sizes], float)
    cuts = [-(-r["n"] // TREE_ROWS) for r in sizes]
    firsts = np.cumsum([0, *cuts])
    ranges = spark.createDataFrame(
        [(int(g), int(first), int(cut)) for g, first, cut in zip(groups, firsts, cuts)], "group int, first long, cuts long"
    )
    tasks = int(min(max(firsts[-1], 1), TASKS))
    in_tree = F.col("first") + F.pmod(F.xxhash64("id", "vector"), F.col("cuts"))
    planted = placed.join(F.broadcast(ranges), "group").select(in_tree.alias("tree"), "id", "vector", "asks")

    def by_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Batches cut where the next tree begins."""
        for batch in batches:
            trees = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.diff(trees, prepend=-1))
            for start, end in zip(starts, np.append(starts[1:], len(trees))):
                yield int(trees[start]), batch.slice(start, end - start)

    def grown(ids: list[np.ndarray], points: list[np.ndarray]) -> Node:
        points = np.concatenate(points)
        return build(np.concatenate(ids), points, points.mean(0), np.random.default_rng(0))

    def search_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each query finds in its own tree, and the groups that may hold more."""

        def answers(tree: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            root = grown([p.column(1).to_numpy() for p in parts], [matrix(p.column(2)) for p in parts])
            asked = pa.Table.from_batches(parts)
            for block in asked.filter(asked.column("asks")).combine_chunks().to_batches(QUERY_ROWS):
                ids, queries = block.column(1).to_numpy(), matrix(block.column(2), extra=False)
                found = Search(root, ids, queries, np.full(len(ids), -np.inf), k)
                within = distances(queries, pivots[groups]) - radii <= found.limits(np.arange(len(ids)))[:, None]
                ends = np.searchsorted(found.owners, np.arange(len(ids) + 1)).astype(np.int32)
                reach = np.append(0, np.cumsum(within.sum(1))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column(0), block.column(1), block.column(2), pa.array(found.least),
                        pa.ListArray.from_arrays(reach, groups[np.nonzero(within)[1]].astype(np.int32)),
                        pa.ListArray.from_arrays(ends, found.ids),
                        pa.ListArray.from_arrays(ends, np.rint(found.scores).astype(np.int64)),
                    ],
                    names=["own_tree", "id", "vector", "least", "groups", "ids", "scores"],
                )

        current, parts = -1, []
        for tree, part in by_tree(batches):
            if tree != current and parts:
                yield from answers(current, parts)
                parts = []
            current = tree
            parts.append(part)
        if parts:
            yield from answers(current, parts)

    def search_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What queries find in other trees; a tree's vectors come before its queries."""
        current, root, ids, points = -1, None, [], []
        for tree, part in by_tree(batches):
            if tree != current:
                current, root, ids, points = tree, None, [], []
            asks = part.column(3).to_numpy(zero_copy_only=False)
            planted_here = part.slice(0, int(np.count_nonzero(~asks)))
            if len(planted_here):
                ids.append(planted_here.column(1).to_numpy())
                points.append(matrix(planted_here.column(2)))
            for start in range(len(planted_here), len(part), QUERY_ROWS):
                root = root or grown(ids, points)
                block = part.slice(start, QUERY_ROWS)
                own = block.column(1).to_numpy()
                found = Search(root, own, matrix(block.column(2), extra=False), block.column(4).to_numpy(), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[found.owners]), pa.array(found.ids), pa.array(np.rint(found.scores).astype(np.int64))],
                    names=["query_id", "vec_id", "score"],
                )

    def together(table: DataFrame) -> DataFrame:
        return table.repartitionById(tasks, (F.col("tree") % tasks).cast("int"))

    own = together(planted).sortWithinPartitions("tree").mapInArrow(
        search_own,
        "own_tree long, id long, vector array<double>, least double, groups array<int>, ids array<long>, scores array<long>",
    ).checkpoint()
    visits = (
        own.select("own_tree", "id", "vector", "least", F.explode("groups").alias("group"))
        .join(F.broadcast(ranges), "group")
        .withColumn("tree", F.explode(F.sequence("first", F.col("first") + F.col("cuts") - 1)))
        .where("tree <> own_tree")
        .select("tree", "id", "vector", F.lit(True).alias("asks"), "least")
    )
    meetings = planted.withColumn("asks", F.lit(False)).withColumn("least", F.lit(0.0)).unionByName(visits)
    elsewhere = together(meetings).sortWithinPartitions("tree", "asks").mapInArrow(search_others, "query_id long, vec_id long, score long")
    at_home = own.select(F.col("id").alias("query_id"), F.explode(F.arrays_zip("ids", "scores")).alias("x")).select("query_id", F.col("x.ids").alias("vec_id"), F.col("x.scores").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return at_home.unionByName(elsewhere).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
