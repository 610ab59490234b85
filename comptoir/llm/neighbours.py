"""Approximate nearest neighbours with a hierarchical k-means tree.

The measure is the inner product.  Adding one coordinate that lifts every
vector to the length of the longest makes the largest inner product the
smallest Euclidean distance, so k-means applies.  The tree is fitted on a bounded
sample; every row is then placed in its leaf.

A query descends best bin first: a priority queue holds the nodes seen so far,
nearest centre first, and the nearest one is opened next, wherever it is in the
tree.  How many leaves to visit is calibrated: for some queries the true
neighbours are found by brute force, and visits widen until ``RECALL`` of them
lie in visited leaves.  The vectors of a leaf are compared with all queries that
visit it at once, in blocks of bounded size.

Equal vectors are one row in the index, with the few smallest ids that could
ever be returned, so a vector repeated millions of times costs nothing extra.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.session import materialize

SAMPLE_ROWS = 20_000
BRANCHES = 8
LEAF_SAMPLE = 64
CALIBRATION_QUERIES = 200
RECALL = 0.96
BLOCK_ROWS = 8192


class Tree:
    """Centres of all nodes, root first; ``children[n]`` is empty for a leaf."""

    def __init__(self, sample: np.ndarray):
        self.centres, self.children = [sample.mean(0)], [np.zeros(0, int)]
        self.random = np.random.default_rng(11)
        pending = [(0, sample)]
        while pending:
            node, rows = pending.pop()
            if len(rows) <= LEAF_SAMPLE:
                continue
            centres, nearest = self.split(rows)
            if len(centres) < 2:
                continue
            self.children[node] = np.arange(len(self.centres), len(self.centres) + len(centres))
            for i, centre in enumerate(centres):
                pending.append((len(self.centres), rows[nearest == i]))
                self.centres.append(centre)
                self.children.append(np.zeros(0, int))
        self.centres = np.array(self.centres)

    def split(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centres = np.unique(rows[self.random.choice(len(rows), BRANCHES, replace=False)], axis=0)
        for _ in range(12):
            nearest = distances(rows, centres).argmin(1)
            used = np.unique(nearest)
            centres = np.array([rows[nearest == i].mean(0) for i in used])
        return centres, distances(rows, centres).argmin(1)

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        found, pending = np.zeros(len(rows), np.int32), [(0, np.arange(len(rows)))]
        while pending:
            node, at = pending.pop()
            if len(self.children[node]) == 0:
                found[at] = node
                continue
            nearest = distances(rows[at], self.centres[self.children[node]]).argmin(1)
            pending += [(child, at[nearest == i]) for i, child in enumerate(self.children[node]) if (nearest == i).any()]
        return found

    def leaves_by_nearness(self, query: np.ndarray, visits: int) -> list[int]:
        queue, found = [(0.0, 0)], []
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            children = self.children[node]
            if len(children) == 0:
                found.append(node)
                continue
            for distance, child in zip(distances(query[None], self.centres[children])[0], children):
                heapq.heappush(queue, (float(distance), int(child)))
        return found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists have equal lengths, as rows of doubles."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def unpacked(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def packed(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest scores of each row; of equal scores the first columns."""
    if scores.shape[1] <= k:
        return np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    least = np.take_along_axis(scores, top, 1).min(1, keepdims=True)
    tied = np.flatnonzero((scores >= least).sum(1) > k)
    top[tied] = np.argsort(-scores[tied], axis=1, kind="stable")[:, :k]
    return top


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(``id``, ``v``, ``square``) without null and zero vectors and those with
    null or non-finite components."""
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    return (vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull() & finite)
            .withColumn("square", square).where(F.col("square") > 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """(``query_id``, ``rank``, ``key``, ``score``): for each row of ``queries``
    the ``k`` rows of ``vectors`` with the largest inner product that the
    search finds, itself left out, nearest first, ties to the smaller key.

    Vectors that are null, all zero or hold null or non-finite components take no part,
    on either side.  With fewer than ``k`` others all of them are returned.
    All vectors must have the same number of components.
    """
    spark = vectors.sparkSession
    same = Window.partitionBy("v").orderBy("id")
    distinct = materialize(
        usable(vectors, key, vector).withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
        .groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids"), F.max("square").alias("square")), "neighbours")
    asked = usable(queries, key, vector)
    longest = distinct.agg(F.max("square")).first()[0]
    sample = distinct.select("v", F.xxhash64("v").alias("h")).orderBy("h").limit(SAMPLE_ROWS).select("v").toArrow()
    if len(sample) == 0:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")

    def lifted(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([rows, np.sqrt(np.maximum(longest - (rows * rows).sum(1), 0))])

    tree = spark.sparkContext.broadcast(Tree(lifted(matrix(sample["v"].combine_chunks()))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = matrix(batch.column("v"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tree.value.leaf_of(lifted(rows))), packed(rows), batch.column("ids")], ["leaf", "row", "ids"])

    index = materialize(distinct.select("v", "ids").mapInArrow(place, "leaf int, row binary, ids array<long>"),
                        "neighbours")
    visits = calibrated_visits(index, asked, tree, k)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = matrix(batch.column("v"))
                ways = [tree.value.leaves_by_nearness(np.append(row, 0.0), visits) for row in rows]
                at = np.repeat(np.arange(len(rows)), [len(w) for w in ways])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ways).astype(np.int32)), batch.column("id").take(pa.array(at)),
                     packed(rows).take(pa.array(at))], ["leaf", "query_id", "query"])

    probes = materialize(asked.select("id", "v").mapInArrow(visit, "leaf int, query_id long, query binary"), "neighbours")

    def compare(key_: tuple, rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "ids": [], "score": []})
        # Equal scores go to the smaller id.
        rows = rows.iloc[np.argsort([ids[0] for ids in rows["ids"]], kind="stable")]
        against, found = unpacked(rows["row"]), []
        for at in range(0, len(asking), 512):
            part = asking.iloc[at:at + 512]
            scores = unpacked(part["query"]) @ against.T
            top = best(scores, k + 1)
            found.append(pd.DataFrame({"query_id": np.repeat(part["query_id"].to_numpy(), top.shape[1]),
                                       "ids": rows["ids"].to_numpy()[top.ravel()],
                                       "score": np.take_along_axis(scores, top, 1).ravel()}))
        return pd.concat(found)

    # Leaves and their visitors are cut into blocks, every pair of which meets once.
    sizes = (index.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("row_blocks"))
             .join(probes.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("query_blocks")),
                   "leaf"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.floor(F.rand(3) * F.col(own)).cast("int")
        return (side.join(F.broadcast(sizes), "leaf").withColumn(own, mine)
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    cell = ["leaf", "row_blocks", "query_blocks"]
    met = (dealt(index, "row_blocks", "query_blocks").groupBy(*cell)
           .cogroup(dealt(probes, "query_blocks", "row_blocks").groupBy(*cell))
           .applyInPandas(compare, "query_id long, ids array<long>, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (met.select("query_id", "score", F.explode("ids").alias("id")).where(F.col("id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def calibrated_visits(index: DataFrame, asked: DataFrame, tree, k: int) -> int:
    """The fewest leaves to visit so that ``RECALL`` of the true neighbours of
    ``CALIBRATION_QUERIES`` queries, found by brute force, lie in them."""
    chosen = asked.select("v", F.xxhash64("id", F.lit(5)).alias("h")).orderBy("h").limit(CALIBRATION_QUERIES)
    rows = chosen.select("v").toArrow()
    if len(rows) == 0:
        return 1
    queries = matrix(rows["v"].combine_chunks())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = queries @ np.frombuffer(b"".join(batch.column("row").to_pylist()), float).reshape(len(batch), -1).T
                top = best(scores, k + 1)
                yield pa.RecordBatch.from_pydict({
                    "q": np.repeat(np.arange(len(queries), dtype=np.int32), top.shape[1]),
                    "score": np.take_along_axis(scores, top, 1).ravel(),
                    "leaf": np.asarray(batch.column("leaf"))[top.ravel()]})

    order = Window.partitionBy("q").orderBy(F.desc("score"), "leaf")
    truth = (index.select("row", "leaf").mapInArrow(scan, "q int, score double, leaf int")
             .withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).select("q", "leaf").toPandas())
    leaves = sum(len(c) == 0 for c in tree.value.children)
    needed = np.zeros(leaves + 1, np.int64)
    for q, own in truth.groupby("q")["leaf"]:
        way = {leaf: n for n, leaf in enumerate(tree.value.leaves_by_nearness(np.append(queries[q], 0.0), leaves), 1)}
        np.add.at(needed, [way[leaf] for leaf in own], 1)
    return int(np.searchsorted(np.cumsum(needed), RECALL * needed.sum()))
