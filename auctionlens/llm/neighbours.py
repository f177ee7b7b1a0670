"""Nearest vectors by largest inner product, searched in a low-dimensional projection.

One more component makes all vectors equally long, after which the largest
inner product is the smallest distance.  Vectors are projected to a few
dimensions by a matrix of normal numbers, where a distance is the true one times
a chi-square variable.  Every block of vectors has a kd-tree over its projections.
A query takes the tree's leaves in order of projected distance.  Of their vectors it
verifies by the true measure those that a chi-square test leaves: a vector nearer
than the worst of its best would be as near in the projection with a probability of
`SURE`.  It stops at the first leaf that fails the test as a whole.

Queries and vectors are dealt into blocks of bounded size, and each pair of
blocks is a task of its own; the best of all blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auctionlens.sources.tables import read_table
from auctionlens.sources.workspace import materialize

DIMENSIONS = 24
LEAF = 32
SURE = 0.9
BLOCK, QUERY_BLOCK = 16_384, 2_048
#: Leaves that a query takes first; each time it takes twice as many.
STEP = 8
SLACK = 1e-12


def chi_square_quantile(sure: float, dimensions: int = DIMENSIONS) -> float:
    """Below this, a chi-square variable of an even number of `dimensions` stays with probability `sure`."""
    low, high = 0.0, 1_000.0
    for _ in range(100):
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (middle, high) if 1 - above < sure else (low, middle)
    return high


class ProjectionTree:
    """A kd-tree over the projections of one block of vectors; `longest` is at least the length of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, seed: int = 7):
        size = vectors.shape[1]
        self.longest = longest
        self.matrix = np.random.default_rng(seed).standard_normal((size + 1, DIMENSIONS))
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        points = np.column_stack([vectors, rest]) @ self.matrix
        leaves, waiting = [], [np.arange(len(ids))]
        while waiting:
            rows = waiting.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            axis = np.argmax(np.ptp(points[rows], axis=0))
            middle = len(rows) // 2
            rows = rows[np.argpartition(points[rows, axis], middle)]
            waiting += [rows[:middle], rows[middle:]]
        order = np.concatenate(leaves)
        self.ids, self.vectors, self.points = ids[order], vectors[order], points[order]
        self.squares = (self.points**2).sum(axis=1)
        self.verified = 0
        self.ends = np.cumsum([len(rows) for rows in leaves])
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.low = np.minimum.reduceat(points[order], self.starts)
        self.high = np.maximum.reduceat(points[order], self.starts)

    def search(self, query_id: int, query: np.ndarray, most: int, sure: float = SURE) -> tuple[np.ndarray, np.ndarray]:
        """(ids, inner products) of the `most` best found, not counting vectors of the query's own id."""
        point = query @ self.matrix[:-1]
        away = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        bounds = (away**2).sum(axis=1)
        order = np.argsort(bounds, kind="stable")
        enough, base = chi_square_quantile(sure), float(query @ query) + self.longest**2
        ids, scores = np.empty(0, np.int64), np.empty(0)
        away = self.squares - 2 * (self.points @ point) + point @ point
        at, step = 0, STEP
        while at < len(order):
            reach = enough * (base - 2 * scores[-1]) if len(ids) == most else np.inf
            if bounds[order[at]] > reach:
                break
            rows = np.concatenate([np.arange(self.starts[leaf], self.ends[leaf]) for leaf in order[at : at + step]])
            rows = rows[away[rows] <= reach]
            rows = rows[self.ids[rows] != query_id]
            self.verified += len(rows)
            if len(ids) == most:
                # A matrix product is fast but rounds by place; what it leaves is scored alike everywhere.
                rows = rows[self.vectors[rows] @ query >= scores[-1] - SLACK * base]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, (self.vectors[rows] * query).sum(axis=1)])
            best = np.lexsort((ids, -scores))[:most]
            ids, scores = ids[best], scores[best]
            # The further away, the less each leaf adds.
            at, step = at + step, 2 * step
        return ids, scores


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector of double, length) of the vectors that can be compared.

    Vectors that are null, zero, empty, without an id, or hold a null or
    non-finite component take no part; nor do those of another size than most.
    """
    vector = F.col("embedding").cast("array<double>")
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.where("vec_id is not null and embedding is not null").where(good).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), length.alias("length")).where("length > 0")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (sizes["size"] if sizes else 0))


def nearest(vectors: DataFrame, queries: DataFrame, most: int = 20, sure: float = SURE) -> DataFrame:
    """(query_id, rank, vec_id, score): the `most` vectors found with the largest inner product with each query.

    Both tables come from `usable`.  Scores are exact, in double precision;
    ties go to the smaller vec_id.  A query's own id isn't among its results;
    rows that repeat an id are candidates of their own.
    """
    size = vectors.agg(F.count("*").alias("rows"), F.max("length").alias("longest")).first()
    blocks, query_blocks = -(-size["rows"] // BLOCK) or 1, -(-queries.count() // QUERY_BLOCK) or 1
    longest = size["longest"] or 0.0

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(own_blocks)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other)).groupBy("block", "query_block")

    def search(some: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if some.num_rows and asked.num_rows:
            tree = ProjectionTree(some["vec_id"].to_numpy(), _matrix(some), longest)
            for query_id, query in zip(asked["vec_id"].to_pylist(), _matrix(asked)):
                ids, scores = tree.search(query_id, query, most, sure)
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    each = dealt(vectors, "block", blocks, "query_block", query_blocks).cogroup(dealt(queries, "query_block", query_blocks, "block", blocks))
    found = each.applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= most)


def _matrix(table: pa.Table) -> np.ndarray:
    return np.concatenate([np.asarray(chunk.flatten(), np.float64) for chunk in table["vector"].chunks]).reshape(table.num_rows, -1)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every embedding whose vec_id is divisible by 20."""
    vectors = materialize(usable(read_table(spark, sf_dir, "embeddings")), "vectors")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
