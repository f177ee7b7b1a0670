"""Hard negatives: vectors of another label that come close to an anchor, though not as close as its own kind.

An anchor's positives are the nearest rows of its label.  For each positive, the
negatives are the nearest rows of other labels whose score lies in a window below
the positive's.  Scores are inner products of whole numbers, so they are exact.

One more component makes all vectors equally long; then a score tells a distance,
and a window of scores is an annulus around the anchor.  Vectors hang in trees: a
node has several split points, each vector goes to the nearest of them, and every
split point keeps the range of its distances to the vectors of each sibling.  Where
such a range can't meet the annulus, the sibling is left out.  What remains is
compared in full, in leaves, and an annulus shrinks as better rows are found.

The first node is shared: its split points deal all vectors into cells, and an anchor
is sent to the cells that its annulus can meet.  Cells are cut into blocks of bounded
size, each with a tree of its own, so a frequent label or a dense region is many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auctionlens.sources.workspace import materialize

#: A component is floor(SCALE * x); larger ones than LIMIT would not give exact products.
SCALE, LIMIT = 256, 1 << 20
POSITIVES, NEGATIVES = 5, 10
#: Least and greatest share of the positive's score, in hundredths.
WINDOW = (30, 90)
CELLS, WAYS, LEAF = 32, 8, 128
BLOCK, QUERY_BLOCK = 16_384, 8_192
#: Distances are rounded; ranges are widened by this much.
SLACK = 1e-3
NONE = -(1 << 62)


class Queries(NamedTuple):
    """Anchors with their windows: scores from `low` to `high`, of the anchor's label if `same`, else of others."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool


def distances(queries: np.ndarray, points: np.ndarray, longest: float) -> np.ndarray:
    """Distance of each query from each point, as if all points had the length whose square is `longest`."""
    squares = (queries**2).sum(axis=1)[:, None] + longest - 2 * queries @ points.T
    return np.sqrt(np.maximum(squares, 0))


def between(points: np.ndarray, others: np.ndarray, longest: float) -> np.ndarray:
    """Distances among points that were all made equally long."""
    own, other = (np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0)) for x in (points, others))
    return np.sqrt(np.maximum(2 * longest - 2 * (points @ others.T + own[:, None] * other), 0))


def meets(away: np.ndarray, near: np.ndarray, far: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether an annulus from `near` to `far` can hold vectors at `low` to `high` from each split point.

    `away` has the distance of each query from each split point.
    """
    fits = (away - far[:, None] <= high + SLACK) & (away + far[:, None] >= low - SLACK) & (near[:, None] - away <= high + SLACK)
    return fits.all(axis=1)


class HyperplaneTree:
    """Vectors of one block, in a tree whose nodes keep split points and the ranges of their distances to all siblings."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, longest: float):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors, self.longest = ids[order], labels[order], vectors[order], longest
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        points = self.vectors[rows]
        picked = [0]
        away = between(points, points[:1], self.longest)
        while len(picked) < WAYS and away.min(axis=1).max() > SLACK:
            picked.append(int(away.min(axis=1).argmax()))
            away = np.column_stack([away, between(points, points[picked[-1:]], self.longest)])
        if len(picked) == 1:
            return (rows,)
        nearest = away.argmin(axis=1)
        children = [np.flatnonzero(nearest == child) for child in range(len(picked))]
        ranges = [(away[own].min(axis=0), away[own].max(axis=0)) for own in children]
        return points[picked], ranges, [self._grow(rows[own]) for own in children]

    def search(self, queries: Queries, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query number, id, score) of each query's `most` best rows here, ties to smaller ids."""
        self.queries, self.most, self.compared = queries, most, 0
        self.lengths = (queries.vectors**2).sum(axis=1) + self.longest
        self.near = np.sqrt(np.maximum(self.lengths - 2.0 * np.minimum(queries.high, self.lengths), 0))
        self.best = np.full((len(queries.ids), most), NONE)
        self._visit(self.root, np.arange(len(queries.ids)))
        query, place = np.nonzero(self.best != NONE)
        keys = self.best[query, place]
        return query, self.ids[len(self.ids) - 1 - keys % len(self.ids)], keys // len(self.ids)

    def _far(self, some: np.ndarray) -> np.ndarray:
        worst = self.best[some, -1]
        low = np.maximum(self.queries.low[some], np.where(worst == NONE, NONE, worst // len(self.ids)))
        return np.sqrt(np.maximum(self.lengths[some] - 2.0 * low, 0))

    def _visit(self, node: tuple, some: np.ndarray) -> None:
        if len(node) == 1:
            self._compare(node[0], some)
            return
        points, ranges, children = node
        away = distances(self.queries.vectors[some], points, self.longest)
        for (low, high), child in zip(ranges, children):
            left = meets(away, self.near[some], self._far(some), low, high)
            if left.any():
                self._visit(child, some[left])

    def _compare(self, rows: np.ndarray, some: np.ndarray) -> None:
        asked = self.queries
        for rows in np.array_split(rows, -(-len(rows) // (4 * LEAF)) or 1):
            self.compared += len(rows) * len(some)
            scores = (asked.vectors[some] @ self.vectors[rows].T).astype(np.int64)
            good = (scores >= asked.low[some, None]) & (scores <= asked.high[some, None])
            good &= (self.labels[rows] == asked.labels[some, None]) == asked.same
            good &= self.ids[rows] != asked.ids[some, None]
            # One number orders by score, then by smaller id: rows are numbered by id.
            keys = np.where(good, scores * len(self.ids) + (len(self.ids) - 1 - rows), NONE)
            better = np.flatnonzero(keys.max(axis=1) > self.best[some, -1])
            both = np.column_stack([self.best[some[better]], keys[better]])
            self.best[some[better]] = -np.sort(-np.partition(both, -self.most, axis=1)[:, -self.most :], axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(column.value_lengths())
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = np.asarray(column.flatten())
    return out


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector of whole numbers) of the rows of `vectors` (vec_id, embedding, label) that take part.

    Left out are rows with a null id, label or vector, with a null or non-finite
    component, or one of 4,096 or more, whose products would not be exact.
    """
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(SCALE * x))
    good = F.forall(F.col("embedding").cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT / SCALE))
    return vectors.where("vec_id is not null and label is not null and embedding is not null").where(good).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector.cast("array<int>").alias("vector"))


class Cells:
    """All vectors dealt to the nearest of `CELLS` split points, with the ranges of distances between points and cells."""

    def __init__(self, vectors: DataFrame):
        square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
        self.size, self.longest = vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(square), F.lit(0))).first()
        picked = vectors.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(CELLS)
        self.points = _matrix(picked.toArrow()["vector"], self.size)
        self.vectors = materialize(self._dealt(vectors), "cells")
        self.low, self.high, self.rows = self._ranges()

    def _dealt(self, vectors: DataFrame) -> DataFrame:
        points, size, longest = self.points, self.size, self.longest

        def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                away = between(_matrix(batch["vector"], size), points, longest)
                cells = away.argmin(axis=1) if batch.num_rows else np.empty(0, np.int64)
                yield batch.append_column("cell", pa.array(cells.astype(np.int32))).append_column("away", pa.FixedSizeListArray.from_arrays(pa.array(away.ravel()), max(len(points), 1)).cast(pa.list_(pa.float64())))

        return vectors.mapInArrow(deal, "vec_id bigint, label bigint, vector array<int>, cell int, away array<double>")

    def _ranges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Least and greatest distance of each cell's vectors from each split point, and the rows of each cell."""
        low, high, rows = np.full((CELLS, len(self.points)), np.inf), np.full((CELLS, len(self.points)), -np.inf), np.zeros(CELLS, np.int64)
        each = [f(F.col("away")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(len(self.points))]
        for row in self.vectors.groupBy("cell").agg(F.count("*").alias("rows"), *each).collect():
            low[row.cell], high[row.cell], rows[row.cell] = row[2 : 2 + len(self.points)], row[2 + len(self.points) :], row.rows
        return low, high, rows

    def route(self, queries: DataFrame, home: bool = False) -> DataFrame:
        """`queries` (query_id, positive_id, label, vector, low, high), once for each cell that can hold what they ask for.

        With `home`, only for the cell that their own vector belongs to.
        """
        points, size, longest, lows, highs, rows = self.points, self.size, self.longest, self.low, self.high, self.rows

        def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                vectors = _matrix(batch["vector"], size)
                low, high = (np.asarray(batch[x]).astype(float) for x in ("low", "high"))
                away, square = distances(vectors, points, longest), (vectors**2).sum(axis=1) + longest
                near, far = (np.sqrt(np.maximum(square - 2 * x, 0)) for x in (np.minimum(high, square), np.maximum(low, -square)))
                own = between(vectors, points, longest).argmin(axis=1)
                for cell in np.flatnonzero(rows):
                    sent = np.flatnonzero(own == cell if home else meets(away, near, far, lows[cell], highs[cell]))
                    yield batch.take(pa.array(sent)).append_column("cell", pa.array(np.full(len(sent), cell, np.int32)))

        return queries.mapInArrow(choose, f"{QUERY}, cell int")

    def search(self, queries: DataFrame, same: bool, most: int, home: bool = False) -> DataFrame:
        """(query_id, positive_id, rank, vec_id, score): each query's `most` best rows of its label, or of other labels."""
        routed = materialize(self.route(queries, home), "routed-anchors")
        asked = {row.cell: -(-row["count"] // QUERY_BLOCK) for row in routed.groupBy("cell").count().collect()}
        blocks = [(cell, int(-(-rows // BLOCK)), asked[cell]) for cell, rows in enumerate(self.rows) if cell in asked]
        plan = F.broadcast(queries.sparkSession.createDataFrame(blocks, "cell int, blocks int, parts int"))
        size, longest = self.size, self.longest

        def spread(rows: DataFrame, own: str, own_id: str, other: str, every: str) -> DataFrame:
            dealt = F.pmod(F.xxhash64(own_id, "vector"), F.col(every)).cast("int").alias(own)
            copies = F.explode(F.expr(f"sequence(0, {'parts' if every == 'blocks' else 'blocks'} - 1)")).alias(other)
            return rows.join(plan, "cell").select("*", dealt, copies).drop("blocks", "parts")

        some = spread(self.vectors.drop("away"), "block", "vec_id", "part", "blocks").groupBy("cell", "block", "part")
        anchors = spread(routed, "part", "query_id", "block", "parts").groupBy("cell", "block", "part")

        def find(held: pa.Table, asking: pa.Table) -> pa.Table:
            query = vec_id = score = np.empty(0, np.int64)
            if held.num_rows and asking.num_rows:
                tree = HyperplaneTree(*(held[x].to_numpy() for x in ("vec_id", "label")), _matrix(held["vector"], size), longest)
                ids, labels, low, high = (asking[x].to_numpy() for x in ("query_id", "label", "low", "high"))
                query, vec_id, score = tree.search(Queries(ids, labels, _matrix(asking["vector"], size), low, high, same), most)
            keys = asking.select(["query_id", "positive_id"]).take(pa.array(query))
            return keys.append_column("vec_id", pa.array(vec_id)).append_column("score", pa.array(score))

        found = some.cogroup(anchors).applyInArrow(find, "query_id bigint, positive_id bigint, vec_id bigint, score bigint")
        rank = F.row_number().over(Window.partitionBy("query_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
        return found.select("query_id", "positive_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= most)


QUERY = "query_id bigint, positive_id bigint, label bigint, vector array<int>, low bigint, high bigint"


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all anchors.

    `vectors` has vec_id, embedding and label; `usable` says which rows take part.
    `is_anchor` is a condition on vec_id.  Ties go to the smaller id.  An anchor's
    own id is never its positive; if anchors repeat an id, the row with the smallest
    label and vector speaks for it.  Other repeated rows count one by one.  Vectors
    that are shorter than others count as ending in zeros.  A positive without any
    row in its window, as when its score is negative, gives no rows.
    """
    rows = materialize(usable(vectors), "whole-vectors")
    cells = Cells(rows)
    least, most = (F.lit(x).cast("long") for x in (NONE, -NONE))
    anchors = rows.where(is_anchor).groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.struct("label", "vector")).alias("own")).select("query_id", F.lit(0).cast("long").alias("positive_id"), "own.*", least.alias("low"), most.alias("high"))
    anchors = materialize(anchors, "anchors")
    # What an anchor's own cell has tells how near the others must be.
    at_home = cells.search(anchors, True, positives, home=True).where(F.col("rank") == positives).select("query_id", F.col("score").alias("reached"))
    bounded = anchors.join(at_home, "query_id", "left").select("query_id", "positive_id", "label", "vector", F.coalesce("reached", "low").alias("low"), "high")
    found = materialize(cells.search(bounded, True, positives), "positives").select("query_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), F.monotonically_increasing_id().alias("pair"))
    found = materialize(found, "positive-pairs")
    lowest, highest = F.expr(f"ceil({window[0]} * positive_score / 100.0)"), F.expr(f"floor({window[1]} * positive_score / 100.0)")
    pairs = anchors.select("query_id", "label", "vector").join(found, "query_id").select("query_id", F.col("pair").alias("positive_id"), "label", "vector", lowest.cast("long").alias("low"), highest.cast("long").alias("high")).where("low <= high")
    mined = cells.search(pairs, False, negatives).withColumnRenamed("positive_id", "pair")
    return mined.join(found.drop("query_id"), "pair").select(F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
