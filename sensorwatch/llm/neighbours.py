"""Approximate nearest neighbours by largest inner product, over low-dimensional stable projections.

Queries are scaled to the length of the longest vector, which changes no order, and vectors get one more
coordinate that gives them that length too, so the largest inner product is the least distance.  A few Gaussian
projections keep distances up to a chi-square factor: a vector within distance d of a query has a squared
projected distance of at most d² times the chi-square quantile, with the quantile's probability.  A kd-tree
cuts the projected space into cells, each searched by its own tasks, and every cell into boxes.  A query
visits boxes in the order of their projected distance and verifies, by exact inner products, the vectors that
pass the stopping test: they could be, with probability CONFIDENCE, nearer than the worst neighbour so far.
It stops once no box is near enough.  Its own cell comes first, and the bound found there says
which other cells it has to visit.

The cuts are fitted on a sample of at most SAMPLE vectors; every vector is indexed.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorwatch.llm.storage import stored
from sensorwatch.sources.tables import read_table

NEIGHBOURS = 20
PROJECTIONS = 24
CONFIDENCE = 0.9
SAMPLE = 20_000
CELL_ROWS = 16_384
QUERY_ROWS = 8_192
BOX_ROWS = 256
PAIRS = 65_536
QUERY_EVERY = 20

_FOUND = "query_id long, vec_id long, score double, verified long"
_RESULT = "query_id long, rank int, vec_id long, score double, verified long"


def chi_square_quantile(p: float, n: int) -> float:
    """By the cube-root normal approximation (Wilson and Hilferty)."""
    return n * (1 - 2 / (9 * n) + NormalDist().inv_cdf(p) * (2 / (9 * n)) ** 0.5) ** 3


class KdTree:
    """Cuts of space at medians until a leaf holds at most about ``rows`` of the points; leaves fill the space.

    Points that can't be parted, being equal, share a leaf.
    """

    def __init__(self, points: np.ndarray, rows: int):
        self.leaves: list[tuple[np.ndarray, np.ndarray]] = []
        size = points.shape[1]
        self.root = self._node(points, rows, np.full(size, -np.inf), np.full(size, np.inf))

    def _node(self, held: np.ndarray, rows: int, low: np.ndarray, high: np.ndarray) -> tuple:
        if len(held) > rows:
            axis = int(np.argmax(np.ptp(held, axis=0)))
            cut = np.median(held[:, axis])
            left = held[:, axis] < cut
            if left.any():
                below, above = high.copy(), low.copy()
                below[axis] = above[axis] = cut
                return low, high, axis, cut, self._node(held[left], rows, low, below), self._node(held[~left], rows, above, high)
        self.leaves.append((low, high))
        return low, high, len(self.leaves) - 1

    def place(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point lies in."""
        out = np.zeros(len(points), np.int64)
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            (_, _, *node), rows = todo.pop()
            if len(node) == 1:
                out[rows] = node[0]
            elif len(rows):
                left = points[rows, node[0]] < node[1]
                todo += [(node[2], rows[left]), (node[3], rows[~left])]
        return out

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (point, leaf) with a squared distance of at most the point's ``reach``."""
        found, todo = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], [(self.root, np.arange(len(points)))]
        while todo:
            (low, high, *node), rows = todo.pop()
            rows = rows[box_distance(points[rows], low, high) <= reach[rows]]
            if len(node) == 1:
                found.append((rows, np.full(len(rows), node[0])))
            elif len(rows):
                todo += [(node[2], rows), (node[3], rows)]
        points_of, leaves = zip(*found)
        return np.concatenate(points_of), np.concatenate(leaves)


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to a box, 0 inside."""
    return (np.maximum(0, np.maximum(low - points, points - high)) ** 2).sum(axis=1)


class Projection:
    """Gaussian projections of vectors and queries whose lengths are first made equal to ``longest``."""

    def __init__(self, size: int, longest: float):
        self.longest = longest
        self.matrix = np.random.default_rng(11).normal(size=(size + 1, PROJECTIONS))
        self.factor = chi_square_quantile(CONFIDENCE, PROJECTIONS)

    def vectors(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(0, self.longest ** 2 - (x ** 2).sum(axis=1)))]) @ self.matrix

    def queries(self, x: np.ndarray) -> np.ndarray:
        return (x * self._scale(x)[:, None]) @ self.matrix[:-1]

    def _scale(self, x: np.ndarray) -> np.ndarray:
        return self.longest / np.sqrt((x ** 2).sum(axis=1))

    def reach(self, x: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """Squared projected distance in which vectors with a product above ``worst`` lie."""
        return np.maximum(0, 2 * self.longest ** 2 - 2 * worst * self._scale(x)) * self.factor


def matrix_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1 if len(column) else 0)


def products(q: np.ndarray, x: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the pairs (q[i], x[j]), each summed in the same order, so that equal vectors score alike."""
    parts = [np.einsum("ij,ij->i", q[i[n:n + PAIRS]], x[j[n:n + PAIRS]]) for n in range(0, len(i), PAIRS)]
    return np.concatenate(parts) if parts else np.zeros(0)


def search(queries: pa.Table, points: pa.Table, projection: Projection, k: int) -> pa.Table:
    """The best ``k`` of the points for each query, ties to the smaller id; fewer if the test stops before.

    One more row for each query, without a neighbour, says how many points were verified.
    """
    q, x = matrix_of(queries.column("vector")), matrix_of(points.column("vector"))
    q_ids, x_ids = queries.column("id").to_numpy(), points.column("id").to_numpy()
    worst = queries.column("worst").to_numpy().copy()
    verified = np.zeros(len(q), np.int64)
    row, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    if len(q) and len(x):
        projected, asked = projection.vectors(x), projection.queries(q)
        tree = KdTree(projected, BOX_ROWS)
        members = tree.place(projected)
        squares, asked_squares = (projected ** 2).sum(axis=1), (asked ** 2).sum(axis=1)
        distance = np.column_stack([box_distance(asked, low, high) for low, high in tree.leaves])
        order = np.argsort(distance, axis=1)
        open_ = np.ones(len(q), bool)
        for step in range(len(tree.leaves)):
            box = order[:, step]
            reach = projection.reach(q, worst)
            open_ &= distance[np.arange(len(q)), box] <= reach
            if not open_.any():
                break
            found = [(row, ids, scores)]
            for b in np.unique(box[open_]):
                asking, held = np.flatnonzero(open_ & (box == b)), np.flatnonzero(members == b)
                apart = asked_squares[asking][:, None] + squares[held] - 2 * asked[asking] @ projected[held].T
                i, j = np.nonzero((apart <= reach[asking][:, None]) & (q_ids[asking][:, None] != x_ids[held]))
                i, j = asking[i], held[j]
                verified += np.bincount(i, minlength=len(q))
                score = products(q, x, i, j)
                good = score >= worst[i]
                found.append((i[good], x_ids[j[good]], score[good]))
            row, ids, scores = (np.concatenate(c) for c in zip(*found))
            best = np.lexsort((ids, -scores, row))
            row, ids, scores = row[best], ids[best], scores[best]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            worst[row[rank == k - 1]] = scores[rank == k - 1]
            row, ids, scores = row[rank < k], ids[rank < k], scores[rank < k]
    none = pa.nulls(len(q))
    return pa.table({"query_id": np.concatenate([q_ids[row], q_ids]).astype(np.int64),
                     "vec_id": pa.chunked_array([pa.array(ids, pa.int64()), none.cast(pa.int64())]),
                     "score": pa.chunked_array([pa.array(scores, pa.float64()), none.cast(pa.float64())]),
                     "verified": np.concatenate([np.zeros(len(row), np.int64), verified])})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score, verified): up to ``k`` neighbours of every row that ``is_query`` selects.

    Score is the inner product in double precision; rank counts from 1, ties go to the smaller id; ``verified`` is
    the number of vectors whose product with the query was computed.  All rows but those with the query's own id are
    candidates.  A query row that is repeated asks once; of rows that share an id, the least vector asks.  Vectors that are null, zero, of another length
    than most, or hold a null or non-finite component take no part, nor do rows without an id.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    clean = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                           is_query.alias("asks")).where(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    size = clean.agg(F.mode(F.size("vector"), True)).first()[0]
    if size is None:
        return spark.createDataFrame([], _RESULT)
    clean = clean.where(F.size("vector") == size)
    square = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v)
    rows, longest = clean.agg(F.count("*"), F.sqrt(F.max(square))).first()
    projection = Projection(size, longest)
    sample = clean.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    cells = KdTree(projection.vectors(matrix_of(sample.column("vector"))), max(1, CELL_ROWS * sample.num_rows // rows))

    def place(batches):
        for batch in batches:
            cell = cells.place(projection.vectors(matrix_of(batch.column("vector"))))
            yield pa.record_batch([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    placed = stored(clean.mapInArrow(place, "id long, vector array<double>, asks boolean, cell long"), "vectors")
    # there are at most SAMPLE cells, so tables of one row a cell are small
    held = placed.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).alias("shares"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    def answers(queries: DataFrame) -> DataFrame:
        """Cells with many vectors are dealt over several tasks, and so are those that many queries visit."""
        layout = F.broadcast(held.join(queries.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("blocks")), "cell"))
        key = ["cell", "share", "block"]
        asking = queries.join(layout, "cell").select("cell", every("shares").alias("share"), F.pmod(F.hash("id"), "blocks").alias("block"),
                                                     *(F.col(c).alias(c) for c in ("id", "vector", "worst")))
        points = placed.join(layout, "cell").select("cell", F.pmod(F.xxhash64("id"), "shares").alias("share"), every("blocks").alias("block"),
                                                    "id", "vector")
        return asking.groupBy(*key).cogroup(points.groupBy(*key)).applyInArrow(lambda q, p: search(q, p, projection, k), _FOUND)

    def best(found: DataFrame) -> DataFrame:
        query = Window.partitionBy("query_id")
        ranked = found.withColumns({"rank": F.row_number().over(query.orderBy(F.desc_nulls_last("score"), "vec_id")),
                                    "verified": F.sum("verified").over(query)})
        return ranked.where((F.col("rank") <= k) & F.col("vec_id").isNotNull())

    queries = placed.where("asks").groupBy("id").agg(F.min(F.struct("vector", "cell")).alias("q")).select("q.cell", "id", "q.vector")
    own = stored(best(answers(queries.withColumn("worst", F.lit(float("-inf"))))), "own-cell")
    bounds = own.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("worst"))

    def others(batches):
        for batch in batches:
            q, worst = matrix_of(batch.column("vector")), batch.column("worst").to_numpy()
            i, cell = cells.within(projection.queries(q), projection.reach(q, worst))
            other = cell != batch.column("cell").to_numpy()[i]
            asking = batch.take(pa.array(i[other]))
            yield pa.record_batch([pa.array(cell[other]), *(asking.column(c) for c in ("id", "vector", "worst"))], ["cell", "id", "vector", "worst"])

    bounded = queries.join(bounds, "id", "left").select(
        "cell", "id", "vector", F.coalesce("worst", F.lit(float("-inf"))).alias("worst"))
    routed = stored(bounded.mapInArrow(others, "cell long, id long, vector array<double>, worst double"), "routed-queries")
    from_own = own.select("query_id", "vec_id", "score", F.when(F.col("rank") == 1, F.col("verified")).otherwise(0).alias("verified"))
    return best(from_own.unionByName(answers(routed))).select("query_id", "rank", "vec_id", "score", "verified")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
