"""Near duplicates among vectors: every pair whose cosine reaches a threshold, by tiled comparison in PCA order.

Unit vectors are turned to the principal axes of a sample, the axes of largest variance first, so that the leading
coordinates carry most of a product.  What the rest can add is bounded by the product of the two suffix norms.
A pair is given up once its sum so far and that bound stay below the threshold; the few that survive all depths are
compared on the original vectors in double precision.  The axes steer only the cost: the result is exact
for any sample.

The leading coordinates also cut the vectors into tiles.  Two tiles meet in one task, and a vector goes only to tiles
whose box lies within the distance that the threshold allows.  Tasks return counts and one link for each linked vector
to its group within the tile pair, never the pairs themselves.  Vectors without any structure have all tiles
within reach; their comparison stays quadratic, at a few operations a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.components import connected_components
from sensorwatch.llm.neighbours import KdTree, matrix_of
from sensorwatch.llm.storage import stored
from sensorwatch.sources.tables import read_table

THRESHOLD = 0.9
SAMPLE = 20_000  # vectors that axes and tile borders are fitted on
LEADING = 16  # coordinates of the first depth, which the tiles are cut in too
TILES = 16  # at least, so that small tables keep many tasks busy
TILE_ROWS = 32_768  # at most, about
MAX_BOXES = 256
BLOCK_ROWS = 512
PAIRS = 1 << 16  # pairs compared or rows sent at a time
SLACK = 1e-5  # of the single-precision bounds


def leading_axes(unit: np.ndarray) -> np.ndarray:
    """The principal axes of the vectors as columns, the largest first."""
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Each row at length 1.  The division by the largest component keeps squares of tiny and huge values finite."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def with_suffix(turned: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` coordinates and the norm of the others.  Products of such rows bound the whole products from
    above, distances of such rows bound the whole distances from below."""
    return np.column_stack([turned[:, :depth], np.linalg.norm(turned[:, depth:], axis=1)])


def linked_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (rows of x, rows of y) of unit vectors with a product of at least ``threshold``, a block at a time."""
    depths = [d for d in (LEADING, 2 * LEADING) if d < x.shape[1]] or [x.shape[1]]
    steps = [(with_suffix(x @ axes, d).astype(np.float32), with_suffix(y @ axes, d).astype(np.float32)) for d in depths]
    low = np.float32(threshold - SLACK)
    for start in range(0, len(x), BLOCK_ROWS):
        block = slice(start, start + BLOCK_ROWS)
        alive = np.flatnonzero(steps[0][0][block] @ steps[0][1].T >= low)
        if len(alive) * 16 > len(x[block]) * len(y):  # most are near copies of each other: one product for all
            i, j = np.nonzero(x[block] @ y.T >= threshold)
            yield i + start, j
            continue
        for part in range(0, len(alive), PAIRS):
            i, j = np.divmod(alive[part:part + PAIRS], len(y))
            i += start
            for a, b in steps[1:]:
                near = np.einsum("ij,ij->i", a[i], b[j]) >= low
                i, j = i[near], j[near]
            near = np.einsum("ij,ij->i", x[i], y[j]) >= threshold
            yield i[near], j[near]


def joined_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``labels`` (the smallest index of each node's group) after the links between nodes i and j."""
    while (apart := labels[i] != labels[j]).any():
        i, j = i[apart], j[apart]
        lower = np.arange(len(labels))
        np.minimum.at(lower, np.maximum(labels[i], labels[j]), np.minimum(labels[i], labels[j]))
        labels = lower[labels]
    return labels


def compare_tiles(rows: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """(id, links, head) of the vectors linked within a tile or between two: how many, and one of their group."""
    order = np.argsort(rows.column("id").to_numpy(), kind="stable")
    rows = rows.take(pa.array(order))
    ids, tile, unit = rows.column("id").to_numpy(), rows.column("tile").to_numpy(), unit_rows(matrix_of(rows.column("vector")))
    left, right = rows.column("first")[0].as_py(), rows.column("second")[0].as_py()
    a, b = np.flatnonzero(tile == left), np.flatnonzero(tile == right)
    links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i, j in linked_pairs(unit[a], unit[b], axes, threshold) if len(a) and len(b) else ():
        i, j = a[i], b[j]
        if left == right:
            i, j = i[i < j], j[i < j]
        links += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
        labels = joined_labels(labels, i, j)
    hit = links > 0
    return pa.table({"id": ids[hit], "links": links[hit], "head": ids[labels[hit]]})


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, n_links, component_id): for every vector, how many others have a cosine of at least ``threshold`` with it, and
    the smallest id that links lead to, its own included.

    ``threshold`` is above 0.  Vectors that are null, zero, of another length than most, or hold a null or non-finite
    component link with nothing.  Rows with the same id count once, with the least of their vectors; rows without an
    id are left out.
    """
    spark = vectors.sparkSession
    every = stored(vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
                   .where("id is not null").groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    clean = every.where(finite & F.exists("vector", lambda v: v != 0))
    size = clean.agg(F.mode(F.size("vector"), True)).first()[0]
    if size is None:
        return every.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    clean = clean.where(F.size("vector") == size)
    count = clean.count()
    sample = unit_rows(matrix_of(clean.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column("vector")))
    axes = leading_axes(sample)
    depth, reach = min(LEADING, size), 2 - 2 * threshold + SLACK
    rows = min(TILE_ROWS, -(-count // TILES))
    boxes = KdTree(with_suffix(sample @ axes, depth), max(1, rows * len(sample) // count, len(sample) // MAX_BOXES))

    def leading(batch: pa.RecordBatch) -> np.ndarray:
        return with_suffix(unit_rows(matrix_of(batch.column("vector"))) @ axes, depth)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([*batch.columns, pa.array(boxes.place(leading(batch)))], ["id", "vector", "box"])

    placed = stored(clean.mapInArrow(place, "id long, vector array<double>, box long"), "placed-vectors")
    # a box of many vectors that no cut parts is dealt over several tiles
    held = np.zeros(len(boxes.leaves), np.int64)
    for row in placed.groupBy("box").count().collect():
        held[row.box] = row["count"]
    shares = -(-held // (2 * rows))
    start = np.cumsum(shares) - shares

    def send(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            box, ids = batch.column("box").to_numpy(), batch.column("id").to_numpy()
            own = start[box] + ids % shares[box]
            i, other = boxes.within(leading(batch), np.full(len(ids), reach))
            times = shares[other]
            place_in_box = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            i, tile = np.repeat(i, times), np.repeat(start[other], times) + place_in_box
            for part in range(0, len(i), PAIRS):
                k, t = i[part:part + PAIRS], tile[part:part + PAIRS]
                sent = batch.take(pa.array(k))
                yield pa.record_batch([pa.array(np.minimum(own[k], t)), pa.array(np.maximum(own[k], t)), pa.array(own[k]),
                                       sent.column("id"), sent.column("vector")], ["first", "second", "tile", "id", "vector"])

    met = placed.mapInArrow(send, "first long, second long, tile long, id long, vector array<double>").groupBy("first", "second")
    found = stored(met.applyInArrow(lambda t: compare_tiles(t, axes, threshold), "id long, links long, head long"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("head").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    return (every.select("id").join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and their group, of which the smallest id is kept."""
    found = near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
