"""Approximate nearest neighbours by inner product, through an inverted multi-index.

Vectors are cut in two halves and each half is quantised on its own, so a few
hundred centroids a half give a fine grid of cells. A query walks the grid from
the cell with the largest summed centroid product on, with a heap that always
holds the next best pair, until it has met enough vectors. Those are then
ranked by their exact product with the query.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import sample_by_hash, stored

#: Vectors and queries of one task; larger cells and busier ones are divided.
MOST_VECTORS, MOST_QUERIES = 4096, 4096


@dataclass
class Grid:
    """Centroids of both halves, and the share of all vectors that a query has to meet."""

    first: np.ndarray
    second: np.ndarray
    share: float


def usable(vector: str | Column) -> Column:
    """Whether a vector can be compared: not null, not all zero, and every component finite."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return v.isNotNull() & F.forall(v, finite) & F.exists(v, lambda x: x != 0)


def _centroids(half: np.ndarray, k: int, rng: np.random.Generator, passes: int = 12) -> np.ndarray:
    centres = half[rng.choice(len(half), k, replace=False)].copy()
    for _ in range(passes):
        owner = _nearest(half, centres)
        sizes = np.bincount(owner, minlength=k)
        for axis in range(half.shape[1]):
            sums = np.bincount(owner, half[:, axis], k)
            centres[:, axis] = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres[:, axis])
    return centres


def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    steps = range(0, len(half), 8192)
    return np.concatenate([((centres**2).sum(1) - 2 * half[i : i + 8192] @ centres.T).argmin(1) for i in steps]) if len(half) else np.zeros(0, int)


def cells_in_order(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> list[tuple[int, int]]:
    """Cells by falling sum of both halves' products, up to the one with which ``enough`` vectors are met.

    ``first`` and ``second`` have the query's product with each centroid of a half.
    """
    a, b = np.argsort(-first), np.argsort(-second)
    heap, met, walk, opened = [(-(first[a[0]] + second[b[0]]), 0, 0)], 0, [], {(0, 0)}
    while heap and met < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]), int(b[j])
        if sizes[cell]:
            walk.append(cell)
            met += int(sizes[cell])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in opened:
                opened.add((x, y))
                heapq.heappush(heap, (-(first[a[x]] + second[b[y]]), x, y))
    return walk


def fit_grid(sample: np.ndarray, total: int, k: int, recall: float, seed: int = 0, trials: int = 200) -> Grid:
    """Quantise a sample of vectors and measure which share of them a query must meet for the recall asked for."""
    rng = np.random.default_rng(seed)
    width = sample.shape[1] // 2
    centres = min(len(sample), 1024, int(1.2 * total ** (1 / 3)) + 1)
    grid = Grid(_centroids(sample[:, :width], centres, rng), _centroids(sample[:, width:], centres, rng), 1.0)
    if len(sample) <= 4 * k:
        return grid
    cells = _nearest(sample[:, :width], grid.first), _nearest(sample[:, width:], grid.second)
    sizes = np.zeros((centres, centres), dtype=np.int64)
    np.add.at(sizes, cells, 1)
    needed = []
    for q in rng.choice(len(sample), min(trials, len(sample)), replace=False):
        products = sample @ sample[q]
        products[q] = -np.inf
        order = cells_in_order(grid.first @ sample[q, :width], grid.second @ sample[q, width:], sizes, np.inf)
        met = dict(zip(order, np.cumsum([sizes[c] for c in order]).tolist(), strict=True))
        needed += [met[cells[0][v], cells[1][v]] for v in np.argpartition(-products, k)[:k]]
    grid.share = float(np.quantile(needed, recall)) / len(sample)
    return grid


def nearest_by_product(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95,
    key: str = "vec_id", vector: str = "embedding", most_sampled: int = 20_000,
) -> DataFrame:
    """For every query the ``k`` vectors with the largest inner product: query_id, rank, ``key`` and score.

    ``queries`` has the same columns as ``vectors``; a query never finds its own
    id. Ties go to the smaller id. ``most_sampled`` bounds the sample on which
    the grid is fitted; every vector is indexed. Vectors that are null, zero or
    hold null or non-finite components take no part, nor do those without an id
    or of another length than most. Rows that share an id are ranked each. Of equal vectors only the ``k + 1`` smallest ids are
    indexed, since no result can hold more.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(vector) & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not lengths:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    width, total = lengths["n"] // 2, lengths["count"]
    same = Window.partitionBy("v").orderBy("id")
    rows = rows.where(F.size("v") == lengths["n"])
    distinct = rows.withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") <= k + 1).drop("_copy")
    sample = np.array(sample_by_hash(rows, "id", most_sampled).select("v").toPandas()["v"].tolist())
    grid = fit_grid(np.unique(sample, axis=0), total, k, recall)

    def assign(batches):
        for batch in batches:
            v = _matrix(batch.column("v"))
            i, j = _nearest(v[:, :width], grid.first), _nearest(v[:, width:], grid.second)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(i, pa.int32()), pa.array(j, pa.int32())], names=["id", "v", "i", "j"])

    entries = stored(distinct.select("id", "v").mapInArrow(assign, "id long, v array<double>, i int, j int"), "vector-cells")
    sizes = np.zeros((len(grid.first), len(grid.second)), dtype=np.int64)
    counts = entries.groupBy("i", "j").count().toPandas()
    sizes[counts["i"], counts["j"]] = counts["count"]
    enough = max(4 * k, grid.share * sizes.sum())

    def walk(batches):
        for batch in batches:
            v = _matrix(batch.column("v"))
            at, strips, seconds = [], [], []
            for row, (a, b) in enumerate(zip(v[:, :width] @ grid.first.T, v[:, width:] @ grid.second.T, strict=True)):
                found: dict[int, list[int]] = {}
                for i, j in cells_in_order(a, b, sizes, enough):
                    found.setdefault(i, []).append(j)
                at += [row] * len(found)
                strips += found.keys()
                seconds += found.values()
            picked = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(strips, pa.int32()), pa.array(seconds, pa.list_(pa.int32()))], names=["id", "v", "i", "js"])

    asked = queries.where(usable(vector) & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    asked = asked.where(F.size("v") == lengths["n"])
    visits = stored(asked.mapInArrow(walk, "id long, v array<double>, i int, js array<int>"), "cell-visits")
    # A strip of the grid holds all cells with the same first centroid. Large and busy strips are divided among tasks.
    strips = entries.groupBy("i").agg(F.count(F.lit(1)).alias("_n")).join(visits.groupBy("i").agg(F.count(F.lit(1)).alias("_q")), "i")
    strips = strips.select("i", F.ceil(F.col("_n") / MOST_VECTORS).cast("int").alias("_n"), F.ceil(F.col("_q") / MOST_QUERIES).cast("int").alias("_q"))
    strips = F.broadcast(strips)  # at most 1024 rows
    part, every = (lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)))
    left = visits.join(strips, "i").withColumn("e", every("_n")).withColumn("s", part("_q")).drop("_n", "_q")
    right = entries.join(strips, "i").withColumn("e", part("_n")).withColumn("s", every("_q")).drop("_n", "_q")

    def rank(asked: pa.Table, stored_vectors: pa.Table) -> pa.Table:
        return _ranked(asked, stored_vectors, k, key)

    found = left.groupBy("i", "e", "s").cogroup(right.groupBy("i", "e", "s")).applyInArrow(rank, f"query_id long, {key} long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 2))


def _ranked(asked: pa.Table, entries: pa.Table, k: int, key: str) -> pa.Table:
    """The best ``k`` vectors of one strip for each query among the cells that it visits."""
    out: list[list[np.ndarray]] = [[], [], []]
    if asked.num_rows and entries.num_rows:
        ids, v, cell = entries["id"].to_numpy(), _matrix(entries["v"]), entries["j"].to_numpy()
        members = {j: np.flatnonzero(cell == j) for j in np.unique(cell).tolist()}
        for start in range(0, asked.num_rows, 256):
            some = asked.slice(start, 256)
            q, own = _matrix(some["v"]), some["id"].to_numpy()
            visitors: dict[int, list[int]] = {}
            for row, cells in enumerate(some["js"].to_pylist()):
                for j in cells:
                    visitors.setdefault(j, []).append(row)
            products = np.full((len(q), len(v)), -np.inf)
            for j, rows in visitors.items():
                if j in members:
                    products[np.ix_(rows, members[j])] = q[rows] @ v[members[j]].T
            products[own[:, None] == ids[None]] = -np.inf
            last = np.partition(products, -k, axis=1)[:, -k] if products.shape[1] > k else np.full(len(q), -np.inf)
            # Close to the last place, products may differ by rounding alone.
            row, column = np.nonzero((products >= (last - 1e-9 * np.maximum(1, np.abs(last)))[:, None]) & (products > -np.inf))
            out[0].append(own[row])
            out[1].append(ids[column])
            out[2].append((q[row] * v[column]).sum(1))
    columns = [np.concatenate(x) if x else np.zeros(0) for x in out]
    return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], names=["query_id", key, "score"])
