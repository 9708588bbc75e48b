"""Exact and approximate k-nearest-neighbour search over feature rows.

Points are divided into cells by cutting along several axes (a k-d tree over a
bounded sample), so a column with few values never makes one crowded slab.

* Pass 1: every cell finds each of its points' k nearest neighbours among
  the cell's own points (a brute-force NumPy kernel per cell).
* Pass 2: the k-th distance r of a point bounds where a closer neighbour
  could be: only in cells whose bounding box is within r. They are found from
  the tree's root down; a branch whose box is further away is left out whole,
  so a point is measured against few boxes, however many cells there are. The
  point is sent to the cells found and searched there.
* The candidates of both rounds are merged per point.

This is exact. The approximate search visits at most the nearest
``APPROX_CELLS`` of those cells. There are at most as many cells as sampled
points, so the tree that goes to every task has a fixed bound.

Exact copies (rows sharing an id) are one point with a multiplicity: a point
with c copies is its own neighbour c - 1 times at distance 0, and a neighbour
with c copies fills up to c ranks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.operators.split import merge_copies
from attrition.session import cut_lineage, ensure_workers_can_import

# Distinct points per cell: the brute-force kernel compares a cell with itself.
CELL_POINTS = 1000
# Points that the cuts are chosen from.
SAMPLE_POINTS = 50_000
APPROX_CELLS = 12
QUERY_CHUNK = 128

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("neighbour_id", T.LongType()),
    T.StructField("distance", T.DoubleType()), T.StructField("mult", T.LongType())])


def _topk(qx: np.ndarray, qid: np.ndarray, px: np.ndarray, pid: np.ndarray, pmult: np.ndarray,
          qmult: np.ndarray, k: int, self_index: np.ndarray | None = None) -> pd.DataFrame:
    """Candidates (query, neighbour, distance, multiplicity) among the given points.

    For each query every point at or below its k-th smallest distance is
    returned (ties included), so the ranks can be cut exactly afterwards.
    ``self_index`` gives each query's own position among the points; a point
    is then its own neighbour once per extra copy.
    """
    parts, kk, sizes = [], min(k, len(px)), (px * px).sum(1)
    for start in range(0, len(qx) if kk else 0, QUERY_CHUNK):
        q = qx[start:start + QUERY_CHUNK]
        own_size = (q * q).sum(1)
        # Squared distances up to rounding; those that may matter are computed again below.
        square = own_size[:, None] + sizes - 2 * (q @ px.T)
        rounding = 1e-12 * (own_size + sizes.max())
        if self_index is not None:
            own = self_index[start:start + len(q)]
            alone = np.flatnonzero(qmult[start:start + len(q)] == 1)
            square[alone, own[alone]] = np.inf
        kth = square.min(1) if kk == 1 else np.partition(square, kk - 1, axis=1)[:, kk - 1]
        r, c = np.nonzero((square <= (kth + 2 * rounding)[:, None]) & np.isfinite(square))
        mult = pmult[c]
        if self_index is not None:
            mult = np.where(own[r] == c, mult - 1, mult)
        parts.append(pd.DataFrame({"row_id": qid[start + r], "neighbour_id": pid[c],
                                   "distance": np.sqrt(((q[r] - px[c]) ** 2).sum(1)),
                                   "mult": np.minimum(mult, k).astype(np.int64)}))
    if not parts:
        return pd.DataFrame({c.name: pd.Series(dtype=("float64" if c.name == "distance" else "int64"))
                             for c in CANDIDATE_SCHEMA})
    return pd.concat(parts, ignore_index=True)


def _cut_cells(sample: np.ndarray, cells: int) -> list[tuple[int, float, int, int]]:
    """Nodes (axis, cut, left, right) of a k-d tree whose leaves hold at most 1/``cells`` of the points.

    A group of points is cut at the median of its widest axis that has a point
    on either side. Leaves are negative: -1 - cell number.
    """
    nodes, leaves = [], 0

    def cut(points: np.ndarray) -> int:
        nonlocal leaves
        if len(points) * cells > len(sample):
            for axis in np.argsort(-points.std(0), kind="stable"):
                middle = np.median(points[:, axis])
                below = points[:, axis] <= middle
                if not below.all():
                    nodes.append(None)
                    at = len(nodes) - 1
                    left = cut(points[below])
                    nodes[at] = (int(axis), float(middle), left, cut(points[~below]))
                    return at
        leaves += 1
        return -leaves

    cut(sample)
    return nodes


def _cell_of(x: np.ndarray, nodes: list[tuple[int, float, int, int]]) -> np.ndarray:
    cell = np.zeros(len(x), np.int64)
    waiting = [(0, np.arange(len(x)))] if nodes else []
    while waiting:
        node, rows = waiting.pop()
        axis, middle, left, right = nodes[node]
        below = x[rows, axis] <= middle
        for child, part in ((left, rows[below]), (right, rows[~below])):
            if child < 0:
                cell[part] = -1 - child
            else:
                waiting.append((child, part))
    return cell


def _tree_boxes(nodes: list[tuple[int, float, int, int]], low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounding boxes of all inner nodes, then of all cells from the last to the first.

    So both a node's number and a cell's negative number find their box.
    """
    lows = np.vstack([np.full((len(nodes), low.shape[1]), np.inf), low[::-1]])
    highs = np.vstack([np.full((len(nodes), high.shape[1]), -np.inf), high[::-1]])
    for at in range(len(nodes) - 1, -1, -1):
        children = list(nodes[at][2:])
        lows[at], highs[at] = lows[children].min(0), highs[children].max(0)
    return lows, highs


def _cells_within(x: np.ndarray, radius: np.ndarray, nodes: list[tuple[int, float, int, int]], lows: np.ndarray,
                  highs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(point, cell, distance) of all cells whose box lies within each point's radius, and how many boxes were measured."""
    found, waiting, measured = [], [(0, np.arange(len(x)))], 0
    while waiting:
        node, rows = waiting.pop()
        measured += len(rows)
        away = np.sqrt((np.maximum(np.maximum(lows[node] - x[rows], x[rows] - highs[node]), 0) ** 2).sum(1))
        near = away <= radius[rows]
        rows = rows[near]
        if not len(rows):
            continue
        if node < 0:
            found.append((rows, np.full(len(rows), -1 - node), away[near]))
        else:
            waiting += [(child, rows) for child in nodes[node][2:]]
    query, cell, away = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return query, cell, away, measured


def _merge(candidates: DataFrame, k: int) -> DataFrame:
    """Best k ranks per query from all candidates, expanding multiplicities."""
    best = candidates.groupBy("row_id", "neighbour_id").agg(
        F.min("distance").alias("distance"), F.max("mult").alias("mult"))
    order = Window.partitionBy("row_id").orderBy("distance", "neighbour_id")
    before = F.coalesce(F.sum("mult").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    ranked = best.withColumn("_before", before).where(F.col("_before") < k)
    ranks = ranked.select("row_id", "neighbour_id", "distance", F.explode(F.sequence(
        (F.col("_before") + 1).cast("int"),
        F.least(F.col("_before") + F.col("mult"), F.lit(k)).cast("int"))).alias("rank"))
    return ranks.select("row_id", F.col("rank").cast("int"), "neighbour_id", "distance")


def nearest_neighbours(rows: DataFrame, features: list[str], k: int, id_col: str = "row_id",
                       exact: bool = True, cell_points: int = CELL_POINTS) -> DataFrame:
    """(row_id, rank, neighbour_id, distance) for each distinct id of ``rows``.

    ``rows`` may hold copies (rows sharing ``id_col``); they are counted once.
    """
    ensure_workers_can_import(rows.sparkSession)
    feats = list(features)
    # Written tables and not cached ones: plans that nest caches take the driver longer to describe than to run.
    points = cut_lineage(merge_copies(
        rows.select(F.col(id_col).alias("row_id"), *[F.col(f).cast("double").alias(f) for f in feats]), count_col="_mult"))
    n = points.count()
    part = int(1e6 * min(1.0, SAMPLE_POINTS / max(n, 1)))
    n_cells = math.ceil(n / cell_points)
    sample = points.where(F.pmod(F.xxhash64("row_id"), F.lit(1_000_000)) < part).select(*feats)
    nodes = _cut_cells(sample.toPandas().to_numpy(float), n_cells) if n_cells > 1 else []

    def place(batches):
        for pdf in batches:
            yield pdf.assign(_cell=_cell_of(pdf[feats].to_numpy(float), nodes))

    cells = points.withColumn("_cell", F.lit(0).cast("long")) if not nodes else cut_lineage(points.mapInPandas(
        place, T.StructType([*points.schema.fields, T.StructField("_cell", T.LongType())])))

    def within(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[feats].to_numpy(dtype=np.float64)
        ids = pdf["row_id"].to_numpy()
        mult = pdf["_mult"].to_numpy()
        return _topk(x, ids, x, ids, mult, mult, k, self_index=np.arange(len(ids)))

    first = cells.groupBy("_cell").applyInPandas(within, CANDIDATE_SCHEMA)
    if not nodes:
        return _merge(first, k)
    first = cut_lineage(first)
    # One row per cell: its bounding box.
    found = cells.groupBy("_cell").agg(*[F.min(f) for f in feats], *[F.max(f) for f in feats]).toPandas().to_numpy(float)
    n_cells, width = -min(child for node in nodes for child in node[2:]), len(feats)
    low, high = np.full((n_cells, width), np.inf), np.full((n_cells, width), -np.inf)
    low[found[:, 0].astype(int)], high[found[:, 0].astype(int)] = found[:, 1:width + 1], found[:, width + 1:]
    lows, highs = _tree_boxes(nodes, low, high)
    radius = _merge(first, k).groupBy("row_id").agg(
        F.max("rank").alias("_got"), F.max("distance").alias("_r"))
    reach = F.when(F.coalesce(F.col("_got"), F.lit(0)) < k, F.lit(math.inf)).otherwise(F.col("_r"))
    info = cells.join(radius, "row_id", "left").select("row_id", *feats, "_cell", reach.alias("_r"))

    def visit(batches):
        for pdf in batches:
            # Rounding must not hide a neighbour at exactly this distance.
            query, cell, away, _ = _cells_within(pdf[feats].to_numpy(float), pdf["_r"].to_numpy() * (1 + 1e-9), nodes, lows, highs)
            other = cell != pdf["_cell"].to_numpy()[query]
            query, cell, away = query[other], cell[other], away[other]
            if not exact:
                order = np.lexsort((away, query))
                query, cell = query[order], cell[order]
                nearest = np.arange(len(query)) - np.searchsorted(query, query) < APPROX_CELLS
                query, cell = query[nearest], cell[nearest]
            yield pdf.iloc[query][["row_id", *feats]].assign(_cell=cell)

    visits = info.mapInPandas(visit, T.StructType([
        T.StructField("row_id", T.LongType()), *[T.StructField(f, T.DoubleType()) for f in feats],
        T.StructField("_cell", T.LongType())]))

    def across(key, queries: pd.DataFrame, pts: pd.DataFrame) -> pd.DataFrame:
        qx, px = queries[feats].to_numpy(dtype=np.float64), pts[feats].to_numpy(dtype=np.float64)
        return _topk(qx, queries["row_id"].to_numpy(), px, pts["row_id"].to_numpy(),
                     pts["_mult"].to_numpy(), np.ones(len(queries), dtype=np.int64), k)

    second = visits.groupBy("_cell").cogroup(cells.groupBy("_cell")).applyInPandas(across, CANDIDATE_SCHEMA)
    return _merge(first.unionByName(second), k)


def expand_to_rows(neighbours: DataFrame, rows: DataFrame, id_col: str = "row_id") -> DataFrame:
    """One result block per input row, so copies of a row get equal output rows."""
    copies = rows.groupBy(F.col(id_col).alias("row_id")).agg(F.count(F.lit(1)).alias("_c"))
    joined = neighbours.join(copies, "row_id")
    return joined.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_c").cast("int")))) \
        .drop("_i", "_c")
