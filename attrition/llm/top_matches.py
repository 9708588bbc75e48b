"""Exact top-k search by inner product with MaxScore pruning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.session import spread
from attrition.sources.tables import read_table

SHARD_ROWS = 8_192   # vectors indexed together
QUERY_ROWS = 1_024   # queries sent to a shard at once
RANGE_ROWS = 2_048   # rows of a shard scored between two looks at the threshold
PROBED_AT_ONCE = 8


class Shard:
    """Vectors with the score bounds of their terms (one term per dimension)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.ranges = ids, []
        for start in range(0, len(ids), RANGE_ROWS):
            part = vectors[start:start + RANGE_ROWS]
            self.ranges.append((ids[start:start + RANGE_ROWS], part, part.max(0), part.min(0)))

    def top(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but ``own_id``; ties go to smaller ids.

        Terms count from their lowest contribution in the range up to their
        highest. The essential terms are the fewest without which no row reaches
        the k-th best score so far. They are added up for every row; the others
        are probed for rows that can still reach that score.
        """
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        for ids, vectors, high, low in self.ranges:
            most, least = np.maximum(query * high, query * low), np.minimum(query * high, query * low)
            order = np.argsort(least - most, kind="stable")
            reach = np.append(np.cumsum(most[order][::-1])[::-1], 0)
            without = np.append(0, np.cumsum(least[order])) + reach
            threshold = best[-1] if len(best) == k else -np.inf
            done = int((without >= threshold).sum())
            if not done:
                continue
            rows = np.flatnonzero(ids != own_id)
            scores = vectors[np.ix_(rows, order[:done])] @ query[order[:done]]
            while done < len(order):
                alive = scores + reach[done] >= threshold
                step = order[done:done + PROBED_AT_ONCE]
                rows = rows[alive]
                scores = scores[alive] + vectors[np.ix_(rows, step)] @ query[step]
                done += len(step)
            best_ids, best = np.append(best_ids, ids[rows]), np.append(best, scores)
            first = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[first], best[first]
        return best_ids, best


def _blocks(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """Vectors packed into one row per block: ids, and components as 64-bit floats."""

    def pack(batches):
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                table = part.column(1).to_pylist()
                width = max(map(len, table))
                dense = np.zeros((len(table), width))
                for row, values in zip(dense, table):
                    row[:len(values)] = values
                yield pa.RecordBatch.from_arrays(
                    [pa.array([np.array(part.column(0).to_pylist(), "<i8").tobytes()], pa.binary()),
                     pa.array([dense.tobytes()], pa.binary()), pa.array([width], pa.int32())], names)

    names = [f"{prefix}_ids", f"{prefix}_data", f"{prefix}_width"]
    return vectors.mapInArrow(pack, f"{names[0]} binary, {names[1]} binary, {names[2]} int")


def top_matches(items: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k items with the highest inner product for each query, by exact search.

    Both tables have ``vec_id`` (long) and ``vector`` (array of integers; shorter
    ones end in zeros). Products are exact while sums stay under 2^53. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and fewer rows come back if there are fewer items. Items under
    the query's own id never match it. Rows with a null id or vector take no part.

    The items are indexed in shards; blocks of queries visit every shard, and
    the shards' best rows are merged.
    """
    clean = [t.select(F.col("vec_id").cast("long"), "vector").filter("vec_id IS NOT NULL AND vector IS NOT NULL")
             for t in (items, queries)]
    pairs = _blocks(spread(clean[0]), SHARD_ROWS, "item").crossJoin(_blocks(clean[1], QUERY_ROWS, "query"))

    def unpack(ids, data, width, to):
        out = np.zeros((len(ids) // 8, to))
        out[:, :width] = np.frombuffer(data, "f8").reshape(len(out), width)
        return np.frombuffer(ids, "<i8"), out

    def search(batches):
        for batch in batches:
            for n in range(len(batch)):
                row = batch.slice(n, 1).to_pylist()[0]
                width = max(row["item_width"], row["query_width"])
                shard = Shard(*unpack(row["item_ids"], row["item_data"], row["item_width"], width))
                ids, vectors = unpack(row["query_ids"], row["query_data"], row["query_width"], width)
                found = [shard.top(i, q, k) for i, q in zip(ids, vectors)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                     pa.array(np.concatenate([f[1] for f in found]).astype("i8"))], ["query_id", "vec_id", "score"])

    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantise(embeddings: DataFrame, steps: int = 256) -> DataFrame:
    """Embeddings as integer vectors, floor(steps * x); those with missing or non-finite parts are left out."""
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.filter(usable).select("vec_id", F.transform(x, lambda v: F.floor(v * steps)).alias("vector"))


def nearest_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = quantise(read_table(spark, tables_dir, "embeddings"))
    return top_matches(vectors, vectors.filter(F.col("vec_id") % 50 == 0), 5)
