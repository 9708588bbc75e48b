"""Scoring customers with fitted models.

Preprocessing is a projection with the fitted statistics as literals. Linear
models are a dot product in the same projection. Tree ensembles are scored
by a vectorised NumPy kernel over Arrow batches (``mapInArrow``), with no
per-row Python. The leaves of small trees are looked up: one table row per
feature says which leaves its value leaves open. In larger trees, every row
of a batch descends all trees at once, one tree level per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.session import ensure_workers_can_import, spread
from attrition.contract import FEATURES, SCORING_THRESHOLD
from attrition.sources.catalog import CatalogModel, TreeArrays


# Leaves that a tree may have for its leaves to be the bits of one number, and trees looked up at once.
MASK_LEAVES = 64
MASK_TREES = 64


@dataclass
class LeafMasks:
    """Lookup tables that find the leaves of some trees without walking them.

    A bit stands for each leaf of a tree, from left to right. A row that fails a
    split cannot reach the leaves on its left; the leftmost leaf that no failed
    split rules out is the row's own. ``masks[f][i]`` holds, for each tree, the
    leaves left over when feature ``f`` exceeds the first ``i`` of its ``cuts``.
    """

    cuts: list[np.ndarray]
    masks: list[np.ndarray]
    always: np.ndarray
    values: np.ndarray

    def find(self, X: np.ndarray) -> np.ndarray:
        """Leaf value reached by each row in each tree: shape (rows, trees)."""
        left = np.broadcast_to(self.always, (len(X), len(self.always))).copy()
        for f, (cuts, masks) in enumerate(zip(self.cuts, self.masks)):
            if len(cuts):  # a missing number sorts last: it fails every split
                left &= masks[np.searchsorted(cuts, X[:, f])]
        leaf = np.bitwise_count(~left & (left - left.dtype.type(1)))
        return self.values[np.arange(len(self.always)), leaf]


def tree_leaves(trees: TreeArrays, root: int) -> tuple[list[int], list[tuple[int, int, int]]]:
    """A tree's leaves from left to right, and (node, first, end) of the leaves left of each split."""
    leaves, splits, todo = [], [], [(root, None)]
    while todo:
        node, first = todo.pop()
        if first is not None:  # everything left of this split has been listed
            splits.append((node, first, len(leaves)))
        elif trees.feature[node] < 0:
            leaves.append(node)
        else:
            todo += [(trees.right[node], None), (node, len(leaves)), (trees.left[node], None)]
    return leaves, splits


def leaf_masks(trees: TreeArrays, n_features: int) -> list[LeafMasks] | None:
    """Lookup tables for all trees, or None if one has too many leaves for them."""
    layout = [tree_leaves(trees, root) for root in trees.roots]
    most = max((len(leaves) for leaves, _ in layout), default=0)
    if most > MASK_LEAVES:
        return None
    word = next(t for t in (np.uint16, np.uint32, np.uint64) if most <= np.iinfo(t).bits)
    tables = []
    for start in range(0, len(layout), MASK_TREES):
        part = layout[start:start + MASK_TREES]
        always = np.full(len(part), np.iinfo(word).max, word)
        values = np.full((len(part), most), np.nan)
        failed: list[list[tuple]] = [[] for _ in range(n_features)]
        for t, (leaves, splits) in enumerate(part):
            values[t, :len(leaves)] = trees.value[leaves]
            for node, first, end in splits:
                kept = word(np.iinfo(word).max ^ ((1 << end) - (1 << first)))
                if np.isnan(trees.threshold[node]):  # nothing passes such a split
                    always[t] &= kept
                else:
                    failed[trees.feature[node]].append((trees.threshold[node], t, kept))
        cuts = [np.unique([c for c, _, _ in found]) for found in failed]
        masks = [np.full((len(c) + 1, len(part)), np.iinfo(word).max, word) for c in cuts]
        for c, m, found in zip(cuts, masks, failed):
            for cut, t, kept in found:
                m[np.searchsorted(c, cut) + 1, t] &= kept
            np.bitwise_and.accumulate(m, axis=0, out=m)
        tables.append(LeafMasks(cuts, masks, always, values))
    return tables


def leaf_values(trees: TreeArrays, X: np.ndarray) -> np.ndarray:
    """Leaf value reached by each row in each tree: shape (rows, trees)."""
    if trees.masks is None:
        trees.masks = leaf_masks(trees, X.shape[1]) or []
    if trees.masks:
        return np.concatenate([part.find(X) for part in trees.masks], axis=1)
    return walk_trees(trees, X)


def walk_trees(trees: TreeArrays, X: np.ndarray) -> np.ndarray:
    """:func:`leaf_values` for trees of any size, one level per step."""
    n = X.shape[0]
    nodes = np.broadcast_to(trees.roots, (n, trees.n_trees)).copy()
    rows = np.arange(n)[:, None]
    for _ in range(trees.depth):
        f = trees.feature[nodes]
        inner = f >= 0
        if not inner.any():
            break
        x = X[rows, np.where(inner, f, 0)]
        go_left = x <= trees.threshold[nodes]
        step = np.where(go_left, trees.left[nodes], trees.right[nodes])
        nodes = np.where(inner, step, nodes)
    return trees.value[nodes]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


def tree_output(model: CatalogModel, X: np.ndarray, margin: bool = False) -> np.ndarray:
    """Probability of leaving (or, for boosted models with ``margin``, log-odds)."""
    values = leaf_values(model.trees, X)
    if model.kind == "tree":
        return values[:, 0]
    if model.kind == "forest":
        return values.mean(axis=1)
    z = model.base_margin + values.sum(axis=1)
    return z if margin else sigmoid(z)


def feature_prefix(model: CatalogModel) -> str:
    return f"p{model.prep_id}__"


def model_feature_columns(models: list[CatalogModel]) -> list[Column]:
    """The 13 features of every preprocessor the models use, prefixed by prep id."""
    cols = []
    seen = set()
    for m in models:
        if m.prep_id in seen:
            continue
        seen.add(m.prep_id)
        named = dict(m.preprocessor.named_features(fixed_categories=True))
        for name in FEATURES:
            cols.append(named.get(name, F.lit(0.0)).alias(feature_prefix(m) + name))
    return cols


def linear_probability(model: CatalogModel, prefix: str = "") -> Column:
    z = F.lit(model.base_margin)
    for name in FEATURES:
        w = model.weights.get(name, 0.0)
        if w:
            z = z + F.lit(w) * F.col(prefix + name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score_models(df: DataFrame, models: list[CatalogModel], row_id: str = "row_id",
                 keep: list[str] | None = None) -> DataFrame:
    """(model_id, row_id, probability, keep...) for every row and model."""
    keep_cols = [row_id] + [k for k in (keep or []) if k != row_id]
    wide = spread(df).select(*keep_cols, *model_feature_columns(models))
    parts = []
    linear = [m for m in models if not m.is_tree]
    if linear:
        items = [F.struct(F.lit(m.model_id).cast("long").alias("model_id"),
                          linear_probability(m, feature_prefix(m)).alias("probability"))
                 for m in linear]
        lin = wide.select(*keep_cols, F.explode(F.array(*items)).alias("_s"))
        parts.append(lin.select(F.col("_s.model_id"), *keep_cols, F.col("_s.probability")))
    trees = [m for m in models if m.is_tree]
    if trees:
        parts.append(_tree_scores(wide, trees, keep_cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _tree_scores(wide: DataFrame, models: list[CatalogModel], keep_cols: list[str]) -> DataFrame:
    ensure_workers_can_import(wide.sparkSession)
    shipped = wide.sparkSession.sparkContext.broadcast(models)
    schema_keep = [wide.schema[c] for c in keep_cols]
    schema = T.StructType([T.StructField("model_id", T.LongType())] + schema_keep
                          + [T.StructField("probability", T.DoubleType())])

    def kernel(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            kept = [batch.column(c) for c in keep_cols]  # not converted, so they come out as they went in
            for m in shipped.value:
                X = np.empty((batch.num_rows, len(FEATURES)))
                for i, f in enumerate(FEATURES):
                    X[:, i] = batch.column(feature_prefix(m) + f).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(m.model_id, pa.int64()), len(X)), *kept,
                     pa.array(tree_output(m, X), pa.float64(), from_pandas=True)], schema.names)

    return wide.mapInArrow(kernel, schema)


def predict_columns(probability: Column, threshold: float = SCORING_THRESHOLD) -> list[Column]:
    """Rounded probability and the 0/1 prediction on the unrounded value."""
    return [F.round(probability, 4).alias("churn_probability"),
            (probability >= F.lit(threshold)).cast("int").alias("prediction")]

