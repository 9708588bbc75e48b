"""Fitted models stored as tables: catalog, tree nodes, linear weights, preprocessors.

The model tables are fixed in size (they describe models, not customers),
so they are read to the driver once, after a row-count check, and shipped to
the tasks as compact arrays.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from attrition.contract import FEATURES
from attrition.operators.preprocess import FittedPreprocessor
from attrition.sources.tables import read_table

# Upper bounds on the model tables read to the driver.
MAX_MODELS = 10_000
MAX_TREE_NODES = 20_000_000
MAX_STAT_ROWS = 1_000_000


@dataclass
class TreeArrays:
    """All trees of one model as flat arrays; children are global node indices."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray
    depth: int
    # Lookup tables for scoring, made in the task that first needs them.
    masks: list | None = field(default=None, repr=False, compare=False)

    @property
    def n_trees(self) -> int:
        return len(self.roots)


@dataclass
class CatalogModel:
    model_id: int
    model_name: str
    training_type: str
    kind: str
    prep_id: int
    base_margin: float
    serving: bool
    best_params: str | None
    preprocessor: FittedPreprocessor
    trees: TreeArrays | None = None
    weights: dict[str, float] = field(default_factory=dict)

    @property
    def is_tree(self) -> bool:
        return self.kind in ("tree", "forest", "boosted")


def _check(df, limit: int, what: str) -> None:
    n = df.count()
    if n > limit:
        raise ValueError(f"{what} has {n} rows, more than the {limit} a driver may hold")


def build_trees(rows, features: list[str] = FEATURES) -> TreeArrays:
    """Flatten node rows (tree_id, node_id, feature, split_value, children, leaf_value, cover).

    Where a split value, a child or a leaf's value is missing, the walk ends
    without a value (NaN), and the row has no probability.
    """
    index = {name: i for i, name in enumerate(features)}
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(r["tree_id"], []).append(r)
    roots, feat, thr, left, right, value, cover, gain = ([] for _ in range(8))
    offset = 0
    for tree_id in sorted(by_tree):
        nodes = sorted(by_tree[tree_id], key=lambda r: r["node_id"])
        position = {r["node_id"]: offset + i for i, r in enumerate(nodes)}
        roots.append(position[0])
        for r in nodes:
            is_leaf = r["feature"] is None or r["split_value"] is None
            feat.append(-1 if is_leaf else index[r["feature"]])
            thr.append(0.0 if is_leaf else float(r["split_value"]))
            dead_end = offset + len(nodes)
            left.append(position[r["node_id"]] if is_leaf else position.get(r["left_child"], dead_end))
            right.append(position[r["node_id"]] if is_leaf else position.get(r["right_child"], dead_end))
            value.append(float(r["leaf_value"]) if r["leaf_value"] is not None else np.nan)
            cover.append(float(r["cover"]))
            gain.append(float(r["gain"]) if r["gain"] is not None else 0.0)
        # The last node of a tree stands for every missing child.
        for column, entry in zip((feat, thr, left, right, value, cover, gain),
                                 (-1, 0.0, offset + len(nodes), offset + len(nodes), np.nan, 0.0, 0.0)):
            column.append(entry)
        offset += len(nodes) + 1
    arrays = TreeArrays(np.array(roots, dtype=np.int64), np.array(feat, dtype=np.int64),
                        np.array(thr), np.array(left, dtype=np.int64),
                        np.array(right, dtype=np.int64), np.array(value), np.array(cover),
                        np.array(gain), 0)
    arrays.depth = tree_depth(arrays)
    return arrays


def tree_depth(t: TreeArrays) -> int:
    depth = 0
    frontier = t.roots.copy()
    while True:
        inner = frontier[t.feature[frontier] >= 0]
        if len(inner) == 0:
            return depth
        frontier = np.concatenate([t.left[inner], t.right[inner]])
        depth += 1
        if depth > 10_000:
            raise ValueError("tree_nodes holds a cycle")


def load_catalog(spark: SparkSession, tables_dir: str, model_ids: list[int] | None = None
                 ) -> list[CatalogModel]:
    """Read every catalogued model (or the given ones) with its preprocessor."""
    catalog = read_table(spark, tables_dir, "model_catalog")
    if model_ids is not None:
        catalog = catalog.where(F.col("model_id").isin(model_ids))
    _check(catalog, MAX_MODELS, "model_catalog")
    models = catalog.collect()
    ids = [m["model_id"] for m in models]
    preps = {m["prep_id"] for m in models}
    stats = read_table(spark, tables_dir, "feature_stats").where(F.col("prep_id").isin(list(preps)))
    _check(stats, MAX_STAT_ROWS, "feature_stats")
    by_prep: dict[int, list] = {}
    for r in stats.collect():
        by_prep.setdefault(r["prep_id"], []).append(r.asDict())
    nodes = read_table(spark, tables_dir, "tree_nodes").where(F.col("model_id").isin(ids))
    _check(nodes, MAX_TREE_NODES, "tree_nodes")
    by_model: dict[int, list] = {}
    for r in nodes.collect():
        by_model.setdefault(r["model_id"], []).append(r.asDict())
    weights = read_table(spark, tables_dir, "model_weights").where(F.col("model_id").isin(ids))
    _check(weights, MAX_STAT_ROWS, "model_weights")
    by_weight: dict[int, dict] = {}
    for r in weights.collect():
        by_weight.setdefault(r["model_id"], {})[r["feature"]] = float(r["weight"])
    out = []
    for m in sorted(models, key=lambda r: r["model_id"]):
        model = CatalogModel(
            model_id=m["model_id"], model_name=m["model_name"], training_type=m["training_type"],
            kind=m["model_kind"], prep_id=m["prep_id"], base_margin=float(m["base_margin"] or 0.0),
            serving=bool(m["serving"]), best_params=m["best_params"],
            preprocessor=FittedPreprocessor.from_rows(by_prep.get(m["prep_id"], [])))
        if model.is_tree:
            model.trees = build_trees(by_model.get(m["model_id"], []))
        else:
            model.weights = by_weight.get(m["model_id"], {})
        out.append(model)
    return out


def serving_model(models: list[CatalogModel]) -> CatalogModel:
    serving = [m for m in models if m.serving]
    if len(serving) != 1:
        raise ValueError(f"expected exactly one serving model, found {len(serving)}")
    return serving[0]
