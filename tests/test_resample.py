"""Neighbour search against brute force, and the rebalancing laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.operators import neighbours as N
from attrition.operators import resample as R

FEATS = ["f0", "f1", "f2"]


def _points(spark, n=700, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)).round(2)
    rows = [(i, *map(float, x[i]), int(i % 4 == 0)) for i in range(n)]
    # Odd rows: two exact copies and a second id at an identical point.
    rows += [(5, *map(float, x[5]), 0), (5, *map(float, x[5]), 0), (10_000, *map(float, x[7]), 1)]
    return spark.createDataFrame(rows, "row_id long, f0 double, f1 double, f2 double, exited int"), rows


def _brute(rows, k):
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1:4] for r in rows])
    out = {}
    for i, r in enumerate(rows):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        mask = np.ones(len(rows), bool)
        mask[i] = False
        order = sorted(np.where(mask)[0], key=lambda j: (d[j], ids[j]))[:k]
        out[r[0]] = [(int(ids[j]), round(float(d[j]), 9)) for j in order]
    return out


def test_exact_neighbours_equal_brute_force(spark):
    df, rows = _points(spark)
    got = N.nearest_neighbours(df, FEATS, 5, cell_points=150).collect()
    want = _brute(rows, 5)
    by = {}
    for r in got:
        by.setdefault(r.row_id, []).append((r.rank, r.neighbour_id, round(r.distance, 9)))
    for rid, items in by.items():
        items.sort()
        assert [(n, d) for _, n, d in items] == want[rid], rid
    assert set(by) == set(want)


def test_many_columns_and_cells(spark):
    """Thirteen features, some with few values, in more than twenty cells."""
    rng = np.random.default_rng(9)
    x = np.column_stack([rng.integers(0, 2, (2600, 6)), rng.integers(0, 4, (2600, 2)) * 1.7, rng.normal(size=(2600, 5))])
    names = [f"f{i}" for i in range(13)]
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)],
                               "row_id long, " + ", ".join(f"{n} double" for n in names)).repartition(4)
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    np.fill_diagonal(distance, np.inf)
    nearest = np.sort(distance, 1)[:, :5]
    for exact in (True, False):
        got = N.nearest_neighbours(df, names, 5, exact=exact, cell_points=100).toPandas()
        assert len(got) == 5 * len(x)
        right = got.distance.to_numpy() <= nearest[got.row_id, 4] + 1e-9
        assert right.all() if exact else right.mean() >= 0.9
    cells = N._cell_of(x, N._cut_cells(x, 26))
    assert np.bincount(cells).max() <= 100


def test_approx_recall(spark):
    df, rows = _points(spark, n=1500, seed=4)
    got = N.nearest_neighbours(df, FEATS, 5, exact=False, cell_points=200).collect()
    want = _brute(rows, 5)
    hits = total = 0
    for r in got:
        fifth = want[r.row_id][-1][1]
        total += 1
        hits += r.neighbour_id in {n for n, _ in want[r.row_id]} or round(r.distance, 9) <= fifth
    assert hits / total >= 0.9


def test_smote_and_tomek_laws(spark):
    df, _ = _points(spark)
    counts = R.class_counts(df)
    syn = R.smote(df.select("row_id", *FEATS, "exited"), features=FEATS)
    rows = syn.collect()
    assert len(rows) == counts[0] - counts[1]
    assert len({r.synthetic_id for r in rows}) == len(rows)
    nbrs = {(r.row_id, r.neighbour_id) for r in N.nearest_neighbours(
        df.where("exited = 1"), FEATS, 5).collect()}
    src = {r.row_id: r for r in df.collect()}
    for r in rows[:50]:
        assert (r.source_id, r.neighbour_id) in nbrs and 0 <= r.gap < 1
        x, z = src[r.source_id], src[r.neighbour_id]
        assert abs(r.f0 - (x.f0 + r.gap * (z.f0 - x.f0))) < 1e-9
    assert syn.collect() == rows
    out = R.smote_tomek(df.select("row_id", *FEATS, "exited"), features=FEATS)
    per = {r.exited: r.n for r in out.groupBy("exited").agg(F.count("*").alias("n")).collect()}
    assert per[0] == per[1]
    links = R.tomek_links(df, FEATS).collect()
    for link in links:
        assert link.minority_id != link.majority_id


def test_smote_needs_six_minority_rows(spark):
    rows = [(i, float(i), 0.0, 0.0, int(i < 5)) for i in range(20)]
    df = spark.createDataFrame(rows, "row_id long, f0 double, f1 double, f2 double, exited int")
    with pytest.raises(R.TooFewMinorityRows):
        R.smote(df, features=FEATS)


def test_few_boxes_are_measured():
    """Sixteen times the points, in sixteen times the cells: hardly more boxes for each point."""
    rng, measured = np.random.default_rng(3), {}
    for n in (4_000, 64_000):
        x = rng.random((n, 2))
        nodes = N._cut_cells(x, n // 100)
        cell = N._cell_of(x, nodes)
        low, high = (np.array([pick(x[cell == c], 0) for c in range(cell.max() + 1)]) for pick in (np.min, np.max))
        boxes = N._tree_boxes(nodes, low, high)
        radius = np.full(n, 0.5 / np.sqrt(n))
        query, found, away, count = N._cells_within(x, radius, nodes, *boxes)
        measured[n] = count / n
        # Every cell within reach is found, for some points in full.
        for i in range(0, n, n // 50):
            apart = np.sqrt((np.maximum(np.maximum(low - x[i], x[i] - high), 0) ** 2).sum(1))
            assert sorted(found[query == i]) == np.flatnonzero(apart <= radius[i]).tolist()
    assert measured[64_000] < 1.7 * measured[4_000] < 0.1 * 640
