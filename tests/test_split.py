"""The train/test split against sorting all rows by hash."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from attrition.operators.split import exact_share, merge_copies, train_test_split
from attrition.plans.features import fixed_size_sample


def digest(row_id):
    return hashlib.md5(f"24:{'' if row_id is None else row_id}".encode()).hexdigest()


@pytest.mark.parametrize("hot", [0, 1, 60, 400])
def test_every_row_keeps_its_values(spark, hot):
    rng = random.Random(hot)
    rows = [(rng.choice([None, *range(150)]), rng.randint(0, 9), rng.choice("xyz")) for _ in range(300)]
    # One number holds up to half of all rows, and stands where the test set ends.
    edge = sorted((digest(r[0]), r[0] or 0) for r in rows)[50][1]
    rows += [(edge, i % 50, "hot") for i in range(hot)]
    df = spark.createDataFrame(rows, "row_id long, age int, note string").repartition(5)
    got = train_test_split(df).collect()
    assert Counter((r.row_id, r.age, r.note) for r in got) == Counter(rows)
    test = [r for r in got if r.split == "test"]
    assert len(test) == exact_share(len(rows), 0.2)
    hashes = sorted(digest(r[0]) for r in rows)
    assert sorted(digest(r.row_id) for r in test) == hashes[:len(test)]
    # The same rows are chosen however they are dealt out.
    again = train_test_split(df.repartition(3, "age")).collect()
    assert Counter(got) == Counter(again)


@pytest.mark.parametrize("rows, size", [([], 0), ([(1, "a")], 1), ([(1, "a")] * 10, 2)])
def test_small_tables(spark, rows, size):
    got = train_test_split(spark.createDataFrame(rows, "row_id long, note string"))
    assert got.where("split = 'test'").count() == size and got.count() == len(rows)


def test_rows_are_not_shuffled(spark, small_dir):
    customers = spark.read.parquet(f"{small_dir}/churn_history.parquet")
    plan = train_test_split(customers, "CustomerId", seed=3).where("split = 'test'")._jdf.queryExecution().toString()
    assert "Exchange" not in plan


def test_merging_copies(spark):
    rows = [(1, 5, None), (1, 5, None), (2, 6, 1.5)]
    merged = merge_copies(spark.createDataFrame(rows, "row_id long, a int, b double"))
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 2, 5, None), (2, 1, 6, 1.5)]
    different = spark.createDataFrame(rows + [(2, 7, 1.5)], "row_id long, a int, b double")
    with pytest.raises(Exception, match="rows with different values share row_id 2"):
        merge_copies(different).collect()


def test_fixed_size_sample(spark):
    rows = [(i, i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "row_id long, x int").repartition(6)
    want = sorted(range(500), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())[:200]
    assert sorted(r.row_id for r in fixed_size_sample(df).collect()) == sorted(want)
    assert fixed_size_sample(df.limit(7)).count() == 7
