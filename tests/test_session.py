"""Settings and helpers of the session."""

from __future__ import annotations

from attrition.session import spread


def test_spreading_runs_nothing(spark):
    # The shuffle fails as soon as it runs.
    failing = spark.range(10).selectExpr("if(id >= 0, raise_error('this ran'), id) AS x").groupBy("x").count()
    assert spread(failing).columns == ["x", "count"]


def test_few_partitions_are_spread(spark):
    assert spread(spark.range(0, 10, 1, 1)).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
