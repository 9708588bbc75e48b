"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.session import cut_lineage


def connected_components(links: DataFrame, keep: Callable[[DataFrame], DataFrame] = cut_lineage) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``root``.

    ``links`` has two integer columns. Stars grow in two alternating steps:
    every node passes its smallest neighbour on to its larger neighbours, then
    to its smaller ones, until each component is one star around its smallest
    node. ``keep`` materialises each step. Nodes without a link (or linked
    only with themselves) are not listed.
    """
    a, b = links.columns
    links = keep(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct())
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smallest = links.groupBy("a").agg(F.min("b").alias("least"))
        links = keep(links.join(smallest, "a").select("b", "least").union(smallest.select("a", "least"))
                     .toDF("a", "b").filter("a <> b").distinct())
    return links.toDF("node", "root")


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller one, which has none itself."""
    ends = links.selectExpr("a AS node", "1 AS down", "0 AS up").union(links.selectExpr("b", "0", "1"))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).filter("down + up > 1 AND down > 0").isEmpty()
