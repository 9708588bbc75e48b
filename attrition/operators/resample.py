"""Class rebalancing for fitting: SMOTE oversampling and Tomek-link cleaning.

Both use :mod:`attrition.operators.neighbours`, so no step compares all
pairs of rows. Random draws come from seeded hashes of row ids, so the same
input gives the same rows on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.contract import FEATURES, LABEL
from attrition.functions.hashing import hash_bucket, hash_uniform, seeded_md5
from attrition.operators.neighbours import nearest_neighbours
from attrition.operators.ranking import running_totals
from attrition.operators.split import merge_copies, smallest_by_hash
from attrition.session import cut_lineage

SMOTE_NEIGHBOURS = 5
SEED = 42


class TooFewMinorityRows(ValueError):
    """SMOTE needs more minority rows than neighbours."""


def class_counts(rows: DataFrame, label: str = LABEL) -> dict[int, int]:
    return {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def minority_class(counts: dict[int, int]) -> tuple[int, int, int]:
    """(minority label, minority rows, majority rows); class 1 wins a tie."""
    labels = sorted(counts, key=lambda c: (counts[c], -c))
    minority = labels[0]
    majority = labels[-1]
    return minority, counts[minority], counts[majority]


def smote(rows: DataFrame, k: int = SMOTE_NEIGHBOURS, seed: int = SEED,
          features: list[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Synthetic minority rows until both classes are equal.

    ``rows`` are labelled feature rows with ``row_id`` (copies allowed). Each
    synthetic row has a source x, one of x's k nearest minority neighbours z
    and a gap u in [0, 1), and equals x + u (z - x).
    """
    spark = rows.sparkSession
    counts = class_counts(rows, label)
    schema = _synthetic_schema(features, label)
    if len(counts) < 2:
        return spark.createDataFrame([], schema)
    minority, b, a = minority_class(counts)
    needed = a - b
    if needed <= 0:
        return spark.createDataFrame([], schema)
    if b <= k:
        raise TooFewMinorityRows(f"{b} minority rows; SMOTE needs more than {k}")
    minor = rows.where(F.col(label) == minority)
    neighbours = cut_lineage(nearest_neighbours(minor, features, k))
    points = cut_lineage(merge_copies(minor.select("row_id", *features)))
    # Every copy draws needed // b times; the first needed % b copies in seeded
    # hash order draw once more.
    base, extra = divmod(needed, b)
    marked = smallest_by_hash(points, "row_id", "_copies", extra, seed)
    marked = marked.withColumn("_draws", F.col("_copies") * base + F.col("_taken")).persist()
    max_id = rows.agg(F.max("row_id")).first()[0] or 0
    hashed = marked.withColumn("_h", seeded_md5(seed, F.col("row_id")))
    numbered = running_totals(hashed.where(F.col("_draws") > 0), [], ["_h", "row_id"], ["_draws"],
                              bucket=hash_bucket(F.col("_h")))
    n_neigh = neighbours.groupBy("row_id").agg(F.max("rank").alias("_k"))
    draws = numbered.join(n_neigh, "row_id").select(
        "row_id", "_k", *features, "_draws_before",
        F.explode(F.sequence(F.lit(0).cast("long"), (F.col("_draws") - 1).cast("long"))).alias("_j"))
    pick = (F.floor(hash_uniform(seed, F.col("row_id"), F.col("_j"), F.lit("z")) * F.col("_k"))
            .cast("int") + 1)
    gap = hash_uniform(seed, F.col("row_id"), F.col("_j"), F.lit("u"))
    draws = draws.select(
        (F.lit(max_id + 1) + F.col("_draws_before") + F.col("_j")).alias("synthetic_id"),
        F.col("row_id").alias("source_id"), pick.alias("rank"), gap.alias("gap"),
        *[F.col(f).alias(f"_x_{f}") for f in features])
    with_z = draws.join(neighbours.select(F.col("row_id").alias("source_id"), "rank",
                                          "neighbour_id"), ["source_id", "rank"])
    z_feats = points.select(F.col("row_id").alias("neighbour_id"),
                            *[F.col(f).alias(f"_z_{f}") for f in features])
    full = with_z.join(z_feats, "neighbour_id")
    return full.select(
        "synthetic_id", "source_id", "neighbour_id", "gap",
        *[(F.col(f"_x_{f}") + F.col("gap") * (F.col(f"_z_{f}") - F.col(f"_x_{f}"))).alias(f)
          for f in features],
        F.lit(minority).cast("int").alias(label))


def _synthetic_schema(features: list[str], label: str) -> str:
    cols = ["synthetic_id bigint", "source_id bigint", "neighbour_id bigint", "gap double"]
    cols += [f"{f} double" for f in features] + [f"{label} int"]
    return ", ".join(cols)


def tomek_links(rows: DataFrame, features: list[str] = FEATURES, label: str = LABEL,
                id_col: str = "row_id") -> DataFrame:
    """(minority_id, majority_id, distance) of opposite-class mutual nearest neighbours."""
    nearest = cut_lineage(nearest_neighbours(rows, features, 1, id_col=id_col))
    labels = rows.groupBy(F.col(id_col).alias("row_id")).agg(F.first(label).alias("_y"))
    nn = nearest.join(labels, "row_id").select("row_id", "neighbour_id", "distance", "_y")
    a = nn.alias("a")
    b = nn.alias("b")
    mutual = a.join(b, (F.col("a.neighbour_id") == F.col("b.row_id"))
                    & (F.col("b.neighbour_id") == F.col("a.row_id"))
                    & (F.col("a._y") == 1) & (F.col("b._y") == 0))
    return mutual.select(F.col("a.row_id").alias("minority_id"),
                         F.col("b.row_id").alias("majority_id"), F.col("a.distance"))


def smote_tomek(rows: DataFrame, seed: int = SEED, features: list[str] = FEATURES,
                label: str = LABEL) -> DataFrame:
    """Oversample with SMOTE, then drop both rows of every Tomek link.

    Output: row_id (NULL for synthetic rows), synthetic, features, label.
    """
    originals = cut_lineage(rows.select("row_id", *features, label))
    synthetic = smote(originals, seed=seed, features=features, label=label)
    combined = cut_lineage(originals.withColumn("_id", F.col("row_id")).unionByName(
        synthetic.select(F.col("synthetic_id").alias("_id"), *features, label)
        .withColumn("row_id", F.lit(None).cast("long"))))
    links = tomek_links(combined, features, label, id_col="_id")
    removed = links.select(F.col("minority_id").alias("_id")).unionByName(
        links.select(F.col("majority_id").alias("_id")))
    kept = combined.join(removed, "_id", "left_anti")
    return kept.select("row_id", F.col("row_id").isNull().alias("synthetic"), *features,
                       F.col(label).cast("int").alias(label))
