"""Writers for tables, reports and scored batches.

Everything is written as Parquet unless a CSV is asked for; paths always
come from the caller and inputs are never written to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None, fmt: str = "parquet", dynamic: bool = False) -> str:
    """Write ``df``; with ``dynamic``, only the partitions that it has rows for are replaced."""
    writer = df.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)
    return path


def write_splits(df: DataFrame, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the train and test rows of a split table to two folders."""
    base = out_dir.rstrip("/")
    paths = {}
    for part in ("train", "test"):
        paths[part] = write_table(df.where(df["split"] == part).drop("split"),
                                  f"{base}/{part}", fmt=fmt)
    return paths


def write_feature_matrix(df: DataFrame, features: list[str], label: str, path: str) -> str:
    """Store features with the label as the last column."""
    cols = [c for c in df.columns if c not in features and c != label]
    return write_table(df.select(*cols, *features, label), path)
