"""Intermediate tables of one job, deleted when it ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition.session import scratch_path


class Workspace:
    """A new folder in the shared work folder, for tables that only this job reads.

    Tables are written as Parquet: a lost executor repeats one step, and Spark knows
    their sizes when it picks a join. Leaving the ``with`` block deletes the folder, so
    what a job returns has to be written elsewhere before.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._path, self._tables = spark, scratch_path(spark, "work"), 0

    def write(self, df: DataFrame) -> DataFrame:
        """``df`` as a written table."""
        self._tables += 1
        path = f"{self._path}/{self._tables}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
