"""An append-only log of predictions that can be compacted while it is read and written."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MANIFEST = "step long, log_date date, folder string, live boolean"
TARGET_BYTES = 128 * 1024 * 1024


@dataclass
class PredictionLog:
    """Entries under ``root``, by ``log_date``, and a manifest of the folders that count.

    Entries are written to a folder of their own first. Then one small file is
    added to the manifest, which says for each date of the folder that it is live, and
    for the folders that it replaces that they are not. Readers see such a file whole or
    not at all, so they see every entry once at any time; a job that breaks off
    leaves a folder that nobody reads. Old folders stay for readers that still use
    them. Appending and compacting may run at once, two compactions may not.
    """

    spark: SparkSession
    root: str

    def _commit(self, changes: DataFrame) -> None:
        step = 1 + (self._manifest().agg(F.max("step")).first()[0] or 0)
        changes.select(F.lit(step).cast("long").alias("step"), "log_date", "folder", "live").coalesce(1).write.mode(
            "append").parquet(f"{self.root}/manifest")

    def _manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifest")
        except AnalysisException:
            return self.spark.createDataFrame([], MANIFEST)

    def _live(self) -> list[tuple]:
        """(date, folder) pairs that readers use: dates times parts, however many entries there are."""
        # A folder is added once and given up at most once.
        live = self._manifest().groupBy("log_date", "folder").agg(F.bool_and("live").alias("live")).where("live")
        return [(r.log_date, r.folder) for r in live.collect()]

    def _write(self, entries: DataFrame) -> str:
        folder = f"entries-{uuid.uuid4().hex}"
        entries.write.partitionBy("log_date").parquet(f"{self.root}/{folder}")
        return folder

    def _added(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{folder}").select(
            F.col("log_date").cast("date").alias("log_date"), F.lit(folder).alias("folder"), F.lit(True).alias("live")).distinct()

    def append(self, entries: DataFrame) -> None:
        """Add entries, which have a ``log_date``; none at all change nothing."""
        if not entries.isEmpty():
            self._commit(self._added(self._write(entries)))

    def read(self, pairs: list[tuple] | None = None) -> DataFrame:
        """All live entries, or those of the given (date, folder) pairs."""
        pairs = self._live() if pairs is None else pairs
        if not pairs:
            raise ValueError("the prediction log has no entries")
        paths = [f"{self.root}/{folder}/log_date={date}" for date, folder in pairs]
        # The date is in the path only.
        date = F.to_date(F.regexp_extract("_metadata.file_path", "log_date=([0-9-]+)", 1))
        return self.spark.read.parquet(*paths).withColumn("log_date", date)

    def files(self) -> DataFrame:
        """Live files and their size for each date."""
        each = self.read().select("log_date", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
        return each.distinct().groupBy("log_date").agg(F.count("path").alias("files"), F.sum("size").alias("bytes"))

    def compact(self, target_bytes: int = TARGET_BYTES) -> None:
        """Merge each date's files into as few as the target size allows. Dates that have so few are left alone."""
        pairs = self._live()
        wanted = F.ceil(F.col("bytes") / target_bytes).cast("int")
        crowded = {r.log_date: r.wanted for r in self.files().select("log_date", "files", wanted.alias("wanted")).where(
            "files > wanted").collect()}
        pairs = [(date, folder) for date, folder in pairs if date in crowded]
        if not pairs:
            return
        counts = self.spark.createDataFrame(list(crowded.items()), "log_date date, _files int")
        rows = self.read(pairs)
        columns = rows.columns
        spread = rows.join(F.broadcast(counts), "log_date").withColumn("_file", F.pmod(F.xxhash64("request_id"), F.col("_files")))
        folder = self._write(spread.repartition(sum(crowded.values()), "log_date", "_file").select(*columns))
        replaced = self.spark.createDataFrame([(*pair, False) for pair in pairs], "log_date date, folder string, live boolean")
        self._commit(self._added(folder).union(replaced))
