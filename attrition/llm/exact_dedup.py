"""Exact duplicates by whole text, whatever the white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.session import number_rows
from attrition.sources.tables import read_table

SALTS = 16


def _identity(text: Column) -> list[Column]:
    """Key columns of a text: its digest, plus a second hash and the length."""
    return [F.sha2(F.encode(text, "UTF-8"), 256).alias("text_sha256"), F.xxhash64(text).alias("check"),
            F.length(text).alias("size")]


def group_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of equal texts that each document belongs to.

    Texts are equal when identical without ASCII white space; null counts as
    empty. The row with the most code points stays, then the smallest id.
    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.

    Copies combine in three stages, each grouping by the full text: within a
    map task, among the tasks of one salt, and over all salts. So a text that
    makes up a third of the table reaches the last stage as ``SALTS`` rows.

    Rows repeated under one id count one by one and share its verdict; a null
    id loses to every other id; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.length("text").alias("length"),
                         F.regexp_replace("text", r"[\x20\x09-\x0D]+", "").alias("content"))
    identity = ["text_sha256", "check", "size"]
    keyed = texts.select("doc_id", "length", "content", *_identity(F.col("content")))
    rank = F.struct((-F.col("length")).alias("shortness"), F.isnull("doc_id").alias("unnamed"), "doc_id")
    salted = (keyed.withColumn("salt", F.spark_partition_id() % SALTS)
              .groupBy(*identity, "content", "salt")
              .agg(F.min(rank).alias("best"), F.count("*").alias("rows")))
    groups = (salted.groupBy(*identity, "content")
              .agg(F.min("best").alias("best"), F.sum("rows").alias("group_size"))
              .select(*identity, F.col("best.doc_id").alias("keep_id"), "group_size"))
    return keyed.drop("content", "length").join(groups, identity).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    Rows are told apart even without an id or under the same one.
    """
    rows = number_rows(docs)
    place = F.struct(F.isnull(id_col).alias("unnamed"), F.col(id_col).alias("id"), "_row")
    groups = group_exact_copies(rows.select(place.alias("_place"), F.col(text_col).alias("text")), "_place")
    return rows.join(groups.filter("kept").select("doc_id._row"), "_row", "left_semi").select(docs.columns)


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each group of identical texts."""
    return group_exact_copies(read_table(spark, tables_dir, "documents"))
