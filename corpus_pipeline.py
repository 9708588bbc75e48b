"""From raw documents to packed training sequences.

Each stage takes what the one before kept: harmful documents go, then copies,
then near-duplicates; personal data is replaced; the rest is packed. Every stage
but the last returns the columns of ``documents``. Stages are written to the
session's shared folder and read again, so a lost executor repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.encoding import tokenizer_file
from attrition.llm.exact_dedup import drop_exact_copies
from attrition.llm.near_duplicates import drop_near_duplicates
from attrition.llm.packing import pack_documents
from attrition.llm.personal_data import redact
from attrition.llm.toxicity import drop_toxic
from attrition.session import scratch_path
from attrition.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the model, learnt from all labels, does not find toxic."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced and lengths brought up to date."""
    length = F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType)
    return redact(docs).withColumn("n_chars", length)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids, laid out in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_copies", without_copies),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; an empty table gives no sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
