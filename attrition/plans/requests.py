"""Jobs over single scoring requests read as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition.sources import requests as R
from attrition.sources.tables import read_table

REQUESTS_TABLE = "score_requests"


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REQUESTS_TABLE)


def coerce_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.coerce_records(score_requests(spark, tables_dir))


def decode_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.decode_categories(R.coerce_records(score_requests(spark, tables_dir)))
