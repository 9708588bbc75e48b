"""Jobs over the labelled customer file: cleaning, splitting and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.contract import CONTRACT_COLUMNS
from attrition.operators import profile, validation
from attrition.operators.split import split_counts, train_test_split
from attrition.sources.customer_file import contract_frame, drop_identifiers
from attrition.sources.tables import read_table
from attrition.sources import sinks

CUSTOMER_TABLE = "churn_history"


def cleaned_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer file with normalised names, ``row_id`` and no identifiers."""
    return contract_frame(drop_identifiers(read_table(spark, tables_dir, CUSTOMER_TABLE)))


def split_customers(cleaned: DataFrame, seed: int = 24, test_share: float = 0.2) -> DataFrame:
    """Cleaned rows with their ``split``, columns in contract order."""
    return contract_frame(train_test_split(cleaned, "row_id", seed, test_share))


def ingest_customer_file(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Read, clean and split the customer file; optionally write both parts.

    With ``out_dir`` the train and test rows are written to
    ``<out_dir>/train`` and ``<out_dir>/test`` and the row counts to
    ``<out_dir>/split_counts``. The input is only read.
    """
    df = split_customers(cleaned_customers(spark, tables_dir))
    if out_dir:
        df = df.persist()
        sinks.write_splits(df, out_dir)
        sinks.write_table(split_counts(df), f"{out_dir.rstrip('/')}/split_counts")
    return df


# --- queries -------------------------------------------------------------

def drop_identifiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_customers(spark, tables_dir)


def train_test_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_customer_file(spark, tables_dir).select("row_id", "split")


def ingest_customer_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_customer_file(spark, tables_dir)


def feature_roles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    roles = validation.feature_roles(cleaned_customers(spark, tables_dir))
    return spark.createDataFrame(roles, "column_name string, data_type string, role string")


def required_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaned_customers_all_columns(spark, tables_dir)
    return validation.required_columns(spark, [c for c in cleaned.columns if c != "row_id"])


def column_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaned_customers_all_columns(spark, tables_dir)
    return validation.column_count(spark, [c for c in cleaned.columns if c != "row_id"])


def cleaned_customers_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned customer file keeping columns outside the contract too."""
    return drop_identifiers(read_table(spark, tables_dir, CUSTOMER_TABLE))


def missing_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = ingest_customer_file(spark, tables_dir)
    return validation.missing_ratio(df, CONTRACT_COLUMNS)


def domain_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.domain_rules(cleaned_customers(spark, tables_dir))


def class_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = ingest_customer_file(spark, tables_dir).where(F.col("split") == "train")
    return profile.class_distribution(train)


def segment_churn_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.segment_churn_rates(cleaned_customers(spark, tables_dir))


# --- reference SQL (DuckDB, tables registered as views by name) ----------

CLEANED_CUSTOMERS_SQL = """
SELECT CAST(RowNumber AS BIGINT) AS row_id, CreditScore AS creditscore, Geography AS geography,
       Gender AS gender, Age AS age, Tenure AS tenure,
       CASE WHEN isnan(Balance) THEN NULL ELSE Balance END AS balance,
       NumOfProducts AS numofproducts, HasCrCard AS hascrcard, IsActiveMember AS isactivemember,
       CASE WHEN isnan(EstimatedSalary) THEN NULL ELSE EstimatedSalary END AS estimatedsalary,
       Exited AS exited
FROM churn_history
"""

INGESTED_CUSTOMERS_SQL = f"""
WITH d AS ({CLEANED_CUSTOMERS_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY md5('24:' || CAST(row_id AS VARCHAR)), row_id) AS rn,
             count(*) OVER () AS n FROM d)
SELECT row_id, CASE WHEN rn <= ceil(n / 5) THEN 'test' ELSE 'train' END AS split,
       creditscore, geography, gender, age, tenure, balance, numofproducts, hascrcard,
       isactivemember, estimatedsalary, exited
FROM r
"""

TRAIN_TEST_SPLIT_SQL = f"SELECT row_id, split FROM ({INGESTED_CUSTOMERS_SQL})"

MISSING_RATIO_SQL = f"""
WITH s AS ({INGESTED_CUSTOMERS_SQL})
SELECT split, column_name, null_ratio, null_ratio <= 0.0 AS passed FROM (
  SELECT split, unnest(['creditscore','geography','gender','age','tenure','balance',
                        'numofproducts','hascrcard','isactivemember','estimatedsalary','exited'])
           AS column_name,
         unnest([avg((creditscore IS NULL)::INT), avg((geography IS NULL)::INT),
                 avg((gender IS NULL)::INT), avg((age IS NULL)::INT), avg((tenure IS NULL)::INT),
                 avg((balance IS NULL)::INT), avg((numofproducts IS NULL)::INT),
                 avg((hascrcard IS NULL)::INT), avg((isactivemember IS NULL)::INT),
                 avg((estimatedsalary IS NULL)::INT), avg((exited IS NULL)::INT)]) AS null_ratio
  FROM s GROUP BY split)
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH s AS ({INGESTED_CUSTOMERS_SQL})
SELECT exited AS label, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM s WHERE split = 'train' AND exited IS NOT NULL GROUP BY exited
"""

SEGMENT_CHURN_RATES_SQL = f"""
WITH d AS ({CLEANED_CUSTOMERS_SQL}),
g AS (SELECT CASE lower(trim(geography)) WHEN 'france' THEN 'France' WHEN 'germany' THEN 'Germany'
                 WHEN 'spain' THEN 'Spain' ELSE 'Unknown' END AS geography,
             CASE lower(trim(gender)) WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male'
                 ELSE 'Unknown' END AS gender,
             numofproducts, exited
      FROM d WHERE exited IS NOT NULL)
SELECT geography, gender, numofproducts, count(*) AS customers,
       sum(CASE WHEN exited = 1 THEN 1 ELSE 0 END) AS leavers,
       sum(CASE WHEN exited = 1 THEN 1 ELSE 0 END) / count(*) AS churn_rate
FROM g GROUP BY ALL
"""

DOMAIN_RULES_SQL = f"""
WITH d AS ({CLEANED_CUSTOMERS_SQL})
SELECT column_name, nulls, violations FROM (
  SELECT unnest(['creditscore','geography','gender','age','tenure','balance','numofproducts',
                 'hascrcard','isactivemember','estimatedsalary','exited']) AS column_name,
         unnest([count(*) FILTER (creditscore IS NULL), count(*) FILTER (geography IS NULL),
                 count(*) FILTER (gender IS NULL), count(*) FILTER (age IS NULL),
                 count(*) FILTER (tenure IS NULL), count(*) FILTER (balance IS NULL),
                 count(*) FILTER (numofproducts IS NULL), count(*) FILTER (hascrcard IS NULL),
                 count(*) FILTER (isactivemember IS NULL),
                 count(*) FILTER (estimatedsalary IS NULL), count(*) FILTER (exited IS NULL)])
           AS nulls,
         unnest([count(*) FILTER (creditscore NOT BETWEEN 300 AND 850),
                 count(*) FILTER (lower(trim(geography)) NOT IN ('france','spain','germany')),
                 count(*) FILTER (lower(trim(gender)) NOT IN ('male','female')),
                 count(*) FILTER (age NOT BETWEEN 18 AND 92),
                 count(*) FILTER (tenure NOT BETWEEN 0 AND 10),
                 count(*) FILTER (balance NOT BETWEEN 0 AND 250000),
                 count(*) FILTER (numofproducts NOT BETWEEN 1 AND 4),
                 count(*) FILTER (hascrcard NOT IN (0, 1)),
                 count(*) FILTER (isactivemember NOT IN (0, 1)),
                 count(*) FILTER (estimatedsalary NOT BETWEEN 11 AND 200000),
                 count(*) FILTER (exited NOT IN (0, 1))]) AS violations
  FROM d)
"""
