"""Cleaning, splitting and profiling of the labelled customer file."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from attrition.plans import customers as C
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_split_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    df = C.ingest_customer_file_job(spark, tables)
    assert_matches(df, tables, C.INGESTED_CUSTOMERS_SQL)


def test_split_ignores_partitioning(spark, small_dir):
    a = C.train_test_split_job(spark, small_dir)
    cleaned = C.cleaned_customers(spark, small_dir).repartition(7, "age")
    b = C.split_customers(cleaned).select("row_id", "split")
    assert sorted(a.collect()) == sorted(b.collect())


def test_drop_identifiers_keeps_every_row(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/churn_history.parquet").count()
    df = C.drop_identifiers_job(spark, odd_dir)
    assert df.count() == raw
    assert df.columns[0] == "row_id" and "surname" not in df.columns
    assert_matches(df, odd_dir, C.CLEANED_CUSTOMERS_SQL)


def test_messy_headers_are_normalised(spark):
    from attrition.sources.customer_file import drop_identifiers
    df = spark.createDataFrame([(1, 7, "x", 600)], ["  RowNumber ", "CustomerId", "SURNAME", "CreditScore"])
    out = drop_identifiers(df)
    assert out.columns == ["row_id", "creditscore"]
    clash = spark.createDataFrame([(1, 2, 3)], ["rownumber", "Age", " age"])
    with pytest.raises(ValueError):
        drop_identifiers(clash)


def test_missing_ratio_and_profiles(spark, odd_dir):
    assert_matches(C.missing_ratio_job(spark, odd_dir), odd_dir, C.MISSING_RATIO_SQL)
    assert_matches(C.class_distribution_job(spark, odd_dir), odd_dir, C.CLASS_DISTRIBUTION_SQL)
    assert_matches(C.segment_churn_rates_job(spark, odd_dir), odd_dir, C.SEGMENT_CHURN_RATES_SQL)
    assert_matches(C.domain_rules_job(spark, odd_dir), odd_dir, C.DOMAIN_RULES_SQL,
                   columns=["column_name", "nulls", "violations"])


def test_schema_checks(spark, small_dir):
    req = C.required_columns_job(spark, small_dir)
    assert req.where(~F.col("present")).count() == 0 and req.count() == 11
    cc = C.column_count_job(spark, small_dir).first()
    assert (cc.expected, cc.actual, cc.passed) == (11, 11, True)
    roles = {r.column_name: r.role for r in C.feature_roles_job(spark, small_dir).collect()}
    assert roles["exited"] == "label" and roles["geography"] == "categorical"
    assert roles["hascrcard"] == "numeric" and len(roles) == 11


def test_missing_columns_are_reported(spark):
    from attrition.operators.validation import required_columns
    rows = required_columns(spark, ["creditscore", "age"]).collect()
    assert sum(r.present for r in rows) == 2 and len(rows) == 11


def test_csv_reader_types_by_contract(spark, out_dir):
    from attrition.sources.customer_file import drop_identifiers, read_customer_csv
    path = f"{out_dir}/customers.csv"
    # A made-up customer file with padded headers, null tokens and a fractional integer.
    with open(path, "w") as f:
        f.write(" RowNumber ,CreditScore,Geography,Gender,Age,Tenure,Balance,NumOfProducts,"
                "HasCrCard,IsActiveMember,EstimatedSalary,Exited\n")
        f.write("1,600,France,Male,40,3,NA,2,1,1,5000.5,0\n")
        f.write("2,5.0,Spain,,null,3.5,10.0,1,0,1,abc,1\n")
    df = drop_identifiers(read_customer_csv(spark, path))
    types = dict(df.dtypes)
    assert types["creditscore"] == "int" and types["balance"] == "double" and types["geography"] == "string"
    rows = {r.row_id: r for r in df.collect()}
    assert rows[1].balance is None and rows[1].estimatedsalary == 5000.5
    assert rows[2].creditscore == 5 and rows[2].age is None and rows[2].tenure is None
    assert rows[2].gender is None and rows[2].estimatedsalary is None
