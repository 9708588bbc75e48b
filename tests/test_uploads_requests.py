"""Parsing of uploaded files and request payloads."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from attrition.plans import requests as Q
from attrition.sources import requests as R
from tests.oracle import assert_matches

INPUTS = ["creditscore", "geography", "gender", "age", "tenure", "balance", "numofproducts",
          "hascrcard", "isactivemember", "estimatedsalary"]


def _payload(**over):
    base = dict(CreditScore=600.0, Geography=0, Gender=1, Age=40.0, Tenure=5, Balance=1.5,
                NumOfProducts=2, HasCrCard=1, IsActiveMember=0, EstimatedSalary=5000.0)
    base.update(over)
    return json.dumps({k: v for k, v in base.items() if v != "DROP"})


def test_coerce_reasons(spark):
    # Payloads made up for the test, one per rule.
    cases = [
        (1, _payload(), None),
        (2, _payload(Tenure="DROP"), "missing:tenure"),
        (3, _payload(Age=None), "missing:age"),
        (4, _payload(CreditScore="abc"), "invalid:creditscore"),
        (5, _payload(NumOfProducts=" 2 "), None),
        (6, _payload(Tenure=3.5), "invalid:tenure"),
        (7, _payload(Tenure=3.0), None),
        (8, '{"CreditScore": 600.0, "Geography": 0', "malformed"),
        (9, _payload()[:-1] + ', "creditscore": 5}', "duplicate:creditscore"),
        (10, "[1, 2]", "malformed"),
        (11, _payload(Gender="x", Age="y"), "invalid:gender"),
    ]
    df = spark.createDataFrame([(i, None, p) for i, p, _ in cases],
                               "request_id long, received_at timestamp, payload string")
    got = {r.request_id: r for r in R.coerce_records(df).collect()}
    for i, _, reason in cases:
        assert got[i].reason == reason, (i, got[i].reason)
        assert got[i].accepted == (reason is None)
    assert got[7].tenure == 3 and got[5].numofproducts == 2
    assert got[4].age is None


def test_requests_on_table(spark, small_dir):
    rec = Q.coerce_records_job(spark, small_dir)
    total = spark.read.parquet(f"{small_dir}/score_requests.parquet").count()
    assert rec.count() == total
    dec = Q.decode_categories_job(spark, small_dir).collect()
    names = {0: "France", 1: "Germany", 2: "Spain"}
    for r in dec:
        assert r.geography == names.get(r.geography_code)


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filters_do_not_parse_payloads_again(spark, small_dir):
    plan = _optimized(Q.decode_categories_job(spark, small_dir))
    assert plan.count("json_tuple(") == 1 and "get_json_object(" not in plan


def test_each_number_is_checked_once(spark, small_dir):
    assert _optimized(Q.coerce_records_job(spark, small_dir)).count("RLIKE(") == len(INPUTS)


@pytest.mark.parametrize("payload, reason, age", [
    ("{}", None, 40.0), ("\n\t {} \r\n", None, 40.0), ("{} x", "malformed", None), ("{}]", "malformed", None),
    ("{}}", "malformed", None), ("{}] }", "malformed", None), ("{},{}", "malformed", None), ('{},"a":{}', "malformed", None),
    ("[{}]", "malformed", None), ("x{}", "malformed", None), ("{", "malformed", None), ("", "malformed", None), (None, "malformed", None)])
def test_whole_payload_is_one_object(spark, payload, reason, age):
    # Payloads made up for the test; {} stands for a complete record.
    record = ('{"CreditScore": 600, "geography": 1, "gender": "\\t0 ", "Age": " 40\\n", "tenure": 3, "balance": 0, '
              '"numofproducts": 1, "hascrcard": 1, "isactivemember": 0, "estimatedsalary": 5e4}')
    text = payload and payload.replace("{}", record)
    requests = spark.createDataFrame([(1, text)], "request_id long, payload string").withColumn("received_at", F.current_timestamp())
    row = R.coerce_records(requests).first()
    assert (row.reason, row.accepted, row.age) == (reason, reason is None, age)
