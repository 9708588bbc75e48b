"""The request stream equals the whole-table answer, across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from attrition.sources.catalog import load_catalog, serving_model
from attrition.streaming import requests as S
from attrition.streaming.escalations import COLUMNS, EscalationStream, escalations


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_equals_batch_with_restart(spark, small_dir, out_dir):
    requests = spark.read.parquet(f"{small_dir}/score_requests.parquet")
    landing = os.path.join(out_dir, "landing")
    # Three arrival files, delivered in two runs of the stream.
    ordered = requests.withColumn("_part", (F.hash("request_id") % 3 + 3) % 3)
    for part in range(3):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(
            os.path.join(landing, f"part{part}"))
    model = serving_model(load_catalog(spark, small_dir))
    job = S.RequestScoringStream(spark, model, os.path.join(out_dir, "out"))
    files = sorted(
        os.path.join(root, f) for root, _, names in os.walk(landing) for f in names
        if f.endswith(".parquet"))
    inbox = os.path.join(out_dir, "inbox")
    os.makedirs(inbox)
    for i, f in enumerate(files[:2]):
        os.link(f, os.path.join(inbox, f"f{i}.parquet"))
    job.run(S.request_source(spark, inbox, files_per_batch=1))
    for i, f in enumerate(files[2:], start=2):
        os.link(f, os.path.join(inbox, f"f{i}.parquet"))
    job.run(S.request_source(spark, inbox, files_per_batch=1))
    want = S.score_request_table(requests, model)
    cols = ["request_id", "prediction", "churn_probability", "risk_tier"]
    assert _rows(job.scored(), cols) == _rows(want, cols)
    got_ids = job.scored().groupBy("request_id").count().where("count > 1").count()
    assert got_ids == 0
    assert job.prediction_log().count() == job.scored().count()
    summary = {(r.day, r.risk_tier): r.requests for r in job.summary().collect()}
    direct = {(r.day, r.risk_tier): r.requests for r in S.daily_summary(want).collect()}
    assert summary == direct
    assert job.quarantine().where(F.col("reason").isNull()).count() == 0


def test_only_new_and_earlier_copies_pass(spark, out_dir):
    # Requests made up for the test: (id, minute received, payload), in four files and two runs.
    files = [[(1, 50, "a"), (1, 40, "b"), (2, 10, "c")], [(1, 40, "b"), (1, 45, "d"), (3, 5, "e")],
             [(1, 30, "f"), (1, 35, "g"), (2, 10, "c")], [(1, 30, "f"), (1, 31, "h"), (3, 4, "i")]]
    inbox, passed = os.path.join(out_dir, "inbox"), []

    class Recorder(S.RequestScoringStream):
        def handle(self, firsts, batch_id):
            passed.extend((r.request_id, r.received_at.minute, r.payload, r.handled_at and r.handled_at.minute)
                          for r in firsts.collect())

    job = Recorder(spark, None, os.path.join(out_dir, "out"))
    for part in files:
        rows = [(i, None, m, p) for i, m, p in part]
        table = spark.createDataFrame(rows, "request_id long, customer_id long, m int, payload string")
        table.selectExpr("request_id", "customer_id", "timestamp_seconds(60 * m) AS received_at", "payload").coalesce(
            1).write.mode("append").parquet(inbox)
        job.run(S.request_source(spark, inbox))
    want = [(1, 40, "b", None), (2, 10, "c", None), (3, 5, "e", None), (1, 30, "f", 40), (3, 4, "i", 5)]
    assert sorted(passed, key=str) == sorted(want, key=str)


def test_a_batch_is_read_once(spark, small_dir, out_dir):
    reads = os.path.join(out_dir, "reads")

    def note(payload):
        with open(reads, "a") as file:
            file.write(".")
        return payload

    table = spark.read.parquet(f"{small_dir}/score_requests.parquet").where("request_id < 100").dropDuplicates(["request_id"])
    firsts = table.withColumns({"payload": F.udf(note)("payload"), "handled_at": F.lit(None).cast("timestamp")})
    EscalationStream(spark, serving_model(load_catalog(spark, small_dir)), os.path.join(out_dir, "out")).handle(firsts, 0)
    assert os.path.getsize(reads) == table.count() > 0


def test_each_batch_writes_one_file_a_date(spark, out_dir):
    job = S.RequestScoringStream(spark, None, out_dir)
    rows = spark.range(0, 400, 1, 4).selectExpr("id", "date_add(DATE'2024-01-01', int(id % 3)) AS day", "0L AS batch_id")
    job._write(rows, "scored", ["day", "batch_id"])
    assert len(spark.read.parquet(job.paths.table("scored")).inputFiles()) == 3


def test_stream_job_on_table(spark, small_dir):
    out = S.score_request_stream_job(spark, small_dir)
    assert out.columns == S.SCORED_COLUMNS
    for r in out.limit(100).collect():
        tier = "High" if r.churn_probability >= 70 else "Medium" if r.churn_probability >= 40 else "Low"
        assert r.risk_tier == tier


def test_retries_that_arrive_before_their_originals(spark, small_dir, out_dir):
    table = spark.read.parquet(f"{small_dir}/score_requests.parquet").where("request_id % 4 = 0").cache()
    # Retries made up for the test: each request is sent again two days later, and that copy arrives first.
    later = table.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 2 DAYS"))
    both = later.union(table)
    inbox = os.path.join(out_dir, "inbox")
    model = serving_model(load_catalog(spark, small_dir))
    job = EscalationStream(spark, model, os.path.join(out_dir, "out"))
    for part in (later, table.where("request_id % 8 = 0"), table.where("request_id % 8 = 4")):
        part.coalesce(1).write.mode("append").parquet(inbox)
        job.run(S.request_source(spark, inbox))
    want = S.score_request_table(both, model).cache()
    assert _rows(job.scored(), S.SCORED_COLUMNS) == _rows(want, S.SCORED_COLUMNS)
    log = ["request_id", "logged_at", "log_date", "entry"]
    assert _rows(job.prediction_log(), log) == _rows(S.log_entries(want), log)
    days = ["day", "risk_tier", "requests", "predicted_leavers"]
    assert _rows(job.summary(), days) == _rows(S.daily_summary(want), days)
    assert _rows(job.alerts(), COLUMNS) == _rows(escalations(want), COLUMNS)


def test_escalations(spark):
    # Scores made up for the test; customer 2 falls, customer 3 has one request, one has no customer.
    rows = [(1, 1, 10, "Low", 5.0), (2, 1, 30, "High", 80.0), (3, 1, 20, "Medium", 50.0), (4, 2, 10, "High", 75.0),
            (5, 2, 11, "Low", 1.0), (6, 3, 10, "High", 90.0), (7, None, 10, "Low", 1.0), (8, None, 11, "High", 90.0),
            (9, 1, 30, "High", 81.0)]
    scored = spark.createDataFrame(rows, "request_id long, customer_id long, t long, risk_tier string, churn_probability double")
    got = escalations(scored.withColumn("received_at", F.timestamp_seconds("t")))
    assert _rows(got, ["request_id", "previous_request_id", "previous_tier"]) == [(2, 3, "Medium"), (3, 1, "Low")]
