"""The corpus stages, one by one and together."""

from __future__ import annotations

import corpus_pipeline
from attrition.llm import toxicity
from attrition.llm.exact_dedup import drop_exact_copies
from attrition.llm.near_duplicates import drop_near_duplicates


def test_stages_keep_columns_and_clean_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    toxic = {r.doc_id for r in spark.read.parquet(f"{medium_dir}/labels.parquet").filter("toxic = 1").collect()}
    left = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, medium_dir)
        assert after.columns == docs.columns
        now = {r.doc_id for r in after.collect()}
        if name == "toxicity":
            assert left - now and len(left - now - toxic) < 0.1 * len(left)
        elif name == "personal_data":
            assert now == left
        else:
            assert now < left
    assert corpus_pipeline.packed(spark, docs, medium_dir).count() > 0


def test_whole_run(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        pieces = corpus_pipeline.run(spark, folder)
        assert pieces.groupBy("sequence_id").sum("length").filter("`sum(length)` > 1024").count() == 0
        assert pieces.count() > 0


def test_rows_without_or_with_repeated_ids_are_judged_one_by_one(spark, monkeypatch):
    first, second = (" ".join(f"{name}{i}" for i in range(60)) for name in ("first", "second"))
    rows = [(None, first), (None, first), (None, second), (None, second + " more"), (7, "twice"), (7, "twice"), (None, "blorfkin")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [(None, first), (None, second), (None, second + " more"), (None, "blorfkin"), (7, "twice")]
    assert sorted(map(tuple, drop_exact_copies(docs).collect()), key=str) == sorted(left, key=str)
    near = sorted((r.text[:5] for r in drop_near_duplicates(docs).collect()))
    assert near == ["blorf", "first", "secon", "twice"]
    # A made-up insult is all that this model knows.
    model = toxicity.ToxicityModel.from_landmarks(toxicity._codes(["blorfkin"]), toxicity.np.ones(1), -0.5)
    monkeypatch.setattr(toxicity, "train_toxicity_model", lambda docs, labels: model)
    clean = toxicity.drop_toxic(docs, docs)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(rows[:-1], key=str)
