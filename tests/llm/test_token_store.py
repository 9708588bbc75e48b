"""The token store: round trips by table and by key."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from attrition.llm import token_store as store
from attrition.llm.encoding import tokenizer_file


def test_perfect_hash():
    keys = [f"doc {i}" for i in range(5_000)]
    index = store.PerfectHash.build(keys)
    assert index.find(keys).tolist() == list(range(5_000)) and len(index.slots) == 5_000
    assert (index.find([f"other {i}" for i in range(5_000)]) == -1).all()
    assert store.PerfectHash.build([]).find(["a"]).tolist() == [-1]


def test_round_trip(spark, out_dir):
    path = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    rows = [(i * 3 - 50, f"text {i} " * (i % 40), 0) for i in range(400)] + [
        (8, "twice", 0), (8, "twice", 0), (None, "no key", 1), (9_999, None, 1), (10_000, "long " * 40_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(6)
    store.write_token_store(docs, f"{out_dir}/store", path)
    got = store.read_token_store(spark, f"{out_dir}/store").orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    texts = {r[0]: r[1] or "" for r in rows}
    expected_start = 0
    for row in got:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == expected_start
        assert ids == whole.encode(texts[row.doc_id], add_special_tokens=False).ids + [2]
        expected_start += len(ids)
    found = store.read_token_store(spark, f"{out_dir}/store", keys=[8, 10_000, 9]).collect()
    assert sorted(r.doc_id for r in found) == [8, 8, 10_000]
    assert {r.start for r in found} <= {r.start for r in got}


def test_empty_table(spark, out_dir):
    docs = spark.createDataFrame([], "doc_id string, text string")
    store.write_token_store(docs, f"{out_dir}/store", tokenizer_file("byte_bpe_50k.json"))
    assert store.read_token_store(spark, f"{out_dir}/store").count() == 0
