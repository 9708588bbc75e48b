"""Encoding, packing and BPE against the tokenizers library itself."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from attrition.llm import bpe, packing
from attrition.llm.encoding import ByteLevelEncoder, tokenizer_file

TEXTS = [
    "", " ", "  two  spaces ", "It's a test, isn't it?", "tab\tand\nlines \n\n next", "a <|endoftext|> b<|startoftext|>c",
    "naïve café ÅNGSTRÖM İstanbul ΣΑΣ ΟΔΟΣ", "日本語 текст 🙂👍🏽 é", "x" * 3000, "aaaa aaa aa a", "1234567 12.5 ½ ²",
    "zero\0byte", "odd\x1cspace\x85here wide hard", "<|ENDOFTEXT|> [x]", "ab" * 500 + " " + "é" * 300,
]


@pytest.fixture(scope="module")
def word_file():
    return tokenizer_file("word_bpe_49k.json")


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int")


def test_byte_level_chunks_equal_whole_texts():
    path = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    mine = ByteLevelEncoder(path)
    for _ in range(2):
        assert [np.frombuffer(i, "<u4").tolist() for i in mine.encode(TEXTS)] == \
               [e.ids for e in whole.encode_batch(TEXTS, add_special_tokens=False)]


def test_words_are_encoded_once_whatever_mark_follows():
    path = tokenizer_file("byte_bpe_50k.json")
    whole, mine = Tokenizer.from_file(path), ByteLevelEncoder(path)
    texts = [f"a word{mark} it's Ärger{mark}слово{mark}x{mark}\n\nNext" for mark in (",", ".", "...", "?!", "'s,", "»", "<|", "\u00a0")]
    assert [np.frombuffer(i, "<u4").tolist() for i in mine.encode(texts)] == [
        e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    known = mine._cache.find([])
    assert " word" in known and not {" word,", " word.", " word...", " word?!"} & set(known)


def test_tokens_of_mixed_white_space(tmp_path):
    # A vocabulary made up for the test: single characters, and line break plus space as one token.
    names = ["a", "b", "\u010a", "\u0109", "\u0120", "\u010a\u0120"]
    small = Tokenizer(models.BPE({t: i for i, t in enumerate(names)}, [("\u010a", "\u0120")]))
    small.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    small.save(f"{tmp_path}/small.json")
    encoder = ByteLevelEncoder(f"{tmp_path}/small.json")
    texts = ["a\n \nb", "a\n b", "a \n b", "a\t \n \n", "\n \ta"]
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(texts)] == [
        small.encode(t, add_special_tokens=False).ids for t in texts]
    assert 5 in small.encode(texts[0]).ids


def test_bpe_equals_library(spark, word_file):
    whole = Tokenizer.from_file(word_file)
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(99, None, None, None), (1, TEXTS[1], "x", 1)]
    out = bpe.encode_and_decode(frame(spark, rows), word_file).collect()
    assert len(out) == len(rows)
    for row in out:
        ids = whole.encode(dict((r[0], r[1] or "") for r in rows)[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == whole.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(frame(spark, []), word_file).count() == 0


def test_bpe_over_table(spark, word_file, odd_dir):
    whole = Tokenizer.from_file(word_file)
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    for row in bpe.encode_and_decode(docs, word_file).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_patterns_fill_a_window():
    table = packing.fill_patterns()
    assert (np.arange(packing.BINS + 1) @ table == packing.BINS).all()
    histogram = table @ np.arange(table.shape[1])
    repeats = packing.solve_repeats(table, histogram, 2000)
    assert (repeats >= 0).all() and np.abs(table @ repeats - histogram).max() < 0.05 * histogram.max()


def test_packing_round_trip(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS * 12)] + [(-1, None, None, None), (-2, "word " * 9000, "", 0)]
    pieces = packing.pack_documents(frame(spark, rows).repartition(3), path).toPandas()
    sequences = pieces.sort_values("offset").groupby("sequence_id")
    lengths = sequences["length"].sum()
    assert all(n == 1024 or n & (n - 1) == 0 for n in lengths) and (lengths < 1024).sum() <= 30
    for _, s in sequences:
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]]
    for doc_id, text, *_ in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids and set(own.doc_tokens) == {len(ids)}
    assert packing.pack_documents(frame(spark, []), path).count() == 0


def test_packing_many_tasks_and_hot_length(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    same = spark.range(10_000, 30_000).selectExpr("id AS doc_id", "'a third of all rows' AS text")
    both = docs.select("doc_id", "text").union(same).repartition(2)
    pieces = packing.pack_documents(both, tokenizer_file("byte_bpe_50k.json"))
    totals = pieces.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).toPandas()
    assert len(totals) == both.count() and (totals["sum(length)"] == totals["max(doc_tokens)"]).all()
