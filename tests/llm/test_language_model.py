"""The n-gram model against the same formulas over exact counts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from attrition.llm import language_model as L


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</s>"]


def expected(training, text):
    one, two, three, begins = Counter(), Counter(), Counter(), len(training)
    for t in training:
        words = ["<s>", *tokens(t)]
        one.update(words[1:])
        two.update(zip(words, words[1:]))
        three.update(zip(words, words[1:], words[2:]))

    def typical(n):
        return (3 * 2 ** int(math.log2(n)) - 1) / 2 if n else 0

    total, distinct, words = sum(one.values()), len(one), ["<s>", *tokens(text)]
    known, base_score, score, pair_before = 0, 0.0, 0.0, 0
    for i in range(1, len(words)):
        a, b = words[i - 1], words[i]
        base = (one[b] + 0.5) / (total + 0.5 * (distinct + 1))
        before = begins if a == "<s>" else one[a]
        pair = min(typical(two[a, b]), one[b], before)
        short = (pair + L.STRENGTH * base) / (before + L.STRENGTH)
        triple = min(typical(three[tuple(words[i - 2:i + 1])]) if i > 1 else 0, pair, pair_before)
        known += one[b] > 0
        base_score += math.log10(base)
        score += math.log10((triple + L.STRENGTH * short) / (pair_before + L.STRENGTH))
        pair_before = pair
    return len(words) - 1, known, base_score, score


def test_filter_keeps_every_level():
    grams = np.random.default_rng(2).integers(1, 1 << 48, 5000).astype("u8")
    counts = np.arange(1, 5001)
    data = np.frombuffer(L.build_filter(grams, counts), "u1")
    want = np.floor(np.log2(counts)).astype(int) + 1
    got = L.read_levels(data, grams)
    assert (got >= want).all() and (got == want).mean() > 0.97
    absent = np.random.default_rng(3).integers(1, 1 << 48, 20000).astype("u8")
    assert (L.read_levels(data, absent) > 0).mean() < 0.02


@pytest.mark.parametrize("part_chars", [1 << 24, 500])
def test_equals_exact_counts(spark, part_chars):
    rng = random.Random(8)
    words = [*"abcdefghij", "É", "Long-word"]
    rows = [(i, " ".join(rng.choices(words, range(12, 0, -1), k=rng.randint(0, 40)))) for i in range(150)]
    rows += [(7, None), (None, "A b\tc  a"), (200, " \n "), (201, "never seen words"), (7, rows[7][1])]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double").repartition(5)
    # With many bits for each entry, the filter gives no wrong answer on these rows.
    model = L.train(docs.filter("doc_id < 100"), bits=400, part_chars=part_chars)
    assert model.n_parts > 1 or part_chars > 500
    training = [t for i, t in rows if i is not None and i < 100]
    got = sorted((-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in L.score_texts(docs, model).collect())
    want = sorted((-1 if i is None else i, *expected(training, t)) for i, t in rows)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3:] for g in got], [w[3:] for w in want], rtol=1e-12, atol=0)
    assert L.score_texts(docs.limit(0), model).count() == 0


def test_without_training_text(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = sorted(tuple(r) for r in L.score_texts(docs, L.train(docs.limit(0))).collect())
    assert got == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]


def test_scores_outlive_the_model(spark, small_dir):
    scores = L.scored_documents_job(spark, small_dir)
    rows = scores.collect()
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count() and len({r.train_tokens for r in rows}) == 1
    # Context tells more about texts that the model has not seen than their words alone.
    assert 0.1 < len(held_out) / len(rows) < 0.3 and sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_sorted_hashes_shrink_and_come_back():
    for kind in ("<u4", "<u8"):
        top = np.iinfo(kind).max
        keys = np.sort(np.random.default_rng(4).integers(top, size=20_000, dtype=kind, endpoint=True))
        keys[-2:] = top
        data = L.gaps(keys)
        assert np.array_equal(L.from_gaps(data, kind), keys)
        assert len(zlib.compress(data, 1)) < 0.85 * len(zlib.compress(keys.tobytes(), 1))
    assert len(L.from_gaps(L.gaps(keys[:0]), "<u8")) == 0
