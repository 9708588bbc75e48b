"""Removal of repeated passages against comparing every window."""

from __future__ import annotations

import random
import re

from attrition.llm import words
from attrition.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        drop = set()
        for i in range(len(found) - window + 1):
            run = tuple(found[i:i + window])
            if run in seen:
                drop.update(range(i, i + window))
            seen.add(run)
        out[doc_id] = (len(found), len(drop), " ".join(w for i, w in enumerate(found) if i not in drop))
    return out


def test_word_hashes():
    texts = ["a b  c", "", "B\ta x " + "z" * 5000, "a"]
    hashes, begin = words.hash_words(texts)
    assert begin.tolist() == [0, 3, 3, 6, 7] and hashes[0] == hashes[6] and len(set(hashes.tolist())) == 6
    folded, _ = words.hash_words(texts, fold_case=True)
    assert folded[3] == folded[1]
    assert words.hash_words([])[1].tolist() == [0] and len(words.hash_runs(hashes[:3], 5)) == 0


def test_equals_brute_force(spark):
    rng = random.Random(3)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(5, 60))) for _ in range(12)]
    rows = [(i * 7 % 401, "\n".join(rng.choices(passages, k=rng.randint(0, 4)) + [" ".join(rng.choices("xyzuvw", k=9))]))
            for i in range(401)]
    rows += [(500, None), (501, ""), (502, "w " * 3000), (503, "é ü " * 40), (504, "one"), (None, rows[5][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string").repartition(7)
    for window in (20, 5):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, window).collect()}
        assert got == brute_force(rows, window)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_rows_do_not_remove_each_other(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string").repartition(3)
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [(1, 0), (1, 0), (2, 50)]


def test_short_documents_alone_in_their_partitions(spark):
    rows = [(n, " ".join(f"doc{n}word{i}" for i in range(n))) for n in range(26)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()}
    assert got == brute_force(rows, 20)
