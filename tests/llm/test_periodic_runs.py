"""Periodic runs against trying every period at every word."""

from __future__ import annotations

import random

import pytest

from attrition.llm.periodic_runs import find_runs, periodic_runs
from attrition.llm.words import hash_words


def brute_force(words, repeats=4, run_words=6):
    found = {}
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            if words[i] != words[i + p]:
                i += 1
                continue
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i + p - start >= max(run_words, repeats * p):
                found.setdefault((start, i + p - start), p)
    return sorted((start, length, p) for (start, length), p in found.items())


def by_place(runs):
    return sorted(runs, key=lambda r: (r[0], r[2]))


def thue_morse(n):
    return ["ab"[bin(i).count("1") % 2] for i in range(n)]


def fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return list(b[:n])


def texts():
    rng = random.Random(5)
    out = [[], ["w"], ["w"] * 5, ["w"] * 6, ["w"] * 300, thue_morse(700), fibonacci(700), list("abcabcabcabcab" * 9)]
    for size in (2, 3, 5):
        out += [rng.choices("abcde"[:size], k=rng.randint(0, 90)) for _ in range(120)]
    for _ in range(60):
        words = []
        while len(words) < 200:
            words += rng.choices("abcdefgh", k=rng.randint(1, 9)) * rng.randint(1, 9)
        out.append(words)
    return out


@pytest.mark.parametrize("repeats, run_words", [(4, 6), (2, 2), (3, 10)])
def test_equals_brute_force(repeats, run_words):
    cases = texts()
    words, begin = hash_words([" ".join(t) for t in cases])
    doc, start, length, period = (c.tolist() for c in find_runs(words, begin, repeats, run_words))
    got = [[] for _ in cases]
    for d, *run in zip(doc, start, length, period):
        got[d].append(tuple(run))
    for words, runs in zip(cases, got):
        assert runs == by_place(brute_force(words, repeats, run_words))


def test_rows(spark):
    rows = [(1, "x a b a b a b a b y"), (1, "x a b a b a b a b y"), (None, "no no no\tno no no  no"), (2, None), (3, " \n"),
            (4, "é " * 7)]
    docs = spark.createDataFrame([(*r, "kept out") for r in rows], "doc_id long, text string, runs string").repartition(3)
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) for r in periodic_runs(docs).collect()),
                 key=lambda r: (r[0] is None, r[0]))
    assert got == [(1, 10, [(1, 8, 2)], "x a b y")] * 2 + [
        (2, 0, [], ""), (3, 0, [], ""), (4, 7, [(0, 7, 1)], "é"), (None, 6, [], "no no no no no no no")]
    assert periodic_runs(docs.limit(0)).count() == 0
