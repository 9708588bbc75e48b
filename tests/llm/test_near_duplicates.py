"""Near-duplicate groups against comparing all pairs of documents."""

from __future__ import annotations

import random
import re

import pytest

from attrition.llm import near_duplicates as near
from attrition.llm.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("region_sets", [512, 8])
def test_equals_brute_force(spark, monkeypatch, region_sets):
    monkeypatch.setattr(near, "REGION_SETS", region_sets)
    rng = random.Random(7)
    rows, shared = [], " ".join(f"line{i}" for i in range(60))
    for base in range(25):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.randint(60, 300))]
        rows += [edited(rng, words, rng.choice([0, 1, 2, 4, 7, 10])) for _ in range(rng.randint(1, 12))]
    rows += [shared + " " + " ".join(f"w{rng.randrange(4000)}" for _ in range(150)) for _ in range(60)]
    rows += ["", None, " \n", "two words", "Two  WORDS", "two", "a b c d e", "A b c d E", "É b", "é b", "x " * 5000]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i * 3 - 9, t, "x") for i, t in enumerate(rows)],
                                 "doc_id long, text string, signature string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.group_near_duplicates(docs).collect()}
    assert got == brute_force([(i * 3 - 9, t) for i, t in enumerate(rows)])
    assert near.drop_near_duplicates(docs).count() == len({c for _, c in got.values()})


def test_links_within_common_text(spark, monkeypatch):
    """Texts that share most of their words; only the planted pairs are similar enough."""
    for name, limit in {"REGION_SETS": 16, "ASKING_SETS": 100, "ANSWERING_SETS": 150}.items():
        monkeypatch.setattr(near, name, limit)
    rng = random.Random(3)
    common, rows = [f"common{i}" for i in range(204)], []
    for i in range(700):
        own = [f"w{rng.random()}" for _ in range(50)]
        rows.append((i, " ".join(common + own)))
        if i % 20 == 0:  # 216 of 284 shingles shared: a similarity of 0.7606
            rows.append((1000 + i, " ".join(common + own[:16] + [f"w{rng.random()}" for _ in range(34)])))
    got = {r.doc_id: r.component_id for r in near.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i - 1000 if i >= 1000 else i for i, _ in rows}


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame(
        [("b", "a b c d e f", 1), ("a", "A b c d e f", 2), ("a", "A b c d e f", 3), (None, "a b c d e f", 4), (None, "alone", 5),
         ("c", None, 6), ("c", None, 7), (None, "", 8)], "doc_id string, text string, row int")
    assert sorted((r.doc_id or "-", r.text or "-") for r in near.drop_near_duplicates(docs).collect()) == [
        ("-", "-"), ("-", "alone"), ("a", "A b c d e f"), ("c", "-"), ("c", "-")]
    assert near.drop_near_duplicates(docs.limit(0)).count() == 0


def test_missing_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, "alone")],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near.group_near_duplicates(docs).collect()), key=str)
    assert got == [(4, 4, True), (4, 4, True), (None, 4, False), (None, None, True)]
    assert near.group_near_duplicates(docs.limit(0)).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (103, 101), (200, 200)] + [(300, i) for i in range(301, 400)]
    random.Random(1).shuffle(chain)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100, 103: 100} | {i: 300 for i in range(301, 400)}
