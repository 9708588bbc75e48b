"""Exact copies against a plain grouping in Python."""

from __future__ import annotations

import hashlib
import re

from attrition.llm.exact_dedup import drop_exact_copies, group_exact_copies

ROWS = [
    (1, "a b c"), (2, "abc"), (3, " a\tb\nc "), (4, None), (5, ""), (6, " \r\n"), (7, "a bc"), (8, "x" * 50_000),
    (9, "x" * 50_000), (10, "ABC"), (12, "🙂 ok"), (11, "🙂ok "), (None, "solo"), (13, "solo"), (14, "twice"), (14, "twice"),
]


def test_groups_equal_brute_force(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5)
    got = sorted(map(tuple, group_exact_copies(docs).collect()), key=str)
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    want = []
    for text, members in groups.items():
        keep = min(members)[2]
        want += [(m[2], keep, len(members), m[2] == keep, hashlib.sha256(text.encode()).hexdigest()) for m in members]
    assert got == sorted(want, key=str)


def test_kept_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, "copy" if i % 3 else f"own {i}", i, True) for i in range(300)],
                                 "doc_id long, text string, group_size int, kept boolean")
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 101
    assert {r.doc_id for r in kept.filter("text = 'copy'").collect()} == {1}
    assert group_exact_copies(docs.limit(0)).count() == 0
