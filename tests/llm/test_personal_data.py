"""Spans against plain regular expressions. All personal data is made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from attrition.llm import personal_data as pd

TEXTS = [
    None, "", "mail a.b+c@mail6.example.com, or x_y@h.io.", "a@b.c_d@e.f a@b a@.b a@b..c @b.c", "1.2.3.4.5.6.7.8 and 256.1.1.1 010.0.0.9 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111", "+1 (456) 555-2186 +123 +49 30 1234567 890 12345 +1+2",
    "🙂é 4111111111111111 é +44 20 7946 0958 x@y.zz", "\u0001\u00024111\u00011111 a\u0002b@c.d\u0002e", "1 " * 30_000, "9" * 50_000,
    "a." * 40_000 + "b@c.d", "x" * 60_000, "a@" + "b." * 30_000 + "c", "+" * 2000 + "1" * 2000, "4111 1111 1111 1111 4111 1111 1111 1111",
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, valid) in kinds.items() for m in re.finditer(p, text or "") if valid(m[0])]


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(4)
    alphabet = ["1", "23", "4", ".", "-", " ", "@", "+", "a", "B%", "(", "é", "255", "4111 1111 1111 1111"]
    # Patterns that backtrack cannot read the longest texts; those are judged by what they must hold.
    texts = [t for t in TEXTS if len(t or "") < 4000] + ["".join(rng.choices(alphabet, k=40)) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = docs.select("doc_id", pd.base_spans(pd.F.coalesce("text", pd.F.lit(""))).alias("s")).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.s] for r in got} == {i: expected(t) for i, t in enumerate(texts)}


def test_long_and_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[2], "x"), (2, TEXTS[2], "x")],
                                 "doc_id long, text string, base string")
    got = {(r.doc_id): [(s.kind, s.start, s.end) for s in r.base] for r in pd.find_personal_data(docs).collect()}
    assert got[11] == [("email", 0, 80_005)] and got[13] == [("email", 0, 60_003)] and got[2] == got[None] == expected(TEXTS[2])
    assert got[9] == got[10] == got[12] == []
    assert pd.find_personal_data(docs.limit(0)).count() == 0


def test_revealing_words_and_redaction(spark):
    rng = random.Random(2)
    filler = [f"{a}{b}" for a in ("long", "plain", "quiet", "green") for b in ("word", "road", "hill", "lake")]
    rows = [(i, f"{rng.choice(filler)} common Zebulon writes from zeb@farm.example {' '.join(rng.choices(filler, k=6))} {i}") for i in range(5)]
    rows += [(i, f"common {' '.join(rng.choices(filler, k=12))} {i}") for i in range(5, 200)]
    docs = spark.createDataFrame([(*r, "keep") for r in rows], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in pd.find_personal_data(docs).collect()}
    words = {rows[i][1][s.start:s.end] for i in range(5) for s in found[i].terms}
    assert words == {"Zebulon", "writes", "from"} and all(found[i].terms is None for i in range(5, 200))
    safe = {r.doc_id: r for r in pd.redact(docs).collect()}
    assert "[email]" in safe[0].text and "Zebulon" not in safe[0].text and "common" in safe[0].text
    assert all(safe[i].text == rows[i][1] and safe[i].spans == "keep" for i in range(5, 200)) and len(safe) == 200


def test_copies_change_no_span(spark):
    rows = [(i, f"{i} Zebulon writes from zeb@farm.example") for i in range(5)] + [(i, f"plain text {i}") for i in range(5, 300)]
    copies = [(1000 + i, rows[0][1]) for i in range(200)]
    once, often = ({r.doc_id: r.terms for r in pd.find_personal_data(spark.createDataFrame(r, "doc_id long, text string")).collect()}
                   for r in (rows, rows + copies))
    assert len(once[0]) == 3 and all(often[i] == once[i] for i in once) and often[1000] == once[0]


def test_words_far_from_the_entity_and_short_names(spark):
    far = " ".join(["plain"] * 30)
    rows = [(i, f"Dear Kim, {far} {i} mail kim@farm.example {far} yours, Zebulon and KIM") for i in range(5)]
    rows += [(i, f"dear plain mail yours and {i}") for i in range(5, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.terms for r in pd.find_personal_data(docs).collect()}
    assert all([rows[i][1][s.start:s.end] for s in found[i]] == ["Kim", "Zebulon", "KIM"] for i in range(5))
    safe = {r.doc_id: r.text for r in pd.redact(docs).collect()}
    assert "kim" not in safe[0].lower() and "Zebulon" not in safe[0] and "mail [email] plain" in safe[0]


def test_written_form(spark, medium_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    for row in pd.personal_data_job(spark, medium_dir).collect():
        base = expected(docs[row.doc_id])
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest() and row.spans.startswith(written)
        assert row.n_email == sum(k == "email" for k, *_ in base)
