"""The kernel against its definition, and accuracy on texts the model has not seen."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from attrition.llm import toxicity

# Made up for the test: neither the insults nor the texts are real.
INSULTS = ["blorfkin", "snuzzle", "grimpat", "vodrick"]
SYLLABLES = "ta lo mi ren sa dor vel ka ni ther on ess ing pu ral".split()


def made_up_text(rng, toxic, words=60):
    text = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    for _ in range(2 * toxic):
        text[rng.randrange(words)] = rng.choice(INSULTS)
    return " ".join(text)


def test_kernel_equals_definition():
    words = ["idiom", "i.d.iom", "dim", "abcabcabcabc", "aaaa"]
    codes = toxicity._codes(words)
    got = toxicity.subsequence_kernel(codes[:, None], codes[None])
    for (i, a), (j, b) in itertools.product(enumerate(words), repeat=2):
        want = sum(toxicity.DECAY ** (p[-1] - p[0] + q[-1] - q[0] + 2)
                   for p in itertools.combinations(range(len(a)), 3) for q in itertools.combinations(range(len(b)), 3)
                   if [a[x] for x in p] == [b[x] for x in q])
        assert abs(got[i, j] - want) < 1e-4


def test_words_and_frames():
    assert toxicity.words_of("Oh, YOU: i d i o t! (Twice)") == ["twice", "idiot"]
    long = "x" * 40 + "end"
    assert all(any(long[i:i + 6] in f for f in toxicity.frames(long)) for i in range(len(long) - 5))


def test_held_out_accuracy(spark):
    rng = random.Random(11)
    rows = [(i, made_up_text(rng, i % 6 == 0), int(i % 6 == 0)) for i in range(1500)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 5] + [(3_000, 1), (None, 1), (1, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    right = np.mean([(scores[i] >= 0.5) == bool(t) for i, _, t in rows if i % 5 == 0])
    assert right > 0.97
    plain, inserted, other = model.margins(["snuzzle", "snu-zzle", "talomi"])
    assert plain > other and inserted > other
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and 1200 <= kept.count() <= 1300


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "x " * 9), (4, "a" * 90_000)], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(1, 0), (2, 1)]):
        model = toxicity.train_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = [r.score for r in toxicity.score_toxicity(docs, model).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_tasks_hold_the_words_of_few_texts_at_once(monkeypatch):
    held = []
    monkeypatch.setattr(toxicity, "_text_margins", lambda model: lambda texts: held.append(sum(map(len, texts))) or [0.0] * len(texts))
    monkeypatch.setattr(toxicity, "train_toxicity_model", lambda docs, labels: toxicity.ToxicityModel(np.zeros(1, "u4"), np.zeros((2,) * 3), 0.0))

    class Documents:
        columns, schema = ["text"], None

        def mapInArrow(self, run, schema):
            return run([pa.RecordBatch.from_arrays([pa.array(["word " * 2_000] * 300)], ["text"])])

    list(toxicity.drop_toxic(Documents(), None))
    assert sum(held) == 3_000_000 and max(held) <= 510_000
