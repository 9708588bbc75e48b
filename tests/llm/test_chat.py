"""Chat examples and their reading back. All turns are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from attrition.llm import chat

TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<s>yes\n</s>\n<\\/s>"),
    (1, 3, "user", "more"), (1, 4, "assistant", ""), (1, 5, "user", "bye"), (2, 0, "user", None), (3, 0, "assistant", "🙂 hi"),
    (4, 1, None, "no role"), (4, None, "tool\nx", "first"), (5, 0, "assistant", "twice"), (5, 0, "assistant", "twice"),
]


@given(st.text(alphabet="<[/\\|sINT]> \n"))
def test_escape_is_reversible(text):
    safe = chat.escape(text)
    assert chat.unescape(safe) == text
    assert not any(c in safe for c in ("<s>", "</s>", "[INST]", "[/INST]", "<|"))


def test_examples(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(3)
    examples = chat.prefix_target_examples(turns)
    first = sorted((r for r in examples.collect() if r.conv_id == 1), key=lambda r: r.example)
    assert [chat.unescape(r.formatted[r.loss_start:r.loss_end]) for r in first] == [TURNS[2][3], "", ""]
    assert [len(chat.parse_turns(r.formatted)) for r in first] == [3, 5, 6]
    got = {r.conv_id: r for r in chat.summarise_examples(examples).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    for conv, row in got.items():
        own = sorted((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        trained = "".join(t[3] for t in own if t[2] == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(trained)
        assert row.turns_sha256 == sha256("".join(f"{t[2]}\n{t[3]}\n" for t in own).encode()).hexdigest()
        assert row.loss_sha256 == sha256(trained.encode()).hexdigest()
    assert chat.summarise_examples(chat.prefix_target_examples(turns.limit(0))).count() == 0
