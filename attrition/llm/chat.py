"""Chat conversations as supervised examples: one per assistant reply."""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Control strings of the template and of common chat vocabularies.
CONTROL = r"/?s>|/?INST\]|\|"
ESCAPE = re.compile(rf"([<\[])(\\*)({CONTROL})")
UNESCAPE = re.compile(rf"([<\[])\\(\\*)({CONTROL})")
# Characters of examples that a task holds before it passes them on.
FLUSH_CHARS = 8_000_000


def escape(text: str) -> str:
    """Break control strings with a backslash; one more where there are some already."""
    return ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2\3", text)


def _opening(role: str) -> str:
    return "<s>" + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for turn in formatted.split("</s>\n")[:-1]:
        role, _, text = turn.removeprefix("<s>").partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def prefix_target_examples(turns: DataFrame) -> DataFrame:
    """Expand each conversation into one example per assistant turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. An example holds
    every turn up to its reply; only the reply between ``loss_start`` and
    ``loss_end`` (code points) is trained on. Turns after the last reply, or a
    conversation without one, give a last example with nothing to train on.
    Returns ``conv_id``, ``example``, ``formatted``, ``loss_start``,
    ``loss_end``; the examples of a conversation stay together and in order.

    Null roles and texts are empty, null turn numbers come first, and rows
    repeated under one turn number all count, ordered by role and text. Rows
    stream through each task, which holds one conversation's text at most.
    """
    schema = T.StructType([
        T.StructField("conv_id", turns.schema["conv_id"].dataType), T.StructField("example", T.LongType()),
        T.StructField("formatted", T.StringType()), T.StructField("loss_start", T.LongType()),
        T.StructField("loss_end", T.LongType())])
    types = [to_arrow_type(f.dataType) for f in schema]

    def expand(batches):
        rows, held = [], 0
        conv, context, size, examples, open_turns = None, [], 0, 0, False

        def example(start, end):
            nonlocal examples, held
            text = "".join(context)
            context[:] = [text]
            rows.append((conv, examples, text, start, end))
            examples, held = examples + 1, held + len(text)

        def table():
            nonlocal held
            columns = list(zip(*rows)) or [[]] * len(types)
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)
            rows.clear()
            held = 0
            return out

        started = False
        for batch in batches:
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or conv_id != conv:
                    if open_turns:
                        example(size, size)
                    conv, context, size, examples, open_turns, started = conv_id, [], 0, 0, False, True
                opening, body = _opening(role or ""), escape(text or "")
                context.append(opening + body + "</s>\n")
                start = size + len(opening)
                size += len(context[-1])
                open_turns = role != "assistant"
                if not open_turns:
                    example(start, start + len(body))
                if held > FLUSH_CHARS:
                    yield table()
        if open_turns:
            example(size, size)
        yield table()

    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn"))
    return ordered.mapInArrow(expand, schema)


def summarise_examples(examples: DataFrame) -> DataFrame:
    """Read examples back: one row per conversation, with digests of its turns and trained text.

    Needs the examples as ``prefix_target_examples`` leaves them, together and in order.
    """
    schema = T.StructType([
        examples.schema["conv_id"], T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())])
    types = [to_arrow_type(f.dataType) for f in schema]

    def read(batches):
        last, rows = None, []  # of the conversation being read: id, longest example, trained text, sizes

        def close():
            conv, formatted, trained, chars, total = last
            turns = parse_turns(formatted)
            digest = sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
            rows.append((conv, len(turns), digest.hexdigest(), chars, trained.hexdigest(), total))

        for batch in batches:
            for conv, example, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if example == 0:
                    if last:
                        close()
                    last = [conv, "", sha256(), 0, 0]
                reply = unescape(formatted[start:end])
                last[1] = formatted
                last[2].update(reply.encode())
                last[3] += len(reply)
                last[4] += len(formatted)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema.names)
                rows.clear()
        if last:
            close()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema.names)

    return examples.select("conv_id", "example", "formatted", "loss_start", "loss_end").mapInArrow(read, schema)
