"""Training text from event logs of conversations.

A log holds what happened in a chat: streamed parts of messages, edits and
regenerated answers.  The log is dealt by conversation and sorted by
sequence number; folding it gives the final messages, which are rendered
with a template::

    ### role:
    text</turn>

Backslashes in texts are doubled and control strings are broken by one, so
the output can be read back exactly.  Only assistant texts are under the
loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.llm.batches import slices

END = "</turn>"
HEADER = re.compile(r"### ((?:[^\\:]|\\.)*):\n", re.DOTALL)


def escape(text: str) -> str:
    """Break the template's control strings with backslashes."""
    return re.sub(r"#(?=##)", r"#\\", text.replace("\\", "\\\\").replace(END, "<\\/turn>"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation, and the spans (in code points) of the assistant's texts."""
    parts, spans, length = [], [], 0
    for role, text in messages:
        header, body = f"### {escape(role).replace(':', chr(92) + ':')}:\n", escape(text)
        if role == "assistant":
            spans.append({"start": length + len(header), "end": length + len(header) + len(body)})
        parts += [header, body, END, "\n"]
        length += len(header) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages of a formatted conversation."""
    messages = []
    for turn in formatted.split(END + "\n")[:-1]:
        header = HEADER.match(turn)
        messages.append((unescape(header[1]), unescape(turn[header.end():])))
    return messages


def fold(messages: dict[object, list], message: object, kind: str, role: str | None, text: str | None) -> None:
    """Apply one event to the messages so far."""
    state = messages.setdefault(message, [None, []])
    state[0] = role if state[0] is None else state[0]
    if kind != "delta":  # an edit replaces the text, a regeneration starts it anew
        state[1] = []
    if kind != "regenerate":
        state[1].append(text or "")


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold an event log into one formatted text per conversation.

    ``events`` has ``conv_id``, ``seq``, ``message`` (a long that names the
    message), ``kind`` (``delta``, ``edit`` or ``regenerate``), ``role`` and
    ``text``.  Messages stand in the order of their first events.  Returns
    ``conv_id``, ``formatted`` and ``loss_spans`` (start and end in code
    points).

    Null texts and roles are empty.  Events with equal sequence numbers apply
    in the order of message, kind, role and text.  Rows without a
    conversation id are a conversation of their own.  An unknown or null kind
    counts as an edit.  Other columns are not read.
    """
    order = ["conv_id", "seq", "message", "kind", "role", "text"]
    log = events.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    kind = events.schema["conv_id"].dataType.simpleString()
    names, nothing = ["conv_id", "formatted", "loss_spans"], object()
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, messages, id_type = nothing, {}, None

        def finished() -> pa.RecordBatch:
            text, spans = render([(role or "", "".join(parts)) for role, parts in messages.values()])
            return pa.record_batch([pa.array([current], id_type), pa.array([text]), pa.array([spans], span_type)],
                                   names=names)

        for batch in slices(batches):
            id_type = batch.schema.field("conv_id").type
            for conv, _, message, what, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != current:
                    if current is not nothing:
                        yield finished()
                    current, messages = conv, {}
                fold(messages, message, what, role, text)
        if current is not nothing:
            yield finished()

    return log.mapInArrow(run, f"conv_id {kind}, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id``, ``turns`` (role and text) and ``learned``.

    ``learned`` are the texts under the loss mask, in order.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "formatted"):
            texts, spans = batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()
            turns = [[{"role": r, "text": t} for r, t in parse(x)] for x in texts]
            learned = [[unescape(x[s["start"]:s["end"]]) for s in own] for x, own in zip(texts, spans)]
            yield pa.record_batch([batch.column("conv_id"), pa.array(turns, turn_type),
                                   pa.array(learned, pa.list_(pa.string()))], names=["conv_id", "turns", "learned"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        read, f"conv_id {kind}, turns array<struct<role: string, text: string>>, learned array<string>")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Counts and digests of each conversation's turns and learned texts, read back from its formatted text."""
    formatted = format_conversations(events)
    sizes = formatted.withColumn("conv_id", F.struct("conv_id", F.length("formatted").alias("chars")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read_conversations(sizes).select(
        "conv_id.conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), F.col("conv_id.chars").cast("long").alias("formatted_chars"))
