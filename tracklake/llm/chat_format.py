"""Formatting conversations as training texts with a loss mask."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tracklake.llm.chat_template import Template

TURN, SAYS, OVER = "<|turn|>", "<|says|>", "<|over|>"
#: Strings that no text may bring in: this template's and those of common chat formats.
CONTROL = (TURN, SAYS, OVER, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
TEMPLATE = (
    "{% for m in messages %}{{ '" + TURN + "' + (m.role | escape) + '" + SAYS + "' }}"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}{{ '" + OVER + "' }}{% endfor %}"
)
PART_CHARS = 1_000_000

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_conversations(turns: DataFrame, template: str = TEMPLATE, control: tuple[str, ...] = CONTROL) -> DataFrame:
    """Format rows of (conv_id, turn, role, text), each conversation by turn.

    Returns (conv_id, part, text, loss): the formatted text and the spans of it, in code
    points, that the model is trained on. A text of over a million characters goes on
    in further parts; the parts of a conversation follow one another in a partition.
    A NULL role or text is empty, rows of the same turn go by role and text, and rows
    without a turn come last.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")

    def run(batches):
        compiled = Template(template, control)
        messages = (row for batch in batches for row in batch.to_pylist())
        for conversation, own in groupby(messages, key=lambda row: row["conv_id"]):
            yield from parts(conversation, compiled.render(messages=own))

    def batched(batches):
        held, size = [], 0
        for row in run(batches):
            held.append(row)
            size += len(row[2])
            if size > PART_CHARS:
                yield as_batch(held)
                held, size = [], 0
        if held:
            yield as_batch(held)

    id_type = to_arrow_type(turns.schema["conv_id"].dataType)

    def as_batch(rows):
        return pa.record_batch(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (id_type, pa.int64(), pa.string(), _SPANS), strict=True)],
            ["conv_id", "part", "text", "loss"],
        )

    return rows.mapInArrow(batched, f"conv_id {kind}, part long, text string, loss array<struct<start:long,end:long>>")


def parts(conversation, pieces: Iterator[tuple[str, bool]]) -> Iterator[tuple]:
    """Join pieces to rows of (conversation, part, text, loss spans)."""
    part, texts, size, spans = 0, [], 0, []
    for text, trained in pieces:
        if texts and size + len(text) > PART_CHARS:
            yield conversation, part, "".join(texts), spans
            part, texts, size, spans = part + 1, [], 0, []
        if trained:
            spans.append({"start": size, "end": size + len(text)})
        texts.append(text)
        size += len(text)
    yield conversation, part, "".join(texts), spans


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted texts of ``TEMPLATE`` say, one row per conversation.

    Turns are cut at the template's marks and unescaped. ``turns_sha256`` covers role,
    newline, text, newline of each turn and ``loss_sha256`` all text under the loss
    mask; ``loss_chars`` and ``formatted_chars`` count code points.
    """

    def run(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for conversation, own in groupby(rows, key=lambda row: row["conv_id"]):
            turns, loss, open_text = sha256(), sha256(), ""
            count = loss_chars = chars = 0
            for row in own:
                text = row["text"]
                chars += len(text)
                for span in row["loss"]:
                    said = Template.unescape(text[span["start"] : span["end"]])
                    loss.update(said.encode())
                    loss_chars += len(said)
                *whole, open_text = (open_text + text).split(OVER)
                for turn in whole:
                    role, said = turn.removeprefix(TURN).split(SAYS)
                    turns.update(f"{Template.unescape(role)}\n{Template.unescape(said)}\n".encode())
                    count += 1
            yield conversation, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    id_type = to_arrow_type(formatted.schema["conv_id"].dataType)
    types = (id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())

    def batched(batches):
        held = []
        for row in run(batches):
            held.append(row)
            if len(held) == 5000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
                held = []
        if held:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)

    return formatted.mapInArrow(
        batched, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
