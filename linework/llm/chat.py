r"""Chat formatting with one training example for every assistant turn.

A turn is written as ``### role: text</turn>`` and a line feed.  Inside roles and
texts a backslash stands before every character that could be taken for a
mark, so what was written can be read back exactly.

An example is an assistant turn with all turns before it as context, and only
its text is trained on.  The examples of a conversation share their contexts:
the formatted turns are stored once, each with its place in the transcript, so
the output grows with the turns and not with their square.
:func:`example_texts` writes them out one by one.
"""

from __future__ import annotations

import hashlib
import re
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.batches import Rows, map_rows

TRAINED_ROLE = "assistant"
END = "</turn>\n"
_ROLE_MARKS = re.compile(r"[\\:#]")
_TEXT_MARKS = re.compile(r"[\\#]|<(?=/turn>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*)</turn>\n", re.DOTALL)


def format_turns(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per turn: ``conv_id``, ``position`` (from 0), ``formatted``,
    ``start`` (its place in the conversation's transcript) and, for assistant
    turns, ``loss_start`` and ``loss_end``: the part of the transcript that the
    example of this turn trains on; the transcript before it is its context.

    Turns are ordered by ``turn`` (null first), then role and text, so equal
    numbers have a defined order.  Null roles and texts are empty; repeated
    rows are repeated turns.  The rows of a conversation stay together and in
    order.  They are streamed, so a very long one needs no more memory.
    """

    def work(rows: Rows) -> Rows:
        for conversation, group in groupby(rows, key=lambda r: r[0]):
            start = 0
            for position, (_, _, role, text) in enumerate(group):
                head = f"### {_ROLE_MARKS.sub(r'\\\g<0>', role or '')}: "
                body = _TEXT_MARKS.sub(r"\\\g<0>", text or "")
                loss = (start + len(head), start + len(head) + len(body)) if role == TRAINED_ROLE else (None, None)
                yield conversation, position, head + body + END, start, *loss
                start += len(head) + len(body) + len(END)

    columns = ["conv_id", "turn", "role", "text"]
    dealt = turns.select(F.col("conv_id").cast("long"), *columns[1:]).repartition(F.col("conv_id"))
    schema = "conv_id long, position long, formatted string, start long, loss_start long, loss_end long"
    return map_rows(dealt.sortWithinPartitions(*columns), work, schema)


def example_texts(formatted: DataFrame) -> DataFrame:
    """Write out the examples of :func:`format_turns`: ``conv_id``, ``position``,
    ``context`` and ``reply``, one row per assistant turn."""

    def work(rows: Rows) -> Rows:
        for conversation, group in groupby(rows, key=lambda r: r[0]):
            before: list[str] = []
            for _, position, text, start, loss_start, loss_end in group:
                if loss_start is not None:
                    head = text[: loss_start - start]
                    yield conversation, position, "".join(before) + head, text[loss_start - start : loss_end - start]
                before.append(text)

    return map_rows(formatted, work, "conv_id long, position long, context string, reply string")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    return tuple(_ESCAPED.sub(r"\1", part) for part in _TURN.fullmatch(formatted).groups())


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read the output of :func:`format_turns` back and fingerprint it.

    Per conversation: number of turns, hash of all roles and texts, length and
    hash of the text that is trained on, and length of the transcript.  What is
    trained on is read from the examples, written out one by one."""

    def read_turns(rows: Rows) -> Rows:
        for conversation, group in groupby(rows, key=lambda r: r[0]):
            turns, count, chars = hashlib.sha256(), 0, 0
            for _, _, text, *_ in group:
                role, said = read_turn(text)
                turns.update(f"{role}\n{said}\n".encode())
                count, chars = count + 1, chars + len(text)
            yield conversation, count, turns.hexdigest(), chars

    def read_replies(rows: Rows) -> Rows:
        for conversation, group in groupby(rows, key=lambda r: r[0]):
            loss, loss_chars = hashlib.sha256(), 0
            for _, _, _, reply in group:
                trained = _ESCAPED.sub(r"\1", reply)
                loss.update(trained.encode())
                loss_chars += len(trained)
            yield conversation, loss_chars, loss.hexdigest()

    turns = map_rows(formatted, read_turns, "conv_id long, n_turns long, turns_sha256 string, formatted_chars long")
    losses = map_rows(example_texts(formatted), read_replies, "example_conv_id long, loss_chars long, loss_sha256 string")
    return turns.join(losses, F.col("conv_id").eqNullSafe(F.col("example_conv_id")), "left").select(
        "conv_id", "n_turns", "turns_sha256", F.coalesce("loss_chars", F.lit(0)).alias("loss_chars"),
        F.coalesce("loss_sha256", F.lit(hashlib.sha256().hexdigest())).alias("loss_sha256"), "formatted_chars",
    )
