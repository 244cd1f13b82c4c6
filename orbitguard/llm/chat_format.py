"""Rendering conversations for training, with a mask over what assistants say.

A template is any function from a list of (role, text) turns to a string.  It
is treated as a black box: each successive prefix of a conversation is
rendered, and what one rendering adds to the one before is the newest turn's
span.  A template whose output does not start with its previous output
rewrites history; such conversations are marked and get no loss spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]
PROBE = "\ufdd0"  # a noncharacter, which no template and no interchanged text holds

START, END = "<|im_start|>", "<|im_end|>"
MARKED_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Take the look of a control string from each ``<|``: one more backslash between the two."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """The default template: every turn between control strings, its role on the first line."""
    roles = (escape(role.replace("\\", "\\\\").replace("\n", "\\n")) for role, _ in turns)
    return "".join(f"{START}{role}\n{escape(text)}{END}\n" for role, (_, text) in zip(roles, turns, strict=True))


def read_marked_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`marked_turns` rendered."""
    plain = {"\\n": "\n", "\\\\": "\\"}
    return [(re.sub(r"\\n|\\\\", lambda m: plain[m[0]], unescape(role)), unescape(text)) for role, text in MARKED_TURN.findall(formatted)]


def turn_spans(turns: list[tuple[str, str]], template: Template) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and where each turn's text stands in it; None if history is rewritten.

    The text's place within a turn's span comes from rendering the turn with a
    probe character for its text.
    """
    before, spans = template([]), []
    for k, (role, _) in enumerate(turns):
        after = template(turns[: k + 1])
        probed = template([*turns[:k], (role, PROBE)])
        if not after.startswith(before) or not probed.startswith(before) or PROBE not in probed[len(before) :]:
            return template(turns), None
        start = probed.index(PROBE, len(before))
        spans.append((start, len(after) - (len(probed) - start - len(PROBE))))
        before = after
    return before, spans


def format_conversations(rows: DataFrame, template: Template = marked_turns, learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans (start and end), rewrites_history.

    Turns are taken in order of turn, role and text, with null turn numbers
    first; null roles and texts are empty.  A conversation's text is one value
    of the result, so its turns meet in one task.  Repeated rows are repeated
    turns.  ``loss_spans`` cover the texts of ``learned_roles``, as rendered.
    """
    clean = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    whole = clean.groupBy("conv_id").agg(turns.alias("turns"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part.slice(at, 1000) for part in batches for at in range(0, part.num_rows, 1000)):
            texts, learned, rewritten = [], [], []
            for conversation in batch["turns"]:
                own = [(t["role"], t["text"]) for t in conversation.as_py()]
                text, spans = turn_spans(own, template)
                texts.append(text)
                learned.append([{"start": a, "end": b} for (role, _), (a, b) in zip(own, spans or [], strict=False) if role in learned_roles])
                rewritten.append(spans is None)
            spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [batch["conv_id"], pa.array(texts, pa.string()), pa.array(learned, spans_type), pa.array(rewritten, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "loss_spans", "rewrites_history"])

    conv_type = whole.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(render, f"conv_id {conv_type}, formatted string, loss_spans array<struct<start:int,end:int>>, rewrites_history boolean")


def formatted_digest(formatted: DataFrame) -> DataFrame:
    """Read back what :func:`format_conversations` rendered with the default template.

    Columns: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed
    per turn), loss_chars and loss_sha256 (the unescaped text under the loss
    spans, one after the other) and formatted_chars.
    """

    @F.pandas_udf("n_turns long, turns string, loss string")
    def read(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in parts:
            out = []
            for text, learned in zip(texts, spans, strict=True):
                turns = read_marked_turns(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in learned)
                out.append((len(turns), "".join(f"{role}\n{said}\n" for role, said in turns), loss))
            yield pd.DataFrame(out, columns=["n_turns", "turns", "loss"])

    back = formatted.select("conv_id", "formatted", read("formatted", "loss_spans").alias("r"))
    return back.select(
        "conv_id",
        "r.n_turns",
        F.sha2("r.turns", 256).alias("turns_sha256"),
        F.length("r.loss").cast("long").alias("loss_chars"),
        F.sha2("r.loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
