"""Conversations as training text, formatted by Spark expressions alone.

A conversation becomes a list of segments, each with a ``label`` that says
whether a model learns to write it; joined, the segments are the text.  Marks
stand around each turn.  A mark, or another string that tokenizers treat as a
command, gets a backslash after its first character when a speaker wrote it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Before a turn's role, before each of its texts, and after the turn.
START, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: All strings that must not reach a tokenizer from a speaker's text.  None holds the first character of another further on.
CONTROLS = (START, NEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
#: The role whose texts a model learns.
LEARNT = "assistant"


def _behind_first(run: str) -> str:
    """A pattern for ``run`` between the first character of a control string and its rest."""
    firsts = {control[0]: [re.escape(c[1:]) for c in CONTROLS if c[0] == control[0]] for control in CONTROLS}
    return "|".join(run % (re.escape(first), "|".join(rests)) for first, rests in firsts.items())


ESCAPED_PLACE = _behind_first(r"(?<=%s)\\*(?=%s)")
ADDED_BACKSLASH = _behind_first(r"(?<=%s)\\(?=\\*(?:%s))")


def escape(text: Column) -> Column:
    """``text`` with one more backslash in each control string."""
    return F.regexp_replace(text, ESCAPED_PLACE, r"$0\\")


def unescape(text: Column) -> Column:
    """``text`` as it was before :func:`escape`."""
    return F.regexp_replace(text, ADDED_BACKSLASH, "")


def _segment(text: Column, learnt: Column) -> Column:
    return F.struct(learnt.alias("label"), text.alias("text"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``): ``conv_id``, ``segments``.

    Turns are in order of ``turn``, null first; those with the same number by role
    and text, and repeated rows stay.  Neighbours with the same role become one
    turn that holds both texts.  A null text or role is read as empty, rows with a
    null ``conv_id`` are one conversation, other columns are ignored and no rows
    give none.  A conversation is one value, so a single task has to hold it.
    """
    text, role = (escape(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name) for name in ("text", "role"))
    turns = rows.select("conv_id", F.struct("turn", role, text).alias("turn"))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    nothing_learnt = F.lit(False)

    def segments(turn: Column, at: Column) -> Column:
        before = F.get("turns", at - 1)["role"]
        opened = F.concat(F.when(at > 0, F.lit(END)).otherwise(F.lit("")), F.lit(START), turn["role"], F.lit(NEXT))
        marks = F.when(before.eqNullSafe(turn["role"]), F.lit(NEXT)).otherwise(opened)
        return F.array(_segment(marks, nothing_learnt), _segment(turn["text"], turn["role"] == LEARNT))

    closed = F.array(_segment(F.lit(END), nothing_learnt))
    return turns.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), closed).alias("segments"))


def joined(segments: Column) -> Column:
    """The text of ``segments``."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: Column) -> Column:
    """What the speakers wrote of the segments to be learnt, without anything between them."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["label"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn in a formatted ``text``, as they were before formatting."""

    def turns(merged: Column) -> Column:
        role = unescape(F.substr(F.substring_index(merged, NEXT, 1), F.lit(len(START) + 1)))
        texts = F.slice(F.split(merged, re.escape(NEXT), -1), 2, 1 << 30)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.filter(F.split(text, re.escape(END), -1), lambda merged: merged != ""), turns))
