"""Conversations as training text, with Spark expressions only.

Turns are collected per conversation and sorted, adjacent turns of one role share a block, and the
blocks are joined into one string. Control strings that occur inside a text or role get a backslash
after their first character, which reading back takes out again. The loss mask is kept as spans of
code points that hold the assistant's texts and nothing else.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Template:
    """A block is begin, role, head, texts with `again` between them, end.

    After its first character no control string may hold a first character of any of them.
    """

    begin: str = "<s>"
    head: str = "[INST]"
    again: str = "[/INST]"
    end: str = "</s>"

    @property
    def _parts(self) -> tuple[str, str]:
        strings = (self.begin, self.head, self.again, self.end)
        return "[" + "".join(sorted({re.escape(s[0]) for s in strings})) + "]", "|".join(re.escape(s[1:]) for s in strings)

    def escape(self, text: Column) -> Column:
        first, rest = self._parts
        return F.regexp_replace(text, rf"({first})(\\*)({rest})", r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        first, rest = self._parts
        return F.regexp_replace(text, rf"({first})\\(\\*)({rest})", "$1$2$3")


def format_conversations(
    turns: DataFrame, template: Template = Template(), id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: id, formatted, loss_spans (start, end; end exclusive).

    Rows are ordered by turn, null turns first; ties by role, then text, and repeated rows all
    stay. Null roles and texts are empty. Rows without an id form one conversation. Other columns
    are ignored.
    """
    role, text = (template.escape(F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("id"), F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).alias("t"))
    grouped = rows.groupBy("id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def lead(t: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        open_block = F.concat(F.when(i > 0, template.end).otherwise(""), F.lit(template.begin), t["role"], F.lit(template.head))
        return F.struct(
            F.when(before == t["role"], template.again).otherwise(open_block).alias("lead"), t["text"].alias("text"), (t["role"] == LEARNED_ROLE).alias("learned")
        )

    def step(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["lead"])
        end = start + F.length(p["text"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(p["learned"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    parts = grouped.select("id", F.transform("turns", lead).alias("parts"))
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["lead"], p["text"])), "")
    return parts.select(
        F.col("id").alias(id_col), F.concat(text, F.lit(template.end)).alias("formatted"), F.aggregate("parts", empty, step)["spans"].alias("loss_spans")
    )


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns, struct(role, text), of a formatted conversation."""
    blocks = F.split(formatted, re.escape(template.end))
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        halves = F.split(block, re.escape(template.head), 2)
        role = template.unescape(F.substring(halves[0], len(template.begin) + 1, 2**31 - 1))
        return F.transform(F.split(halves[1], re.escape(template.again)), lambda t: F.struct(role.alias("role"), template.unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, loss_spans: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: template.unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of turns and learned text as read back from the formatted conversations."""
    made = format_conversations(turns)
    read = made.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
