"""Chat conversations as training text, with the stretches that bear loss.

A declarative template names the roles, what opens and ends a turn, which role may follow which and whose texts are
learned.  A finite-state machine runs over the roles of each conversation; one whose turns are out of order is still
formatted, and marked.  Control strings inside texts and role names get a backslash after their first character, one
more than they may have there already, so a reader can take them back out.

All of it is built-in DataFrame functions.  Turns are ordered by number, then role and text; nulls come first and
count as empty.  Repeated rows stay, and a null conv_id is an id like any other.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    #: What opens a turn of each role.
    opening: dict[str, str] = field(default_factory=lambda: {
        "system": "<<SYS>>", "user": "[INST]", "assistant": "[/INST]"})
    #: What opens any other turn, around the name of its role.
    named: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    end: str = "</s>"
    learned: tuple[str, ...] = ("assistant",)
    #: Roles that may come first, and those that may follow each role.
    first: tuple[str, ...] = ("system", "user")
    following: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    #: Roles with which a conversation may end.
    last: tuple[str, ...] = ("assistant",)

    def control_strings(self) -> list[str]:
        return sorted({*self.opening.values(), *self.named, self.end})


def _marks(template: Template, slashes: str) -> str:
    """A pattern for what ``slashes`` matches behind the first character of each control string."""
    return "|".join(rf"(?<={re.escape(c[0])}){slashes}(?=\\*{re.escape(c[1:])})" for c in template.control_strings())


def escaped(text: Column, template: Template) -> Column:
    """Put a backslash behind the first character of each control string."""
    return F.regexp_replace(text, _marks(template, ""), r"\\")


def unescaped(text: Column, template: Template) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, _marks(template, r"\\"), "")


def _in(value: Column, options: tuple[str, ...]) -> Column:
    return value.isin(*options) if options else F.lit(False)


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each conversation of rows (conv_id, turn, role, text).

    Returns conv_id, in_order (whether the turns keep to the template's order), segments (text, loss) and formatted,
    which is the segments one after the other.
    """
    rows = conversations.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))

    def step(state: Column, turn: Column) -> Column:
        role = turn["role"]
        allowed = (state == "") & _in(role, template.first)
        for before, after in template.following.items():
            allowed = allowed | (state == before) & _in(role, after)
        return F.when(allowed, role).otherwise("?")

    def opening(role: Column) -> Column:
        other = F.concat(F.lit(template.named[0]), escaped(role, template), F.lit(template.named[1]))
        out = F.when(F.lit(False), other)
        for name, mark in template.opening.items():
            out = out.when(role == name, F.lit(mark))
        return out.otherwise(other)

    def segments(turn: Column) -> Column:
        return F.array(
            F.struct(opening(turn["role"]).alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(turn["text"], template).alias("text"), _in(turn["role"], template.learned).alias("loss")),
            F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")))

    state = F.aggregate("turns", F.lit(""), step)
    done = turns.select("conv_id", _in(state, template.last).alias("in_order"),
                        F.flatten(F.transform("turns", segments)).alias("segments"))
    return done.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role, text) that a formatted conversation holds."""

    def turn(part: Column) -> Column:
        start, close = (len(x) for x in template.named)
        cut = F.instr(part, template.named[1])
        out = F.when(part.startswith(template.named[0]), F.struct(
            unescaped(part.substr(F.lit(start + 1), cut - start - 1), template).alias("role"),
            unescaped(part.substr(cut + close, F.length(part)), template).alias("text")))
        for role, mark in template.opening.items():
            out = out.when(part.startswith(mark), F.struct(
                F.lit(role).alias("role"), unescaped(part.substr(F.lit(len(mark) + 1), F.length(part)), template).alias("text")))
        return out

    parts = F.split(formatted, re.escape(template.end))
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def conversation_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Counts and digests of what formatted conversations say, read back from their text and segments.

    Returns conv_id, n_turns, turns_sha256 (over role, line break, text, line break of each turn), loss_chars and
    loss_sha256 (over the texts that bear loss), formatted_chars and in_order.
    """
    turns = F.transform(read_turns(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template))
    read = formatted.select("conv_id", turns.alias("turns"), F.array_join(learned, "").alias("learned"),
                            F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars", "in_order")
