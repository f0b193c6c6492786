"""Conversations as training text, with a loss flag for every segment.

A declarative template gives each role a header and every turn an end mark.  A
finite-state machine over the roles checks the order of turns.  Control strings
inside a text are escaped, so that a formatted conversation reads back exactly.
Everything is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """The marks of a chat format.  No control string may hold a backslash, and
    ``other_end`` and ``end`` must not end as they begin, or a mark could be found
    too early, half in the text before it."""

    headers: dict[str, str] = field(default_factory=lambda: {
        "system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "})
    other: str = "### Role "        # header of any other role, followed by its name
    other_end: str = " ###:"
    end: str = "</turn>"
    trained: tuple[str, ...] = ("assistant",)
    #: state -> role -> next state; a role that is not listed breaks the order.
    turns: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"}})
    accepts: tuple[str, ...] = ("answered",)

    def escapes(self) -> list[tuple[str, str]]:
        """Each control string with what stands for it inside a text."""
        marks = [*self.headers.values(), self.other, self.other_end, self.end]
        return [(mark, f"\\{i}.") for i, mark in enumerate(marks)]

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\e"))
        return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), self.escapes(), text)

    def unescape(self, text: Column) -> Column:
        text = reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), self.escapes(), text)
        return F.replace(text, F.lit("\\e"), F.lit("\\"))

    def header(self, role: Column) -> Column:
        known = F.create_map(*[F.lit(x) for pair in self.headers.items() for x in pair])
        return F.coalesce(known[role], F.concat(F.lit(self.other), self.escape(role), F.lit(self.other_end)))

    def in_order(self, roles: Column) -> Column:
        """Whether the machine accepts the roles."""
        steps = F.create_map(*[
            F.lit(x) for state, by_role in self.turns.items() for role, after in by_role.items()
            for x in (f"{state} {role}", after)])
        last = F.aggregate(roles, F.lit("start"), lambda state, role: F.coalesce(
            steps[F.concat(state, F.lit(" "), role)], F.lit("broken")))
        return last.isin(*self.accepts)


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``):
    ``conv_id, in_order, segments, formatted``.

    ``segments`` are the parts of ``formatted`` in order, each with ``loss``: true
    for the texts of trained roles only.  Turns go by ``turn``, those without a
    number last; equal numbers go by role, then text, and repeated rows stay.  A
    null text or role counts as empty.  Conversations out of order are formatted
    too and flagged.  Rows without a ``conv_id`` form one conversation.  Other
    columns play no part.
    """
    rows = turns.select(
        "conv_id", F.struct(
            F.col("turn").isNull().alias("unnumbered"), "turn",
            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = F.flatten(F.transform("turns", lambda t: F.array(
        segment(template.header(t["role"]), F.lit(False)),
        segment(template.escape(t["text"]), t["role"].isin(*template.trained)),
        segment(F.lit(template.end), F.lit(False)))))
    return chats.select(
        "conv_id", template.in_order(F.col("turns.role")).alias("in_order"), parts.alias("segments")
    ).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation: an array of ``role, text``."""
    pieces = F.split(formatted, "\\Q" + template.end + "\\E")
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        after_other = F.substring(piece, F.lit(len(template.other) + 1), F.length(piece))
        cut = F.instr(after_other, template.other_end)
        read = F.struct(
            template.unescape(F.substring(after_other, F.lit(1), cut - 1)).alias("role"),
            template.unescape(F.substring(
                after_other, cut + len(template.other_end), F.length(piece))).alias("text"))
        for role, header in template.headers.items():
            read = F.when(F.startswith(piece, F.lit(header)), F.struct(
                F.lit(role).alias("role"),
                template.unescape(F.substring(piece, F.lit(len(header) + 1), F.length(piece))).alias("text"),
            )).otherwise(read)
        return read

    return F.transform(pieces, turn)


def chat_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """What a formatted conversation holds, read back from it: number and digest
    of its turns, length and digest of the text under the loss, total length."""
    chats = format_chats(turns, template)
    learned = template.unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], ""))
    return chats.select(
        "conv_id", "in_order", "formatted", read_turns(F.col("formatted"), template).alias("turns"),
        learned.alias("learned")
    ).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
