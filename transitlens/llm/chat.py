"""Chat formatting: conversations as training text with a loss mask.

A template declares the markers around a turn, the roles that carry loss, and a
finite-state machine whose states are the roles: which role may follow which, and
which may end a conversation. Turns become segments of text with a loss flag.

Markers inside a text or role are escaped by a backslash after their first character.
A marker that already has backslashes there gets one more, so nothing is ambiguous
and taking one away restores the text. Other text stays as it is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked and which orders are valid. Markers hold no backslash and two characters at least."""

    turn_open: str = "### "
    role_close: str = ": "
    turn_close: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })
    last_roles: tuple[str, ...] = ("assistant",)

    def _markers(self, of_role: bool) -> list[str]:
        return [m.rstrip("\n") for m in (self.turn_open, self.turn_close)] + [self.role_close] * of_role

    def escape(self, text: Column, of_role: bool = False) -> Column:
        for m in self._markers(of_role):
            text = F.regexp_replace(text, f"({re.escape(m[0])})(\\\\*)(?={re.escape(m[1:])})", r"$1\\$2")
        return text

    def unescape(self, text: Column, of_role: bool = False) -> Column:
        for m in reversed(self._markers(of_role)):
            text = F.regexp_replace(text, f"({re.escape(m[0])})\\\\(\\\\*)(?={re.escape(m[1:])})", "$1$2")
        return text


def turn_segments(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments and validity of every turn of ``conv_id, turn, role, text``.

    Returns conv_id, place (from 1), role, valid and segments, an array of (text, loss). A turn is
    valid if its role may follow the one before; an invalid turn is kept and the machine goes on
    from its role. Turns are ordered by turn, role and text, nulls first, so that ties and repeated
    rows have a fixed order; each repeated row is a turn. A null role or text is empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    moves = [f"{a}\n{b}" for a, after in template.next_roles.items() for b in after]

    def segment(part: Column, loss: Column) -> Column:
        return F.struct(part.alias("text"), loss.alias("loss"))

    opened = F.concat(F.lit(template.turn_open), template.escape(F.col("role"), of_role=True), F.lit(template.role_close))
    return rows.select(
        "conv_id", F.row_number().over(order).alias("place"), "role",
        F.concat_ws("\n", F.lag("role", 1, START).over(order), "role").isin(moves).alias("valid"),
        F.array(
            segment(opened, F.lit(False)),
            segment(template.escape(F.col("text")), F.col("role").isin(list(template.loss_roles))),
            segment(F.lit(template.turn_close), F.lit(False)),
        ).alias("segments"),
    )


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, valid (every turn and the end) and segments in order.

    A conversation is one training example and so one row. Rows without conv_id form one conversation.
    """
    parts = F.sort_array(F.collect_list(F.struct("place", "segments")))
    return turn_segments(turns, template).groupBy("conv_id").agg(
        (F.bool_and("valid") & F.max(F.struct("place", "role"))["role"].isin(list(template.last_roles))).alias("valid"),
        F.flatten(F.transform(parts, lambda p: p["segments"])).alias("segments"),
    )


def formatted_text(segments: Column | str) -> Column:
    """The training text of a conversation's segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column | str, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, markers restored, nothing between."""
    under = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(under, lambda s: template.unescape(s["text"])), "")


def read_turns(formatted: Column | str, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    pieces = F.split(text, re.escape(template.turn_close).replace("\\\n", "\\n"))
    begin = len(template.turn_open)

    def turn(piece: Column) -> Column:
        close = F.instr(F.substr(piece, F.lit(begin + 1)), template.role_close)
        return F.struct(
            template.unescape(F.substr(piece, F.lit(begin + 1), close - 1), of_role=True).alias("role"),
            template.unescape(F.substr(piece, close + begin + len(template.role_close))).alias("text"),
        )

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read them back, and digest what was read.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of every turn), loss_chars,
    loss_sha256 (the text under the loss mask), formatted_chars and valid.
    """
    formatted = format_conversations(turns, template).select(
        "conv_id", "valid", formatted_text("segments").alias("formatted"), loss_text("segments", template).alias("loss")
    )
    read = formatted.withColumn("turns", read_turns("formatted", template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid",
    )
