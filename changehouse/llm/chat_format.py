"""Format conversations as training text with a loss mask, using Spark expressions only.

A ``ChatTemplate`` declares the markers around a turn, the roles whose text is trained
on, and a finite-state machine over roles.  ``format_conversations`` orders the turns of
each conversation, runs the machine over them and emits text segments, each with a flag
that says whether it counts for the loss.  ``read_back`` recovers the turns from the
formatted text.

Control strings inside a text are escaped, so they never read as markers: a backslash is
doubled, and a backslash parts the first two characters that all markers share.

Defined results: null texts and roles count as empty; turns with one number keep all
their rows, ordered by role, then text; a conversation out of order is formatted like any
other, with ``in_order`` false; rows with a null conversation id form one conversation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, trained roles and allowed successions.  Every marker starts with ``<|``."""

    open_role: str = "<|turn|>"
    open_text: str = "<|text|>"
    close: str = "<|end|>"
    trained: tuple[str, ...] = ("assistant",)
    start: tuple[str, ...] = ("system", "user")
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = (self.open_role, self.open_text, self.close)
        if len(set(markers)) < 3 or not all(m.startswith("<|") and "\\" not in m and m.count("<|") == 1 for m in markers):
            raise ValueError("the three markers must differ, start with <| and hold no backslash")


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _in_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the machine over the roles: its state is the last role, or null after a wrong turn."""
    moves = [(f">{role}", role) for role in template.start]
    moves += [(f"{before}>{role}", role) for before, after in template.follows.items() for role in after]
    table = F.create_map(*[F.lit(x) for move in moves for x in move])
    end = F.aggregate(roles, F.lit(""), lambda state, role: F.try_element_at(table, F.concat(state, F.lit(">"), role)))
    return F.coalesce(end.isin(*template.final), F.lit(False))


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``in_order``, ``segments`` and ``formatted``.

    ``turns`` has columns conv_id, turn, role and text; others are ignored.  ``segments``
    holds (text, loss) in reading order, and ``formatted`` is their texts put together.
    """
    template = template or ChatTemplate()
    blank = F.lit("")
    rows = turns.select(
        "conv_id", F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")).alias("t")
    )
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def marked(t: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(template.open_role), escape(t["role"]), F.lit(template.open_text)), F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.trained)),
            segment(F.lit(template.close), F.lit(False)),
        )

    return talks.select(
        "conv_id",
        _in_order(F.transform("turns", lambda t: t["role"]), template).alias("in_order"),
        F.flatten(F.transform("turns", marked)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_back(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns in a formatted text: an array of (role, text) as they were before escaping."""
    template = template or ChatTemplate()

    def parts(text: Column, marker: str) -> Column:
        return F.split(text, F.lit(_quoted(marker)), -1)

    closed = parts(formatted, template.close)
    return F.transform(
        F.slice(closed, 1, F.size(closed) - 1),
        lambda t: F.struct(
            unescape(F.substring(parts(t, template.open_text)[0], len(template.open_role) + 1, 2**31 - 1)).alias("role"),
            unescape(parts(t, template.open_text)[1]).alias("text"),
        ),
    )


def _quoted(marker: str) -> str:
    return f"\\Q{marker}\\E"


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Counts and digests of the turns and the trained text, read back from the formatted output."""
    done = format_conversations(turns, template)
    done = done.withColumn("turns", read_back(F.col("formatted"), template)).withColumn("trained", trained_text(F.col("segments")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
