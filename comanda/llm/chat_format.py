"""Conversations as training text: a declarative template, checked turn order and a loss flag per segment.

A template says how a turn is marked, which roles the model learns from, and which role may
follow which. The order is checked by a finite-state machine whose states are the template's.
Texts may contain anything, the template's own markers included: those are escaped so that no
text can end a turn early, and unescaping gives back the exact text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"


@dataclass(frozen=True)
class ChatTemplate:
    """Which roles carry loss, and the machine: ``moves[state][role]`` is the next state.

    It begins in ``start``; a role without a move makes the conversation invalid, and
    so does an end outside ``final``.
    """

    learn_from: tuple[str, ...] = ("assistant",)
    start: str = "start"
    final: tuple[str, ...] = ("answered",)
    moves: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })


def escaped(text: Column) -> Column:
    """``text`` without the marker signs ``<|`` and ``|>``: a backslash goes between their two characters.

    Where backslashes stand there already one more is added, which makes it reversible.
    """
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def unescaped(text: Column) -> Column:
    """Undoes :func:`escaped`."""
    return F.regexp_replace(F.regexp_replace(text, r"<\\(\\*)\|", "<$1|"), r"\|\\(\\*)>", "|$1>")


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``segments`` is the formatted conversation in pieces of ``text``, each with its
    ``loss`` flag; laid end to end they are the training text. ``valid`` tells
    whether the turns come in an order that the template allows. Turns are ordered by
    ``turn`` (null first), equal ones by role and text; a null role or text is empty; a
    null ``conv_id`` is a conversation of its own. Other columns are ignored.
    """
    template = template or ChatTemplate()
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    moves = F.create_map(*[F.lit(part) for state, by_role in template.moves.items()
                           for role, after in by_role.items() for part in (f"{state}\n{role}", after)])
    state = F.aggregate("turns", F.lit(template.start), lambda at, turn: F.coalesce(
        F.element_at(moves, F.concat(at, F.lit("\n"), turn["role"])), F.lit("")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        segment(F.concat(F.lit(OPEN), escaped(turn["role"]), F.lit(CLOSE)), F.lit(False)),
        segment(escaped(turn["text"]), turn["role"].isin(*template.learn_from)),
        segment(F.lit(END), F.lit(False)))))
    return whole.select("conv_id", segments.alias("segments"), state.isin(*template.final).alias("valid"))


def joined(segments: str | Column) -> Column:
    """The formatted text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parsed_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made of.

    Markers open in turn a role and an end, so every second piece between them holds a turn.
    """
    pieces = F.filter(F.split(formatted, r"<\|"), lambda _, k: k % 2 == 1)
    parts = F.transform(pieces, lambda piece: F.split(piece, r"\|>\n", 2))
    return F.transform(parts, lambda p: F.struct(unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and checks the result: what is read back from each formatted text."""
    chats = format_conversations(turns).select("*", joined("segments").alias("formatted"))
    chats = chats.withColumn("back", parsed_turns(F.col("formatted")))
    told = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return chats.select(
        "conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
