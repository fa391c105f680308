r"""Chat conversations as training text, with the assistant's words marked for the loss.

A conversation reads ``<|turn|>role<|text|>first<|more|>second<|end|>``, and so on:
adjacent turns of one role are merged into one, and ``<|more|>`` keeps their texts
apart. Control strings inside roles and texts get a backslash after their first
character, so they never act as control strings and can be read back. All steps are
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
# How control strings go on after their first character: this template's own, and the
# sentence and instruction marks that common chat models use.
CONTROL = r"([<\[])(?=\||/?s>|/?INST\])"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """A text in which no control string is left."""
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(doubled, CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame) -> DataFrame:
    """Write each conversation as one training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are put in order of ``turn`` (null first), then of role and text where turns
    tie. Null roles and texts count as empty. Returns one row per conversation:
    ``conv_id``, ``formatted``, and ``segments``, the consecutive pieces of that text
    with ``learn`` true for the assistant's own words.

    A conversation is one training example, so its turns are gathered in one row.
    """
    turn = F.struct(
        "turn",
        escaped(F.coalesce("role", F.lit(""))).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    firsts = ordered.select(
        "*",
        F.expr(
            """filter(sequence(1, size(turns)),
                      i -> i = 1 or turns[i - 1].role <> get(turns, i - 2).role)"""
        ).alias("firsts"),
    )
    merged = firsts.select(
        "conv_id",
        F.expr(
            """transform(firsts, (i, k) -> struct(
                 turns[i - 1].role as role,
                 slice(turns, i, coalesce(get(firsts, k + 1), size(turns) + 1) - i).text as texts))"""
        ).alias("merged"),
    )

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def segments(run: Column) -> Column:
        never = F.lit(False)
        texts = F.transform(
            run.texts,
            lambda t, i: F.array(
                segment(F.when(i > 0, F.lit(MORE)).otherwise(F.lit("")), never),
                segment(t, run.role == LEARNED_ROLE),
            ),
        )
        head = F.concat(F.lit(TURN), run.role, F.lit(TEXT))
        return F.concat(F.array(segment(head, never)), F.flatten(texts), F.array(segment(F.lit(END), never)))

    pieces = merged.select("conv_id", F.flatten(F.transform("merged", segments)).alias("segments"))
    return pieces.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""

    def quoted(mark: str) -> str:
        return rf"\Q{mark}\E"

    runs = F.transform(
        F.filter(F.split(formatted, quoted(END)), lambda run: run != ""),
        lambda run: F.split(F.substr(run, F.lit(len(TURN) + 1)), quoted(TEXT)),
    )
    return F.flatten(
        F.transform(
            runs,
            lambda run: F.transform(
                F.split(run[1], quoted(MORE)),
                lambda text: F.struct(unescaped(run[0]).alias("role"), unescaped(text).alias("text")),
            ),
        )
    )


def conversation_digests(chats: DataFrame) -> DataFrame:
    """Digests of what a reader gets back from formatted conversations.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn;
    ``loss_chars`` and ``loss_sha256`` all text to learn from. They show whether a
    stored training set still holds its conversations.
    """
    read = chats.select(
        "conv_id", "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s.learn), lambda s: unescaped(s.text)), ""
        ).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
