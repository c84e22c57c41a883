"""Formats conversations as training text with Spark expressions only.

A conversation becomes one string. Turns follow each other in order; a run of
turns by the same role shares one heading:

    <|turn|>user<|text|>Hello<|next|>Are you there?<|turn|>assistant<|text|>Yes.<|end|>

A text can't imitate these marks: backslashes in it are doubled and ``<|``
becomes ``<\\|``, which reading undoes. The loss mask lists where the
assistant's own words lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_chats(turns: DataFrame) -> DataFrame:
    """conv_id, formatted text and loss_spans of every conversation.

    ``turns`` has conv_id, turn, role and text. Turns are sorted by number, equal
    numbers by role and text; repeated rows stay. A null role or text is an empty
    one. Spans are (start, end) in characters, end exclusive.
    """
    part = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("turns"))

    def piece(turn, i):
        same = (i > 0) & (F.get("turns", i - 1)["role"] == turn["role"])
        head = F.when(same, F.lit(NEXT)).otherwise(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)))
        return F.struct(head.alias("head"), escape(turn["text"]).alias("body"),
                        (turn["role"] == LEARNED_ROLE).alias("learned"))

    def locate(state, piece):
        start = state["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["learned"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.expr("CAST(array() AS array<struct<start:int,end:int>>)")
    pieces = talks.select("conv_id", F.transform("turns", piece).alias("pieces"))
    return pieces.select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), ""), F.lit(END)).alias("formatted"),
        F.aggregate("pieces", F.struct(F.lit(0).alias("at"), none.alias("spans")), locate,
                    lambda state: state["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    body = F.substring(formatted, F.lit(len(TURN) + 1), F.length(formatted) - len(TURN) - len(END))

    def read(block):
        cut = F.instr(block, F.lit(TEXT))
        texts = F.split(F.substring(block, cut + len(TEXT), F.length(block)), r"<\|next\|>", -1)
        role = unescape(F.substring(block, F.lit(1), cut - 1))
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.split(body, r"<\|turn\|>", -1), read))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as the assistant wrote it."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: counts and digests of their turns and learned text."""
    read = format_chats(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                      read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
