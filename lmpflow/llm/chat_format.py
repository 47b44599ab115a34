r"""Chats as one training text each, with the parts that count for the loss.

A block of turns by one role reads

    <|role|>user<|text|>first text<|next|>second text<|end|>

Control strings inside roles and texts, these and the widespread `<s>`, `</s>`,
`[INST]` and `[/INST]`, get a backslash after their first character, and one
more where there are some already, so that reading them back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
LOSS_ROLE = "assistant"

_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def format_chats(turns: DataFrame, chat_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", loss_role: str = LOSS_ROLE) -> DataFrame:
    """One row per chat: `chat_col`, `text` and `segments`.

    Turns go in the order of `turn_col`, ties by role and text; neighbours with
    the same role share a block. `segments` are the pieces that make up `text`,
    each with `in_loss`: true for the texts of `loss_role` alone.

    Null roles and texts count as empty, repeated rows as turns of their own,
    rows without a chat as one chat. An empty table gives no rows. Other columns
    are not read.
    """
    clean = turns.select(
        F.col(chat_col).alias("chat"), F.col(turn_col).alias("turn"),
        escape(F.coalesce(role_col, F.lit(""))).alias("role"), escape(F.coalesce(text_col, F.lit(""))).alias("said"),
        F.coalesce(F.col(role_col) == loss_role, F.lit(False)).alias("in_loss"),
    )
    chats = clean.groupBy("chat").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "said", "in_loss"))).alias("turns"))

    def pieces(turn: Column, at: Column) -> Column:
        same_before = F.coalesce(F.get("turns", at - 1)["role"] == turn["role"], F.lit(False))
        same_after = F.coalesce(F.get("turns", at + 1)["role"] == turn["role"], F.lit(False))
        head = F.when(same_before, F.lit(NEXT)).otherwise(F.concat(F.lit(ROLE), turn["role"], F.lit(TEXT)))
        tail = F.when(same_after, F.lit("")).otherwise(F.lit(END))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("in_loss")),
            F.struct(turn["said"].alias("text"), turn["in_loss"].alias("in_loss")),
            F.struct(tail.alias("text"), F.lit(False).alias("in_loss")),
        )

    segments = F.filter(F.flatten(F.transform("turns", pieces)), lambda s: s["text"] != "")
    cut = chats.select(F.col("chat").alias(chat_col), segments.alias("segments"))
    return cut.select(chat_col, F.array_join("segments.text", "").alias("text"), "segments")


def read_turns(text: Column) -> Column:
    """The turns of a formatted chat as an array of `role` and `text`."""
    blocks = F.filter(F.split(text, r"<\|end\|>"), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        parts = F.split(block, r"<\|role\|>|<\|text\|>|<\|next\|>")
        said = F.slice(parts, F.lit(3), F.size(parts) - 2)
        return F.transform(said, lambda t: F.struct(unescape(F.get(parts, F.lit(1))).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def loss_text(segments: Column) -> Column:
    """All text that counts for the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")
