"""Chat formatting in Spark expressions: one training text per conversation.

A conversation's turns are collected and sorted, adjacent turns of one role form
one message, and the pieces are joined. The text reads
``<|im_start|>role<|im_sep|>text<|im_end|>`` per message, with one ``<|im_sep|>``
between the texts of merged turns. Control strings inside a text get a backslash
after their first character, which reading back takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of this and other common chat templates, after their first character.
CONTROLS = r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|/?s>|<SYS>>|</SYS>>|/?INST\]"


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` restores it."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROLS})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROLS})", "$1$2")


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", train_on: str = "assistant") -> DataFrame:
    """One row per conversation: ``id_col``, ``formatted`` and ``segments``.

    ``segments`` are the pieces of ``formatted`` in order, each with a ``loss`` flag
    that is true for the texts of ``train_on``. Null texts and roles count as empty.
    Turns of equal number go by role and text, null numbers first; repeated rows are
    turns of their own. An empty table gives no rows.
    """
    def piece(text: Column, loss: Column | None = None) -> Column:
        return F.struct(text.alias("text"), (F.lit(False) if loss is None else loss).alias("loss"))

    rows = turns.select(F.col(id_col).alias("id"), F.struct(
        F.col(turn_col).alias("turn"), escape(F.coalesce(F.col(role_col).cast("string"), F.lit(""))).alias("role"),
        escape(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("text")).alias("t"))
    sorted_ = rows.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        begins = ~F.coalesce(F.get("turns", i - 1)["role"].eqNullSafe(t["role"]), F.lit(False))
        ends = ~F.coalesce(F.get("turns", i + 1)["role"].eqNullSafe(t["role"]), F.lit(False))
        return F.array(
            piece(F.when(begins, F.concat(F.lit(START), t["role"], F.lit(SEP))).otherwise(SEP)),
            piece(t["text"], t["role"] == train_on),
            piece(F.when(ends, END).otherwise("")))

    segments = F.filter(F.flatten(F.transform("turns", pieces)), lambda s: s["text"] != "")
    return sorted_.select(F.col("id").alias(id_col), segments.alias("segments")).select(
        id_col, F.array_join("segments.text", "").alias("formatted"), "segments")


def read_chats(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``(role, text)``."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>", -1), lambda m: m != "")

    def turns(message: Column) -> Column:
        parts = F.split(F.substring(message, F.lit(len(START) + 1), F.length(message)), r"<\|im_sep\|>", -1)
        return F.transform(F.slice(parts, 2, F.size(parts)), lambda t: F.struct(
            unescape(parts[0]).alias("role"), unescape(t).alias("text")))
    return F.flatten(F.transform(messages, turns))


def loss_text(segments: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
