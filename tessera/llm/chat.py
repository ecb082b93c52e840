"""Format conversations as training text, with Spark expressions only.

A formatted conversation is a row of messages::

    <|turn|>role<|text|>first text<|more|>next text of the same role<|end|>

Adjacent turns of one role share a message. Inside roles and texts a backslash after ``<`` keeps
``<|`` from ever standing for a control string: ``<``, n backslashes and ``|`` become ``<``,
n + 1 backslashes and ``|``. That is undone exactly when the text is read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"


def escape(text: Column) -> Column:
    """Make ``text`` free of ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``.

    ``turns`` holds ``conv_id, turn, role, text``, one row per turn; other columns are ignored.
    Turns are sorted by ``turn`` (null first), then role and text, so repeated turns stay and
    ties have one order. Null roles and texts are empty. ``loss_spans`` lists, in order, where
    the texts of the role ``learn_from`` stand in ``formatted``: ``from`` and ``until`` in code
    points, end exclusive. Control strings are never inside a span. A conversation is one output
    row, so its turns are gathered in one task; their number is that of one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def opening(t: Column, i: Column) -> Column:
        """What stands before a text: a new message, or a mark that the role goes on."""
        before = F.when(i > 0, F.element_at("turns", F.greatest(i, F.lit(1)))["role"])
        close = F.when(i > 0, F.lit(END)).otherwise("")
        return F.when(before == t["role"], F.lit(MORE)).otherwise(F.concat(close, F.lit(TURN), escape(t["role"]), F.lit(TEXT)))

    pieces = F.transform(
        "turns", lambda t, i: F.struct(opening(t, i).alias("open"), escape(t["text"]).alias("text"), t["role"].alias("role"))
    )
    # Each piece's end is a running total, kept beside the spans found so far.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<from:int,until:int>>").alias("spans"))

    def add(state: Column, p: Column) -> Column:
        begin = state["at"] + F.length(p["open"])
        end = begin + F.length(p["text"])
        span = F.array(F.struct(begin.alias("from"), end.alias("until")))
        spans = F.when(p["role"] == learn_from, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return sorted_turns.withColumn("pieces", pieces).select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["open"], p["text"])), ""), F.lit(END)).alias("formatted"),
        F.aggregate("pieces", start, add)["spans"].alias("loss_spans"),
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: adds ``turns`` (role and text each) and ``loss_texts``."""
    body = F.expr(f"substring(formatted, {len(TURN) + 1}, length(formatted) - {len(TURN) + len(END)})")
    messages = F.split(body, r"<\|end\|><\|turn\|>")

    def turns_of(message: Column) -> Column:
        parts = F.split(message, r"<\|text\|>")
        texts = F.split(F.element_at(parts, 2), r"<\|more\|>")
        return F.transform(texts, lambda t: F.struct(unescape(F.element_at(parts, 1)).alias("role"), unescape(t).alias("text")))

    spans = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["from"] + 1, s["until"] - s["from"]))
    )
    return formatted.withColumn("turns", F.flatten(F.transform(messages, turns_of))).withColumn("loss_texts", spans)
