"""Conversations as marked-up training text that reads back exactly.

A turn is written ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Every turn is first written
as it is and read back. Where the reader does not recover the same role and text, because they
contain something that looks like markup, the turn is written with escapes and read again.

An escape puts one more backslash after ``<`` wherever ``<``, any backslashes and ``|`` or ``/`` follow each
other, so no marker can occur in a text, and taking one backslash away restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)([|/])", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)([|/])", "<$1$2")


def _turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text), unescaped."""
    def read(part: Column) -> Column:
        turn = F.substring_index(part, END, 1)
        role = F.substring_index(turn, "\n", 1)
        text = F.substring(turn, F.length(role) + 2, F.length(turn))
        return F.struct(unescaped(F.replace(role, F.lit("</"), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.split(F.substring(formatted, len(START) + 1, (1 << 31) - 1), r"\Q" + START + r"\E", -1), read)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learnt_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans, turn_spans, escaped_turns), one row per conversation.

    ``loss_spans`` are the (start, end) code points of ``formatted`` that hold texts of ``learnt_role``: what a
    model learns to write. ``turn_spans`` has the same within each turn, counted from the end of its opening marker, and
    NULL for turns that aren't learnt. Turns are in order of their number; equal numbers by role and text, and
    missing ones first. NULL roles and texts count as empty. Repeated rows are turns of their own, and rows
    without a conversation id form one conversation. Other columns are ignored. A conversation is one
    value of the result, so it has to fit in a task's memory.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), empty(role).alias("role"), empty(text).alias("text"))
    source = F.array(F.struct("role", "text"))
    plain = _turn(F.col("role"), F.col("text"))
    safe_role, safe_text = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("</")), escaped(F.col("text"))
    safe = _turn(safe_role, safe_text)
    written = (rows.withColumn("exact", parse_turns(plain) == source)
               .withColumn("piece", F.when(F.col("exact"), plain).when(parse_turns(safe) == source, safe)
                           .otherwise(F.raise_error(F.lit("a turn does not read back as written"))))
               .withColumn("head", F.length(F.when(F.col("exact"), F.col("role")).otherwise(safe_role)) + len(START) + 1))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = (written.withColumn("place", F.row_number().over(order))
              .withColumn("upto", F.sum(F.length("piece")).over(order.rowsBetween(W.unboundedPreceding, W.currentRow))))
    span = F.when(F.col("role") == learnt_role, F.struct(
        (F.col("upto") - F.length("piece") + F.col("head")).alias("start"), (F.col("upto") - len(END) - 1).alias("end")))
    within = F.when(F.col("role") == learnt_role, F.struct(
        (F.col("head") - len(START)).cast("int").alias("start"), (F.length("piece") - len(END) - 1 - len(START)).cast("int").alias("end")))
    pieces = F.array_sort(F.collect_list(F.struct("place", "piece")))
    spans = F.array_sort(F.collect_list(F.struct("place", within.alias("span"))))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"), F.transform(spans, lambda s: s["span"]).alias("turn_spans"), F.count_if(~F.col("exact")).alias("escaped_turns"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Size and digests of formatted conversations, all read back from the formatted text.

    Learnt texts are cut out of their turns, not of the whole text, so long conversations take no longer per turn.
    """
    turn_text = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    parts = F.split(F.substring("formatted", len(START) + 1, (1 << 31) - 1), r"\Q" + START + r"\E", -1)
    cut = lambda part, span: F.when(span.isNotNull(), unescaped(F.substring(part, span["start"] + 1, span["end"] - span["start"]))).otherwise("")
    learnt = F.zip_with(parts, "turn_spans", cut)
    return (conversations.withColumn("turns", parse_turns(F.col("formatted"))).withColumn("learnt", F.array_join(learnt, ""))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turn_text, ""), 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "escaped_turns"))
