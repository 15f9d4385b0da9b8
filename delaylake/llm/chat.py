"""Conversations as training text, with a loss mask that can be read back.

A block holds the consecutive turns of one role::

    <|start|>role<|message|>text<|next|>text<|end|>

Texts may contain these control strings, or those of other chat formats that a
tokenizer could take for turn marks.  One backslash behind their first
character disarms them; reading back removes exactly one.  All steps are
expressions on arrays of structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"
# Control strings behind their first character: ours and those of the formats [INST], <<SYS>> and <s>.
CONTROL = r"(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"([<\[])(\\*)" + CONTROL), F.lit(r"$1\\$2$3"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"([<\[])\\(\\*)" + CONTROL), F.lit("$1$2$3"))


def _blocks(turns: Column) -> Column:
    """Turns in order as (role, texts), adjacent turns of one role in one block."""

    def add(blocks: Column, turn: Column) -> Column:
        last = F.element_at(blocks, -1)
        same = (F.size(blocks) > 0) & (F.try_element_at(blocks, F.lit(-1))["role"] == turn["role"])
        text = F.array(turn["text"])
        merged = F.concat(
            F.slice(blocks, F.lit(1), F.size(blocks) - 1),
            F.array(F.struct(turn["role"].alias("role"), F.concat(last["texts"], text).alias("texts"))),
        )
        return F.when(same, merged).otherwise(F.concat(blocks, F.array(F.struct(turn["role"].alias("role"), text.alias("texts")))))

    return F.aggregate(turns, F.expr("cast(array() as array<struct<role:string,texts:array<string>>>)"), add)


def _segments(blocks: Column, trained_role: str) -> Column:
    """The pieces of the output in order, each with whether the loss covers it."""

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block(b: Column) -> Column:
        head = piece(F.concat(F.lit(START), escaped(b["role"]), F.lit(MESSAGE)), F.lit(False))
        texts = F.transform(b["texts"], lambda t, i: F.array(
            piece(F.when(i > 0, NEXT).otherwise(""), F.lit(False)), piece(escaped(t), b["role"] == trained_role)
        ))
        return F.concat(F.array(head), F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))

    return F.flatten(F.transform(blocks, block))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) per conversation of ``turns(conv_id, turn, role, text)``.

    ``loss_spans`` lists (start, end) in characters, end exclusive: one span per
    text of ``trained_role``.  A NULL role or text is an empty string; repeated
    rows are turns of their own, rows with one turn number are ordered by role
    and text; rows without ``conv_id`` form one conversation.  Other columns are
    ignored.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    ordered = turns.select("conv_id", F.struct("turn", *filled).alias("said")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("said")).alias("turns")
    )
    cut = ordered.select("conv_id", _segments(_blocks(F.col("turns")), trained_role).alias("segments"))
    spans = F.aggregate(
        "segments",
        F.expr("cast(struct(0, array()) as struct<at:int,spans:array<struct<start:int,end:int>>>)"),
        lambda seen, s: F.struct(
            (seen["at"] + F.length(s["text"])).alias("at"),
            F.when(s["loss"], F.concat(seen["spans"], F.array(F.struct(
                seen["at"].alias("start"), (seen["at"] + F.length(s["text"])).alias("end")
            )))).otherwise(seen["spans"]).alias("spans"),
        ),
        lambda seen: seen["spans"],
    )
    return cut.select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), spans.alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        sides = F.split(block, r"<\|message\|>")
        role = unescaped(F.substring(sides[0], F.lit(len(START) + 1), F.length(sides[0])))
        return F.transform(F.split(sides[1], r"<\|next\|>"), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    cut = lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))
    return F.array_join(F.transform(spans, cut), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from the formatted text: turns, text under the loss mask, length."""
    out = format_conversations(turns)
    read = out.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), F.length("formatted").alias("formatted"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted").cast("long").alias("formatted_chars"),
    )
