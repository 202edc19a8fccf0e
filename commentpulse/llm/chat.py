"""Chat formatting: conversations as training text that parses back to its turns.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line end.
Each is parsed again as soon as it is written. If the parser does not find the
source turn in it, because its role or text holds a control string, every control
string in it gets a backslash after its first character (one more, if it has
some), which the parser takes out again. Text without control strings is never
changed.

Everything is built-in column expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# What may not stand in a text as it is: the markers above, and those of other
# common chat templates, which a tokenizer may map to control tokens.
_FIRST, _REST = r"([<\[])", r"(\||/?s>|/?INST\]|</?SYS>>)"
CONTROL = rf"{_FIRST}(\\*){_REST}"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"{_FIRST}\\(\\*){_REST}", "$1$2$3")


def written_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END + "\n"))


def parsed_turn(turn: Column) -> Column:
    """``(role, text)`` of what follows a turn marker; null if it isn't one role, one text and one end."""
    grammar = f"(?s)^(.*){re.escape(TEXT)}(.*){re.escape(END)}\n$"
    role, text = F.regexp_extract(turn, grammar, 1), F.regexp_extract(turn, grammar, 2)
    # Control strings count as such wherever they stand without a backslash.
    bare = rf"{_FIRST}{_REST}"
    sound = turn.rlike(grammar) & ~role.rlike(bare) & ~text.rlike(bare)
    return F.when(sound, F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))


def parsed(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``(role, text)``."""
    after_markers = F.split(formatted, re.escape(TURN), -1)
    return F.transform(F.slice(after_markers, F.lit(2), F.size(after_markers)), parsed_turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``rows (conv_id, turn, role, text)``.

    ``formatted``: the text; ``segments``: the same text in pieces, each with
    ``loss``, true for what a model learns to write (the assistant's texts).

    Turns are ordered by ``turn``, ties by role and text; repeated rows are
    repeated turns. A null role or text counts as empty. Rows with a null
    ``conv_id`` make one conversation. Other columns are ignored.
    """
    source = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    plain = F.substring(written_turn(F.col("role"), F.col("text")), len(TURN) + 1, 2**31 - 1)
    same = parsed_turn(plain).eqNullSafe(F.struct("role", "text"))
    turns = source.withColumn("same", same).select(
        "conv_id", "turn", (F.col("role") == "assistant").alias("loss"),
        F.when(F.col("same"), F.col("role")).otherwise(escaped(F.col("role"))).alias("role"),
        F.when(F.col("same"), F.col("text")).otherwise(escaped(F.col("text"))).alias("text"))

    def pieces(t):
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(F.concat(F.lit(TURN), t.role, F.lit(TEXT)), F.lit(False)), piece(t.text, t.loss),
                       piece(F.lit(END + "\n"), F.lit(False)))

    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "loss"))).alias("t"))
    return (ordered.select("conv_id", F.flatten(F.transform("t", pieces)).alias("segments"))
            .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back, and describe what was read.

    Per ``conv_id``: ``n_turns``; ``turns_sha256`` of role, line end, text, line
    end per turn; ``loss_chars`` and ``loss_sha256`` of the text under the loss
    mask, unescaped; ``formatted_chars``.
    """
    done = format_conversations(rows).select(
        "conv_id", "formatted", parsed(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescaped(s.text)), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
