"""Conversations as training text that can be read back exactly.

A conversation is a sequence of turns, each written as
``<|turn|>`` role ``<|text|>`` text ``<|end|>``.  Text that looks like one of these marks would be
read as one, so every turn is parsed right after it is written.  Where the parser does not return
the source, its marks are escaped with a backslash, which the parser takes off again.

Only DataFrame functions are used, so all of it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_MARK = r"<\|(?:turn|text|end)\|>"
#: The role whose texts a model learns to write.
LEARNED = "assistant"


def escaped(text: Column) -> Column:
    r"""``text`` with one more backslash in each mark: ``<|end|>`` turns into ``<\|end|>``."""
    return F.regexp_replace(text, r"<(\\*)\|(turn|text|end)\|>", r"<\\$1|$2|>")


def unescaped(text: Column) -> Column:
    """``text`` with one backslash less in each escaped mark."""
    return F.regexp_replace(text, r"<\\(\\*)\|(turn|text|end)\|>", r"<$1|$2|>")


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))


def parsed_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``.

    A turn whose marks are not in order is read as null.
    """
    def turn(part: Column) -> Column:
        fields = F.split(part, _MARK)
        ordered = part.startswith(F.lit(TURN)) & (F.size(fields) == 3)
        return F.when(ordered, F.struct(unescaped(fields[1]).alias("role"), unescaped(fields[2]).alias("text")))

    return F.transform(F.filter(F.split(conversation, r"<\|end\|>"), lambda p: p != ""), turn)


def formatted(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    ``text`` is the formatted conversation.  ``pieces`` cuts the same text where the loss mask
    changes: an array of ``text`` and ``learned``, which is true for what the assistant says.

    Turns follow each other by number, then those without a number; equal numbers by role, then
    text.  Repeated rows are repeated turns.  A null role or text counts as empty, and turns
    without a ``conv_id`` form one conversation.  Other columns are ignored.  Turns are written and
    parsed one by one; only then does a conversation come together, as a row that holds its text.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    same = parsed_turns(rendered(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    # An escaped text holds no mark, and the parser undoes exactly one escape: once is enough.
    safe = F.when(F.coalesce(same, F.lit(False)), F.struct("role", "text")).otherwise(
        F.struct(escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text")))
    written = turns.select("conv_id", F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text", safe.alias("safe")).alias("t"))
    grouped = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    texts = F.transform("turns", lambda t: rendered(t["safe"]["role"], t["safe"]["text"]))
    piece = lambda part, learned: F.struct(part.alias("text"), learned.alias("learned"))
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(TURN), t["safe"]["role"], F.lit(TEXT)), F.lit(False)),
        piece(t["safe"]["text"], t["role"] == LEARNED), piece(F.lit(END), F.lit(False)))))
    return grouped.select("conv_id", F.array_join(texts, "").alias("text"), pieces.alias("pieces"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Digests of what a reader recovers from formatted conversations.

    ``turns_sha256`` covers role and text of all parsed turns, each followed by a line break, and
    ``loss_sha256`` the learned pieces.
    """
    found = conversations.select("conv_id", parsed_turns(F.col("text")).alias("turns"), F.array_join(F.transform(
        F.filter("pieces", lambda p: p["learned"]), lambda p: unescaped(p["text"])), "").alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
