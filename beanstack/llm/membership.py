"""Tell rows apart by id without shuffling them: a bitmap of hashed ids, small enough to broadcast.

The bitmap has a fixed number of bits, so its size is known however many ids it holds.  It never
misses an id, but takes some others for members, more of them the fuller it is.  Rows that it
rules out need no join; only the rest has to be joined with the ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**26 bits are at most 2**20 words of 64 bits, 8 MB; a tenth is set by seven million ids.
BITS = 26


def _word_and_bit(ids: Column) -> tuple[Column, Column]:
    place = F.xxhash64(ids).bitwiseAND(F.lit((1 << BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    return F.shiftright(place, 6), bit


def possible_members(rows: DataFrame, column: str, ids: DataFrame, name: str) -> DataFrame:
    """Add ``name`` to ``rows``: false where ``column`` surely is none of the single column ``ids``.

    Both columns must have the same type.  A null is no member.
    """
    word, bit = _word_and_bit(F.col(ids.columns[0]))
    bitmap = ids.select(word.alias("__word"), bit.alias("__bit")).groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    word, bit = _word_and_bit(F.col(column))
    hit = F.col(column).isNotNull() & (F.coalesce("__bits", F.lit(0)).bitwiseAND(bit) != 0)
    return rows.withColumn("__word", word).join(F.broadcast(bitmap), "__word", "left").select(
        *[F.col(f"`{c}`") for c in rows.columns], hit.alias(name))
