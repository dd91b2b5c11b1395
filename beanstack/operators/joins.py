"""Join helpers that pick a strategy from a measured size.

A broadcast join ships the small side to every task and never shuffles the large
side -- the right plan for a fact-to-dimension lookup when the dimension is
small.  The decision is taken on a measured row count with a hard bound, never
on an estimate; beyond the bound the join is left to a shuffle join, where
adaptive execution splits skewed (hot) key partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Most bytes that a broadcast lookup ships to every task.
BROADCAST_BYTES = 256 << 20
# Looked-up texts have at most 50 characters (the dimensions leave out longer ones), each of at
# most 4 bytes.  A list counts as 16 of them.
TEXT_BYTES = 200
LIST_BYTES = 16 * TEXT_BYTES


def broadcast_rows(df: DataFrame) -> int:
    """Most rows of ``df`` that surely fit into ``BROADCAST_BYTES``."""
    widths = {"string": TEXT_BYTES, "array": LIST_BYTES}
    return BROADCAST_BYTES // sum(widths.get(f.dataType.typeName(), 16) for f in df.schema)


def maybe_broadcast(df: DataFrame, limit: int | None = None,
                    known_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its rows, at their widest, fit into ``BROADCAST_BYTES``.

    ``known_rows`` is an exact count measured earlier; without it the rows are counted.
    ``limit`` sets the most rows directly.
    """
    rows = df.count() if known_rows is None else known_rows
    return F.broadcast(df) if rows <= (broadcast_rows(df) if limit is None else limit) else df


def lookup_key(lines: DataFrame, dim: DataFrame, line_col: str, dim_col: str,
               key: str, limit: int | None = None,
               known_rows: int | None = None) -> DataFrame:
    """Left many-to-one lookup: add ``key`` from ``dim`` where the values are equal.

    Unmatched lines stay, with a null key; null values never match.  ``dim``
    must hold each ``dim_col`` value at most once.
    """
    right = dim.select(F.col(dim_col).alias("__lookup"), F.col(key))
    right = maybe_broadcast(right, limit, known_rows)
    joined = lines.join(right, lines[line_col] == right["__lookup"], "left")
    return joined.drop("__lookup")


def as_of(days: DataFrame, states: DataFrame, key: str, day: str, since: str,
          columns: list[str], name: str = "state") -> DataFrame:
    """Add to each distinct ``(key, day)`` the state that held on that day.

    ``states`` has one row per ``key`` and ``since``, the first day on which its ``columns`` held.
    Days and states are merged into one sorted sequence per key and the last state is carried
    forward, so no day is ever compared with all states of its key.  A key brings at most two
    rows per calendar day to a task.  ``name`` is a struct of ``columns``; it is null on days
    before the first state, and for a null key.
    """
    state = F.struct(*columns)
    events = states.select(key, F.col(since).alias(day), state.alias(name), F.lit(0).alias("asked")) \
        .unionByName(days.select(key, day, F.lit(1).alias("asked")).distinct(), allowMissingColumns=True)
    past = Window.partitionBy(key).orderBy(day, "asked").rowsBetween(Window.unboundedPreceding, 0)
    carried = events.withColumn(name, F.last(name, ignorenulls=True).over(past))
    return carried.where("asked = 1").select(
        key, day, F.when(F.col(key).isNotNull(), F.col(name)).alias(name))
