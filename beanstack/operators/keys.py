"""Dense surrogate keys without a single-task window over unbounded data.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead, inputs of every size are range-partitioned and sorted by the key order
(``orderBy``), each partition is tagged with its id and the position of each row
inside it, and the tagged rows are checkpointed so both passes below see the
same partitions.  One small aggregate gives the row count per partition -- a
list as long as the number of partitions, not the number of rows -- whose
running sums are the partition offsets.  Key = offset + position + start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from beanstack.session import shared_dir
from beanstack.sources.scratch import saved

_PART = "__part"
_POS = "__pos"
_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def number_rows(df: DataFrame, order_by: list[Column | str], name: str, start: int = 1,
                persist_input: bool = True, counts: list[int] | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ``order_by`` order (a long column).

    Rows that tie on every ordering column receive consecutive numbers in an
    unspecified order.  The result is stable under re-evaluation, because it is
    checkpointed.  Sorting samples its input first; ``persist_input`` writes an
    input that is expensive to recompute (shuffles) to a scratch table, which has few
    parts when it is small.  The row count is appended to ``counts`` when given.
    """
    columns = df.columns
    shared_dir(df.sparkSession)
    source = saved(df, "unnumbered") if persist_input else df
    tagged = (
        source.orderBy(*order_by)
        .select("*", F.spark_partition_id().alias(_PART),
                F.monotonically_increasing_id().alias(_POS))
        .checkpoint(eager=True)
    )
    per_part = sorted(
        (r[_PART], r["count"]) for r in tagged.groupBy(_PART).count().collect())
    offsets: dict[int, int] = {}
    running = 0
    for part, count in per_part:
        offsets[part] = running
        running += count
    if counts is not None:
        counts.append(running)
    top = max(offsets, default=0)
    offset_array = F.array(*[F.lit(offsets.get(p, 0)).cast("long") for p in range(top + 1)])
    position = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), _POS_BITS)
    key = F.element_at(offset_array, F.col(_PART) + 1) + position + F.lit(start)
    return tagged.select(key.cast("long").alias(name), *columns)
