"""What each text filter removes, in every order in which the filters can run.

One pass notes for each document which filters it fails, as a bit mask.  Masks are counted, and
all orders are worked out on those few counts by a recursive query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beanstack.sources.scratch import saved

#: The filters by letter; bit k of a mask belongs to the k-th.
FILTERS = "ABCDE"

#: Extends every prefix of an order by each filter that it does not hold yet.  ``outcomes`` says
#: what a filter does to the documents that a set of earlier ones has left, so that the join with
#: it finds the unused filters and their figures at once.
ORDERS = """
WITH RECURSIVE prefixes AS (
  SELECT part, '' AS filter_order, 0 AS applied, cast(array() AS {levels}) AS levels
  FROM {outcomes} GROUP BY part
  UNION ALL
  SELECT p.part, concat(p.filter_order, o.letter), p.applied | o.bit,
         concat(p.levels, array(named_struct('step', length(p.filter_order) + 1, 'letter', o.letter, 'found', o.found)))
  FROM prefixes p JOIN {outcomes} o ON p.part = o.part AND p.applied = o.applied
)
SELECT part, filter_order, levels FROM prefixes WHERE length(filter_order) = {filters} LIMIT ALL
"""
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_LEVELS = f"array<struct<step:int,letter:string,found:struct<{','.join(f'{c}:bigint' for c in _COUNTS)}>>>"


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails: short, repetitive, loud, or with symbols."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    few = _once(words, lambda w: F.when(F.size(w) < 200, 1).otherwise(0)
                + F.when(2 * F.size(F.array_distinct(w)) < F.size(w), 2).otherwise(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return (few + F.when(100 * capitals.cast("long") > 3 * F.length(text), 4).otherwise(0)
            + F.when(F.regexp_like(text, F.lit(r"[#$%&*|]")), 8).otherwise(0)).cast("int")


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per language and failure mask: ``n``, and how many are labelled good or toxic.

    Texts are compared by their SHA-256, which is all that is shuffled of them.  Copies of a text
    are reduced to their smallest id before the shuffle, and that id finds its own document
    again, so thousands of copies never meet in one task.
    """
    text = F.coalesce("text", F.lit(""))
    marked = saved(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failures(text).alias("mask"),
                               F.unhex(F.sha2(text, 256)).alias("digest")), "marked")
    firsts = marked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    judged = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 16).otherwise(0)
    return marked.join(firsts, ["doc_id", "digest"], "left").join(judged, "doc_id", "left").groupBy(
        "part", (F.col("mask") + copy).alias("mask")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("bad").alias("bad"))


def filter_orders(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Figures of every step of all 120 orders of the five filters, per language.

    Returns ``part, filter_order, step``, the counts ``kept`` (after the step), ``removed`` (by
    it), ``redundant`` (failing its filter, but removed earlier), ``unique_fails`` (failing no
    other filter), ``good_lost`` and ``toxic_lost`` (removed and so labelled), and ``shapley``:
    what its filter removes, summed over all orders.

    A null text counts as empty, a null language is the part ``''``.  An empty text fails A
    alone, and E when it is not the first.  E fails on copies of a text with a smaller id; rows
    that share an id are no copies of each other, and a row without an id is none of any.
    Without documents there is no part and no row.  Labels of other documents are ignored.
    """
    cells = saved(mask_counts(docs, labels), "cells")
    sets = [(applied, letter, 1 << k) for applied in range(1 << len(FILTERS)) for k, letter in enumerate(FILTERS)
            if not applied >> k & 1]
    choices = F.array(*[F.struct(F.lit(a).alias("applied"), F.lit(x).alias("letter"), F.lit(b).alias("bit")) for a, x, b in sets])
    fails, gone = F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("mask").bitwiseAND(F.col("applied")) != 0
    total = lambda count, when: F.coalesce(F.sum(F.when(when, F.col(count))), F.lit(0))
    outcomes = cells.select("*", F.inline(choices)).groupBy("part", "applied", "letter", "bit").agg(F.struct(
        total("n", ~gone & ~fails).alias("kept"), total("n", ~gone & fails).alias("removed"),
        total("n", gone & fails).alias("redundant"), total("n", F.col("mask") == F.col("bit")).alias("unique_fails"),
        total("good", ~gone & fails).alias("good_lost"), total("bad", ~gone & fails).alias("toxic_lost")).alias("found"))
    orders = docs.sparkSession.sql(ORDERS.replace("{levels}", _LEVELS).replace("{filters}", str(len(FILTERS))),
                                   outcomes=saved(outcomes, "outcomes"))
    steps = orders.select("part", "filter_order", F.inline("levels"))
    shares = steps.groupBy("part", "letter").agg(F.sum("found.removed").alias("shapley"))
    return steps.join(shares, ["part", "letter"]).select("part", "filter_order", "step", "found.*", "shapley")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of the five filters over the ``documents`` and their ``labels``."""
    return filter_orders(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/labels.parquet"))
