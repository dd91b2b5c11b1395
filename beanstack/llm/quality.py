"""Quality rules with thresholds that adapt to each language and source.

Only DataFrame functions are used, so every measure is computed inside the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beanstack.sources.scratch import saved

#: Fences of the adaptive rules: measure, its quantile range, how many ranges beyond it a value
#: may lie, and the least threshold, below which no document is rejected however uniform its group.
#: Bad documents have high values, so ranges end at the median: they do not widen a fence until
#: they are about half of their group.
FENCES = {
    "symbol_share": (0.1, 0.5, 4.0, 0.02),
    "dup_line_share": (0.1, 0.5, 4.0, 0.3),
    "repeat_share": (0.1, 0.5, 4.0, 0.1),
    "word_length": (0.05, 0.5, 14.0, 12.0),
}
#: A group with fewer documents takes its language's thresholds, and a small language everyone's.
LEAST_GROUP = 200


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, although ``use`` reads it for many elements."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found at least twice in the text.

    The windows are sorted by hash and place, so equal ones become neighbours; the places of
    those that have an equal neighbour are sorted again, and each covers five words or as many
    as the next one leaves.  That takes n log n steps for a text of n words.
    """
    def covered(places: Column) -> Column:
        return F.aggregate(
            places, F.struct(F.lit(-5).alias("last"), F.lit(0).alias("n")),
            lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(F.lit(5), p - s["last"])).alias("n")),
            lambda s: s["n"])

    def equal_places(ordered: Column) -> Column:
        # Each element is compared with the one before; both places count when they are equal.
        pairs = F.zip_with(ordered, F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0))), lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["p"], b["p"])).otherwise(F.array().cast("array<int>")))
        return F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    def from_windows(windows: Column) -> Column:
        keyed = F.transform(windows, lambda h, p: F.struct(h.alias("h"), p.alias("p")))
        found = _let(F.sort_array(keyed), lambda ordered: covered(equal_places(ordered)))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(found)

    def from_hashes(h: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(h) - 4), lambda i: F.xxhash64(
            *[F.element_at(h, (i + k).cast("int")) for k in range(5)]))
        return _let(windows, from_windows)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) >= 5, _let(hashes, from_hashes)).otherwise(F.lit(0)).cast("long")


def measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Counts that the quality rules use, one row per document."""
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(lang_column).alias("lang"),
                       F.col(source_column).alias("source"), F.coalesce(text_column, F.lit("")).alias("text"))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    docs = docs.withColumn("found", _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"))))
    lines = F.filter(F.split("text", "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    repeats = _let(lines, lambda own: (F.size(own) - F.size(F.array_distinct(own))).cast("long"))
    return docs.select(
        "doc_id", "lang", "source", "found.n_words",
        (F.length("text") - F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeats.alias("n_dup_lines"), "found.n_repeat_words",
        F.size(F.split("text", "\n")).alias("n_lines"))


def _fences(keys: list[str], sketches: DataFrame) -> DataFrame:
    """Upper limits per group, read from merged quantile sketches."""
    merged = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *[
        F.kll_merge_agg_double(name).alias(name) for name in FENCES])
    limits = []
    for name, (low, high, times, least) in FENCES.items():
        a, b = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (low, high))
        limits.append(F.greatest(b + times * (b - a), F.lit(least)).alias(name))
    return merged.where(F.col("n") >= (LEAST_GROUP if keys else 0)).select(*keys, F.struct(*limits).alias("limits"))


def judged(docs: DataFrame, **columns: str) -> DataFrame:
    """Judge documents by fixed base rules and by how far they lie outside their own group.

    Returns one row per document with its counts, ``base_failed`` (under ten words, or over a
    fifth of the words in repeated five-word windows) and ``kept``.  The adaptive rules compare
    the shares of symbols, of repeated lines and of repeated words, and the mean word length,
    with fences of the document's language and source.  The fences come from quantile sketches
    that are built once per group and merged for small groups, so a source of tables is judged
    as tables, and clean documents pass wherever they come from.

    A null text has no words and fails the base rules.  Null languages and sources are groups
    of their own.  Repeated rows are judged alike, and an empty table gives no rows.
    """
    table = saved(measures(docs, **columns), "measures")
    count = F.greatest("n_words", F.lit(1))
    shares = {
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.col("n_lines"),
        "repeat_share": F.col("n_repeat_words") / count,
        "word_length": F.col("word_chars") / count,
    }
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    table = table.withColumns(shares).withColumn("base_failed", base)
    sketches = saved(table.where("n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in FENCES]), "quantiles")
    groups = sketches.select("lang", "source")
    for level, keys in enumerate((["lang", "source"], ["lang"])):
        own = _fences(keys, sketches).withColumnRenamed("limits", f"limits_{level}").alias("f")
        same = [F.col(f"g.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
        groups = groups.alias("g").join(own, reduce(and_, same), "left").select("g.*", f"limits_{level}")
    overall = _fences([], sketches).select("limits.*").first()
    common = F.struct(*[F.lit(overall[name] if overall else None).cast("double").alias(name) for name in FENCES])
    groups = saved(groups.select(F.col("lang").alias("l"), F.col("source").alias("s"),
                                 F.coalesce("limits_0", "limits_1", common).alias("limits")), "fences")
    table = table.join(groups, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    outside = F.lit(False)
    for name in FENCES:
        outside = outside | (F.col(name) > F.col(f"limits.{name}"))
    return table.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judged(spark.read.parquet(f"{data_dir}/documents.parquet"))
