"""How far the sources of a language differ in the words they use.

Every source is a column of word frequencies over the vocabulary of its language.  Most words
are rare, and rare words have the same few counts, so the vocabulary is put in an order in which
equal counts lie together.  Each column is then a short list of runs, and two columns are compared
run by run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanstack.sources.scratch import saved

#: Documents that must hold a term.
LEAST_DOCS = 3
TOP_TERMS = 200
#: Frequencies are whole parts of this number.
SCALE = 1_000_000_000
#: Terms times sources of one block; a block is compared in one task.
BLOCK_ENTRIES = 500_000
#: A task passes its counts on when it holds this many of them, and reads texts in such slices.
HELD_TERMS = 200_000
SLICE_BYTES = 1 << 22

#: Letters, small ones for A-Z, and every byte of other characters; the rest separates terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, a few megabytes at a time."""
    data, start = (text or "").encode().translate(_LETTERS), 0
    while start < len(data):
        end = data.find(b" ", start + SLICE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term, added up over the documents of a task."""
    counts, held = {}, 0

    def drained():
        for (lang, source), (occurrences, documents) in counts.items():
            n = len(occurrences)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                pa.array([t.decode() for t in occurrences], pa.string()), pa.array(occurrences.values(), pa.int64()),
                pa.array([documents[t] for t in occurrences], pa.int64())], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            occurrences, documents = counts.setdefault((lang, source), (Counter(), Counter()))
            before, own = len(occurrences), set()
            for terms in _terms(text.as_py()):
                occurrences.update(terms)
                own.update(terms)
            documents.update(own)
            held += len(occurrences) - before
            if held > HELD_TERMS:
                yield from drained()
                counts, held = {}, 0
    yield from drained()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n``: occurrences of each term that enough documents of its language hold.

    ``lang_n`` adds the occurrences over all sources, and ``head`` marks one row per term and
    language.  All three are found in one shuffle, by language and term.
    """
    found = docs.select("lang", "source", "text").mapInArrow(
        _count_terms, "lang string, source string, term string, n long, docs long")
    term = Window.partitionBy("lang", "term")
    return found.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")).select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("lang_docs"),
        (F.row_number().over(term.orderBy("source")) == 1).alias("head")).where(
        F.col("lang_docs") >= LEAST_DOCS).drop("lang_docs")


def _frequency(count: str, total: str) -> Column:
    """One more than the whole parts that ``count`` occurrences, and one more, are of ``total``."""
    return F.expr(f"1 + cast({SCALE} as decimal(10)) * cast({count} + 1 as decimal(20)) div cast({total} as decimal(21))")


def _runs(starts: np.ndarray, ends: np.ndarray, values: np.ndarray, rest: int, length: int
          ) -> tuple[np.ndarray, np.ndarray]:
    """Start and value of every run of a column that is ``rest`` outside the given stretches."""
    places = np.append(0, np.column_stack([starts, ends]).ravel())
    found = np.append(rest, np.column_stack([values, np.full(len(values), rest)]).ravel())
    # Of several runs that start at one place, only the last has a length.
    filled = np.append(places[1:] > places[:-1], places[-1] < length)
    places, found = places[filled], found[filled]
    new = np.append(True, found[1:] != found[:-1])
    return places[new], found[new]


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of every pair of sources over the terms of one block."""
    numbers, rest = (sources[c].to_numpy() for c in ("number", "rest"))
    lists = terms["numbers"].combine_chunks()
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py() if len(lists) else np.zeros(1, np.int64)
    who = lists.flatten().to_numpy()
    values = terms["frequencies"].combine_chunks().flatten().to_numpy().astype(np.int64)
    # Sorted by their frequencies in all sources, terms with equal ones become neighbours.
    text = np.column_stack([who, values]).astype(">u4").tobytes()
    keys = [text[8 * a:8 * b] for a, b in zip(offsets[:-1], offsets[1:])]
    order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
    width = terms["width"].to_numpy()
    end = np.zeros(len(keys), np.int64)
    end[order] = np.cumsum(width[order])
    length = int(width.sum())
    row = np.repeat(np.arange(len(keys)), np.diff(offsets))
    sorted_entries = np.lexsort([end[row], who])
    who, values, row = who[sorted_entries], values[sorted_entries], row[sorted_entries]
    columns = []
    for number, p in zip(numbers, rest) if length else []:
        own = slice(*np.searchsorted(who, [number, number + 1]))
        columns.append(_runs(end[row[own]] - width[row[own]], end[row[own]], values[own], p, length))
    found = []
    for i, (a, p_runs) in enumerate(columns):
        for j, (b, q_runs) in enumerate(columns[:i]):
            cuts = np.union1d(a, b)
            p = p_runs[np.searchsorted(a, cuts, "right") - 1]
            q = q_runs[np.searchsorted(b, cuts, "right") - 1]
            run, square = np.diff(np.append(cuts, length)), (p - q) ** 2
            found += [(numbers[i], numbers[j], int((square // q * run).sum())),
                      (numbers[j], numbers[i], int((square // p * run).sum()))]
    if not length:
        found = [(a, b, 0) for a in numbers for b in numbers if a != b]
    one, other, value = zip(*found) if found else [()] * 3
    lang = pa.array([sources["lang"][0].as_py()] * len(found), pa.string())
    return pa.table([lang, pa.array(one, pa.int32()), pa.array(other, pa.int32()), pa.array(value, pa.int64())],
                    ["lang", "number", "other", "value"])


def _pair_values(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, number, other, value`` for every ordered pair of sources of a language."""
    columns = terms.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("number", "p"))).alias("cells"))
    # Terms with the same frequencies everywhere are one row with a width.
    alike = saved(columns.groupBy("lang", "cells").agg(F.count("*").alias("width")), "alike")
    blocks = alike.groupBy("lang").agg(
        F.ceil(F.sum(F.size("cells")) / BLOCK_ENTRIES).cast("int").alias("blocks"))
    rows = alike.join(blocks, "lang").select(
        "lang", F.pmod(F.xxhash64("cells"), "blocks").cast("int").alias("block"), "width",
        F.col("cells.number").alias("numbers"), F.col("cells.p").alias("frequencies"))
    # A language without terms has one empty block.
    sources = groups.join(blocks, "lang", "left").select(
        "lang", "number", "rest", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("block"))
    return rows.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInArrow(
        _compare, "lang string, number int, other int, value long").groupBy("lang", "number", "other").agg(
        F.sum("value").alias("value"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """How far each source of ``docs(lang, source, text)`` lies from the others of its language.

    A term is a run of letters or of characters beyond ASCII, with A-Z as small letters; only
    those that three documents of the language hold count.  With ``p`` and ``q`` the frequencies
    of a term in two sources, in parts of a milliard and smoothed by one occurrence, a difference
    is ``(p - q)^2 / q``, rounded down.  Returns ``lang, source, part, item, value, rank``:

    - part ``pair``: ``item`` is another source and ``value`` the sum of differences over all terms,
    - part ``term``: ``item`` is one of the 200 terms that are most typical of the source compared
      with its whole language.

    Nulls count as empty: a null text has no terms, a null source is the source ``''``.  A source
    without terms is compared like any other, and in a language without terms all values are 0.
    Repeated rows count each time; ties are ranked by item.  An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = saved(term_counts(docs), "terms")
    by_lang = terms.groupBy("lang").agg(F.count_if("head").alias("v"), F.sum("n").alias("lang_sum"))
    by_source = terms.groupBy("lang", "source").agg(F.sum("n").alias("source_sum"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source"))
    total = lambda own: F.greatest(F.coalesce(own, F.lit(0)) + F.coalesce("v", F.lit(0)), F.lit(1))
    groups = docs.select("lang", "source").distinct().withColumn("number", number).join(
        by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").select(
        "lang", "source", "number", total("source_sum").alias("total"), total("lang_sum").alias("lang_total"))
    groups = saved(groups.withColumn("rest", _frequency("0", "total")), "sources")
    placed = terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "number", "term", _frequency("n", "total").alias("p"), _frequency("lang_n", "lang_total").alias("q"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = placed.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("(p - q) * (p - q) div q").alias("value"))
    typical = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    names = groups.select("lang", "number", "source")
    pairs = _pair_values(placed, groups).join(names, ["lang", "number"]).join(
        names.select("lang", F.col("number").alias("other"), F.col("source").alias("item")), ["lang", "other"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(typical)


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of all sources of the ``documents``."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
