"""Mixing sources to target weights by Pareto order sampling, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanstack.sources.scratch import saved

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
#: Rank ranges per source; only the range that crosses the target is ranked document by document.
RANGES = 4096
#: Passes that fill the gap which a long document at the border would leave.
PASSES = 3
#: Preferences are rounded to this many steps per doubling, within a thousandth to a thousand.
STEPS = 4


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and 0x09-0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """Target words per source from ``sizes(source, source_size)``, one row per source.

    The sources in code-point order, null last, take the weights in turn and share all words by
    them.  A target stops at ``most`` times its source; the excess goes to the others by weight
    until none is above.  That ends at one common level: every target is the smaller of its
    limit and its weight times the level, so the level is found from running sums.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    table = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", most * F.col("source_size").cast("double"))
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing)))
    table = table.withColumn("level", level)
    first_open = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
        F.col("limit") / F.col("weight"), "level"))).over(everything)
    table = table.withColumn("level", first_open["level"])
    return table.select("source", "source_size", F.coalesce(
        F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target"))


def _border(free: DataFrame, last: bool) -> DataFrame:
    """The last place in rank order, per source, up to which the gap has room.

    ``free`` holds ``source_no, gap, rank, key, size`` of the documents that may be taken.  A
    histogram over rank ranges finds the one range per source in which the gap ends, and only
    its documents are ranked one by one.  In the last pass the document that crosses the end
    counts too if that comes nearer to it.
    """
    free = free.withColumn("range", F.floor(F.col("rank") * RANGES).cast("int"))
    upto = Window.partitionBy("source_no").orderBy("range")
    ranges = free.groupBy("source_no", "range").agg(F.sum("size").alias("words"), F.max("gap").alias("gap"))
    ranges = ranges.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    ranges = saved(ranges.groupBy("source_no").agg(
        F.min(F.when(F.expr("before + words > gap"), F.struct("range", "before"))).alias("crossed")), "ranges")
    along = Window.partitionBy("source_no").orderBy("rank", "key")
    inside = free.join(ranges.select("source_no", "crossed.*"), ["source_no", "range"])
    upto = F.sum("size").over(along) + F.col("before")
    counted = upto - F.col("size") / 2 if last else upto
    inside = inside.withColumn("fits", counted <= F.col("gap")).where("fits")
    reached = inside.groupBy("source_no").agg(F.max(F.struct("rank", "key")).alias("reached"))
    start = F.struct((F.col("crossed.range") / RANGES).alias("rank"), F.lit(-(1 << 63)).alias("key"))
    end = F.struct(F.lit(2.0).alias("rank"), F.lit(0).cast("long").alias("key"))
    return ranges.join(reached, "source_no", "left").select("source_no", F.when(
        F.col("crossed").isNull(), end).otherwise(F.coalesce("reached", start)).alias("border"))


def preference_level(preference: Column) -> Column:
    """A preference as a whole number of steps; null and NaN count as 1."""
    known = F.nanvl(F.coalesce(preference.cast("double"), F.lit(1.0)), F.lit(1.0))
    return F.round(STEPS * F.log2(F.greatest(F.lit(2.0 ** -10), F.least(F.lit(2.0 ** 10), known)))).cast("int")


def _copy_rates(levels: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Expected copies per unit of preference, for each source.

    ``levels`` holds the words of each source and preference level, at most 81 rows per source.
    The most preferred levels reach the limit of copies first; the rate is the one at which the
    limited levels and the others together give the source's target.
    """
    liking = F.pow(F.lit(2.0), F.col("level") / STEPS)
    down = Window.partitionBy("source_no").orderBy(F.desc("level"))
    limited = F.coalesce(F.sum("words").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    others = F.sum(F.col("words") * liking).over(down.rowsBetween(0, Window.unboundedFollowing))
    table = levels.join(targets, "source_no").where("words > 0").withColumn("liking", liking) \
        .withColumn("rate", (F.col("target") - limited) / others)
    return table.groupBy("source_no").agg(F.max(F.when(F.expr(f"rate * liking <= {most}"), F.struct(
        "liking", "rate")))["rate"].alias("rate"))


def _measured(docs: DataFrame, text_column: str, source_column: str, id_column: str,
              preference_column: str | None, seed: int) -> DataFrame:
    """The whole ``row`` of each document beside what the mix needs to know about it."""
    measured = docs.select(
        F.struct("*").alias("row"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("key"))
    preference = F.col(f"row.{preference_column}") if preference_column else F.log2(F.col("size") + 2)
    return measured.withColumn("level", preference_level(preference))


def mixed(docs: DataFrame, text_column: str = "text", source_column: str = "source",
          id_column: str = "doc_id", preference_column: str | None = None, seed: int = 7) -> DataFrame:
    """How often the mix takes each document so that every source comes near its target words.

    Returns one row per input row: ``row`` (the input row), ``size`` (its words),
    ``source_size``, ``target`` (words of its source in the mix), ``copies`` and ``taken``
    (``copies * size``).

    A document's expected copies grow with its preference, up to three, at a rate that gives its
    source the target.  ``preference_column`` names a positive number per document; without it
    longer documents are preferred, by the logarithm of their words, because short ones teach
    little about context.  The whole copies are certain.  The rest is an
    inclusion probability: documents are ranked by random odds over inclusion odds (Pareto
    order sampling), and the first ones that fill the remaining words get one copy more.  Two
    more passes fill the gap that a long document at the border leaves.  The random numbers are
    hashes, so reruns agree whatever the order of the rows.

    A null text has no words, and a document without words is taken as often as its whole copies.  A null source is a source of its own.  Equal rows share one rank and are
    taken alike.  An empty table gives no rows.  Only sums per source and rank range are
    gathered, never a source's documents.
    """
    everything = _measured(docs, text_column, source_column, id_column, preference_column, seed)
    table = saved(everything.drop("row"), "sizes")
    levels = saved(table.groupBy("source", "level").agg(
        F.sum("size").alias("words"), F.xxhash64("source").alias("source_no")), "levels")
    sums = levels.groupBy("source", "source_no").agg(F.sum("words").alias("source_size"))
    targets = saved(source_targets(sums).withColumn("source_no", F.xxhash64("source")), "targets")
    rates = _copy_rates(levels.drop("source"), targets.select("source_no", "target"))
    sources = saved(targets.join(rates, "source_no", "left"), "sources")

    # A source whose every document reaches the limit may miss a rate by rounding alone.
    full = F.when(F.col("source_size") > 0, F.lit(float(MOST_COPIES))).otherwise(1.0)
    expected = F.round(F.least(F.lit(float(MOST_COPIES)), F.coalesce(
        F.col("rate") * F.pow(F.lit(2.0), F.col("level") / STEPS), full)), 9)
    whole = F.floor(expected)
    chance = F.least(F.greatest(expected - whole, F.lit(1e-9)), F.lit(1 - 1e-9))
    luck = (F.pmod(F.xxhash64("key"), F.lit(1 << 50)) + 0.5) / float(1 << 50)
    odds = luck / (1 - luck) * (1 - chance) / chance
    free = (F.col("size") > 0) & (whole < MOST_COPIES)
    extra = F.lit(False)

    def joined(rows: DataFrame) -> DataFrame:
        renamed = sources.withColumnRenamed("source", "name")
        return rows.join(renamed, F.col("name").eqNullSafe(F.col("source"))).withColumn("rank", odds / (1 + odds))

    for turn in range(PASSES):
        done = joined(table).groupBy("source_no").agg(F.sum((whole + extra.cast("int")) * F.col("size")).alias("done"))
        gap = F.greatest(F.col("target") - F.col("done"), F.lit(0.0))
        sources = saved(sources.join(done, "source_no").withColumn(f"gap_{turn}", gap).drop("done"), "sources")
        last = turn == PASSES - 1
        may = free & ~extra & (F.col("size") <= F.col(f"gap_{turn}") * (2 if last else 1))
        borders = _border(joined(table).where(may).select(
            "source_no", F.col(f"gap_{turn}").alias("gap"), "rank", "key", "size"), last)
        sources = saved(sources.join(borders.withColumnRenamed("border", f"border_{turn}"), "source_no", "left"), "sources")
        extra = extra | (may & F.coalesce(F.struct("rank", "key") <= F.col(f"border_{turn}"), F.lit(False)))
    copies = (whole + extra.cast("int")).cast("int")
    return joined(everything).select("row", "size", "source_size", "target", copies.alias("copies"),
                                     (copies * F.col("size")).cast("long").alias("taken"))


def mixture(docs: DataFrame, **columns: str) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    rows = mixed(docs, **columns).where("copies > 0")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return mixed(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "row.doc_id", "size", "source_size", "target", "taken")
