"""URL verdicts from a rule list, and from trust that flows along links between hosts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beanstack.sources.scratch import saved

#: (verdict, host, path).  A rule fits its host and all subdomains, for paths that start with its own.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Share of a host's rank that follows a link in each step; the rest restarts at the seeds.
DAMPING = 0.6
STEPS = 12
STEPS_PER_TABLE = 4
#: A host is blocked when at least this share of the evidence that reaches it is distrust.
BLOCKED_SHARE = 0.5

_LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as ``(length, rule, verdict)``, or null."""
    found = [F.when(((host == own) | F.endswith(host, F.lit(f".{own}"))) & F.startswith(path, F.lit(start)), F.struct(
        F.lit(len(own + start)).alias("length"), F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, own, start in rules]
    return F.greatest(*found, F.lit(None)) if len(found) == 1 else F.greatest(*found)


def _host_links(pages: DataFrame) -> DataFrame:
    """Weighted edges between hosts: their links, and one edge each way between a host and its
    parent domain, so that hosts without outside links still get evidence."""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("to"))
    links = links.select(F.col("host").alias("a"), _lower(F.col("to")).alias("b"))
    hosts = pages.select("host").distinct().where("host <> ''")
    above = hosts.select(F.split("host", r"\.").alias("p")).where("size(p) > 2").select(F.explode(F.transform(
        F.sequence(F.lit(1), F.size("p") - 2), lambda k: F.struct(
            F.array_join(F.slice("p", k, F.size("p")), ".").alias("a"),
            F.array_join(F.slice("p", k + 1, F.size("p")), ".").alias("b")))).alias("e")).select("e.*").distinct()
    every = reduce(DataFrame.unionByName, [links, above, above.select(F.col("b").alias("a"), F.col("a").alias("b"))])
    return every.where("a <> b and a <> '' and b <> ''").groupBy("a", "b").agg(F.count("*").alias("n"))


def host_trust(pages: DataFrame) -> DataFrame:
    """``trust`` and ``distrust`` of every host that evidence from judged pages reaches.

    ``pages`` holds ``host, html, verdict``.  Trust is a personalised PageRank that starts at
    allowed pages and follows links; distrust starts at blocked pages and follows them
    backwards, so hosts that link to blocked ones become suspect.  Both are in pages: a seed
    brings one, of which each step passes on a part.  Pages without a verdict are no evidence.
    """
    edges = _host_links(pages)
    both = edges.select(F.lit("trust").alias("way"), "a", "b", "n").union(
        edges.select(F.lit("distrust"), "b", "a", "n"))
    out = both.groupBy("way", "a").agg(F.sum("n").alias("total"))
    both = saved(both.join(out, ["way", "a"]).select("way", "a", "b", (F.col("n") / F.col("total")).alias("share")), "links")
    seeds = saved(pages.where("host <> '' and verdict is not null").groupBy("host", "verdict").agg(
        F.count("*").cast("double").alias("seed")).select(
        F.when(F.col("verdict") == "allow", "trust").otherwise("distrust").alias("way"), "host", "seed"), "seeds")
    ranks = seeds.withColumnRenamed("seed", "rank")
    for step in range(1, STEPS + 1):
        flow = ranks.join(both.withColumnRenamed("a", "host"), ["way", "host"]).select(
            "way", F.col("b").alias("host"), (DAMPING * F.col("share") * F.col("rank")).alias("rank"))
        start = seeds.select("way", "host", (1 - DAMPING) * F.col("seed"))
        ranks = flow.union(start).groupBy("way", "host").agg(F.sum("rank").alias("rank"))
        if step % STEPS_PER_TABLE == 0:
            ranks = saved(ranks, "ranks")
    return ranks.groupBy("host").agg(*[
        F.coalesce(F.sum(F.when(F.col("way") == w, F.col("rank"))), F.lit(0.0)).alias(w) for w in ("trust", "distrust")])


def judged_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                html_column: str = "html", rules=RULES) -> DataFrame:
    """Verdict for every page's URL: the longest fitting rule's, else its host's.

    A host without a rule is blocked when at least half of the evidence that links bring it is
    distrust; one that no evidence reaches is allowed.  Returns ``page_id, host, path, rule, verdict`` per row.
    A null URL or one without ``://`` has an empty host and path and is allowed; null pages
    have no links; repeated rows are judged alike; an empty table gives no rows.
    """
    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    pages = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"),
                         F.col(html_column).alias("html"))
    pages = pages.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    evidence = host_trust(pages.select("host", "html", "fit.verdict"))
    bad = saved(evidence.where(F.col("distrust") > 0).where(
        F.col("distrust") >= BLOCKED_SHARE * (F.col("trust") + F.col("distrust"))).select(
        "host", F.lit("block").alias("by_host")), "hosts")
    return pages.join(bad, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "by_host", F.lit("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed or blocked, and by which rule."""
    return judged_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
