"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near duplicates stays, personal data is
replaced by its kind, sources are mixed to their target weights, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanstack.llm import mixing, near_dedup, packing, personal_data, toxicity
from beanstack.sources.scratch import saved

#: Whole texts are long rows, and a batch of Spark's usual 10,000 takes tens of megabytes, several
#: times over, in each executor and its Python workers.
BATCH_ROWS = 1000


def _small_batches(spark: SparkSession) -> None:
    """Have the session hand texts to Python workers in small batches; results do not change."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, scores below one half."""
    _small_batches(spark)
    model = toxicity.trained_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.scored(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares 80 % of its five-word shingles."""
    _small_batches(spark)
    return near_dedup.without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data replaced, and their lengths brought up to date."""
    _small_batches(spark)
    return personal_data.redacted(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target shares of the words."""
    return mixing.mixture(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 4096 tokens, one row per piece."""
    _small_batches(spark)
    return packing.packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
