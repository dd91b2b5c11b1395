"""The whole corpus pipeline on a small invented table with nulls, copies and repeated ids."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from beanstack.llm import near_dedup
from beanstack.llm.membership import possible_members

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    """Made-up prose, toxic lines, an address, copies, and rows with nulls or a repeated id."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [prose(60) for _ in range(120)]
    for k in range(0, 120, 4):
        texts[k] = f"{prose(25)} zorgvile {prose(20)} zorgvile"  # an invented insult
    texts[1] += " write to eva.lind@mail.example today"
    texts += [texts[2], texts[3] + " end", None, "", texts[5]]
    rows = [(i, t, "en", ["s1", "s2", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[6], rows[7], (None, prose(30), None, "s1", 1), (None, None, None, None, None)]


def test_every_stage_takes_effect(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    toxic = [(i, 1, int("zorgvile" in (t or ""))) for i, t, *_ in rows[:120]]
    spark.createDataFrame(toxic, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert out.columns == docs.columns
        docs = corpus_pipeline.saved(out, f"test-{name}")
        kept[name] = docs.collect()
    clean = [r for r in rows if "zorgvile" not in (r[1] or "")]
    assert sorted(map(str, map(tuple, kept["toxicity"]))) == sorted(map(str, clean))
    ids = [r.doc_id for r in kept["near_duplicates"]]
    gone = {120, 121, 124}
    assert sorted(i for i in ids if i is not None) == sorted({r[0] for r in clean if r[0] is not None} - gone)
    assert ids.count(None) == 2
    redacted = {r.doc_id: r for r in kept["personal_data"]}
    assert "eva.lind" not in redacted[1].text and redacted[1].n_chars == len(redacted[1].text)
    assert redacted[2].text == rows[2][1]
    assert {r.text for r in kept["source_mix"]} <= {r.text for r in kept["personal_data"]}
    assert kept["packing"]


def test_removal_equals_the_groups_found(spark, rows):
    docs = spark.createDataFrame([(*r, True) for r in rows], f"{SCHEMA}, kept boolean")
    found = near_dedup.near_duplicates(docs)
    want = {r.doc_id for r in found.where("kept").collect()}
    left = near_dedup.without_near_duplicates(docs).collect()
    assert {r.doc_id for r in left} == want
    assert len([r for r in left if r.doc_id is not None]) == len(want - {None})


def test_no_member_is_ruled_out(spark):
    ids = spark.range(0, 40_000, 7)
    found = possible_members(spark.range(40_000).withColumn("__w", F.lit(1)), "id", ids, "maybe")
    assert found.where("id % 7 = 0 and not maybe").count() == 0
    assert found.where("id % 7 <> 0 and maybe").count() < 20
    assert possible_members(ids.select(F.lit(None).cast("long").alias("id")), "id", ids, "maybe").where("maybe").count() == 0


def test_texts_reach_python_in_small_batches(spark, rows):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(key)
    try:
        for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.redact_personal_data, corpus_pipeline.pack):
            spark.conf.set(key, "10000")
            stage(spark, spark.createDataFrame(rows[:20], SCHEMA), "")
            sizes = spark.range(0, 2500, 1, 1).mapInArrow(
                lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], ["n"]) for b in batches), "n long")
            assert max(r.n for r in sizes.collect()) <= 1000
    finally:
        spark.conf.set(key, usual)
