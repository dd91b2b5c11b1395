"""The published mining run against the single results it is made of."""

from __future__ import annotations

import json

import pytest

from beanstack.plans.mining import MiningRun
from beanstack.sources.store import WarehouseStore

SMALL = {"kmeans_runs": 2, "elbow_ks": (2, 3), "folds": 2}


def test_published_metrics_equal_the_single_results(spark, small_dir, tmp_path):
    run, out = MiningRun.from_dir(spark, small_dir, **SMALL), str(tmp_path / "mining")
    paths = run.publish(out)
    rows = {(r.technique, r.metric_key): (r.metric_value, json.loads(r.detail)) for r in spark.read.parquet(paths["table"]).collect()}
    assert len(rows) == 11
    report = json.loads("\n".join(r.value for r in spark.read.text(paths["report"]).collect()))
    assert rows["summary", "full_results"] == ("ok", report)
    assert "line_view" not in run.star.__dict__  # every branch read the one persisted view
    assert run.headline().first().rules_found == int(rows["association", "rules_found"][0])
    run.release()

    single = MiningRun.from_dir(spark, small_dir, **SMALL)
    for s in single.segment_summary.collect():
        assert rows["clustering", f"cluster_{s.cluster}_label"] == (s.label, s.asDict())
    assert float(rows["clustering", "silhouette_score"][0]) == pytest.approx(single.silhouette_value, abs=6e-4)
    counts, accuracy = single.basket_counts.first(), single.tree_accuracy.first()
    assert int(rows["association", "multi_item_orders"][0]) == counts.multi_item_orders
    assert int(rows["association", "rules_found"][0]) == counts.rules_found == single.top_rules.count()
    assert float(rows["classification", "accuracy"][0]) == accuracy.accuracy
    assert report["classification"]["train_samples"] == accuracy.train_samples
    assert float(rows["regression", "r2_score"][0]) == single.regression_metrics.first().r2

    # A second run replaces the table; an unfinished one leaves it as it was.
    store = WarehouseStore(spark, out)
    assert store.table_path("mining_results") == paths["table"]
    store.begin().write("mining_results", spark.range(1))
    assert WarehouseStore(spark, out).read("mining_results").count() == 11
    single.release()


def test_few_customers_make_few_parts(spark, small_dir):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        assert MiningRun.from_dir(spark, small_dir, **SMALL).customer_features.rdd.getNumPartitions() <= 16
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
