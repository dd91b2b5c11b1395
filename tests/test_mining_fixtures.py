"""Mining operators on rows built in the tests: brute force, NumPy and published figures."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T
from pyspark.sql import Window, functions as F

from beanstack.operators import baskets as bk
from beanstack.operators import features as fe
from beanstack.operators import models as mo
from beanstack.operators import segments as sg
from beanstack.operators.keys import number_rows


# Baskets reconstructed to give the published rules and pair counts.
PUBLISHED_BASKETS = [(("Ara", "Exc"), 8), (("Exc", "Lib"), 5), (("Ara", "Lib"), 4),
                     (("Exc", "Rob"), 3), (("Lib", "Rob"), 3), (("Ara", "Rob"), 1),
                     (("Ara", "Exc", "Rob"), 1), (("Exc", "Lib", "Rob"), 1),
                     (("Ara", "Exc", "Lib", "Rob"), 1)]


@pytest.fixture(scope="module")
def published_baskets(spark):
    rows, i = [], 0
    for items, n in PUBLISHED_BASKETS:
        for _ in range(n):
            rows.append((f"O{i}", list(items)))
            i += 1
    for _ in range(930):  # single-type orders
        rows.append((f"O{i}", ["Ara"]))
        i += 1
    return spark.createDataFrame(rows, "order_id string, items array<string>")


def test_published_rules_and_pairs(published_baskets):
    itemsets = bk.frequent_itemsets(published_baskets)
    rules = bk.association_rules(itemsets)
    top = [(r.antecedent, r.consequent, r.support, r.confidence, r.lift)
           for r in bk.top_rules(rules).orderBy("rank").collect()]
    assert top == [("Lib", "Rob", 0.185, 0.357, 0.964), ("Rob", "Lib", 0.185, 0.5, 0.964),
                   ("Ara", "Exc", 0.37, 0.667, 0.947), ("Exc", "Ara", 0.37, 0.526, 0.947)]
    pairs = [(r.pair, r.basket_count)
             for r in bk.top_pairs(bk.pair_cooccurrence(published_baskets)).orderBy("rank").collect()]
    assert pairs == [("Ara + Exc", 10), ("Exc + Lib", 7), ("Exc + Rob", 6), ("Ara + Lib", 5),
                     ("Lib + Rob", 5), ("Ara + Rob", 3)]
    counts = bk.basket_counts(published_baskets, 4).first()
    assert (counts.total_orders, counts.multi_item_orders) == (957, 27)


def test_rules_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    items = ["A", "B", "C", "D", "E"]
    rows = []
    for i in range(300):
        k = int(rng.integers(1, 5))
        rows.append((f"O{i}", sorted(rng.choice(items, size=k, replace=False).tolist())))
    baskets = spark.createDataFrame(rows, "order_id string, items array<string>")
    got = {(tuple(r.antecedent), tuple(r.consequent)): r.lift
           for r in bk.association_rules(bk.frequent_itemsets(baskets, 0.05)).collect()}
    multi = [set(b) for _, b in rows if len(b) >= 2]
    n = len(multi)

    def count(s):
        return sum(1 for b in multi if s <= b)

    from itertools import combinations
    want = {}
    for size in range(2, 6):
        for combo in combinations(items, size):
            c = count(set(combo))
            if c * 100 < 5 * n:
                continue
            for r in range(1, size):
                for ante in combinations(combo, r):
                    cons = tuple(x for x in combo if x not in ante)
                    lift = n * c / (count(set(ante)) * count(set(cons)))
                    if n * c * 10 >= 9 * count(set(ante)) * count(set(cons)):
                        want[(ante, cons)] = lift
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-12)


def test_itemsets_of_narrow_and_wide_baskets_match_fp_growth(spark):
    """Made-up baskets of two groups; one basket holds 40 items, far too many to list its subsets."""
    from pyspark.ml.fpm import FPGrowth
    rng = np.random.default_rng(4)
    rows = [(g, sorted(rng.choice(list("ABCDEFGH"), rng.integers(1, 7), replace=False).tolist()))
            for g in ("x", None) for _ in range(80)]
    rows += [("x", [f"i{k:02}" for k in range(40)] + ["A", "B", "C"])] * 3
    baskets = spark.createDataFrame(rows, "g string, items array<string>")
    got = bk.frequent_itemsets(baskets, 0.1, group=("g",)).collect()
    for group in ("x", None):
        multi = baskets.where(F.col("g").eqNullSafe(F.lit(group)) & (F.size("items") > 1))
        want = FPGrowth(itemsCol="items", minSupport=0.1, minConfidence=1.0).fit(multi).freqItemsets.collect()
        assert {(tuple(r["items"]), r.basket_count) for r in got if r.g == group} == {
            (tuple(sorted(r["items"])), r.freq) for r in want}
        assert max(len(r["items"]) for r in want) > 2


def test_returns_cancel_out_in_baskets(spark):
    view = spark.createDataFrame(
        [("O1", "Ara", 1), ("O1", "Ara", -1), ("O1", "Rob", 2), ("O2", "Lib", None),
         ("O2", None, 3), ("O3", "Exc", 1), ("O3", "Exc", 1), ("O3", "Ara", 1)],
        "order_id string, coffee_type string, quantity int")
    got = {r.order_id: r["items"] for r in bk.order_baskets(view).collect()}
    assert got == {"O1": ["Rob"], "O2": [], "O3": ["Ara", "Exc"]}
    matrix = {r.order_id: (r.ara, r.exc, r.lib, r.rob) for r in bk.basket_matrix(view).collect()}
    assert matrix["O1"] == (False, False, False, True)


def test_too_few_baskets_give_no_rules_but_pairs(spark):
    rows = [("O1", ["A", "B"]), ("O2", ["A", "B"]), ("O3", ["B", "C"]), ("O4", ["A", "C"])]
    baskets = spark.createDataFrame(rows, "order_id string, items array<string>")
    assert bk.frequent_itemsets(baskets).count() == 0
    assert bk.pair_cooccurrence(baskets).count() == 3


def test_class_report_reproduces_published_values(spark):
    # One confusion matrix consistent with the published per-class report.
    matrix = [[39, 0, 2, 7], [0, 7, 43, 0], [0, 0, 44, 5], [14, 0, 7, 32]]
    pairs = [(a, p) for a, row in enumerate(matrix) for p, n in enumerate(row) for _ in range(n)]
    preds = spark.createDataFrame([(i, a, p) for i, (a, p) in enumerate(pairs)],
                                  "sale_id long, label int, prediction int")
    report = [(r["class"], r.precision, r.recall, r.f1, r.support)
              for r in mo.class_report(preds).collect()]
    assert report == [("Rob", 0.736, 0.812, 0.772, 48), ("Exc", 1.0, 0.14, 0.246, 50),
                      ("Lib", 0.458, 0.898, 0.607, 49), ("Ara", 0.727, 0.604, 0.66, 53)]
    acc = mo.tree_accuracy(preds, 799, 200).first()
    assert (acc.accuracy, acc.accuracy_pct, acc.vs_baseline) == (0.61, 61.0, 2.44)


def test_segment_labels_use_rounded_means(spark):
    assigned = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)],
                                     "customer_id string, cluster int")
    features = spark.createDataFrame(
        [("a", 100.0, 2), ("b", 100.0, 2), ("c", 100.01, 3)],
        "customer_id string, total_spent double, total_orders long")
    features = features.union(spark.createDataFrame(
        [("b2", 100.0, 2)], "customer_id string, total_spent double, total_orders long"))
    assigned = assigned.union(spark.createDataFrame([("b2", 1)], "customer_id string, cluster int"))
    features = features.withColumn(
        "total_orders", F.when(F.col("customer_id") == "b2", 3).otherwise(F.col("total_orders")))
    # cluster 1 now has mean lines 2.5 -> Frequent; cluster 2 spends 100.01 -> High-Value
    got = {r.cluster: r.label for r in sg.segment_summary(assigned, features).collect()}
    assert got == {0: "Casual", 1: "Frequent", 2: "High-Value"}


def _schema(*fields):
    types = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType(),
             "double": T.DoubleType(), "vector": VectorUDT()}
    return T.StructType([T.StructField(n, types[t]) for n, t in fields])


def _points(spark, values, clusters):
    rows = [(f"p{i}", c, 0.0, Vectors.dense(v)) for i, (v, c) in enumerate(zip(values, clusters))]
    return spark.createDataFrame(rows, _schema(("customer_id", "string"), ("cluster", "int"),
                                               ("total_spent", "double"), ("features", "vector")))


def test_silhouette_small_example(spark):
    pts = _points(spark, [[0.0], [1.0], [2.0], [6.0], [7.0], [9.0]], [0, 0, 0, 1, 1, 1])
    mean = sg.silhouette_score(sg.customer_silhouette(pts)).first()[0]
    assert round(mean, 4) == 0.7323


def test_silhouette_matches_brute_force_with_tiles(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(0, 1, (40, 3)), rng.normal(5, 1, (35, 3)), [[20, 20, 20]]])
    c = [0] * 40 + [1] * 35 + [2]
    got = {r.customer_id: r.silhouette
           for r in sg.customer_silhouette(_points(spark, x.tolist(), c), tile_rows=16).collect()}
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    carr = np.array(c)
    for i in range(len(x)):
        own = carr == carr[i]
        if own.sum() == 1:
            want = 0.0
        else:
            a = d[i, own].sum() / (own.sum() - 1)
            b = min(d[i, carr == k].mean() for k in set(c) if k != carr[i])
            want = (b - a) / max(a, b)
        assert math.isclose(got[f"p{i}"], want, rel_tol=1e-9, abs_tol=1e-12)


def test_silhouette_weighs_customers_at_one_point(spark):
    values, clusters = [[0.0], [0.0], [0.0], [1.0], [5.0], [5.0], [9.0]], [0, 0, 0, 0, 1, 1, 2]
    got = {r.customer_id: r.silhouette
           for r in sg.customer_silhouette(_points(spark, values, clusters), tile_rows=2).collect()}
    assert [got["p0"], got["p3"], got["p4"], got["p6"]] == pytest.approx([1 - 1 / 3 / 5, 3 / 4, 1.0, 0.0])
    assert got["p0"] == got["p1"] == got["p2"]


def test_regression_metrics_match_numpy(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(60, len(mo.REGRESSION_FEATURES))) * range(1, len(mo.REGRESSION_FEATURES) + 1)
    y = x @ np.linspace(-2, 3, x.shape[1]) + 4 + rng.normal(size=60)
    data = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)],
                                 [*mo.REGRESSION_FEATURES, "sales"]).withColumn("sale_id", F.monotonically_increasing_id())
    assembled = mo.assemble(data, mo.REGRESSION_FEATURES, "sales")
    model = mo.fit_ols(assembled)
    solution = np.linalg.lstsq(np.c_[x, np.ones(60)], y, rcond=None)[0]
    error = y - np.c_[x, np.ones(60)] @ solution
    row = mo.regression_metrics(mo.predict_values(model, assembled), model.intercept, 60, 60).first()
    want = (1 - (error ** 2).sum() / ((y - y.mean()) ** 2).sum(), np.sqrt((error ** 2).mean()), abs(error).mean())
    assert (row.r2, row.rmse, row.mae) == pytest.approx(want, abs=2e-2)
    ranked = mo.rank_coefficients(model)
    order = np.argsort(-abs(solution[:-1]))
    assert [r[1] for r in ranked] == [mo.REGRESSION_FEATURES[k] for k in order]


def test_standardized_features_match_numpy(spark):
    rows = [(f"c{i}", float(i * i), i + 1, float(i) / 3, "Yes" if i % 3 else "No") for i in range(12)]
    features = spark.createDataFrame(rows, "customer_id string, total_spent double, total_orders long, avg_order double, loyalty string")
    got = {r.customer_id: r for r in fe.standardized_customer_features(features).collect()}
    table = np.array([[r[1], r[2], r[3], r[4] == "Yes"] for r in rows], float)
    want = (table - table.mean(axis=0)) / table.std(axis=0)
    for i, r in enumerate(rows):
        own = got[r[0]]
        assert (own.z_spent, own.z_orders, own.z_avg_order, own.z_loyalty) == pytest.approx(tuple(want[i]))


def test_distance_sums_of_two_tiles_need_little_memory():
    rng, n = np.random.default_rng(3), 2048
    one, other = ({"point": np.arange(n), "cluster": np.arange(n) % 3, "weight": np.ones(n, int),
                   "x": rng.normal(size=4 * n)} for _ in range(2))
    pair = pd.DataFrame([{**one, "tile": 0, **{f"{k}_2": v for k, v in other.items()}, "tile_2": 1}])
    tracemalloc.start()
    sums = sum(frame["distance"].sum() for frame in sg._pair_sums(iter([pair])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    x, y = one["x"].reshape(n, 4), other["x"].reshape(n, 4)
    assert sums == pytest.approx(2 * sum(np.linalg.norm(y - point, axis=1).sum() for point in x))
    assert peak < 2_000_000


def test_kmeans_packs_few_points_into_one_partition(spark, monkeypatch):
    """Every iteration starts a task per partition, so few points must not be spread thin."""
    seen, fit = [], sg._fit

    def counted(points, *args):
        seen.append(points.rdd.getNumPartitions())
        return fit(points, *args)

    monkeypatch.setattr(sg, "_fit", counted)
    points = sg.assemble_points(spark.range(0, 60, 1, 16).selectExpr(
        "string(id) customer_id", "double(id) total_spent", "double(id % 3) z_spent", "double(id % 5) z_orders",
        "0D z_avg_order", "0D z_loyalty"))
    model, _ = sg.best_kmeans(points, k=3, runs=2)
    assert seen == [1, 1] and len(model.clusterCenters()) == 3


def test_kmeans_recovers_blobs_and_converges(spark):
    rng = np.random.default_rng(11)
    centres = np.array([[0, 0, 0, 0], [8, 8, 0, 0], [0, 8, 8, 8]])
    x = np.vstack([rng.normal(cn, 0.5, (30, 4)) for cn in centres])
    spent = [float(i // 30) for i in range(90)]
    rows = [(f"c{i}", spent[i], *map(float, x[i])) for i in range(90)]
    std = spark.createDataFrame(rows, "customer_id string, total_spent double, z_spent double, "
                                      "z_orders double, z_avg_order double, z_loyalty double")
    assigned, _ = sg.kmeans_segments(std, k=3, runs=3)
    got = {r.customer_id: r.cluster for r in assigned.collect()}
    for i in range(90):
        assert got[f"c{i}"] == i // 30
    # converged: every point is nearest to the mean of its own cluster
    labels = np.array([got[f"c{i}"] for i in range(90)])
    means = np.array([x[labels == k].mean(0) for k in range(3)])
    nearest = ((x[:, None, :] - means[None]) ** 2).sum(-1).argmin(1)
    assert (nearest == labels).all()


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 3))
    y = 2 + x @ np.array([1.5, -0.5, 3.0]) + rng.normal(0, 0.1, 200)
    rows = [(i, Vectors.dense(x[i]), float(y[i])) for i in range(200)]
    df = spark.createDataFrame(rows, _schema(("sale_id", "long"), ("features", "vector"),
                                             ("label", "double")))
    model = mo.fit_ols(df)
    design = np.hstack([np.ones((200, 1)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert math.isclose(model.intercept, coef[0], rel_tol=1e-6)
    np.testing.assert_allclose(model.coefficients.toArray(), coef[1:], rtol=1e-6)
    preds = mo.predict_values(model, df)
    metrics = mo.regression_metrics(preds, model.intercept, 200, 200).first()
    resid = y - design @ coef
    assert math.isclose(metrics.rmse, round(float(np.sqrt((resid ** 2).mean())), 4), abs_tol=1e-4)


def test_tree_recovers_planted_thresholds(spark):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(400):
        price = float(rng.uniform(0, 4))
        rows.append((i, float(int(price)), Vectors.dense([0, 0, price, 1, 0, 0, price])))
    df = spark.createDataFrame(rows, _schema(("sale_id", "long"), ("label", "double"),
                                             ("features", "vector")))
    model = mo.fit_tree(df)
    acc = mo.predict_classes(model, df).agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc == 1.0
    importances = mo.feature_importances(model)
    assert math.isclose(sum(v for _, _, v in importances), 1.0, abs_tol=1e-3)


@pytest.mark.parametrize("rows", [0, 1, 500])
def test_number_rows_is_dense(spark, rows):
    df = spark.range(0, rows).select((F.col("id") * 7919 % 503).alias("k"),
                                     (F.col("id") % 3).alias("g")).repartition(5)
    got = number_rows(df, [F.col("k"), F.col("g")], "rn")
    want = df.select("*", F.row_number().over(Window.orderBy("k", "g")).alias("rn"))
    assert sorted(tuple(r) for r in got.select("rn", "k", "g").collect()) == \
        sorted(tuple(r) for r in want.select("rn", "k", "g").collect())


def test_holdout_split_is_exact_and_stable(spark):
    rows = spark.range(1, 1000).select(F.col("id").alias("sale_id"))
    a = {r.sale_id: r.is_test for r in fe.holdout_split(rows).collect()}
    b = {r.sale_id: r.is_test for r in fe.holdout_split(rows.repartition(7)).collect()}
    assert a == b
    assert sum(a.values()) == 200 and len(a) == 999


def test_stratified_split_quotas(spark):
    counts = {0: 48, 1: 50, 2: 49, 3: 53}
    rows = spark.createDataFrame([(i, c) for c, n in counts.items() for i in range(c * 100, c * 100 + n)],
                                 "sale_id long, coffee_enc int")
    got = fe.stratified_split(rows).groupBy("coffee_enc").agg(
        F.count_if("is_test").alias("t")).collect()
    quotas = {r.coffee_enc: r.t for r in got}
    assert sum(quotas.values()) == math.ceil(0.2 * 200)
    assert quotas == fe.stratified_quotas(counts, 0.2)


def test_cv_folds_deal_round_robin(spark):
    counts = {0: 7, 1: 3, 2: 5}
    rows = spark.createDataFrame([(c * 100 + i, c) for c, n in counts.items() for i in range(n)],
                                 "sale_id long, coffee_enc int")
    got = {r.sale_id: r.fold for r in fe.cv_folds(rows).collect()}
    labels = sorted(c for c, n in counts.items() for _ in range(n))
    sizes = {}
    for pos, c in enumerate(labels):
        sizes.setdefault(c, [0] * 5)[pos % 5] += 1
    for c, n in counts.items():
        ids = [c * 100 + i for i in range(n)]
        expect = [f for f in range(5) for _ in range(sizes[c][f])]
        assert [got[i] for i in ids] == expect


def test_cross_validation_trains_on_the_other_folds(spark):
    """Made-up rows: fold 0 follows a rule of its own, which a tree trained on the others misses."""
    rows = [(i, float((i // 3 % 2) ^ (i % 3 == 0)), Vectors.dense([i // 3 % 2]), i % 3) for i in range(180)]
    data = spark.createDataFrame(rows, _schema(("sale_id", "int"), ("label", "double"), ("features", "vector"), ("fold", "int")))
    scores, summary = mo.cross_validate(data, folds=3)
    # Against each of folds 1 and 2 stands one fold of either rule, so their own trees see a tie.
    assert scores[0] == 0.0 and all(s in (0.0, 0.5, 1.0) for s in scores[1:])
    row = summary.first()
    assert (row.cv_mean, row.cv_std) == pytest.approx((np.mean(scores), np.std(scores)), abs=1e-4)
