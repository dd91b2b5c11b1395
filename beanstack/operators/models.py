"""The coffee-type classifier and the sales regression, with their metrics.

Both models are MLlib estimators: the tree aggregates split statistics across
tasks, and least squares aggregates the normal equations (X'X is 8 x 8 here), so
only model parameters and per-class counts ever reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from beanstack.functions.codes import COFFEE_CODES

TREE_FEATURES = ("roast_enc", "size", "unit_price", "quantity", "country_enc", "loyalty_enc",
                 "price_per_100g")
REGRESSION_FEATURES = ("quantity", "size", "coffee_enc", "roast_enc", "month", "loyalty_enc",
                       "price_per_100g")


def assemble(rows: DataFrame, columns, label: str) -> DataFrame:
    """``(sale_id, label, features)`` with every input as a plain double (no categories)."""
    cast = rows.select("sale_id", F.col(label).cast("double").alias("label"),
                       *[F.col(c).cast("double").alias(c) for c in columns])
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(cast) \
        .select("sale_id", "label", "features")


def fit_tree(train: DataFrame, max_depth: int = 4, min_split: int = 10, seed: int = 42,
             max_bins: int = 1024) -> DecisionTreeClassificationModel:
    """Gini tree of depth ``max_depth``; a node with fewer than ``min_split`` rows is not split.

    MLlib bounds children rather than parents, so every child must hold at least
    ``ceil(min_split / 2)`` rows -- which guarantees no node under ``min_split``
    rows is split.  Thresholds come from up to ``max_bins`` quantile bins.
    """
    return DecisionTreeClassifier(
        featuresCol="features", labelCol="label", predictionCol="prediction",
        maxDepth=max_depth, impurity="gini", seed=seed, maxBins=max_bins,
        minInstancesPerNode=-(-min_split // 2),
    ).fit(train)


def predict_classes(model: DecisionTreeClassificationModel, test: DataFrame) -> DataFrame:
    return model.transform(test).select(
        "sale_id", F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"))


def tree_accuracy(predictions: DataFrame, train_rows: int, test_rows: int,
                  n_classes: int = len(COFFEE_CODES)) -> DataFrame:
    """Accuracy (4 dp), percentage (1 dp), uniform baseline and ratio to it (2 dp)."""
    baseline = 1.0 / n_classes
    acc = predictions.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))
                          .alias("raw"))
    return acc.select(
        F.bround("raw", 4).alias("accuracy"),
        F.bround(F.bround("raw", 4) * 100, 1).alias("accuracy_pct"),
        F.lit(baseline).alias("baseline"),
        F.bround(F.col("raw") / F.lit(baseline), 2).alias("vs_baseline"),
        F.lit(train_rows).cast("long").alias("train_samples"),
        F.lit(test_rows).cast("long").alias("test_samples"),
    )


def class_report(predictions: DataFrame, codes: dict = COFFEE_CODES,
                 places: int = 3) -> DataFrame:
    """Precision, recall, F1 and support per class, in code order.

    One aggregate per class over the predictions; each ratio is 0 when its
    denominator is 0.
    """
    spark = predictions.sparkSession
    classes = spark.createDataFrame([(name, code) for name, code in codes.items()],
                                    "class string, code int")
    label, pred = F.col("label"), F.col("prediction")
    stats = predictions.select(F.explode(F.array(
        F.struct(label.alias("code"), F.lit(1).alias("support"), F.lit(0).alias("predicted"),
                 (label == pred).cast("int").alias("correct")),
        F.struct(pred.alias("code"), F.lit(0).alias("support"), F.lit(1).alias("predicted"),
                 F.lit(0).alias("correct")),
    )).alias("s")).groupBy(F.col("s.code").alias("code")).agg(
        F.sum("s.support").alias("support"), F.sum("s.predicted").alias("predicted"),
        F.sum("s.correct").alias("correct"))
    joined = classes.join(F.broadcast(stats), "code", "left")
    precision = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("predicted")),
                           F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("support")),
                        F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    return joined.select(
        "class", "code", F.bround(precision, places).alias("precision"),
        F.bround(recall, places).alias("recall"), F.bround(f1, places).alias("f1"),
        F.coalesce(F.col("support"), F.lit(0)).cast("long").alias("support"),
    ).orderBy("code")


def cross_validate(assembled_with_folds: DataFrame, folds: int = 5, parallelism: int = 3,
                   **tree_args) -> tuple[list[float], DataFrame]:
    """Accuracy of a tree trained on the other folds, for each fold; and (cv_mean, cv_std)."""
    data = assembled_with_folds

    def one(f: int) -> float:
        model = fit_tree(data.where(F.col("fold") != f), **tree_args)
        scored = predict_classes(model, data.where(F.col("fold") == f))
        return scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        accs = list(pool.map(one, range(folds)))
    spark: SparkSession = data.sparkSession
    summary = spark.createDataFrame([(i, a) for i, a in enumerate(accs)], "fold int, acc double") \
        .agg(F.bround(F.avg("acc"), 4).alias("cv_mean"),
             F.bround(F.stddev_pop("acc"), 4).alias("cv_std"))
    return accs, summary


def feature_importances(model: DecisionTreeClassificationModel, names=TREE_FEATURES,
                        places: int = 4) -> list[tuple[int, str, float]]:
    """``(rank, feature, importance)`` by importance descending, ties by input order."""
    values = model.featureImportances.toArray().tolist()
    order = sorted(range(len(names)), key=lambda i: (-values[i], i))
    return [(r + 1, names[i], round(values[i], places)) for r, i in enumerate(order)]


def fit_ols(train: DataFrame) -> LinearRegressionModel:
    """Least squares with an intercept and no penalty (normal equations)."""
    return LinearRegression(featuresCol="features", labelCol="label", predictionCol="predicted",
                            regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                            solver="normal", standardization=False).fit(train)


def predict_values(model: LinearRegressionModel, test: DataFrame) -> DataFrame:
    return model.transform(test).select("sale_id", F.col("label").alias("actual"), "predicted")


def regression_metrics(predictions: DataFrame, intercept: float, train_rows: int,
                       test_rows: int) -> DataFrame:
    """R^2 about the test mean, RMSE, MAE and intercept, from one aggregate.

    The total sum of squares comes from Spark's numerically stable variance
    (merged per-task moments), not from sum(y^2) - n*mean^2.
    """
    err = F.col("actual") - F.col("predicted")
    agg = predictions.agg(
        F.sum(err * err).alias("sse"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop("actual").alias("var"),
        F.count(F.lit(1)).alias("n"),
    )
    sst = F.col("var") * F.col("n")
    r2 = F.lit(1.0) - F.try_divide(F.col("sse"), sst)
    return agg.select(
        F.bround(r2, 4).alias("r2"),
        F.bround(F.bround(r2, 4) * 100, 1).alias("r2_pct"),
        F.bround(F.sqrt("mse"), 4).alias("rmse"),
        F.bround("mae", 4).alias("mae"),
        F.bround(F.lit(intercept), 4).alias("intercept"),
        F.lit(train_rows).cast("long").alias("train_samples"),
        F.lit(test_rows).cast("long").alias("test_samples"),
    )


def rank_coefficients(model: LinearRegressionModel, names=REGRESSION_FEATURES,
                      places: int = 4) -> list[tuple[int, str, float, str]]:
    """``(rank, feature, coefficient, direction)`` by absolute size, ties by input order."""
    coefs = model.coefficients.toArray().tolist()
    order = sorted(range(len(names)), key=lambda i: (-abs(coefs[i]), i))
    return [(r + 1, names[i], round(coefs[i], places),
             "positive" if coefs[i] > 0 else "negative") for r, i in enumerate(order)]
