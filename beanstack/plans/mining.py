"""The mining job and its published results.

:class:`MiningRun` reads the analysis view once (persisted), then runs four
independent branches from it: customer segmentation, basket rules, the type
classifier and the sales regression.  Only model parameters and small, bounded
summaries (a few segments, six rules, seven coefficients...) reach the driver,
where the nested report is assembled.

The functions taking ``(spark, raw_dir)`` each return one result of a run over
the raw tables in ``raw_dir``.
"""

from __future__ import annotations

import json
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from beanstack.operators import baskets as bk
from beanstack.operators import customers as cu
from beanstack.operators import features as fe
from beanstack.operators import models as mo
from beanstack.operators import segments as sg
from beanstack.plans.star import Star
from beanstack.session import run_folder
from beanstack.sources.scratch import saved
from beanstack.sources.store import WarehouseStore

METRIC_SCHEMA = "technique string, metric_key string, metric_value string, detail string"


class MiningRun:
    """All mining results over one star, each computed once on first use."""

    def __init__(self, star: Star, k: int = 3, kmeans_runs: int = 10, elbow_ks=range(2, 7),
                 segment_spent: float = 100.0, segment_orders: float = 2.0,
                 min_support: float = 0.08, min_lift: float = 0.9, min_baskets: int = 5,
                 seed: int = 42, test_share: float = 0.2, folds: int = 5):
        self.star = star
        self.k = k
        self.kmeans_runs = kmeans_runs
        self.elbow_ks = tuple(elbow_ks)
        self.segment_spent = segment_spent
        self.segment_orders = segment_orders
        self.min_support = min_support
        self.min_lift = min_lift
        self.min_baskets = min_baskets
        self.seed = seed
        self.test_share = test_share
        self.folds = folds

    @classmethod
    def from_dir(cls, spark: SparkSession, raw_dir: str, **kwargs) -> "MiningRun":
        return cls(Star.from_dir(spark, raw_dir), **kwargs)

    @property
    def spark(self) -> SparkSession:
        return self.star.raw.order_lines.sparkSession

    @cached_property
    def view(self) -> DataFrame:
        return self.star.persisted_view()

    @property
    def _lines(self) -> DataFrame:
        """The view for aggregates: the persisted one if this run has it, else one without keys."""
        return self.view if "view" in self.__dict__ else self.star.line_view

    # segmentation ------------------------------------------------------------
    @cached_property
    def customer_features(self) -> DataFrame:
        """Written, not cached: a cached table keeps all parts of its shuffle, however small they are."""
        return saved(cu.customer_features(self._lines), "customer_features")

    @cached_property
    def standardized(self) -> DataFrame:
        return fe.standardized_customer_features(self.customer_features) \
            .persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def _points(self) -> DataFrame:
        return sg.assemble_points(self.standardized).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def _kmeans_models(self) -> dict:
        """Best model and cost per k (the chosen k always included)."""
        ks = sorted(set(self.elbow_ks) | {self.k})
        return sg.best_kmeans_per_k(self._points, ks, self.kmeans_runs, self.seed)

    @cached_property
    def _chosen_model(self):
        cached = self.__dict__.get("_kmeans_models")
        if cached and self.k in cached:
            return cached[self.k]
        return sg.best_kmeans(self._points, self.k, self.kmeans_runs, self.seed)

    @cached_property
    def segments(self) -> DataFrame:
        model, _ = self._chosen_model
        return sg.assign_segments(model, self._points).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def elbow(self) -> list[tuple[int, float]]:
        models = self._kmeans_models
        return [(k, models[k][1]) for k in self.elbow_ks]

    @cached_property
    def segment_summary(self) -> DataFrame:
        return sg.segment_summary(self.segments, self.customer_features,
                                  self.segment_spent, self.segment_orders)

    @cached_property
    def silhouettes(self) -> DataFrame:
        return sg.customer_silhouette(self.segments).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def silhouette_value(self) -> float | None:
        return sg.silhouette_score(self.silhouettes).first()[0]

    # baskets -----------------------------------------------------------------
    @cached_property
    def baskets(self) -> DataFrame:
        return bk.order_baskets(self._lines).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def itemsets(self) -> DataFrame:
        return bk.frequent_itemsets(self.baskets, self.min_support, self.min_baskets) \
            .persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def rules(self) -> DataFrame:
        return bk.association_rules(self.itemsets, self.min_lift)

    @cached_property
    def top_rules(self) -> DataFrame:
        return bk.top_rules(self.rules)

    @cached_property
    def pairs(self) -> DataFrame:
        return bk.pair_cooccurrence(self.baskets)

    @cached_property
    def top_pairs(self) -> DataFrame:
        return bk.top_pairs(self.pairs)

    @cached_property
    def basket_counts(self) -> DataFrame:
        return bk.basket_counts(self.baskets, self.top_rules.count())

    # classifier ----------------------------------------------------------------
    @cached_property
    def model_rows(self) -> DataFrame:
        return fe.model_features(self.view).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def complete_rows(self) -> DataFrame:
        return self.model_rows.where(F.col("complete"))

    @cached_property
    def stratified(self) -> DataFrame:
        return fe.stratified_split(self.complete_rows, "coffee_enc", self.test_share, self.seed)

    @cached_property
    def _tree_data(self) -> DataFrame:
        data = mo.assemble(self.complete_rows, mo.TREE_FEATURES, "coffee_enc")
        split = self.stratified.select("sale_id", "is_test")
        return data.join(split, "sale_id").persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def _tree_sizes(self) -> tuple[int, int]:
        row = self._tree_data.agg(F.count_if(~F.col("is_test")), F.count_if("is_test")).first()
        return int(row[0]), int(row[1])

    @cached_property
    def tree(self):
        return mo.fit_tree(self._tree_data.where(~F.col("is_test")), seed=self.seed)

    @cached_property
    def tree_predictions(self) -> DataFrame:
        return mo.predict_classes(self.tree, self._tree_data.where(F.col("is_test"))) \
            .persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def tree_accuracy(self) -> DataFrame:
        train, test = self._tree_sizes
        return mo.tree_accuracy(self.tree_predictions, train, test)

    @cached_property
    def class_report(self) -> DataFrame:
        return mo.class_report(self.tree_predictions)

    @cached_property
    def feature_importances(self) -> DataFrame:
        rows = mo.feature_importances(self.tree)
        return self.spark.createDataFrame(rows, "rank int, feature string, importance double")

    @cached_property
    def folds_table(self) -> DataFrame:
        return fe.cv_folds(self.complete_rows, "coffee_enc", self.folds)

    @cached_property
    def cross_validation(self) -> DataFrame:
        data = mo.assemble(self.complete_rows, mo.TREE_FEATURES, "coffee_enc") \
            .join(self.folds_table.select("sale_id", "fold"), "sale_id") \
            .persist(StorageLevel.MEMORY_AND_DISK)
        _, summary = mo.cross_validate(data, self.folds, seed=self.seed)
        return summary

    # regression ----------------------------------------------------------------
    @cached_property
    def holdout(self) -> DataFrame:
        return fe.holdout_split(self.complete_rows, self.test_share, self.seed)

    @cached_property
    def _ols_data(self) -> DataFrame:
        data = mo.assemble(self.complete_rows, mo.REGRESSION_FEATURES, "sales")
        return data.join(self.holdout, "sale_id").persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def _ols_sizes(self) -> tuple[int, int]:
        row = self._ols_data.agg(F.count_if(~F.col("is_test")), F.count_if("is_test")).first()
        return int(row[0]), int(row[1])

    @cached_property
    def ols(self):
        return mo.fit_ols(self._ols_data.where(~F.col("is_test")))

    @cached_property
    def regression_predictions(self) -> DataFrame:
        return mo.predict_values(self.ols, self._ols_data.where(F.col("is_test")))

    @cached_property
    def regression_metrics(self) -> DataFrame:
        train, test = self._ols_sizes
        return mo.regression_metrics(self.regression_predictions, self.ols.intercept, train, test)

    @cached_property
    def coefficients(self) -> DataFrame:
        rows = mo.rank_coefficients(self.ols)
        return self.spark.createDataFrame(
            rows, "rank int, feature string, coefficient double, direction string")

    # report ----------------------------------------------------------------------
    @cached_property
    def report(self) -> dict:
        """The nested report, built from bounded summaries only; all branches read one view."""
        self.view
        elbow = self.elbow  # fits every k once; the chosen k reuses its model
        seg = [r.asDict() for r in self.segment_summary.orderBy("cluster").collect()]
        counts = self.basket_counts.first()
        rules = [{k: r[k] for k in ("antecedent", "consequent", "support", "confidence", "lift")}
                 for r in self.top_rules.orderBy("rank").collect()]
        pairs = [{"pair": r["pair"], "count": r["basket_count"]}
                 for r in self.top_pairs.orderBy("rank").collect()]
        acc = self.tree_accuracy.first()
        cv = self.cross_validation.first()
        reg = self.regression_metrics.first()
        silhouette = self.silhouette_value
        return {
            "clustering": {
                "silhouette_score": None if silhouette is None else round(silhouette, 3),
                "n_clusters": self.k,
                "elbow": {str(k): round(v, 2) for k, v in elbow},
                "segments": seg,
            },
            "association": {
                "total_orders": counts["total_orders"],
                "multi_item_orders": counts["multi_item_orders"],
                "rules_found": counts["rules_found"],
                "top_rules": rules,
                "top_cooccurrence": pairs,
            },
            "classification": {
                "model": "Decision Tree",
                "accuracy": acc["accuracy"],
                "accuracy_pct": acc["accuracy_pct"],
                "cv_mean": cv["cv_mean"],
                "cv_std": cv["cv_std"],
                "baseline": acc["baseline"],
                "vs_baseline": acc["vs_baseline"],
                "train_samples": acc["train_samples"],
                "test_samples": acc["test_samples"],
                "feature_importances": [
                    {"feature": r["feature"], "importance": r["importance"]}
                    for r in self.feature_importances.orderBy("rank").collect()],
                "class_report": [
                    {"class": r["class"], "precision": r["precision"], "recall": r["recall"],
                     "f1": r["f1"], "support": r["support"]}
                    for r in self.class_report.collect()],
            },
            "regression": {
                "model": "Multiple Linear Regression",
                "r2_score": reg["r2"],
                "r2_pct": reg["r2_pct"],
                "rmse": reg["rmse"],
                "mae": reg["mae"],
                "intercept": reg["intercept"],
                "train_samples": reg["train_samples"],
                "test_samples": reg["test_samples"],
                "coefficients": [
                    {"feature": r["feature"], "coefficient": r["coefficient"],
                     "direction": r["direction"]}
                    for r in self.coefficients.orderBy("rank").collect()],
            },
        }

    def metric_rows(self) -> DataFrame:
        """The results table: one row per metric, details as JSON text."""
        r = self.report
        c, a, k, g = r["clustering"], r["association"], r["classification"], r["regression"]
        rows = [("clustering", f"cluster_{s['cluster']}_label", str(s["label"]), json.dumps(s))
                for s in c["segments"]]
        rows += [
            ("clustering", "silhouette_score", str(c["silhouette_score"]), json.dumps(c["elbow"])),
            ("association", "rules_found", str(a["rules_found"]), json.dumps(a["top_rules"])),
            ("association", "multi_item_orders", str(a["multi_item_orders"]),
             json.dumps(a["top_cooccurrence"])),
            ("classification", "accuracy", str(k["accuracy"]),
             json.dumps(k["feature_importances"])),
            ("classification", "class_report", str(k["cv_mean"]), json.dumps(k["class_report"])),
            ("regression", "r2_score", str(g["r2_score"]), json.dumps(g["coefficients"])),
            ("regression", "rmse", str(g["rmse"]),
             json.dumps({"mae": g["mae"], "intercept": g["intercept"]})),
            ("summary", "full_results", "ok", json.dumps(r)),
        ]
        return self.spark.createDataFrame(rows, METRIC_SCHEMA)

    def report_frame(self) -> DataFrame:
        """The report as one row of nested columns (parsed from its JSON text)."""
        text = json.dumps(self.report)
        df = self.spark.createDataFrame([(text,)], "report string")
        schema = F.schema_of_json(F.lit(text))
        return df.select(F.from_json("report", schema).alias("r")).select("r.*")

    def headline(self) -> DataFrame:
        """Silhouette, rules found, accuracy % and R^2 % -- only the pieces they need
        (no elbow, no cross-validation) unless the full report is already built."""
        if "report" in self.__dict__:
            r = self.report
            values = (r["clustering"]["silhouette_score"], r["association"]["rules_found"],
                      r["classification"]["accuracy_pct"], r["regression"]["r2_pct"])
        else:
            silhouette = self.silhouette_value
            values = (None if silhouette is None else round(silhouette, 3),
                      self.basket_counts.first()["rules_found"],
                      self.tree_accuracy.first()["accuracy_pct"],
                      self.regression_metrics.first()["r2_pct"])
        return self.spark.createDataFrame(
            [values], "silhouette double, rules_found int, accuracy_pct double, r2_pct double")

    def release(self) -> None:
        """Unpersist every cached frame of this run and of its star."""
        for holder in (self, self.star):
            for value in list(holder.__dict__.values()):
                if isinstance(value, DataFrame) and value.is_cached:
                    value.unpersist()

    def publish(self, out_dir: str) -> dict[str, str]:
        """Write the nested report as one JSON document and replace the results table.

        Both belong to one version of the store at ``out_dir``; the former results stay readable
        until the new ones are complete.
        """
        version = WarehouseStore(self.spark, out_dir).begin()
        report_path = f"{version.path}/_mining_results_json"
        self.spark.createDataFrame([(json.dumps(self.report, indent=2),)], "value string") \
            .coalesce(1).write.mode("overwrite").text(report_path)
        version.write("mining_results", self.metric_rows())
        version.commit()
        return {"report": report_path, "table": f"{version.path}/mining_results"}


# Results over a raw folder -------------------------------------------------------

def _run(spark: SparkSession, raw_dir: str, **kwargs) -> MiningRun:
    return MiningRun.from_dir(spark, raw_dir, **kwargs)


def customer_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cu.customer_features(Star.from_dir(spark, raw_dir).line_view)


def loyalty_spend_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cu.loyalty_spend_comparison(cu.customer_features(Star.from_dir(spark, raw_dir).line_view))


def top_customers_by_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cu.top_customers_by_spend(cu.customer_features(Star.from_dir(spark, raw_dir).line_view))


def model_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fe.model_features(Star.from_dir(spark, raw_dir).view)


def standardized_customer_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).standardized


def holdout_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).holdout


def stratified_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).stratified


def cv_folds(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).folds_table


def kmeans_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).segments.select("customer_id", "cluster")


def segment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).segment_summary


def elbow_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = _run(spark, raw_dir)
    return spark.createDataFrame([(k, float(v), round(v, 2)) for k, v in run.elbow],
                                 "k int, inertia double, inertia_2dp double")


def customer_silhouette(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).silhouettes


def silhouette_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = _run(spark, raw_dir)
    return sg.silhouette_score(run.silhouettes).select(
        "silhouette", F.bround("silhouette", 3).alias("silhouette_3dp"),
        F.lit(run.k).alias("n_clusters"))


def order_baskets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return bk.order_baskets(Star.from_dir(spark, raw_dir).line_view)


def basket_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return bk.basket_matrix(Star.from_dir(spark, raw_dir).line_view)


def basket_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).basket_counts


def frequent_itemsets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).itemsets.select("items", "basket_count", "support")


def association_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).rules


def top_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).top_rules


def pair_cooccurrence(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).pairs


def top_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).top_pairs


def association_rules_by_country(spark: SparkSession, raw_dir: str, min_support: float = 0.08,
                                 min_lift: float = 0.9, min_baskets: int = 5) -> DataFrame:
    """Rules mined separately within each customer country, in one grouped job."""
    view = Star.from_dir(spark, raw_dir).line_view
    baskets = bk.order_baskets(view, group=("country",))
    itemsets = bk.frequent_itemsets(baskets, min_support, min_baskets, group=("country",))
    return bk.association_rules(itemsets, min_lift, group=("country",))


def coffee_type_tree(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).tree_predictions


def tree_accuracy(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).tree_accuracy


def class_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).class_report


def tree_cross_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).cross_validation


def feature_importances(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).feature_importances


def sales_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).regression_predictions


def regression_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).regression_metrics


def coefficient_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).coefficients


def headline_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _run(spark, raw_dir).headline()


def mining_report(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the mining job, write the JSON report, and return the report as one row."""
    run = _run(spark, raw_dir)
    run.publish(out_dir or run_folder(spark, "mining"))
    report = run.report_frame()
    run.release()
    return report


def mining_run(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole mining job: publish the report and results table; return the table as written."""
    run = _run(spark, raw_dir)
    paths = run.publish(out_dir or run_folder(spark, "mining"))
    run.release()
    return spark.read.parquet(paths["table"])
