"""Customer segmentation: k-means restarts, elbow, exact silhouette, segment labels.

k-means uses MLlib's distributed Lloyd iterations until no centre moves, so the
assignment is converged.  All seeded restarts -- and all k of the elbow -- are
submitted together as concurrent Spark jobs over one cached point set, which is
packed into few partitions because every iteration starts a task for each.

The silhouette is exact with Euclidean distance, which is inherently quadratic
in the number of different points.  Customers at the same point count as one
with a weight.  Points are packed into tiles, one row each; every pair of tiles
meets once, in a task that returns the distance sums of both sides per cluster
-- never the pairs of points.  A task holds two tiles at a time, so its memory
is bounded however many customers there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from beanstack.session import shared_dir

Z_COLUMNS = ("z_spent", "z_orders", "z_avg_order", "z_loyalty")
# Tasks add up their sums in any order, so a centre at rest still differs in its last digits.
# One customer changing sides moves a centre by far more than this.
AT_REST = 1e-10


def assemble_points(standardized: DataFrame, columns=Z_COLUMNS) -> DataFrame:
    """Points for k-means: ``customer_id``, ``total_spent`` and a ``features`` vector."""
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")
    return assembler.transform(standardized).select("customer_id", "total_spent", "features")


def _fit(points: DataFrame, k: int, seed: int, max_iter: int) -> KMeansModel:
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=AT_REST, featuresCol="features",
                  predictionCol="cluster_raw", distanceMeasure="euclidean").fit(points)


def best_kmeans_per_k(points: DataFrame, ks, runs: int = 10, seed: int = 42,
                      max_iter: int = 300, parallelism: int = 4, part_rows: int = 50_000) -> dict:
    """For each k, the seeded fit (of ``runs``) with the lowest within-cluster sum of squares.

    ``points`` should be cached by the caller.  Every (k, seed) fit is an
    independent MLlib job; all are submitted together from a thread pool, so
    the scheduler runs them side by side instead of one small job at a time.
    Returns ``{k: (model, cost)}``; ties go to the lowest seed.
    """
    tasks = [(k, seed + i) for k in ks for i in range(runs)]
    packed = points.select("features").coalesce(-(-points.count() // part_rows) or 1).persist(
        StorageLevel.MEMORY_AND_DISK)
    packed.count()  # else the first fits would each pack the points
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
            fitted = list(pool.map(lambda t: (t, _fit(packed, t[0], t[1], max_iter)), tasks))
    finally:
        packed.unpersist()
    best: dict = {}
    for (k, s), model in fitted:
        cost = model.summary.trainingCost
        if k not in best or (cost, s) < (best[k][1], best[k][2]):
            best[k] = (model, cost, s)
    return {k: (m, c) for k, (m, c, _) in best.items()}


def best_kmeans(points: DataFrame, k: int = 3, runs: int = 10, seed: int = 42,
                max_iter: int = 300, parallelism: int = 4) -> tuple[KMeansModel, float]:
    """Fit ``runs`` seeded k-means models and keep the lowest within-cluster sum of squares."""
    return best_kmeans_per_k(points, [k], runs, seed, max_iter, parallelism)[k]


def assign_segments(model: KMeansModel, points: DataFrame) -> DataFrame:
    """``(customer_id, cluster, total_spent, features)`` with clusters renumbered.

    Clusters are numbered 0, 1, 2, ... by ascending mean ``total_spent`` of their
    members (k rows reach the driver).
    """
    raw = model.transform(points)
    means = (raw.groupBy("cluster_raw").agg(F.avg("total_spent").alias("m"))
             .orderBy("m", "cluster_raw").collect())
    order = {r["cluster_raw"]: i for i, r in enumerate(means)}
    remap = F.create_map(*[F.lit(x) for kv in order.items() for x in kv])
    return raw.select("customer_id", F.element_at(remap, F.col("cluster_raw")).cast("int")
                      .alias("cluster"), "total_spent", "features")


def kmeans_segments(standardized: DataFrame, k: int = 3, runs: int = 10, seed: int = 42,
                    max_iter: int = 300) -> tuple[DataFrame, float]:
    """Best-of-``runs`` k-means assignment and its within-cluster sum of squares."""
    points = assemble_points(standardized).persist(StorageLevel.MEMORY_AND_DISK)
    model, cost = best_kmeans(points, k, runs, seed, max_iter)
    return assign_segments(model, points), cost


def segment_summary(assigned: DataFrame, features: DataFrame, spent: float = 100.0,
                    orders: float = 2.0) -> DataFrame:
    """Size, mean spend, mean lines and business label per cluster.

    Labels use the rounded means: ``High-Value`` above ``spent``, else
    ``Frequent`` above ``orders``, else ``Casual``.
    """
    joined = assigned.select("customer_id", "cluster").join(
        features.select("customer_id", "total_spent", "total_orders"), "customer_id")
    summary = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.bround(F.avg(F.col("total_spent").cast("double")), 2).alias("avg_spent"),
        F.bround(F.avg(F.col("total_orders").cast("double")), 2).alias("avg_orders"),
    )
    return summary.select(
        "cluster", "customer_count", "avg_spent", "avg_orders",
        F.when(F.col("avg_spent") > spent, "High-Value")
        .when(F.col("avg_orders") > orders, "Frequent").otherwise("Casual").alias("label"))


def _pair_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Weighted distance sums from each point of a tile to the clusters of the other tile.

    Distances are worked out in place, for so few points at a time that they stay in the cache.
    """
    for frame in frames:
        for r in frame.itertuples():
            one, other = r.x.reshape(len(r.point), -1), r.x_2.reshape(len(r.point_2), -1)
            clusters, column = np.unique(r.cluster_2, return_inverse=True)
            own, own_column = np.unique(r.cluster, return_inverse=True)
            members = np.zeros((len(other), len(clusters)))
            members[np.arange(len(other)), column] = r.weight_2
            sums, back = np.empty((len(one), len(clusters))), np.zeros((len(other), len(own)))
            weighted = np.zeros((len(one), len(own)))
            weighted[np.arange(len(one)), own_column] = r.weight
            columns = np.ascontiguousarray(other.T)
            space = np.empty((2, 8, len(other)))
            for lo in range(0, len(one), 8):
                near = one[lo:lo + 8]
                distance, gap = space[:, :len(near)]
                distance[:] = 0
                for d, column in enumerate(columns):
                    np.subtract(near[:, d, None], column, out=gap)
                    np.multiply(gap, gap, out=gap)
                    distance += gap
                np.sqrt(distance, out=distance)
                sums[lo:lo + 8] = distance @ members
                back += distance.T @ weighted[lo:lo + 8]
            found = [(r.point, clusters, sums)] + ([(r.point_2, own, back)] if r.tile != r.tile_2 else [])
            for points, labels, total in found:
                yield pd.DataFrame({"point": np.repeat(points, len(labels)), "other": np.tile(labels, len(points)),
                                    "distance": total.ravel()})


def customer_silhouette(assigned: DataFrame, tile_rows: int = 4096) -> DataFrame:
    """Exact Euclidean silhouette of every customer: ``(customer_id, cluster, silhouette)``.

    ``a`` is the mean distance to the other members of the customer's cluster, ``b``
    the smallest mean distance to another cluster; the value is
    ``(b - a) / max(a, b)``, and 0 for a singleton cluster or when both are 0.
    """
    shared_dir(assigned.sparkSession)
    customers = assigned.select("customer_id", "cluster", vector_to_array("features").alias("x"))
    points = customers.groupBy("cluster", "x").agg(F.count(F.lit(1)).alias("weight")).withColumn(
        "point", F.monotonically_increasing_id()).checkpoint()  # fixes the numbers
    tiles = max(1, -(-points.count() // tile_rows))
    parts = ("point", "cluster", "weight", "x")
    packed = points.groupBy(F.pmod(F.xxhash64("point"), F.lit(tiles)).cast("int").alias("tile")).agg(
        F.collect_list(F.struct(*parts)).alias("p")).select(
        "tile", *[F.col(f"p.{c}").alias(c) for c in parts[:3]], F.flatten("p.x").alias("x"))
    # Each tile meets itself and the next half of the circle of tiles, so each pair meets once.
    steps = F.sequence(F.lit(0), F.when(F.col("tile") < tiles / 2, tiles // 2).otherwise((tiles - 1) // 2))
    visits = packed.withColumn("tile_2", F.explode(F.transform(steps, lambda k: F.pmod(F.col("tile") + k, F.lit(tiles)))))
    pairs = visits.join(packed.toDF(*[f"{c}_2" for c in packed.columns]), "tile_2")
    sums = pairs.repartition(min(tiles * (tiles + 1) // 2, 10_000)).mapInPandas(
        _pair_sums, "point long, other int, distance double")

    sizes = points.groupBy(F.col("cluster").alias("other")).agg(F.sum("weight").alias("members"))
    own = F.col("other") == F.col("cluster")
    per_point = sums.groupBy("point", "other").agg(F.sum("distance").alias("distance")).join(sizes, "other").join(
        points, "point").groupBy("cluster", "x").agg(
        F.sum(F.when(own, F.try_divide("distance", F.col("members") - 1))).alias("a"),
        F.max(F.when(own, F.col("members"))).alias("members"),
        F.min(F.when(~own, F.col("distance") / F.col("members"))).alias("b"))
    top = F.greatest("a", "b")
    value = F.when((F.col("members") <= 1) | F.col("b").isNull() | (top == 0), F.lit(0.0)).otherwise(
        (F.col("b") - F.col("a")) / top)
    return customers.join(per_point.select("cluster", "x", value.alias("silhouette")), ["cluster", "x"]).select(
        "customer_id", "cluster", "silhouette")


def silhouette_score(silhouettes: DataFrame) -> DataFrame:
    """Mean silhouette over all points, as one row."""
    return silhouettes.agg(F.avg("silhouette").alias("silhouette"))
