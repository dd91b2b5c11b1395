"""Near-duplicate vectors through a pivot-permutation index.

Each vector is described by its nearest reference points (pivots), in order.  Close vectors see
the same pivots, so inverted lists from pivots to vectors yield the candidates, the number of
shared pivots sorts out most of them, and exact cosines decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanstack.operators.components import components
from beanstack.sources.scratch import saved

MOST_PIVOTS = 2048
#: Pivots that describe a vector, and how many of them a candidate must share.
NEAREST = 6
SHARED = 2
#: Pivots are less alike than this.
PIVOT_COSINE = 0.7
#: Vectors of one tile; a task compares two tiles at most.
TILE = 4096


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps tiny and huge values in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spread(rows: np.ndarray) -> np.ndarray:
    """Rows without those close to an earlier one: a crowd of near copies gives one pivot, else
    its members would each see other pivots nearest."""
    close = rows @ rows.T > PIVOT_COSINE
    kept: list[int] = []
    for k in range(len(rows)):
        if not close[k, kept].any():
            kept.append(k)
    return rows[kept]


def _describer(pivots: dict[int, np.ndarray]):
    """Name the nearest pivots of each vector among those of its length."""
    first = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())]).tolist()))

    def nearest(rows: np.ndarray) -> np.ndarray:
        own = pivots[rows.shape[1]]
        near, found = min(NEAREST, len(own)), []
        for k in range(0, len(rows), 1024):
            close = rows[k:k + 1024] @ own.T
            top = np.argpartition(-close, near - 1, axis=1)[:, :near]
            found.append(np.take_along_axis(top, np.argsort(-np.take_along_axis(close, top, 1), axis=1), 1))
        return (np.concatenate(found) + first[rows.shape[1]]).astype(np.int32)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch["vector"]))
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                rows = np.asarray(part["vector"].flatten(), np.float64).reshape(-1, size)
                seen = pa.array(list(nearest(_unit(rows))), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, seen], [*batch.schema.names, "pivots"])

    return describe


def _connect(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` with the trees merged that the links from ``a`` to ``b`` connect."""
    while True:
        one, two = root[a], root[b]
        apart = one != two
        if not apart.any():
            return root
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root[root] != root).any():
            root = root[root]


def _linker(least: float):
    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """Count links that belong to this pivot, the lowest that both vectors share, so that no
        pair counts twice; and connect all vectors that chains of them reach by one edge each."""
        pivot, one, two = key
        rows = _unit(np.stack(group["vector"]).astype(np.float64))
        seen, ids = np.stack(group["pivots"]), group["id"].to_numpy()
        copies, tile = group["copies"].to_numpy(), group["tile"].to_numpy()
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for k in range(0, len(ids), 512):
            cosine = rows[k:k + 512] @ rows.T
            a, b = np.nonzero(cosine >= least)
            a += k
            fits = (a != b) & ((one == two) | (tile[a] != tile[b]))
            a, b = a[fits], b[fits]
            same = seen[a][:, :, None] == seen[b][:, None, :]
            common = same.any(axis=2)
            first = np.where(common, seen[a], np.iinfo(np.int32).max).min(axis=1)
            fits = (common.sum(axis=1) >= min(SHARED, seen.shape[1])) & (first == pivot)
            np.add.at(links, a[fits], copies[b[fits]])
            root = _connect(root, a[fits], b[fits])
        out = pd.DataFrame({"id": ids, "links": links, "root": ids[root]})
        return out[out["links"] > 0]

    return link


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    least: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``least``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id that links reach) and ``kept`` (it is that vector).

    Equal vectors are folded into one with a count.  Vectors of each length have their own
    pivots, a bounded sample of about four times the square root of their number; every vector is
    indexed, and only vectors of equal length can be linked.  An inverted list that is longer than
    a tile is compared tile by tile, so no task grows with it.

    A vector that is null, empty or zero, or holds a null or a non-finite value, links with
    nothing.  Rows that share an id count as one vector with several values.  A row without an id
    is kept with a null component.
    """
    value = F.col(vector_column).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    # Adding 0.0 turns -0.0 into 0.0, so equal vectors are equal arrays.
    vectors = vectors.select(F.col(id_column).cast("long").alias("id"), F.when(
        sound, F.transform(value, lambda x: x + F.lit(0.0))).alias("vector"))
    usable = F.col("vector").isNotNull() & F.col("id").isNotNull()
    classes = saved(vectors.where(usable).groupBy("vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "vectors")
    counts = classes.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.sum("copies").alias("all"))
    counts = counts.withColumn("wanted", F.least(F.lit(MOST_PIVOTS), F.greatest(F.lit(16), 4 * F.sqrt("all"))).cast("int"))
    # Hashes below this share of their range leave about twice the wanted vectors, which are cut here.
    hashed = classes.select("vector", "rep", F.size("vector").alias("size"), F.xxhash64("vector").alias("hash"))
    sample = hashed.join(F.broadcast(counts), "size").where(
        F.col("hash") / 2.0 ** 64 + 0.5 <= 2 * F.col("wanted") / F.col("n")).toPandas().sort_values(["size", "hash", "rep"])
    pivots = {int(size): _spread(_unit(np.stack(own["vector"][:own["wanted"].iloc[0]])))
              for size, own in sample.groupby("size")}
    described = saved(classes.select(F.col("rep").alias("id"), "copies", "vector").mapInArrow(
        _describer(pivots), "id long, copies long, vector array<double>, pivots array<int>"), "permutations")
    lists = described.select("id", F.explode("pivots").alias("pivot"))
    tiles = lists.groupBy("pivot").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).where("tiles >= 1")
    members = described.withColumn("pivot", F.explode("pivots")).join(tiles, "pivot").withColumn(
        "tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).drop("tiles")
    found = saved(members.groupBy("pivot", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"))
                  .applyInPandas(_linker(least), "id long, links long, root long"), "links")
    labels = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = classes.join(links, F.col("rep") == F.col("id"), "left").drop("id").join(
        labels, F.col("rep") == F.col("node"), "left").select(
        F.col("vector").alias("value"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    out = vectors.withColumn("value", F.when(usable, F.col("vector"))).join(groups, "value", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings whose cosine is 0.95 or more."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
