"""Model inputs: encodings, standardisation, seeded splits and folds.

Splits and folds never use ``randomSplit`` or a single-task window: rows are
ranked by a seeded hash of their key with :func:`number_rows` (a distributed
sort), so the same seed gives the same split under any partitioning, and the
test size is exact.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window, functions as F

from beanstack.functions.codes import COFFEE_CODES, decode
from beanstack.operators.joins import maybe_broadcast
from beanstack.operators.keys import number_rows

MODEL_COLUMNS = ("coffee_enc", "roast_enc", "country_enc", "loyalty_enc", "month", "quantity",
                 "size", "unit_price", "price_per_100g", "sales")


def sorted_codes(df: DataFrame, column: str, code: str) -> DataFrame:
    """0-based position of each distinct non-null value, by code point.

    The distinct values of a category column are few (roasts, countries, flags),
    so ranking them in one window is cheap; the table is joined back by value.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return values.select(column, (F.row_number().over(Window.orderBy(column)) - 1)
                         .cast("int").alias(code))


def encode_sorted(df: DataFrame, column: str, code: str) -> DataFrame:
    """Add ``code``: the value's position among the sorted distinct values (null stays null)."""
    codes = maybe_broadcast(sorted_codes(df, column, code).withColumnRenamed(column, "__v"))
    return df.join(codes, df[column] == codes["__v"], "left").drop("__v")


def model_features(view: DataFrame, default_loyalty: str = "No") -> DataFrame:
    """Numeric inputs for the type classifier and the sales regression, one row per line."""
    base = view.select(
        "sale_id",
        decode("coffee_type", COFFEE_CODES).cast("int").alias("coffee_enc"),
        "roast_type", "country",
        F.coalesce("loyalty_card", F.lit(default_loyalty)).alias("loyalty"),
        F.col("month").cast("int"), F.col("quantity").cast("int"),
        F.col("size_kg").cast("double").alias("size"),
        F.col("unit_price").cast("double"),
        F.col("price_per_100g").cast("double"),
        F.col("sales_amount").cast("double").alias("sales"),
    )
    enc = encode_sorted(base, "roast_type", "roast_enc")
    enc = encode_sorted(enc, "country", "country_enc")
    enc = encode_sorted(enc, "loyalty", "loyalty_enc")
    complete = F.lit(True)
    for c in MODEL_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return enc.select("sale_id", "coffee_enc", "roast_enc", "country_enc", "loyalty_enc",
                      "month", "quantity", "size", "unit_price", "price_per_100g", "sales",
                      complete.alias("complete"))


def standardized_customer_features(features: DataFrame) -> DataFrame:
    """Z-scores (population deviation) of the four segmentation features.

    Rows: customers with a mean spend.  A column with deviation 0 gives 0.  The
    means and deviations are one aggregate row, applied as literals.
    """
    rows = features.where(F.col("avg_order").isNotNull())
    rows = encode_sorted(rows, "loyalty", "loyalty_enc")
    numeric = {
        "z_spent": F.col("total_spent").cast("double"),
        "z_orders": F.col("total_orders").cast("double"),
        "z_avg_order": F.col("avg_order").cast("double"),
        "z_loyalty": F.col("loyalty_enc").cast("double"),
    }
    stats = rows.agg(*[F.avg(c).alias(f"m_{k}") for k, c in numeric.items()],
                     *[F.stddev_pop(c).alias(f"s_{k}") for k, c in numeric.items()]).first()
    out = [F.col("customer_id"), F.col("total_spent").cast("double").alias("total_spent")]
    for name, c in numeric.items():
        mean, dev = stats[f"m_{name}"], stats[f"s_{name}"]
        if mean is None or not dev:
            out.append(F.lit(0.0).alias(name))
        else:
            out.append(((c - F.lit(mean)) / F.lit(dev)).alias(name))
    return rows.select(*out)


def _hash_rank(seed: int):
    return F.xxhash64(F.lit(seed), F.col("sale_id"))


def exact_share(share: float, n: int) -> int:
    """``ceil(share * n)`` computed exactly."""
    return math.ceil(Decimal(str(share)) * n)


def holdout_split(rows: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """``(sale_id, is_test)`` with exactly ``ceil(test_share * n)`` test rows."""
    n = rows.count()
    t = exact_share(test_share, n)
    ranked = number_rows(rows.select("sale_id", _hash_rank(seed).alias("h")),
                         [F.col("h"), F.col("sale_id")], "rn", persist_input=False)
    return ranked.select("sale_id", (F.col("rn") <= t).alias("is_test"))


def stratified_quotas(class_counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Test rows per class: floors of ``t * n_c / n`` plus largest remainders."""
    n = sum(class_counts.values())
    t = exact_share(test_share, n)
    exact = {c: Decimal(t) * k / n for c, k in class_counts.items()}
    quotas = {c: int(v) for c, v in exact.items()}
    left = t - sum(quotas.values())
    by_remainder = sorted(class_counts, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


def _class_counts(rows: DataFrame, label: str) -> dict:
    return {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}


def _class_starts(counts: dict) -> dict:
    starts, running = {}, 0
    for c in sorted(counts, key=lambda v: (v is None, v)):
        starts[c] = running
        running += counts[c]
    return starts


def _literal_map(mapping: dict):
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def stratified_split(rows: DataFrame, label: str = "coffee_enc", test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """``(sale_id, label, is_test)`` keeping each class's share of the test rows.

    One distributed sort over (class, seeded hash, id) numbers all rows; a row's
    rank within its class is its number minus the class's start, so no class is
    ever gathered into one task.  Class counts (one row per class) are the only
    thing collected.
    """
    counts = _class_counts(rows, label)
    quotas = stratified_quotas(counts, test_share)
    starts = _class_starts(counts)
    ranked = number_rows(rows.select("sale_id", label, _hash_rank(seed).alias("h")),
                         [F.col(label), F.col("h"), F.col("sale_id")], "rn", persist_input=False)
    in_class = F.col("rn") - F.element_at(_literal_map(starts), F.col(label))
    return ranked.select("sale_id", label,
                         (in_class <= F.element_at(_literal_map(quotas), F.col(label)))
                         .alias("is_test"))


def fold_sizes(class_counts: dict, folds: int) -> dict:
    """Rows of each class per fold when the class-sorted rows are dealt round robin."""
    sizes, start = {}, 0
    for c in sorted(class_counts):
        k = class_counts[c]
        sizes[c] = [len(range((f - start) % folds, k, folds)) for f in range(folds)]
        start += k
    return sizes


def cv_folds(rows: DataFrame, label: str = "coffee_enc", folds: int = 5) -> DataFrame:
    """``(sale_id, label, fold)``: stratified, unshuffled folds.

    Fold sizes per class come from dealing the class-sorted labels round robin;
    within a class, rows in ascending ``sale_id`` fill fold 0, then fold 1, ...
    """
    counts = _class_counts(rows, label)
    sizes = fold_sizes(counts, folds)
    starts = _class_starts(counts)
    bounds = {}
    for c, s in sizes.items():
        running, edges = 0, []
        for f in range(folds - 1):
            running += s[f]
            edges.append(running)
        bounds[c] = edges
    ranked = number_rows(rows.select("sale_id", label), [F.col(label), F.col("sale_id")], "rn",
                         persist_input=False)
    in_class = F.col("rn") - 1 - F.element_at(_literal_map(starts), F.col(label))
    edge_map = F.create_map(*[x for c, e in bounds.items()
                              for x in (F.lit(c), F.array(*[F.lit(v) for v in e]))])
    edges = F.element_at(edge_map, F.col(label))
    fold = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(in_class >= e, 1).otherwise(0))
    return ranked.select("sale_id", label, fold.cast("int").alias("fold"))
