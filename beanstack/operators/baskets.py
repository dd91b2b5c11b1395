"""Market-basket analysis over coffee types.

Plan, designed so no order, type or country ever lands whole in one task:

1. ``order_baskets``: quantities summed per (order, type) -- a partial hash
   aggregate -- then the positive types of each order collected.  A basket
   holds at most one entry per distinct type code, so the collected array is
   bounded by the size of the catalogue's type list, not by the order size.
2. Identical baskets are counted once with a weight (``groupBy(items)``); there
   are few distinct baskets however many orders there are.
3. Frequent sets grow by one item per level, for all groups at once: each basket
   extends the frequent sets it holds by its later frequent items, the extended
   sets are counted, and only the frequent ones reach the next level.  The work
   follows the number of frequent sets in the baskets, not their width.
4. Rules split each frequent itemset every possible way and look the sides'
   counts up in the (small) itemset table; lift comes from integer counts so
   mirrored rules tie exactly.

Everything is grouped by optional extra columns (``group``), which is how rules
are mined per country in one job.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from beanstack.functions.codes import BASKET_TYPES
from beanstack.operators.joins import maybe_broadcast
from beanstack.session import shared_dir

_G = "__group"


def order_baskets(view: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Per order (and group): sorted distinct type codes with positive net quantity.

    Nulls count as 0; a purchase and a return of one pack cancel out; orders
    whose basket is empty stay, with an empty array.
    """
    keys = [*group, "order_id"]
    per_type = view.groupBy(*keys, "coffee_type").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("net"))
    bought = F.when((F.col("net") > 0) & F.col("coffee_type").isNotNull(), F.col("coffee_type"))
    return per_type.groupBy(*keys).agg(F.array_sort(F.collect_list(bought)).alias("items"))


def basket_matrix(view: DataFrame, types: tuple[str, ...] = BASKET_TYPES) -> DataFrame:
    """Per order: one boolean per type code, true when its net quantity is positive.

    One aggregation over the view; other type codes are ignored.
    """
    q = F.coalesce(F.col("quantity"), F.lit(0))
    return view.groupBy("order_id").agg(*[
        (F.coalesce(F.sum(F.when(F.col("coffee_type") == t, q)), F.lit(0)) > 0).alias(t.lower())
        for t in types
    ])


def _all_bits(size: Column) -> Column:
    """``2^size - 1``: the mask selecting every item of a basket."""
    return (F.pow(F.lit(2), size) - 1).cast("long")


def _bit_set(mask: Column, i: Column) -> Column:
    return mask.bitwiseAND(F.pow(F.lit(2), i).cast("long")) != 0


def _with_group(df: DataFrame, group: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    """Add ``__group``, a null-safe join key for the group columns (a constant without groups).

    Returns the frame and the columns to group by (the group columns and the key).
    """
    if group:
        key = F.to_json(F.struct(*[F.col(c) for c in group]))
        return df.withColumn(_G, key), [*group, _G]
    return df.withColumn(_G, F.lit("")), [_G]


def _drop_group(df: DataFrame, group: tuple[str, ...]) -> DataFrame:
    return df.drop(_G)


def _at_least(count: Column, share: float | Decimal, total: Column) -> Column:
    """``count >= share * total`` in exact decimal arithmetic."""
    frac = Decimal(str(share))
    scale = max(0, -frac.as_tuple().exponent)
    numerator = int(frac * (10 ** scale))
    return (count.cast("decimal(38,0)") * F.lit(10 ** scale).cast("decimal(38,0)")
            >= total.cast("decimal(38,0)") * F.lit(numerator).cast("decimal(38,0)"))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.08, min_baskets: int = 5,
                      group: tuple[str, ...] = ()) -> DataFrame:
    """Item sets in at least ``min_support`` of the multi-item baskets of their group.

    Groups with fewer than ``min_baskets`` multi-item baskets give no itemsets.
    Returns ``(*group, items, basket_count, support, n)``.
    """
    shared_dir(baskets.sparkSession)
    df, keys = _with_group(baskets, group)
    multi = df.where(F.size("items") >= 2).select(*keys, "items")
    # Equal baskets are one row with a weight; "held" is the set that grows, "later" what may join it.
    held = multi.groupBy(*keys, "items").agg(F.count(F.lit(1)).alias("weight")).select(
        *keys, F.array().cast("array<string>").alias("held"), F.array_sort("items").alias("later"), "weight").checkpoint()
    totals = (held.groupBy(*keys).agg(F.sum("weight").alias("n"))
              .where(F.col("n") >= min_baskets).select(_G, "n").checkpoint())
    levels = []
    while not levels or not held.isEmpty():
        grown = held.select(*keys, "held", "later", "weight", F.posexplode("later").alias("at", "item")).select(
            *keys, F.array_append("held", F.col("item")).alias("items"), "weight",
            F.slice("later", F.col("at") + 2, F.size("later")).alias("later"))
        frequent = (grown.groupBy(*keys, "items").agg(F.sum("weight").alias("basket_count"))
                    .join(totals, _G).where(_at_least(F.col("basket_count"), min_support, F.col("n"))).checkpoint())
        levels.append(frequent)
        known = frequent.select(_G, "items")
        if len(levels) == 1:
            # An item that is not frequent by itself is in no frequent set.
            single = known.groupBy(_G).agg(F.array_agg(F.col("items")[0]).alias("frequent"))
            grown = grown.join(single, _G).withColumn("later", F.array_intersect("later", "frequent")).drop("frequent")
        held = grown.where(F.size("later") > 0).join(known, [_G, "items"], "left_semi").groupBy(
            *keys, F.col("items").alias("held"), "later").agg(F.sum("weight").alias("weight")).checkpoint()
    found = reduce(DataFrame.unionByName, levels)
    return _drop_group(found.select(
        *keys, "items", F.col("basket_count").cast("long"),
        (F.col("basket_count") / F.col("n")).alias("support"), "n"), group)


def association_rules(itemsets: DataFrame, min_lift: float = 0.9,
                      group: tuple[str, ...] = ()) -> DataFrame:
    """Every split of every frequent itemset into antecedent -> consequent.

    ``itemsets`` is the output of :func:`frequent_itemsets`.  Support is the
    itemset's; confidence its count over the antecedent's; lift is
    ``n * count / (count_a * count_c)``.  Rules below ``min_lift`` are dropped
    (compared exactly in decimals); there is no confidence floor.
    """
    df, keys = _with_group(itemsets, group)
    size = F.size("items")
    splits = df.where(size >= 2).select(
        *keys, "items", "basket_count", "support", "n",
        F.explode(F.sequence(F.lit(1), _all_bits(size) - 1)).alias("mask"))
    sides = splits.select(
        *keys, "basket_count", "support", "n",
        F.filter("items", lambda x, i: _bit_set(F.col("mask"), i))
        .alias("antecedent"),
        F.filter("items", lambda x, i: ~_bit_set(F.col("mask"), i))
        .alias("consequent"))
    lookup = maybe_broadcast(df.select(_G, "items", "basket_count"))
    a = lookup.select(_G, F.col("items").alias("antecedent"),
                      F.col("basket_count").alias("count_a"))
    c = lookup.select(_G, F.col("items").alias("consequent"),
                      F.col("basket_count").alias("count_c"))
    rules = sides.join(a, [_G, "antecedent"]).join(c, [_G, "consequent"])
    product = F.col("count_a").cast("decimal(38,0)") * F.col("count_c").cast("decimal(38,0)")
    together = F.col("n").cast("decimal(38,0)") * F.col("basket_count").cast("decimal(38,0)")
    kept = rules.where(_lift_at_least(together, product, min_lift))
    out = kept.select(
        *keys, "antecedent", "consequent", F.col("support").cast("double").alias("support"),
        (F.col("basket_count") / F.col("count_a")).cast("double").alias("confidence"),
        (F.col("n").cast("double") * F.col("basket_count").cast("double")
         / (F.col("count_a").cast("double") * F.col("count_c").cast("double"))).alias("lift"))
    return _drop_group(out, group)


def _lift_at_least(together: Column, product: Column, min_lift: float) -> Column:
    frac = Decimal(str(min_lift))
    scale = max(0, -frac.as_tuple().exponent)
    numerator = int(frac * (10 ** scale))
    return (together * F.lit(10 ** scale).cast("decimal(38,0)")
            >= product * F.lit(numerator).cast("decimal(38,0)"))


def top_rules(rules: DataFrame, k: int = 6, places: int = 3) -> DataFrame:
    """The ``k`` rules with the highest lift, sides joined with ``", "``, metrics rounded."""
    shaped = rules.select(F.array_join("antecedent", ", ").alias("antecedent"),
                          F.array_join("consequent", ", ").alias("consequent"),
                          "support", "confidence", "lift")
    order = [F.col("lift").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]
    top = shaped.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "antecedent", "consequent",
        *[F.bround(c, places).alias(c) for c in ("support", "confidence", "lift")])


def pair_cooccurrence(baskets: DataFrame) -> DataFrame:
    """Baskets containing each unordered pair of distinct items (item_a < item_b)."""
    weighted = (baskets.where(F.size("items") >= 2)
                .groupBy("items").agg(F.count(F.lit(1)).alias("weight")))
    n = F.size("items")
    pairs = weighted.select(
        "weight",
        F.explode(F.flatten(F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.transform(F.slice("items", i + 2, n - i - 1),
                                  lambda b: F.struct(F.col("items")[i].alias("item_a"),
                                                     b.alias("item_b")))))).alias("p"))
    return (pairs.groupBy(F.col("p.item_a").alias("item_a"), F.col("p.item_b").alias("item_b"))
            .agg(F.sum("weight").cast("long").alias("basket_count")))


def top_pairs(pairs: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` most frequent pairs shown as ``A + B``, ties by item names."""
    order = [F.col("basket_count").desc(), F.col("item_a").asc(), F.col("item_b").asc()]
    top = pairs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      F.concat_ws(" + ", "item_a", "item_b").alias("pair"), "basket_count")


def basket_counts(baskets: DataFrame, rules_found: int | Column) -> DataFrame:
    """All orders, multi-item orders and the number of reported rules, in one row."""
    rules = rules_found if isinstance(rules_found, Column) else F.lit(rules_found)
    return baskets.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.size("items") >= 2).alias("multi_item_orders"),
    ).select("total_orders", "multi_item_orders", rules.cast("int").alias("rules_found"))
