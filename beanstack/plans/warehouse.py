"""The warehouse job and its published results.

:func:`load_warehouse` is the nightly load: clean, build the star, validate,
then write all five tables as one new store version.  The functions taking
``(spark, raw_dir)`` each return one result over the raw tables in ``raw_dir``
(one Parquet table per raw export: ``order_lines``, ``shop_customers``,
``coffee_products``, ``country_regions``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from beanstack.operators import cleaning, customer_history, quality, summaries
from beanstack.operators.dimensions import merge_dim_customer
from beanstack.plans.star import RawTables, Star
from beanstack.schemas import DIM_CUSTOMER, REPLICA_ORDER, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from beanstack.session import run_folder
from beanstack.sources.raw import read_table
from beanstack.sources.store import WarehouseStore


class ValidationError(RuntimeError):
    """The star failed a check; nothing was written."""


@dataclass
class LoadResult:
    version: int
    row_counts: dict[str, int]


def validate_star(star: Star) -> None:
    """Refuse a star whose fact references a missing dimension row.

    The check reduces the fact to one row per key value first; only four
    summary rows reach the driver.
    """
    bad = (quality.check_foreign_keys(star.fact_sales, star.dimensions())
           .where(F.col("missing_lines") > 0).collect())
    if bad:
        raise ValidationError(f"fact references missing dimension rows: {bad}")


def load_warehouse(star: Star, store: WarehouseStore) -> LoadResult:
    """Validate, then write the dimensions, quarantines and fact as one new version.

    A line with a value too large for its fact column loads with a null there, and the value
    goes to ``fact_quarantine`` with its line's order.

    Nothing is written before validation passes; readers see the new tables only
    after the final commit marker, so a failed run leaves the previous version
    readable and unchanged.  Order lines are never deduplicated.  A new store first gets the
    five typed, empty tables, so rows of other columns or types can never be loaded.
    """
    if store.created_types("fact_sales") is None:
        store.create_tables(WAREHOUSE_SCHEMAS)
    validate_star(star)
    version = store.begin()
    version.write("dimension_quarantine", star.dimension_rejects)
    version.write("fact_quarantine", quality.fact_bound_violations(star.clean_lines))
    tables = {**star.dimensions(), "fact_sales": star.fact_sales}
    for name in WAREHOUSE_TABLES:
        version.write(name, tables[name])
    return LoadResult(version.commit(), {name: version.row_counts[name] for name in WAREHOUSE_TABLES})


def replicate_warehouse(source: WarehouseStore, target: WarehouseStore) -> DataFrame:
    """Copy the five tables, keys unchanged, into an emptied target; fact last.

    The target's new version starts empty, so rows the target held before are
    gone once it commits.  Returns ``(copy_order, table_name, rows_copied)`` with
    the rows counted as they were written.
    """
    version = target.begin()
    rows = [(i, name, version.write(name, source.read(name)))
            for i, name in enumerate(REPLICA_ORDER, start=1)]
    version.commit()
    return source.spark.createDataFrame(rows, "copy_order int, table_name string, rows_copied long")


# Results over a raw folder -------------------------------------------------------

def clean_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed, cleaned order lines with a valid order date; repeats kept."""
    return Star.from_dir(spark, raw_dir).clean_lines.select(*cleaning.CLEAN_ORDER_COLUMNS)


def clean_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer rows with missing-value tokens nulled."""
    return Star.from_dir(spark, raw_dir).clean_customers


def clean_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product rows with tokens nulled and numbers coerced."""
    return Star.from_dir(spark, raw_dir).clean_products


def undated_order_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines without a usable date, before and after the date filter."""
    return cleaning.undated_order_counts(RawTables.read(spark, raw_dir).order_lines)


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star.from_dir(spark, raw_dir).dim_customer


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star.from_dir(spark, raw_dir).dim_product


def dim_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star.from_dir(spark, raw_dir).dim_location


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star.from_dir(spark, raw_dir).dim_date


def fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star.from_dir(spark, raw_dir).fact_sales


def sales_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The flattened analysis view that every mining job reads."""
    return Star.from_dir(spark, raw_dir).view


def year_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star.from_dir(spark, raw_dir)
    return summaries.year_distribution(star.clean_lines, star.line_view)


def sales_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines and sales per order year over the fact and the date dimension."""
    star = Star.from_dir(spark, raw_dir)
    return summaries.sales_by_year(star.line_fact, star.dim_date, star.sizes.get("dim_date"))


def check_unique_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star.from_dir(spark, raw_dir)
    return quality.check_unique_keys(star.clean_customers, star.clean_products, star.countries)


def check_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star.from_dir(spark, raw_dir)
    return quality.check_foreign_keys(star.line_fact, star.dimensions())


def check_bounds(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star.from_dir(spark, raw_dir)
    return quality.check_bounds(star.clean_customers, star.clean_products, star.countries,
                                star.clean_lines)


def unresolved_key_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.unresolved_key_counts(Star.from_dir(spark, raw_dir).keyed_lines)


def order_line_rejects(spark: SparkSession, raw_dir: str,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Write every rejected raw line with its reason to a quarantine table; return it."""
    star = Star.from_dir(spark, raw_dir)
    rejects = quality.order_line_rejects(star.typed_lines, star.keyed_lines)
    target = quarantine_dir or f"{run_folder(spark, 'quarantine')}/order_line_rejects"
    rejects.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def duplicate_delivery_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return summaries.duplicate_delivery_report(RawTables.read(spark, raw_dir).order_lines)


def late_arrival_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return summaries.late_arrival_report(Star.from_dir(spark, raw_dir).clean_lines)


def warehouse_load(spark: SparkSession, raw_dir: str,
                   store_root: str | None = None) -> DataFrame:
    """Run the full load into a store (a fresh one by default); return the written fact."""
    store = WarehouseStore(spark, store_root or run_folder(spark, "warehouse"))
    load_warehouse(Star.from_dir(spark, raw_dir), store)
    return store.read("fact_sales")


def warehouse_replicate(spark: SparkSession, raw_dir: str, source_root: str | None = None,
                        target_root: str | None = None) -> DataFrame:
    """Load a warehouse, then copy it to a second store; report rows in the target."""
    source = _loaded_store(spark, raw_dir, source_root)
    target = WarehouseStore(spark, target_root or run_folder(spark, "replica"))
    return replicate_warehouse(source, target)


def load_row_counts(spark: SparkSession, raw_dir: str,
                    store_root: str | None = None) -> DataFrame:
    """Rows and columns of each raw input as read and of each written warehouse table."""
    star = Star.from_dir(spark, raw_dir)
    store = WarehouseStore(spark, store_root or run_folder(spark, "warehouse"))
    load = load_warehouse(star, store)
    written = spark.createDataFrame(
        [("warehouse", name, rows, len(WAREHOUSE_SCHEMAS[name])) for name, rows in load.row_counts.items()],
        "stage string, table_name string, row_count long, column_count int")
    raw = summaries.table_shapes([("raw", name, df) for name, df in star.raw.named()])
    return raw.unionByName(written)


def _loaded_store(spark: SparkSession, raw_dir: str, store_root: str | None) -> WarehouseStore:
    """The store at ``store_root``, loaded first unless it already holds a warehouse."""
    store = WarehouseStore(spark, store_root or run_folder(spark, "warehouse"))
    if store.current_version() is None:
        load_warehouse(Star.from_dir(spark, raw_dir), store)
    return store


REGIONAL_SALES_ROLLUP = """
SELECT CASE grouping_id(continent, region, country)
         WHEN 7 THEN 'total' WHEN 3 THEN 'continent' WHEN 1 THEN 'region' ELSE 'country' END AS level,
       continent, region, country,
       count(*) AS lines,
       count(DISTINCT order_id) AS orders,
       CAST(sum(sales_amount) AS DECIMAL(20, 2)) AS total_sales,
       CAST(sum(profit) AS DECIMAL(20, 2)) AS total_profit
FROM fact_sales LEFT JOIN dim_location USING (location_id)
GROUP BY GROUPING SETS ((), (continent), (continent, region), (continent, region, country))
"""


def regional_sales_rollup(spark: SparkSession, raw_dir: str, store_root: str | None = None,
                          question: str = REGIONAL_SALES_ROLLUP) -> DataFrame:
    """Answer an SQL question on the stored warehouse; by default sales by region with subtotals.

    ``level`` tells a subtotal from a group of lines whose country is not listed: both have
    nulls in the finer columns.  An empty warehouse gives no row.
    """
    return _loaded_store(spark, raw_dir, store_root).query(question)


def warehouse_column_profile(spark: SparkSession, raw_dir: str,
                             store_root: str | None = None) -> DataFrame:
    """Type, rows, nulls and distinct values of every column of the five stored tables."""
    store = _loaded_store(spark, raw_dir, store_root)
    return summaries.column_profile([(name, store.read(name)) for name in WAREHOUSE_TABLES])


def dim_customer_merge(spark: SparkSession, raw_dir: str,
                       store_root: str | None = None) -> DataFrame:
    """Merge the customer export into the stored customer dimension, twice.

    The store starts from an empty dimension; the second merge of the same
    input must change nothing, and the stored result is returned.
    """
    store = WarehouseStore(spark, store_root or run_folder(spark, "customers"))
    customers = Star.from_dir(spark, raw_dir).clean_customers
    for _ in range(2):
        if store.has_table("dim_customer"):
            existing = store.read("dim_customer")
        else:
            existing = spark.createDataFrame([], DIM_CUSTOMER)
        merged = merge_dim_customer(existing, customers)
        version = store.begin()
        version.write("dim_customer", merged)
        version.commit()
    return store.read("dim_customer")


def store_customer_history(store: WarehouseStore, raw_dir: str) -> None:
    """Build the customer history from profile updates and write it as a warehouse table.

    Updates that it leaves out are written beside it, as ``customer_update_quarantine``.
    """
    updates = customer_history.clean_updates(read_table(store.spark, raw_dir, "customer_updates"))
    version = store.begin()
    version.write("customer_update_quarantine", customer_history.update_rejects(updates))
    # The ids differ between runs; writing them fixes them.
    version.write("dim_customer_history", customer_history.customer_history(updates).select(
        (F.monotonically_increasing_id() + 1).alias("version_sk"), "*"))
    version.commit()


def dim_customer_history(spark: SparkSession, raw_dir: str,
                         store_root: str | None = None) -> DataFrame:
    """Every period in which a customer's city and loyalty card stayed the same, as stored."""
    store = WarehouseStore(spark, store_root or run_folder(spark, "customer_history"))
    store_customer_history(store, raw_dir)
    return store.read("dim_customer_history")


def erase_deleted_accounts(store: WarehouseStore, accounts: DataFrame) -> list[str]:
    """Erase the personal data of accounts missing from ``accounts`` from the stored history.

    The table without that data and the quarantine without those accounts become one new
    version; only then do older versions go, so a run that fails leaves the table readable.
    Returns the folders of older versions that earlier runs wrote: they still hold the data, and
    the store's keeper must delete them.
    """
    history, rejects = store.read("dim_customer_history"), store.read("customer_update_quarantine")
    version = store.begin()
    version.write("customer_update_quarantine", rejects.join(
        accounts.select("customer_id").distinct(), "customer_id", "left_semi").select(rejects.columns))
    version.write("dim_customer_history", customer_history.without_personal_data(history, accounts))
    version.commit()
    return store.drop_older_versions()


def customer_erasure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored customer history after the personal data of deleted accounts is erased."""
    store = WarehouseStore(spark, run_folder(spark, "customer_history"))
    store_customer_history(store, raw_dir)
    erase_deleted_accounts(store, cleaning.clean_customers(read_table(spark, raw_dir, "shop_customers")))
    return store.read("dim_customer_history")


def dimension_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Candidate dimension rows left out of the dimensions, with the reason."""
    return Star.from_dir(spark, raw_dir).dimension_rejects


def late_order_lines(spark: SparkSession, raw_dir: str, on_time_days: int = 7) -> DataFrame:
    """Dated lines received more than ``on_time_days`` after their order date.

    One copy of each file line is kept (``dropDuplicates`` shuffles by the file
    line, so copies meet in one task whatever their number).
    """
    unique = Star.from_dir(spark, raw_dir).clean_lines.dropDuplicates(["src_file", "src_line"])
    delay = F.datediff(F.to_date("received_at"), F.col("order_date"))
    return unique.where(delay > on_time_days).select(
        "order_id", "order_date", "customer_id", "product_id", "sales", "src_file", "src_line",
        "received_at", delay.cast("int").alias("delay_days"))
