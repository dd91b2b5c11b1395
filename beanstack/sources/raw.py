"""Readers for the raw exports.

The raw tables arrive either as Parquet tables (one folder or file per table
below a raw folder) or, for order exports, as headed CSV files.  Every business
value is read as text; the cleaners type it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from beanstack.functions.text import null_tokens
from beanstack.schemas import (COUNTRY_COLUMNS, CUSTOMER_COLUMNS, ORDER_CSV_HEADER,
                               ORDER_LINE_SCHEMA, PRODUCT_COLUMNS)

RAW_TABLES = ("order_lines", "shop_customers", "coffee_products", "country_regions")


def table_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Scan one raw table in full."""
    return spark.read.parquet(table_path(raw_dir, name))


def spread(df: DataFrame, *keys: str, min_partitions: int | None = None) -> DataFrame:
    """Hash-partition a scan that yields fewer partitions than the cluster has cores.

    A large table arrives as many files and splits on its own; a table stored as
    one file and row group would otherwise be parsed by a single task.  Hashing
    on the given keys keeps the result deterministic.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, *keys)
    return df


def read_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The order lines, spread over at least as many partitions as there are cores."""
    lines = read_table(spark, raw_dir, "order_lines").select(*ORDER_LINE_SCHEMA.fieldNames())
    return spread(lines, "src_file", "src_line")


def read_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_table(spark, raw_dir, "shop_customers").select(*CUSTOMER_COLUMNS)


def read_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_table(spark, raw_dir, "coffee_products").select(*PRODUCT_COLUMNS)


def read_countries(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_table(spark, raw_dir, "country_regions").select(*COUNTRY_COLUMNS)


def strip_column_names(df: DataFrame) -> DataFrame:
    """Remove white space around every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def read_order_csv(spark: SparkSession, path: str,
                   header: dict[str, str] = ORDER_CSV_HEADER) -> DataFrame:
    """Read a folder tree of headed order export CSV files as text.

    Files may start with a UTF-8 byte-order mark and headers may be padded with
    spaces.  Every column is text; a field that is empty or a missing-value token
    is null; other values are kept byte for byte (no trimming).  ``src_file``
    names the file each row came from, relative to ``path``.
    """
    root = path.rstrip("/")
    root_marker = (root.split("://", 1)[-1] if "://" in root else
                   root[len("file:"):] if root.startswith("file:") else root) + "/"
    raw = (
        spark.read.option("header", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(root)
    )
    raw = strip_column_names(raw)
    missing = [h for h in header if h not in raw.columns]
    if missing:
        raise ValueError(f"order export lacks columns {missing}")
    return raw.select(
        *[null_tokens(F.col(f"`{h}`")).alias(name) for h, name in header.items()],
        F.substring_index(F.input_file_name(), root_marker, -1).alias("src_file"),
    )
