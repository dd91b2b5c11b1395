"""Assemble the cleaned inputs, dimensions, fact and view from the raw tables.

:class:`Star` builds each piece on first use, so a job asking only for a
dimension never pays for the fact.  Dense keys are checkpointed as they are
assigned (see :mod:`beanstack.operators.keys`), which also cuts the lineage of
everything built on top of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from beanstack.operators import cleaning, dimensions, fact as fact_ops
from beanstack.sources import raw as raw_io


@dataclass
class RawTables:
    order_lines: DataFrame
    shop_customers: DataFrame
    coffee_products: DataFrame
    country_regions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, raw_dir: str) -> "RawTables":
        return cls(
            raw_io.read_order_lines(spark, raw_dir),
            raw_io.read_customers(spark, raw_dir),
            raw_io.read_products(spark, raw_dir),
            raw_io.read_countries(spark, raw_dir),
        )

    def named(self) -> list[tuple[str, DataFrame]]:
        return [("order_lines", self.order_lines), ("shop_customers", self.shop_customers),
                ("coffee_products", self.coffee_products),
                ("country_regions", self.country_regions)]


class Star:
    """The warehouse tables of one set of raw inputs, built lazily."""

    def __init__(self, raw: RawTables):
        self.raw = raw
        # Exact row counts of the built dimensions, measured while keying them,
        # so joins can choose a broadcast without another counting job.
        self.sizes: dict[str, int] = {}

    def _counted(self, name: str, build) -> DataFrame:
        counts: list[int] = []
        df = build(counts)
        if counts:
            self.sizes[name] = counts[0]
        return df

    @classmethod
    def from_dir(cls, spark: SparkSession, raw_dir: str) -> "Star":
        return cls(RawTables.read(spark, raw_dir))

    # cleaned inputs
    @cached_property
    def typed_lines(self) -> DataFrame:
        """Every raw line typed; ``order_date`` is null where it is unusable.

        Not cached, so each job reads and parses only the columns it uses.
        """
        return cleaning.typed_order_lines(self.raw.order_lines)

    @cached_property
    def clean_lines(self) -> DataFrame:
        return self.typed_lines.where(self.typed_lines["order_date"].isNotNull())

    @cached_property
    def clean_customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw.shop_customers)

    @cached_property
    def clean_products(self) -> DataFrame:
        return cleaning.clean_products(self.raw.coffee_products)

    @cached_property
    def countries(self) -> DataFrame:
        return cleaning.clean_countries(self.raw.country_regions)

    # dimensions
    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._counted("dim_customer",
                             lambda c: dimensions.dim_customer(self.clean_customers, c))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._counted("dim_product",
                             lambda c: dimensions.dim_product(self.clean_products, c))

    @cached_property
    def dim_location(self) -> DataFrame:
        return self._counted("dim_location",
                             lambda c: dimensions.dim_location(self.countries, c))

    @cached_property
    def dim_date(self) -> DataFrame:
        """Distinct order dates; at most one row per calendar day, so it is kept
        in memory and counted once."""
        dates = dimensions.dim_date(self.clean_lines).persist(StorageLevel.MEMORY_AND_DISK)
        self.sizes["dim_date"] = dates.count()
        return dates

    @cached_property
    def dimension_rejects(self) -> DataFrame:
        return dimensions.dimension_rejects(self.clean_customers, self.clean_products,
                                            self.countries)

    # fact and view
    @cached_property
    def keyed_lines(self) -> DataFrame:
        return fact_ops.resolve_line_keys(self.clean_lines, self.dim_customer,
                                          self.dim_product, self.dim_location, self.sizes)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact_ops.fact_sales(self.keyed_lines)

    @cached_property
    def view(self) -> DataFrame:
        return fact_ops.sales_view(self.fact_sales, self.dim_date, self.dim_customer,
                                   self.dim_product, self.dim_location, self.sizes)

    @cached_property
    def line_fact(self) -> DataFrame:
        """The fact without ``sale_id``, which takes no sort and no numbering."""
        return self.keyed_lines.select(*fact_ops.FACT_KEY_ORDER)

    @cached_property
    def line_view(self) -> DataFrame:
        """The view without ``sale_id``, for all that only aggregates."""
        return fact_ops.sales_view(self.line_fact, self.dim_date, self.dim_customer,
                                   self.dim_product, self.dim_location, self.sizes)

    def persisted_view(self) -> DataFrame:
        """The view kept in memory (spilling to disk) for jobs that read it many times."""
        v = self.view
        if not v.storageLevel.useMemory and not v.storageLevel.useDisk:
            v.persist(StorageLevel.MEMORY_AND_DISK)
        return v

    def dimensions(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_customer": self.dim_customer,
                "dim_product": self.dim_product, "dim_location": self.dim_location}
