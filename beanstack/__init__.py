"""Coffee-sales warehousing and data mining on Apache Spark.

The package cleans raw order, customer and product exports, builds and validates a
star schema, and mines the resulting sales view (customer segments, basket rules,
a type classifier and a sales regression).  Everything runs as Spark DataFrame and
MLlib jobs so the same code serves a laptop and a large cluster.

Layout:

* ``functions``  -- column expressions (parsing, rounding, calendar, code maps)
* ``sources``    -- raw readers and the versioned Parquet warehouse store
* ``operators``  -- DataFrame -> DataFrame building blocks
* ``plans``      -- whole jobs (warehouse load, mining run) and one function per
                    published result, each taking ``(spark, raw_dir)``
* ``streaming``  -- Structured Streaming loads and running totals
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
