"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beanstack.session import run_folder


def saved(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The written table cuts the lineage: later steps, and retries after a lost executor, start
    from files instead of repeating the work, and every reader sees the same rows.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
