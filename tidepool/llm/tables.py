"""Intermediate tables in the shared folder, and their lifetime."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and return a read of it.

    The written table cuts lineage and outlives lost executors.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame, path: str) -> None:
    """Remove an intermediate table that the same run wrote to ``path``."""
    spark = df.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
