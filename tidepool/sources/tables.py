"""Readers for the raw Parquet tables, one file or folder per table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import use_utc


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_stream_path(base_dir: str, name: str) -> str:
    """Path under which a stream finds table ``name``, stored as one file or as a folder of files.

    File streams take a plain path for a folder; a pattern may match either.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_back(df: DataFrame, path: str) -> DataFrame:
    """What was written of ``df`` to ``path``, with its columns also where no row was."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` under ``base_dir``; project ``columns`` at the scan."""
    use_utc(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


class RangeRequired(ValueError):
    """A read of a table that demands a range came without one."""


#: The range that holds every date with a year of four digits.
ALL_DATES = (dt.date(1000, 1, 1), dt.date.max)


def scan_range(spark: SparkSession, name: str, low, high) -> DataFrame:
    """Rows of the ranged table ``name`` from ``low`` to ``high``, both inclusive.

    The restriction is on the partition column, so the scan reads only the
    folders in the range.  Both bounds must be given.
    """
    if low is None or high is None:
        raise RangeRequired(f"{name} is read by a range; give both bounds")
    return spark.sql(f"SELECT * FROM {name}(:low, :high)", args={"low": low, "high": high})
