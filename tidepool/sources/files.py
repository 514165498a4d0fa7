"""File readers: text lines, CSV with a declared schema, SQL files with bound parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, pattern: str, skip_header: bool = False) -> DataFrame:
    """One row per line (column ``line``) of the files matching ``pattern``.

    With ``skip_header`` the first line of every file is dropped.  Files are
    still split and read in parallel: the header is the first row read from
    the split that starts at byte 0 of its file, and a split is read in
    order by one task.
    """
    df = spark.read.text(pattern).select(F.col("value").alias("line"))
    if not skip_header:
        return df
    numbered = df.select(
        "line",
        "_metadata.file_path",
        (F.col("_metadata.file_block_start") == 0).alias("_head_split"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    first = numbered.where("_head_split").groupBy("file_path").agg(F.min("_pos").alias("_first"))
    return numbered.join(first, "file_path", "left").where(
        F.col("_first").isNull() | (F.col("_pos") != F.col("_first"))
    ).select("line")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    header: bool = False,
    null_value: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """CSV files under ``path`` with a declared schema (no inference).

    ``strict`` fails the read on a malformed line instead of setting its
    fields to NULL.
    """
    reader = spark.read.schema(schema).option("header", str(header).lower()).option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


class MissingSqlParameter(KeyError):
    """A named parameter used by a SQL file was not supplied."""


def run_sql_file(spark: SparkSession, path: str, **params) -> DataFrame:
    """Run the SQL in ``path`` with ``:name`` parameters bound as typed values.

    A missing file raises ``FileNotFoundError``; a parameter the SQL names
    but the call does not supply raises :class:`MissingSqlParameter`.  Table
    names are bound with ``IDENTIFIER(:name)`` in the SQL text.
    """
    import re

    if not os.path.exists(path):
        raise FileNotFoundError(path)
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    names = set(re.findall(r"(?<![:\w]):([A-Za-z_]\w*)", text))
    missing = sorted(names - set(params))
    if missing:
        raise MissingSqlParameter(", ".join(missing))
    return spark.sql(text, args={k: v for k, v in params.items() if k in names})
