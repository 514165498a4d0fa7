"""Managed tables: drop and recreate, partition, cluster, describe, list.

Tables are external Parquet tables registered in the session catalog, with
their data under a location the caller chooses (normally a run folder under
the shared checkpoint root).  Clustering is done the Spark way: rows are
range-partitioned and sorted on the cluster keys within each partition
before the write, so Parquet min/max statistics let a selective lookup skip
most row groups.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_table(spark: SparkSession, name: str, missing_ok: bool = True) -> None:
    """Drop a table; with ``missing_ok`` an absent table is not an error."""
    spark.sql(f"DROP TABLE {'IF EXISTS ' if missing_ok else ''}{name}")


def clustered(df: DataFrame, partition_cols, cluster_cols, num_partitions: int | None = None) -> DataFrame:
    """Order rows for a clustered write: range-partition, then sort within partitions.

    Range partitioning samples the keys, so a hot key is spread over several
    partitions instead of landing in one.
    """
    keys = [*partition_cols, *cluster_cols]
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def along_curve(df: DataFrame, columns, bits: int = 4) -> Column:
    """A sort key that keeps rows close in all of ``columns`` together, so that each alone finds few row groups.

    Every column is cut into 2^``bits`` ranges of about equal row counts; the
    bits of the range numbers, interleaved, number the cells along a Z-curve.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    key = F.lit(0)
    for place, (column, borders) in enumerate(zip(columns, df.approxQuantile(list(columns), shares, 0.1 / (1 << bits)), strict=True)):
        cell = reduce(add, [(F.col(column) > border).cast("int") for border in sorted(set(borders))], F.lit(0))
        for bit in range(bits):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(cell, bit).bitwiseAND(1), bit * len(columns) + place))
    return key


def _partitioned(df: DataFrame, partition_cols, cluster_cols):
    """A writer of Parquet files that puts each partition's rows together."""
    if cluster_cols:
        df = clustered(df, partition_cols, cluster_cols)
    elif partition_cols:
        df = df.hint("rebalance", *partition_cols)
    writer = df.write.format("parquet")
    return writer.partitionBy(*partition_cols) if partition_cols else writer


def write_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    location: str,
    partition_cols=(),
    comment: str | None = None,
    cluster_cols=(),
    mode: str = "overwrite",
) -> None:
    """Drop ``name`` if present, write ``df`` to ``location`` and register it.

    ``cluster_cols`` stores rows of each partition sorted on those keys.
    Rows are grouped by partition before the write, large partitions over
    several tasks, so that no task writes a small file into each of them.
    """
    drop_table(spark, name)
    _partitioned(df, partition_cols, cluster_cols).mode(mode).option("path", location).saveAsTable(name)
    if comment:
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('comment' = {_quote(comment)})")


def write_ranged_table(
    spark: SparkSession, df: DataFrame, name: str, location: str, column: str, comment: str | None = None, cluster_cols=(),
    row_group_bytes: int = 128 << 20,
) -> None:
    """Store ``df`` under the new folder ``location``, readable only by a range of ``column``.

    The rows are partitioned by ``column`` and registered as a table function:
    ``SELECT * FROM name(low, high)`` reads the partitions from low to high,
    both inclusive.  No table of that name exists, so a query without a range
    fails, in SQL as in Python.  Rows without a value in ``column`` are in no
    range.  A table or function of the same name is dropped first.
    ``cluster_cols`` (names or sort keys such as :func:`along_curve`) order
    the rows of each partition.
    """
    drop_table(spark, name)
    spark.sql(f"DROP FUNCTION IF EXISTS {name}")
    _partitioned(df, [column], cluster_cols).option("parquet.block.size", row_group_bytes).save(location)
    kinds = {f.name: f.dataType.simpleString() for f in df.schema}
    rows = f"SELECT {', '.join(f'`{c}`' for c in kinds)} FROM parquet.`{location}` WHERE `{column}` BETWEEN low AND high"
    if spark.read.schema(df.schema).parquet(location).isEmpty():
        # There is no file to read a schema from.
        rows = f"SELECT {', '.join(f'CAST(NULL AS {kind})' for kind in kinds.values())} WHERE false"
    spark.sql(
        f"CREATE FUNCTION {name}(low {kinds[column]}, high {kinds[column]}) "
        f"RETURNS TABLE ({', '.join(f'`{c}` {kind}' for c, kind in kinds.items())}) COMMENT {_quote(comment or '')} RETURN {rows}"
    )


def insert_rows(spark: SparkSession, table: str, columns, rows) -> None:
    """Insert literal rows by column name (``INSERT INTO t (cols) VALUES ...``), values bound as parameters."""
    cols = list(columns)
    params = {}
    groups = []
    for i, row in enumerate(rows):
        names = []
        for j, value in enumerate(row):
            params[f"v{i}_{j}"] = value
            names.append(f":v{i}_{j}")
        groups.append("(" + ", ".join(names) + ")")
    if groups:
        spark.sql(f"INSERT INTO {table} ({', '.join(cols)}) VALUES {', '.join(groups)}", args=params)


def overwrite_partition(df: DataFrame, location: str, partition_cols) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(location)
    )


def rows_per_partition(table: DataFrame, column: str) -> DataFrame:
    """Row count per value of a partition column; reads only file footers."""
    return table.groupBy(column).count().orderBy(column)


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Tables of ``namespace`` with row count, column count, description and partitioning.

    Temporary views of the session are not tables of the namespace and are left out.

    The per-table counts are Spark jobs over each table; only the catalog
    listing (one entry per table) is read on the Spark driver.
    """
    listing = [t for t in spark.catalog.listTables(namespace) if not t.isTemporary]
    parts = []
    for t in listing:
        full = f"{namespace}.{t.name}"
        df = spark.table(full)
        cols = spark.catalog.listColumns(full)
        partitioned = ",".join(c.name for c in cols if c.isPartition)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(t.name).alias("table_name"),
                "n_rows",
                F.lit(len(df.columns)).cast("int").alias("n_columns"),
                F.lit(t.description).cast("string").alias("description"),
                F.lit(partitioned or None).cast("string").alias("partitioned_by"),
            )
        )
    if not parts:
        return spark.createDataFrame(
            [], "table_name string, n_rows bigint, n_columns int, description string, partitioned_by string"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
