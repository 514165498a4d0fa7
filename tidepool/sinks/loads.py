"""Logs that grow load by load, each load visible whole or not at all.

A folder holds one sub-folder per log and load, and the log ``loads``, whose
entry is written last.  A load without an entry does not count: readers never
see half of one, and one that failed is simply run again under a new number.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class LoadLogs:
    """The logs in ``folder``; ``schemas`` gives the columns of each by name, ``loads`` among them.

    A log named in ``folders`` keeps the rows of each value of that column apart.
    """

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, str], folders: dict[str, str] | None = None) -> None:
        self.spark, self.folder, self.schemas, self.folders = spark, folder, schemas, folders or {}

    def create(self) -> None:
        """Lay out new, empty logs."""
        for log, schema in self.schemas.items():
            self.append(log, 0, self.spark.createDataFrame([], schema))

    def read(self, log: str) -> DataFrame:
        """All rows of ``log`` with their ``load``, those of unfinished loads included."""
        return self.spark.read.schema(f"{self.schemas[log]}, load long").parquet(f"{self.folder}/{log}")

    def read_finished(self, log: str) -> DataFrame:
        """The rows of ``log`` that count, with their ``load``."""
        return self.read(log).join(self.read("loads").select("load").distinct(), "load", "left_semi")

    def new_load(self) -> int:
        """A number above those of all finished loads."""
        last = self.read("loads").agg(F.max("load")).first()[0]
        return max(time.time_ns(), (last or 0) + 1)

    def append(self, log: str, load: int, rows: DataFrame) -> None:
        writer = rows.write.partitionBy(self.folders[log]) if log in self.folders else rows.write
        writer.parquet(f"{self.folder}/{log}/load={load}")

    def finish(self, load: int, **entry) -> None:
        """Make a load count; ``entry`` gives its columns in ``loads``."""
        row = self.spark.range(1).select(*(F.lit(value).alias(name) for name, value in entry.items()))
        self.append("loads", load, row.coalesce(1))


def latest(rows: DataFrame, key: str) -> DataFrame:
    """Of each ``key`` the row of its last load, without ``load``."""
    columns = [c for c in rows.columns if c not in (key, "load")]
    return rows.groupBy(key).agg(F.max_by(F.struct(*columns), "load").alias("row")).select(key, "row.*")
