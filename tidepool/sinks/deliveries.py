"""Deliveries to an outside receiver: a write becomes visible whole, or not at all.

``Deliveries`` is a Spark data source.  Each task streams its rows into a file
of its own; the receiver's list of files grows only when all tasks of the
write have succeeded, in one step.  What a failed task, or a failed write, had
written by then is deleted, and never was on the list.

    spark.dataSource.register(Deliveries)
    rows.write.format("deliveries").option("path", ...).option("by", "date").mode("append").save()
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from tidepool.session import full_path
from tidepool.sinks.chunked import file_system

LIST_SCHEMA = "file string, rows long, deliveries array<string>"


@dataclass
class Written(WriterCommitMessage):
    """One task's file: its name, its rows, and the deliveries that it holds rows of."""

    file: str
    rows: int
    deliveries: list[str]


class DeliveryWriter(DataSourceArrowWriter):
    def __init__(self, path: str, by: str) -> None:
        self.path, self.by, self.run = path, by, uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        """Write one task's rows, batch by batch, to a file that no other attempt uses."""
        fs, root = file_system(self.path)
        name, rows, deliveries, out = f"rows/{self.run}/{uuid.uuid4().hex}.parquet", 0, set(), None
        try:
            for batch in iterator:
                if batch.num_rows == 0:
                    continue
                if out is None:
                    fs.create_dir(f"{root}/rows/{self.run}", recursive=True)
                    out = pq.ParquetWriter(f"{root}/{name}", batch.schema, filesystem=fs)
                out.write_batch(batch)
                rows += batch.num_rows
                deliveries.update(map(str, batch.column(self.by).unique().to_pylist()))
        except BaseException:
            if out is not None:
                out.close()
                fs.delete_file(f"{root}/{name}")
            raise
        if out is not None:
            out.close()
        return Written(name, rows, sorted(deliveries))

    def commit(self, messages: list[Written | None]) -> None:
        """Put the files on the receiver's list: one new file, moved into place."""
        lines = [json.dumps(vars(m)) for m in messages if m is not None and m.rows]
        if not lines:
            return
        fs, root = file_system(self.path)
        fs.create_dir(f"{root}/lists", recursive=True)
        with fs.open_output_stream(f"{root}/lists/_{self.run}") as out:
            out.write("\n".join(lines).encode())
        fs.move(f"{root}/lists/_{self.run}", f"{root}/lists/{self.run}.json")

    def abort(self, messages: list[Written | None]) -> None:
        """Delete what the tasks of this write left behind."""
        fs, root = file_system(self.path)
        for message in messages:
            if message is not None and message.rows:
                fs.delete_file(f"{root}/{message.file}")


class Deliveries(DataSource):
    """Options: ``path``, a full path; ``by``, the column whose values name the deliveries."""

    @classmethod
    def name(cls) -> str:
        return "deliveries"

    def writer(self, schema: StructType, overwrite: bool) -> DeliveryWriter:
        if overwrite:
            raise ValueError("deliveries are only ever added; write with mode 'append'")
        return DeliveryWriter(self.options["path"], self.options["by"])


def create_receiver(spark: SparkSession, path: str) -> None:
    """Lay out a receiver without deliveries."""
    spark.createDataFrame([], LIST_SCHEMA).write.json(f"{path}/lists")


def files(spark: SparkSession, path: str) -> DataFrame:
    """The receiver's list of files."""
    return spark.read.schema(LIST_SCHEMA).json(f"{path}/lists")


def deliver(df: DataFrame, path: str, by: str, source: type[Deliveries] = Deliveries) -> None:
    """Deliver the rows of ``df`` whose value in ``by`` names no delivery that the receiver has.

    All of them become visible together.  Rows of one delivery are written
    together, those of a large one by several tasks.  Rows without a value in
    ``by`` form the delivery ``None``.
    """
    spark = df.sparkSession
    done = [r.name for r in files(spark, path).select(F.explode("deliveries").alias("name")).distinct().collect()]
    new = df.where(~F.coalesce(F.col(by).cast("string"), F.lit("None")).isin(done))
    spark.dataSource.register(source)
    new.hint("rebalance", by).write.format("deliveries").option("path", full_path(spark, path)).option("by", by).mode("append").save()


def received(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows that the receiver holds: those of the files on its list."""
    names = [f"{path}/{r.file}" for r in files(spark, path).select("file").collect()]
    return spark.read.schema(schema).parquet(*names) if names else spark.createDataFrame([], schema)
