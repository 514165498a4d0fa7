"""Many small batches, each written to a file under its own name.

Spark's own writers create a file of a partitioned folder in several slow steps,
and Spark sizes tasks by bytes, so that one task may get all of many tiny
files.  Here every shuffle partition has its share of the files, and a task
writes them through pyarrow's filesystems.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import full_path
from tidepool.sinks.chunked import file_system


def write_batches(df: DataFrame, folder: str, name: str) -> int:
    """Write the rows of each value of column ``name`` to the Parquet file ``folder``/<value>; returns the number of files.

    Values may hold slashes.  A file is written under a temporary name and then
    moved into place, so a retried task replaces its files.
    """
    target, tasks = full_path(df.sparkSession, folder), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(target)
        files = 0
        for value, pieces in groupby(_runs(batches, name), key=itemgetter(0)):
            _write_file(fs, f"{root}/{value}", (rows for _, rows in pieces))
            files += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    # With a number given, tasks are not merged because their rows are few.
    written = df.repartition(tasks, name).sortWithinPartitions(name).mapInArrow(write, "files long")
    return written.agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


def _runs(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Cut batches sorted by ``name`` where its value changes."""
    for batch in batches:
        runs, rows, start = pc.run_end_encode(batch.column(name)), batch.drop_columns([name]), 0
        for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            yield value, rows.slice(start, end - start)
            start = end


def _write_file(fs, path: str, pieces: Iterator[pa.RecordBatch]) -> None:
    parent = path.rpartition("/")[0]
    part = f"{parent}/_{uuid.uuid4().hex}"
    fs.create_dir(parent, recursive=True)
    first = next(pieces)
    try:
        with pq.ParquetWriter(part, first.schema, filesystem=fs) as out:
            out.write_batch(first)
            for rows in pieces:
                out.write_batch(rows)
    except BaseException:
        fs.delete_file(part)
        raise
    fs.move(part, path)
