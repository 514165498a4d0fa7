"""Bounded-chunk writes to an external target, one connection per task.

Each task opens one connection, streams its slice of the data through it in
chunks of at most ``chunk_size`` rows, closes it, and yields one receipt per
chunk.  Arrow batches carry the rows, so no per-row Python call is made.
A retried task rewrites the same (slice, chunk) names, so targets that key
chunks by those names stay free of duplicates.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

RECEIPT_SCHEMA = "slice_id int, chunk_index int, n long"


def file_system(path: str):
    """The pyarrow file system of a full path (see ``session.full_path``), and the path in it.

    Plain paths are refused: they would name the disk of whichever machine
    runs the task.
    """
    from pyarrow import fs

    scheme, found, rest = path.partition(":")
    if not found:
        raise ValueError(f"{path} names no store; give a full path such as file:/... or hdfs://...")
    return (fs.LocalFileSystem(), f"/{rest.lstrip('/')}") if scheme == "file" else fs.FileSystem.from_uri(path)


class FolderConnection:
    """Writes each chunk as one Parquet file named by slice and chunk, through pyarrow's filesystems.

    A chunk is written to a temporary name and then moved into place, so a
    retried task replaces its chunk instead of leaving a partial or second
    copy.  ``folder`` is a full path, with the scheme of its store.
    """

    def __init__(self, folder: str):
        self.fs, self.root = file_system(folder)

    def write(self, slice_id: int, chunk_index: int, chunk: pd.DataFrame) -> None:
        import pyarrow as pa
        import pyarrow.parquet as pq

        folder = f"{self.root}/slice={slice_id:05d}"
        path = f"{folder}/chunk={chunk_index:06d}.parquet"
        tmp = f"{folder}/_tmp-{chunk_index:06d}-{uuid.uuid4().hex}"
        self.fs.create_dir(folder, recursive=True)
        pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), tmp, filesystem=self.fs)
        self.fs.move(tmp, path)

    def close(self) -> None:
        pass


def export_in_chunks(
    df: DataFrame, open_connection: Callable[[], object], chunk_size: int = 1000
) -> DataFrame:
    """Write ``df`` through per-task connections; return one receipt per chunk.

    ``open_connection`` runs once per task on the executor and returns an
    object with ``write(slice_id, chunk_index, pandas_df)`` and ``close()``.
    The returned DataFrame performs the writes when evaluated, so evaluate it
    once (for example by writing the receipts).
    """
    if chunk_size < 1:
        raise ValueError("chunk_size must be at least 1")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        slice_id = ctx.partitionId() if ctx else 0
        conn = open_connection()
        receipts = []
        pending: list[pd.DataFrame] = []
        pending_rows = 0
        chunk_index = 0
        try:
            for batch in batches:
                start = 0
                while start < len(batch):
                    take = min(chunk_size - pending_rows, len(batch) - start)
                    pending.append(batch.iloc[start : start + take])
                    pending_rows += take
                    start += take
                    if pending_rows == chunk_size:
                        conn.write(slice_id, chunk_index, pd.concat(pending, ignore_index=True))
                        receipts.append((slice_id, chunk_index, pending_rows))
                        chunk_index += 1
                        pending, pending_rows = [], 0
            if pending_rows:
                conn.write(slice_id, chunk_index, pd.concat(pending, ignore_index=True))
                receipts.append((slice_id, chunk_index, pending_rows))
        finally:
            conn.close()
        yield pd.DataFrame(receipts, columns=["slice_id", "chunk_index", "n"]).astype(
            {"slice_id": "int32", "chunk_index": "int32", "n": "int64"}
        )

    return df.mapInPandas(run, RECEIPT_SCHEMA)
