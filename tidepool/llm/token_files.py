"""Token ids of a corpus in compressed binary files, and reading them back.

Texts are tokenized once.  Ids are counted over the whole corpus, and each
document is stored as a block of canonical Huffman code with a checkpoint every
128 ids.  A token folder holds

* ``codebook``: code length of every id (the codes follow from the lengths);
* ``documents``: one row per document in ascending ``doc_id`` order over the
  files: the range it belongs to, number of ids, code and checkpoints.

Both are Parquet, so that files appear only when their task has committed and
the folder may lie in any store that Spark can write.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.huffman import STRIDE, Codebook, code_lengths
from tidepool.llm.tables import discard, store
from tidepool.llm.tokenizing import WordTokenizer
from tidepool.llm.words import text_chunks
from tidepool.session import run_folder

#: Text tokenized at once, and ids coded or decoded at once.
TEXT_BYTES, IDS_AT_ONCE = 4 << 20, 1 << 20

_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process; it keeps its words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose values are the stretches of ``data`` up to each end."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and the offsets of its values."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _runs(sizes: np.ndarray) -> Iterator[slice]:
    """Cut documents into runs of about IDS_AT_ONCE ids."""
    run = (np.cumsum(sizes) - sizes) // IDS_AT_ONCE
    borders = np.flatnonzero(np.diff(run, prepend=-1, append=-1))
    yield from (slice(a, b) for a, b in zip(borders[:-1], borders[1:], strict=True))


def _tokenize(definition, end_id: int, width: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column("text"), TEXT_BYTES):
                ids, sizes = tokenizer.encode(data, offsets)
                ends = np.cumsum(sizes + 1)
                with_end = np.full(int(ends[-1]), end_id, width)
                own = np.ones(len(with_end), bool)
                own[ends - 1] = False
                with_end[own] = ids
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, stop - row), _binary(with_end.view(np.uint8), ends * with_end.itemsize)],
                    names=["doc_id", "ids"],
                )

    return run


def _count(n_ids: int, width: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            data, _ = _values(batch.column("ids"))
            counts += np.bincount(data.view(width), minlength=n_ids)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "count"])

    return run


def _compress(codebook, width: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _values(batch.column("ids"))
            ids, offsets = data.view(width), offsets // np.dtype(width).itemsize
            sizes = np.diff(offsets)
            for rows in _runs(sizes):
                part = ids[offsets[rows.start] : offsets[rows.stop]]
                code, ends, checkpoints = codebook.value.encode(part, sizes[rows])
                stretches = np.cumsum((sizes[rows] + STRIDE - 1) // STRIDE)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(rows.start, rows.stop - rows.start),
                        pa.array(sizes[rows]),
                        _binary(code, ends[1:]),
                        _binary(checkpoints.view(np.uint8), stretches * 4),
                    ],
                    names=["doc_id", "n_tokens", "code", "checkpoints"],
                )

    return run


def _decompress(codebook) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, slice, np.ndarray, np.ndarray]]]:
    def run(batches):
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            code, offsets = _values(batch.column("code"))
            checkpoints, places = _values(batch.column("checkpoints"))
            for rows in _runs(sizes):
                ids = codebook.value.decode(
                    code[offsets[rows.start] : offsets[rows.stop]],
                    offsets[rows] - offsets[rows.start],
                    sizes[rows],
                    checkpoints[places[rows.start] : places[rows.stop]].view(np.int32),
                )
                yield batch, rows, ids, np.cumsum(sizes[rows])

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) into the new token folder ``folder``.

    Every document ends with ``end_id``; null reads as an empty text.  Rows
    without an id come first; rows that repeat an id lie side by side.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    n_ids = max(WordTokenizer(definition).n_ids, end_id + 1)
    width = "<u2" if n_ids <= 1 << 16 else "<u4"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scratch = f"{run_folder(spark, 'tokens')}/ids"
    tokenized = texts.mapInArrow(_tokenize(spark.sparkContext.broadcast(definition), end_id, width), "doc_id long, ids binary")
    tokenized.write.option("compression", "zstd").parquet(scratch)
    ids = spark.read.schema(tokenized.schema).parquet(scratch)

    counts = np.zeros(n_ids, np.int64)
    for row in ids.select("ids").mapInArrow(_count(n_ids, width), "id long, count long").groupBy("id").agg(F.sum("count")).collect():
        counts[row[0]] = row[1]
    lengths = code_lengths(counts)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/codebook")

    n_ranges = max(1, ids.rdd.getNumPartitions())
    borders = sorted(set(ids.approxQuantile("doc_id", [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges))) if n_ranges > 1 else []
    range_id = F.coalesce(F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b < F.col("doc_id"))), F.lit(0)) if borders else F.lit(0)
    coded = ids.mapInArrow(
        _compress(spark.sparkContext.broadcast(Codebook(lengths)), width),
        "doc_id long, n_tokens long, code binary, checkpoints binary",
    )
    (
        coded.withColumn("range_id", range_id.cast("int"))
        .repartitionById(len(borders) + 1, F.col("range_id"))
        .sortWithinPartitions("doc_id", "n_tokens")
        .write.option("compression", "none").parquet(f"{folder}/documents")
    )
    discard(ids, scratch)


def _codebook(spark: SparkSession, folder: str):
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/codebook").first()[0], np.uint8)
    return spark.sparkContext.broadcast(Codebook(lengths))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder back as (``doc_id``, ``ids`` array)."""
    decompress = _decompress(_codebook(spark, folder))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, ids, ends in decompress(batches):
            lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(rows.start, rows.stop - rows.start), lists], names=["doc_id", "ids"]
            )

    return spark.read.parquet(f"{folder}/documents").drop("range_id").mapInArrow(run, "doc_id long, ids array<int>")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a token folder and say where each document lies in the id stream.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit values).
    """
    decompress = _decompress(_codebook(spark, folder))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, ids, ends in decompress(batches):
            data = memoryview(ids.astype("<u4").tobytes())
            begins = np.concatenate([[0], ends[:-1]])
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begins, ends, strict=True)]
            part = batch.slice(rows.start, rows.stop - rows.start)
            yield pa.RecordBatch.from_arrays(
                [part.column("range_id"), part.column("doc_id"), pa.array(ends - begins), pa.array(sums, pa.int64())],
                names=["range_id", "doc_id", "n_tokens", "ids_crc32"],
            )

    stored = spark.read.parquet(f"{folder}/documents")
    index = store(stored.mapInArrow(run, "range_id int, doc_id long, n_tokens long, ids_crc32 long"), f"{folder}/index")
    ranges = index.groupBy("range_id").agg(F.sum("n_tokens").alias("size"))
    before = ranges.select(
        "range_id", (F.sum("size").over(Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("before")
    )
    in_range = Window.partitionBy("range_id").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
    return (
        index.withColumn("through", F.sum("n_tokens").over(in_range)).join(before, "range_id")
        .select("doc_id", (F.col("before") + F.col("through") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
    )


def tokenize_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to a new shared folder and index them from there."""
    spark = docs.sparkSession
    folder = run_folder(spark, "token-files")
    write_tokens(docs, folder, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_index(spark, folder)


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token files of the ``documents`` table, read back as an index."""
    return tokenize_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
