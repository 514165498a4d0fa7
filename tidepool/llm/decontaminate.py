"""Benchmark decontamination with suffix arrays over the training text.

Each shard of documents gets a suffix array of its words, ordered by their
first ``window`` words.  Every benchmark suffix is found in it by binary
search; neighbouring hits join into longest verbatim matches with their places
in document and benchmark item.

The benchmark is read in blocks of a stated number of words, each broadcast and
searched in turn, so that what is broadcast stays bounded however large the
benchmark is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tidepool.llm.tables import store
from tidepool.llm.words import ALPHANUMERIC, hash_words, mix, text_chunks
from tidepool.session import run_folder

WINDOW_WORDS = 10
#: Text in one suffix array, and benchmark text in one broadcast.
SHARD_BYTES, BLOCK_BYTES = 4 << 20, 32 << 20

MATCH = "struct<item_id: string, start: long, item_start: long, length: long>"


def suffix_array(codes: np.ndarray, window: int) -> np.ndarray:
    """Positions of ``codes`` ordered by the ``window`` codes from each on.

    Prefix doubling: positions ranked by k codes are ranked by 2k codes from
    pairs of ranks; only those still tied are sorted again.  The end of the
    array sorts first.
    """
    pair = codes.astype(np.uint64) << np.uint64(32)
    pair[:-1] |= codes[1:].astype(np.uint64)
    order = np.argsort(pair)
    known = 2
    ordered = pair[order]
    while True:
        new = np.ones(len(order), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        if known >= window or new.all():
            return order
        group = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        ranks = np.zeros(len(order) + known, np.uint64)
        ranks[order] = group + 1
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots = np.flatnonzero(tied)
        places = order[slots]
        keys = ranks[places] << np.uint64(32) | ranks[places + known]
        again = np.argsort(keys)
        ordered = (group + 1).astype(np.uint64) << np.uint64(32)
        ordered[slots] = keys[again]
        order[slots] = places[again]
        known *= 2


def search(
    codes: np.ndarray, order: np.ndarray, sought: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The run of ``order`` whose suffixes begin like ``sought`` from each of ``starts`` on, for so many codes, as (first, after last)."""
    width = lengths.max(initial=0)
    padded = np.concatenate([codes, np.zeros(width, codes.dtype)])

    def bound(above_equal: bool) -> np.ndarray:
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            before = np.full(open_.size, above_equal)
            undecided, at = np.arange(open_.size), order[middle]
            for i in range(width):
                undecided = undecided[lengths[open_[undecided]] > i]
                if not undecided.size:
                    break
                own, wanted = padded[at[undecided] + i], sought[starts[open_[undecided]] + i]
                before[undecided] = np.where(own == wanted, above_equal, own < wanted)
                undecided = undecided[own == wanted]
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        return low

    return bound(False), bound(True)


class Benchmark:
    """Words of benchmark items and the windows that start in them; with ``distinct``, equal windows only once."""

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int, distinct: bool = False) -> None:
        column = pa.array(texts, pa.string())
        hashes, starts, total = [np.zeros(0, np.uint64)], [], 0
        for _, _, data, offsets in text_chunks(column):
            words, first = hash_words(data, offsets, ALPHANUMERIC)
            hashes.append(words)
            starts.append(first[:-1] + total)
            total += len(words)
        words = np.concatenate(hashes)
        first = np.concatenate([*starts, [total]]).astype(np.int64)
        sizes = np.diff(first)
        windows = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        self.item_ids = np.array(item_ids, object)
        self.items = np.repeat(np.arange(len(sizes)), windows)
        self.item_starts = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        self.lengths = np.minimum(sizes, window)[self.items]
        self.starts = first[self.items] + self.item_starts
        # Windows overlap, so they are kept as places in the words.
        self.words = np.concatenate([words, np.zeros(window, np.uint64)])
        if distinct:
            sums = self.lengths.astype(np.uint64)
            for i in range(window):
                sums = mix(sums ^ np.where(self.lengths > i, self.words[self.starts + i], np.uint64(0)))
            kept = np.sort(np.unique(sums, return_index=True)[1])
            self.items, self.item_starts, self.lengths, self.starts = (x[kept] for x in (self.items, self.item_starts, self.lengths, self.starts))


def _matches(hashes: np.ndarray, first: np.ndarray, benchmark: Benchmark, window: int) -> tuple[np.ndarray, ...]:
    """Longest matches in one shard as arrays: document, its word, benchmark item, its word, length."""
    documents = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # A gap of code 0 after each document keeps matches inside it.
    codes = np.zeros(len(hashes) + len(first), np.uint32)
    places = np.arange(len(hashes)) + documents
    codes[places] = (hashes >> np.uint64(33)).astype(np.uint32) + np.uint32(1)
    order = suffix_array(codes, window)
    sought = (benchmark.words >> np.uint64(33)).astype(np.uint32) + np.uint32(1)
    low, high = search(codes, order, sought, benchmark.starts, benchmark.lengths)
    counts = high - low
    hit = np.repeat(np.arange(len(counts)), counts)
    at = order[np.arange(len(hit)) - np.repeat(np.cumsum(counts) - counts, counts) + low[hit]]
    full = np.zeros(len(codes) + window, np.uint64)
    full[places] = hashes
    wanted = np.arange(window)
    same = ((full[at[:, None] + wanted] == benchmark.words[benchmark.starts[hit][:, None] + wanted]) | (wanted >= benchmark.lengths[hit][:, None])).all(axis=1)
    hit, at = hit[same], at[same]
    item, item_start, length = benchmark.items[hit], benchmark.item_starts[hit], benchmark.lengths[hit]
    by_diagonal = np.lexsort((at, at - item_start, item))
    item, item_start, at, length = (x[by_diagonal] for x in (item, item_start, at, length))
    begins = np.ones(len(at), bool)
    begins[1:] = (np.diff(item) != 0) | (np.diff(at) != 1) | (np.diff(item_start) != 1)
    begin = np.flatnonzero(begins)
    last = np.append(begin[1:], len(at))[: len(begin)] - 1
    gap_free = np.searchsorted(first + np.arange(len(first)), at[begin], side="right") - 1
    return gap_free, at[begin] - gap_free - first[gap_free], item[begin], item_start[begin], at[last] - at[begin] + length[begin]


def _match_block(block, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    fields = ["item_id", "start", "item_start", "length"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = block.value
        for batch in batches:
            texts = batch.column("text")
            for row, stop, data, offsets in text_chunks(texts, SHARD_BYTES):
                hashes, first = hash_words(data, offsets, ALPHANUMERIC)
                document, start, item, item_start, length = _matches(hashes, first, benchmark, window)
                by_document = np.argsort(document, kind="stable")
                rows = pa.StructArray.from_arrays(
                    [
                        pa.array(benchmark.item_ids[item[by_document]], pa.string()),
                        *(pa.array(x[by_document], pa.int64()) for x in (start, item_start, length)),
                    ],
                    names=fields,
                )
                ends = np.searchsorted(document[by_document], np.arange(stop - row + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(row, stop - row), pa.array(np.diff(first)), pa.ListArray.from_arrays(ends.astype(np.int32), rows)],
                    names=["row", "n_words", "matches"],
                )

    return run


def _match_rows(docs: DataFrame, columns: list[str], benchmark: DataFrame, window: int, distinct: bool = False) -> DataFrame:
    """``row`` (a struct of ``columns``), ``n_words`` and ``matches`` of every row of ``docs``.

    With ``distinct``, a window that many items share is matched with one of them only.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    n_blocks = max(1, -(-size // BLOCK_BYTES))
    text = F.col("text").cast("string").alias("text")
    if n_blocks == 1:
        texts = docs.select(F.struct(*columns).alias("row"), text)
    else:
        # Ids may repeat or be missing, so what the blocks find is put together by a key of each row's own.
        keyed = docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc"))
        keyed = store(keyed, f"{run_folder(spark, 'decontamination')}/rows")
        texts = keyed.select(F.col("key").alias("row"), F.col("doc.text").cast("string").alias("text"))
    schema = StructType([texts.schema["row"], *DataType.fromDDL(f"n_words long, matches array<{MATCH}>")])
    found = None
    for i in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i).collect()
        block = spark.sparkContext.broadcast(Benchmark([r["item_id"] for r in rows], [r["text"] for r in rows], window, distinct))
        part = texts.mapInArrow(_match_block(block, window), schema)
        found = part if found is None else found.union(part)
    if n_blocks == 1:
        return found
    found = found.groupBy("row").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return keyed.join(found.withColumnRenamed("row", "key"), "key").select(
        F.struct(*(F.col("doc")[c].alias(c) for c in columns)).alias("row"), "n_words", "matches"
    )


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find every verbatim match of ``window`` words or more with a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of digits, letters and
    non-ASCII characters with A-Z read as a-z.  An item of fewer words matches
    as a whole.  Returns ``doc_id``, ``n_words`` and ``matches`` (item, first
    word in document and item, number of words), one row per document.

    Null and empty texts have no words and no matches; repeated documents or
    items are each matched; an empty benchmark matches nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _match_rows(docs, ["doc_id"], benchmark, window).select("row.doc_id", "n_words", "matches")


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: words, words inside matches, and the benchmark items that occur.

    ``items_sha256`` digests the ids of these items, sorted as text and joined
    by commas; a null id counts as the text ``null``.
    """
    covered = F.aggregate(
        F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end")))),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total")),
        lambda seen, m: F.struct(
            F.greatest(seen["end"], m["end"]).alias("end"),
            (seen["total"] + F.greatest(F.lit(0).cast("long"), m["end"] - F.greatest(seen["end"], m["start"]))).alias("total"),
        ),
        lambda seen: seen["total"],
    )
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: F.coalesce(m["item_id"], F.lit("null")))))
    return (
        benchmark_matches(docs, benchmark, window)
        .select("doc_id", "n_words", covered.alias("n_hit"), items.alias("items"), "matches")
        .select(
            "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
            "matches",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the documents that hold a verbatim match with a benchmark item."""
    return _match_rows(docs, docs.columns, benchmark, window, distinct=True).where(F.size("matches") == 0).select("row.*")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contamination of the ``documents`` table with the ``benchmark`` table."""
    return contamination_report(
        spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet")
    )
