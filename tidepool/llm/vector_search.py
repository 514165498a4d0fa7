"""Nearest neighbours by cosine with a forest of hash prefixes.

The vectors are indexed in shards.  Each tree of a shard's forest is a sorted
array of long hash strings, one bit per random hyperplane.  A query finds the
longest prefix it shares with any string in each tree, then all trees ascend
together to shorter prefixes until enough candidates have been met; these are
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TREES, HASH_BITS = 128, 32
#: Share of a shard's distinct vectors to meet before a query stops ascending.
CANDIDATE_SHARE = 0.25
SHARD_ROWS, QUERY_BLOCK_ROWS = 1 << 14, 1 << 15


class PrefixForest:
    """Sorted hash strings of unit vectors in every tree."""

    def __init__(self, units: np.ndarray) -> None:
        self.planes = np.random.default_rng(0).standard_normal((units.shape[1], TREES * HASH_BITS)).astype(np.float32)
        codes = self.hash(units)
        self.orders = np.argsort(codes, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(codes, self.orders.T, axis=0).T.copy()

    def hash(self, units: np.ndarray) -> np.ndarray:
        """One hash string per vector and tree."""
        weights = np.uint64(1) << np.arange(HASH_BITS - 1, -1, -1, dtype=np.uint64)
        parts = [
            ((units[i : i + 512].astype(np.float32) @ self.planes > 0).reshape(-1, TREES, HASH_BITS) * weights).sum(axis=2, dtype=np.uint64)
            for i in range(0, len(units), 512)
        ]
        return np.concatenate(parts)

    def candidates(self, codes: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query, a mask of the vectors met while ascending."""
        # Number of vectors under each prefix length, for all queries and trees.
        low = np.empty((HASH_BITS + 1, *codes.shape), np.int64)
        high = np.empty_like(low)
        for length in range(HASH_BITS + 1):
            rest = np.uint64(HASH_BITS - length)
            first = codes >> rest << rest
            last = first + (np.uint64(1) << rest)
            for tree in range(TREES):
                low[length, :, tree] = np.searchsorted(self.sorted[tree], first[:, tree])
                high[length, :, tree] = np.searchsorted(self.sorted[tree], last[:, tree])
        for query in range(len(codes)):
            met = np.zeros(self.orders.shape[1], bool)
            sizes = (high[:, query] - low[:, query]).sum(axis=1)
            # Fewer hits in all trees together than wanted cannot be enough.
            length = max(int((sizes >= wanted).sum()) - 1, 0)
            while True:
                for tree in range(TREES):
                    met[self.orders[tree, low[length, query, tree] : high[length, query, tree]]] = True
                if length == 0 or met.sum() >= wanted:
                    break
                length -= 1
            yield met


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
    """The nearest ``k`` of one shard for each query, itself left out."""
    distinct, group = np.unique(vectors, axis=0, return_inverse=True)
    members = np.lexsort((ids, group))
    starts = np.searchsorted(group[members], np.arange(len(distinct) + 1))
    lengths = np.linalg.norm(distinct, axis=1)
    forest = PrefixForest(distinct / lengths[:, None])
    wanted = int(np.ceil(CANDIDATE_SHARE * len(distinct))) + k
    found: list[tuple[int, int, float]] = []
    for i in range(0, len(queries), 256):
        part = queries[i : i + 256]
        norms = np.linalg.norm(part, axis=1)
        codes = forest.hash(part / norms[:, None])
        for query_id, query, norm, met in zip(query_ids[i : i + 256], part, norms, forest.candidates(codes, wanted), strict=True):
            at = np.flatnonzero(met)
            scores = distinct[at] @ query / (lengths[at] * norm)
            # One more than k vectors, and one more than k rows of each: the query may be among them.
            border = np.partition(scores, -(k + 1))[-(k + 1)] if len(scores) > k + 1 else -np.inf
            near = scores >= border
            own = [
                (vec_id, score)
                for place, score in zip(at[near], scores[near], strict=True)
                for vec_id in ids[members[starts[place] : min(starts[place + 1], starts[place] + k + 1)]]
                if vec_id != query_id
            ]
            own.sort(key=lambda x: (-x[1], x[0]))
            found += ((query_id, vec_id, score) for vec_id, score in own[:k])
    columns = list(zip(*found, strict=True)) or [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
        names=["query_id", "vec_id", "score"],
    )


def nearest_vectors(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``index`` for every row of ``queries`` (``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    cosine in double precision; ties go to the smaller id.  A row is no
    neighbour of the query with its own id.  Vectors that are null, empty,
    zero, or hold nulls or values that are not finite take no part, nor do
    index vectors of another length than the query's.  Repeated rows count once.

    Queries are broadcast in blocks of about QUERY_BLOCK_ROWS, each searched in
    all shards; only the best ``k`` of a shard leave their task.
    """
    spark = index.sparkSession
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    index, queries = index.select(columns).dropna(), queries.select(columns).dropna()
    blocks = max(1, -(-queries.count() // QUERY_BLOCK_ROWS))
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        usable, vectors = _by_length(rows["vec_id"].combine_chunks(), rows["embedding"].combine_chunks())
        shared = spark.sparkContext.broadcast((usable, vectors))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, queries = shared.value
            for shard in _shards(batches):
                ids, vectors = _by_length(shard.column("vec_id"), shard.column("embedding"))
                for length in ids.keys() & query_ids.keys():
                    yield _search(ids[length], vectors[length], query_ids[length], queries[length], k)

        part = index.mapInArrow(run, "query_id long, vec_id long, score double")
        found = part if found is None else found.union(part)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _by_length(ids: pa.Array, column: pa.Array) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """Ids and vectors of the usable rows, by vector length."""
    lengths = np.asarray(column.value_lengths().fill_null(0))
    found_ids, found = {}, {}
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        vectors = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
        usable = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
        if usable.any():
            found_ids[int(length)] = np.asarray(ids)[rows[usable]]
            found[int(length)] = vectors[usable]
    return found_ids, found


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join and cut record batches into shards of about SHARD_ROWS rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for row in range(0, batch.num_rows, SHARD_ROWS):
            part = batch.slice(row, SHARD_ROWS)
            if held and sum(b.num_rows for b in held) + part.num_rows > SHARD_ROWS:
                yield pa.concat_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.concat_batches(held)


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every 50th vector of the ``embeddings`` table."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
