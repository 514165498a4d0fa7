"""Whitening of embedding vectors, every distinct vector once.

Vectors are put on a grid, and equal ones are grouped with their count.  The
covariance is a weighted sum over the distinct vectors, each weighted by its
copies or by one; the distinct vectors are projected on its components, and
the results are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import store
from tidepool.session import run_folder

STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: Components whose variance is below this share of the largest hold rounding errors only.
LEAST_VARIANCE = 1e-12
_LONGEST = np.iinfo(np.int64).max


def on_grid(vectors: DataFrame, steps: int = STEPS, offset: int = OFFSET) -> DataFrame:
    """``vec_id`` and ``x``, each component c of ``embedding`` as the integer floor(steps * c) + offset.

    Vectors that are null or empty, or hold nulls or values that are not
    finite, are left out.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where((F.size("embedding") > 0) & usable).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * steps) + F.lit(offset).cast("long")).alias("x")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Total weight and weighted sum of ``vector`` by dimension, exact for integers."""
    rows = (
        vectors.select("weight", F.posexplode("vector").alias("place", "value"))
        .groupBy("place").agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("value")).alias("total"))
        .orderBy("place").toArrow()
    )
    return (rows["n"][0].as_py() if rows.num_rows else 0), rows["total"].to_numpy()


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Weighted covariance of ``vector``, centred before multiplying, with divisor ``n``."""
    size = len(sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = (n * _matrix(batch.column("vector")) - sums) / n
            total += centred.T @ (centred * batch.column("weight").to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("weight", "vector").mapInArrow(products, "cell long, value double")
    return cells.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toArrow()["value"].to_numpy().reshape(size, size) / n


def _squared_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over dimensions of (n * x - sums)^2, exact at any size."""
    apart = n * x - sums
    if float(np.abs(apart).max(initial=0)) ** 2 * len(sums) < _LONGEST:
        return pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    wide = apart.astype(object)
    return pa.array((wide * wide).sum(axis=1).tolist(), pa.decimal128(38, 0))


def whiten(grid: DataFrame, components: int = COMPONENTS, weight_copies: bool = True) -> DataFrame:
    """Whitened components of every row of ``grid`` (``vec_id``, ``x``: arrays of long).

    One row per input row and component: ``component`` from 1 by falling
    variance, ``whitened`` (centred, projected, scaled to unit variance),
    ``explained`` (the component's share of all variance), ``n`` (weight of the
    fit), ``deviation`` (exact sum over dimensions of (n * x - sum)^2) and
    ``identity_error`` (how far the covariance of all results is from the
    identity, at most, measured on them).

    The fit weights each distinct vector by its copies, or by one.  Components
    without variance are left out, so equal vectors alone, or an empty table,
    give no rows.  Vectors of another length than the most frequent one take
    no part.  Repeated rows and rows without an id are rows like others.
    """
    spark = grid.sparkSession
    folder = run_folder(spark, "whitening")
    weight = F.count("*") if weight_copies else F.lit(1).cast("long")
    distinct = store(grid.groupBy(F.col("x").alias("vector")).agg(weight.alias("weight")), f"{folder}/distinct")
    sizes = distinct.groupBy(F.size("vector").alias("size")).agg(F.sum("weight").alias("n")).orderBy(F.desc("n"), "size").first()
    distinct = distinct.where(F.size("vector") == (sizes["size"] if sizes else 0))
    n, sums = _sums(distinct)
    values, vectors = np.linalg.eigh(_covariance(distinct, n, sums)) if n else (np.zeros(0), np.zeros((0, 0)))
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > LEAST_VARIANCE * values.max(initial=0)]
    scaled = vectors[:, order] / np.sqrt(values[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"))
            found = (n * x - sums) / n @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("weight"), lists, _squared_deviation(x, n, sums)],
                names=["key", "weight", "vector", "deviation"],
            )

    # Two independent 64-bit hashes stand for a vector in the join back.
    def key(x: str):
        return F.struct(F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"))

    schema = "key struct<a: long, b: long>, weight long, vector array<double>, deviation decimal(38, 0)"
    results = distinct.select(key("vector").alias("key"), "weight", "vector").mapInArrow(project, schema)
    error = 0.0
    if len(order):
        error = float(np.abs(_covariance(results, *_sums(results)) - np.eye(len(order))).max())
    shares = F.array(*(F.lit(float(v / values.sum())) for v in values[order])).cast("array<double>")
    return (
        grid.select("vec_id", key("x").alias("key")).join(results.drop("weight"), "key")
        .select("vec_id", "deviation", F.posexplode("vector").alias("place", "whitened"))
        .select(
            "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
            F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``embeddings`` table in up to 32 whitened components."""
    found = whiten(on_grid(spark.read.parquet(f"{base_dir}/embeddings.parquet")))
    # Null where the exact value is beyond a long.
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
