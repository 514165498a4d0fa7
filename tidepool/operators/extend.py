"""Running user code inside Spark plans, always on Arrow batches.

These are the extension points for logic that built-in expressions cannot
state.  Each one hands Python whole pandas or Arrow batches (never one row
per call) and keeps Spark in charge of partitioning:

* :func:`map_values`   - a one-to-one function of columns (pandas UDF).
* :func:`flat_map`     - zero or more output rows per input row.
* :func:`map_with_setup` - per-task setup (a connection, a model) then batches.
* :func:`map_batches`  - batches of a bounded number of rows.
* :func:`bundles`      - one output row per bounded bundle of input rows.
* :func:`per_key`      - user code on all rows of a key (grouped map).
* :func:`compose`      - several steps packaged as one reusable step.
* :func:`stamp_parameter` - a run-time argument added to every row.

Prefer built-in functions whenever they can express the work; they stay
in the JVM and in generated code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


def map_values(fn: Callable[..., pd.Series], return_type: str, *cols) -> Column:
    """A column computed by ``fn`` on pandas Series of ``cols`` (one call per Arrow batch)."""
    udf = F.pandas_udf(fn, return_type)
    return udf(*[F.col(c) if isinstance(c, str) else c for c in cols])


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: str) -> DataFrame:
    """Rows produced by ``fn`` for each input row (as a dict); zero or more per row."""
    out_schema = _parse_datatype_string(schema)
    names = out_schema.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [out for rec in batch.to_dict("records") for out in fn(rec)]
            yield pd.DataFrame(rows, columns=names)

    return df.mapInPandas(run, out_schema)


def map_with_setup(
    df: DataFrame,
    setup: Callable[[], object],
    fn: Callable[[object, pd.DataFrame], pd.DataFrame],
    schema: str,
    teardown: Callable[[object], None] | None = None,
) -> DataFrame:
    """Call ``setup()`` once per task, then ``fn(state, batch)`` for every pandas batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup()
        try:
            for batch in batches:
                yield fn(state, batch)
        finally:
            if teardown is not None:
                teardown(state)

    return df.mapInPandas(run, schema)


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str, max_rows: int) -> DataFrame:
    """Call ``fn`` on batches of at most ``max_rows`` rows; every row is in exactly one batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), max_rows):
                yield fn(batch.iloc[start : start + max_rows])

    return df.mapInPandas(run, schema)


def bundles(df: DataFrame, max_rows: int = 10_000, out: str = "rows") -> DataFrame:
    """One row per bundle of at most ``max_rows`` input rows: slice, bundle index, size and the rows.

    Bundles never cross task boundaries; flattening ``out`` gives the input back.
    """
    row_type = df.schema
    schema = StructType.fromJson(
        {
            "type": "struct",
            "fields": [
                {"name": "slice_id", "type": "integer", "nullable": False, "metadata": {}},
                {"name": "bundle_index", "type": "integer", "nullable": False, "metadata": {}},
                {"name": "n", "type": "long", "nullable": False, "metadata": {}},
                {"name": out, "type": {"type": "array", "elementType": row_type.jsonValue(), "containsNull": False},
                 "nullable": False, "metadata": {}},
            ],
        }
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        slice_id = ctx.partitionId() if ctx else 0
        index = 0
        for batch in batches:
            for start in range(0, batch.num_rows, max_rows):
                part = batch.slice(start, max_rows)
                rows = pa.StructArray.from_arrays(part.columns, fields=list(part.schema))
                nested = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([slice_id], pa.int32()),
                        pa.array([index], pa.int32()),
                        pa.array([part.num_rows], pa.int64()),
                        nested,
                    ],
                    names=["slice_id", "bundle_index", "n", out],
                )
                index += 1

    return df.mapInArrow(run, schema)


def per_key(df: DataFrame, key, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``fn`` on all rows of each key as one pandas DataFrame (Spark's grouped map).

    One key's rows are one task's input, so use this only where a key's rows
    are bounded; aggregate-based operators handle unbounded keys.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).applyInPandas(fn, schema)


def compose(*steps: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Package ``steps`` as one step for ``df.transform``."""

    def run(df: DataFrame) -> DataFrame:
        for step in steps:
            df = df.transform(step)
        return df

    return run


def stamp_parameter(df: DataFrame, name: str, value) -> DataFrame:
    """Add a run-time argument as a literal column on every row."""
    return df.withColumn(name, F.lit(value))
