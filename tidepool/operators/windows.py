"""Event-time windows over batch DataFrames: tumbling, sliding and gap sessions.

The same window expressions are used by the streaming jobs, so a stream's
final result and the batch result over the same records agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators import sessions as S


def _interval(text: str) -> Column:
    return F.expr(f"INTERVAL {text}")


def gap_sessions(
    df: DataFrame,
    key: str,
    time_col: str,
    gap: str,
    value: str | None = None,
    values_out: str = "values",
    bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS,
    distinct: bool = False,
) -> DataFrame:
    """Group each key's events into sessions that close after ``gap`` of inactivity.

    An event at t covers [t, t + gap); covers that overlap merge and covers
    that only touch do not, so two events exactly ``gap`` apart fall in
    different sessions.  Output per session: ``session_start`` (first t),
    ``session_end`` (last t + gap), ``n`` and, with ``value``, the ascending
    non-null values.  Built on the bucketed run labelling, so a hot key is
    spread over many tasks.
    """
    rows = df.withColumn("_cover_end", F.col(time_col) + _interval(gap))
    cols = [key, time_col, "_cover_end"] + ([value] if value else [])
    rows = rows.select(*cols)
    labeled = S.label_runs(
        rows, key, [time_col, "_cover_end"] + ([value] if value else []),
        start=time_col, end="_cover_end", bucket_seconds=bucket_seconds, distinct=distinct, breaks=S.past_end,
    )
    aggs = [
        F.min(time_col).alias("session_start"),
        F.max("_cover_end").alias("session_end"),
        F.count(F.lit(1)).cast("int").alias("n"),
    ]
    if value:
        aggs.append(F.sort_array(F.collect_list(value)).alias(values_out))
    return labeled.groupBy(key, "session_number").agg(*aggs)


def tumbling_counts(df: DataFrame, time_col: str, size: str, *keys: str) -> DataFrame:
    """Rows per epoch-aligned, half-open window of ``size`` (and ``keys``)."""
    w = F.window(time_col, size)
    return df.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "count"
    )


def sliding_counts(df: DataFrame, time_col: str, size: str, slide: str, *keys: str) -> DataFrame:
    """Rows per epoch-aligned sliding window; each row counts in size/slide windows."""
    w = F.window(time_col, size, slide)
    return df.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "count"
    )


def running_max(df: DataFrame, keys, order: str, value: str, out: str, width: int, before: int = 0) -> DataFrame:
    """Add the largest ``value`` among a key's rows up to each row's ``order`` minus ``before``.

    ``order`` is a whole number.  Each key's rows are cut into buckets of
    ``width``; windows run inside buckets, and what earlier buckets reached is
    carried over from one row per bucket, so that a key with very many rows is
    spread over tasks.
    """
    keys = list(keys)
    cut = df.withColumn("_bucket", F.floor(F.col(order) / width))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, -before)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = cut.groupBy(*keys, "_bucket").agg(F.max(value).alias("_top")).select(
        *keys, "_bucket", F.max("_top").over(earlier).alias("_carried")
    )
    return (
        cut.withColumn("_own", F.max(value).over(in_bucket)).join(carried, [*keys, "_bucket"])
        .withColumn(out, F.greatest("_own", "_carried")).drop("_bucket", "_own", "_carried")
    )
