"""Periodic ticks: one timestamp per interval, bounded (batch) or unbounded (stream).

Ticks drive work that must happen on a schedule, such as re-reading side
data; the bounded form covers a time span given by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ticks(spark: SparkSession, start: dt.datetime, stop: dt.datetime, interval_seconds: float) -> DataFrame:
    """Timestamps start, start + interval, ... up to and excluding ``stop``, as column ``tick``."""
    step = int(round(interval_seconds * 1_000_000))
    first = int(start.replace(tzinfo=start.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)
    last = int(stop.replace(tzinfo=stop.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)
    n = max(0, -(-(last - first) // step))
    return spark.range(n).select(F.timestamp_micros(F.lit(first) + F.col("id") * F.lit(step)).alias("tick"))


def tick_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """An unbounded stream of ticks (Spark's rate source), column ``tick``."""
    return (
        spark.readStream.format("rate")
        .option("rowsPerSecond", rows_per_second)
        .load()
        .select(F.col("timestamp").alias("tick"), F.col("value").alias("seq"))
    )
