"""Enrichment joins: dictionary lookups, point-in-time (as-of) lookups, window side lists.

Side tables are broadcast only after their size has been checked against a
bound; beyond it the same plan runs as a shuffle join, where
adaptive execution splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side table, in bytes of its rows as JSON, that is shipped to every task.
BROADCAST_BYTES = 64 << 20


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner", byte_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if its rows take at most ``byte_limit`` bytes."""
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    side = F.broadcast(small) if size <= byte_limit else small
    return big.join(side, on, how)


def latest_versions(versions: DataFrame, key: str, version_time: str, *values: str) -> DataFrame:
    """The newest version of each key (largest ``version_time``); exact repeated rows collapse."""
    newest = F.max_by(F.struct(*values), F.col(version_time))
    return versions.groupBy(key).agg(newest.alias("_v")).select(key, *[F.col(f"_v.{v}").alias(v) for v in values])


def version_lists(versions: DataFrame, key: str, version_time: str, *values: str) -> DataFrame:
    """Per key, its distinct versions as an array sorted by ``version_time``."""
    rec = F.struct(F.col(version_time).alias("_t"), *[F.col(v) for v in values])
    return versions.groupBy(key).agg(F.sort_array(F.collect_set(rec)).alias("_versions"))


def as_of_lookup(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    *values: str,
    byte_limit: int = BROADCAST_BYTES,
) -> DataFrame:
    """Attach the version of ``key`` in effect at ``event_time``.

    The version in effect is the one with the largest ``version_time`` not
    after the event.  Versions are folded into one sorted array per key and
    joined once; the pick is an array filter on each event row, so the
    event side is never shuffled when the version table is broadcast.
    Events with no version in effect get NULL values and ``version_time``.
    """
    lists = version_lists(versions, key, version_time, *values)
    joined = join_checked(events, lists, key, "left", byte_limit)
    eligible = F.filter(F.coalesce("_versions", F.array()), lambda v: v["_t"] <= F.col(event_time))
    pick = F.try_element_at(eligible, F.lit(-1))
    picked = joined.withColumn("_pick", F.when(F.size(eligible) > 0, pick))
    return picked.withColumns(
        {version_time: F.col("_pick._t"), **{v: F.col(f"_pick.{v}") for v in values}}
    ).drop("_versions", "_pick")


def window_side_lists(
    events: DataFrame,
    side: DataFrame,
    time_col: str,
    value: str,
    window: str,
    out: str,
) -> DataFrame:
    """Attach to each event the ascending distinct ``value``s of ``side`` in the same window.

    Windows are epoch-aligned and half-open.  The side is reduced to one
    array per window before the join; events in a window with no side rows
    get an empty array.
    """
    start = F.window(time_col, window).start
    lists = side.groupBy(start.alias("window_start")).agg(F.sort_array(F.collect_set(value)).alias(out))
    keyed = events.withColumn("window_start", start)
    joined = keyed.join(lists, "window_start", "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.array().cast(lists.schema[out].dataType)))


def first_known(df: DataFrame, key: str, value: str, order, out: str) -> DataFrame:
    """Copy each key's first non-null ``value`` (in ``order``) onto all of its rows.

    The first value is a grouped ``min_by`` (partial aggregation absorbs hot
    keys) joined back, rather than a window over the whole key.
    """
    rank = F.when(F.col(value).isNotNull(), F.struct(*order))
    firsts = df.groupBy(key).agg(F.min_by(value, rank).alias(out))
    return df.join(firsts, key, "left")
