"""Viewer profiles kept current as viewing arrives day by day.

Each load adds to three logs:

* ``days``: what one day of viewing says about each viewer, one row per viewer;
* ``profiles``: the profiles of the viewers that the load changed;
* ``loads``: the day of the load.

Sessions may cross midnight.  A day keeps the bounds of its first and last
session, so days can be joined in any order without their intervals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import sessions as S
from tidepool.plans.viewing import ORDER, valid_intervals
from tidepool.sinks.loads import LoadLogs, latest

DAY_SCHEMA = (
    "id long, sessions long, first_start long, first_end long, last_start long, last_end long, latest_end long, "
    "watched long, longest long, bytes long"
)
PROFILE_SCHEMA = (
    "id long, sessions long, first_start timestamp_ntz, last_end timestamp_ntz, watched_seconds long, longest_seconds long, total_bytes long"
)


def day_summary(intervals: DataFrame) -> DataFrame:
    """One row per viewer of one day's ``intervals``: its sessions in short, times as seconds since 1970."""
    found = S.summarize_runs(valid_intervals(intervals), "id", ORDER, measure="bytes", distinct=True).select(
        "id", "session_number", "total",
        F.unix_seconds(F.col("session_start").cast("timestamp")).alias("start"), F.unix_seconds(F.col("session_end").cast("timestamp")).alias("end"),
    )
    length = F.col("end") - F.col("start")
    return found.groupBy("id").agg(
        F.count("*").alias("sessions"),
        F.min("start").alias("first_start"), F.min_by("end", "session_number").alias("first_end"),
        F.max_by("start", "session_number").alias("last_start"), F.max_by("end", "session_number").alias("last_end"),
        F.max("end").alias("latest_end"), F.sum(length).alias("watched"), F.max(length).alias("longest"), F.sum("total").cast("long").alias("bytes"),
    )


def join_days(days: DataFrame) -> DataFrame:
    """Profiles from day summaries: a day's first session goes on with the last one before it if it starts as that one ends."""

    def step(state, day):
        goes_on = F.coalesce(state.end == day.first_start, F.lit(False))
        start = F.when(goes_on, state.start).otherwise(day.first_start)
        return F.struct(
            (state.sessions + day.sessions - goes_on.cast("long")).alias("sessions"),
            F.greatest(state.longest, day.longest, day.first_end - start).alias("longest"),
            F.when(day.sessions == 1, start).otherwise(day.last_start).alias("start"),
            day.last_end.alias("end"),
        )

    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    nothing = F.struct(zero.alias("sessions"), zero.alias("longest"), none.alias("start"), none.alias("end"))
    # One entry per day of viewing.
    ordered = F.array_sort(F.collect_list(F.struct("first_start", "first_end", "last_start", "last_end", "sessions", "longest")))
    joined = days.groupBy("id").agg(
        ordered.alias("days"), F.min("first_start").alias("first"), F.max("latest_end").alias("last"),
        F.sum("watched").alias("watched_seconds"), F.sum("bytes").alias("total_bytes"),
    ).withColumn("folded", F.aggregate("days", nothing, step))
    return joined.select(
        "id", "folded.sessions", F.timestamp_seconds("first").cast("timestamp_ntz").alias("first_start"),
        F.timestamp_seconds("last").cast("timestamp_ntz").alias("last_end"), "watched_seconds",
        F.col("folded.longest").alias("longest_seconds"), "total_bytes",
    )


class ProfileStore:
    """Viewer profiles in a folder, updated by one day of viewing at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.logs = LoadLogs(spark, folder, {"days": DAY_SCHEMA, "profiles": PROFILE_SCHEMA, "loads": "day date"})

    def create(self) -> ProfileStore:
        """Lay out a new, empty store."""
        self.logs.create()
        return self

    def loads(self) -> dict[dt.date, int]:
        """The load that holds for each day, the last one in this store."""
        return {r.day: r.load for r in self.logs.read("loads").groupBy("day").agg(F.max("load").alias("load")).collect()}

    def load(self, day: dt.date, intervals: DataFrame) -> None:
        """Take in ``intervals``, all viewing that starts on ``day``, in place of what an earlier load said of it.

        Only viewers whose day differs from before get a new profile, from
        their day summaries; stored intervals are not read again.
        """
        loads, load = self.loads(), self.logs.new_load()
        self.logs.append("days", load, day_summary(intervals))
        days = self.logs.read("days")
        after, before = (days.where(F.col("load") == number).drop("load") for number in (load, loads.pop(day, 0)))
        changed = after.unionByName(before).groupBy(*after.columns).count().where("count = 1").select("id").distinct()
        known = days.where(F.col("load").isin(load, *loads.values())).drop("load").join(changed, "id", "left_semi")
        # A viewer without any day left keeps an empty profile, which readers skip.
        self.logs.append("profiles", load, changed.join(join_days(known), "id", "left"))
        self.logs.finish(load, day=day)

    def profiles(self) -> DataFrame:
        """The current profile of every viewer with viewing."""
        return latest(self.logs.read_finished("profiles"), "id").where("sessions IS NOT NULL")


#: The profiles of all viewers in the table ``viewing``.
VIEWER_PROFILES_SQL = """
WITH r AS (
  SELECT DISTINCT id, date_trunc('second', start_time) AS s, date_trunc('second', end_time) AS e, show_name, bytes
  FROM viewing WHERE date_trunc('second', end_time) >= date_trunc('second', start_time)
),
f AS (
  SELECT *, CASE WHEN s = lag(e) OVER w THEN 0 ELSE 1 END AS first FROM r WINDOW w AS (PARTITION BY id ORDER BY s, e, bytes, show_name)
),
n AS (SELECT *, sum(first) OVER (PARTITION BY id ORDER BY s, e, bytes, show_name ROWS UNBOUNDED PRECEDING) AS session FROM f),
sessions AS (
  SELECT id, session, min(s) AS s, max(e) AS e, date_diff('second', min(s), max(e)) AS seconds, sum(bytes) AS bytes FROM n GROUP BY id, session
)
SELECT id, count(*) AS sessions, min(s) AS first_start, max(e) AS last_end, CAST(sum(seconds) AS BIGINT) AS watched_seconds,
       max(seconds) AS longest_seconds, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM sessions GROUP BY id
"""
