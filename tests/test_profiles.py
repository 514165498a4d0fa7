"""Viewing rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidepool.plans.profiles import ProfileStore
from tidepool.plans.viewing import session_summary

SCHEMA = "id long, start_time timestamp_ntz, end_time timestamp_ntz, show_name string, bytes long"
FIRST = dt.datetime(2024, 8, 1)


def viewing_rows(seed, days=4):
    """Runs of viewing that often cross midnight, with gaps, overlaps, repeats and reversed rows."""
    rng = random.Random(seed)
    rows = []
    for viewer in range(12):
        at = FIRST + dt.timedelta(hours=rng.uniform(0, 20))
        while at < FIRST + dt.timedelta(days=days) - dt.timedelta(hours=30 * (viewer == 3)):
            end = at + dt.timedelta(hours=rng.choice([0, 1, 5, 11, 30]))
            rows += [(viewer, at, end, "show", rng.randrange(100))] * rng.choice([1, 1, 2])
            at = end + dt.timedelta(minutes=rng.choice([0, 0, 0, 5, -20 if end - at > dt.timedelta(minutes=30) else 1]))
    return [*rows, (99, FIRST + dt.timedelta(hours=2), FIRST, "show", 5)]


def profiles_of(intervals):
    """Profiles of the whole table from its session summary."""
    found = session_summary(intervals).groupBy("id").agg(
        F.count("*"), F.min("group_start_time"), F.max("group_end_time"), F.sum("total_seconds"), F.max("total_seconds"), F.sum("total_bytes")
    )
    return sorted(map(tuple, found.collect()))


@pytest.fixture(scope="module")
def intervals(spark):
    return spark.createDataFrame(viewing_rows(1), SCHEMA).withColumn("day", F.to_date("start_time")).cache()


def test_late_and_repeated_loads_equal_one_run(spark, scratch, intervals):
    store = ProfileStore(spark, f"{scratch}/store").create()
    days = sorted(r.day for r in intervals.select("day").distinct().collect())
    assert store.profiles().count() == 0
    other = intervals.withColumn("id", F.col("id") + 5)
    store.load(days[1], other.where(F.col("day") == days[1]))
    for day in (days[2], days[0], *days[3:], days[1]):
        store.load(day, intervals.where(F.col("day") == day))
    # Viewers that only the replaced load knew are gone.
    assert sorted(map(tuple, store.profiles().collect())) == profiles_of(intervals.drop("day"))


def test_a_load_writes_only_changed_viewers_and_counts_when_complete(spark, scratch, intervals):
    store = ProfileStore(spark, f"{scratch}/store").create()
    day = FIRST.date()
    rows = intervals.where(F.col("day") == day)
    store.load(day, rows)
    before = sorted(map(tuple, store.profiles().collect()))
    store.load(day, rows.withColumn("bytes", F.when(F.col("id") == 2, F.col("bytes") + 1).otherwise(F.col("bytes"))))
    last = max(store.loads().values())
    assert [r.id for r in spark.read.parquet(f"{scratch}/store/profiles/load={last}").collect()] == [2]
    # A load that failed before its last step: its rows are there, but do not count.
    spark.read.parquet(f"{scratch}/store/profiles/load={last}").withColumn("total_bytes", F.lit(0).cast("long")).write.parquet(
        f"{scratch}/store/profiles/load={last + 1}"
    )
    after = sorted(map(tuple, store.profiles().collect()))
    assert [row for row in after if row[0] != 2] == [row for row in before if row[0] != 2]
    assert next(row for row in after if row[0] == 2)[-1] > next(row for row in before if row[0] == 2)[-1]
    store.load(day, rows.limit(0))
    assert store.profiles().count() == 0
