"""Rows are made up for the tests."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from data_folders import sf_dir
from oracle import assert_same, duck
from tidepool.plans import documents, erasure

WRITES = "collection string, doc_name string, op string, payload string, written_at timestamp"
FIRST = dt.date(2024, 8, 1)


def writes_of(days):
    rng = random.Random(5)
    for i in range(days * 30):
        at = dt.datetime.combine(FIRST, dt.time(), dt.UTC) + dt.timedelta(seconds=i * 2880)
        yield "c", f"d{rng.randrange(25)}", rng.choice(["set", "set", "delete"]), rng.choice(["a", "b", None]), at


def replay(writes, day):
    held = {}
    for _, name, op, payload, at in writes:
        if at.date() <= day:
            held.pop(name, None)
            if op == "set":
                held[name] = payload
    return held


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """A document store with a version for each of five days."""
    found = documents.DocumentVersions(spark, f"{tmp_path_factory.mktemp('documents')}/store", buckets=8).create()
    rows = list(writes_of(5))
    for i in range(5):
        day = FIRST + dt.timedelta(days=i)
        found.save_day(day, spark.createDataFrame([r for r in rows if r[-1].date() == day], WRITES))
    return found, rows


def test_every_version_stays_readable_and_differences_are_exact(store):
    found, rows = store
    days = [FIRST + dt.timedelta(days=i) for i in range(5)]
    for day in days:
        assert {r.doc_name: r.payload for r in found.documents(day).collect()} == replay(rows, day)
    old, new = replay(rows, days[1]), replay(rows, days[4])
    wanted = {
        (name, "added" if name not in old else "removed" if name not in new else "changed", old.get(name), new.get(name))
        for name in old.keys() | new.keys()
        if (name in old) != (name in new) or old.get(name) != new.get(name)
    }
    assert {tuple(r)[1:] for r in found.changes(days[1], days[4]).collect()} == wanted
    assert found.documents(FIRST - dt.timedelta(days=1)).count() == 0


def test_one_write_rewrites_one_bucket_and_half_a_version_is_not_seen(spark, store):
    found, _ = store
    before, day = found.table.parts(), FIRST + dt.timedelta(days=9)
    at = dt.datetime.combine(day, dt.time(), dt.UTC)
    found.save_day(day, spark.createDataFrame([("c", "d1", "set", "new", at)], WRITES))
    after = found.table.parts()
    assert len(after.items() - before.items()) == 1
    # A load that failed before its entry was written.
    found.table.logs.append("rows", found.table.logs.new_load(), found.table.read().withColumn("payload", F.lit("half")))
    assert found.table.parts() == after
    assert found.documents(day).where("payload = 'half'").count() == 0


def test_erasure_leaves_other_days_alone_and_no_trace(spark, scratch):
    rows = [(i % 4, dt.datetime(2024, 8, 1 + i % 3)) for i in range(24)] + [(9, dt.datetime(2024, 8, 2)), (None, dt.datetime(2024, 8, 2))]
    table = erasure.store_by_day(spark.createDataFrame(rows, "id long, start_time timestamp_ntz"), f"{scratch}/viewing", "start_time")
    before = table.parts()
    assert erasure.erase(table, erasure.viewing_of([9])) == {"2024-08-02": (1, 9)}
    after = table.parts()
    assert {part for part in after if after[part] != before[part]} == {"2024-08-02"}
    left = sorted((r.id is None, r.id) for r in table.read().collect())
    assert left == sorted((i is None, i) for i, _ in rows if i != 9)
    # The files that held the rows are gone, not only hidden.
    files = [os.path.join(folder, f) for folder, _, names in os.walk(f"{scratch}/viewing/rows") for f in names if f.endswith(".parquet")]
    assert spark.read.parquet(*files).where("id = 9").count() == 0
    assert erasure.erase(table, erasure.viewing_of([9])) == {}


def test_messages_are_found_by_key_or_payload(spark):
    rows = [
        ("user_events", b"7", b"{cut off"), ("user_events", None, b'{"userId": "7"}'), ("user_events", b"8", b'{"userId": 7}'),
        ("user_events", b"70", b'{"userId": "07"}'), ("words", b"7", b'{"userId": "7"}'), ("user_events", None, None),
    ]
    marked = erasure.messages_of([7])(spark.createDataFrame(rows, "topic string, key binary, value binary")).collect()
    assert [r.gone for r in marked] == [True, True, False, False, False, False]


@pytest.mark.parametrize(
    "job, sql",
    [(documents.doc_version_changes, documents.VERSION_CHANGES_SQL), (erasure.viewer_erasure, erasure.VIEWER_ERASURE_SQL)],
    ids=["documents", "erasure"],
)
def test_jobs_equal_their_sql(spark, job, sql):
    assert_same(job(spark, sf_dir("odd")), duck(sf_dir("odd")), sql)
