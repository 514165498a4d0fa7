import datetime as dt
import json
import pathlib
import threading

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from data_folders import sf_dir
from oracle import assert_same, duck

from tidepool.plans import housing, search, usage
from tidepool.sources.envelopes import ENVELOPE_SCHEMA


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [(search.show_search_index, search.SEARCH_INDEX_SQL), (usage.account_daily_usage, usage.DAILY_USAGE_SQL)],
    ids=["search", "usage"],
)
def test_matches_sql(spark, scale, job, sql):
    base = sf_dir(scale)
    assert_same(job(spark, base), duck(base), sql)


# Lines made up for this test: (line, lon, value, zone, reject reason).
LINES = [
    ('-1.5, 2,3,4,5,6,7,8,9,"HILL, NORTH"', -1.5, 9.0, "HILL, NORTH", None),
    ('  "1" ,2,3,4,5,6,7,8, 9 , "the ""old"" town" ', 1.0, 9.0, 'the "old" town', None),
    ("1,2,3,4,,6,7,8,9", 1.0, 9.0, None, None),
    (",,,,,,,,,", None, None, None, None),
    ("1,2,3,4,NaN,6,7,8,9,X", None, None, None, "number"),
    ("1,2,3,4,5,6,7,8,many", None, None, None, "number"),
    ("1,2,3,4,5,6,7,8", None, None, None, "fields"),
    ("1,2,3,4,5,6,7,8,9,X,Y", None, None, None, "fields"),
    ("", None, None, None, "fields"),
    ("", None, None, None, "fields"),
]


def test_housing_lines_are_typed_or_quarantined(spark, tmp_path):
    source, folder = tmp_path / "in", str(tmp_path / "tables")
    source.mkdir()
    lines = [line for line, *_ in LINES]
    (source / "a.csv").write_text("\n".join([housing.HEADER, *lines[:4], housing.HEADER, *lines[4:7]]) + "\n")
    (source / "b.csv").write_text("\n".join([housing.HEADER, *lines[7:]]) + "\n")
    loaded = housing.load_typed_lines(spark, str(source), folder)
    found = [(r.line, r.lon, r.value, r.zone, r.reject_reason) for r in loaded.collect()]
    assert sorted(found, key=repr) == sorted(LINES, key=repr)
    assert spark.read.parquet(f"{folder}/outcome=loaded").count() == 4
    assert spark.read.parquet(f"{folder}/outcome=rejected").count() == 6
    # A second load adds its rows to both tables.
    assert housing.load_typed_lines(spark, str(source), folder).count() == 2 * len(LINES)


def test_files_of_headers_only_load_nothing(spark, tmp_path):
    (tmp_path / "in.csv").write_text(housing.HEADER + "\n")
    loaded = housing.load_typed_lines(spark, str(tmp_path / "in.csv"), str(tmp_path / "tables"))
    assert loaded.columns == ["line", *housing.NUMBERS, "zone", "reject_reason"]
    assert loaded.count() == 0


def test_search_runs_the_callers_code(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    names = [(i % 7, f"Show-{i}") for i in range(1300)] + [(1, " Show-0 "), (1, "Show-0")]
    viewing = spark.createDataFrame(names, "id long, show_name string")

    def deliver(rows):
        import uuid

        rows.to_json(pathlib.Path(inbox) / uuid.uuid4().hex, orient="records", lines=True)
        return rows

    index = search.search_index(viewing, clean=lambda n: n.strip().upper(), split=lambda t: t.split("-") + ["SHOW"], deliver=deliver)
    rows = {(r.term, r.title): r.viewers for r in index.collect()}
    assert len(rows) == 2600
    assert rows["SHOW", "SHOW-0"] == rows["0", "SHOW-0"] == 2
    delivered = [len(f.read_text().splitlines()) for f in inbox.iterdir()]
    assert sum(delivered) == 2600
    assert max(delivered) <= search.DELIVERY_ROWS


def test_a_change_of_plan_counts_from_the_next_tick(spark, tmp_path):
    noon = dt.datetime(2024, 8, 2, 12, tzinfo=dt.UTC)
    versions = [("k", 1, "free", noon - dt.timedelta(days=1)), ("k", 1, "pro", noon)]
    pq.write_table(
        pa.table({name: list(column) for name, column in zip(["api_key", "account_id", "plan", "valid_from"], zip(*versions))}),
        tmp_path / "api_keys.parquet",
    )
    hours = [-24, -13, -11, 1, 11, 13]
    events = [
        (None, b'{"userId": "5", "api_key": "k", "timestamp": "%s"}' % (noon + dt.timedelta(hours=h)).isoformat().encode(), "user_events", 0, i, noon, None)
        for i, h in enumerate(hours)
    ]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, headers array<struct<key:string,value:binary>>"
    # The copy of the first row arrives in a file of its own.
    for rows in (events[3:], events[:3], events[:1]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "envelopes.parquet"))
    found = {(r.tick.day, r.plan): r.events for r in usage.account_daily_usage(spark, str(tmp_path)).collect()}
    # No version was in force when August 1 began.
    assert found == {(2, "free"): 3, (3, "pro"): 1}


def test_keys_of_several_ticks_are_read_at_the_same_time(spark, tmp_path, monkeypatch):
    # Two events on two days, made up for this test; each day's read of the keys waits for the other's.
    values = [json.dumps({"userId": "7", "timestamp": f"2024-08-0{d} 10:00:00", "api_key": "k"}).encode() for d in (1, 2)]
    rows = [(None, value, "user_events", 0, i, dt.datetime(2024, 8, 3), None) for i, value in enumerate(values)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/envelopes.parquet")
    keys = "api_key string, account_id long, plan string, valid_from timestamp"
    spark.createDataFrame([("k", 1, "free", dt.datetime(2024, 1, 1))], keys).write.parquet(f"{tmp_path}/api_keys.parquet")
    both, in_force = threading.Barrier(2, timeout=20), usage.keys_in_force

    def wait_for_both(versions, tick):
        both.wait()
        return in_force(versions, tick)

    monkeypatch.setattr(usage, "keys_in_force", wait_for_both)
    assert sorted(r.events for r in usage.account_daily_usage(spark, str(tmp_path)).collect()) == [1, 1]
