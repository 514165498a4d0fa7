import bisect
import collections
import datetime as dt

import brute
import pyarrow.parquet as pq
import pytest
from data_folders import sf_dir

from tidepool.plans import reports
from tidepool.sources.files import MissingSqlParameter, run_sql_file

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(params=["sf0.001", "odd"])
def base(request):
    return sf_dir(request.param)


def table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def instant(value):
    """Times with and without a zone, all as UTC without one."""
    return value.astimezone(dt.UTC).replace(tzinfo=None) if value.tzinfo else value


def test_concurrency_peaks(spark, base):
    rows = [r for r in table(base, "viewing") if r["end_time"] > r["start_time"]]
    watching, changes = collections.defaultdict(list), collections.defaultdict(set)
    for r in rows:
        show, minute = r["show_name"].strip(" ").lower(), r["start_time"].replace(second=0, microsecond=0)
        while minute < r["end_time"]:
            watching[show, minute].append((r["id"], r["start_time"], r["end_time"]))
            changes[show, minute].add(max(minute, r["start_time"]))
            minute += MINUTE
    expected = {
        key: max(len({i for i, a, b in spans if a <= at < b}) for at in changes[key]) for key, spans in watching.items()
    }
    assert {(r.show, r.minute): r.peak_viewers for r in reports.viewing_concurrency_peaks(spark, base).collect()} == expected


def test_last_show(spark, base):
    started = collections.defaultdict(list)
    for r in table(base, "viewing"):
        if r["end_time"] >= r["start_time"]:
            started[r["id"]].append((r["start_time"], r["end_time"], r["show_name"]))
    found = reports.user_events_last_show(spark, base).collect()
    assert found
    for r in found:
        before = [s for s in started[r.user_id] if s[0] <= r.event_time]
        if not before:
            assert (r.show_name, r.started_at, r.watching) == (None, None, None)
            continue
        start, end = max(s[:2] for s in before)
        name = min(n for a, b, n in before if (a, b) == (start, end))
        assert (r.show_name, r.started_at, r.watching) == (name, start, r.event_time < end)


def test_lateness(spark, base):
    times = collections.defaultdict(list)
    for topic in {r["topic"] for r in table(base, "envelopes")}:
        for r in brute.records(base, topic):
            body = brute.obj(r["value"])
            happened = brute.event_time(body.get("timestamp")) if body else None
            if happened:
                times[topic].append((instant(r["timestamp"]), instant(happened)))
    expected = {}
    for topic, rows in times.items():
        rows.sort()
        arrived, newest, late = [a for a, _ in rows], [], []
        for _, happened in rows:
            newest.append(max(happened, newest[-1]) if newest else happened)
        for at, happened in rows:
            earlier = bisect.bisect_left(arrived, at)
            late.append(max(0.0, (newest[earlier - 1] - happened).total_seconds()) if earlier else 0.0)
        for delay in (60, 240):
            expected[topic, delay] = (len(rows), sum(x > delay for x in late), max(late))
    found = {(r.topic, r.delay_seconds): (r.records, r.late_records, r.max_lateness) for r in reports.topic_lateness_report(spark, base).collect()}
    assert found == expected


def test_plan_usage(spark, base):
    found = {r.plan: r for r in reports.plan_usage_ratio(spark, base).collect()}
    latest = {}
    for r in sorted(table(base, "api_keys"), key=lambda r: r["valid_from"]):
        latest[r["api_key"]] = r["plan"]
    assert {p: r["keys"] for p, r in found.items()} == collections.Counter(latest.values())
    assert found["free"].ratio_to_free == 1.0
    assert all(r.ratio_to_free == pytest.approx(r.mean_events / found["free"].mean_events) for r in found.values())


def test_ad_periods(spark, base):
    expected = collections.defaultdict(lambda: [0.0, 0, 0.0, 0])
    for r in table(base, "ad_rows"):
        if dt.date(2024, 8, 1) <= r["date"] <= dt.date(2024, 8, 28):
            place = 0 if r["date"] >= dt.date(2024, 8, 15) else 2
            expected[r["order_id"]][place] += r["amt"]
            expected[r["order_id"]][place + 1] += 1
    found = {r.order_id: [r.amt, r.n, r.prev_amt, r.prev_n] for r in reports.ad_period_comparison(spark, base).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_sql_files_want_their_parameters(spark):
    with pytest.raises(MissingSqlParameter):
        run_sql_file(spark, f"{reports.SQL_FOLDER}/ad_period_comparison.sql", ads="x")
    with pytest.raises(FileNotFoundError):
        run_sql_file(spark, f"{reports.SQL_FOLDER}/absent.sql")
