import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from brute import records, user_events
from data_folders import sf_dir

from tidepool.plans import events as EV

SF = sf_dir("sf0.01")
ODD = sf_dir("odd")


def api_versions(base):
    rows = pq.read_table(os.path.join(base, "api_keys.parquet")).to_pylist()
    out = {}
    for r in rows:
        vf = r["valid_from"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.setdefault(r["api_key"], set()).add((vf, r["account_id"], r["plan"]))
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("base", [SF, ODD])
def test_decoding_matches_plain_python(spark, base):
    want = user_events(base)
    got = {(r.partition, r.offset): r for r in EV.user_events_fill_place(spark, base).collect()}
    assert set(got) == set(want)
    for k, r in got.items():
        assert r.user_id == want[k]["user_id"]
        assert r.event_time == want[k]["event_time"]
        assert r.place == want[k]["place"]


@pytest.mark.parametrize("base", [SF, ODD])
def test_api_enrich_uses_latest_version(spark, base):
    ev, versions = user_events(base), api_versions(base)
    want = {
        k: versions[e["api_key"]][-1][1:]
        for k, e in ev.items()
        if e["api_key"] in versions
    }
    got = {(r.partition, r.offset): (r.account_id, r.plan) for r in EV.user_events_api_enrich(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("base", [SF, ODD])
def test_as_of_lookup(spark, base):
    ev, versions = user_events(base), api_versions(base)
    want = {}
    for k, e in ev.items():
        hits = [v for v in versions.get(e["api_key"], []) if v[0] <= e["event_time"]]
        want[k] = (hits[-1][1], hits[-1][2], hits[-1][0]) if hits else (None, None, None)
    got = {
        (r.partition, r.offset): (r.account_id, r.plan, r.valid_from)
        for r in EV.user_events_refreshing_side_join(spark, base).collect()
    }
    assert got == want


def test_side_list_join(spark):
    ev = user_events(SF)

    def hour(t):
        return t.replace(minute=0, second=0, microsecond=0)

    signups = {}
    for e in ev.values():
        if e["type"] == "signup":
            signups.setdefault(hour(e["event_time"]), set()).add(e["user_id"])
    want = {k: sorted(signups.get(hour(e["event_time"]), [])) for k, e in ev.items() if e["type"] == "click"}
    got = {(r.partition, r.offset): list(r.signup_users) for r in EV.user_events_side_list_join(spark, SF).collect()}
    assert got == want


def test_fill_place_first_known(spark):
    ev = user_events(SF)
    first = {}
    for k, e in sorted(ev.items(), key=lambda kv: (kv[1]["event_time"], kv[0][0], kv[0][1])):
        if e["place"] is not None:
            first.setdefault(e["user_id"], e["place"])
    got = {(r.partition, r.offset): r.place_filled for r in EV.user_events_fill_place(spark, SF).collect()}
    assert got == {k: first.get(e["user_id"]) for k, e in ev.items()}


@pytest.mark.parametrize("base", [SF, ODD])
def test_rejects_plus_valid_is_every_record(spark, base):
    out = EV.user_events_load_with_rejects(spark, base).collect()
    recs = records(base, "user_events")
    assert len(out) == len(recs)
    valid = [r for r in out if r.reject_reason is None]
    assert len(valid) == len(user_events(base))
    assert {r.reject_reason for r in out} <= {None, "undecodable", "schema"}
    assert all(r.reject_window is not None for r in out if r.reject_reason)


def test_route_by_tag_is_a_partition(spark):
    out = EV.user_events_route_by_tag(spark, SF).collect()
    ev = user_events(SF)
    assert len(out) == len(ev) == len({(r.partition, r.offset) for r in out})
    known = {"play", "pause", "seek", "stop", "signup", "click"}
    for r in out:
        t = ev[(r.partition, r.offset)]["type"]
        assert r.tag == (t if t in known else "other")


def test_dead_letter_split(spark):
    ev, versions = user_events(SF), api_versions(SF)
    out = {(r.partition, r.offset): r for r in EV.dead_letter_split(spark, SF).collect()}
    assert set(out) == set(ev)
    for k, e in ev.items():
        r = out[k]
        if e["api_key"] in versions:
            assert r.status == "ok" and r.account_id == versions[e["api_key"]][-1][1] and r.input is None
        else:
            assert r.status == "error" and r.error_reason == "unknown_api_key" and r.input is not None


def test_multi_stage_dead_letter(spark):
    ev, versions = user_events(SF), api_versions(SF)
    viewers = set(pq.read_table(os.path.join(SF, "viewing.parquet"), columns=["id"]).column("id").to_pylist())
    out = {(r.partition, r.offset): r for r in EV.multi_stage_dead_letter(spark, SF).collect()}
    for rec in records(SF, "user_events"):
        k = (rec["partition"], rec["offset"])
        e = ev.get(k)
        if e is None:
            assert out[k].step == "decode"
        elif e["api_key"] not in versions:
            assert out[k].step == "api_key"
        elif e["user_id"] not in viewers:
            assert out[k].step == "viewer"
        elif e["type"] is None:
            assert k not in out
        else:
            assert out[k].status == "ok" and out[k].account_id == versions[e["api_key"]][-1][1]


def test_user_event_sessions_half_open(spark):
    gap = dt.timedelta(minutes=30)
    by_user = {}
    for e in user_events(SF).values():
        by_user.setdefault(e["user_id"], []).append(e)
    want = set()
    for uid, evs in by_user.items():
        evs.sort(key=lambda e: e["event_time"])
        start = prev = evs[0]["event_time"]
        n = 0
        for e in evs:
            if e["event_time"] >= prev + gap:
                want.add((uid, start, prev + gap, n))
                start, n = e["event_time"], 0
            prev = e["event_time"]
            n += 1
        want.add((uid, start, prev + gap, n))
    got = {(r.user_id, r.session_start, r.session_end, r.n) for r in EV.user_event_sessions(spark, SF).collect()}
    assert got == want


def test_cogroup_covers_both_sides(spark):
    out = {r.id: r for r in EV.cogroup_viewer_activity(spark, SF).collect()}
    viewers = pq.read_table(os.path.join(SF, "viewing.parquet"), columns=["id", "bytes"]).to_pylist()
    ev = user_events(SF)
    ids = {v["id"] for v in viewers} | {e["user_id"] for e in ev.values()}
    assert set(out) == ids
    for i, r in out.items():
        assert list(r.viewing_bytes) == sorted(v["bytes"] for v in viewers if v["id"] == i)
        assert list(r.event_types) == sorted(e["type"] for e in ev.values() if e["user_id"] == i and e["type"] is not None)
