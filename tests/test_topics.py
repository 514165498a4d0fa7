import datetime as dt
import json

import pytest
from brute import obj, records, text
from data_folders import sf_dir
from oracle import assert_same, duck
from tidepool.plans import topics as T

SF = sf_dir("sf0.01")
ODD = sf_dir("odd")


@pytest.mark.parametrize("base", [SF, ODD])
def test_numbers(spark, base):
    want = {}
    for r in records(base, "numbers"):
        v = obj(r["value"])
        n = v.get("number") if v else None
        if isinstance(n, int) and not isinstance(n, bool) and -(2**31) <= n < 2**31:
            want[(r["partition"], r["offset"])] = n
    got = {(r.partition, r.offset): r.number for r in T.numbers_even_filter(spark, base).collect()}
    assert got == {k: n for k, n in want.items() if n % 2 == 0}
    assert sorted(r.number for r in T.numbers_distinct(spark, base).collect()) == sorted(set(want.values()))


def test_utf8_decode_law(spark):
    rows = T.envelope_utf8_decode(spark, SF).collect()
    assert len(rows) == len({(r.topic, r.partition, r.offset) for r in rows})
    for r in rows:
        if r.valid_utf8:
            assert r.value_text is not None
        else:
            assert r.value_text is None


def test_utf8_decode_does_not_replace(spark):
    # Made-up bytes for the test: valid multi-byte text, a lone continuation byte, an overlong form.
    df = spark.createDataFrame(
        [("t", 0, 0, None, bytearray("grüße ✓".encode()), None, None),
         ("t", 0, 1, None, bytearray(b"ab\x80cd"), None, None),
         ("t", 0, 2, bytearray(b"\xc0\xaf"), None, None, None)],
        "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, headers array<struct<key:string,value:binary>>",
    )
    out = {r.offset: r for r in T.utf8_decoded(df).collect()}
    assert out[0].value_text == "grüße ✓" and out[0].valid_utf8
    assert out[1].value_text is None and out[1].valid_utf8 is False
    assert out[2].key_text is None and out[2].valid_utf8 is False


def test_response_validate(spark):
    got = {(r.partition, r.offset): r for r in T.response_validate(spark, SF).collect()}
    for r in records(SF, "responses"):
        heads = {h["key"]: h["value"] for h in (r["headers"] or [])}
        code_text = text(heads.get("status_code"))
        code = int(code_text) if code_text and code_text.strip().lstrip("+-").isdigit() else None
        v = obj(r["value"])
        if code != 200:
            reason = "status"
        elif v is None:
            reason = "not_object"
        elif v.get("id") is None:
            reason = "missing_id"
        else:
            reason = None
        g = got[(r["partition"], r["offset"])]
        assert (g.status_code, g.reason, g.valid) == (code, reason, reason is None)


def entry_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def test_kv_entries_and_split(spark):
    want, outcomes = {}, {}
    for r in records(SF, "kv"):
        v = obj(r["value"])
        if v is None:
            outcomes[(r["partition"], r["offset"], None)] = "invalid"
            continue
        for k, x in v.items():
            want[(r["partition"], r["offset"], k)] = entry_text(x)
            outcomes[(r["partition"], r["offset"], k)] = "bad" if (k == "" or ord(k[0].lower()) < 110) else "good"
    rows = T.kv_entries_fixed_window(spark, SF).collect()
    assert {(r.partition, r.offset, r.entry_key): r.entry_value for r in rows} == want
    for r in rows:
        assert r.window_start <= dt.datetime.strptime(r.publish_time, "%Y-%m-%d %H:%M:%S.%f") < r.window_start + dt.timedelta(minutes=1)
    split = {(r.partition, r.offset, r.entry_key): r.outcome for r in T.kv_validate_split(spark, SF).collect()}
    assert split == outcomes


def test_person_conform(spark):
    want = {}
    for r in records(SF, "person"):
        v = obj(r["value"])
        if v and isinstance(v.get("first"), str) and isinstance(v.get("last"), str):
            m = v.get("middle")
            want[(r["partition"], r["offset"])] = (v["first"], v["last"], m if isinstance(m, str) else None)
    got = {(r.partition, r.offset): (r.first, r.last, r.middle) for r in T.person_schema_conform(spark, SF).collect()}
    assert got == want
    assert all(m != "null" for (_, _, m) in got.values())


def test_replay_reference_sql(spark):
    assert_same(T.topic_bounded_replay(spark, SF), duck(SF), T.BOUNDED_REPLAY_SQL)


def test_replay_from_start_time(spark):
    start = dt.datetime(2024, 8, 15)
    rows = T.topic_bounded_replay(spark, SF, "words", start, 10).collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    assert all(r.timestamp >= start for r in rows)


def test_relay_forwards_every_record_once(spark):
    out = T.topic_relay(spark, SF).collect()
    src = records(SF, "words") + records(SF, "user_events")
    assert len(out) == len(src)
    assert {(r.source_topic, r.source_partition, r.source_offset) for r in out} == {
        (r["topic"], r["partition"], r["offset"]) for r in src
    }
    assert {r.topic for r in out} == {"relayed"}
    by_id = {(r["topic"], r["partition"], r["offset"]): r for r in src}
    for r in out:
        assert (None if r.value is None else bytes(r.value)) == by_id[(r.source_topic, r.source_partition, r.source_offset)]["value"]


def test_relay_config_file(spark, scratch):
    path = f"{scratch}/relay.json"
    with open(path, "w") as fh:
        json.dump({"source_topics": ["numbers"], "target_topic": "numbers_copy"}, fh)
    out = T.topic_relay(spark, SF, path).collect()
    assert len(out) == len(records(SF, "numbers")) and {r.topic for r in out} == {"numbers_copy"}


def test_window_shard_batches(spark):
    out = T.topic_sharded_window_batches(spark, SF).collect()
    src = records(SF, "kv")
    assert sum(r.n for r in out) == len(src)
    for r in out:
        assert 0 <= r.shard < 5 and len(r.payloads) == r.n
        vals = [None if p is None else bytes(p) for p in r.payloads]
        nulls = [v for v in vals if v is None]
        assert vals[: len(nulls)] == nulls and vals[len(nulls):] == sorted(v for v in vals if v is not None)


def test_words_per_minute(spark):
    assert_same(T.words_per_minute_report(spark, SF), duck(SF), T.WORDS_PER_MINUTE_SQL)


def test_words_per_minute_keeps_last_millisecond_in_its_minute(spark):
    """At sf0.1 a record lands 0.2 ms before a minute ends; it must count in that minute."""
    base = sf_dir("sf0.1")
    assert_same(T.words_per_minute_report(spark, base), duck(base), T.WORDS_PER_MINUTE_SQL)
