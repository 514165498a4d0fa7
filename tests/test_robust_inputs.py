"""Inputs that are late, malformed, constant or missing; all rows here are made up for the tests."""

import datetime as dt
import json
import math

import pytest

from tidepool.functions import payloads, text
from tidepool.operators.series import trend_outliers
from tidepool.plans import events, topics
from tidepool.sources.envelopes import ENVELOPE_SCHEMA

NOON = dt.datetime(2024, 8, 5, 12)


def envelope(topic, offset, payload, hours=0.0):
    at = NOON + dt.timedelta(hours=hours)
    return (None, json.dumps(payload).encode(), topic, 0, offset, at, None)


def word(offset, hours=0.0):
    return envelope("words", offset, {"word": "tide", "timestamp": "2024-08-05 12:00:30"}, hours)


def land(spark, folder, *files):
    for rows in files:
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/envelopes.parquet")


@pytest.mark.parametrize("payload, is_object", [
    ('{"a": 1}', True), (' {"a": {"b": [1]}} ', True), ('{"a": 1} junk', False), ('{"a": 1}}', False),
    ('{"a": 1}, {"b": 2}', False), ('{"a": 1', False), ("[1]", False), ("", False), (None, False),
])
def test_only_whole_json_objects_count(spark, payload, is_object):
    row = spark.createDataFrame([(payload,)], "t string").select(payloads.parse_json_object("t").isNotNull().alias("ok")).first()
    assert row.ok == is_object


def test_user_events_are_parsed_once_per_row(spark, tmp_path):
    from tidepool.sources.envelopes import user_events

    land(spark, tmp_path, [word(1)])
    plan = user_events(spark, str(tmp_path)).where("type = 'click'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") <= 2


@pytest.mark.parametrize("line, fields", [
    (",x,y", ["", "x", "y"]), ("a,", ["a", ""]), ('a, "b, ""c""",d', ["a", 'b, "c"', "d"]),
    ('"' + "x," * 10_000 + '",z', ["x," * 10_000, "z"]), ("  a, b", ["a", "b"]), ('  "x,y",z', ["x,y", "z"]), ("", []), ("   ", [""]),
])
def test_csv_fields(spark, line, fields):
    assert spark.createDataFrame([(line,)], "t string").select(text.csv_fields("t").alias("f")).first().f == fields


@pytest.mark.parametrize("value", [0.1, 7.3, 123.456])
@pytest.mark.parametrize("next_step", [True, False])
def test_constant_series(spark, value, next_step):
    series = [([value] * 7,), ([value] * 6 + [math.nextafter(value, 1e9)],)]
    found = trend_outliers(spark.createDataFrame(series, "values array<double>"), next_step=next_step).collect()
    assert sorted((r.slope, r.deviation, r.is_outlier) for r in found) == [(0.0, 0.0, False), (0.0, 0.0, True)]


def test_topics_without_records_give_empty_outputs(spark, tmp_path):
    land(spark, tmp_path, [word(1)])
    base = str(tmp_path)
    spark.createDataFrame([("k", 1, "free", NOON)], "api_key string, account_id long, plan string, valid_from timestamp").write.parquet(f"{base}/api_keys.parquet")
    for job in (events.user_events_route_by_tag, events.dead_letter_split, topics.kv_validate_split, topics.person_schema_conform):
        assert job(spark, base).count() == 0
