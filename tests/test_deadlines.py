"""Requests, answers and their times are made up for the tests."""

import datetime as dt
import json
import random

from tidepool.streaming import runner as R
from tidepool.streaming.deadlines import OUTCOME_SCHEMA, request_outcomes, watch_requests

NOON = dt.datetime(2024, 8, 5, 12)
REQUESTS = "topic string, value binary, timestamp timestamp"
STATUSES = "event_id string, status string, updated_at timestamp"


def at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def request(event_id, seconds):
    return "requests", json.dumps({"event_id": event_id}).encode(), at(seconds)


def outcomes(rows):
    return {(r.event_id, (r.requested_at - NOON).total_seconds()): (r.outcome, r.answered_at and (r.answered_at - NOON).total_seconds()) for r in rows}


def test_outcomes_of_answers_in_and_out_of_time(spark):
    requests = [request("a", 0), request("a", 0), request("a", 50), request("b", 1), request("c", 2), request("d", 3), request(5, 4), ("requests", None, at(5)), ("words", request("x", 0)[1], at(0))]
    statuses = [
        ("a", "pending", at(1)), ("a", "DONE ", at(10)), ("a", "done", at(10)), ("a", "failed", at(2)),
        ("b", "done", at(11.5)), ("b", " Failed", at(11)), ("c", "done", at(1)), ("A", "done", at(51)), (None, "done", at(3)),
    ]
    found = request_outcomes(spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(statuses, STATUSES))
    assert outcomes(found.collect()) == {
        ("a", 0): ("done", 10), ("a", 50): ("unanswered", None), ("b", 1): ("failed", 11), ("c", 2): ("unanswered", None), ("d", 3): ("unanswered", None),
    }


def test_the_stream_reports_at_the_deadline_and_forgets(spark, scratch):
    rng = random.Random(6)
    requests = [request(f"r{i}", i) for i in range(200)]
    statuses = sorted(((f"r{i}", rng.choice(["done", "failed", "pending"]), at(i + rng.uniform(0, 14))) for i in range(200) if i % 3), key=lambda s: s[2])
    sources = {"requests": (requests, REQUESTS, 2), "statuses": (statuses, STATUSES, 2)}

    def land(low, high):
        for name, (rows, schema, time) in sources.items():
            part = [r for r in rows if at(low) <= r[time] < at(high)]
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def watch():
        streams = [R.file_stream(spark, f"{scratch}/{n}", schema, max_files_per_trigger=1) for n, (_, schema, _) in sources.items()]
        query = watch_requests(*streams, f"{scratch}/watch")
        return query, outcomes(spark.read.schema(OUTCOME_SCHEMA).parquet(f"{scratch}/watch/out").collect())

    land(0, 100)
    query, early = watch()
    # All requests whose deadline has passed are out, and about as many are kept as are still open.
    assert {key[1] for key in early} >= set(range(85))
    assert sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"]) < 100
    land(100, 220)
    sources = {"requests": ([request("last", 300)], REQUESTS, 2), "statuses": ([("last", "pending", at(300))], STATUSES, 2)}
    land(250, 400)
    _, found = watch()
    table = request_outcomes(spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(statuses, STATUSES))
    assert found == outcomes(table.collect())
    assert early.items() <= found.items()
