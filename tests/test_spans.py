"""Readings are made up for the tests."""

import random

import pandas as pd
import pytest
from tidepool.streaming import spans
from tidepool.streaming.spans import overloads, sessions

SECOND = 1_000_000


def test_runs_of_high_readings():
    find = overloads(80, 60 * SECOND, 10 * SECOND)
    steps = [(0, 90), (5, 80), (10, 81), (70, 99), (131, 85), (135, 79), (140, 95), (140, 99), (150, 80), (155, 70), (155, 90), (200, 10)]
    assert find([(t * SECOND, v) for t, v in steps]) == [(0, 70 * SECOND, 4, 99), (140 * SECOND, 155 * SECOND, 3, 99)]
    assert find([]) == []


def test_sessions_are_half_open():
    assert sessions(5)([(0, None), (0, 3), (4, 1), (9, 2)]) == [(0, 9, 3, [1, 3]), (9, 14, 1, [2])]


class Kept(dict):
    """State of one key in memory."""

    written = 0

    def getValueState(self, name, schema):
        return self

    def getMapState(self, name, key_schema, schema):
        self.map = Kept()
        return self.map

    def get(self):
        return self.getValue("value")

    def update(self, value):
        self["value"] = value

    def getValue(self, key):
        return self[key] if key in self else None

    def updateValue(self, key, value):
        self[key] = value
        self.written += 1


def track(tracker, state, *triggers):
    """The spans that stand after ``triggers``, each a list of readings."""
    tracker.init(state)
    standing = {}
    for readings in triggers:
        rows = pd.DataFrame(readings, columns=["micros", "value"])
        for part in tracker.handleInputRows(("a",), iter([rows]), None):
            for _, start, *span, withdrawn in part.itertuples(index=False):
                standing[start] = None if withdrawn else (start, *span)
    return {start: span for start, span in standing.items() if span}


COLUMNS = ["server", "start", "end", "n", "more", "withdrawn"]


def test_distant_readings_share_a_chunk():
    state = Kept()
    days = [(day * 86_400 * SECOND, 50) for day in range(500)]
    found = track(spans.SpanTracker(sessions(5 * SECOND), lambda v: True, 5 * SECOND, COLUMNS), state, days[::2], days[1::2])
    assert len(found) == 500
    assert state.map.written == 2  # once per trigger


@pytest.mark.parametrize("seed", range(20))
def test_spans_do_not_depend_on_chunks(monkeypatch, seed):
    monkeypatch.setattr(spans, "CHUNK_READINGS", 6)
    rng = random.Random(seed)
    readings = [(rng.randrange(-200, 900) // rng.choice([1, 7]), rng.choice([50, 85, 90, 99])) for _ in range(400)]
    triggers = [readings[i : i + size] for i, size in ((0, 3), (3, 150), (150, 10), (155, 245))]
    for find, joins, reach in ((sessions(4), lambda v: True, 4), (overloads(80, 9, 3), lambda v: v >= 80, 9)):
        state = Kept()
        found = track(spans.SpanTracker(find, joins, reach, COLUMNS), state, *triggers)
        assert found == {span[0]: span for span in find(sorted(set(readings)))}
        assert len(state.map) > 20
