"""Spans of readings kept current while readings stream in, in any order.

Sessions and alerts are spans of one key's readings.  The readings are kept as
state in chunks of successive ones, each bounded in size, so a new reading
touches only the chunks that its span reaches, and a key with few readings
needs a single chunk however long its time.  Each trigger gives the spans that
are new, changed or no longer there; nothing else is written again.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidepool.streaming import runner as R

#: Most readings of a stored chunk, save those of a single instant; a fuller one is cut into pieces of half as many.
CHUNK_READINGS = 1000
#: Where the first chunk of a key starts, so that it takes every earlier reading.
FIRST_START = -(1 << 63)

Reading = tuple[int, int | None]


class SpanTracker(StatefulProcessor):
    """Keeps one key's readings and tells how its spans change.

    ``find`` turns readings in time order into spans, tuples that start with
    the time of their first reading.  Readings more than ``reach``
    microseconds apart are never in one span, nor are readings on two sides
    of one that ``joins`` says no to.
    """

    def __init__(self, find: Callable[[list[Reading]], list[tuple]], joins: Callable[[int | None], bool], reach: int, columns: list[str]) -> None:
        self.find, self.joins, self.reach, self.columns = find, joins, reach, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.bounds = handle.getValueState("bounds", "starts array<long>, ends array<long>")
        self.chunks = handle.getMapState("chunks", "start long", "times array<long>, values array<int>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        kept = self.bounds.get()
        stored: dict[int, set[Reading]] = {} if kept else {0: set()}
        # A chunk has the readings from its start to the next one's; its end is the time of its last reading.
        starts, ends = map(list, kept or ([FIRST_START], [FIRST_START]))
        fresh: dict[int, set[Reading]] = defaultdict(set)
        for part in rows:
            for time, value in zip(part["micros"].tolist(), part["value"].tolist(), strict=True):
                chunk = bisect_right(starts, time) - 1
                fresh[chunk].add((time, None if pd.isna(value) else int(value)))
                ends[chunk] = max(ends[chunk], time)
        for chunk in fresh:
            self._load(chunk, starts, stored)
            for step in (-1, 1):
                at = chunk
                while 0 <= at + step < len(starts) and self._reaches_out(stored[at] | fresh.get(at, set()), at, step, starts, ends):
                    at += step
                    self._load(at, starts, stored)
        changes = []
        for group in _neighbours(sorted(stored)):
            before = self._spans(reading for chunk in group for reading in stored[chunk])
            after = self._spans(reading for chunk in group for reading in stored[chunk] | fresh.get(chunk, set()))
            changes += [(*key, *span, False) for start, span in after.items() if before.get(start) != span]
            changes += [(*key, *span, True) for start, span in before.items() if start not in after]
        changed = [chunk for chunk, readings in fresh.items() if not readings <= stored[chunk]]
        for chunk in sorted(changed, reverse=True):  # from the last, as a cut moves those behind it
            pieces = _cut(sorted(stored[chunk] | fresh[chunk], key=_order))
            starts[chunk : chunk + 1] = [starts[chunk], *(piece[0][0] for piece in pieces[1:])]
            ends[chunk : chunk + 1] = [piece[-1][0] for piece in pieces]
            for start, piece in zip(starts[chunk:], pieces, strict=False):
                times, values = zip(*piece, strict=True)
                self.chunks.updateValue((start,), (list(times), list(values)))
        if changed:
            self.bounds.update((starts, ends))
        yield pd.DataFrame(changes, columns=self.columns)

    def close(self) -> None:
        pass

    def _load(self, chunk: int, starts: list[int], stored: dict[int, set[Reading]]) -> None:
        if chunk not in stored:
            stored[chunk] = set(zip(*self.chunks.getValue((starts[chunk],)), strict=True))

    def _reaches_out(self, readings: set[Reading], chunk: int, step: int, starts: list[int], ends: list[int]) -> bool:
        """Whether a span may go on in the next chunk (step 1) or the one before (-1)."""
        border = starts[chunk + 1] if step > 0 else ends[chunk - 1]
        return any(abs(border - time) <= self.reach and self.joins(value) for time, value in readings)

    def _spans(self, readings) -> dict[int, tuple]:
        return {span[0]: span for span in self.find(sorted(readings, key=_order))}


def _order(reading: Reading) -> tuple[int, int]:
    time, value = reading
    return time, -(1 << 31) if value is None else value


def _cut(readings: list[Reading]) -> list[list[Reading]]:
    """Sorted readings as one chunk, or as several if they are too many; those of an instant stay together."""
    if len(readings) <= CHUNK_READINGS:
        return [readings]
    pieces, first = [], 0
    for i in range(CHUNK_READINGS // 2, len(readings)):
        if i - first >= CHUNK_READINGS // 2 and readings[i][0] != readings[i - 1][0]:
            pieces.append(readings[first:i])
            first = i
    return [*pieces, readings[first:]]


def _neighbours(chunks: list[int]) -> Iterator[list[int]]:
    """Cut sorted numbers into runs of successive ones."""
    first = 0
    for i in range(1, len(chunks) + 1):
        if i == len(chunks) or chunks[i] != chunks[i - 1] + 1:
            yield chunks[first:i]
            first = i


def overloads(limit: int, silence: int, duration: int) -> Callable[[list[Reading]], list[tuple]]:
    """A finder of (first, last, instants, peak) of runs at or above ``limit`` that last ``duration`` or more.

    The highest reading of an instant counts.  A lower one, or more than
    ``silence`` without a reading, ends a run.
    """

    def find(readings: list[Reading]) -> list[tuple]:
        runs: list[list[int]] = []
        open_run = False
        for time, value in dict(readings).items():  # the last and highest reading of each instant
            if value < limit:
                open_run = False
            elif open_run and time - runs[-1][1] <= silence:
                first, _, instants, peak = runs[-1]
                runs[-1] = [first, time, instants + 1, max(peak, value)]
            else:
                runs.append([time, time, 1, value])
                open_run = True
        return [tuple(run) for run in runs if run[1] - run[0] >= duration]

    return find


def sessions(gap: int) -> Callable[[list[Reading]], list[tuple]]:
    """A finder of (first, last + gap, readings, values) of readings less than ``gap`` apart."""

    def find(readings: list[Reading]) -> list[tuple]:
        found: list[list[Reading]] = []
        for reading in readings:
            if found and reading[0] - found[-1][-1][0] < gap:
                found[-1].append(reading)
            else:
                found.append([reading])
        return [(s[0][0], s[-1][0] + gap, len(s), sorted(v for _, v in s if v is not None)) for s in found]

    return find


def track_spans(readings: DataFrame, folder: str, tracker: SpanTracker, schema: str) -> DataFrame:
    """Run the stream ``readings`` (a key, ``micros``, ``value``) to its present end; returns the spans that stand.

    Each trigger writes its changes to ``folder``/updates.  ``schema`` names
    the key and the columns of a span, times as microseconds.  A restart with
    the same folder goes on where the last run stopped.
    """
    spark = readings.sparkSession
    R.use_disk_state(spark)
    key = readings.columns[0]
    schema = f"{schema}, withdrawn boolean"
    changes = readings.groupBy(key).transformWithStateInPandas(tracker, schema, outputMode="Update", timeMode="None")
    writer = (
        changes.writeStream.outputMode("update").foreachBatch(R.update_log_sink(f"{folder}/updates"))
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
    )
    R.run_to_end(R.start(spark, writer))
    latest = R.latest_updates(spark, f"{folder}/updates", tracker.columns[:2], schema)
    return latest.where(~F.col("withdrawn")).drop("withdrawn")
