"""Rows, and the failures of the receiver, are made up for the tests."""

import os
from itertools import islice

import pytest

from tidepool.sinks import deliveries as D

SCHEMA = "day string, n long"


def held(spark, path):
    return sorted(map(tuple, D.received(spark, path, spark.createDataFrame([], SCHEMA).schema).collect()), key=str)


def files_in(path):
    return [f for folder, _, names in os.walk(f"{path}/rows") for f in names]


def breaking(after: int):
    """A receiver whose connection breaks in the task that holds day b."""

    class Interrupted(D.DeliveryWriter):
        def write(self, iterator):
            def some():
                for batch in islice(iterator, after + 1):
                    yield batch
                    if "b" in batch.column("day").to_pylist():
                        raise ConnectionError("made up: line broke")

            return super().write(some())

    class Breaking(D.Deliveries):
        def writer(self, schema, overwrite):
            return Interrupted(self.options["path"], self.options["by"])

    return Breaking


def test_failed_and_repeated_runs_leave_no_partial_days_and_no_doubles(spark, scratch):
    rows = [(day, i) for day in "abc" for i in range(50)] + [("a", 1), (None, 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    D.create_receiver(spark, scratch + "/r")
    with pytest.raises(Exception, match="line broke"):
        D.deliver(df, scratch + "/r", "day", breaking(0))
    assert held(spark, scratch + "/r") == [] and files_in(scratch + "/r") == []
    D.deliver(df.where("day = 'a'"), scratch + "/r", "day")
    D.deliver(df, scratch + "/r", "day")
    D.deliver(df, scratch + "/r", "day")
    assert held(spark, scratch + "/r") == sorted(rows, key=str)


def test_finished_tasks_of_a_failed_write_are_removed(spark, scratch):
    from tidepool.session import full_path

    D.create_receiver(spark, scratch + "/r")
    spark.dataSource.register(breaking(0))
    # Two tasks, one of which succeeds.
    df = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA).repartitionByRange(2, "day")
    with pytest.raises(Exception, match="line broke"):
        df.write.format("deliveries").option("path", full_path(spark, scratch + "/r")).option("by", "day").mode("append").save()
    assert files_in(scratch + "/r") == [] and held(spark, scratch + "/r") == []


def test_plain_paths_are_refused():
    from tidepool.sinks.chunked import file_system

    with pytest.raises(ValueError, match="full path"):
        file_system("/data/out")
