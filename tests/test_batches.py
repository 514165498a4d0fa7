"""Batches written to files under their own names. All records are made up for the tests."""

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyarrow import fs

from tidepool.plans import topics
from tidepool.sinks import batches
from tidepool.sources.envelopes import ENVELOPE_SCHEMA


def test_small_batches_are_written_by_all_tasks(spark, scratch, monkeypatch):
    start = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
    values = [None if i % 50 == 0 else b"\xff%d" % i for i in range(200)]
    rows = [(None, v, "kv", 0, i, start + dt.timedelta(seconds=20 * i), None) for i, v in enumerate(values)]
    spark.createDataFrame(rows + rows[:9], ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/envelopes.parquet")
    monkeypatch.setattr(topics, "run_folder", lambda spark, name: f"{scratch}/out")
    spark.sparkContext.setJobGroup(scratch, "")
    sizes = topics.topic_sharded_window_batches(spark, scratch)
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup(scratch) for s in status.getJobInfo(job).stageIds]
    assert max(status.getStageInfo(s).numTasks for s in stages if status.getStageInfo(s)) == 8
    found = spark.read.parquet(f"{scratch}/out")
    assert sorted((r.offset, r.value and bytes(r.value)) for r in found.collect()) == list(enumerate(values))
    files = found.groupBy("window_start", "shard").count().collect()
    assert sorted(files) == sorted(sizes.select("window_start", "shard", "n").collect())
    assert sum(len(names) for _, _, names in os.walk(f"{scratch}/out")) == len(files)


def test_large_batches_span_arrow_batches(spark, scratch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        df = spark.range(100).selectExpr("id", "concat('a/b=', id % 3) AS file")
        assert batches.write_batches(df, f"{scratch}/out", "file") == 3
        assert batches.write_batches(df.where("false"), f"{scratch}/none", "file") == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(os.listdir(f"{scratch}/out/a")) == ["b=0", "b=1", "b=2"]
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/out/a/b=1").collect()) == list(range(1, 100, 3))


def test_a_broken_write_leaves_no_file(scratch):
    def pieces():
        yield pa.RecordBatch.from_pydict({"n": [1]})
        raise ConnectionError("made up: line broke")

    with pytest.raises(ConnectionError):
        batches._write_file(fs.LocalFileSystem(), f"{scratch}/x/y", pieces())
    assert os.listdir(f"{scratch}/x") == []
