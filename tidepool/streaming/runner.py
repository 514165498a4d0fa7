"""Structured Streaming plumbing: sources, dedup, sinks that survive replays.

* File streams work off the files they find in a few triggers, or take a fixed
  number of files per trigger where the caller asks for it.  Each trigger opens
  and saves the state of every partition, so its cost must not come once per file.
* Streams with state begin through :func:`start`, which cuts the state into
  two partitions for each core of the cluster, however much there is to read.
* Envelope streams read landed envelope files (or Kafka) with a fixed schema.
* Redeliveries are removed by record id.  No record is ever too late for
  that, so the ids seen are kept for the whole stream, on disk in RocksDB.
* Update-mode results go through :func:`update_log_sink`: each micro-batch's
  updates are written under their batch id (a replayed batch overwrites
  its own folder), and :func:`latest_updates` reads the last update per key.
* :func:`jdbc_batch_sink` appends each micro-batch to a database table with
  its batch id, deleting that batch's earlier rows first, so retries and
  restarts neither lose nor duplicate rows.

Checkpoints are never deleted by these helpers; a restarted query resumes
from the one it is given.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidepool.sources.envelopes import ENVELOPE_SCHEMA, RECORD_ID

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Progress reports kept of a query; reports that sum over a stream read them all.
KEPT_REPORTS = 100_000
#: Triggers in which a stream works off the files it finds when it starts, and the most files that one trigger takes.
BACKLOG_TRIGGERS, MOST_FILES = 4, 1000
#: Fewest partitions of a stream's state, also where executors are yet to come, if the session's shuffles have as many.
LEAST_STATE_PARTITIONS = 16
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def use_disk_state(spark: SparkSession) -> None:
    """Keep stream state in RocksDB on disk instead of the executors' memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # A trigger saves what it changed, not the whole state.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", KEPT_REPORTS)


def state_partitions(spark: SparkSession) -> int:
    """How many partitions hold the state of a stream: two for each core, at most those of the session's shuffles."""
    wanted = max(LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    return min(int(spark.conf.get(SHUFFLE_PARTITIONS)), wanted)


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream of session ``spark`` with :func:`state_partitions` partitions of state.

    Each trigger opens and saves every partition, and each of its tasks
    reports on all of them to the driver, so both grow with a setting made for
    large shuffles.  Large inputs come in more triggers, and state is on disk.
    A restarted stream keeps the partitions of its checkpoint.
    """
    shuffles = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, state_partitions(spark))
    try:
        return writer.start()  # the stream copies the session's settings here
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, shuffles)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """A streaming DataFrame over files appearing in ``folder``.

    A trigger takes at most ``max_files_per_trigger`` new files or, without
    that, an equal share of the files that are there now.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger is None:
        found = spark.read.format(fmt).schema(schema).options(**{"pathGlobFilter": glob} if glob else {}).load(folder)
        max_files_per_trigger = share_of_files(len(found.inputFiles()))
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(folder)


def share_of_files(files: int) -> int:
    """How many of ``files`` waiting files one trigger takes."""
    return min(MOST_FILES, max(1, -(-files // BACKLOG_TRIGGERS)))


def envelope_stream(
    spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed envelope files as a stream; triggers take new files as in :func:`file_stream`."""
    return file_stream(spark, folder, ENVELOPE_SCHEMA, "parquet", glob, max_files_per_trigger)


def kafka_stream(spark: SparkSession, servers: str, topics, starting: str = "earliest") -> DataFrame:
    """Kafka topics as a stream in the envelope layout (needs the Kafka connector)."""
    topics = [topics] if isinstance(topics, str) else list(topics)
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .option("includeHeaders", "true")
        .load()
        .select(*[f.name for f in ENVELOPE_SCHEMA.fields])
    )


def distinct_stream_records(stream: DataFrame) -> DataFrame:
    """Drop redelivered records of a stream, however late first deliveries and copies arrive."""
    use_disk_state(stream.sparkSession)
    return stream.dropDuplicates(RECORD_ID)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def drain(query: StreamingQuery, timeout_s: float = 3600.0) -> StreamingQuery:
    """Process all available input, then wait for one trigger that brings no new rows.

    That trigger is the one in which an advanced watermark closes windows, so
    after it returns every window that the final watermark closes has been
    emitted.  Raises ``TimeoutError`` if there is none within ``timeout_s``.
    """
    import time

    query.processAllAvailable()
    seen = len(query.recentProgress)
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        progress = query.recentProgress[seen:]
        if any(p["numInputRows"] == 0 for p in progress if isinstance(p, dict)) or any(
            getattr(p, "numInputRows", 1) == 0 for p in progress if not isinstance(p, dict)
        ):
            break
        if query.exception():
            raise query.exception()
        time.sleep(0.2)
    else:
        raise TimeoutError(f"no idle trigger within {timeout_s} s; windows may still be open")
    query.processAllAvailable()
    if query.exception():
        raise query.exception()
    return query


def console_sink(stream: DataFrame, mode: str = "append", rows: int = 20):
    """Print each micro-batch of a stream (for watching a job by hand)."""
    return stream.writeStream.format("console").outputMode(mode).option("numRows", rows).option("truncate", "false")


def update_log_sink(folder: str):
    """A ``foreachBatch`` function writing each batch's updates to ``folder/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return write


def latest_updates(spark: SparkSession, folder: str, keys, schema: str | None = None) -> DataFrame:
    """The last update per key from an update log; empty (with ``schema``) if no batch was written."""
    try:
        log = spark.read.parquet(folder)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")


def jdbc_execute(spark: SparkSession, url: str, statement: str, params=()) -> int:
    """Run one SQL statement over JDBC from the Spark driver; returns the update count."""
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        ps = conn.prepareStatement(statement)
        for i, p in enumerate(params, start=1):
            ps.setObject(i, p)
        return ps.executeUpdate()
    finally:
        conn.close()


def jdbc_batch_sink(url: str, table: str, query_id: str, batch_column: str = "batch_id", batch_rows: int = 1000):
    """A ``foreachBatch`` function appending each micro-batch idempotently to ``table``.

    Rows carry ``query_id`` and the batch id; a replayed batch first deletes
    the rows it wrote before, then appends again, in batches of
    ``batch_rows`` per insert round trip.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        jdbc_execute(
            spark, url, f"DELETE FROM {table} WHERE query_id = ? AND {batch_column} = ?", (query_id, int(batch_id))
        )
        (
            batch.withColumns({"query_id": F.lit(query_id), batch_column: F.lit(int(batch_id)).cast("long")})
            .write.format("jdbc")
            .option("url", url)
            .option("dbtable", table)
            .option("batchsize", batch_rows)
            .mode("append")
            .save()
        )

    return write
