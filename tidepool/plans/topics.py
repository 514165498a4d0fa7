"""Jobs over message topics: decoding, validation, routing, replay and relays.

All jobs read distinct records ((topic, partition, offset) once) from landed
envelopes; payloads are decoded with built-in expressions only.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import payloads as P
from tidepool.operators.quality import write_by_tag
from tidepool.session import run_folder
from tidepool.sinks.batches import write_batches
from tidepool.sinks.topics import publish
from tidepool.sources import envelopes as E
from tidepool.sources.tables import read_back, read_table


# --- numbers -----------------------------------------------------------------

def decoded_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``numbers`` records whose payload carries ``number`` as a JSON integer that fits INT."""
    recs = E.read_topics(spark, sf_dir, "numbers", "value")
    v = P.parse_json_object(P.utf8_text("value"))
    return recs.select("partition", "offset", P.json_integer(v, "$.number", "int").alias("number")).where(
        F.col("number").isNotNull()
    )


def numbers_even_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decoded_numbers(spark, sf_dir).where(F.pmod("number", F.lit(2)) == 0)


def numbers_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decoded_numbers(spark, sf_dir).select("number").distinct()


# --- bytes to text -------------------------------------------------------------

def utf8_decoded(recs: DataFrame) -> DataFrame:
    return recs.select(
        "topic",
        "partition",
        "offset",
        P.utf8_text("key").alias("key_text"),
        P.utf8_text("value").alias("value_text"),
        (F.col("value").isNotNull() & F.coalesce(F.is_valid_utf8(F.col("value").cast("string")), F.lit(False))).alias(
            "valid_utf8"
        ),
    )


def envelope_utf8_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key and value as text for every record; invalid values also go to a dead-letter folder."""
    recs = E.distinct_records(read_table(spark, sf_dir, "envelopes"))
    out = utf8_decoded(recs)
    folder = run_folder(spark, "envelope_utf8")
    recs.where(P.utf8_text("value").isNull()).write.parquet(f"{folder}/dead_letter")
    return out


# --- responses -----------------------------------------------------------------

def validate_responses(recs: DataFrame) -> DataFrame:
    """Accept status 200 with a JSON object body holding a non-null ``id``; else give the first failed check."""
    code_text = P.header_value("headers", "status_code")
    code = F.when(code_text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(code_text).try_cast("int"))
    v = P.parse_json_object(P.utf8_text("value"))
    ident = F.try_variant_get(v, "$.id", "variant")
    has_id = ident.isNotNull() & ~F.is_variant_null(ident)
    reason = (
        F.when(~F.coalesce(code == 200, F.lit(False)), F.lit("status"))
        .when(v.isNull(), F.lit("not_object"))
        .when(~has_id, F.lit("missing_id"))
    )
    return recs.select("partition", "offset", code.alias("status_code"), reason.alias("reason")).select(
        "partition", "offset", "status_code", F.col("reason").isNull().alias("valid"), "reason"
    )


def response_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return validate_responses(E.read_topics(spark, sf_dir, "responses", "value", "headers"))


# --- kv objects ------------------------------------------------------------------

def object_entries(v: Column) -> Column:
    """Entries of a JSON object variant as a map of key to variant value."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def entry_text(val: Column) -> Column:
    """A JSON value as text: strings as they are, other values as their JSON text, null as NULL."""
    return F.when(F.schema_of_variant(val) == "STRING", val.cast("string")).when(
        ~F.is_variant_null(val), F.to_json(val)
    )


def kv_entries(recs: DataFrame) -> DataFrame:
    """One row per entry of each decodable kv object, stamped with publish time and minute window."""
    v = P.parse_json_object(P.utf8_text("value"))
    rows = recs.select(
        "partition",
        "offset",
        "timestamp",
        "headers",
        F.explode(object_entries(v)).alias("entry_key", "_val"),
    )
    return rows.select(
        "partition",
        "offset",
        "entry_key",
        entry_text(F.col("_val")).alias("entry_value"),
        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("publish_time"),
        F.date_trunc("minute", "timestamp").alias("window_start"),
        P.header_value("headers", "origin").alias("origin"),
        P.header_value("headers", "batch").alias("batch"),
    )


def kv_entries_fixed_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    return kv_entries(E.read_topics(spark, sf_dir, "kv", "value", "timestamp", "headers"))


def kv_outcomes(recs: DataFrame) -> DataFrame:
    """Entries split into ``good`` and ``bad`` by key; undecodable records give one ``invalid`` row."""
    v = P.parse_json_object(P.utf8_text("value"))
    entries = F.when(v.isNull(), F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))).otherwise(
        F.map_entries(object_entries(v))
    )
    rows = recs.select("partition", "offset", v.isNull().alias("_invalid"), F.explode(entries).alias("_e"))
    key = F.col("_e.key")
    first = F.lower(F.substring(key, 1, 1))
    bad = (F.char_length(key) == 0) | (F.ascii(first) < 110)
    return rows.select(
        "partition",
        "offset",
        key.alias("entry_key"),
        entry_text(F.col("_e.value")).alias("entry_value"),
        F.when(F.col("_invalid"), F.lit("invalid")).when(bad, F.lit("bad")).otherwise(F.lit("good")).alias("outcome"),
    )


def kv_validate_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Good, bad and undecodable kv entries, each written to its own output."""
    out = kv_outcomes(E.read_topics(spark, sf_dir, "kv", "value"))
    folder = run_folder(spark, "kv_validate")
    write_by_tag(out, folder, "outcome")
    return read_back(out, folder)


# --- person schema versions ------------------------------------------------------------

def conform_person(recs: DataFrame) -> DataFrame:
    """Conform person records of either schema version to (first, last, middle).

    Extra fields are dropped and a missing middle name becomes NULL.
    ``reason`` is NULL for conforming records, else ``undecodable`` or
    ``missing_field``.
    """
    v = P.parse_json_object(P.utf8_text("value"))
    first, last, middle = (P.json_string(v, f"$.{f}") for f in ("first", "last", "middle"))
    reason = F.when(v.isNull(), F.lit("undecodable")).when(first.isNull() | last.isNull(), F.lit("missing_field"))
    return recs.select(
        "partition", "offset", first.alias("first"), last.alias("last"), middle.alias("middle"), reason.alias("reason")
    )


def person_schema_conform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conforming person records; the others go to a dead-letter folder with their reason."""
    recs = E.read_topics(spark, sf_dir, "person", "value")
    conformed = conform_person(recs)
    folder = run_folder(spark, "person_conform")
    split = conformed.withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("dead_letter"))
    write_by_tag(split, folder, "status")
    return read_back(split, folder).where("status = 'ok'").select("partition", "offset", "first", "last", "middle")


# --- replay, relay and batching -------------------------------------------------------------

def replay(recs: DataFrame, start=None, n: int = 1000) -> DataFrame:
    """The first ``n`` records at or after ``start`` by (timestamp, partition, offset), ranked.

    A top-k: each task keeps its best ``n`` rows and one task merges them.
    """
    if start is not None:
        recs = recs.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    order = ["timestamp", "partition", "offset"]
    top = recs.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "partition", "offset", "timestamp", "key", "value"
    )


def topic_bounded_replay(spark: SparkSession, sf_dir: str, topic: str = "words", start=None, n: int = 1000) -> DataFrame:
    recs = E.read_topics(spark, sf_dir, topic, "timestamp", "key", "value")
    return replay(recs, start, n)


DEFAULT_RELAY_CONFIG = {
    "source_topics": ["words", "user_events"],
    "target_topic": "relayed",
    "window": "10 seconds",
    "shards": 5,
}


def load_relay_config(config=None) -> dict:
    """Relay settings from a dict or a JSON file path, over the defaults; read once at launch."""
    cfg = dict(DEFAULT_RELAY_CONFIG)
    if isinstance(config, str):
        with open(config, encoding="utf-8") as fh:
            cfg.update(json.load(fh))
    elif config:
        cfg.update(config)
    return cfg


def shard_of(n: int) -> Column:
    """A shard in 0..n-1 from the record id, so a retried job puts a record in the same shard."""
    return F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(n)).cast("int")


def relay(recs: DataFrame, cfg: dict) -> DataFrame:
    """Every source record re-addressed to the target topic, batched by window and shard."""
    batched = recs.withColumns(
        {"_window": F.window("timestamp", cfg["window"]).start, "_shard": shard_of(int(cfg["shards"]))}
    ).repartition("_window", "_shard")
    return batched.select(
        "key",
        "value",
        "headers",
        F.lit(cfg["target_topic"]).alias("topic"),
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


def topic_relay(spark: SparkSession, sf_dir: str, config=None) -> DataFrame:
    """Relay the configured topics to the target topic; returns the target topic's content."""
    cfg = load_relay_config(config)
    recs = E.read_topics(spark, sf_dir, cfg["source_topics"], "key", "value", "headers", "timestamp")
    out = relay(recs, cfg)
    folder = run_folder(spark, "relay_" + cfg["target_topic"])
    publish(out, folder)
    return spark.read.parquet(folder).select(
        "key", "value", "headers", "topic", "source_topic", "source_partition", "source_offset"
    )


def window_shard_batches(recs: DataFrame, window: str = "60 seconds", shards: int = 5) -> DataFrame:
    """Records batched by broker-time window and shard, with sizes and sorted payloads (nulls first)."""
    keyed = recs.withColumns({"window_start": F.window("timestamp", window).start, "shard": shard_of(shards)})
    payloads = F.transform(F.sort_array(F.collect_list(F.struct("value"))), lambda s: s["value"])
    return keyed.groupBy("window_start", "shard").agg(F.count(F.lit(1)).alias("n"), payloads.alias("payloads"))


def topic_sharded_window_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """kv records batched by minute and shard; each batch is also written to a file in a folder of its window and shard."""
    recs = E.read_topics(spark, sf_dir, "kv", "value", "timestamp")
    minute = F.date_format(F.window("timestamp", "60 seconds").start, "yyyy-MM-dd HH'%3A'mm'%3A'ss")
    file = F.format_string("window_start=%s/shard=%d/records.parquet", minute, shard_of(5))
    write_batches(recs.select("partition", "offset", "value", file.alias("file")), run_folder(spark, "kv_batches"), "file")
    return window_shard_batches(recs)


def words_per_minute_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word messages per minute of broker time (epoch milliseconds), with a 'yyyy-MM-dd HH:mm' label."""
    recs = E.read_topics(spark, sf_dir, "words", "timestamp")
    millis = F.unix_millis("timestamp")
    minute = F.timestamp_millis(millis - F.pmod(millis, F.lit(60_000)))
    return recs.groupBy(minute.alias("minute")).agg(F.count(F.lit(1)).alias("n")).select(
        "minute", F.date_format("minute", "yyyy-MM-dd HH:mm").alias("minute_text"), "n"
    )


# Reference SQL (DuckDB, tables as views under their names) used by the tests.

WORDS_PER_MINUTE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", timestamp FROM envelopes WHERE topic = 'words'),
ms AS (SELECT epoch_us(timestamp) // 1000 AS t FROM r),
m AS (SELECT make_timestamp((t - t % 60000) * 1000) AS minute FROM ms)
SELECT minute::TIMESTAMPTZ AS minute, strftime(minute, '%Y-%m-%d %H:%M') AS minute_text, count(*) AS n
FROM m GROUP BY minute
"""

BOUNDED_REPLAY_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM envelopes WHERE topic = 'words')
SELECT CAST(row_number() OVER (ORDER BY timestamp, "partition", "offset") AS INTEGER) AS rank,
       "partition", "offset", timestamp, key, value
FROM r QUALIFY rank <= 1000
"""


def avro_words_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word messages encoded as raw Avro records and decoded back (needs the spark-avro package)."""
    from tidepool.functions.avro import avro_available, words_round_trip

    if not avro_available(spark):
        raise RuntimeError("the spark-avro package is not on the classpath")
    recs = E.read_topics(spark, sf_dir, "words", "value")
    words = E.decode_words(recs).where("decoded").select("partition", "offset", "word", "event_time")
    return words_round_trip(words)
