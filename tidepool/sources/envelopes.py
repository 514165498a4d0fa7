"""Message envelopes: landed topic records with Kafka's column layout.

An envelope row is ``key, value, topic, partition, offset, timestamp,
headers``.  The same transforms run on a Kafka topic (``format("kafka")``)
or on Parquet folders of landed records; (topic, partition, offset) names a
record, and a redelivered copy carries the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions import payloads as P
from tidepool.sources.tables import read_table

RECORD_ID = ["topic", "partition", "offset"]

# Declared payload schemas of the JSON topics (field names as sent).
USER_EVENT_PAYLOAD = "userId STRING, timestamp TIMESTAMP, api_key STRING, type STRING, name STRING, place STRING"
WORD_PAYLOAD = "word STRING, timestamp TIMESTAMP"

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]
                )
            ),
        ),
    ]
)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redeliveries collapse.

    A redelivered record is a full copy (same id, same content), so the
    rows are made distinct on all selected columns, which must include the
    record id.  That runs as a hash aggregate with map-side partial
    aggregation: copies are removed before they cross the network and no
    sort is needed (deduplicating on the id alone would keep the first
    payload per id in a sort-based aggregate).
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns missing: {missing}")
    return df.distinct()


def read_topics(spark: SparkSession, base_dir: str, topics, *columns: str) -> DataFrame:
    """Distinct records of ``topics`` from landed envelopes.

    The topic filter and the column list reach the Parquet scan.
    """
    topics = [topics] if isinstance(topics, str) else list(topics)
    cols = list(dict.fromkeys([*RECORD_ID, *columns])) if columns else None
    df = read_table(spark, base_dir, "envelopes")
    df = df.where(F.col("topic").isin(*topics))
    if cols:
        df = df.select(*cols)
    return distinct_records(df)


def read_topics_all(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Distinct records of every topic from landed envelopes."""
    return distinct_records(read_table(spark, base_dir, "envelopes").select(*dict.fromkeys([*RECORD_ID, *columns])))


def read_kafka(spark: SparkSession, servers: str, topics, starting: str = "earliest") -> DataFrame:
    """Batch read of Kafka topics in the envelope layout (needs the Kafka connector)."""
    topics = [topics] if isinstance(topics, str) else list(topics)
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .option("includeHeaders", "true")
        .load()
        .select(*[f.name for f in ENVELOPE_SCHEMA.fields])
    )


def decode_user_events(df: DataFrame) -> DataFrame:
    """Decode ``user_events`` payloads into typed columns under :data:`USER_EVENT_PAYLOAD`.

    Adds ``value_text``, ``user_id``, ``event_time``, ``api_key``, ``type``,
    ``name``, ``place``, a ``decoded`` flag and ``decode_error``:
    ``undecodable`` when the value is null, not UTF-8 or not a JSON object,
    ``schema`` when userId is not integer text or the time does not parse.
    """
    text = P.utf8_text("value")
    out = P.with_json_object(df.withColumn("value_text", text), "_v", "value_text")
    f = P.typed_fields("_v", USER_EVENT_PAYLOAD)
    out = out.withColumns(
        {
            "user_id": P.integer_text(f["userId"]),
            "event_time": f["timestamp"],
            "api_key": f["api_key"],
            "type": f["type"],
            "name": f["name"],
            "place": f["place"],
        }
    )
    ok = F.col("_v").isNotNull() & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    out = out.withColumn("decoded", ok).withColumn(
        "decode_error",
        F.when(F.col("_v").isNull(), F.lit("undecodable")).when(~ok, F.lit("schema")),
    )
    typed = ["user_id", "event_time", "api_key", "type", "name", "place"]
    return out.withColumns({c: F.when(ok, F.col(c)) for c in typed}).drop("_v")


def user_events(spark: SparkSession, base_dir: str, *extra: str) -> DataFrame:
    """Decoded ``user_events`` records; undecodable ones are skipped."""
    df = read_topics(spark, base_dir, "user_events", "value", *extra)
    return decode_user_events(df).where("decoded")


def decode_words(df: DataFrame) -> DataFrame:
    """Decode ``words`` payloads under :data:`WORD_PAYLOAD`: ``word`` (may be null) and ``event_time``.

    ``decoded`` is true for UTF-8 JSON objects; ``complete`` also requires a
    non-null word and a parseable time.
    """
    out = P.with_json_object(df, "_v", P.utf8_text("value"))
    f = P.typed_fields("_v", WORD_PAYLOAD)
    out = out.withColumns({"word": f["word"], "event_time": f["timestamp"], "decoded": F.col("_v").isNotNull()})
    out = out.withColumn(
        "complete", F.col("decoded") & F.col("word").isNotNull() & F.col("event_time").isNotNull()
    )
    return out.drop("_v")
