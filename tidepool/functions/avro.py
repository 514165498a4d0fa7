"""Raw Avro records (no file header) for word messages, via the ``spark-avro`` package.

``from_avro`` and ``to_avro`` are JVM functions of the optional spark-avro
module; :func:`avro_available` reports whether this session can use them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Avro schema of a word message: a nullable word and a nullable millisecond timestamp.
WORDS_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "words",
        "fields": [
            {"name": "word", "type": ["null", "string"], "default": None},
            {"name": "timestamp", "type": ["null", {"type": "long", "logicalType": "timestamp-millis"}], "default": None},
        ],
    }
)


def avro_available(spark: SparkSession) -> bool:
    """True when the spark-avro functions can be called in this session."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroDataToCatalyst")
        return True
    except Exception:
        return False


def encode_words(word: Column, event_time: Column) -> Column:
    """A word message as raw Avro bytes under :data:`WORDS_SCHEMA`."""
    from pyspark.sql.avro.functions import to_avro

    return to_avro(F.struct(word.alias("word"), event_time.alias("timestamp")), WORDS_SCHEMA)


def decode_words(data: Column) -> Column:
    """Raw Avro bytes back to a (word, timestamp) struct."""
    from pyspark.sql.avro.functions import from_avro

    return from_avro(data, WORDS_SCHEMA)


def words_round_trip(words: DataFrame) -> DataFrame:
    """Encode (word, event_time) rows as Avro messages and decode them back.

    The timestamp travels in milliseconds, so event times come back
    truncated to the millisecond.
    """
    encoded = words.select("partition", "offset", encode_words(F.col("word"), F.col("event_time")).alias("value"))
    decoded = encoded.select("partition", "offset", decode_words(F.col("value")).alias("m"))
    return decoded.select("partition", "offset", F.col("m.word").alias("word"), F.col("m.timestamp").alias("event_time"))
