"""Publishing records to a topic: Kafka when configured, else envelope files.

Records are selected in the envelope layout (``key, value, headers`` plus
routing columns).  With Kafka the write asks for acknowledgement from all
in-sync replicas; on files the folder is the landed form of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(df: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Land ``df`` as an envelope-file topic under ``folder``."""
    df.write.mode(mode).parquet(folder)


def publish_kafka(df: DataFrame, servers: str, topic: str | None = None) -> None:
    """Publish ``key, value, headers`` (and ``topic`` unless given) to Kafka with ``acks=all``."""
    writer = (
        df.select(*[c for c in ("key", "value", "headers", "topic") if c in df.columns])
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "all")
        .option("includeHeaders", "true")
    )
    if topic:
        writer = writer.option("topic", topic)
    writer.save()
