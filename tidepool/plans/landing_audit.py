"""What landed of each topic: missing offsets, repeated deliveries, and records that cannot be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import payloads as P
from tidepool.session import run_folder
from tidepool.sources.envelopes import RECORD_ID
from tidepool.sources.tables import read_back, read_table

KINDS = ("null_values", "not_utf8", "not_object", "objects")
#: Offsets that are put in order together; a partition of any length is cut into such stretches.
STRETCH = 1 << 20


def landed_records(envelopes: DataFrame) -> DataFrame:
    """One row per record: its id, ``copies`` delivered, and the ``kind`` of its value."""
    text = P.utf8_text("value")
    kind = (
        F.when(F.col("value").isNull(), "null_values").when(text.isNull(), "not_utf8")
        .when(P.parse_json_object(text).isNull(), "not_object").otherwise("objects")
    )
    return envelopes.select(*RECORD_ID, kind.alias("kind")).groupBy(*RECORD_ID).agg(F.count("*").alias("copies"), F.min("kind").alias("kind"))


def missing_ranges(records: DataFrame) -> DataFrame:
    """``from_offset`` and ``to_offset`` of each run of offsets that lie between others but never arrived."""
    cut = records.withColumn("stretch", F.floor(F.col("offset") / STRETCH))
    inside = Window.partitionBy("topic", "partition", "stretch").orderBy("offset")
    between = Window.partitionBy("topic", "partition").orderBy("stretch")
    edges = cut.groupBy("topic", "partition", "stretch").agg(F.min("offset").alias("first"), F.max("offset").alias("offset"))
    steps = cut.withColumn("next", F.lead("offset").over(inside)).select(*RECORD_ID, "next").unionByName(
        edges.withColumn("next", F.lead("first").over(between)).select(*RECORD_ID, "next")
    )
    return steps.where("next > offset + 1").select("topic", "partition", (F.col("offset") + 1).alias("from_offset"), (F.col("next") - 1).alias("to_offset"))


def audit(records: DataFrame) -> DataFrame:
    """Counts per topic and partition."""
    counted = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("records"),
        (F.sum("copies") - F.count("*")).alias("redeliveries"), *(F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return counted.select(
        "topic", "partition", "first_offset", "last_offset", "records", "redeliveries", missing.alias("missing"), *KINDS
    )


def topic_landing_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit all landed topics, and write the missing offsets as ranges for a replay."""
    folder = run_folder(spark, "landing_audit")
    records = landed_records(read_table(spark, sf_dir, "envelopes", *RECORD_ID, "value"))
    records.write.parquet(f"{folder}/records")
    records = read_back(records, f"{folder}/records")
    missing_ranges(records).write.parquet(f"{folder}/missing")
    return audit(records)


LANDING_AUDIT_SQL = """
WITH r AS (
  SELECT topic, partition, "offset", count(*) AS copies, any_value(
    CASE WHEN value IS NULL THEN 'n' WHEN try(decode(value)) IS NULL THEN 'u'
         WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT' THEN 'o' ELSE 'x' END) AS kind
  FROM envelopes GROUP BY ALL
)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       CAST(sum(copies) - count(*) AS BIGINT) AS redeliveries, max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (kind = 'n') AS null_values, count(*) FILTER (kind = 'u') AS not_utf8,
       count(*) FILTER (kind = 'x') AS not_object, count(*) FILTER (kind = 'o') AS objects
FROM r GROUP BY topic, partition
"""
