"""Erasing viewers for good from stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import payloads as P
from tidepool.session import run_folder, use_utc
from tidepool.sinks.versions import VersionedTable
from tidepool.sources.tables import read_table


def erase(table: VersionedTable, mark: Callable[[DataFrame], DataFrame]) -> dict[str, tuple[int, int]]:
    """Erase the rows for which ``mark`` adds a true column ``gone``; return erased and kept rows by part.

    Parts without such rows are not rewritten.  The new version takes the
    place of the old one in one step, is checked, and then the files that hold
    erased rows are deleted.
    """
    parts = table.parts()
    hit = mark(table.read_parts(parts)).groupBy("part").agg(F.count_if("gone").alias("erased"), F.count_if(~F.col("gone")).alias("kept"))
    hit = {r.part: (r.erased, r.kept) for r in hit.where("erased > 0").collect()}
    if not hit:
        return {}
    table.save(mark(table.read_parts({part: parts[part] for part in hit})).where("NOT gone").drop("gone"), hit)
    left = table.parts()
    if not mark(table.read_parts({part: left[part] for part in hit})).where("gone").isEmpty():
        raise RuntimeError(f"rows to erase are left in {table.folder}")
    others = table.drop_replaced()
    if others:
        raise RuntimeError(f"erased rows remain in files of earlier runs, to be deleted by their owner: {', '.join(others)}")
    return hit


def viewing_of(ids: list[int]) -> Callable[[DataFrame], DataFrame]:
    """Marks viewing rows of the viewers ``ids``."""
    return lambda rows: rows.withColumn("gone", F.coalesce(F.col("id").isin(ids), F.lit(False)))


def messages_of(ids: list[int]) -> Callable[[DataFrame], DataFrame]:
    """Marks user events that name one of ``ids`` in their key or their payload."""
    names = [str(i) for i in ids]

    def mark(rows: DataFrame) -> DataFrame:
        events = F.when(F.col("topic") == "user_events", F.col("value"))
        named = P.utf8_text("key").isin(names), P.json_string("document", "$.userId").isin(names)
        found = (F.col("topic") == "user_events") & (F.coalesce(named[0], F.lit(False)) | F.coalesce(named[1], F.lit(False)))
        return P.with_json_object(rows, "document", P.utf8_text(events)).withColumn("gone", F.coalesce(found, F.lit(False))).drop("document")

    return mark


def store_by_day(df: DataFrame, folder: str, time: str) -> VersionedTable:
    """Store ``df`` as a table with a part for each day of ``time``, and one for rows without a time."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    rows = df.withColumn("part", F.coalesce(F.to_date(time).cast("string"), F.lit("no day")))
    table = VersionedTable(df.sparkSession, folder, schema).create()
    table.save(rows, [r.part for r in rows.select("part").distinct().collect()])
    return table


def viewer_erasure(spark: SparkSession, sf_dir: str, ids=(7,)) -> DataFrame:
    """Store viewing and messages by day, erase the viewers ``ids`` from both, and report on the days touched."""
    use_utc(spark)
    folder, ids = run_folder(spark, "viewer_erasure"), list(ids)
    report = []
    for name, time, mark in (("viewing", "start_time", viewing_of(ids)), ("envelopes", "timestamp", messages_of(ids))):
        table = store_by_day(read_table(spark, sf_dir, name), f"{folder}/{name}", time)
        report += [(name, day, *counts) for day, counts in erase(table, mark).items()]
    # One row per table and day.
    found = spark.createDataFrame(report, "table_name string, day string, erased long, kept long")
    return found.withColumn("day", F.try_to_date("day"))


#: Rows of viewer 7, and of others, on the days that hold rows of viewer 7.
VIEWER_ERASURE_SQL = """
WITH marked AS (
  SELECT 'viewing' AS table_name, CAST(start_time AS DATE) AS day, id = 7 AS gone FROM viewing
  UNION ALL
  SELECT 'envelopes', CAST(timestamp AS DATE),
         topic = 'user_events' AND (coalesce(try(decode(key)) = '7', false) OR coalesce(
           CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value)), '$.userId') = 'VARCHAR'
                THEN json_extract_string(try(decode(value)), '$.userId') = '7' END, false))
  FROM envelopes
)
SELECT table_name, day, count(*) FILTER (gone) AS erased, count(*) FILTER (NOT gone) AS kept
FROM marked GROUP BY ALL HAVING erased > 0
"""
