"""The document store in daily versions, and what changed between two of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.records import DOC_KEY, apply_writes
from tidepool.session import run_folder, use_utc
from tidepool.sinks.versions import VersionedTable
from tidepool.sources.tables import read_table

DOCUMENT_SCHEMA = "collection string, doc_name string, payload string, written_at timestamp"
BUCKETS = 32


class DocumentVersions:
    """Versions of a document store in a folder, one per day, in buckets of documents.

    A day rewrites only the buckets that its writes touch.  ``buckets`` stays
    the same for the life of the store; the more there are, the less a small
    set of writes rewrites.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS) -> None:
        self.table, self.buckets = VersionedTable(spark, folder, DOCUMENT_SCHEMA), buckets

    def create(self) -> DocumentVersions:
        """Lay out a new, empty store."""
        self.table.create()
        return self

    def save_day(self, day: dt.date, writes: DataFrame) -> None:
        """Save the version of ``day``: the last one with ``writes``, all those since then, applied."""
        bucket = F.pmod(F.xxhash64(*DOC_KEY), F.lit(self.buckets)).cast("string")
        writes = writes.withColumn("part", bucket)
        touched = [r.part for r in writes.select("part").distinct().collect()]
        parts = self.table.parts()
        before = self.table.read_parts({part: parts[part] for part in touched if part in parts})
        self.table.save(apply_writes(writes, before).withColumn("part", bucket), touched, day.isoformat(), parts)

    def documents(self, day: dt.date) -> DataFrame:
        """The store as it was at the end of ``day``."""
        return self.table.read(day.isoformat()).drop("part")

    def changes(self, from_day: dt.date, to_day: dt.date) -> DataFrame:
        """Documents added, changed or removed between two versions; only buckets that differ are read."""
        old, new = (self.table.parts(day.isoformat()) for day in (from_day, to_day))
        same = old.items() & new.items()

        def differing(parts: dict[str, int], name: str) -> DataFrame:
            rows = self.table.read_parts(dict(parts.items() - same))
            return rows.select(*DOC_KEY, F.struct("payload").alias(name))

        both = differing(old, "old").join(differing(new, "new"), DOC_KEY, "full")
        change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
        return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
            *DOC_KEY, change.alias("change"), F.col("old.payload").alias("old_payload"), F.col("new.payload").alias("new_payload")
        )


def doc_version_changes(
    spark: SparkSession, sf_dir: str, from_day: dt.date = dt.date(2024, 8, 14), to_day: dt.date = dt.date(2024, 8, 21)
) -> DataFrame:
    """Save a version of the document store for each day with writes, then compare two days."""
    use_utc(spark)
    folder = run_folder(spark, "document_versions")
    writes = read_table(spark, sf_dir, "doc_writes", *DOC_KEY, "op", "payload", "written_at").withColumn("day", F.to_date("written_at"))
    writes.hint("rebalance", "day").write.partitionBy("day").parquet(f"{folder}/landed")
    landed = spark.read.schema(writes.schema).parquet(f"{folder}/landed")
    versions = DocumentVersions(spark, f"{folder}/store").create()
    for day in sorted(r.day for r in landed.select("day").distinct().collect()):
        versions.save_day(day, landed.where(F.col("day") == day).drop("day"))
    return versions.changes(from_day, to_day)


#: Documents that differ between the ends of 2024-08-14 and 2024-08-21.
VERSION_CHANGES_SQL = """
WITH days AS (SELECT unnest([DATE '2024-08-14', DATE '2024-08-21']) AS day),
last AS (
  SELECT day, collection, doc_name, op, payload FROM days JOIN doc_writes ON CAST(written_at AS DATE) <= day
  QUALIFY row_number() OVER (PARTITION BY day, collection, doc_name
                             ORDER BY written_at DESC, (op = 'delete') DESC, payload DESC NULLS LAST) = 1
),
old AS (SELECT *, true AS held FROM last WHERE day = '2024-08-14' AND op = 'set'),
new AS (SELECT *, true AS held FROM last WHERE day = '2024-08-21' AND op = 'set')
SELECT collection, doc_name,
       CASE WHEN old.held IS NULL THEN 'added' WHEN new.held IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.payload AS old_payload, new.payload AS new_payload
FROM old FULL JOIN new USING (collection, doc_name)
WHERE old.held IS DISTINCT FROM new.held OR old.payload IS DISTINCT FROM new.payload
"""
