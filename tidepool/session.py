"""Session settings and per-run work folders.

Every job in this package reads its shared scratch location from the
session's ``spark.checkpoint.dir`` setting, so that on a cluster all
intermediate tables, stream checkpoints and sink folders land on storage
that every executor can reach.  A job never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, and let JSON objects repeat a key.

    Payload times without an offset are UTC by definition, and stored
    TIMESTAMP_NTZ columns are converted to instants under UTC, so every job
    calls this before it builds its plan.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    # A JSON object may repeat a key; the last value holds.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share before running jobs that write tables or streams"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root, unique to one run of ``job``."""
    return f"{shared_root(spark)}/tidepool/{job}/{uuid.uuid4().hex}"


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its store, as Spark resolves it: a plain path may lie on shared storage."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of an executor, unlike cached or
    locally checkpointed blocks.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
