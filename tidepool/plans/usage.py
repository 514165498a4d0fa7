"""Usage per account, counted on the user-event stream under key data that is refreshed at ticks."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.reference_sql import USER_EVENTS_CTE
from tidepool.session import run_folder, use_utc
from tidepool.sinks.loads import LoadLogs
from tidepool.sources.tables import read_back, table_path, table_stream_path
from tidepool.streaming.jobs import user_event_stream
from tidepool.streaming.runner import run_to_end, start

DAY_SECONDS = 86_400
#: Ticks whose keys are read at the same time; each is a few small jobs, mostly waiting.
TICKS_AT_ONCE = 8
KEYS_SCHEMA = "tick timestamp, api_key string, account_id long, plan string"


def keys_in_force(versions: DataFrame, tick: dt.datetime) -> DataFrame:
    """``api_key``, ``account_id`` and ``plan`` of each key's last version that began by ``tick``."""
    last = F.max_by(F.struct("account_id", "plan"), "valid_from").alias("last")
    return versions.where(F.col("valid_from") <= F.lit(tick)).groupBy("api_key").agg(last).select("api_key", "last.*")


def count_usage(spark: SparkSession, source: str, keys_path: str, folder: str, interval_seconds: int = DAY_SECONDS) -> None:
    """Count a stream's user events per tick, account and plan into ``folder/out``.

    Ticks are the multiples of the interval since 1970, and an event belongs to
    the last one before it.  When the stream reaches a tick, the key table is
    read anew and what is in force is stored for that tick; all events of the
    tick, late ones included, take it from there.  A change thus counts from
    the next tick on, also where one micro-batch spans both.  Counts are
    stored per batch, and a replayed batch replaces its own.
    """
    at = F.unix_micros("event_time")
    tick = F.timestamp_micros(at - F.pmod(at, F.lit(interval_seconds * 1_000_000)))
    events = user_event_stream(spark, source).select("api_key", tick.alias("tick"))
    keys = LoadLogs(spark, f"{folder}/keys", {"keys": KEYS_SCHEMA, "loads": "tick timestamp"})
    keys.create()

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        used = batch.groupBy("api_key", "tick").agg(F.count("*").alias("events"))
        used.write.mode("overwrite").parquet(f"{folder}/used/batch={batch_id}")
        used = read_back(used, f"{folder}/used/batch={batch_id}")
        ticks = used.select("tick").distinct().join(keys.read("loads"), "tick", "left_anti").orderBy("tick").collect()

        def load_keys(load: int, reached: dt.datetime) -> None:
            versions = spark.read.parquet(keys_path).select("api_key", "account_id", "plan", "valid_from")
            keys.append("keys", load, keys_in_force(versions, reached).withColumn("tick", F.lit(reached)))
            keys.finish(load, tick=reached)

        if ticks:
            with ThreadPoolExecutor(TICKS_AT_ONCE) as pool:
                loads = count(keys.new_load())
                list(pool.map(load_keys, loads, [row.tick.astimezone(dt.UTC) for row in ticks]))
        known = used.join(keys.read_finished("keys"), ["tick", "api_key"])
        counts = known.groupBy("tick", "account_id", "plan").agg(F.sum("events").alias("events"))
        counts.write.mode("overwrite").parquet(f"{folder}/out/batch={batch_id}")

    writer = events.writeStream.foreachBatch(count_batch).option("checkpointLocation", f"{folder}/checkpoint")
    run_to_end(start(spark, writer.trigger(availableNow=True)))


def account_daily_usage(spark: SparkSession, base_dir: str, interval_seconds: int = DAY_SECONDS) -> DataFrame:
    """Events of each account per day, under the plan that its key had when the day began."""
    use_utc(spark)
    folder = run_folder(spark, "account_usage")
    count_usage(spark, table_stream_path(base_dir, "envelopes"), table_path(base_dir, "api_keys"), folder, interval_seconds)
    return spark.read.parquet(f"{folder}/out").groupBy("tick", "account_id", "plan").agg(F.sum("events").alias("events"))


DAILY_USAGE_SQL = f"""
WITH {USER_EVENTS_CTE},
ticked AS (SELECT api_key, date_trunc('day', event_time)::TIMESTAMPTZ AS tick FROM ue)
SELECT t.tick, k.account_id, k.plan, count(*) AS events
FROM ticked t ASOF JOIN (SELECT DISTINCT * FROM api_keys) k ON t.api_key = k.api_key AND t.tick >= k.valid_from
GROUP BY ALL
"""
